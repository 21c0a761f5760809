"""Small tables of edge-case rows. All names, posts and malformed payloads are synthetic."""

import json
import random
from datetime import datetime, timedelta

from tests.support import at_minute
from wordwash.functions.stopwords import ENGLISH_STOPWORDS

AUTHORS = [
    "ann",
    "ann",
    "ann",
    "Ann",
    "bob",
    "bob",
    "cy",
    "dee",
    "7000",
    "émile",
    "",
    None,
]
COMMON_WORDS = "coffee train trains walked city cities leaves happy the not and was quickly".split()
EDGE_CASE_FRAGMENTS = [
    *"thats ive im ya cant dont wont id wtf omgwtfbbq wth r u k sux nooo cooo coool".split(),
    *"RT rt rtrt art support port. gr8 2day b4 brb LOL Coffee COFFEE! well-known isn't".split(),
    *"cofee coffe cofefe trian boxes wolves women running hoped".split(),
    *"@ann @ANN @bob @cy @dee @émile @nobody @ ann@site.org #tea #Tea #rail #café # ##rail".split(),
    *"https://www.abc.com/x/y?q=1 HTTP://a.b/ http://localhost:8080 http://a.b/#tea".split(),
    *["http://www x.org", "café", "café", "ab٣cd", "x²y", "Kite", "İstanbul", "ΟΔΟΣ"],
    *[
        "привет",
        "😀",
        "a\x00bcd",
        "del\x7fete",
        "&amp;",
        "under_score",
        '"quoted"',
        "back\\slash",
    ],
]
SEPARATORS = [" "] * 12 + ["  ", "\t", "\n", "\x1c", "\xa0", " ", "　", "​", ", ", ""]
EDGE_CASE_TEXTS = [
    *[
        None,
        "",
        " ",
        " \t ",
        "​",
        "the and",
        "not",
        "dont dont dont",
        "  padded text  ",
    ],
    "z" * 5000,
    "http://a.b" + "/x" * 3000 + " after",
    " ".join(COMMON_WORDS * 300),
    *["happy coffee train #tea #rail @bob"] * 6,
]
BAD_PAYLOADS = [
    *[
        None,
        b"",
        b" ",
        b"plain text",
        b"\xff\xfe",
        b"null",
        b"7",
        b'"text"',
        b"[]",
        b"{}",
    ],
    b'[{"author_id":"ann","text":"inside an array"}]',
    b'{"author_id":"ann","text":"cut off',
    b'{"author_id":"ann","text":"unclosed object"',
    b'{"author_id":"ann","text":"caf\xc3',
    b'{"author_id":12,"text":{"inner":[1,"nested words"]},"extra":[true,null]}',
    b'{"author_id":true,"text":["listed","words"]}',
    b'{"Author_id":"ann","Text":"misnamed fields","flag":false,"score":1.5}',
    b'{ "text" : "\\u0063offee\\nbreak" , "author_id" : "b\\u006fb" }',
    b'{"author_id":"ann","text":null,"_unparsed":"a field with an unlucky name"}',
    b'{"author_id":"ann","text":"still fine","_unparsed":"a field with an unlucky name"}',
    b'{"data":{"author_id":"bob","text":"Wrapped up"},"body":"second choice"}',
    b'{"author_id":7,"body":"other field"}',
    b'["cy","listed post"]',
    b'{"author_id":"ann","text":"half a letter caf\xc3',
    b'{"author_id": "ann", "text": "half an escape \\u00',
]
RECORD_KEYS = [b"ann", b"ann", b"bob", "émile".encode(), b"\xff", b"", None]
PHRASES = [
    None,
    "",
    "the and",
    "Coffee",
    "coffee",
    '"happy" train #tea',
    "city city",
    "zebra",
]
LEXICON = [
    ("coffee", "NN", "coffee"),
    ("Coffee", "NNP", "Coffee"),
    ("train", "NN", "train"),
    ("trains", "NNS", "train"),
    ("walked", "VBD", "walk"),
    ("city", "NN", None),
    ("cities", "NNS", "city"),
    ("leaves", "VBZ", ""),
    ("happy", "JJ", "happy"),
    ("quickly", "RB", "quick"),
    ("was", "VBD", "be"),
    ("the", "DT", "the"),
    ("support", "NN", "support"),
    ("hell", None, "hell"),
    ("tea", "NN", "green tea"),
    ("ice cream", "NN", "ice cream"),
    ("box", "NN", "box"),
    ("wolf", "NN", "wolf"),
    ("hop", "VB", "hop"),
    ("hope", "VB", "hope"),
]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    texts = EDGE_CASE_TEXTS + [_random_text(rng) for _ in range(400)]
    posts = [
        (3 * index - 30, rng.choice(AUTHORS), text, _random_post_time(rng))
        for index, text in enumerate(texts)
    ]
    original_posts = [post for post in posts if post[1] and post[2]][:30]
    for post_id, author, text, posted_at in original_posts:
        repost = f"RT @{author}: {text}"
        posts.append((post_id + 1, "bob", repost, posted_at))
        posts.append(
            (post_id + 2, author, f"RT @bob: {repost[: post_id % 20]}…", posted_at)
        )
    sentiments = ["negative", "neutral", "positive", "Positive", None]
    return {
        "posts": posts,
        "documents": [
            (n, text, None, "web", None) for n, text in enumerate(texts[:40])
        ],
        "post_labels": [
            (post_id, rng.choice(sentiments)) for post_id in range(-30, 1500, 2)
        ],
        "topic_records": _random_records(rng),
        "tagged_sentences": _random_sentences(rng),
        "lexicon": LEXICON,
        "inflections": [
            ("leaves", "n", "leaf"),
            ("leaves", "n", "leave"),
            ("leaves", "v", "leave"),
            ("trains", "n", "train"),
            ("trains", "n", "train"),
            ("walked", "v", "walk"),
        ],
        "stop_words": [
            *((word, "english") for word in (*ENGLISH_STOPWORDS, "the")),
            *(
                (word, "social")
                for word in ("the", "and", "lol", "padded", "text", "coffee")
            ),
            ("coffee", "other"),
        ],
        "slang_rules": [
            ("gr8", "great"),
            ("2day", "today"),
            ("b4", "before gr8"),
            ("brb", ""),
            ("lol", None),
            ("LOL", "never used"),
            ("ann", "a name"),
            (", ", "not a word"),
        ],
        "saved_searches": list(enumerate(PHRASES)),
    }


def _random_text(rng: random.Random) -> str:
    length = rng.randint(1, 9)
    fragments = (
        rng.choice(rng.choice([COMMON_WORDS, EDGE_CASE_FRAGMENTS]))
        for _ in range(length)
    )
    return "".join(fragment + rng.choice(SEPARATORS) for fragment in fragments)


def _random_post_time(rng: random.Random) -> datetime | None:
    midnight = at_minute(24 * 60 * rng.choice([0, 1, 2, 3, 9, 30]))
    timestamp = midnight + timedelta(microseconds=rng.choice([-1, 0, 1999, 5 * 10**10]))
    return rng.choice(
        [timestamp] * 12 + [None, datetime(1969, 12, 31, 23, 59, 59, 999_500)]
    )


def _random_records(rng: random.Random) -> list[tuple]:
    """Generate records on or near half-hour boundaries so time gaps often equal a threshold."""
    payloads = BAD_PAYLOADS + [_payload(rng, text) for text in EDGE_CASE_TEXTS]
    for _ in range(500):
        prefix = rng.choice(["", "@ann ", "@bob ", "#tea "])
        payloads.append(_payload(rng, prefix + _random_text(rng)))
    rng.shuffle(payloads)
    payloads += rng.sample(payloads[-60:], 20)

    records, offsets = [], {0: -70, 1: 0, 5: 2**40}
    for index, payload in enumerate(payloads):
        partition = rng.choice([0, 0, 0, 1, 5])
        offsets[partition] += rng.choice([1] * 20 + [2, 700])
        delay = rng.choice([0] * 12 + [10, 30, 60, 24 * 60, 30 * 60])
        jitter = timedelta(microseconds=rng.choice([0, 0, 0, 1, -1]))
        timestamp = (
            at_minute(index // 24 * 120 + rng.choice([0, 30, 60]) - delay) + jitter
        )
        key = RECORD_KEYS[index % len(RECORD_KEYS)] if partition != 5 else None
        records.append(
            (offsets[partition], partition, "posts", key, payload, timestamp, 0)
        )
    return records + rng.sample(records, 30) + [records[100]] * 40


def _payload(rng: random.Random, text: str | None) -> bytes:
    post = {"author_id": rng.choice(AUTHORS), "text": text}
    return json.dumps(post, ensure_ascii=rng.random() < 0.5).encode()


def _random_sentences(rng: random.Random) -> list[tuple]:
    first_tokens = [("the", "DT"), ("We", "PRP"), (None, "DT"), ("", None), None]
    sentences = [None, [], [None], [("tie", "NN"), ("tie", "VB")] * 2, [("rare", "JJ")]]
    for _ in range(60):
        first_token = rng.choice(first_tokens)
        tag = "NNS" if first_token == ("the", "DT") else "VBZ"
        sentences.append(
            [first_token, (rng.choice(["leaves", "trains", "hell", "new!"]), tag)]
        )
    return list(enumerate(sentences, start=-2))
