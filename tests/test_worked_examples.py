"""Test jobs on small hand-computed examples covering ties, nulls and boundary values.

All posts are synthetic.
"""

from datetime import date, timedelta
from itertools import product
from math import log

import pytest

from tests.support import START_TIME, Tables, assert_rows_equal, at_minute, make_record
from wordwash.plans.catalog import JOBS

TODAY = START_TIME.date()
MINUTES_PER_DAY = 24 * 60
WORDS = ["".join(letters) for letters in product("bcd", repeat=3)]


@pytest.fixture
def run(spark, tmp_path):
    """Return a job runner taking ``(author, text, minutes)`` posts (IDs from 0) and other tables."""

    def run_job(name, posts=(), stop_words=(), **tables):
        post_rows = [
            (post_id, author, text, None if minutes is None else at_minute(minutes))
            for post_id, (author, text, minutes) in enumerate(posts)
        ]
        stop_words = [("the", "english"), *stop_words]
        input_tables = Tables.write(
            tmp_path, posts=post_rows, stop_words=stop_words, **tables
        )
        return JOBS[name](spark, input_tables.path)

    return run_job


def posts_from_texts(*texts):
    return [("ann", text, 0) for text in texts]


def test_top_words_per_day(run):
    posts = [
        *posts_from_texts(" ".join(WORDS[:20]), "zzz ZZZ"),
        ("ann", "undated", None),
        ("ann", "eve", -1),
    ]
    tied_rows = [
        (TODAY, rank, word, 1, 1 / 22) for rank, word in enumerate(WORDS[:19], 2)
    ]
    top_rows = [(TODAY, 1, "zzz", 2, 2 / 22), (TODAY - timedelta(1), 1, "eve", 1, 1.0)]
    assert_rows_equal(run("top_words_per_day", posts), top_rows + tied_rows)


def test_trending_words(run):
    earlier_posts = [
        ("ann", "old", -7 * MINUTES_PER_DAY),
        ("ann", "new", -7 * MINUTES_PER_DAY - 1),
        ("ann", "new", None),
    ]
    posts = posts_from_texts(
        "new old fresh rare", "new old fresh rare", "new new old fresh", "other", None
    )
    expected = [
        (1, "fresh", 3, 0, 3 / 4),
        (2, "new", 3, 0, 3 / 4),
        (3, "old", 3, 1, 3 / 8),
    ]
    assert_rows_equal(
        run("trending_words", earlier_posts + posts),
        [(TODAY, *row) for row in expected],
    )


def test_stopword_candidates(run):
    # With 300 posts by 40 authors, a candidate needs at least 3 posts and 2 authors.
    authors_by_word = {
        "edge": ["0", "1", None],
        "fewposts": ["0", "1"],
        "fewauthors": ["0", "0", None],
    }
    posts = [
        (author, f"{word} {word}", 0)
        for word in authors_by_word
        for author in authors_by_word[word]
    ]
    posts += [(str(i % 40), "filler", 0) for i in range(292)] + [("mute", "the", 0)]
    stop_words = [("edge", "social"), ("edge", "other"), ("edge", "other")]
    expected = [
        ("edge", 3, 2, 0.01, "other,social"),
        ("filler", 292, 40, 292 / 300, ""),
    ]
    assert_rows_equal(run("stopword_candidates", posts, stop_words), expected)


def test_bigram_collocations(run):
    posts = posts_from_texts(
        *["hot the tea"] * 5, *["hot soup"] * 4, "iced tea hot", "hot", None
    )
    assert_rows_equal(
        run("bigram_collocations", posts), [("hot", "tea", 5, 5 * 11 / (9 * 6))]
    )


def test_word_class_rollup(run):
    lexicon = [("cats", "NNS", "cat"), ("cat", "NN", None), ("odd", None, "cat")]
    posts = [("ann", "cats cat odd", 0), ("ann", "cat", None), ("ann", None, 0)]
    day = date.isoformat(TODAY)
    expected = [
        *[(day, "noun", 2, 1, 1), (day, "unknown", 1, 1, 1), (day, "all", 3, 1, 1)],
        *[("undated", "noun", 1, 1, 1), ("undated", "all", 1, 1, 1)],
        *[
            ("all", "noun", 3, 1, 2),
            ("all", "unknown", 1, 1, 1),
            ("all", "all", 4, 1, 2),
        ],
    ]
    assert_rows_equal(run("word_class_rollup", posts, lexicon=lexicon), expected)


VERBS_AND_NOUNS = [
    *[("hop", "VB", "hop"), ("hope", "VB", "hope"), ("wolf", "NN", "wolf")],
    *[("box", None, "box"), ("cat", "NN", None)],
]


def test_lexicon_gaps(run):
    posts = posts_from_texts("hoping hoping wolves wolfing boxes cats hop", None)
    expected = [("hoping", 2, "hop"), ("wolves", 1, "wolf")]
    expected += [(word, 1, None) for word in ("wolfing", "boxes", "cats")]
    assert_rows_equal(run("lexicon_gaps", posts, lexicon=VERBS_AND_NOUNS), expected)


def test_lemmatize_with_suffix_rules(run):
    lexicon = [
        *VERBS_AND_NOUNS,
        ("hoped", "JJ", ""),
        ("hops", "NNS", "hopes"),
        ("saw", "vb", None),
    ]
    inflections = [
        ("saw", "n", "s"),
        ("saw", "v", "see"),
        ("saw", "v", "sew"),
        ("hopes", "n", "wish"),
    ]
    posts = posts_from_texts(
        "hoping Wolves wolves", "hoped hops saw hopes", "the", None
    )
    result_df = run(
        "lemmatize_with_suffix_rules", posts, lexicon=lexicon, inflections=inflections
    )
    assert_rows_equal(
        result_df, [(0, "hop wolf wolf", 3), (1, "hoped hopes see wish", 0)]
    )


def test_spelling_suggestions(run):
    lexicon = [(word, None, None) for word in ("cake", "lake", "bake", "tea", "team")]
    posts = posts_from_texts("cake lake xake tea team team teax tae aet", None)
    expected = [
        ("xake", 1, "cake", 1, 2),
        ("teax", 1, "team", 2, 2),
        ("tae", 1, "tea", 1, 1),
    ]
    assert_rows_equal(run("spelling_suggestions", posts, lexicon=lexicon), expected)


def test_lexicon_refresh(run):
    tags = {
        "tie": ["VB", "NN"] * 2,
        "new": ["JJ"] * 3,
        "few": ["JJ", "JJ", None],
        "bare": ["RB"] * 3,
    }
    sentences = [(0, [(word, tag) for word in tags for tag in tags[word]]), (1, None)]
    lexicon = [
        ("tie", "VB", "tie"),
        ("few", "DT", None),
        ("bare", None, "b"),
        ("idle", "JJ", None),
    ]
    expected = [
        ("tie", "NN", "tie", 4, "update"),
        ("new", "JJ", None, 3, "insert"),
        ("few", "DT", None, 2, "keep"),
        ("bare", "RB", "b", 3, "update"),
        ("idle", "JJ", None, 0, "keep"),
    ]
    assert_rows_equal(
        run("lexicon_refresh", lexicon=lexicon, tagged_sentences=sentences), expected
    )


def test_author_profiles(run):
    posts = [("ann", "tea jam tea", -1), ("ann", "jam pie", None), ("ann", None, 0)]
    expected = [
        ("ann", 3, 2, 5, 3, "jam", 2, at_minute(-1), at_minute(0)),
        ("", 1, 0, 0, 0, None, 0, None, None),
    ]
    assert_rows_equal(
        run("author_profiles", [*posts, ("", "the", None), (None, "tea", 0)]), expected
    )


def test_author_keywords(run):
    posts = [
        *posts_from_texts(" ".join(WORDS[:5]), "zzz zzz both"),
        ("", "both", 0),
        (None, "zzz", 0),
    ]
    expected = [
        ("ann", rank, word, 1, log(2)) for rank, word in enumerate(WORDS[:4], 2)
    ]
    expected += [("ann", 1, "zzz", 2, 2 * log(2)), ("", 1, "both", 1, 0.0)]
    assert_rows_equal(run("author_keywords", [*posts, ("mute", "the", 0)]), expected)


def test_search_posts(run):
    # All twelve non-empty posts have the mean length, and eleven contain the search term.
    posts = posts_from_texts(*["tea time"] * 10, "tea tea", "cake time", None)
    searches = [(1, "The TEA tea"), (2, "the"), (3, None), (4, "absent")]
    idf = log(1 + 1.5 / 11.5)
    expected = [(1, 1, 10, idf * 4.4 / 3.2), *((1, n + 2, n, idf) for n in range(9))]
    assert_rows_equal(run("search_posts", posts, saved_searches=searches), expected)


def test_cleaning_funnel(run):
    expected = [
        ("raw", 1, 3, 1, 6, 6),
        ("features", 2, 2, 2, 4, 3),
        ("abbreviations", 3, 2, 2, 6, 4),
        ("stopwords", 4, 1, 3, 4, 3),
    ]
    assert_rows_equal(
        run("cleaning_funnel", posts_from_texts("wth Tea tea ok", "the", "@ann", None)),
        expected,
    )


def test_cleaning_steps(run):
    steps = [
        "@al wth, 2 teas? http://a.b",
        "@al wth, 2 teas? ",
        " wth, 2 teas? ",
        " wth 2 teas ",
    ]
    steps += [" wth  teas ", "wth teas", "what the hell teas", "what hell teas"]
    result_df = run("cleaning_steps", posts_from_texts(steps[0].upper(), None))
    assert_rows_equal(result_df, [(0, steps[0].upper(), *steps), (1, *[None] * 9)])


def test_lost_words(run):
    lexicon = [("tea", "NN", None), ("ok", "UH", None)]
    expected = [
        ("ok", "short", 2, "ok", False),
        ("ok☕", "mixed", 1, "ok", False),
        ("tea☕", "mixed", 1, "tea", True),
        ("чай", "foreign", 1, "", False),
    ]
    result_df = run(
        "lost_words",
        posts_from_texts("OK ok! ok☕ tea☕ чай tea 42", None),
        lexicon=lexicon,
    )
    assert_rows_equal(result_df, expected)


def test_slang_rule_usage(run):
    expected = [
        ("gr8", "great", "active", 3, 2),
        ("brb", "", "unused", 0, 0),
        ("idk", None, "undecided", 1, 1),
        ("LOL", "laugh", "unmatchable", 0, 0),
    ]
    posts = posts_from_texts("GR8 gr8, @brb", "gr8 idk LOL", None)
    assert_rows_equal(
        run("slang_rule_usage", posts, slang_rules=[row[:2] for row in expected]),
        expected,
    )


def test_partition_load(run):
    messages = [
        (0, b"bob", b"12"),
        (0, b"ann", b"345"),
        (0, None, None),
        (0, None, b""),
        (1, None, None),
    ]
    records = [
        (offset, partition, "posts", key, value, START_TIME, 0)
        for offset, (partition, key, value) in enumerate(messages)
    ]
    expected = [(0, 4, 5, 2, "ann", 0.25), (1, 1, 0, 0, None, None)]
    assert_rows_equal(run("partition_load", topic_records=records), expected)


def test_stream_reply_times(run):
    posts = [
        ("Ann", "@bob @cy @ann", 0),
        ("bob", "@ann", 0),
        ("bob", "@ANN", 60),
        ("cy", "@ann", 61),
    ]
    records = [
        make_record(offset, *post)
        for offset, post in enumerate([*posts, (None, "@ann", 1)])
    ]
    expected = [
        (0, 0, "bob", "ann", at_minute(0), at_minute(60)),
        (0, 0, "cy", "ann", at_minute(0), None),
        (0, 1, "ann", "bob", at_minute(0), None),
        (0, 2, "ann", "bob", at_minute(60), None),
        (0, 3, "ann", "cy", at_minute(61), None),
    ]
    assert_rows_equal(
        run("stream_reply_times", topic_records=records + records[:1]), expected
    )


def test_repost_origins(run):
    posts = [
        ("ann", "tea time", 5),
        ("ann", "tea time", 1),
        ("bob", "RT @ann: tea time", 1),
        ("cy", "RT @bob: RT @ann: t…", 2),
        ("di", "RT @cy: …", 3),
        ("bob", "RT @ann: tea", 9),
        ("bob", "RT @Ann: tea time", 9),
        ("ed", "RT @ann: tea time", 0),
        ("ed", "RT @ann: tea time", None),
        ("ed", "RT @ann:tea time", 9),
    ]
    matched_rows = [(2, 1, 1, 1, 3), (3, 2, 1, 2, 3), (4, 3, 1, 3, 3)]
    assert_rows_equal(
        run("repost_origins", posts),
        matched_rows + [(n, None, None, 0, 0) for n in range(5, 9)],
    )
