import random
from functools import reduce

import pytest
import xxhash

from tests.llm.corpora import (
    assert_native_plan,
    replace_random_words,
    prose,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import create_df, get_physical_plan, rows
from wordwash.llm import fingerprint_documents, likeness, shared_passages, winnow
from wordwash.llm.winnowing import format_fingerprint


def gram_hash(tokens):
    """Compute a k-gram's cyclic polynomial hash from scratch, without rolling updates."""

    def update_hash(acc, token):
        return (acc << 1 | acc >> 63) % 2**64 ^ xxhash.xxh64_intdigest(
            token.encode(), 42
        )

    return (reduce(update_hash, tokens, 0) + 2**63) % 2**64 - 2**63


def brute_force_fingerprint(text, k, window):
    def sliding_windows(values, size):
        return [
            values[i : i + size]
            for i in range(max(len(values) - size + 1, bool(values)))
        ]

    grams = list(
        enumerate(map(gram_hash, sliding_windows((text or "").lower().split(), k)))
    )
    return sorted(
        {
            min(span, key=lambda gram: (gram[1], -gram[0]))
            for span in sliding_windows(grams, window)
        }
    )


def compute_fingerprints(spark, texts, **options):
    result = fingerprint_documents(
        with_conflicting_columns(create_texts_df(spark, enumerate(texts))), **options
    )
    sorted_rows = sorted(
        rows(result.select("doc_id", "fingerprint")), key=lambda row: row[0]
    )
    return [
        [(entry["position"], entry["hash"]) for entry in entries]
        for _, entries in sorted_rows
    ]


@pytest.mark.parametrize("k, window", [(4, 6), (1, 1), (2, 20), (20, 3)])
def test_fingerprints_equal_brute_force(spark, k, window):
    rng = random.Random(0)
    texts = [None, "", " \n", "One", "same " * 40, prose(0, 20_000), *[prose(1, 9)] * 2]
    texts += [" ".join(rng.choices("aAb", k=size)) for size in range(50)]
    expected = [brute_force_fingerprint(text, k, window) for text in texts]
    assert compute_fingerprints(spark, texts, k=k, window=window) == expected


def test_hash_ties_select_rightmost_position(spark):
    (fingerprint,) = compute_fingerprints(spark, ["x " * 6], k=2, window=3)
    assert [position for position, _ in fingerprint] == [2, 3, 4]


def test_unspaced_scripts_are_tokenized_by_character(spark):
    unspaced, spaced = compute_fingerprints(
        spark, ["ab一二三四五六七八九十", "ab 一 二 三 四 五 六 七 八 九 十"]
    )
    assert (
        unspaced
        == spaced
        == brute_force_fingerprint("ab 一 二 三 四 五 六 七 八 九 十", 4, 6)
    )


def test_fingerprint_similarity(spark):
    text = prose(0, 400)
    pairs = [
        (text, text.upper()),
        (text, replace_random_words(text, 0, 5)),
        (text, prose(1, 400)),
        (text, None),
    ]
    pairs = create_df(spark, [*pairs, ("", None)], "one string, other string")
    scores = rows(pairs.select(likeness(winnow("one"), winnow("other"))))
    duplicate, near_duplicate, *others = (score for (score,) in scores)
    assert duplicate == 1 and 0.7 < near_duplicate < 1 and others == [0, 0, 1]


def test_locates_shared_passages_at_guarantee_threshold(spark):
    source = prose(0, 1_000).split()
    copies = [
        (n, " ".join([prose(n, n), *source[9 * n : 9 * n + 9], prose(1_000 + n, 30)]))
        for n in range(1, 60)
    ]
    too_short = [
        (n, " ".join([prose(n, 20), *source[n : n + 3], "end"]))
        for n in range(100, 160)
    ]
    edge_cases = [copies[0], (None, " ".join(source)), (200, None)]
    docs = create_texts_df(
        spark, [(0, " ".join(source)), *copies, *too_short, *edge_cases]
    )
    passages = sorted(rows(shared_passages(with_conflicting_columns(docs))))
    assert [row[0] for row in passages] == list(range(1, 60))
    for n, first, last, _, source_id, source_token in passages:
        assert n <= first <= last < n + 9 and (source_id, source_token) == (
            0,
            first + 8 * n,
        )


def test_empty_input_and_shuffle_free_fingerprinting(spark):
    docs = create_df(spark, [], "doc_id long, text string")
    assert rows(shared_passages(docs)) == []
    formatted = (
        spark.range(3)
        .selectExpr("string(id) AS text")
        .select(format_fingerprint(winnow("text")))
    )
    assert_native_plan(formatted)
    assert "Exchange" not in get_physical_plan(formatted)
    assert rows(formatted)[0] == (f"0:{gram_hash(['0']) % 2**64:X}",)
