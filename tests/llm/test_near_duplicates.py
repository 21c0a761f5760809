import random
import re
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    replace_random_words,
    prose,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, rows
from wordwash.llm import (
    drop_near_duplicates,
    near_duplicate_groups,
    near_duplicates,
    queries,
)
from wordwash.llm.minhash import CirculantMinHash, shingle_sets
from wordwash.operators import execution


def shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_groups(docs, width):
    doc_shingles = {doc_id: shingles(text, width) for doc_id, text in docs}
    groups = {doc_id: {doc_id} for doc_id in doc_shingles}
    for left, right in combinations(doc_shingles, 2):
        if doc_shingles[left] and 100 * len(
            doc_shingles[left] & doc_shingles[right]
        ) >= 80 * len(doc_shingles[left] | doc_shingles[right]):
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (
            doc_id,
            len(doc_shingles[doc_id]),
            min(groups[doc_id]),
            doc_id == min(groups[doc_id]),
        )
        for doc_id in doc_shingles
    ]


def make_near_duplicate_corpus():
    """Build near-threshold copies, a transitive chain, a shared passage, and pairs among non-matches."""
    base_text, passage = prose(1, 120), prose(2, 100)
    texts = [replace_random_words(base_text, seed, seed % 6) for seed in range(150)]
    texts.append(prose(3, 100))
    for seed in range(25):
        texts.append(replace_random_words(texts[-1], 200 + seed, 2))
    texts += [f"{passage} {prose(300 + seed, 20)}" for seed in range(120)]
    texts += [f"{passage} {prose(300 + seed, 20)} more" for seed in range(0, 120, 3)]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.text("aAbÉé \t\n\x0b\xa0\x1c", max_size=30), min_size=1),
    st.integers(1, 5),
)
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    hashed = [set(hashes.tolist()) for hashes in shingle_sets(pa.array(texts), width)]
    exact = [shingles(text, width) for text in texts]
    for i, j in product(range(len(texts)), repeat=2):
        assert len(hashed[i] & hashed[j]) == len(exact[i] & exact[j])


def test_signature_uses_circular_shifts_of_one_permutation():
    hasher = CirculantMinHash(20, seed=3, universe=16)
    members = np.array([2, 3, 11])
    permuted = hasher.scatter[members]
    expected = [np.roll(hasher.shifted, -shift)[permuted].min() for shift in range(20)]
    assert hasher.signatures([members]).tolist() == [expected]


def test_signature_agreement_estimates_jaccard_similarity():
    sets = [np.arange(3_000), np.arange(1_000, 4_000)]
    left_signature, right_signature = CirculantMinHash(2_000, seed=0).signatures(sets)
    assert (left_signature == right_signature).mean() == pytest.approx(0.5, abs=0.04)


def test_groups_match_brute_force(spark):
    docs = make_near_duplicate_corpus()
    assert_rows_equal(
        near_duplicate_groups(create_texts_df(spark, docs)), brute_force_groups(docs, 5)
    )


def test_small_tiles_find_all_edges_without_leader_pruning(spark, monkeypatch):
    # Assign every document a nonexistent leader so that no pairs are resolved early.
    monkeypatch.setattr(
        near_duplicates,
        "_followers",
        lambda signatures_df, _: signatures_df.selectExpr(
            "doc_id", "-1L AS leader", "true AS in_crowd"
        ),
    )
    monkeypatch.setattr(near_duplicates, "SHINGLES_PER_TILE", 3_000)
    monkeypatch.setattr(execution, "MAX_BROADCAST_FILE_BYTES", 0)
    docs = make_near_duplicate_corpus()
    assert_rows_equal(
        near_duplicate_groups(create_texts_df(spark, docs)), brute_force_groups(docs, 5)
    )


EDGE_CASE_DOCS = [
    *[(0, None), (1, ""), (2, " \n"), (3, " \n")],
    *[(4, "Two words"), (5, "two\tWORDS"), (6, "two words more")],
    # A Jaccard similarity of 4/5 exactly meets the threshold; 3/4 does not.
    *[(7, "a b c d e f g"), (8, "a b c d e f g h"), (9, "a b c d e f")],
    *[(10, prose(10, 100_000)), (11, replace_random_words(prose(10, 100_000), 0, 50))],
    *[
        (12, "a repeated row"),
        (12, "a repeated row"),
        (13, "one id"),
        (13, "with two texts"),
    ],
    (None, "two words"),
]


def test_edge_cases(spark):
    groups_df = near_duplicate_groups(
        with_conflicting_columns(create_texts_df(spark, EDGE_CASE_DOCS)), width=4
    )
    canonical_ids = {5: 4, 8: 7, 11: 10}
    expected = [
        (i, len(shingles(text, 4)), canonical_ids.get(i, i), i not in canonical_ids)
        for i, text in EDGE_CASE_DOCS
    ]
    assert_rows_equal(groups_df, expected)


def test_keeps_one_unmodified_row_per_group(spark):
    docs_df = with_conflicting_columns(create_texts_df(spark, EDGE_CASE_DOCS))
    deduped_df = drop_near_duplicates(docs_df, width=4)
    assert deduped_df.columns == docs_df.columns
    expected = [
        row
        for row in dict.fromkeys(EDGE_CASE_DOCS)
        if row[0] not in (5, 8, 11) and row != EDGE_CASE_DOCS[-2]
    ]
    assert_rows_equal(
        deduped_df.select("doc_id", "text", "kept"),
        [(*row, "mine") for row in expected],
    )


def test_empty_input(spark):
    assert rows(drop_near_duplicates(create_texts_df(spark, []))) == []


def test_job_matches_reference_sql(spark, medium):
    groups_df = queries.group_near_duplicates(spark, medium.path)
    assert_rows_equal(groups_df, medium.sql(queries.NEAR_DUPLICATE_GROUPS_SQL))
