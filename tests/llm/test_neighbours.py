import math

import numpy as np
import pytest

from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_rows_equal, create_df, rows
from wordwash.llm import NeighbourIndex, neighbours, queries
from wordwash.llm.binary_codes import (
    TABLES,
    IndexCell,
    BinaryQuantizer,
    hamming_distance,
    code_substring,
    table_radii,
)

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def table(spark, matrix):
    return create_df(
        spark, list(enumerate(matrix.tolist())), VECTOR_SCHEMA
    ).repartition(3)


def brute_force_knn(matrix, query_ids, k):
    for query_id in query_ids:
        scores = (matrix * matrix[query_id]).sum(axis=1)
        top_k = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ][:k]
        yield from (
            (query_id, rank, vec_id, float(scores[vec_id]))
            for rank, vec_id in enumerate(top_k, 1)
        )


def recall(actual, matrix, k):
    actual = rows(actual)
    expected = list(brute_force_knn(matrix, range(0, len(matrix), 20), k))
    assert sorted(row[:2] for row in actual) == [row[:2] for row in expected]
    assert all(
        score == pytest.approx(matrix[q] @ matrix[v], rel=1e-12)
        for q, _, v, score in actual
    )
    return len({row[::2] for row in actual} & {row[::2] for row in expected}) / len(
        expected
    )


@pytest.mark.parametrize("radius", [0, 2, 7, 13, 26, 64])
@pytest.mark.parametrize("prefix_bits", [0, 3, 16])
def test_probing_finds_each_code_within_radius_exactly_once(radius, prefix_bits):
    rng = np.random.default_rng(radius)
    query_code = int(rng.integers(-(2**63), 2**63))
    flip_mask = rng.random((150, 64)) < np.linspace(0, 0.75, 150)[:, None] ** 2
    codes = np.packbits(flip_mask, axis=1).view(np.int64).ravel() ^ query_code
    matches = []
    for table_id, table_radius in zip(range(TABLES), table_radii(radius)):
        prefixes = code_substring(codes, table_id) >> (16 - prefix_bits)
        for prefix in set(prefixes.tolist()):
            if (
                prefix ^ code_substring(query_code, table_id) >> (16 - prefix_bits)
            ).bit_count() <= table_radius:
                members = np.flatnonzero(prefixes == prefix)
                cell = IndexCell(codes[members], table_id, prefix_bits, radius)
                matches += members[cell.probe(query_code)].tolist()
    assert (
        sorted(matches)
        == np.flatnonzero(hamming_distance(codes, query_code) <= radius).tolist()
    )


def test_learned_rotation_quantizes_better_than_random_rotation():
    rng = np.random.default_rng(0)
    points = rng.choice(rng.normal(size=(20, 63)), 2_000) + rng.normal(
        0, 0.3, (2_000, 63)
    )
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    quantizer = BinaryQuantizer.fit(points, 1.0, seed=0)
    centred = np.pad(points, ((0, 0), (0, 1))) - quantizer.centre
    random_rotation = np.linalg.qr(rng.normal(size=(64, 64)))[0]
    assert quantizer.rotation.T @ quantizer.rotation == pytest.approx(
        np.eye(64), abs=1e-9
    )
    assert (
        np.abs(centred @ quantizer.rotation).mean()
        > 1.1 * np.abs(centred @ random_rotation).mean()
    )


def test_recall_with_varying_norms_data_skew_and_many_cells(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "VALUES_PER_CELL", 200 * 24)
    rng = np.random.default_rng(1)
    matrix = rng.choice(rng.normal(size=(30, 24)), 3_000) + rng.normal(
        1, 0.4, (3_000, 24)
    )
    matrix *= rng.uniform(0.5, 2, (3_000, 1))
    matrix[::3] = 1.5 * matrix[0]
    vectors_df = table(spark, matrix)
    index = NeighbourIndex.build(vectors_df, sample_size=500)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    assert index.size == 3_000
    actual_recall = recall(index.search(queries_df, k=10), matrix, 10)
    recall_curve = index.measure_recall(queries_df, k=10)
    assert actual_recall >= 0.97 and actual_recall == pytest.approx(
        recall_curve[recall_curve >= 0.97][0]
    )


def test_radius_expands_until_each_query_has_k_neighbours(spark):
    matrix = np.random.default_rng(2).normal(size=(200, 100))
    vectors_df = table(spark, matrix)
    index = NeighbourIndex.build(vectors_df)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    assert recall(index.search(queries_df, k=5, radius=16), matrix, 5) > 0
    assert recall(index.search(queries_df, k=5, radius=64), matrix, 5) == 1


def test_edge_cases(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (3, [-1.0]),
        (3, [-1.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    invalid_rows = [*enumerate(invalid_vectors, 10), (None, [5.0, 5.0])]
    vectors_df = with_conflicting_columns(
        create_df(spark, valid_rows + invalid_rows, VECTOR_SCHEMA)
    )
    expected = brute_force_knn(
        np.array([[1.0, 0], [2, 1], [2, 1], [-1, 0]]), range(4), 20
    )
    assert_rows_equal(
        NeighbourIndex.build(vectors_df).search(vectors_df), list(expected)
    )


def test_search_is_empty_without_candidates_or_queries(spark):
    single_row_df = create_df(spark, [(0, [1.0])], VECTOR_SCHEMA)
    empty_df = create_df(spark, [], VECTOR_SCHEMA)
    index = NeighbourIndex.build(single_row_df)
    assert rows(NeighbourIndex.build(empty_df).search(single_row_df)) == []
    assert rows(index.search(single_row_df)) == rows(index.search(empty_df)) == []


def test_job_meets_recall_target(spark, large):
    vectors_df = queries.read(spark, large.path, "embeddings").select(
        "vec_id", "embedding"
    )
    matrix = np.array([vector for _, vector in sorted(rows(vectors_df))])
    assert recall(queries.search_embeddings(spark, large.path), matrix, 20) >= 0.95
