"""Approximate maximum inner product search using multi-index hashing.

Each vector is quantized to a binary code, and each substring of the code has its own hash table.
The tables are partitioned into cells by substring prefix, and a query is routed only to the cells
it probes. Probing finds every code within a Hamming radius; the corresponding vectors are then
reranked by exact inner product.
"""

import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordwash.functions.arrays import long_array
from wordwash.llm.binary_codes import (
    CODE_BITS,
    SUBSTRING_BITS,
    TABLES,
    IndexCell,
    BinaryQuantizer,
    hamming_distance,
    bit_flip_masks,
    table_radii,
)
from wordwash.models.kernels import to_matrix
from wordwash.operators.execution import Materializer, materialize, temporary_tables
from wordwash.operators.ordering import top_per_group
from wordwash.operators.tiles import compare_in_tiles

# Approximate number of vector components per task, for the index and the queries each.
VALUES_PER_CELL = 1 << 21

_ROWS_PER_PRODUCT = 4096
_FOUND = pa.schema(
    {"query_id": "int64", "vec_id": "int64", "score": "float64", "bits": "int8"}
)
_FOUND_DDL = "query_id long, vec_id long, score double, bits byte"


@dataclass(frozen=True)
class NeighbourIndex:
    """An index of binary-quantized vectors built from a ``vec_id, embedding`` table.

    Rows are skipped, both as candidates and as queries, if their id or vector is null, or the
    vector is all zeros or has a null or non-finite component. Short vectors are zero-padded. Rows
    with the same id are deduplicated to the vector that sorts last. Other columns are ignored.
    """

    items: DataFrame
    size: int
    width: int
    coder: BinaryQuantizer | None

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        sample_size: int = 10_000,
        seed: int = 0,
        keep: Materializer = materialize,
    ) -> Self:
        """Fit the quantizer's rotation on at most ``sample_size`` vectors and encode all vectors."""
        with temporary_tables(vectors.sparkSession) as set_aside:
            items = set_aside(_clean_vectors(vectors))
            squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x)
            size, width, max_norm = items.agg(
                F.count("*"), F.max(F.array_size("vector")), F.sqrt(F.max(squared_norm))
            ).first()
            if not size:
                return cls(keep(items), 0, 0, None)
            sample = _sample_rows(
                _resize_vectors(items, width), sample_size, size, seed
            )
            quantizer = BinaryQuantizer.fit(_vector_matrix(sample), max_norm, seed)
            return cls(
                keep(_with_binary_codes(items, width, quantizer.item_codes)),
                size,
                width,
                quantizer,
            )

    def search(
        self,
        queries: DataFrame,
        k: int = 20,
        radius: int | None = None,
        recall: float = 0.97,
        sample_size: int = 256,
    ) -> DataFrame:
        """Return up to ``k`` top matches per query, as ``query_id, rank, vec_id, score``.

        Scores are exact inner products in double precision, with ties broken by the smaller id. A
        query never matches the vector with its own id. If ``radius`` is unset, the smallest radius
        that achieves ``recall`` on ``sample_size`` queries is used; see :meth:`measure_recall`.
        Queries with fewer than ``k`` matches are retried with a larger radius.
        """
        spark = queries.sparkSession
        if not self.size:
            return spark.createDataFrame(
                [], "query_id long, rank int, vec_id long, score double"
            )
        with temporary_tables(spark) as set_aside:
            pending_queries = set_aside(self._coded_queries(queries))
            if radius is None:
                recalls = self._recalls(pending_queries, k, sample_size)
                radius = int(np.searchsorted(recalls, recall))
                logging.getLogger(__name__).info(
                    "radius %d, recall %.3f", radius, recalls[radius]
                )
            results, radius_step = [], TABLES
            radius = radius if self.size > k + 1 else CODE_BITS
            while True:
                matches = set_aside(
                    _top_k_per_query(
                        self._within(pending_queries, radius, k, set_aside), k
                    )
                )
                completed_ids = matches.filter(F.col("rank") == k).select(
                    F.col("query_id").alias("id")
                )
                pending_queries = set_aside(
                    pending_queries.join(completed_ids, "id", "left_anti")
                )
                if radius >= CODE_BITS or pending_queries.isEmpty():
                    results = reduce(DataFrame.unionByName, results, matches)
                    return materialize(
                        results.select("query_id", "rank", "vec_id", "score")
                    )
                results.append(
                    matches.join(
                        completed_ids.toDF("query_id"), "query_id", "left_semi"
                    )
                )
                radius, radius_step = (
                    min(radius + radius_step, CODE_BITS),
                    2 * radius_step,
                )

    def measure_recall(
        self, queries: DataFrame, k: int = 20, sample_size: int = 256
    ) -> np.ndarray:
        """Estimate recall@k for each Hamming radius, starting from 0.

        The ground truth comes from a brute-force search for at most ``sample_size`` queries.
        """
        if not self.size:
            return np.ones(CODE_BITS + 1)
        return self._recalls(self._coded_queries(queries), k, sample_size)

    def _coded_queries(self, queries: DataFrame) -> DataFrame:
        return _with_binary_codes(
            _clean_vectors(queries), self.width, self.coder.query_codes
        )

    def _recalls(self, queries: DataFrame, k: int, sample_size: int) -> np.ndarray:
        sample = _sample_rows(queries, sample_size, queries.count(), seed=0)
        exact_results = self.items.mapInArrow(
            lambda batches: _scan(sample, batches, k), _FOUND_DDL
        )
        counts = np.zeros(CODE_BITS + 1)
        for distance, count in (
            _top_k_per_query(exact_results, k).groupBy("bits").count().collect()
        ):
            counts[distance] = count
        return (
            np.cumsum(counts) / counts.sum() if counts.any() else np.ones(CODE_BITS + 1)
        )

    def _within(
        self, queries: DataFrame, radius: int, k: int, set_aside: Materializer
    ) -> DataFrame:
        """Return each query's top ``k`` matches within the radius from every cell it probes."""
        capacity = max(1, VALUES_PER_CELL // self.width)
        prefix_bits = min(
            SUBSTRING_BITS, max(0, math.ceil(math.log2(self.size / capacity)))
        )

        def get_cell_ids(table: int, table_radius: int) -> Column:
            prefix_shift = (table + 1) * SUBSTRING_BITS - prefix_bits
            prefix = F.shiftright("code", prefix_shift).bitwiseAND(
                (1 << prefix_bits) - 1
            )
            masks = long_array(bit_flip_masks(prefix_bits, table_radius).tolist())
            return F.transform(
                masks, lambda mask: prefix.bitwiseXOR(mask) * TABLES + table
            )

        def assign_cells(rows: DataFrame, radii: list[int]) -> DataFrame:
            cells_per_table = (
                get_cell_ids(table, table_radius)
                for table, table_radius in enumerate(radii)
            )
            return rows.withColumns(
                {"cell": F.explode(F.concat(*cells_per_table)), "weight": F.lit(1)}
            )

        return compare_in_tiles(
            assign_cells(queries, table_radii(radius)),
            assign_cells(self.items, [0] * TABLES),
            lambda tile_queries, tile_items: _search_cell(
                tile_queries, tile_items, prefix_bits, radius, k
            ),
            _FOUND_DDL,
            capacity,
            set_aside,
        )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    return (
        vectors.filter(
            F.col("vec_id").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
        )
        .groupBy(F.col("vec_id").cast("long").alias("id"))
        .agg(F.max(vector).alias("vector"))
    )


def _resize_vectors(rows: DataFrame, width: int) -> DataFrame:
    """Zero-pad or truncate vectors to ``width``; extra components would only be multiplied by 0."""
    padding = F.array_repeat(F.lit(0.0), width - F.array_size("vector"))
    return rows.withColumn("vector", F.slice(F.concat("vector", padding), 1, width))


def _with_binary_codes(
    rows: DataFrame, width: int, encode: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    @F.arrow_udf("long")
    def encode_vectors(vectors: pa.Array) -> pa.Array:
        return pa.array(encode(to_matrix(vectors).reshape(-1, width)))

    return _resize_vectors(rows, width).withColumn("code", encode_vectors("vector"))


def _sample_rows(rows: DataFrame, sample_size: int, count: int, seed: int) -> pa.Table:
    random_key = F.shiftrightunsigned(F.xxhash64(F.lit(str(seed)), "id"), 11) / (
        1 << 53
    )
    return (
        rows.filter(random_key * count < 1.5 * sample_size)
        .orderBy(random_key)
        .limit(sample_size)
        .toArrow()
    )


def _top_k_per_query(matches: DataFrame, k: int) -> DataFrame:
    return top_per_group(matches, ["query_id"], [F.desc("score"), "vec_id"], k)


def _vector_matrix(rows: pa.Table) -> np.ndarray:
    return to_matrix(rows["vector"].combine_chunks())


def _scan(
    queries: pa.Table, batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_PRODUCT):
            items = pa.table(batch.slice(start, _ROWS_PER_PRODUCT))
            all_indices = np.arange(len(items))
            yield from _rank_candidates(
                queries, items, lambda _, rows=all_indices: rows, k
            ).to_batches()


def _search_cell(
    queries: pa.Table, items: pa.Table, prefix_bits: int, radius: int, k: int
) -> pa.Table:
    if not len(queries) or not len(items):
        return _FOUND.empty_table()
    cell = IndexCell(
        items["code"].to_numpy(), items["cell"][0].as_py() % TABLES, prefix_bits, radius
    )
    return _rank_candidates(queries, items, cell.probe, k)


def _rank_candidates(
    queries: pa.Table,
    items: pa.Table,
    get_candidates: Callable[[int], np.ndarray],
    k: int,
) -> pa.Table:
    """Return each query's top ``k`` among the rows that ``get_candidates`` selects for its code."""
    ids = items["id"].to_numpy()
    codes = items["code"].to_numpy()
    vectors = _vector_matrix(items)
    results = []
    for query_id, query_code, query_vector in zip(
        queries["id"].to_pylist(), queries["code"].to_pylist(), _vector_matrix(queries)
    ):
        rows = get_candidates(query_code)
        rows = rows[ids[rows] != query_id]
        # Unlike a matrix product, einsum sums every row in the same order, so equal vectors tie.
        scores = np.einsum("ij,j->i", vectors[rows], query_vector)
        if len(rows) > k:
            is_top_k = scores >= np.partition(scores, -k)[-k]
            rows, scores = rows[is_top_k], scores[is_top_k]
        top_indices = np.lexsort((ids[rows], -scores))[:k]
        rows = rows[top_indices]
        distances = hamming_distance(codes[rows], query_code)
        results.append(
            (np.full(len(rows), query_id), ids[rows], scores[top_indices], distances)
        )
    if not results:
        return _FOUND.empty_table()
    return pa.table([np.concatenate(chunks) for chunks in zip(*results)], schema=_FOUND)
