"""Train and apply fixed-size models on sparse rows.

A sparse row has the array columns ``buckets`` and ``amounts``. Words are hashed into buckets, so
the model, a components x buckets matrix, has the same size for any vocabulary and is safe to
broadcast. Each pass shuffles only one partial matrix per task, never the rows themselves.
"""

import logging
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordwash.models import kernels
from wordwash.operators.execution import evaluate_once


def hash_bucket(num_buckets: int, *cols: Column | str) -> Column:
    """Hash the given columns into one of ``num_buckets`` buckets."""
    return F.pmod(F.xxhash64(*cols), F.lit(num_buckets)).cast("int")


def to_sparse_rows(entries: DataFrame, key: str) -> DataFrame:
    """Aggregate ``key, bucket, amount`` into one sparse row per key, summing amounts per bucket."""
    return (
        entries.groupBy(key, "bucket")
        .agg(F.sum("amount").alias("amount"))
        .groupBy(key)
        .agg(
            F.sort_array(F.collect_list(F.struct("bucket", "amount"))).alias("entries")
        )
        .selectExpr(key, "entries.bucket AS buckets", "entries.amount AS amounts")
    )


def weighted_sums(
    rows: DataFrame, weights: np.ndarray, assignment_fn: kernels.AssignmentFn
) -> np.ndarray:
    """Score rows against ``weights`` and return their assignment-weighted sum per component."""
    broadcast_weights = rows.sparkSession.sparkContext.broadcast(
        weights.astype(np.float32)
    )
    reduce_partition = kernels.sum_by_share
    sum_exprs = ", ".join(
        f"sum(sums[{component}])" for component in range(len(weights))
    )
    try:
        sums = (
            rows.select("buckets", "amounts")
            .mapInArrow(
                lambda batches: reduce_partition(
                    batches, broadcast_weights.value, assignment_fn
                ),
                "bucket int, sums array<double>",
            )
            .groupBy("bucket")
            .agg(F.expr(f"array({sum_exprs})").alias("sums"))
        )
        return from_table(sums, weights.shape)
    finally:
        broadcast_weights.destroy()


def fit_until_converged(
    rows: DataFrame,
    initial_sums: np.ndarray,
    weight_fn: Callable[[np.ndarray], np.ndarray],
    assignment_fn: kernels.AssignmentFn,
    tolerance: float,
    max_iterations: int = 200,
) -> np.ndarray:
    """Iterate :func:`weighted_sums` until the fraction of mass reassigned is within ``tolerance``.

    Just after random initialization the delta is also small but growing, so convergence further
    requires that it has not increased since the previous iteration.
    """
    sums = weighted_sums(rows, weight_fn(initial_sums), assignment_fn)
    prev_delta = 0.0
    for _ in range(1, max_iterations):
        prev_sums = sums
        sums = weighted_sums(rows, weight_fn(sums), assignment_fn)
        delta = np.abs(sums - prev_sums).sum() / 2
        if delta <= min(tolerance * sums.sum(), prev_delta):
            return sums
        prev_delta = delta
    logging.getLogger(__name__).warning(
        "the fit has not converged in %d passes", max_iterations
    )
    return sums


def with_scores(
    rows: DataFrame, weights: np.ndarray, output_col: str = "scores"
) -> DataFrame:
    """Add an array column of each row's dot products with the components of ``weights``."""
    broadcast_weights = rows.sparkSession.sparkContext.broadcast(
        weights.astype(np.float32)
    )
    make_batch = kernels.SparseBatch
    to_lists = kernels.to_lists

    @F.arrow_udf("array<double>")
    def compute_scores(buckets: pa.Array, amounts: pa.Array) -> pa.Array:
        return to_lists(make_batch(buckets, amounts).scores(broadcast_weights.value))

    return evaluate_once(rows, output_col, compute_scores("buckets", "amounts"))


def best_component(scores: Column) -> Column:
    """Return the 0-based index of the highest score, taking the first on ties."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def to_table(sums: np.ndarray) -> pa.Table:
    """Convert a matrix to a ``bucket, sums`` table for storage, omitting all-zero buckets."""
    used_buckets = np.flatnonzero(sums.any(axis=0))
    return pa.table(
        {
            "bucket": used_buckets.astype(np.int32),
            "sums": kernels.to_lists(sums.T[used_buckets]),
        }
    )


def from_table(df: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """Collect a ``bucket, sums`` table into a dense matrix of the given shape."""
    table = df.toArrow()
    matrix = np.zeros(shape)
    if len(table):
        matrix[:, table["bucket"].to_numpy()] = kernels.to_matrix(
            table["sums"].combine_chunks()
        ).T
    return matrix
