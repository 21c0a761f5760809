"""Ranking and running aggregates for groups too large for a single task."""

from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordwash.functions.arrays import long_array
from wordwash.operators.execution import Materializer, materialize

# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
_ROW_BITS = 33


class CombinableAggregate(NamedTuple):
    """An aggregate function paired with a function that merges two partial results."""

    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


MIN = CombinableAggregate(F.min, F.least)
MAX = CombinableAggregate(F.max, F.greatest)
SUM = CombinableAggregate(
    F.sum, lambda left, right: F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))
)


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with a 1-based ``rank`` column.

    For limits up to 1,000, Spark applies the group limit in each task before the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= limit)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **aggregates: tuple[CombinableAggregate, Column],
) -> DataFrame:
    """Add one column per keyword argument, aggregating all preceding rows in the group.

    ``df`` needs a ``block`` column that is non-decreasing along ``order_by`` and splits each group
    into task-sized chunks. Windows run within blocks; only one total per block is carried forward.
    """
    block_keys = [*keys, "block"]
    frame = (Window.unboundedPreceding, -1)
    preceding_rows = (
        Window.partitionBy(*block_keys).orderBy(*order_by).rowsBetween(*frame)
    )
    preceding_blocks = Window.partitionBy(*keys).orderBy("block").rowsBetween(*frame)

    total_exprs = []
    within_block_exprs = {}
    carry_exprs = []
    combined_exprs = {}
    for name, (agg, value) in aggregates.items():
        total_exprs.append(agg.aggregate(value).alias(name))
        within_block_exprs[name] = agg.aggregate(value).over(preceding_rows)
        carry_exprs.append(
            agg.aggregate(F.col(name)).over(preceding_blocks).alias(name)
        )
        combined_exprs[name] = agg.combine(F.col("_carried")[name], F.col(name))

    block_totals = df.groupBy(block_keys).agg(*total_exprs)
    carry_df = block_totals.select(
        *block_keys, F.struct(*carry_exprs).alias("_carried")
    )
    return (
        df.withColumns(within_block_exprs)
        .join(carry_df, block_keys)
        .withColumns(combined_exprs)
        .drop("_carried")
    )


def with_range_blocks(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a ``block`` column for :func:`with_running_aggregates` by range partitioning the rows.

    Range boundaries are sampled, so the result is materialized to keep them stable across retries.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn("block", F.spark_partition_id())
    )


def assign_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    materializer: Materializer = materialize,
) -> tuple[DataFrame, int]:
    """Add consecutive 0-based row numbers in sort order and return the result and its row count.

    Each task numbers its own range partition. Only one count per partition is collected.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = materializer(
        sorted_df.withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _ROW_BITS).cast("int")
    row_counts = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(
            row_counts.get(index, 0) for index in range(max(row_counts, default=0) + 1)
        ),
    ]
    row_number = long_array(offsets)[partition_id] + F.col(output_col) % (
        1 << _ROW_BITS
    )
    return indexed_df.withColumn(output_col, row_number), offsets[-1]
