"""Compare two DataFrames by key, splitting skewed keys into blocks that fit in a task."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordwash.operators.execution import Materializer, prepare_join_side


def compare_in_tiles(
    left: DataFrame,
    right: DataFrame,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    block_capacity: int,
    materializer: Materializer,
) -> DataFrame:
    """Apply ``compare`` to block pairs, covering each left/right row pair in a cell exactly once.

    Both inputs need the columns ``cell`` (the join key), ``id`` and ``weight``. Each side of a cell
    is hash-partitioned by ``id`` into blocks with a total weight of about ``block_capacity``. Each
    call receives one block from each side, so it can compare them as matrices and emit only the
    relevant rows. Cells present on only one side are skipped.
    """
    weights = left.select(
        "cell", F.col("weight").alias("left"), F.lit(0).alias("right")
    ).union(right.select("cell", F.lit(0), "weight"))
    block_counts = weights.groupBy("cell").agg(
        *(
            F.ceil(F.sum(side) / block_capacity).alias(f"{side}_blocks")
            for side in ("left", "right")
        )
    )
    block_counts = prepare_join_side(
        block_counts.filter("left_blocks > 0 AND right_blocks > 0"), materializer
    )

    def group_by_tile(df: DataFrame, left_block: Column, right_block: Column):
        with_blocks = df.join(block_counts, "cell").select(
            *(F.col(name).alias(name) for name in df.columns),
            left_block.alias("left_block"),
            right_block.alias("right_block"),
        )
        return with_blocks.groupBy("cell", "left_block", "right_block")

    return (
        group_by_tile(left, _hash_block("left_blocks"), _explode_blocks("right_blocks"))
        .cogroup(
            group_by_tile(
                right, _explode_blocks("left_blocks"), _hash_block("right_blocks")
            )
        )
        .applyInArrow(compare, schema)
    )


def _hash_block(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("id"), F.col(block_count_col))


def _explode_blocks(block_count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(block_count_col) - 1))
