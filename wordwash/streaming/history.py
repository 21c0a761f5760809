"""Time range filters and offset tracking that read only the job history relevant to a batch."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordwash.functions.times import MICROS_PER_HOUR, time_bucket_index
from wordwash.sources.stored import AggregateTable

# Maximum number of ranges in a scan filter. Above this, the closest ranges are merged.
MAX_FILTER_RANGES = 64


class Hours:
    """A set of UTC hours since the Unix epoch. Its size grows with time span, not row count."""

    def __init__(self, epoch_hours: Iterable[int]):
        self.numbers = sorted(set(epoch_hours))

    @classmethod
    def of(cls, df: DataFrame, time_col: str) -> "Hours":
        """Collect the distinct hours in ``time_col``."""
        hours = df.select(
            time_bucket_index(F.col(time_col), MICROS_PER_HOUR)
        ).distinct()
        return cls(hour for (hour,) in hours.collect())

    def __bool__(self) -> bool:
        return bool(self.numbers)

    def reach(
        self, start: str, end: str | None = None, before: int = 0, after: int = 0
    ) -> Column:
        """Build a filter for rows overlapping these hours, padded by ``before``/``after`` hours.

        Each row spans the timestamp columns ``start`` to ``end``, or is a point in time if ``end``
        is omitted. The filter may also match rows outside the padded hours.
        """
        hour_ranges = merge_ranges((hour, hour) for hour in self.numbers)
        return _any_of(
            (F.col(end or start) >= _hour_to_timestamp(low))
            & (F.col(start) < _hour_to_timestamp(high + 1))
            for low, high in merge_ranges(
                (low - before, high + after) for low, high in hour_ranges
            )
        )


class SeenRecords:
    """Tracks processed records in a bitmap, with one bit per offset in blocks of 64.

    This detects duplicates however late they arrive. ``dropDuplicates`` would need a state row
    for every record, and would shuffle all copies of a record to the same task.
    """

    _BLOCK = ["topic_partition", "block"]

    def __init__(self, spark: SparkSession, path: str):
        schema = "topic_partition bigint, block bigint, bits bigint"
        self._table = AggregateTable(
            spark, path, schema, {"bits": F.bit_or}, prune=True
        )

    def has(self, label: str) -> bool:
        """Return whether the batch with this label has been marked as processed."""
        return self._table.has(label)

    def add(self, records: DataFrame, label: str) -> None:
        """Mark records as processed by partition and offset."""
        blocks = _with_offset_block(records).groupBy(self._BLOCK)
        self._table.write(blocks.agg(F.bit_or(_offset_bitmask()).alias("bits")), label)

    def unseen(self, records: DataFrame) -> DataFrame:
        """Return the records that haven't been marked as processed."""
        if self._table.is_new():
            return records
        keyed_df = _with_offset_block(records)
        bounds = (
            keyed_df.groupBy("topic_partition")
            .agg(F.min("block"), F.max("block"))
            .collect()
        )
        ranges = merge_ranges((low, high) for _, low, high in bounds)
        bitmaps = self._table.read(
            _any_of(F.col("block").between(*span) for span in ranges)
        )
        return (
            keyed_df.join(bitmaps, self._BLOCK, "left")
            .filter(F.coalesce("bits", F.lit(0)).bitwiseAND(_offset_bitmask()) == 0)
            .select(records.columns)
        )


def merge_ranges(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge inclusive ranges into at most :data:`MAX_FILTER_RANGES` ranges that cover them all."""
    merged: list[tuple[int, int]] = []
    for low, high in sorted(ranges):
        if merged and low <= merged[-1][1] + 1:
            merged[-1] = (merged[-1][0], max(high, merged[-1][1]))
        else:
            merged.append((low, high))
    if len(merged) <= MAX_FILTER_RANGES:
        return merged
    indices_by_gap = sorted(
        range(1, len(merged)), key=lambda i: merged[i - 1][1] - merged[i][0]
    )
    splits = sorted(indices_by_gap[: MAX_FILTER_RANGES - 1])
    return [
        (merged[a][0], merged[b - 1][1])
        for a, b in zip([0, *splits], [*splits, len(merged)])
    ]


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def _hour_to_timestamp(hour: int) -> Column:
    return F.timestamp_micros(F.lit(hour * MICROS_PER_HOUR))


def _with_offset_block(records: DataFrame) -> DataFrame:
    return records.withColumn("block", F.shiftright("record_offset", 6))


def _offset_bitmask() -> Column:
    return F.expr("shiftleft(1L, int(record_offset & 63))")
