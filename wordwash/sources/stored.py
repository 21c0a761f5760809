"""Parquet tables with atomic, idempotent batch writes.

Plain Parquet has neither MERGE nor idempotent appends, so each write goes to its own numbered
subdirectory (a segment), which is committed once Spark writes its ``_SUCCESS`` marker. Readers
never see partial writes, and a write whose label is already committed is skipped. Tables with keys
use merge-on-read, so write cost scales with batch size rather than table size.

A table supports any number of concurrent readers, but only one writer at a time.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wordwash.session import session_settings
from wordwash.sources import files

DELETED = "_deleted"
_VERSION = "_version"
_MARK_SUCCESS = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

# Spark's default timestamp encoding has no statistics, which prevents data skipping by time.
_WRITE_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

# Tiered compaction merges this many segments of one tier into a single segment of the next.
COMPACT_AFTER = 8
_COMPACT_BYTES = 8 << 30


class _Segment(NamedTuple):
    """A committed subdirectory containing versions ``first`` through ``last``."""

    first: int
    last: int
    label: str
    path: str

    @property
    def writes(self) -> int:
        return self.last - self.first + 1


class Table:
    """A table that supports appends and full overwrites.

    With ``prune``, segments written by this instance are deleted some time after being superseded,
    along with their labels. This is safe for streams, which only ever replay their latest batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        prune: bool = False,
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._prune = prune
        self._folders = files.TempFolders(spark)
        self._parts = self._list_parts()
        self._superseded: list[_Segment] = []

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        self._parts = self._list_parts()
        return self._scan(self._live_parts())

    def is_new(self) -> bool:
        """Return whether the table has no committed writes."""
        return not self._parts

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return any(segment.label == label for segment in self._parts)

    def write(self, rows: DataFrame, label: str | None = None) -> bool:
        """Append rows unless the label is already committed. Return whether they were written."""
        if label and self.has(label):
            return False
        version = self._next_number()
        self._store(self._stored_form(rows, version), version, version, label or "")
        self._compact()
        return True

    def replace(self, rows: DataFrame) -> None:
        """Atomically overwrite the table with the given rows."""
        version = self._next_number()
        old_segments = self._live_parts()
        self._store(self._stored_form(rows, version), 1, version, "")
        self._retire(old_segments)

    def unused_folders(self) -> list[str]:
        """List superseded segment directories, for cleaning up after earlier runs.

        Deleting one doesn't change the table's data, but its label will no longer be recognised.
        """
        self._parts = self._list_parts()
        return sorted(
            segment.path for segment in set(self._parts) - set(self._live_parts())
        )

    def _stored_form(self, rows: DataFrame, version: int) -> DataFrame:
        return rows.select(self.schema.names)

    def _stored_schema(self) -> StructType:
        return self.schema

    def _next_number(self) -> int:
        return max((segment.last for segment in self._parts), default=0) + 1

    def _store(
        self, rows: DataFrame, first_version: int, last_version: int, label: str
    ) -> None:
        if not all(char.isalnum() or char in "-_" for char in label):
            raise ValueError(
                f"a label may hold only letters, digits, '-' and '_': {label!r}"
            )
        path = self._folders.new(
            f"{self.path}/{first_version:08d}.{last_version:08d}.{label}."
        )
        with session_settings(rows.sparkSession, _WRITE_SETTINGS):
            rows.write.option(_MARK_SUCCESS, "true").parquet(path)
        self._parts.append(_Segment(first_version, last_version, label, path))

    def _compact(self) -> None:
        compacted: list[_Segment] = []
        while len(candidates := self._equal_tail()) >= COMPACT_AFTER:
            if (merged_df := self._combined(candidates)) is None:
                break
            self._store(merged_df, candidates[-1].first, candidates[0].last, "")
            compacted += candidates
        self._retire(compacted)

    def _combined(self, segments: list[_Segment]) -> DataFrame | None:
        """Merge segments for compaction, or return ``None`` to skip it.

        Append-only segments are only worth rewriting if they are small and pruning is enabled.
        """
        if not self._prune:
            return None
        size = sum(
            files.get_file_stats(self.spark, segment.path).size for segment in segments
        )
        return (
            self._scan(segments).hint("rebalance") if size <= _COMPACT_BYTES else None
        )

    def _equal_tail(self) -> list[_Segment]:
        active = self._live_parts()
        return list(takewhile(lambda s: s.writes <= active[0].writes, active))[
            :COMPACT_AFTER
        ]

    def _retire(self, segments: list[_Segment]) -> None:
        """Delete previously superseded segments and defer these, which may still have readers."""
        if self._prune and segments:
            for segment in self._superseded:
                self._folders.discard(segment.path)
            self._superseded = segments
            self._parts = self._list_parts()

    def _scan(self, segments: Sequence[_Segment]) -> DataFrame:
        return self.spark.read.schema(self._stored_schema()).parquet(
            *(s.path for s in segments)
        )

    def _list_parts(self) -> list[_Segment]:
        segments = []
        for marker in files.glob_paths(self.spark, f"{self.path}/*.*.*.*/_SUCCESS"):
            dir_name = marker.split("/")[-2]
            first, last, label, _ = dir_name.split(".")
            segments.append(
                _Segment(int(first), int(last), label, f"{self.path}/{dir_name}")
            )
        return segments

    def _live_parts(self) -> list[_Segment]:
        """Return the segments not superseded by a wider version range, newest first."""
        active: list[_Segment] = []
        for segment in sorted(self._parts, key=lambda s: (-s.last, s.first)):
            if not active or segment.last < active[-1].first:
                active.append(segment)
        return active


class _MergeOnReadTable(Table, ABC):
    """A table that merges all writes into one row per key. Keys must be unique within a write."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        keys: Sequence[str],
        prune: bool = False,
    ):
        super().__init__(spark, path, schema, prune)
        self.keys = list(keys)

    def read(self, predicate: Column | None = None) -> DataFrame:
        """Read the current snapshot of the table, optionally filtered by ``predicate``.

        The predicate is pushed down to the Parquet scan, before the merge. It must either depend
        only on the key, or match all later versions of a key once it has matched one.
        """
        df = super().read()
        if predicate is not None:
            df = df.filter(predicate)
        return self._fold(df) if len(self._live_parts()) > 1 else df

    @abstractmethod
    def _fold(self, rows: DataFrame) -> DataFrame:
        """Merge stored rows into one row per key."""

    def _combined(self, segments: list[_Segment]) -> DataFrame | None:
        merged_df = self._fold(self._scan(segments))
        return merged_df.sortWithinPartitions(self.keys) if self.keys else merged_df


class KeyedTable(_MergeOnReadTable):
    """A table that upserts by key. A row with :data:`DELETED` set to true deletes its key."""

    def read(self, predicate: Column | None = None) -> DataFrame:
        return super().read(predicate).filter(~F.col(DELETED)).select(self.schema.names)

    def _stored_form(self, rows: DataFrame, version: int) -> DataFrame:
        deleted = (
            F.col(DELETED) if DELETED in rows.columns else F.lit(False).alias(DELETED)
        )
        return rows.select(
            *self.schema.names, deleted, F.lit(version).cast("long").alias(_VERSION)
        )

    def _stored_schema(self) -> StructType:
        return (
            StructType(list(self.schema)).add(DELETED, "boolean").add(_VERSION, "long")
        )

    def _fold(self, rows: DataFrame) -> DataFrame:
        row_num = F.row_number().over(
            Window.partitionBy(self.keys).orderBy(F.desc(_VERSION))
        )
        return rows.withColumn("_age", row_num).filter(F.col("_age") == 1).drop("_age")


class AggregateTable(_MergeOnReadTable):
    """A table that merges rows by key, aggregating each non-key column (e.g. sum, min or max)."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        aggregates: Mapping[str, Callable[[str], Column]],
        prune: bool = False,
    ):
        super().__init__(spark, path, schema, [], prune)
        self.keys = [name for name in self.schema.names if name not in aggregates]
        self._aggregates = aggregates

    def _fold(self, rows: DataFrame) -> DataFrame:
        agg_exprs = [
            agg_fn(name).alias(name) for name, agg_fn in self._aggregates.items()
        ]
        return rows.groupBy(self.keys).agg(*agg_exprs).select(self.schema.names)
