"""Replay a topic dump through a streaming job, for backfills or testing."""

import math
import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordwash.functions.times import time_bucket_index
from wordwash.operators.execution import join_aggregate, temporary_tables
from wordwash.session import (
    checkpoint_root,
    shuffle_partition_settings,
    session_settings,
)
from wordwash.sources import files
from wordwash.sources.topics import RECORD_SCHEMA, FolderTopic
from wordwash.streaming.job import StreamJob

_BATCH_BYTES_PER_CORE = 512 << 20
_BYTES_PER_STATE_PARTITION = 64 << 20
_MAX_NAMED_FILES = 1_000

# Let rewritten files exceed an even split, so leftover rows don't give a batch more files than cores.
_FILE_SLACK = 1.25


@contextmanager
def temporary_topic(spark: SparkSession) -> Iterator[FolderTopic]:
    """Yield a temporary topic under the checkpoint root and delete it on exit."""
    with files.TempFolders(spark) as folders:
        yield FolderTopic(spark, folders.new(f"{checkpoint_root(spark)}/topic-"))


@contextmanager
def in_batches(
    spark: SparkSession, dump: str, min_batches: int = 2
) -> Iterator[FolderTopic]:
    """Yield a topic that streams a dump in at least ``min_batches`` batches, more if it is large.

    Batches consist of whole files. The dump is read in place unless it has too few files, in which
    case it is rewritten to a temporary topic with about one file per core per batch.
    """
    cores = spark.sparkContext.defaultParallelism
    stats = files.get_file_stats(spark, dump)
    num_batches = max(
        min_batches, math.ceil(stats.size / (cores * _BATCH_BYTES_PER_CORE))
    )
    with temporary_topic(spark) as temp_topic:
        if stats.files < min_batches:
            records = spark.read.schema(RECORD_SCHEMA).parquet(dump)
            records_per_file = records.count() / (num_batches * cores)
            temp_topic.publish(
                records, per_file=max(1, int(_FILE_SLACK * records_per_file))
            )
            dump, stats = temp_topic.path, files.get_file_stats(spark, temp_topic.path)
        yield FolderTopic(spark, dump, math.ceil(stats.files / num_batches))


@dataclass(frozen=True)
class TopicSnapshot(FolderTopic):
    """A topic dump, read in place, as of ``moment``. Remaining records count as not yet arrived.

    Each partition's cutoff is its first record with a timestamp at or after ``moment``. Late
    records at higher offsets also arrive after the cutoff, as they did in the original topic.
    """

    moment: datetime = field(kw_only=True)

    def held(self) -> DataFrame:
        """Return the partition and offset of records before the cutoff. No payloads are read."""
        records = super().held()
        cutoff = F.min(
            F.when(F.col("record_time") >= self.moment, F.col("record_offset"))
        )
        cutoff_offsets = records.groupBy("topic_partition").agg(cutoff.alias("start"))
        return (
            records.join(F.broadcast(cutoff_offsets), "topic_partition")
            .filter("start IS NULL OR record_offset < start")
            .select("topic_partition", "record_offset")
        )


def partial_topic(topic: FolderTopic) -> FolderTopic:
    """Return a view of at most half the topic's non-empty files, if it has two or more."""
    nonempty_files = (
        topic.held().select("_metadata.file_name").distinct().orderBy("file_name")
    )
    names = [re.escape(name) for (name,) in nonempty_files.take(2 * _MAX_NAMED_FILES)]
    if len(names) < 2:
        return topic
    return replace(topic, path=f"{topic.path}/{{{','.join(names[: len(names) // 2])}}}")


def drain(job: StreamJob, topic: FolderTopic, checkpoint: str | None = None) -> None:
    """Run a job until it has processed all available records in the topic."""
    size = files.get_file_stats(job.spark, topic.path).size
    with _running_query(job, topic, size, checkpoint, availableNow=True) as query:
        query.awaitTermination()


def replay_in_event_time(
    job: StreamJob, records: DataFrame, interval: timedelta
) -> None:
    """Replay a dump with one batch per event-time ``interval``, as the job's watermark requires.

    Each record is assigned to the interval of the maximum event time in its partition up to its
    offset. Dump files are not ordered by event time, so they are rewritten for the replay.
    """
    spark = job.spark
    period = time_bucket_index(
        F.col("record_time"), interval // timedelta(microseconds=1)
    )
    period_offsets = (
        records.groupBy("topic_partition", period.alias("period"))
        .agg(F.min("record_offset").alias("start"))
        .groupBy("topic_partition")
        .agg(F.collect_list(F.struct("start", "period")).alias("steps"))
    )
    started_periods = F.filter(
        "steps", lambda step: step["start"] <= F.col("record_offset")
    )
    with temporary_tables(spark) as write_temp_table, files.TempFolders(
        spark
    ) as folders:
        folder = folders.new(f"{checkpoint_root(spark)}/topic-")
        (
            join_aggregate(
                records, period_offsets, "topic_partition", set_aside=write_temp_table
            )
            .select(
                *records.columns,
                F.array_max(started_periods["period"]).alias("delivery"),
            )
            .hint("rebalance", "delivery")
            .write.partitionBy("delivery")
            .parquet(f"{folder}/waiting")
        )
        staged_paths = files.glob_paths(spark, f"{folder}/waiting/delivery=*")
        max_size = max(
            (files.get_file_stats(spark, path).size for path in staged_paths), default=0
        )
        files.make_folder(spark, f"{folder}/arrived")
        with _running_query(
            job, FolderTopic(spark, f"{folder}/arrived/*"), max_size
        ) as query:
            for bucket in sorted(int(path.rpartition("=")[2]) for path in staged_paths):
                folders.move(folder, f"waiting/delivery={bucket}", f"arrived/{bucket}")
                # The first call may return early because of a file listing started before the move.
                query.processAllAvailable()
                query.processAllAvailable()


@contextmanager
def _running_query(
    job: StreamJob,
    topic: FolderTopic,
    size: int,
    checkpoint: str | None = None,
    **trigger: object,
) -> Iterator[StreamingQuery]:
    """Start the job's query and stop it on exit.

    Each state partition adds per-batch overhead, so their number is scaled to ``size`` in bytes.
    """
    shuffle_conf = shuffle_partition_settings(
        job.spark, size // _BYTES_PER_STATE_PARTITION
    )
    with session_settings(job.spark, shuffle_conf):
        query = job.start(topic.stream(), checkpoint, **trigger)
    try:
        yield query
    finally:
        query.stop()
