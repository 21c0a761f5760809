"""Base classes for streaming jobs that incrementally update a stored table."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from wordwash.operators.execution import temporary_tables
from wordwash.sources import connectors, files
from wordwash.sources.stored import Table
from wordwash.streaming.history import SeenRecords
from wordwash.streaming.writer import QueryWriter


class StreamJob(ABC):
    """Transforms a stream of raw topic records and writes the results to ``table``.

    Tables and checkpoint are stored in ``folder``; a new instance on that path resumes the job.
    """

    output_mode = "update"
    table: Table

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)

    def run(
        self, records: DataFrame, checkpoint: str | None = None, **trigger: object
    ) -> None:
        """Start the query and block until it terminates, propagating any failure."""
        query = self.start(records, checkpoint, **trigger)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def start(
        self, records: DataFrame, checkpoint: str | None = None, **trigger: object
    ) -> StreamingQuery:
        """Start the query in the background, passing ``trigger`` to ``DataStreamWriter.trigger``."""
        writer = QueryWriter(
            type(self).__name__, checkpoint or f"{self.folder}/checkpoint", trigger
        )
        return writer.for_each_batch(
            self.transform(records), self.store, self.output_mode
        )

    def read(self) -> DataFrame:
        """Read the job's current results."""
        return self.table.read()

    @abstractmethod
    def transform(self, records: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    def store(self, batch_df: DataFrame, label: str) -> None:
        """Write one micro-batch of :meth:`transform` output, unless it is already committed."""
        if not self.table.write(batch_df, label):
            # Spark commits the state of a batch only if all its rows are consumed.
            batch_df.write.format("noop").mode("append").save()


class AppendJob(StreamJob):
    """A job that appends rows exactly once to ``path`` via Spark's file sink, with no ``table``.

    The sink skips batch IDs already in its metadata log, and readers see only the files listed
    there. The output directory is therefore tied to one checkpoint, and the job raises an error
    if starting would skip or hide rows.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str, name: str, schema: str):
        super().__init__(spark, folder)
        self.path = f"{self.folder}/{name}"
        self.schema = StructType.fromDDL(schema)
        if files.glob_paths(spark, f"{self.path}/*/_SUCCESS"):
            raise ValueError(
                f"{self.path} holds a stored table, which this job can't add to; read it with "
                "wordwash.sources.stored.Table, and give the job a new folder"
            )

    def start(
        self, records: DataFrame, checkpoint: str | None = None, **trigger: object
    ) -> StreamingQuery:
        checkpoint = checkpoint or f"{self.folder}/checkpoint"
        # Spark records a batch in the offset log, then the sink log, and finally the commit log.
        has_offsets = self._has_batch(f"{checkpoint}/offsets")
        has_sink_log = self._has_batch(f"{self.path}/_spark_metadata")
        has_commits = self._has_batch(f"{checkpoint}/commits")
        if (has_sink_log and not has_offsets) or (has_commits and not has_sink_log):
            raise ValueError(
                f"{self.path} and the checkpoint {checkpoint} don't belong together"
            )
        output_df = self.transform(records).select(self.schema.names)
        writer = QueryWriter(type(self).__name__, checkpoint, trigger)
        return writer.to_connector(output_df, connectors.parquet(self.path))

    def read(self) -> DataFrame:
        paths = [self.path] if self._has_batch(f"{self.path}/_spark_metadata") else []
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _has_batch(self, log_dir: str) -> bool:
        return bool(files.glob_paths(self.spark, f"{log_dir}/[0-9]*"))


class DeduplicatingJob(StreamJob):
    """A job that merges each record into its tables exactly once, despite duplicate deliveries.

    This holds even if the checkpoint is lost and the topic is replayed. :meth:`transform` must be
    stateless and must preserve the ``topic_partition`` and ``record_offset`` columns.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._seen = SeenRecords(spark, f"{folder}/seen")

    def store(self, batch_df: DataFrame, label: str) -> None:
        """Deduplicate a micro-batch and merge its new records.

        Records are marked as processed last, so a batch replayed after a crash has the same rows.
        """
        if self._seen.has(label):
            return
        with temporary_tables(self.spark) as materialize:
            distinct_df = materialize(batch_df.distinct())
            self.merge(self._seen.unseen(distinct_df), label)
            self._seen.add(distinct_df, label)

    @abstractmethod
    def merge(self, batch_df: DataFrame, label: str) -> None:
        """Merge new records into the job's tables. Must be idempotent for a given label."""
