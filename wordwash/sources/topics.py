"""Kafka and file-backed topics of raw records. Both use the ``topic_records`` schema."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordwash.sources import connectors, files
from wordwash.sources.stored import Table
from wordwash.sources.tables import SCHEMAS, repartition_if_needed

RECORD_SCHEMA = SCHEMAS["topic_records"]

# Small row groups let a batch be split across all cores, even if it has only a few files.
_ROW_GROUP_BYTES = 4 << 20


def is_folder(address: str) -> bool:
    """Return whether an address is an absolute path or file system URI, not a list of brokers."""
    return re.match(r"/|[a-z][a-z0-9+.-]*:/", address) is not None


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. ``batch_limit`` is the maximum number of records per micro-batch."""

    spark: SparkSession
    servers: str
    name: str
    batch_limit: int | None = None

    def stream(self) -> DataFrame:
        """Stream from the earliest available offsets."""
        return self._subscribe("earliest")

    def stream_from_latest(self, checkpoint: str) -> DataFrame:
        """Stream from the latest offsets as of the first start, which Spark checkpoints."""
        return self._subscribe("latest")

    def options(self, starting_offsets: str) -> dict[str, str]:
        """Return the Kafka source options.

        Expired offsets don't fail the query, and skewed partitions are split across tasks in
        proportion to their share of the batch.
        """
        rate_limit = (
            {"maxOffsetsPerTrigger": str(self.batch_limit)} if self.batch_limit else {}
        )
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": starting_offsets,
            "failOnDataLoss": "false",
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
            **rate_limit,
        }

    def _subscribe(self, starting_offsets: str) -> DataFrame:
        reader = self.spark.readStream.format(connectors.KAFKA)
        return from_kafka(reader.load(**self.options(starting_offsets)))


def from_kafka(df: DataFrame) -> DataFrame:
    """Rename and cast the Kafka source columns to match the ``topic_records`` schema."""
    return df.select(
        F.col("offset").alias("record_offset"),
        F.col("partition").cast("long").alias("topic_partition"),
        "topic",
        F.col("key").alias("record_key"),
        "value",
        F.col("timestamp").alias("record_time"),
        F.col("timestampType").alias("timestamp_type"),
    )


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a Parquet directory or file. ``batch_limit`` caps the files per batch."""

    spark: SparkSession
    path: str
    batch_limit: int | None = None

    def publish(self, records: DataFrame, per_file: int = 0) -> None:
        """Append records to the topic. If set, ``per_file`` caps the records per file."""
        writer = records.write.option("parquet.block.size", _ROW_GROUP_BYTES)
        writer.option("maxRecordsPerFile", per_file).parquet(self.path, mode="append")

    def held(self) -> DataFrame:
        """Read the topic's current records as a batch DataFrame."""
        return self.spark.read.schema(RECORD_SCHEMA).parquet(self.path)

    def stream(self) -> DataFrame:
        """Stream all existing and future records in the topic."""
        reader = self.spark.readStream.schema(RECORD_SCHEMA)
        if files.is_file(self.spark, self.path):
            # The streaming file source accepts a directory or glob, but not a single file path.
            parent_dir, _, filename = self.path.rpartition("/")
            return repartition_if_needed(
                reader.parquet(f"{parent_dir}/{{{filename}}}"), self.path
            )
        if self.batch_limit:
            reader = reader.option("maxFilesPerTrigger", self.batch_limit)
        return reader.parquet(self.path)

    def stream_from_latest(self, checkpoint: str) -> DataFrame:
        """Stream the records after each partition's latest offset as of the first start.

        Those offsets, one row per partition, are stored with the checkpoint and reused on restart.
        """
        offsets = Table(
            self.spark, f"{checkpoint}/backlog", "topic_partition long, last long"
        )
        by_partition = self.held().groupBy("topic_partition")
        offsets.write(
            by_partition.agg(F.max("record_offset").alias("last")), "first-start"
        )
        return (
            self.stream()
            .join(F.broadcast(offsets.read()), "topic_partition", "left")
            .filter(F.col("last").isNull() | (F.col("record_offset") > F.col("last")))
            .drop("last")
        )


def open_topic(
    spark: SparkSession, address: str, name: str, batch_limit: int | None = None
) -> KafkaTopic | FolderTopic:
    """Open the named topic at ``address``, either a directory or a list of Kafka brokers."""
    if is_folder(address):
        return FolderTopic(spark, f"{address.rstrip('/')}/{name}", batch_limit)
    return KafkaTopic(spark, address, name, batch_limit)
