"""Sinks for cleaned posts: a topic, a keyed table and a key-value store."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordwash.functions.payloads import POST_SCHEMA
from wordwash.operators.records import encode
from wordwash.sources import connectors, files
from wordwash.sources.connectors import Connector
from wordwash.sources.stored import Table
from wordwash.sources.topics import is_folder
from wordwash.streaming.settings import Settings


class FolderTarget(Table):
    """A folder used in place of a server. Uses Spark's file sink if it is a stream's only sink."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path, schema, prune=True)

    def has_sink_log(self) -> bool:
        """Return whether Spark's file sink has committed a batch to this folder."""
        return bool(files.glob_paths(self.spark, f"{self.path}/_spark_metadata/[0-9]*"))

    def read(self) -> DataFrame:
        if self.has_sink_log():
            return self.spark.read.schema(self.schema).parquet(self.path)
        return super().read()


class Sink(NamedTuple):
    """An output target and the ``shape`` function that converts cleaned posts to its schema."""

    name: str
    shape: Callable[[DataFrame], DataFrame]
    target: Connector | FolderTarget


def topic_sink(spark: SparkSession, settings: Settings) -> Sink:
    """Build a Kafka or folder sink that writes one JSON record per post."""
    address = settings.output_address or settings.source_address
    if is_folder(address):
        folder = FolderTarget(
            spark, f"{address}/{settings.output_topic}", "value string"
        )
        return Sink("topic", _encode_records, folder)
    return Sink(
        "topic", _encode_records, connectors.kafka(address, settings.output_topic)
    )


def table_sink(spark: SparkSession, settings: Settings) -> Sink:
    """Build a Cassandra or folder sink that writes one row per post, keyed by a random ID."""
    settings.require("table_address", "keyspace", "table_name")
    location = (settings.table_address, settings.keyspace, settings.table_name)
    if is_folder(settings.table_address):
        folder = FolderTarget(
            spark, "/".join(location), "id string, author_id string, text string"
        )
        return Sink("table", _with_random_id, folder)
    return Sink("table", _with_random_id, connectors.cassandra(*location))


def key_value_sink(spark: SparkSession, settings: Settings) -> Sink:
    """Build a Redis or folder sink that keys each post by ``TABLE:ID``, using a random ID."""
    settings.require("store_address", "store_table")
    address = settings.store_address
    table = settings.store_table

    def to_entries(posts: DataFrame) -> DataFrame:
        return _with_random_id(posts).withColumn(
            "entry_key", F.concat_ws(":", F.lit(table), "id")
        )

    if is_folder(address):
        schema = "entry_key string, author_id string, text string"
        return Sink(
            "key_value", to_entries, FolderTarget(spark, f"{address}/{table}", schema)
        )
    return Sink(
        "key_value",
        _with_random_id,
        connectors.redis(address, settings.store_port, table),
    )


def build_sinks(spark: SparkSession, settings: Settings) -> list[Sink]:
    """Build the topic sink, plus the table and key-value sinks if their addresses are set."""
    sinks = [topic_sink(spark, settings)]
    if settings.table_address:
        sinks.append(table_sink(spark, settings))
    if settings.store_address:
        sinks.append(key_value_sink(spark, settings))
    return sinks


def _encode_records(posts: DataFrame) -> DataFrame:
    return encode(posts.select(POST_SCHEMA.names))


def _with_random_id(posts: DataFrame) -> DataFrame:
    return posts.select(F.uuid().alias("id"), *POST_SCHEMA.names)
