"""Connectors for writing to external systems. Their JARs must be on the classpath."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

# Spark data source format names.
KAFKA = "kafka"
CASSANDRA = "org.apache.spark.sql.cassandra"
REDIS = "org.apache.spark.sql.redis"


@dataclass(frozen=True)
class Connector:
    """A Spark data source format and its options. ``streams`` indicates streaming sink support."""

    format: str
    options: Mapping[str, str]
    streams: bool = True

    def write(self, rows: DataFrame, label: str | None = None) -> bool:
        """Append a batch. The label is ignored, so a retry after a crash writes duplicates."""
        rows.write.format(self.format).options(**self.options).mode("append").save()
        return True


def kafka(bootstrap_servers: str, topic: str) -> Connector:
    """Create a connector for a Kafka topic. Rows must have a ``value`` column."""
    return Connector(
        KAFKA, {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic}
    )


def cassandra(host: str, keyspace: str, table: str) -> Connector:
    """Create a connector for an existing Cassandra table."""
    options = {
        "spark.cassandra.connection.host": host,
        "keyspace": keyspace,
        "table": table,
    }
    return Connector(CASSANDRA, options)


def redis(host: str, port: int, table: str) -> Connector:
    """Create a connector for Redis hashes keyed by ``TABLE:ID``. Rows need an ``id`` column."""
    options = {"host": host, "port": str(port), "table": table, "key.column": "id"}
    return Connector(REDIS, options, streams=False)


def parquet(path: str) -> Connector:
    """Create a Parquet connector. Delivery is exactly-once when it is the stream's only sink."""
    return Connector("parquet", {"path": path})
