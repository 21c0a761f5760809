"""Tests for the cleaning stream using fake Kafka, Cassandra and Redis connectors.

The hosts and posts are synthetic, and no network connections are opened.
"""

import json
import uuid
from dataclasses import replace
from datetime import UTC, datetime

import pytest
from pyspark.sql import datasource

from wordwash import CleaningStream, Settings
from wordwash.sources import connectors

KAFKA_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int"
)
TOPICS = {
    ("broker:9092", "raw"): [b'{"author_id":"ann","text":"The tea sux!"}', b"{", None]
}


@pytest.fixture
def written(spark, tmp_path, monkeypatch):
    """Register a fake connector and return a function that finds written rows by writer options."""
    output_dir = str(tmp_path)
    format_name = f"stand_in_{uuid.uuid4().hex}"

    class FakeReader(datasource.SimpleDataSourceStreamReader):
        def __init__(self, options):
            self.values = TOPICS[
                options["kafka.bootstrap.servers"], options["subscribe"]
            ]

        def initialOffset(self):
            return {"next": 0}

        def read(self, start):
            now = datetime.now(UTC)
            unread = list(enumerate(self.values))[start["next"] :]
            records = [
                (None, value, "raw", 0, offset, now, 0) for offset, value in unread
            ]
            return iter(records), {"next": len(self.values)}

    class FakeWriter(datasource.DataSourceWriter, datasource.DataSourceStreamWriter):
        def __init__(self, options):
            self.options = dict(options)

        def write(self, iterator):
            with open(f"{output_dir}/{uuid.uuid4().hex}.json", "w") as file:
                json.dump([self.options, [row.asDict() for row in iterator]], file)
            return datasource.WriterCommitMessage()

        def commit(self, messages, batchId=None):
            return None

    class FakeDataSource(datasource.DataSource):
        @classmethod
        def name(cls):
            return format_name

        def schema(self):
            return KAFKA_SCHEMA

        def simpleStreamReader(self, schema):
            return FakeReader(self.options)

        def writer(self, schema, overwrite):
            return FakeWriter(self.options)

        streamWriter = writer

    spark.dataSource.register(FakeDataSource)
    for constant in ("KAFKA", "CASSANDRA", "REDIS"):
        monkeypatch.setattr(connectors, constant, format_name)

    def get_written_rows(option_filter: dict[str, str]) -> list[dict]:
        writes = (json.loads(path.read_text()) for path in tmp_path.glob("*.json"))
        return [
            row
            for options, rows in writes
            if option_filter.items() <= options.items()
            for row in rows
        ]

    return get_written_rows


@pytest.mark.parametrize("fan_out", [False, True], ids=["topic", "all_sinks"])
def test_posts_are_written_to_configured_sinks(spark, tmp_path, written, fan_out):
    settings = Settings(
        "app", "broker:9092", "raw", "cleaned", f"{tmp_path}/checkpoint"
    )
    if fan_out:
        settings = replace(
            settings, table_address="db", keyspace="social", table_name="posts"
        )
        settings = replace(settings, store_address="cache", store_table="latest")
    stream = CleaningStream(spark, settings)
    try:
        stream.start().processAllAvailable()
    finally:
        stream.stop()

    records = written({"kafka.bootstrap.servers": "broker:9092", "topic": "cleaned"})
    assert records == [{"value": '{"author_id":"ann","text":"tea sucks"}'}]
    for sink_options in (
        {"keyspace": "social", "table": "posts"},
        {"host": "cache", "table": "latest"},
    ):
        stored = [
            (len(row["id"]), row["author_id"], row["text"])
            for row in written(sink_options)
        ]
        assert stored == ([(36, "ann", "tea sucks")] if fan_out else [])
