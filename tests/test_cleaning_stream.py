"""Tests for the cleaning stream's settings, sinks, restarts and CLI. All posts are synthetic."""

import json
import logging
import re
import signal
from dataclasses import replace
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import assert_rows_equal, create_df, at_minute, make_record, rows
from wordwash import CleaningStream, Settings, cli
from wordwash.plans import delivery, sql
from wordwash.plans.live import open_job
from wordwash.sources.tables import read_table
from wordwash.sources.topics import (
    RECORD_SCHEMA,
    FolderTopic,
    KafkaTopic,
    from_kafka,
    open_topic,
)
from wordwash.streaming import replay
from wordwash.streaming.settings import ENV_VARS, STARTING_POSITIONS
from wordwash.streaming.sinks import build_sinks, topic_sink

UUID_PATTERN = "[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}"
REQUIRED_SETTINGS = [
    "app_name",
    "source_address",
    "input_topic",
    "output_topic",
    "checkpoint",
]
CLEANED_SQL = f"SELECT author_id, cleaned AS text FROM {sql.CLEANED_DELIVERIES}"


@pytest.fixture
def settings(tmp_path):
    (tmp_path / "raw").mkdir()
    return Settings("test", str(tmp_path), "raw", "cleaned", f"{tmp_path}/checkpoint")


@pytest.fixture
def publish(spark, tmp_path):
    topic = FolderTopic(spark, f"{tmp_path}/raw")
    return lambda *records: topic.publish(
        create_df(spark, list(records), RECORD_SCHEMA)
    )


def read_output_texts(spark, settings) -> list[str]:
    values = rows(topic_sink(spark, settings).target.read())
    return sorted(json.loads(value)["text"] for (value,) in values)


@pytest.mark.parametrize("name", REQUIRED_SETTINGS)
def test_missing_setting_error_names_env_var(settings, name):
    with pytest.raises(ValueError, match=ENV_VARS[name]):
        replace(settings, **{name: " "})


def test_settings_from_environment():
    environment = {ENV_VARS[name]: name for name in REQUIRED_SETTINGS} | {
        "BATCH_LIMIT": "50"
    }
    actual = Settings.from_environment(environment)
    assert actual == Settings(
        *REQUIRED_SETTINGS, batch_limit=50, starting_position="latest"
    )
    with pytest.raises(ValueError, match="starting_position"):
        Settings.from_environment(environment | {"STARTING_POSITION": "middle"})


def test_server_addresses_select_connectors(spark):
    # The hostnames are placeholders; no connections are opened.
    settings = Settings(
        "app", "broker:9092", "raw", "cleaned", "/checkpoint", batch_limit=9
    )
    settings = replace(
        settings, table_address="db", keyspace="social", table_name="posts"
    )
    settings = replace(settings, store_address="cache", store_table="cleaned")
    topic, table, store = (sink.target for sink in build_sinks(spark, settings))
    assert (topic.format, topic.options["topic"]) == ("kafka", "cleaned")
    assert (table.options["keyspace"], table.options["table"]) == ("social", "posts")
    assert (store.options["table"], store.options["key.column"]) == ("cleaned", "id")

    source = open_topic(spark, settings.source_address, "raw", settings.batch_limit)
    assert isinstance(source, KafkaTopic)
    assert source.options("latest") == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "raw",
        "startingOffsets": "latest",
        "failOnDataLoss": "false",
        "minPartitions": str(spark.sparkContext.defaultParallelism),
        "maxOffsetsPerTrigger": "9",
    }


def test_from_kafka_maps_rows_to_record_schema(spark):
    schema = (
        "key binary, value binary, topic string, partition int, offset bigint, "
        "timestamp timestamp, timestampType int"
    )
    records = from_kafka(
        create_df(spark, [(b"k", b"v", "t", 1, 2, at_minute(0), 0)], schema)
    )
    assert records.dtypes == create_df(spark, [], RECORD_SCHEMA).dtypes
    assert rows(records) == [(2, 1, "t", b"k", b"v", at_minute(0), 0)]


def test_backlog_is_skipped_only_on_first_start(spark, settings, publish):
    publish(make_record(5, "ann", "backlog"))
    CleaningStream(spark, settings).run(availableNow=True)
    publish(
        make_record(9, "ann", "Sent while down!"),
        make_record(0, "bob", "new partition", partition=1),
    )
    for _ in range(2):
        CleaningStream(spark, settings).run(availableNow=True)
    assert read_output_texts(spark, settings) == ["new partition", "sent"]


@pytest.mark.parametrize("position", STARTING_POSITIONS)
def test_adding_sink_causes_no_data_loss_or_duplicates(
    spark, settings, publish, tmp_path, position
):
    settings = replace(
        settings, table_address=str(tmp_path), keyspace="space", table_name="posts"
    )
    settings = replace(settings, starting_position=position)
    CleaningStream(spark, settings).run(availableNow=True)
    publish(make_record(0, "ann", "earlier"))
    CleaningStream(spark, settings).run(availableNow=True)
    publish(make_record(1, "ann", "meanwhile"))
    stream = CleaningStream(
        spark, replace(settings, store_address=str(tmp_path), store_table="kv")
    )
    stream.run(availableNow=True)
    assert read_output_texts(spark, settings) == ["earlier", "meanwhile"]
    assert rows(stream.sinks[-1].target.read().select("text")) == [("meanwhile",)]


@pytest.mark.parametrize("position", STARTING_POSITIONS)
def test_single_file_sink_is_unpartitioned_and_bound_to_checkpoint(
    spark, settings, publish, tmp_path, position
):
    settings = replace(settings, starting_position=position)
    for offset in range(3):
        CleaningStream(spark, settings).run(availableNow=True)
        publish(make_record(offset, "ann", "post"))
    with pytest.raises(ValueError, match="progress of other sinks"):
        CleaningStream(
            spark, replace(settings, store_address="/store", store_table="new")
        ).start()
    with pytest.raises(ValueError, match="another checkpoint"):
        CleaningStream(spark, replace(settings, checkpoint=f"{tmp_path}/other")).start()
    CleaningStream(spark, settings).run(availableNow=True)
    assert spark.read.parquet(f"{tmp_path}/cleaned").count() == 3
    assert [path.name for path in tmp_path.glob("cleaned/*/")] == ["_spark_metadata"]


def test_multi_file_input_is_read_in_place_in_bounded_batches(
    spark, odd, tmp_path, monkeypatch
):
    for name in ("topic_records", "stop_words"):
        read_table(spark, odd.path, name).repartition(4).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    monkeypatch.setattr(FolderTopic, "publish", None)
    monkeypatch.setattr(replay, "_BATCH_BYTES_PER_CORE", 1)
    restarted = delivery.stream_clean_restart(spark, str(tmp_path))
    assert_rows_equal(restarted.select("author_id", "text"), odd.sql(CLEANED_SQL))
    assert_rows_equal(restarted.select("run_number").distinct(), [(1,), (2,)])
    from_latest = delivery.stream_clean_from_latest(spark, str(tmp_path))
    assert_rows_equal(from_latest, odd.sql(delivery.STREAM_CLEAN_FROM_LATEST_SQL))
    assert len(restarted.inputFiles()) == len(from_latest.inputFiles()) == 4


def test_running_stream_processes_new_records_and_stops(spark, settings, publish):
    stream = CleaningStream(spark, settings)
    query = stream.start()
    try:
        assert query.name.startswith("test_topic_writer")
        publish(
            make_record(0, None, "live post"),
            (1, 0, "posts", None, b"{", at_minute(0), 0),
        )
        query.processAllAvailable()
    finally:
        stream.stop()
    assert not spark.streams.active
    assert rows(stream.sinks[0].target.read()) == [('{"text":"live post"}',)]


def test_batch_metrics_report_received_and_cleaned_counts(spark, settings, publish):
    publish(
        make_record(0, "ann", "kept"),
        make_record(1, "ann", "the"),
        make_record(2, "ann", None),
    )
    stream = CleaningStream(spark, replace(settings, starting_position="earliest"))
    query = stream.start(availableNow=True)
    query.awaitTermination()
    metrics = json.loads(query.lastProgress.json)["observedMetrics"]
    assert metrics == {"received": {"records": 3, "texts": 2}, "cleaned": {"posts": 1}}


def test_stopping_logs_errors(spark, settings, monkeypatch, caplog):
    stream = CleaningStream(spark, settings)
    stream.stop()
    query = stream.start(availableNow=True)
    query.awaitTermination()
    monkeypatch.setattr(query, "stop", partial(int, "not a number"))
    with caplog.at_level(logging.ERROR):
        stream.stop()
    assert "could not stop" in caplog.text


def test_restart_recovers_from_failure_between_sink_writes(
    spark, settings, publish, tmp_path
):
    settings = replace(
        settings, table_address=str(tmp_path), keyspace="space", table_name="posts"
    )
    settings = replace(settings, store_address=str(tmp_path), store_table="store")
    settings = replace(settings, starting_position="earliest")
    publish(make_record(0, "ann", "first post"), make_record(1, "ann", "first post"))
    topic, table, store = build_sinks(spark, settings)
    failing_sink = store._replace(shape=lambda posts: posts.select("no_such_column"))
    with pytest.raises(StreamingQueryException):
        CleaningStream(spark, settings, sinks=[topic, table, failing_sink]).run(
            availableNow=True
        )
    ids = sorted(rows(table.target.read().select("id")))
    assert len(ids) == 2 and store.target.read().isEmpty()

    CleaningStream(spark, settings).run(availableNow=True)
    assert [sink.target.read().count() for sink in (topic, table, store)] == [2, 2, 2]
    assert sorted(rows(table.target.read().select("id"))) == ids


@pytest.mark.parametrize(
    ("job", "key", "prefix"),
    [
        (delivery.stream_clean_to_table, "id", ""),
        (delivery.stream_clean_to_key_value, "entry_key", "cleaned:"),
    ],
    ids=["table", "key_value"],
)
def test_each_post_is_stored_with_unique_uuid(spark, odd, job, key, prefix):
    stored = job(spark, odd.path)
    assert_rows_equal(stored.drop(key), odd.sql(CLEANED_SQL))
    keys = [value for (value,) in rows(stored.select(key))]
    assert len(set(keys)) == len(keys)
    assert all(re.fullmatch(prefix + UUID_PATTERN, value) for value in keys)


def test_restart_causes_no_data_loss_or_duplicates(spark, odd):
    stored = delivery.stream_clean_restart(spark, odd.path)
    expected_sql = CLEANED_SQL.replace(
        "SELECT", "SELECT topic_partition, record_offset,", 1
    )
    assert_rows_equal(stored.drop("run_number"), odd.sql(expected_sql))
    assert_rows_equal(stored.select("run_number").distinct(), [(1,), (2,)])


def test_cli_stream_runs_with_environment_settings(
    spark, settings, publish, monkeypatch
):
    with pytest.raises(SystemExit, match="APP_NAME"):
        monkeypatch.delenv("APP_NAME", raising=False)
        cli.main(["stream"])
    for name in REQUIRED_SETTINGS:
        monkeypatch.setenv(ENV_VARS[name], getattr(settings, name))
    monkeypatch.setenv("STARTING_POSITION", "earliest")
    publish(make_record(0, "ann", "Hello, @bob: it's 2day!"))
    cli.main(["stream", "--until-drained"])
    assert read_output_texts(spark, settings) == ["hello day"]


@pytest.mark.parametrize(
    "kind", [signal.SIGINT, signal.SIGTERM], ids=["interrupt", "terminate"]
)
def test_cli_exits_on_signal_received_before_query_starts(
    spark, settings, monkeypatch, kind
):
    for name in REQUIRED_SETTINGS:
        monkeypatch.setenv(ENV_VARS[name], getattr(settings, name))
    original_start = CleaningStream.start

    def start_after_signal(stream):
        signal.raise_signal(kind)
        return original_start(stream)

    monkeypatch.setattr(CleaningStream, "start", start_after_signal)
    cli.main(["stream"])
    assert not spark.streams.active


def test_cli_watch_consumes_topic_and_resumes(spark, odd, publish, tmp_path):
    job_dir = f"{tmp_path}/job"
    command = [
        "watch",
        "word_counts",
        str(tmp_path),
        "raw",
        odd.path,
        job_dir,
        "--until-drained",
    ]
    for offset in range(2):
        publish(make_record(offset, "ann", "The tea, the tea!"))
        cli.main(command)
    assert rows(open_job(spark, "word_counts", odd.path, job_dir).read()) == [
        ("tea", 4)
    ]
