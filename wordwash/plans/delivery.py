"""Jobs that replay the stored topic through the cleaning stream into file-backed sinks."""

from collections.abc import Callable
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordwash.operators.records import decode
from wordwash.plans import sql
from wordwash.plans.inputs import load_cleaner
from wordwash.session import new_shared_path
from wordwash.sources import connectors, files
from wordwash.sources.tables import table_path
from wordwash.sources.topics import FolderTopic
from wordwash.streaming import replay
from wordwash.streaming.cleaning import CleaningStream
from wordwash.streaming.settings import Settings
from wordwash.streaming.sinks import Sink, key_value_sink, table_sink, topic_sink

FIRST_START = datetime(2024, 3, 4, tzinfo=UTC)

_CLEANED_SCHEMA = (
    "topic_partition bigint, record_offset bigint, record_time timestamp, "
    "author_id string, text string"
)


def stream_clean_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream cleaned posts to an output topic as JSON records."""
    return _stream_to_sinks(spark, data_dir, topic_sink)["topic"]


STREAM_CLEAN_TO_TOPIC_SQL = f"""
SELECT '{{' || concat_ws(',', '"author_id":' || to_json(author_id)::VARCHAR,
                              '"text":"' || cleaned || '"') || '}}' AS value
FROM {sql.CLEANED_DELIVERIES}
"""


def stream_clean_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream cleaned posts to a keyed table, assigning each a new random id."""
    return _stream_to_sinks(spark, data_dir, table_sink)["table"]


def stream_clean_to_key_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream cleaned posts to a key-value store in micro-batches, with one entry per post."""
    return _stream_to_sinks(spark, data_dir, key_value_sink, min_batches=2)["key_value"]


def stream_clean_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out one cleaned stream to all three sinks and count the copies of each post per sink."""
    outputs = _stream_to_sinks(spark, data_dir, topic_sink, table_sink, key_value_sink)
    outputs["topic"] = decode(outputs["topic"])
    labelled_outputs = (
        df.select(F.lit(name).alias("sink"), "author_id", "text")
        for name, df in outputs.items()
    )
    posts = reduce(DataFrame.union, labelled_outputs)
    return posts.groupBy(posts.columns).agg(F.count("*").alias("copies"))


STREAM_CLEAN_FAN_OUT_SQL = f"""
SELECT unnest(['topic', 'table', 'key_value']) AS sink, author_id, cleaned AS text,
       count(*) AS copies
FROM {sql.CLEANED_DELIVERIES} GROUP BY author_id, cleaned
"""


def stream_clean_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an outage to show that records arriving while the stream is down are not lost.

    The third run finds no new records. Each post is tagged with the run that wrote it.
    """
    base_dir = new_shared_path(spark, "restart")
    output_path = f"{base_dir}/cleaned"
    cleaner = load_cleaner(spark, data_dir)
    with replay.in_batches(spark, table_path(data_dir, "topic_records")) as topic:
        for run_number, source in enumerate(
            [replay.partial_topic(topic), topic, topic], start=1
        ):
            settings = replace(
                _settings(source, base_dir), starting_position="earliest"
            )
            add_run_number = partial(_with_run_number, run_number=run_number)
            sink = Sink("archive", add_run_number, connectors.parquet(output_path))
            CleaningStream(spark, settings, cleaner, [sink]).run(availableNow=True)
    written_posts = spark.read.schema(f"{_CLEANED_SCHEMA}, run_number int").parquet(
        output_path
    )
    return written_posts.drop("record_time")


def stream_clean_from_latest(
    spark: SparkSession, data_dir: str, first_start: datetime = FIRST_START
) -> DataFrame:
    """Start the stream from the latest offsets as of ``first_start``, skipping the backlog."""
    base_dir = new_shared_path(spark, "from-latest")
    output_path = f"{base_dir}/cleaned"
    cleaner = load_cleaner(spark, data_dir)
    sink = Sink("archive", lambda posts: posts, connectors.parquet(output_path))
    with replay.in_batches(
        spark, table_path(data_dir, "topic_records"), min_batches=1
    ) as source:
        topic = replay.TopicSnapshot(
            spark, source.path, source.batch_limit, moment=first_start
        )
        stream = CleaningStream(
            spark, _settings(topic, base_dir), cleaner, [sink], topic
        )
        stream.run(availableNow=True)
    return spark.read.schema(_CLEANED_SCHEMA).parquet(output_path)


STREAM_CLEAN_FROM_LATEST_SQL = f"""
WITH starts AS (
    SELECT topic_partition, min(record_offset) AS start FROM topic_records
    WHERE {sql.to_utc("record_time")} >= TIMESTAMP '2024-03-04' GROUP BY topic_partition
)
SELECT topic_partition, record_offset, record_time, author_id, cleaned AS text
FROM {sql.CLEANED_DELIVERIES} JOIN starts USING (topic_partition) WHERE record_offset >= start
"""


def _stream_to_sinks(
    spark: SparkSession,
    data_dir: str,
    *kinds: Callable[[SparkSession, Settings], Sink],
    min_batches: int = 1,
) -> dict[str, DataFrame]:
    """Stream the whole topic to the sinks built by ``kinds`` and return their contents by name."""
    base_dir = new_shared_path(spark, "cleaned")
    cleaner = load_cleaner(spark, data_dir)
    with replay.in_batches(
        spark, table_path(data_dir, "topic_records"), min_batches
    ) as topic:
        settings = replace(_settings(topic, base_dir), starting_position="earliest")
        sinks = [sink_factory(spark, settings) for sink_factory in kinds]
        CleaningStream(spark, settings, cleaner, sinks).run(availableNow=True)
    return {sink.name: sink.target.read() for sink in sinks}


def _settings(topic: FolderTopic, base_dir: str) -> Settings:
    source_address, _, input_topic = files.qualify_path(
        topic.spark, topic.path
    ).rpartition("/")
    base_dir = files.qualify_path(topic.spark, base_dir)
    return Settings(
        app_name="wordwash",
        source_address=source_address,
        input_topic=input_topic,
        batch_limit=topic.batch_limit,
        checkpoint=f"{base_dir}/checkpoint",
        output_address=base_dir,
        output_topic="cleaned_posts",
        table_address=f"{base_dir}/database",
        keyspace="social",
        table_name="posts",
        store_address=f"{base_dir}/store",
        store_table="cleaned",
    )


def _with_run_number(posts: DataFrame, run_number: int) -> DataFrame:
    return posts.withColumn("run_number", F.lit(run_number))
