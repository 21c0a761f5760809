"""Consumer-side topic health metrics: offset gaps, late and duplicate records, schema drift.

Topic partitions can be heavily skewed, so a whole partition is never sorted in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordwash.functions.payloads import POST_SCHEMA, payload_fields
from wordwash.functions.times import MICROS_PER_DAY, MICROS_PER_MINUTE, utc_day
from wordwash.operators.ordering import MAX, with_running_aggregates
from wordwash.operators.records import RECORD_KEY

# Each task sorts 2**BLOCK_BITS consecutive offsets at a time.
BLOCK_BITS = 16


def offset_gaps(records: DataFrame, block_bits: int = BLOCK_BITS) -> DataFrame:
    """Find missing offset ranges between received records, with the timestamps on either side."""
    position = F.struct("record_offset", "record_time")
    ordered = with_running_aggregates(
        _count_deliveries(records, block_bits),
        ["topic_partition"],
        ["record_offset"],
        previous=(MAX, position),
    )
    offset = F.col("record_offset")
    previous_offset = F.col("previous.record_offset")
    return ordered.filter(previous_offset + 1 < offset).select(
        "topic_partition",
        (previous_offset + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - previous_offset - 1).alias("missing"),
        F.col("previous.record_time").alias("time_before"),
        F.col("record_time").alias("time_after"),
    )


def topic_lateness(records: DataFrame, block_bits: int = BLOCK_BITS) -> DataFrame:
    """Summarise duplicate deliveries and late records per partition and day.

    A record's delay is how far its timestamp lags the latest one at an earlier offset in the same
    partition.
    """
    time_micros = F.unix_micros("record_time")
    ordered = with_running_aggregates(
        _count_deliveries(records, block_bits),
        ["topic_partition"],
        ["record_offset"],
        newest=(MAX, time_micros),
    )
    delay = F.greatest("newest", time_micros) - time_micros
    return ordered.groupBy(
        "topic_partition", utc_day(F.col("record_time")).alias("day")
    ).agg(
        F.count("*").alias("records"),
        F.sum(F.col("count") - 1).alias("repeats"),
        F.count_if(delay > 10 * MICROS_PER_MINUTE).alias("late_10_minutes"),
        F.count_if(delay > MICROS_PER_DAY).alias("late_1_day"),
        F.call_function("div", F.max(delay), F.lit(1000)).alias("max_delay_ms"),
    )


def partition_load(records: DataFrame) -> DataFrame:
    """Return each partition's delivery count, payload bytes and top sender's share of deliveries.

    Duplicate deliveries are included because they also add to consumer load.
    """
    key = F.col("record_key")
    sent_count = F.col("sent")
    top_sender = F.min(
        F.when(key.isNotNull(), F.struct((-sent_count).alias("less"), key))
    )
    return (
        records.groupBy("topic_partition", key)
        .agg(F.count("*").alias("sent"), F.sum(F.octet_length("value")).alias("size"))
        .groupBy("topic_partition")
        .agg(
            F.sum(sent_count).alias("deliveries"),
            F.coalesce(F.sum("size"), F.lit(0)).alias("payload_bytes"),
            F.count(key).alias("senders"),
            F.try_validate_utf8(top_sender["record_key"].cast("string")).alias(
                "top_sender"
            ),
            (-top_sender["less"] / F.sum(sent_count)).alias("top_sender_share"),
        )
    )


def profile_payload_fields(records: DataFrame) -> DataFrame:
    """Count records by top-level field and JSON type, and flag whether each fits the schema."""
    fields = payload_fields(F.col("value")).alias("fields")
    is_expected = F.col("field").isin(POST_SCHEMA.names) & F.col("json_type").isin(
        "string", "null"
    )
    return (
        records.select(*RECORD_KEY, "record_time", fields)
        .distinct()
        .select("record_time", F.inline_outer("fields"))
        .groupBy("field", "json_type")
        .agg(
            F.count("field").alias("records"),
            F.min("record_time").alias("first_seen"),
            F.max("record_time").alias("last_seen"),
        )
        .filter(F.col("records") > 0)
        .withColumn("expected", is_expected)
    )


def _count_deliveries(records: DataFrame, block_bits: int) -> DataFrame:
    """Return one row per record, with its delivery ``count`` and offset ``block``."""
    deliveries = records.groupBy(*RECORD_KEY, "record_time").count()
    return deliveries.withColumn("block", F.shiftright("record_offset", block_bits))
