"""Decode and encode topic records, and report on topic health."""

from pyspark.sql import DataFrame, SparkSession

from wordwash.operators import topic_health
from wordwash.operators.records import RECORD_KEY, decode, encode
from wordwash.operators.recovery import recover_posts
from wordwash.plans import sql
from wordwash.plans.inputs import load_cleaner
from wordwash.sources.tables import read_table, read_texts


def decode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the author and text from each record's JSON payload; malformed payloads give nulls."""
    return decode(
        read_texts(spark, data_dir, "topic_records").select(*RECORD_KEY, "value")
    )


DECODE_RECORDS_SQL = f"""
SELECT topic_partition, record_offset, author_id, text FROM {sql.DELIVERIES}
"""


def encode_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise each post as a JSON record for publishing to a topic."""
    return encode(read_table(spark, data_dir, "posts"), "post_id")


ENCODE_POSTS_SQL = f"""
SELECT post_id,
       '{{' || concat_ws(',',
           '"post_id":' || post_id,
           '"author_id":' || to_json(author_id)::VARCHAR,
           '"text":' || to_json(text)::VARCHAR,
           '"posted_at":' || strftime(posted_at, '"%Y-%m-%dT%H:%M:%S.%gZ"')) || '}}' AS value
FROM {sql.POSTS}
"""


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the observed payload fields and types to detect drift from the post schema."""
    return topic_health.profile_payload_fields(
        read_texts(spark, data_dir, "topic_records")
    )


PAYLOAD_FIELD_PROFILE_SQL = f"""
WITH fields AS (
    SELECT record_time, entry.key AS field,
           CASE WHEN entry.type = 'VARCHAR' THEN 'string'
                WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(entry.type) END AS json_type
    FROM {sql.RECORDS}, json_each(payload) AS entry
)
SELECT field, json_type, count(*) AS records,
       min(record_time) AS first_seen, max(record_time) AS last_seen,
       field IN ('author_id', 'text') AND json_type IN ('string', 'null') AS expected
FROM fields GROUP BY field, json_type
"""


def recover_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover and clean posts that the stream drops due to truncated or non-standard payloads."""
    recovered_posts = recover_posts(read_texts(spark, data_dir, "topic_records"))
    return load_cleaner(spark, data_dir).clean(recovered_posts).distinct()


RECOVER_RECORDS_SQL = f"""
WITH failed AS (
    SELECT topic_partition, record_offset, CASE WHEN json_valid(utf8) THEN utf8 END AS whole,
           try(decode(unhex(regexp_extract(hex(value), '^(..)*20')))) || '"}}' AS shortened,
           CASE WHEN whole IS NULL AND json_valid(shortened) THEN shortened END AS closed
    FROM {sql.RECORDS} WHERE text IS NULL
), tried AS (
    SELECT topic_partition, record_offset, list_filter([
               ['wrapped', whole ->> '$.data.author_id', whole ->> '$.data.text'],
               ['capitalised', whole ->> '$.author_id', whole ->> '$.Text'],
               ['body', whole ->> '$.author_id', whole ->> '$.body'],
               ['array', whole ->> '$[0]', whole ->> '$[1]'],
               ['cut_off', closed ->> '$.author_id', closed ->> '$.text']
           ], lambda found: found[3] IS NOT NULL)[1] AS post
    FROM failed
)
SELECT topic_partition, record_offset, post[1] AS repair, post[2] AS author_id, cleaned AS text
FROM {sql.with_nonempty_words("tried", "post[3]")}
"""


def partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each topic partition's volume and top sender to help diagnose partition lag."""
    return topic_health.partition_load(read_table(spark, data_dir, "topic_records"))


PARTITION_LOAD_SQL = """
WITH busiest AS (
    SELECT DISTINCT ON (topic_partition) topic_partition, record_key AS sender, count(*) AS sent
    FROM topic_records WHERE sender IS NOT NULL GROUP BY ALL ORDER BY sent DESC, sender
), totals AS (
    SELECT topic_partition, count(*) AS deliveries,
           coalesce(sum(octet_length(value)), 0)::BIGINT AS payload_bytes,
           count(DISTINCT record_key) AS senders
    FROM topic_records GROUP BY ALL
)
SELECT totals.*, try(decode(sender)) AS top_sender, sent / deliveries AS top_sender_share
FROM totals LEFT JOIN busiest USING (topic_partition)
"""


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges, which the cleaning stream silently skips."""
    return topic_health.offset_gaps(read_table(spark, data_dir, "topic_records"))


OFFSET_GAPS_SQL = f"""
SELECT topic_partition, lag(record_offset) OVER w + 1 AS first_missing,
       record_offset - 1 AS last_missing, record_offset - first_missing AS missing,
       lag(record_time) OVER w AS time_before, record_time AS time_after
FROM {sql.RECORDS}
WINDOW w AS (PARTITION BY topic_partition ORDER BY record_offset)
QUALIFY missing > 0
"""


def topic_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate and late records to help choose a watermark delay for streaming counts."""
    return topic_health.topic_lateness(read_table(spark, data_dir, "topic_records"))


TOPIC_LATENESS_SQL = f"""
WITH delays AS (
    SELECT topic_partition, {sql.to_utc("record_time")}::DATE AS day, count(*) AS deliveries,
           epoch_us(max(record_time) OVER (PARTITION BY topic_partition ORDER BY record_offset))
               - epoch_us(record_time) AS delay
    FROM topic_records GROUP BY topic_partition, record_offset, record_time
)
SELECT topic_partition, day, count(*) AS records, sum(deliveries - 1)::BIGINT AS repeats,
       count(*) FILTER (delay > 600e6) AS late_10_minutes,
       count(*) FILTER (delay > 86400e6) AS late_1_day, max(delay) // 1000 AS max_delay_ms
FROM delays GROUP BY topic_partition, day
"""
