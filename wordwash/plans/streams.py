"""Run the streaming jobs to completion by replaying the stored topic."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from wordwash.models.sentiment import SentimentModel, training_posts
from wordwash.operators.execution import temporary_tables
from wordwash.plans import sql
from wordwash.plans.inputs import load_cleaner
from wordwash.session import new_shared_path
from wordwash.sources.tables import read_table, read_texts, table_path
from wordwash.streaming import activity, posts, replay, trends, words
from wordwash.streaming.job import StreamJob

_STREAM_WORDS = f"(SELECT *, unnest(words) AS word FROM {sql.CLEANED_DELIVERIES})"


def stream_upsert_by_record_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert posts by deterministic record ID, then replay the topic without adding duplicates."""
    job = posts.PostsByRecordId(
        spark, _new_stream_folder(spark), load_cleaner(spark, data_dir)
    )
    with replay.in_batches(
        spark, table_path(data_dir, "topic_records"), min_batches=1
    ) as topic:
        for run_name in ("first-run", "replay"):
            replay.drain(job, topic, checkpoint=f"{job.folder}/{run_name}")
    return job.read()


STREAM_UPSERT_BY_RECORD_ID_SQL = f"""
SELECT sha256(concat_ws(chr(31), topic, topic_partition, record_offset)) AS id,
       author_id, cleaned AS text
FROM {sql.CLEANED_RECORDS}
"""


def stream_validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit cleaned posts, and quarantine all other records with a rejection reason."""
    job = posts.Validation(
        spark, _new_stream_folder(spark), load_cleaner(spark, data_dir)
    )
    return _replay_and_read(job, data_dir, min_batches=1)


STREAM_VALIDATE_RECORDS_SQL = f"""
SELECT topic_partition, record_offset,
       CASE WHEN value IS NULL THEN 'no_value' WHEN payload IS NULL THEN 'malformed'
            WHEN text IS NULL THEN 'no_text' WHEN len({sql.split("text")}) = 0 THEN 'blank'
            WHEN len(words) = 0 THEN 'no_words' ELSE 'ok' END AS status,
       nullif(cleaned, '') AS text, octet_length(value) AS value_bytes
FROM {sql.with_words(sql.DELIVERIES)}
"""


def stream_lemma_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce each incoming post to the lemmas of its content words."""
    lexicon = read_table(spark, data_dir, "lexicon")
    job = posts.LemmaPosts(
        spark, _new_stream_folder(spark), load_cleaner(spark, data_dir), lexicon
    )
    return _replay_and_read(job, data_dir, min_batches=1)


STREAM_LEMMA_POSTS_SQL = f"""
SELECT * FROM {sql.content_lemmas(sql.DELIVERIES, "topic_partition, record_offset, author_id")}
"""


def stream_lemmatize_in_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each incoming post with a trained POS tagger, then keep and lemmatise content words."""
    sentences = read_texts(spark, data_dir, "tagged_sentences")
    inflections = read_table(spark, data_dir, "inflections")
    return _replay_and_read(
        posts.LemmasInContext(spark, _new_stream_folder(spark), sentences, inflections),
        data_dir,
    )


def stream_drop_resent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the stream and deduplicate payloads within each UTC day."""
    job = posts.FirstDeliveries(
        spark, _new_stream_folder(spark), load_cleaner(spark, data_dir)
    )
    return _replay_and_read(job, data_dir)


STREAM_DROP_RESENT_SQL = f"""
SELECT record_time::DATE AS day, author_id, cleaned AS text
FROM {sql.CLEANED_DELIVERIES} GROUP BY day, value, author_id, cleaned
"""


def stream_author_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep each author's latest cleaned post, tolerating late and duplicate records."""
    job = posts.AuthorLatest(
        spark, _new_stream_folder(spark), load_cleaner(spark, data_dir)
    )
    return _replay_and_read(job, data_dir)


STREAM_AUTHOR_LATEST_SQL = f"""
SELECT DISTINCT ON (author_id)
       author_id, cleaned AS text, record_time, topic_partition, record_offset
FROM {sql.CLEANED_DELIVERIES} WHERE author_id IS NOT NULL
ORDER BY record_time DESC, topic_partition DESC, record_offset DESC
"""


def stream_search_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert whenever a post contains all the terms of a saved search."""
    searches = read_table(spark, data_dir, "saved_searches")
    job = posts.SearchAlerts(
        spark, _new_stream_folder(spark), load_cleaner(spark, data_dir), searches
    )
    return _replay_and_read(job, data_dir, min_batches=1)


STREAM_SEARCH_ALERTS_SQL = f"""
SELECT search_id, topic_partition, record_offset, author_id, r.cleaned AS text
FROM {sql.CLEANED_RECORDS} r JOIN {sql.with_nonempty_words("saved_searches", "phrase")} s
     ON list_has_all(r.words, s.words)
"""


def stream_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each incoming post with a sentiment model trained on the archive."""
    job_dir = _new_stream_folder(spark)
    cleaner = load_cleaner(spark, data_dir)
    labels = read_table(spark, data_dir, "post_labels")
    training_df = cleaner.with_words(
        training_posts(read_texts(spark, data_dir, "posts"), labels)
    )
    with temporary_tables(spark) as materialize:
        SentimentModel.fit(training_df, materialize).save(f"{job_dir}/model")
    job = posts.SentimentScoring(spark, job_dir, cleaner, f"{job_dir}/model")
    return _replay_and_read(job, data_dir, min_batches=1)


def stream_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts of the stream's cleaned words."""
    return _replay_and_read(
        words.WordCounts(
            spark, _new_stream_folder(spark), load_cleaner(spark, data_dir)
        ),
        data_dir,
    )


STREAM_WORD_COUNT_SQL = (
    f"SELECT word, count(*) AS count FROM {_STREAM_WORDS} GROUP BY word"
)


def stream_hourly_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words per event-time hour, updating the counts when late records arrive."""
    job = words.HourlyWordCounts(
        spark, _new_stream_folder(spark), load_cleaner(spark, data_dir)
    )
    return _replay_and_read(job, data_dir)


STREAM_HOURLY_WORD_COUNTS_SQL = f"""
SELECT date_trunc('hour', record_time) AS hour_start, word, count(*) AS count
FROM {_STREAM_WORDS} GROUP BY ALL
"""


def stream_closed_hour_counts(
    spark: SparkSession, data_dir: str, span: timedelta = timedelta(hours=6)
) -> DataFrame:
    """Append final hourly word counts using a two-hour watermark, dropping late records.

    The topic is replayed in offset order, one ``span`` of event time per micro-batch, and windows
    close between batches. A shorter span means smaller batches and less state. The last windows
    stay open and are not emitted.
    """
    job = words.ClosedHourCounts(
        spark, _new_stream_folder(spark), load_cleaner(spark, data_dir)
    )
    replay.replay_in_event_time(job, read_table(spark, data_dir, "topic_records"), span)
    return job.read()


STREAM_CLOSED_HOUR_COUNTS_SQL = f"""
WITH delivered AS (
    SELECT *, time_bucket(INTERVAL 6 HOUR, max(record_time) OVER clock) AS delivery
    FROM {sql.with_words(sql.DELIVERIES)}
    WINDOW clock AS (PARTITION BY topic_partition ORDER BY record_offset)
), progress AS (
    SELECT delivery, lag(max(record_time)) OVER (ORDER BY delivery) AS reached,
           max(max(record_time)) OVER () AS final
    FROM delivered GROUP BY delivery
)
SELECT hour_start, word, count(*) AS count
FROM (SELECT delivery, date_trunc('hour', record_time) AS hour_start, unnest(words) AS word
      FROM delivered) JOIN progress USING (delivery)
WHERE hour_start + INTERVAL 3 HOUR <= final
  AND coalesce(hour_start + INTERVAL 3 HOUR > reached, true)
GROUP BY ALL
"""


def stream_new_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words in the stream that are absent from the archive, with their first occurrence."""
    archive = read_texts(spark, data_dir, "posts")
    job = words.NewWords(
        spark, _new_stream_folder(spark), load_cleaner(spark, data_dir), archive
    )
    return _replay_and_read(job, data_dir)


STREAM_NEW_WORDS_SQL = f"""
SELECT word, count(*) AS count, min(record_time) AS first_seen,
       first(author_id ORDER BY record_time, topic_partition, record_offset) AS first_author_id
FROM {_STREAM_WORDS} ANTI JOIN {sql.WORD_COUNTS} USING (word) GROUP BY word
"""


def stream_heavy_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (words making up at least 0.2% of the stream) using bounded state."""
    return _replay_and_read(
        words.HeavyWords(
            spark, _new_stream_folder(spark), load_cleaner(spark, data_dir)
        ),
        data_dir,
    )


def stream_sliding_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five hashtags in each six-hour window, sliding by one hour."""
    return _replay_and_read(
        trends.TopHashtags(spark, _new_stream_folder(spark)), data_dir
    )


STREAM_SLIDING_TOP_HASHTAGS_SQL = f"""
WITH counts AS (
    SELECT date_trunc('hour', record_time) - to_hours(back) AS window_start, hashtag,
           count(*) AS records
    FROM (SELECT record_time, unnest(list_distinct({sql.extract_prefixed_names("#", "text")})) AS hashtag
          FROM {sql.RECORDS}), range(6) AS hours(back)
    GROUP BY ALL
)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY records DESC, hashtag)::INT AS rank,
       hashtag, records
FROM counts QUALIFY rank <= 5
"""


def stream_word_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag words whose hourly frequency spikes above their rate over the previous 24 hours."""
    job = trends.WordBursts(
        spark, _new_stream_folder(spark), load_cleaner(spark, data_dir)
    )
    return _replay_and_read(job, data_dir)


STREAM_WORD_BURSTS_SQL = f"""
WITH hourly AS (
    SELECT date_trunc('hour', record_time) AS hour_start, word, count(*) AS records
    FROM (SELECT record_time, unnest(list_distinct(words)) AS word FROM {sql.CLEANED_RECORDS})
    GROUP BY ALL
)
SELECT a.hour_start, a.word, a.records, coalesce(sum(b.records), 0)::BIGINT AS earlier_records
FROM hourly a LEFT JOIN hourly b
     ON a.word = b.word AND b.hour_start < a.hour_start
        AND b.hour_start >= a.hour_start - INTERVAL 24 HOUR
WHERE a.records >= 4
  AND a.hour_start >= (SELECT {sql.to_utc("min(record_time)")} FROM topic_records) + INTERVAL 24 HOUR
GROUP BY ALL HAVING 3 * a.records > earlier_records
"""


def stream_author_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each author's posts into sessions that end after more than 30 minutes of inactivity."""
    job = activity.AuthorSessions(
        spark, _new_stream_folder(spark), load_cleaner(spark, data_dir)
    )
    return _replay_and_read(job, data_dir)


STREAM_AUTHOR_SESSIONS_SQL = f"""
WITH marked AS (
    SELECT author_id, record_time, len(words) AS size,
           record_time > lag(record_time) OVER w + INTERVAL 30 MINUTE AS opens
    FROM {sql.CLEANED_RECORDS} WHERE author_id IS NOT NULL
    WINDOW w AS (PARTITION BY author_id ORDER BY record_time)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY author_id ORDER BY record_time) AS n
    FROM marked
)
SELECT author_id, min(record_time) AS first_at, max(record_time) AS last_at,
       count(*) AS records, sum(size)::BIGINT AS words
FROM numbered GROUP BY author_id, n
"""


def stream_reply_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each mention with the mentioned account's first reply within an hour."""
    return _replay_and_read(
        activity.ReplyTimes(spark, _new_stream_folder(spark)), data_dir
    )


STREAM_REPLY_TIMES_SQL = f"""
WITH mentions AS (
    FROM (SELECT topic_partition, record_offset, record_time, {sql.lower("author_id")} AS source,
                 unnest(list_distinct({sql.extract_prefixed_names("@", "text")})) AS target
          FROM {sql.RECORDS} WHERE author_id <> '')
    WHERE source <> target
)
SELECT q.topic_partition, q.record_offset, q.target, q.source, q.record_time AS asked_at,
       min(a.record_time) AS answered_at
FROM mentions q LEFT JOIN mentions a
     ON a.source = q.target AND a.target = q.source
        AND a.record_time > q.record_time AND a.record_time <= q.record_time + INTERVAL 1 HOUR
GROUP BY ALL
"""


def _new_stream_folder(spark: SparkSession) -> str:
    return new_shared_path(spark, "stream")


def _replay_and_read(job: StreamJob, data_dir: str, min_batches: int = 2) -> DataFrame:
    with replay.in_batches(
        job.spark, table_path(data_dir, "topic_records"), min_batches
    ) as topic:
        replay.drain(job, topic)
    return job.read()
