"""Registry of streaming jobs, configured from the input tables to run on a live topic."""

from pyspark.sql import DataFrame, SparkSession

from wordwash.operators.cleaning import Cleaner
from wordwash.plans.inputs import load_cleaner
from wordwash.sources.tables import read_table
from wordwash.streaming import activity, posts, trends, words
from wordwash.streaming.job import StreamJob

# Maps each job name to its class and input tables. "stop_words" is passed as a Cleaner.
LIVE_JOBS = {
    "posts_by_record_id": (posts.PostsByRecordId, "stop_words"),
    "validation": (posts.Validation, "stop_words"),
    "lemma_posts": (posts.LemmaPosts, "stop_words", "lexicon"),
    "lemmas_in_context": (posts.LemmasInContext, "tagged_sentences", "inflections"),
    "first_deliveries": (posts.FirstDeliveries, "stop_words"),
    "author_latest": (posts.AuthorLatest, "stop_words"),
    "search_alerts": (posts.SearchAlerts, "stop_words", "saved_searches"),
    "word_counts": (words.WordCounts, "stop_words"),
    "hourly_word_counts": (words.HourlyWordCounts, "stop_words"),
    "closed_hour_counts": (words.ClosedHourCounts, "stop_words"),
    "new_words": (words.NewWords, "stop_words", "posts"),
    "heavy_words": (words.HeavyWords, "stop_words"),
    "top_hashtags": (trends.TopHashtags,),
    "word_bursts": (trends.WordBursts, "stop_words"),
    "author_sessions": (activity.AuthorSessions, "stop_words"),
    "reply_times": (activity.ReplyTimes,),
}


def open_job(spark: SparkSession, name: str, data_dir: str, job_dir: str) -> StreamJob:
    """Create the named job, ready to start or read, with tables and checkpoint in ``job_dir``."""
    job_cls, *tables = LIVE_JOBS[name]
    return job_cls(
        spark, job_dir, *(_load_job_input(spark, data_dir, table) for table in tables)
    )


def _load_job_input(
    spark: SparkSession, data_dir: str, table: str
) -> Cleaner | DataFrame:
    if table == "stop_words":
        return load_cleaner(spark, data_dir)
    return read_table(spark, data_dir, table)
