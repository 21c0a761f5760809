"""Input loaders shared by most jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordwash.operators.cleaning import Cleaner
from wordwash.operators.counts import with_day
from wordwash.sources.tables import read_table, read_texts


def load_cleaner(
    spark: SparkSession, data_dir: str, list_name: str = "english"
) -> Cleaner:
    """Create a cleaner using the named list from the ``stop_words`` table."""
    return Cleaner(
        read_table(spark, data_dir, "stop_words").filter(
            F.col("list_name") == list_name
        )
    )


def load_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``word, count`` for the cleaned words of all archived posts."""
    return load_cleaner(spark, data_dir).count_words(
        read_texts(spark, data_dir, "posts")
    )


def load_daily_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``day, word, count`` for the cleaned words of archived posts with a timestamp."""
    posts = with_day(read_texts(spark, data_dir, "posts"))
    return load_cleaner(spark, data_dir).count_words(posts, "day")


def load_posts_with_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all archived posts with their cleaned ``words``."""
    return load_cleaner(spark, data_dir).with_words(
        read_texts(spark, data_dir, "posts")
    )


def load_word_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per occurrence of a cleaned ``word``, with its post's other columns."""
    return load_cleaner(spark, data_dir).each_word(read_texts(spark, data_dir, "posts"))
