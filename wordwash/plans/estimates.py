"""Approximate aggregation jobs that avoid the large shuffles or tables exact results would need."""

from pyspark.sql import DataFrame, SparkSession

from wordwash.operators import sketches
from wordwash.plans.inputs import (
    load_word_counts,
    load_posts_with_words,
    load_word_occurrences,
)
from wordwash.session import new_shared_path
from wordwash.sources.stored import Table
from wordwash.sources.tables import read_table


def approx_daily_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate daily, trailing-week and cumulative vocabulary size from saved daily sketches."""
    daily_sketches = sketches.build_daily_sketches(
        load_word_occurrences(spark, data_dir)
    )
    return sketches.estimate_vocabulary_sizes(
        _save_and_reload(daily_sketches, output_dir)
    )


def approx_word_frequencies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate the count of every lexicon word from a saved, fixed-size count-min sketch."""
    sketch = sketches.build_count_min_sketch(load_word_counts(spark, data_dir))
    words = read_table(spark, data_dir, "lexicon")
    return sketches.estimate_counts(words, _save_and_reload(sketch, output_dir))


def approx_word_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct authors per word, to tell widespread use from one account's repetition."""
    return sketches.estimate_word_reach(load_word_occurrences(spark, data_dir))


def approx_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily median and tail percentiles of post length, before and after cleaning."""
    return sketches.length_quantiles(load_posts_with_words(spark, data_dir))


def _save_and_reload(sketch: DataFrame, output_dir: str | None) -> DataFrame:
    spark = sketch.sparkSession
    table = Table(spark, output_dir or new_shared_path(spark, "summary"), sketch.schema)
    table.replace(sketch)
    return table.read()
