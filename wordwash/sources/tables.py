"""Input tables, each stored as a ``NAME.parquet`` file or directory in one data directory."""

from pyspark.sql import DataFrame, SparkSession

from wordwash.sources import files

SCHEMAS = {
    "topic_records": (
        "record_offset bigint, topic_partition bigint, topic string, record_key binary, "
        "value binary, record_time timestamp, timestamp_type int"
    ),
    "posts": "post_id bigint, author_id string, text string, posted_at timestamp",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "post_labels": "post_id bigint, sentiment string",
    "tagged_sentences": "sentence_id bigint, tokens array<struct<word: string, tag: string>>",
    "lexicon": "word string, tag string, lemma string",
    "inflections": "word string, word_class string, lemma string",
    "stop_words": "word string, list_name string",
    "slang_rules": "term string, expansion string",
    "saved_searches": "search_id bigint, phrase string",
}

# Spark's minimum file split size. A row group is never split across tasks.
_SPLIT_BYTES = 4 << 20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_texts(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for CPU-intensive processing; see :func:`repartition_if_needed`."""
    return repartition_if_needed(
        read_table(spark, data_dir, name), table_path(data_dir, name)
    )


def repartition_if_needed(df: DataFrame, path: str) -> DataFrame:
    """Repartition data read from ``path`` if the scan would leave at least half the cores idle.

    Large tables already have enough input splits and are never shuffled here.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    stats = files.get_file_stats(spark, path)
    if 2 * stats.files > cores:
        return df
    if (
        2 * (stats.size // _SPLIT_BYTES) > cores
        and 2 * files.count_row_groups(spark, path) > cores
    ):
        return df
    return df.repartition(cores)
