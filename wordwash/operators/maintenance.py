"""Update stored tables incrementally, writing only the changed rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordwash.functions.times import utc_day
from wordwash.operators.cleaning import Cleaner
from wordwash.operators.execution import materialize, temporary_tables
from wordwash.operators.lexicon import most_frequent_tags
from wordwash.operators.records import RECORD_KEY, decode
from wordwash.sources import files
from wordwash.sources.stored import DELETED, KeyedTable, AggregateTable


def append_missing_rows(path: str, source_df: DataFrame) -> DataFrame:
    """Append the source rows missing from a plain Parquet directory and return its contents.

    Reruns are idempotent. Existing data is never deleted, so a ``ValueError`` is raised if the
    directory contains rows that are not in ``source_df``.
    """
    spark = source_df.sparkSession
    missing_df = source_df
    reader = spark.read.schema(source_df.schema)
    if files.glob_paths(spark, f"{path}/[^_.]*"):
        existing_df = reader.parquet(path)
        if not existing_df.exceptAll(source_df).isEmpty():
            raise ValueError(
                f"{path} holds rows that this run doesn't give; name a new folder"
            )
        missing_df = source_df.exceptAll(existing_df)
    missing_df.write.parquet(path, mode="append")
    return reader.parquet(path)


def sync_table(table: KeyedTable, source_df: DataFrame) -> None:
    """Sync a keyed table to ``source_df``, applying inserts, updates and deletes in one write."""
    value_cols = [name for name in table.schema.names if name not in table.keys]

    def pack_values(df: DataFrame, name: str) -> DataFrame:
        return df.select(*table.keys, F.struct(*value_cols).alias(name))

    joined_df = pack_values(table.read(), "stored").join(
        pack_values(source_df, "wanted"), table.keys, "full"
    )
    changes = joined_df.filter(~F.col("stored").eqNullSafe(F.col("wanted")))
    table.write(
        changes.select(*table.keys, "wanted.*", F.col("wanted").isNull().alias(DELETED))
    )


def diff_post_texts(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Compare two snapshots of cleaned posts, returning ``post_id, action, old_text, new_text``."""
    old_text = F.col("old_text")
    new_text = F.col("new_text")
    action = (
        F.when(old_text.isNull(), "insert")
        .when(new_text.isNull(), "delete")
        .when(old_text != new_text, "update")
        .otherwise("keep")
    )
    return (
        before_df.selectExpr("post_id", "text AS old_text")
        .join(after_df.selectExpr("post_id", "text AS new_text"), "post_id", "full")
        .select("post_id", action.alias("action"), old_text, new_text)
    )


def refresh_lexicon(
    lexicon: KeyedTable, sentences: DataFrame, min_count: int = 3
) -> DataFrame:
    """Upsert the most frequent tag of each word tagged at least ``min_count`` times.

    Returns the updated lexicon with each word's count in ``seen`` and the ``action`` taken.
    """
    learned_tags = most_frequent_tags(sentences).withColumnRenamed("tag", "learned")
    action = (
        F.when(
            (F.col("seen") < min_count) | F.col("learned").eqNullSafe(F.col("tag")),
            "keep",
        )
        .when(F.col("listed"), "update")
        .otherwise("insert")
    )
    existing_df = lexicon.read().withColumn("listed", F.lit(True))
    actions_df = materialize(
        learned_tags.join(existing_df, "word", "left").withColumn("action", action)
    )
    lexicon.write(
        actions_df.filter(F.col("action") != "keep").withColumn("tag", F.col("learned"))
    )
    return (
        lexicon.read()
        .join(actions_df.select("word", "seen", "action"), "word", "left")
        .fillna({"seen": 0, "action": "keep"})
    )


class WordCountTable:
    """Incrementally loaded word count table. A completed load is never applied twice."""

    def __init__(self, spark: SparkSession, path: str, cleaner: Cleaner):
        self._cleaner = cleaner
        self._table = AggregateTable(
            spark,
            path,
            "word string, count bigint, first_day date, last_day date",
            {"count": F.sum, "first_day": F.min, "last_day": F.max},
        )

    def read(self) -> DataFrame:
        """Return each word with its count and the first and last UTC day it was used."""
        return self._table.read()

    def load_archive(self, posts: DataFrame) -> None:
        """Add the word counts of the post archive as a single load."""
        dated_df = posts.withColumn("day", utc_day(F.col("posted_at")))
        self._table.write(self._count(dated_df), "archive")

    def load_days(self, records: DataFrame) -> list[date]:
        """Load complete UTC days of wire records, one load per day, and return the sorted days.

        Records are cleaned once, regardless of how many days they span. Records for days already
        loaded are skipped, even if they are new. Load a day only after its late records have
        arrived (see the ``topic_lateness`` job), or use
        :class:`wordwash.streaming.words.WordCounts`.
        """
        dated_df = records.select(
            *RECORD_KEY, utc_day(F.col("record_time")).alias("day"), "value"
        )
        days = sorted(row.day for row in dated_df.select("day").distinct().collect())
        if pending_days := [day for day in days if not self._table.has(f"day-{day}")]:
            posts = decode(dated_df.filter(F.col("day").isin(pending_days)).distinct())
            with temporary_tables(self._table.spark) as materializer:
                daily_counts = materializer(
                    self._count(posts, "day").sortWithinPartitions("day")
                )
                for day in pending_days:
                    self._table.write(
                        daily_counts.filter(F.col("day") == day), f"day-{day}"
                    )
        return days

    def _count(self, dated_df: DataFrame, *keys: str) -> DataFrame:
        return (
            self._cleaner.count_words(dated_df, "day")
            .groupBy(*keys, "word")
            .agg(
                F.sum("count").alias("count"),
                F.min("day").alias("first_day"),
                F.max("day").alias("last_day"),
            )
        )
