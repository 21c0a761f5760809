"""Author sessionization and reply time jobs that handle arbitrarily late data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordwash.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    time_bucket_index,
)
from wordwash.operators.cleaning import Cleaner
from wordwash.operators.features import explode_mentions
from wordwash.operators.ordering import MIN, with_running_aggregates
from wordwash.operators.records import RECORD_KEY, decode
from wordwash.sources.stored import DELETED, KeyedTable
from wordwash.streaming.history import Hours
from wordwash.streaming.job import DeduplicatingJob


class AuthorSessions(DeduplicatingJob):
    """Groups each author's posts into sessions, split by gaps longer than ``gap_minutes``.

    Records less than the gap apart always share a session, so they are pre-aggregated into time
    buckets of that length. Even the most active author then has only one row per bucket to sort.
    """

    def __init__(
        self, spark: SparkSession, folder: str, cleaner: Cleaner, gap_minutes: int = 30
    ):
        super().__init__(spark, folder)
        self._cleaner = cleaner
        self._gap = gap_minutes * MICROS_PER_MINUTE
        schema = "author_id string, first_at timestamp, last_at timestamp, records bigint, words bigint"
        keys = ["first_at", "author_id"]
        self.table = KeyedTable(spark, f"{folder}/sessions", schema, keys, prune=True)

    def transform(self, records: DataFrame) -> DataFrame:
        posts = self._cleaner.with_words(
            decode(records).filter(F.col("author_id").isNotNull())
        )
        word_count = F.array_size("words").alias("words")
        post_lengths = posts.select(*RECORD_KEY, "record_time", "author_id", word_count)
        return post_lengths.filter(F.col("words") > 0)

    def merge(self, batch_df: DataFrame, label: str) -> None:
        batch_hours = Hours.of(batch_df, "record_time")
        if not batch_hours:
            return
        bucket = time_bucket_index(F.col("record_time"), self._gap).alias("slot")
        buckets = batch_df.groupBy("author_id", bucket).agg(
            F.min("record_time").alias("first_at"),
            F.max("record_time").alias("last_at"),
            F.count("*").alias("records"),
            F.sum("words").alias("words"),
        )
        margin = -(-self._gap // MICROS_PER_HOUR)
        candidates = self.table.read(
            batch_hours.reach("first_at", "last_at", margin, margin)
        )
        stored = candidates.join(
            batch_df.select("author_id").distinct(), "author_id", "semi"
        )
        self.table.write(
            self._join_up(buckets.unionByName(stored, allowMissingColumns=True)), label
        )

    def _join_up(self, intervals: DataFrame) -> DataFrame:
        """Merge new buckets with stored sessions, tombstoning any session merged into another."""
        window = Window.partitionBy("author_id").orderBy("first_at")
        previous_end = F.max("last_at").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        within_gap = (
            F.unix_micros("first_at") - F.unix_micros(previous_end) <= self._gap
        )
        is_superseded = F.col("slot").isNull() & (F.col("first_at") > F.col("start"))
        sessions = (
            intervals.withColumn(
                "start", F.when(within_gap, None).otherwise(F.col("first_at"))
            )
            .withColumn("start", F.max("start").over(window))
            .groupBy("author_id", "start")
            .agg(
                F.max("last_at").alias("last_at"),
                F.sum("records").alias("records"),
                F.sum("words").alias("words"),
                F.count("slot").alias("new_slots"),
                F.collect_list(F.when(is_superseded, F.col("first_at"))).alias(
                    "absorbed"
                ),
            )
        )
        return (
            sessions.filter(F.col("new_slots") > 0)
            .withColumn(
                "first_at", F.explode(F.array_append("absorbed", F.col("start")))
            )
            .withColumn(DELETED, F.col("first_at") > F.col("start"))
        )


class ReplyTimes(DeduplicatingJob):
    """Tracks each mention and the time of its first reply within ``within_minutes``.

    To avoid joining each mention to all its replies, mention timestamps are sorted per account
    pair, and each is matched to the next one in the opposite direction.
    """

    _PAIR = ("low", "high")

    def __init__(self, spark: SparkSession, folder: str, within_minutes: int = 60):
        super().__init__(spark, folder)
        self._within = within_minutes * MICROS_PER_MINUTE
        schema = (
            "topic_partition bigint, record_offset bigint, target string, source string, "
            "asked_at timestamp, answered_at timestamp"
        )
        keys = ["asked_at", *RECORD_KEY, "target", "source"]
        self.table = KeyedTable(spark, f"{folder}/mentions", schema, keys, prune=True)

    def transform(self, records: DataFrame) -> DataFrame:
        asked_at = F.col("record_time").alias("asked_at")
        return explode_mentions(decode(records)).select(
            *RECORD_KEY, "target", "source", asked_at
        )

    def merge(self, batch_df: DataFrame, label: str) -> None:
        batch_hours = Hours.of(batch_df, "asked_at")
        if not batch_hours:
            return
        margin = -(-self._within // MICROS_PER_HOUR)
        new_mentions = self._with_pair(batch_df).withColumn("stored", F.lit(False))
        stored = self.table.read(
            batch_hours.reach("asked_at", before=margin, after=margin)
        )
        mentions = (
            self._with_pair(stored)
            .join(new_mentions.select(*self._PAIR).distinct(), list(self._PAIR), "semi")
            .withColumn("stored", F.lit(True))
            .unionByName(new_mentions, allowMissingColumns=True)
        )

        reply_at = F.when(F.col("upward"), F.col("next_downward")).otherwise(
            F.col("next_upward")
        )
        within_limit = (
            F.unix_micros(reply_at) - F.unix_micros("asked_at") <= self._within
        )
        first_reply_at = F.least("answered_at", F.when(within_limit, reply_at))
        upserts = (
            mentions.join(self._next_mentions(mentions), [*self._PAIR, "asked_at"])
            .filter(~F.col("stored") | ~first_reply_at.eqNullSafe(F.col("answered_at")))
            .withColumn("answered_at", first_reply_at)
        )
        self.table.write(upserts, label)

    @staticmethod
    def _with_pair(mentions: DataFrame) -> DataFrame:
        return mentions.withColumns(
            {
                "low": F.least("source", "target"),
                "high": F.greatest("source", "target"),
                "upward": F.col("source") < F.col("target"),
            }
        )

    def _next_mentions(self, mentions: DataFrame) -> DataFrame:
        """For each account pair and timestamp, find the next mention time in each direction."""
        asked_at = F.col("asked_at")
        mention_times = mentions.groupBy(*self._PAIR, asked_at).agg(
            F.max("upward").alias("any_upward"), F.min("upward").alias("all_upward")
        )
        return with_running_aggregates(
            mention_times.withColumn(
                "block", -time_bucket_index(asked_at, MICROS_PER_MINUTE)
            ),
            self._PAIR,
            [asked_at.desc()],
            next_upward=(MIN, F.when(F.col("any_upward"), asked_at)),
            next_downward=(MIN, F.when(~F.col("all_upward"), asked_at)),
        )
