"""Running word counts. Totals are kept in Spark's state store; each batch writes its updates."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordwash.functions.times import utc_hour
from wordwash.operators.cleaning import Cleaner
from wordwash.operators.execution import BucketedTable, materialize, temporary_tables
from wordwash.operators.records import RECORD_KEY, decode
from wordwash.sources.stored import KeyedTable, Table
from wordwash.streaming.job import StreamJob

_HOURLY_SCHEMA = "hour_start timestamp, word string, count bigint"


class WordCounts(StreamJob):
    """Maintains a running count of every cleaned word since the stream started."""

    def __init__(self, spark: SparkSession, folder: str, cleaner: Cleaner):
        super().__init__(spark, folder)
        self._cleaner = cleaner
        schema = "word string, count bigint"
        self.table = KeyedTable(spark, f"{folder}/counts", schema, ["word"], prune=True)

    def transform(self, records: DataFrame) -> DataFrame:
        return self._cleaner.each_word(decode(records)).groupBy("word").count()


class HourlyWordCounts(StreamJob):
    """Maintains word counts per event-time hour, updating them when late records arrive."""

    def __init__(self, spark: SparkSession, folder: str, cleaner: Cleaner):
        super().__init__(spark, folder)
        self._cleaner = cleaner
        keys = ["hour_start", "word"]
        self.table = KeyedTable(
            spark, f"{folder}/counts", _HOURLY_SCHEMA, keys, prune=True
        )

    def transform(self, records: DataFrame) -> DataFrame:
        posts = decode(records).withColumn("hour_start", utc_hour(F.col("record_time")))
        return self._cleaner.each_word(posts).groupBy("hour_start", "word").count()


class ClosedHourCounts(StreamJob):
    """Appends each hour's final word counts once the watermark, delayed by ``lateness``, passes it.

    Late records for closed windows are dropped, and only open windows are kept in state.
    """

    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        cleaner: Cleaner,
        lateness: str = "2 hours",
    ):
        super().__init__(spark, folder)
        self._cleaner = cleaner
        self._lateness = lateness
        self.table = Table(spark, f"{folder}/counts", _HOURLY_SCHEMA, prune=True)

    def transform(self, records: DataFrame) -> DataFrame:
        posts = decode(records.withWatermark("record_time", self._lateness))
        return (
            self._cleaner.each_word(
                posts.withColumn("hour", F.window("record_time", "1 hour"))
            )
            .groupBy("hour", "word")
            .count()
            .selectExpr("hour.start AS hour_start", "word", "count")
        )


class NewWords(StreamJob):
    """Tracks the count and first occurrence of words absent from an archive of raw posts.

    The archive's common words are filtered out before aggregation, which keeps most of the text out
    of state. Its remaining vocabulary can be arbitrarily large, so it is bucketed once and removed
    from each batch's updates with an anti join.
    """

    # Common words are short and occur more than once per this many archive words (8 MB total max).
    _ONE_WORD_IN = 250_000
    _COMMON_WORD_BYTES = 32

    def __init__(
        self, spark: SparkSession, folder: str, cleaner: Cleaner, archive: DataFrame
    ):
        super().__init__(spark, folder)
        self._cleaner = cleaner
        with temporary_tables(spark) as write_temp_table:
            counts = write_temp_table(cleaner.count_words(archive))
            total = counts.agg(F.sum("count")).first()[0] or 0
            is_short = F.octet_length("word") <= self._COMMON_WORD_BYTES
            is_common = is_short & (F.col("count") > total // self._ONE_WORD_IN)
            self._common = materialize(counts.filter(is_common).select("word"))
            self._known = BucketedTable(counts, "word")
        schema = (
            "word string, count bigint, first_seen timestamp, first_author_id string"
        )
        self.table = KeyedTable(spark, f"{folder}/words", schema, ["word"], prune=True)

    def transform(self, records: DataFrame) -> DataFrame:
        first_occurrence = F.min(F.struct("record_time", *RECORD_KEY, "author_id"))
        return (
            self._cleaner.each_word(decode(records))
            .join(F.broadcast(self._common), "word", "anti")
            .groupBy("word")
            .agg(
                F.count("*").alias("count"),
                first_occurrence["record_time"].alias("first_seen"),
                first_occurrence["author_id"].alias("first_author_id"),
            )
        )

    def store(self, batch: DataFrame, label: str) -> None:
        super().store(self._known.unmatched(batch), label)


class HeavyWords(StreamJob):
    """Tracks heavy hitters: words that make up at least ``min_share`` of the stream.

    The state is Spark's fixed-size frequent-items sketch, whose error is at most :attr:`ERROR`
    times the total word count. Words up to ``2 * ERROR`` below ``min_share`` may also be included.
    """

    output_mode = "complete"

    # Tracking 12,000 words requires a sketch of 2**14 slots, with an error bound of 3.5 / slots.
    TRACKED = 12_000
    ERROR = 3.5 / 2**14

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        cleaner: Cleaner,
        min_share: float = 0.002,
    ):
        if min_share < 3 * self.ERROR:
            raise ValueError(f"min_share must be at least {3 * self.ERROR:.5f}")
        super().__init__(spark, folder)
        self._cleaner = cleaner
        self._threshold = min_share - self.ERROR
        schema = "word string, estimate bigint, total_words bigint"
        self.table = Table(spark, f"{folder}/words", schema, prune=True)

    def transform(self, records: DataFrame) -> DataFrame:
        max_candidates = math.ceil(1 / (self._threshold - self.ERROR))
        top_words = F.expr(f"approx_top_k(word, {max_candidates}, {self.TRACKED})")
        return (
            self._cleaner.each_word(decode(records))
            .agg(top_words.alias("leaders"), F.count("*").alias("total_words"))
            .select(F.inline("leaders").alias("word", "estimate"), "total_words")
            .filter(F.col("estimate") >= self._threshold * F.col("total_words"))
        )

    def store(self, batch: DataFrame, label: str) -> None:
        self.table.replace(batch)
