"""Streaming jobs for top hashtags and word burst detection.

Both jobs merge each batch into stored hourly counts, then recompute the affected hours.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wordwash.functions.features import hashtags
from wordwash.functions.text import join_words
from wordwash.functions.times import MICROS_PER_HOUR, time_bucket_index, utc_hour
from wordwash.operators.cleaning import Cleaner
from wordwash.operators.counts import count_words
from wordwash.operators.execution import evaluate_once
from wordwash.operators.ordering import top_per_group
from wordwash.operators.records import RECORD_KEY, decode
from wordwash.sources.stored import DELETED, KeyedTable, Table, AggregateTable
from wordwash.streaming.history import Hours
from wordwash.streaming.job import DeduplicatingJob


class TopHashtags(DeduplicatingJob):
    """Maintains the top ``limit`` hashtags per window of ``hours`` hours, sliding hourly.

    The table is keyed by window and rank, so an upsert replaces the previous hashtag at that rank.
    """

    def __init__(
        self, spark: SparkSession, folder: str, hours: int = 6, limit: int = 5
    ):
        super().__init__(spark, folder)
        self._hours = hours
        self._limit = limit
        self._hourly = _hourly_table(spark, folder)
        schema = "window_start timestamp, rank int, hashtag string, records bigint"
        keys = ["window_start", "rank"]
        self.table = KeyedTable(spark, f"{folder}/leaders", schema, keys, prune=True)

    def transform(self, records: DataFrame) -> DataFrame:
        tagged = evaluate_once(decode(records), "words", hashtags(F.col("text")))
        return _with_packed_words(tagged.filter(F.array_size("words") > 0))

    def merge(self, batch: DataFrame, label: str) -> None:
        batch_hours = Hours.of(batch, "record_time")
        if not batch_hours:
            return
        self._hourly.write(_count_records_per_hour(batch), label)
        overlap = self._hours - 1
        window = F.window("hour_start", f"{self._hours} hours", "1 hour")
        totals = (
            self._hourly.read(
                batch_hours.reach("hour_start", before=overlap, after=overlap)
            )
            .select(window["start"].alias("window_start"), "word", "records")
            .filter(batch_hours.reach("window_start", before=overlap))
            .groupBy("window_start", F.col("word").alias("hashtag"))
            .agg(F.sum("records").alias("records"))
        )
        order = [F.desc("records"), "hashtag"]
        self.table.write(
            top_per_group(totals, ["window_start"], order, self._limit), label
        )


class WordBursts(DeduplicatingJob):
    """Flags words whose hourly record count exceeds ``factor`` times their prior 24-hour average.

    The first 24 hours of the stream have no baseline and are never flagged.
    """

    _PAST_HOURS = 24

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        cleaner: Cleaner,
        min_records: int = 4,
        factor: int = 8,
    ):
        super().__init__(spark, folder)
        self._cleaner = cleaner
        self._min_records = min_records
        self._factor = factor
        self._hourly = _hourly_table(spark, folder)
        self._origin = Table(spark, f"{folder}/origin", "micros bigint", prune=True)
        schema = (
            "hour_start timestamp, word string, records bigint, earlier_records bigint"
        )
        keys = ["hour_start", "word"]
        self.table = KeyedTable(spark, f"{folder}/flags", schema, keys, prune=True)

    def transform(self, records: DataFrame) -> DataFrame:
        return _with_packed_words(self._cleaner.with_words(decode(records)))

    def merge(self, batch: DataFrame, label: str) -> None:
        batch_hours = Hours.of(batch, "record_time")
        if not batch_hours:
            return
        self._hourly.write(_count_records_per_hour(batch), label)

        min_time_df = batch.agg(F.unix_micros(F.min("record_time")).alias("micros"))
        min_micros = min_time_df.first().micros
        stored_origin = self._origin.read().first()
        if stored_origin is not None and stored_origin.micros <= min_micros:
            words = batch.select(F.explode(_unpack_words()).alias("word")).distinct()
            self._revise(batch_hours, stored_origin.micros, words, label)
            return
        # The stream's start time moved earlier, so recompute its previous first day for all words.
        old_start = (
            [stored_origin.micros // MICROS_PER_HOUR]
            if stored_origin is not None
            else []
        )
        self._revise(Hours([*batch_hours.numbers, *old_start]), min_micros, None, label)
        self._origin.replace(min_time_df)

    def _revise(
        self, hours: Hours, origin: int, words: DataFrame | None, label: str
    ) -> None:
        lookback = self._PAST_HOURS
        counts = self._hourly.read(
            hours.reach("hour_start", before=lookback, after=lookback)
        )
        if words is not None:
            counts = counts.join(words, "word", "semi")
        hour = time_bucket_index(F.col("hour_start"), MICROS_PER_HOUR)
        frame = Window.partitionBy("word").orderBy(hour).rangeBetween(-lookback, -1)
        is_affected = hours.reach("hour_start", after=lookback)
        candidates = (
            counts.withColumn(
                "earlier_records", F.coalesce(F.sum("records").over(frame), F.lit(0))
            )
            .filter(
                is_affected
                & (hour * MICROS_PER_HOUR >= origin + lookback * MICROS_PER_HOUR)
            )
            .filter(F.col("records") >= self._min_records)
        )

        # Counts never decrease, so the candidates include every stored flag that may need deleting.
        metrics = F.struct("records", "earlier_records")
        flagged = self.table.read(is_affected).select(
            *self.table.keys, metrics.alias("stored")
        )
        changes = candidates.join(flagged, self.table.keys, "left").filter(
            ~F.when(self._is_burst(), metrics).eqNullSafe(F.col("stored"))
        )
        self.table.write(changes.withColumn(DELETED, ~self._is_burst()), label)

    def _is_burst(self) -> Column:
        return self._PAST_HOURS * F.col("records") > self._factor * F.col(
            "earlier_records"
        )


def _hourly_table(spark: SparkSession, folder: str) -> AggregateTable:
    schema = "hour_start timestamp, word string, records bigint"
    return AggregateTable(
        spark, f"{folder}/hourly", schema, {"records": F.sum}, prune=True
    )


def _with_packed_words(posts: DataFrame) -> DataFrame:
    """Pack each record's distinct words into one string to reduce shuffle size."""
    packed_words = join_words(F.array_distinct("words")).alias("held")
    return posts.select(*RECORD_KEY, "record_time", packed_words)


def _count_records_per_hour(batch: DataFrame) -> DataFrame:
    hour = utc_hour(F.col("record_time")).alias("hour_start")
    hourly = batch.select(hour, _unpack_words().alias("words"))
    return count_words(hourly, "hour_start").withColumnRenamed("count", "records")


def _unpack_words() -> Column:
    return F.array_remove(F.split("held", " "), "")
