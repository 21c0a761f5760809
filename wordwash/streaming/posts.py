"""Streaming jobs that output post-level tables."""

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordwash.functions.payloads import record_id
from wordwash.functions.text import join_words
from wordwash.functions.times import utc_day
from wordwash.models.sentiment import SentimentModel
from wordwash.models.tagger import Tagger, lemmatize_in_context
from wordwash.operators.cleaning import Cleaner
from wordwash.operators.lexicon import ContentLemmatizer
from wordwash.operators.records import RECORD_KEY, decode, validate_records
from wordwash.operators.search import SearchMatcher, parse_search_terms
from wordwash.sources import files
from wordwash.sources.stored import KeyedTable, Table
from wordwash.streaming.job import AppendJob, DeduplicatingJob, StreamJob

_RECORD_KEY_SCHEMA = "topic_partition bigint, record_offset bigint"


class PostsByRecordId(StreamJob):
    """Upserts cleaned posts by deterministic record ID, so replays are idempotent."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str, cleaner: Cleaner):
        super().__init__(spark, folder)
        self._cleaner = cleaner
        schema = "id string, author_id string, text string"
        self.table = KeyedTable(spark, f"{folder}/posts", schema, ["id"], prune=True)

    def transform(self, records: DataFrame) -> DataFrame:
        key = record_id(
            F.col("topic"), F.col("topic_partition"), F.col("record_offset")
        )
        return self._cleaner.clean(decode(records)).select(
            key.alias("id"), "author_id", "text"
        )

    def store(self, batch: DataFrame, label: str) -> None:
        self.table.write(batch.distinct(), label)


class Validation(StreamJob):
    """Appends valid posts to ``table`` and invalid records, with raw bytes, to ``quarantine``."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str, cleaner: Cleaner):
        super().__init__(spark, folder)
        self._cleaner = cleaner
        common = f"{_RECORD_KEY_SCHEMA}, status string, value_bytes bigint"
        ok_schema = f"{common}, author_id string, text string"
        bad_schema = f"{common}, value binary"
        self.table = Table(spark, f"{folder}/accepted", ok_schema, prune=True)
        self.quarantine = Table(spark, f"{folder}/quarantine", bad_schema, prune=True)

    def transform(self, records: DataFrame) -> DataFrame:
        return validate_records(records, self._cleaner).select(
            *RECORD_KEY,
            "status",
            "author_id",
            "text",
            F.octet_length("value").cast("long").alias("value_bytes"),
            F.when(F.col("status") != "ok", F.col("value")).alias("value"),
        )

    def store(self, batch: DataFrame, label: str) -> None:
        is_valid = F.col("status") == "ok"
        batch.persist()
        try:
            self.table.write(batch.filter(is_valid), label)
            self.quarantine.write(batch.filter(~is_valid), label)
        finally:
            batch.unpersist()

    def read(self) -> DataFrame:
        """Return the validation result of every record, accepted or quarantined."""
        combined = self.table.read().unionByName(
            self.quarantine.read(), allowMissingColumns=True
        )
        return combined.select(*RECORD_KEY, "status", "text", "value_bytes")


class LemmaPosts(AppendJob):
    """Appends the lemmatized content words of each post."""

    def __init__(
        self, spark: SparkSession, folder: str, cleaner: Cleaner, lexicon: DataFrame
    ):
        schema = f"{_RECORD_KEY_SCHEMA}, author_id string, lemm_text string"
        super().__init__(spark, folder, "lemmas", schema)
        self._lemmas = ContentLemmatizer(cleaner, lexicon)

    def transform(self, records: DataFrame) -> DataFrame:
        return self._lemmas.apply(decode(records.select(*RECORD_KEY, "value")))


class LemmasInContext(AppendJob):
    """Appends each record's text with its part-of-speech tags, content words and lemmas.

    The tagger is trained on the first run, saved in the job's folder and reloaded on restart.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        sentences: DataFrame,
        inflections: DataFrame,
    ):
        text_schema = (
            "text string, tags array<string>, content_text string, lemm_text string"
        )
        super().__init__(
            spark, folder, "lemmas", f"{_RECORD_KEY_SCHEMA}, {text_schema}"
        )
        if success_markers := files.glob_paths(spark, f"{folder}/tagger-*/_SUCCESS"):
            self._tagger = Tagger.load(
                spark, min(success_markers).removesuffix("/_SUCCESS")
            )
        else:
            self._tagger = Tagger.train(
                sentences, f"{folder}/tagger-{uuid.uuid4().hex}"
            )
        self._inflections = inflections

    def transform(self, records: DataFrame) -> DataFrame:
        posts = decode(records.select(*RECORD_KEY, "value")).drop("author_id")
        return lemmatize_in_context(posts, self._tagger, self._inflections)


class FirstDeliveries(AppendJob):
    """Appends cleaned posts, deduplicated by payload within each UTC day.

    Deduplication state is kept indefinitely unless ``lateness`` (e.g. "3 days") sets a watermark,
    in which case state for old days is evicted and records behind the watermark are dropped.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        cleaner: Cleaner,
        lateness: str | None = None,
    ):
        schema = "day date, author_id string, text string"
        super().__init__(spark, folder, "posts", schema)
        self._cleaner = cleaner
        self._lateness = lateness

    def transform(self, records: DataFrame) -> DataFrame:
        """Deduplicate before decoding and cleaning, keeping only days and digests in state."""

        def deduplicate_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            """Deduplicate each Arrow batch to limit skew in the ``dropDuplicates`` shuffle."""
            for batch in batches:
                grouped = pa.table(batch).group_by(["day", "value"], use_threads=False)
                latest = grouped.aggregate([("record_time", "max")])
                yield from latest.rename_columns(batch.schema.names).to_batches()

        dated = records.select(
            utc_day(F.col("record_time")).alias("day"), "value", "record_time"
        )
        payloads = dated.dropna().mapInArrow(deduplicate_batches, dated.schema)
        if self._lateness:
            payloads = payloads.withWatermark("record_time", self._lateness)
        deduplicated = (
            payloads.withColumn("digest", F.unhex(F.sha2("value", 256)))
            .withColumn("whole_day", F.window("record_time", "1 day"))
            .dropDuplicates(["whole_day", "digest"])
        )
        return self._cleaner.clean(decode(deduplicated.select("day", "value")))


class AuthorLatest(StreamJob):
    """Upserts each author's latest cleaned post. A late record never replaces a newer one."""

    def __init__(self, spark: SparkSession, folder: str, cleaner: Cleaner):
        super().__init__(spark, folder)
        self._cleaner = cleaner
        schema = f"author_id string, text string, record_time timestamp, {_RECORD_KEY_SCHEMA}"
        self.table = KeyedTable(
            spark, f"{folder}/latest", schema, ["author_id"], prune=True
        )

    def transform(self, records: DataFrame) -> DataFrame:
        return (
            self._cleaner.clean(decode(records).filter(F.col("author_id").isNotNull()))
            .groupBy("author_id")
            .agg(F.max(F.struct("record_time", *RECORD_KEY, "text")).alias("latest"))
            .select("author_id", "latest.*")
        )


class SearchAlerts(DeduplicatingJob):
    """Appends one alert per saved search for each record that contains all its terms."""

    def __init__(
        self, spark: SparkSession, folder: str, cleaner: Cleaner, searches: DataFrame
    ):
        super().__init__(spark, folder)
        self._cleaner = cleaner
        self._matcher = SearchMatcher(parse_search_terms(searches, cleaner))
        schema = (
            f"search_id bigint, {_RECORD_KEY_SCHEMA}, author_id string, text string"
        )
        self.table = Table(spark, f"{folder}/alerts", schema, prune=True)

    def transform(self, records: DataFrame) -> DataFrame:
        matches = self._matcher.matches(self._cleaner.with_words(decode(records)))
        alerts = matches.withColumn("text", join_words(F.col("words")))
        return alerts.select(self.table.schema.names)

    def merge(self, batch: DataFrame, label: str) -> None:
        self.table.write(batch, label)


class SentimentScoring(AppendJob):
    """Appends each cleaned post with the sentiment predicted by a fixed, pretrained model."""

    def __init__(
        self, spark: SparkSession, folder: str, cleaner: Cleaner, model_path: str
    ):
        schema = f"{_RECORD_KEY_SCHEMA}, text string, predicted string"
        super().__init__(spark, folder, "scored", schema)
        self._cleaner = cleaner
        self._model = SentimentModel.load(spark, model_path)

    def transform(self, records: DataFrame) -> DataFrame:
        posts = self._cleaner.with_words(decode(records)).filter(
            F.array_size("words") > 0
        )
        scored = self._model.predict(posts.select(*RECORD_KEY, "words"))
        return scored.select(
            *RECORD_KEY, join_words(F.col("words")).alias("text"), "predicted"
        )
