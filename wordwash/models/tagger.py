"""A context-aware part-of-speech tagger, and lemmatization based on its tags.

The tagger is a naive Bayes classifier whose features are the word, its suffixes and capitalization,
and its neighbours. Training is a single aggregation. Features are hashed, so the model doesn't grow
with the vocabulary.
"""

from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordwash.functions.grammar import join_content_words, is_verb_tag, replace_words
from wordwash.functions.text import join_words, split_words
from wordwash.models.cues import (
    FEATURES_PER_WORD,
    predict_best_tags,
    hash_features_per_word,
    most_voted,
)
from wordwash.operators.execution import column, evaluate_once, join_aggregate
from wordwash.operators.lexicon import most_frequent_tags, shortest_word
from wordwash.operators.lookup import WordLookup

BUCKET_BITS = 18
MAX_BROADCAST_BYTES = 128 << 20

_BYTES_PER_ENTRY = 16
_SMOOTHING = 1.0
# Store log values as integer millionths so their sums don't depend on the query plan.
_UNITS = 1_000_000
_DEFAULT_TAG = "NN"


class Tagger:
    """A tagger backed by counts per hashed feature and tag (``bucket, tag, count, bits``).

    A model whose measured size is within :data:`MAX_BROADCAST_BYTES` is broadcast; a larger one is
    joined with the input's features. Both strategies give the same tags, in batch and streaming.
    """

    def __init__(self, counts: DataFrame):
        self._counts = counts
        size_bytes = F.sum(F.octet_length("tag") + _BYTES_PER_ENTRY)
        stats = counts.agg(F.max("bits"), F.sum("count"), size_bytes)
        self._bits, self._total, self._bytes = stats.first()

    @classmethod
    def train(
        cls, sentences: DataFrame, path: str, bucket_bits: int = BUCKET_BITS
    ) -> "Tagger":
        """Train on the sentences' ``tokens`` (word, tag) and save the model to a new directory.

        Features are hashed to ``bucket_bits`` bits, at most 31. Allow about ten buckets per word.
        """
        features = _token_features(F.col("tokens.word"), bucket_bits)
        (
            evaluate_once(sentences.select("tokens"), "cues", features)
            .select(F.inline(F.arrays_zip("tokens", "cues")))
            .filter(F.col("tokens.word").isNotNull() & F.col("tokens.tag").isNotNull())
            .select("tokens.tag", F.explode("cues").alias("bucket"))
            .groupBy("bucket", "tag")
            .count()
            .withColumn("bits", F.lit(bucket_bits))
            .write.parquet(path)
        )
        return cls.load(sentences.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Tagger":
        """Load a model saved by :meth:`train`."""
        counts = spark.read.schema(
            "bucket int, tag string, count bigint, bits int"
        ).parquet(path)
        return cls(counts.fillna(BUCKET_BITS, "bits"))

    def tag(
        self, rows: DataFrame, words_col: str = "words", into: str = "tags"
    ) -> DataFrame:
        """Add an array column with one tag per word. The tags are null if the model is empty."""
        if self.choose_tags is not None:
            return evaluate_once(rows, into, self.choose_tags(words_col))
        vote_lookup, default_vote = self._joined_model
        featurized = evaluate_once(
            rows, "_cues", F.flatten(_token_features(F.col(words_col), self._bits))
        )

        def get_votes(_: Column, position: Column) -> Column:
            votes = (
                F.col("_cues")[position * FEATURES_PER_WORD + i]
                for i in range(FEATURES_PER_WORD)
            )
            return F.array_append(
                F.flatten(F.array_compact(F.array(*votes))), default_vote
            )

        tags = F.arrow_udf(most_voted, "array<string>")(
            F.transform(words_col, get_votes)
        )
        return evaluate_once(
            vote_lookup.attach(featurized, "_cues", "_cues"), into, tags
        ).drop("_cues")

    @cached_property
    def choose_tags(self) -> Callable[[str], Column] | None:
        """A function that tags a word array column, or None if the model is too big to broadcast."""
        if not self._total:
            return lambda words_col: F.transform(
                words_col, lambda _: F.lit(None).cast("string")
            )
        if self._bytes > MAX_BROADCAST_BYTES:
            return None
        weights = self._evidence().toArrow().sort_by("bucket").combine_chunks()
        tags = weights.group_by(["tag", "prior"]).aggregate([]).sort_by("tag")
        buckets, starts = np.unique(weights["bucket"], return_index=True)
        tag_indices = pc.index_in(weights["tag"], tags["tag"])
        entries = pa.table({"number": tag_indices, "weight": weights["weight"]})
        offsets = np.append(starts, [len(weights)] * 2).astype(np.int32)
        bucket_weights = pa.ListArray.from_arrays(
            offsets, entries.to_struct_array().combine_chunks()
        )
        model = self._counts.sparkSession.sparkContext.broadcast(
            (self._bits, tags, buckets, bucket_weights)
        )

        @F.arrow_udf("array<string>")
        def choose_tags(word_lists: pa.Array) -> pa.Array:
            return predict_best_tags(word_lists, *model.value)

        return choose_tags

    @cached_property
    def _joined_model(self) -> tuple[WordLookup, Column]:
        """A lookup of votes by bucket, and a zero-weight default vote for the most frequent tag."""
        weights = self._evidence()
        votes = F.collect_list(F.struct("tag", "prior", "weight")).alias("value")
        tag, prior = (
            weights.orderBy(F.desc("prior"), "tag").select("tag", "prior").first()
        )
        default_vote = F.named_struct(
            *map(F.lit, ("tag", tag, "prior", prior, "weight", 0))
        )
        return (
            WordLookup(weights.groupBy(F.col("bucket").alias("word")).agg(votes), 0),
            default_vote,
        )

    def _evidence(self) -> DataFrame:
        """Compute the log-odds ``weight`` of each feature for each tag, and the tag's log prior."""
        tag_shares = self._counts.groupBy("tag").agg(
            (F.sum("count") / self._total).alias("share")
        )
        weight = F.log1p(F.col("count") / (_SMOOTHING * F.col("share")))
        return self._counts.join(tag_shares, "tag").select(
            "bucket",
            "tag",
            (_UNITS * F.log("share")).cast("int").alias("prior"),
            (_UNITS * weight).cast("int").alias("weight"),
        )


def _token_features(words: Column, bucket_bits: int) -> Column:
    @F.arrow_udf("array<array<int>>")
    def hash_features(word_lists: pa.Array) -> pa.Array:
        return hash_features_per_word(word_lists, bucket_bits)

    return hash_features(words)


def predict_tags(tagger: Tagger, sentences: DataFrame) -> DataFrame:
    """Return ``sentence_id, position, word, tag, predicted_tag`` for each non-null word."""
    tagged = tagger.tag(
        sentences.withColumn("words", F.col("tokens.word")), into="predicted_tag"
    )
    return (
        tagged.select(
            "sentence_id", F.posexplode(F.arrays_zip("tokens", "predicted_tag"))
        )
        .select(
            "sentence_id",
            (F.col("pos") + 1).alias("position"),
            "col.tokens.*",
            "col.predicted_tag",
        )
        .filter(F.col("word").isNotNull())
    )


def accuracy_report(predictions: DataFrame, training: DataFrame) -> DataFrame:
    """Compare the accuracy of :func:`predict_tags` with a most-frequent-tag-per-word baseline."""
    baseline = most_frequent_tags(training).select("word", F.col("tag").alias("usual"))
    scored = join_aggregate(
        predictions.filter(F.col("tag").isNotNull()), baseline, "word", "left"
    )

    def compute_accuracy(prediction: Column) -> Column:
        return F.avg(prediction.eqNullSafe(F.col("tag")).cast("int"))

    return scored.agg(
        F.count("*").alias("tokens"),
        compute_accuracy(F.col("predicted_tag")).alias("accuracy"),
        compute_accuracy(F.nvl("usual", F.lit(_DEFAULT_TAG))).alias(
            "baseline_accuracy"
        ),
    )


def lemmatize_in_context(
    rows: DataFrame, tagger: Tagger, inflections: DataFrame, text_col: str = "text"
) -> DataFrame:
    """Add ``tags``, ``content_text`` and ``lemm_text`` columns derived from a text column.

    Words tagged as verbs use their shortest verb lemma; all others use their shortest noun lemma.
    Supports batch and streaming DataFrames.
    """
    lemmas_by_class = (
        shortest_word(F.when(F.col("word_class") == word_class, F.col("lemma"))).alias(
            word_class
        )
        for word_class in "nv"
    )
    lemma_lookup = WordLookup(
        inflections.groupBy("word").agg(F.struct(*lemmas_by_class).alias("value"))
    )
    rows = evaluate_once(rows, "_words", split_words(column(text_col)))
    if tagger.choose_tags is not None and lemma_lookup.look_up is not None:
        # Call both UDFs in one expression so the words are sent to Python only once.
        tags_and_lemmas = F.struct(
            tagger.choose_tags("_words"), lemma_lookup.look_up("_words")
        )
        rows = rows.select(
            "*", F.inline(F.array(tags_and_lemmas)).alias("_tags", "_readings")
        )
    else:
        rows = lemma_lookup.attach(
            tagger.tag(rows, "_words", "_tags"), "_words", "_readings"
        )

    def select_lemma(tag: Column, candidates: Column) -> Column:
        return F.when(is_verb_tag(tag), candidates["v"]).otherwise(candidates["n"])

    words, tags = F.col("_words"), F.col("_tags")
    lemmas = replace_words(words, F.zip_with(tags, "_readings", select_lemma))
    return rows.withColumns(
        {
            "tags": tags,
            "content_text": join_content_words(words, tags),
            "lemm_text": join_words(lemmas),
        }
    ).drop("_words", "_tags", "_readings")
