"""Unsupervised topic model that assigns a subject to each post.

Posts are too short to mix subjects, so the model is a mixture of multinomials rather than LDA.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordwash.functions.text import join_words
from wordwash.models import kernels, sparse
from wordwash.operators.counts import count_words
from wordwash.operators.execution import (
    Materializer,
    join_aggregate,
    materialize,
    temporary_tables,
)
from wordwash.operators.lookup import WordLookup
from wordwash.operators.ordering import top_per_group

BUCKETS = 1 << 16
_SMOOTHING = 0.1

# Cap on a post's effective word count during soft assignment. Without this damping, each post
# stays in its initial random subject and training stalls.
_EVIDENCE = 4


class SubjectModel:
    """A topic model holding a ``vocabulary`` table and expected word bucket counts per subject."""

    def __init__(self, vocabulary: DataFrame, counts: np.ndarray):
        self.vocabulary = vocabulary
        self.counts = counts
        bucket = sparse.hash_bucket(counts.shape[1], "word")
        self._buckets = WordLookup(vocabulary.withColumn("value", bucket))

    @classmethod
    def fit(
        cls,
        posts: DataFrame,
        subjects: int = 12,
        min_posts: int = 5,
        buckets: int = BUCKETS,
        tolerance: float = 0.02,
        seed: int = 0,
        keep: Materializer = materialize,
    ) -> "SubjectModel":
        """Train by expectation-maximization on words that occur in at least ``min_posts`` posts.

        Words are hashed into ``buckets``, which should exceed the vocabulary size. Training stops
        when an iteration reassigns less than the fraction ``tolerance`` of the words. ``keep``
        materializes the vocabulary.
        """
        doc_frequencies = count_words(
            posts.select(F.array_distinct("words").alias("words"))
        )
        vocabulary = keep(
            doc_frequencies.filter(F.col("count") >= min_posts).select("word")
        )
        model = cls(
            vocabulary, np.random.default_rng(seed).gamma(4, size=(subjects, buckets))
        )
        assignment_fn = partial(kernels.by_likelihood, evidence=_EVIDENCE)
        with temporary_tables(posts.sparkSession) as materializer:
            rows = materializer(model._encode(posts).select("buckets", "amounts"))
            model.counts = sparse.fit_until_converged(
                rows, model.counts, _log_probabilities, assignment_fn, tolerance
            )
        return model

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SubjectModel":
        """Load a model written by :meth:`save`."""
        shape = tuple(spark.read.parquet(f"{path}/shape").first())
        counts = sparse.from_table(spark.read.parquet(f"{path}/counts"), shape)
        return cls(spark.read.parquet(f"{path}/vocabulary"), counts)

    def save(self, path: str) -> None:
        """Write the model, including the number of subjects and buckets, to a new directory."""
        spark = self.vocabulary.sparkSession
        self.vocabulary.write.parquet(f"{path}/vocabulary")
        spark.createDataFrame(sparse.to_table(self.counts)).write.parquet(
            f"{path}/counts"
        )
        shape = spark.range(1, numPartitions=1).select(*map(F.lit, self.counts.shape))
        shape.toDF("subjects", "buckets").write.parquet(f"{path}/shape")

    def assign(self, posts: DataFrame) -> DataFrame:
        """Add the most likely ``subject``, dropping unknown ``words`` and any posts left empty."""
        return (
            sparse.with_scores(self._encode(posts), _log_probabilities(self.counts))
            .withColumn("subject", sparse.best_component(F.col("scores")))
            .drop("buckets", "amounts", "scores")
        )

    def _encode(self, posts: DataFrame) -> DataFrame:
        buckets = F.col("buckets")
        known_words = F.filter("words", lambda _, index: buckets[index].isNotNull())
        return (
            self._buckets.attach(posts, "words", "buckets")
            .withColumns({"words": known_words, "buckets": F.array_compact(buckets)})
            .filter(F.array_size(buckets) > 0)
            .withColumn("amounts", F.array_repeat(F.lit(1), F.array_size(buckets)))
        )


def _log_probabilities(counts: np.ndarray) -> np.ndarray:
    num_used_buckets = counts.any(axis=0).sum()
    totals = counts.sum(axis=1, keepdims=True) + _SMOOTHING * max(num_used_buckets, 1)
    return np.log((counts + _SMOOTHING) / totals)


def describe_subjects(assigned_posts: DataFrame, limit: int = 10) -> DataFrame:
    """Join posts to their subject's most frequent words: ``post_id, words, subject, top_words``."""
    posts = materialize(assigned_posts.select("post_id", "words", "subject"))
    top_words = top_per_group(
        count_words(posts, "subject"), ["subject"], [F.desc("count"), "word"], limit
    )
    ranked_words = F.sort_array(F.collect_list(F.struct("rank", "word")))["word"]
    subject_labels = top_words.groupBy("subject").agg(
        join_words(ranked_words).alias("top_words")
    )
    return join_aggregate(posts, subject_labels, "subject").select(
        "post_id", F.array_size("words").alias("words"), "subject", "top_words"
    )
