"""Multinomial naive Bayes sentiment classifier. The model is a table with one row per word."""

import math
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordwash.functions.arrays import string_array
from wordwash.models.sparse import best_component
from wordwash.operators.execution import Materializer, evaluate_once, materialize
from wordwash.operators.lookup import WordLookup

LABELS = ("negative", "neutral", "positive")

# Sentinel key for the log priors row, also used to count training posts. Words are never empty.
_PRIOR_TOKEN = ""
_LOG_ZERO = -1e30


class SentimentModel:
    """A ``word, value`` table of each word's log-likelihood under each of :data:`LABELS`."""

    def __init__(self, table: DataFrame):
        self._table = table

    @classmethod
    def fit(
        cls, posts: DataFrame, keep: Materializer = materialize
    ) -> "SentimentModel":
        """Train on the ``words`` and ``sentiment`` columns of posts, with add-one smoothing."""
        counts = keep(
            posts.filter(F.array_size("words") > 0)
            .select(
                "sentiment",
                F.explode(F.array_append("words", _PRIOR_TOKEN)).alias("word"),
            )
            .groupBy("word")
            .agg(
                *(
                    F.count_if(F.col("sentiment") == label).alias(label)
                    for label in LABELS
                )
            )
        )
        is_word = F.col("word") != _PRIOR_TOKEN
        vocab_size, word_totals, post_totals = counts.agg(
            F.count_if(is_word), _sum_by_label(is_word), _sum_by_label(~is_word)
        ).first()

        log_likelihoods = (
            F.log((F.col(label) + 1) / (n + vocab_size))
            for label, n in zip(LABELS, word_totals)
        )
        log_priors = [
            math.log(n / sum(post_totals)) if n else _LOG_ZERO for n in post_totals
        ]
        table = counts.filter(is_word).select(
            "word", F.array(*log_likelihoods).alias("value")
        )
        return cls(
            table.union(
                posts.sparkSession.range(1).select(
                    F.lit(_PRIOR_TOKEN), F.lit(log_priors)
                )
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SentimentModel":
        """Load a model written by :meth:`save`."""
        return cls(spark.read.schema("word string, value array<double>").parquet(path))

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        self._table.write.parquet(path)

    def predict(self, posts: DataFrame) -> DataFrame:
        """Add the ``predicted`` label and its probability as ``confidence``; skip unknown words."""
        log_likelihoods, log_priors = self._prepared
        scores = F.aggregate(
            F.array_compact("_scores"),
            F.lit(log_priors).cast("array<double>"),
            lambda acc, word_scores: F.zip_with(
                acc, word_scores, lambda left, right: left + right
            ),
        )
        scored = evaluate_once(
            log_likelihoods.attach(posts, "words", "_scores"), "_scores", scores
        )
        normalizer = sum(
            F.exp(F.col("_scores")[i] - F.array_max("_scores"))
            for i in range(len(LABELS))
        )
        predicted = string_array(LABELS)[best_component(F.col("_scores"))]
        return scored.withColumns(
            {"predicted": predicted, "confidence": 1 / normalizer}
        ).drop("_scores")

    @cached_property
    def _prepared(self) -> tuple[WordLookup, list[float]]:
        return (
            WordLookup(self._table),
            self._table.filter(F.col("word") == _PRIOR_TOKEN).first().value,
        )


def with_train_test_split(
    posts: DataFrame, labels: DataFrame, test_modulus: int = 5
) -> DataFrame:
    """Add each post's valid ``sentiment``, if any, and its ``role``: train, test or unlabelled."""
    split = (
        F.when(F.col("sentiment").isNull(), "unlabelled")
        .when(F.col("post_id") % test_modulus == 0, "test")
        .otherwise("train")
    )
    return posts.join(_filter_valid_labels(labels), "post_id", "left").withColumn(
        "role", split
    )


def training_posts(
    posts: DataFrame, labels: DataFrame, test_modulus: int = 5
) -> DataFrame:
    """Return the posts in the training split with their ``sentiment`` labels."""
    return posts.join(
        _filter_valid_labels(labels).filter(F.col("post_id") % test_modulus != 0),
        "post_id",
    )


def confusion_counts(predictions: DataFrame) -> DataFrame:
    """Count the posts in the test split by true and predicted label."""
    return (
        predictions.filter(F.col("role") == "test")
        .groupBy("sentiment", "predicted")
        .count()
    )


def _filter_valid_labels(labels: DataFrame) -> DataFrame:
    return labels.filter(F.col("sentiment").isin(*LABELS))


def _sum_by_label(condition: Column) -> Column:
    sums = (F.sum(F.when(condition, F.col(label))) for label in LABELS)
    return F.array(*(F.coalesce(total, F.lit(0)) for total in sums))
