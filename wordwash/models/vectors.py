"""Word vectors trained on co-occurrence counts, and nearest-neighbour search over them.

The vectors are a truncated SVD of positive pointwise mutual information (Levy and Goldberg, 2014).
Unlike word2vec, this reads the corpus once and never collects the vocabulary on a single node.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordwash.models import kernels, sparse
from wordwash.models.kernels import nearest_centres, nearest_words
from wordwash.operators.execution import (
    Materializer,
    evaluate_once,
    materialize,
    temporary_tables,
)
from wordwash.operators.ordering import top_per_group
from wordwash.operators.tiles import compare_in_tiles

CONTEXT_BUCKETS = 1 << 14
WORDS_PER_TILE = 20_000

_CENTRING_PASSES = 2

# Raising context counts to this power keeps rare contexts from dominating.
_CONTEXT_DAMPING = 0.75


def train_word_vectors(
    posts: DataFrame,
    size: int = 32,
    window: int = 2,
    min_count: int = 5,
    num_iterations: int = 3,
    seed: int = 0,
    buckets: int = CONTEXT_BUCKETS,
    keep: Materializer = materialize,
) -> DataFrame:
    """Train unit-length word vectors and return ``word, count, vector``.

    A word must occur next to another word at least ``min_count`` times. Each word gets its own
    vector; only contexts are hashed, into the given number of ``buckets``. Uses randomized SVD,
    whose error decreases geometrically with ``num_iterations``.
    """
    with temporary_tables(posts.sparkSession) as materialize_temp:
        context_counts = materialize_temp(_count_contexts(posts, window, buckets))
        ppmi = _association_scores(context_counts, min_count, materialize_temp)
        normalized = materialize_temp(_l2_normalize(ppmi, "amounts"))
        basis = np.random.default_rng(seed).normal(size=(size, buckets))
        for _ in range(num_iterations):
            basis = np.linalg.qr(
                sparse.weighted_sums(normalized, basis, kernels.by_score).T
            ).Q.T
        vectors = _l2_normalize(
            sparse.with_scores(normalized, basis, "vector"), "vector"
        )
        return keep(
            vectors.select("word", "count", F.col("vector").cast("array<float>"))
        )


def find_nearest_neighbours(
    vectors: DataFrame, limit: int = 5, num_probes: int = 20
) -> DataFrame:
    """Return ``word, rank, neighbour, similarity`` for the nearest neighbours of every word.

    Each of the n words, however rare, is assigned to the nearest of about 2 * sqrt(n) k-means
    clusters and compared exactly with the words in its ``num_probes`` nearest clusters. More probes
    improve recall. Only centroids are collected to the driver, and large clusters are split across
    several tasks.
    """
    vectors = vectors.select(
        F.col("word").alias("id"), "vector", F.lit(1).alias("weight")
    )
    centroids = _fit_centroids(vectors, math.ceil(2 * math.sqrt(vectors.count())))
    with temporary_tables(vectors.sparkSession) as materialize_temp:
        clustered = materialize_temp(
            vectors.withColumn("cell", _nearest_clusters(centroids, num_probes))
        )
        candidates = compare_in_tiles(
            clustered.withColumn("cell", F.explode("cell")),
            clustered.withColumn("cell", F.col("cell")[0]),
            lambda queries, members: nearest_words(queries, members, limit + 1),
            "word string, neighbour string, similarity double",
            WORDS_PER_TILE,
            materialize_temp,
        )
        neighbours = candidates.filter(F.col("word") != F.col("neighbour"))
        nearest = top_per_group(
            neighbours, ["word"], [F.desc("similarity"), "neighbour"], limit
        )
        return materialize(nearest.select("word", "rank", "neighbour", "similarity"))


def _fit_centroids(vectors: DataFrame, count: int) -> np.ndarray:
    """Run a few k-means iterations from sampled vectors. The index doesn't need convergence."""

    def collect_normalized(rows: DataFrame) -> np.ndarray:
        return kernels.unit_rows(
            kernels.to_matrix(rows.toArrow()["vector"].combine_chunks())
        )

    centroids = collect_normalized(
        vectors.orderBy(F.xxhash64("id")).select("vector").limit(count)
    )
    for _ in range(_CENTRING_PASSES if count else 0):
        sums_sql = ", ".join(f"sum(vector[{dim}])" for dim in range(centroids.shape[1]))
        clusters = vectors.withColumn(
            "cell", _nearest_clusters(centroids, 1)[0]
        ).groupBy("cell")
        centroids = collect_normalized(
            clusters.agg(F.expr(f"array({sums_sql})").alias("vector"))
        )
    return centroids


def _nearest_clusters(centroids: np.ndarray, count: int) -> Column:
    @F.arrow_udf("array<int>")
    def assign_clusters(vectors: pa.Array) -> pa.Array:
        return nearest_centres(vectors, centroids, count)

    return assign_clusters("vector")


def _count_contexts(posts: DataFrame, window: int, buckets: int) -> DataFrame:
    """Count co-occurrences per word and context bucket, as ``word, bucket, times, uses``.

    ``uses`` counts each occurrence once: under the preceding word's bucket, or under the following
    word's bucket at the start of a post.
    """
    position = F.col("position")
    offset = F.col("offset")
    is_primary_context = offset == F.when(position == 0, 1).otherwise(-1)
    return (
        posts.select("words", F.posexplode("words").alias("position", "word"))
        .withColumn(
            "offset", F.explode(F.lit([n for n in range(-window, window + 1) if n]))
        )
        .withColumn("context", F.get("words", position + offset))
        .filter(F.col("context").isNotNull())
        .groupBy("word", sparse.hash_bucket(buckets, "context").alias("bucket"))
        .agg(F.count("*").alias("times"), F.count_if(is_primary_context).alias("uses"))
    )


def _association_scores(
    context_counts: DataFrame, min_count: int, set_aside: Materializer
) -> DataFrame:
    """Return a sparse row of positive pointwise mutual information (PPMI) scores for each word."""
    smoothed_count = F.sum("times") ** _CONTEXT_DAMPING
    bucket_totals = set_aside(
        context_counts.groupBy("bucket").agg(smoothed_count.alias("mass"))
    )
    context_prob = F.col("mass") / bucket_totals.agg(F.sum("mass")).scalar()
    entry = F.struct("bucket", (F.col("times") / context_prob).alias("scaled"))
    positive_entries = F.filter("entries", lambda x: x["scaled"] > F.col("times"))
    return (
        context_counts.join(bucket_totals, "bucket")
        .select("word", "times", "uses", entry.alias("entry"))
        .repartition("word")
        .groupBy("word")
        .agg(
            F.sum("uses").alias("count"),
            F.sum("times").alias("times"),
            F.collect_list("entry").alias("entries"),
        )
        .filter(F.col("count") >= min_count)
        .withColumn("entries", positive_entries)
        .select(
            "word",
            "count",
            F.col("entries.bucket").alias("buckets"),
            F.transform("entries.scaled", lambda x: F.log(x / F.col("times"))).alias(
                "amounts"
            ),
        )
    )


def _l2_normalize(rows: DataFrame, name: str) -> DataFrame:
    norm = F.sqrt(F.aggregate(name, F.lit(0.0), lambda acc, x: acc + x * x))
    return (
        evaluate_once(rows, "_length", norm)
        .filter(F.col("_length") > 0)
        .withColumn(name, F.transform(name, lambda x: x / F.col("_length")))
        .drop("_length")
    )
