"""Cluster authors by word usage with spherical k-means."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordwash.models import kernels, sparse
from wordwash.operators.authors import compute_author_tfidf
from wordwash.operators.execution import (
    Materializer,
    join_aggregate,
    materialize,
    temporary_tables,
)

BUCKETS = 1 << 16

# Exponent applied to cosine similarity for soft assignments. With hard assignments, an author's
# own rare words would keep them in their initial random cluster.
_SHARPNESS = 8


def author_clusters(
    word_usage: DataFrame,
    num_clusters: int = 10,
    min_words: int = 20,
    num_buckets: int = BUCKETS,
    tolerance: float = 0.02,
    seed: int = 0,
) -> DataFrame:
    """Return ``author_id, words, cluster, similarity`` for authors with ``words >= min_words``.

    Centroids are fitted on words hashed into ``num_buckets``, until an iteration reassigns less
    than the fraction ``tolerance`` of their weight. Similarity is exact, as it uses unhashed words.
    """
    with temporary_tables(word_usage.sparkSession) as materializer:
        tfidf = compute_author_tfidf(word_usage, materializer)
        authors = materializer(
            tfidf.groupBy("author_id")
            .agg(
                F.sum("count").alias("words"),
                F.sqrt(F.sum(F.col("score") ** 2)).alias("length"),
            )
            .filter(F.col("words") >= min_words)
        )
        vectors = materializer(
            tfidf.filter(F.col("score") > 0)
            .join(authors, "author_id")
            .select(
                "author_id", "word", (F.col("score") / F.col("length")).alias("amount")
            )
        )
        hashed_vectors = vectors.withColumn(
            "bucket", sparse.hash_bucket(num_buckets, "word")
        )
        rows = materializer(sparse.to_sparse_rows(hashed_vectors, "author_id"))

        initial_centroids = np.random.default_rng(seed).exponential(
            size=(num_clusters, num_buckets)
        )
        assignment_fn = partial(kernels.by_cosine, sharpness=_SHARPNESS)
        centroids = sparse.fit_until_converged(
            rows, initial_centroids, kernels.unit_rows, assignment_fn, tolerance
        )
        assignments = _assign_clusters(rows, kernels.unit_rows(centroids), materializer)

        similarities = _centroid_similarities(
            vectors.join(assignments, "author_id"), materializer
        )
        return materialize(
            authors.join(similarities, "author_id", "left")
            .select("author_id", "words", "cluster", "similarity")
            .fillna(0)
        )


def _assign_clusters(
    rows: DataFrame, centroids: np.ndarray, materializer: Materializer
) -> DataFrame:
    """Assign authors to their nearest centroid, filling empty clusters with the worst matches."""
    scores = F.col("scores")
    assignments = materializer(
        sparse.with_scores(rows, centroids).select(
            "author_id",
            sparse.best_component(scores).alias("cluster"),
            F.array_max(scores).alias("fit"),
        )
    )
    (used_clusters,) = assignments.agg(F.collect_set("cluster")).first()
    cluster = F.col("cluster")
    if empty_clusters := sorted(set(range(len(centroids))) - set(used_clusters)):
        for cluster_id, outlier in zip(
            empty_clusters,
            assignments.orderBy("fit", "author_id").take(len(empty_clusters)),
        ):
            cluster = F.when(
                F.col("author_id") == outlier.author_id, cluster_id
            ).otherwise(cluster)
    return assignments.select("author_id", cluster.alias("cluster"))


def _centroid_similarities(entries: DataFrame, materializer: Materializer) -> DataFrame:
    """Compute the cosine similarity between each author's unit vector and its cluster centroid."""
    cluster_sums = materializer(
        entries.groupBy("cluster", "word").agg(F.sum("amount").alias("total"))
    )
    norms = cluster_sums.groupBy("cluster").agg(
        F.sqrt(F.sum(F.col("total") ** 2)).alias("norm")
    )
    dot_products = (
        entries.join(cluster_sums, ["cluster", "word"])
        .groupBy("author_id", "cluster")
        .agg(F.sum(F.col("amount") * F.col("total")).alias("product"))
    )
    return join_aggregate(
        dot_products, norms, "cluster", set_aside=materializer
    ).withColumn("similarity", F.col("product") / F.col("norm"))
