"""Aggregate the links, mentions and hashtags in raw posts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordwash.functions.arrays import word_tallies
from wordwash.functions.features import hashtags, link_hosts, mentions
from wordwash.operators.execution import evaluate_once

_FEATURE_EXTRACTORS = {
    "link_host": link_hosts,
    "mention": mentions,
    "hashtag": hashtags,
}


def count_features(posts: DataFrame) -> DataFrame:
    """Count occurrences, posts and distinct authors for each link host, mention and hashtag."""
    feature_structs = [
        F.struct(F.lit(kind).alias("kind"), extractor(F.col("text")).alias("found"))
        for kind, extractor in _FEATURE_EXTRACTORS.items()
    ]
    return (
        posts.select("author_id", F.inline(F.array(*feature_structs)))
        .filter(F.array_size("found") > 0)
        .select("author_id", "kind", F.inline(word_tallies(F.col("found"))))
        .groupBy("kind", F.col("word").alias("feature"))
        .agg(
            F.sum("count").alias("occurrences"),
            F.count("*").alias("posts"),
            F.count_distinct("author_id").alias("authors"),
        )
    )


def explode_mentions(posts: DataFrame) -> DataFrame:
    """Return one row per post and mentioned account, excluding self-mentions.

    Adds ``source`` (the author) and ``target`` (the mentioned account).
    """
    return (
        posts.filter(F.col("author_id") != "")
        .withColumn("target", F.explode(F.array_distinct(mentions(F.col("text")))))
        .withColumn("source", F.lower("author_id"))
        .filter(F.col("source") != F.col("target"))
    )


def count_mention_pairs(posts: DataFrame) -> DataFrame:
    """Aggregate mentions in both directions for each account pair ``low`` < ``high``.

    ``upward`` covers mentions from ``low`` to ``high``, and ``downward`` the reverse. Keeping both
    directions in one row identifies mutual mentions without a self-join.
    """

    def aggregate_mentions(condition: Column) -> Column:
        mentioned_at = F.when(condition, F.col("posted_at"))
        return F.struct(
            F.count_if(condition).alias("posts"),
            F.min(mentioned_at).alias("first_at"),
            F.max(mentioned_at).alias("last_at"),
        )

    endpoints = ("source", "target")
    is_upward = F.col("source") < F.col("target")
    return (
        explode_mentions(posts)
        .groupBy(F.least(*endpoints).alias("low"), F.greatest(*endpoints).alias("high"))
        .agg(
            aggregate_mentions(is_upward).alias("upward"),
            aggregate_mentions(~is_upward).alias("downward"),
        )
        .withColumn(
            "mutual", (F.col("upward.posts") > 0) & (F.col("downward.posts") > 0)
        )
    )


def build_mention_edges(posts: DataFrame) -> DataFrame:
    """Build directed mention edges with a post count, first and last times, and a mutual flag."""

    def build_edge(source: str, target: str, direction: str) -> Column:
        return F.struct(
            F.col(source).alias("source"),
            F.col(target).alias("target"),
            f"{direction}.*",
        )

    edges = F.array(
        build_edge("low", "high", "upward"), build_edge("high", "low", "downward")
    )
    return (
        count_mention_pairs(posts)
        .select(F.inline(edges), "mutual")
        .filter(F.col("posts") > 0)
    )


def count_hashtag_sets(posts: DataFrame) -> DataFrame:
    """Count the posts with each exact set of two or more hashtags, as ``names, weight``."""
    hashtag_set = F.sort_array(F.array_distinct(hashtags(F.col("text"))))
    tagged_df = evaluate_once(posts, "names", hashtag_set).filter(
        F.array_size("names") > 1
    )
    return tagged_df.groupBy("names").agg(F.count("*").alias("weight"))
