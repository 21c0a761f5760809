"""Graph analysis of words, mentions, reposts and hashtags."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordwash.graphs.centrality import pagerank
from wordwash.graphs.communities import find_communities
from wordwash.graphs.components import connected_components
from wordwash.graphs.links import symmetrize_edges
from wordwash.operators import reposts
from wordwash.operators.cooccurrence import build_word_edges
from wordwash.operators.features import (
    count_hashtag_sets,
    build_mention_edges,
    count_mention_pairs,
)
from wordwash.plans import sql
from wordwash.plans.authors import MENTION_EDGES_SQL
from wordwash.plans.inputs import load_posts_with_words
from wordwash.sources.tables import read_texts


def keyword_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cleaned words by centrality in the word adjacency graph (TextRank); scores average 1."""
    ranks = pagerank(
        symmetrize_edges(build_word_edges(load_posts_with_words(spark, data_dir)))
    )
    return ranks.selectExpr(
        "name AS word", "links_out AS neighbours", "strength", "score"
    )


def author_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank accounts by weighted PageRank on the mention graph; scores sum to 1."""
    edges = build_mention_edges(read_texts(spark, data_dir, "posts"))
    ranks = pagerank(edges.withColumnRenamed("posts", "weight"))
    return ranks.select(
        F.col("name").alias("account"),
        F.col("links_in").alias("mentioned_by"),
        (F.col("score") / ranks.agg(F.sum("score")).scalar()).alias("score"),
    )


def mention_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into connected components of the mutual-mention graph."""
    edges = count_mention_pairs(read_texts(spark, data_dir, "posts")).filter("mutual")
    return connected_components(
        edges.selectExpr("low AS source", "high AS target")
    ).selectExpr(
        "name AS account",
        "component AS circle",
        "size AS circle_size",
        "links AS partners",
    )


MENTION_CIRCLES_SQL = f"""
WITH RECURSIVE links AS MATERIALIZED (FROM ({MENTION_EDGES_SQL}) WHERE mutual),
reached(account, origin) AS (
    SELECT source, source FROM links
    UNION
    SELECT target, origin FROM reached JOIN links ON source = account WHERE origin < target
), circles AS (SELECT account, min(origin) AS circle FROM reached GROUP BY account)
SELECT account, circle, count(*) OVER (PARTITION BY circle) AS circle_size,
       (SELECT count(*) FROM links WHERE source = account) AS partners
FROM circles
"""


def repost_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each repost back to its original, to show which posts spread and inflate the counts."""
    return reposts.repost_origins(read_texts(spark, data_dir, "posts"))


REPOST_ORIGINS_SQL = f"""
WITH RECURSIVE quoting AS (
    SELECT post_id, posted_at, name, text[length(name) + 7:] AS quote
    FROM (SELECT *, regexp_extract(text, '^RT @({sql.WORD}+): ', 1) AS name FROM posts)
    WHERE name <> ''
), sources AS MATERIALIZED (
    SELECT r.post_id, first(p.post_id ORDER BY p.posted_at, p.post_id) AS source_id
    FROM quoting r JOIN posts p ON p.author_id = name
    WHERE (p.text = quote OR ends_with(quote, '…') AND starts_with(p.text, left(quote, -1)))
      AND (p.posted_at < r.posted_at OR p.posted_at = r.posted_at AND p.post_id < r.post_id)
    GROUP BY r.post_id
), chains(post_id, reached, steps) AS (
    SELECT post_id, source_id, 1 FROM sources
    UNION ALL
    SELECT c.post_id, source_id, steps + 1 FROM chains c JOIN sources s ON s.post_id = reached
), origins AS (
    SELECT post_id, max_by(reached, steps) AS origin_id, max(steps) AS steps FROM chains GROUP BY 1
)
SELECT post_id, source_id, origin_id, coalesce(steps, 0) AS depth,
       count(origin_id) OVER (PARTITION BY origin_id) AS origin_reposts
FROM quoting LEFT JOIN sources USING (post_id) LEFT JOIN origins USING (post_id)
"""


def hashtag_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of related hashtags in the hashtag co-occurrence graph."""
    communities = find_communities(
        count_hashtag_sets(read_texts(spark, data_dir, "posts"))
    )
    return communities.selectExpr("name AS hashtag", "strength", "community")
