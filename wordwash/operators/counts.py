"""Word counts and the reports derived from them.

All counts are partially aggregated before the shuffle, so even a very frequent word shuffles at
most one row per task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordwash.functions.text import split_at_ascii_space
from wordwash.functions.times import utc_day
from wordwash.operators.execution import (
    Materializer,
    column,
    join_aggregate,
    materialize,
    temporary_tables,
)
from wordwash.operators.ordering import (
    SUM,
    top_per_group,
    with_running_aggregates,
    with_range_blocks,
)

# Sentinel for "any word". No real word is empty, so adding it to each post's words lets one
# aggregation compute both the post count per word and the total post count.
ALL_WORDS_KEY = ""


def word_count(rows: DataFrame, text_col: str = "lemm_text") -> DataFrame:
    """Return ``word, count`` for a text column split on ASCII whitespace, without cleaning it."""
    return count_words(
        rows.select(split_at_ascii_space(column(text_col)).alias("words"))
    )


def count_words(posts: DataFrame, *keys: str) -> DataFrame:
    """Return ``word, count`` for the ``words`` array column, grouped by ``keys``."""
    return (
        posts.select(*keys, F.explode("words").alias("word"))
        .groupBy(*keys, "word")
        .count()
    )


def with_day(posts: DataFrame) -> DataFrame:
    """Drop posts without a timestamp and add the UTC ``day``."""
    posted_at = F.col("posted_at")
    return posts.filter(posted_at.isNotNull()).withColumn("day", utc_day(posted_at))


def top_words_per_day(counts: DataFrame, limit: int = 20) -> DataFrame:
    """Return each day's top words from ``day, word, count``, with their share of its total."""
    counts = materialize(counts)
    totals = counts.groupBy("day").agg(F.sum("count").alias("total"))
    return (
        top_per_group(counts, ["day"], [F.desc("count"), "word"], limit)
        .join(totals, "day")
        .select(
            "day",
            "rank",
            "word",
            "count",
            (F.col("count") / F.col("total")).alias("share"),
        )
    )


def trending_words(
    posts: DataFrame, limit: int = 10, lookback_days: int = 7, min_posts: int = 3
) -> DataFrame:
    """Return each day's words whose share of posts grew most relative to the lookback window."""
    dated_posts = with_day(posts).withColumn(
        "words", _distinct_words_with_total_key(F.col("words"))
    )
    daily_counts = materialize(
        count_words(dated_posts, "day").withColumnRenamed("count", "posts")
    )
    lookback = (
        Window.partitionBy("word")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-lookback_days, -1)
    )
    history = daily_counts.withColumn(
        "earlier_posts", F.coalesce(F.sum("posts").over(lookback), F.lit(0))
    )

    is_total = F.col("word") == ALL_WORDS_KEY
    total_growth = (F.col("posts") / F.col("earlier_posts")).alias("growth")
    daily_growth = history.filter(is_total & (F.col("earlier_posts") > 0)).select(
        "day", total_growth
    )
    word_growth = F.col("posts") / (F.col("earlier_posts") + 1)
    candidates = history.filter(~is_total & (F.col("posts") >= min_posts))
    return (
        top_per_group(candidates, ["day"], [word_growth.desc(), "word"], limit)
        .join(daily_growth, "day")
        .withColumn("lift", word_growth / F.col("growth"))
        .select("day", "rank", "word", "posts", "earlier_posts", "lift")
    )


def vocabulary_coverage(counts: DataFrame) -> DataFrame:
    """Rank all ``word, count`` rows by frequency and add their cumulative share of occurrences."""
    order = [F.desc("count"), "word"]
    blocks = with_range_blocks(counts, order)
    ranked = with_running_aggregates(
        blocks, [], order, rank=(SUM, F.lit(1)), covered=(SUM, F.col("count"))
    )
    cumulative_count = F.col("covered") + F.col("count")
    return ranked.select(
        "word",
        "count",
        (F.col("rank") + 1).alias("rank"),
        cumulative_count.alias("covered"),
        (cumulative_count / blocks.agg(F.sum("count")).scalar()).alias("coverage"),
    )


def stopword_candidates(
    posts: DataFrame,
    stop_words: DataFrame,
    min_post_percent: int = 1,
    min_author_percent: int = 5,
) -> DataFrame:
    """Find words that meet the post and author thresholds, with the stopword lists they are in.

    Counting a word's distinct authors shuffles one row per author, so it is done only for words
    that meet the post threshold. The words are materialized so cleaning runs once for both passes.
    """
    post_words = posts.select(
        "author_id", _distinct_words_with_total_key(F.col("words")).alias("words")
    )
    with temporary_tables(posts.sparkSession) as materialize_temp:
        frequent_words = _explode_frequent_words(
            post_words, min_post_percent, materialize_temp
        )
        word_stats = materialize(
            frequent_words.groupBy("word").agg(
                F.count("*").alias("posts"),
                F.count_distinct("author_id").alias("authors"),
            )
        )
    totals = (
        word_stats.filter(F.col("word") == ALL_WORDS_KEY)
        .select(F.struct("posts", "authors"))
        .scalar()
    )
    lists_by_word = stop_words.groupBy("word").agg(
        F.sort_array(F.collect_set("list_name")).alias("lists")
    )
    return (
        word_stats.filter(F.col("word") != ALL_WORDS_KEY)
        .filter(100 * F.col("authors") >= min_author_percent * totals["authors"])
        .join(lists_by_word, "word", "left")
        .select(
            "word",
            "posts",
            "authors",
            (F.col("posts") / totals["posts"]).alias("post_share"),
            F.concat_ws(",", "lists").alias("other_lists"),
        )
    )


def _explode_frequent_words(
    posts: DataFrame, min_percent: int, materializer: Materializer
) -> DataFrame:
    """Explode to ``author_id, word``, keeping words in at least ``min_percent`` percent of posts.

    Regardless of the number of posts, the number of qualifying words is at most
    ``100 / min_percent`` times the average number of words per post.
    """
    output_cols = ["author_id", F.explode("words").alias("word")]
    if min_percent <= 0:
        return posts.select(output_cols)
    non_empty_posts = materializer(posts.dropna(subset="words"))
    counts = materializer(count_words(non_empty_posts))
    total_posts = counts.filter(F.col("word") == ALL_WORDS_KEY).select("count").scalar()
    frequent_words = counts.filter(
        100 * F.col("count") >= min_percent * total_posts
    ).select("word")
    return join_aggregate(
        non_empty_posts.select(output_cols),
        frequent_words,
        "word",
        "semi",
        materializer,
    )


def _distinct_words_with_total_key(words: Column) -> Column:
    return F.when(
        F.array_size(words) > 0, F.array_union(words, F.array(F.lit(ALL_WORDS_KEY)))
    )
