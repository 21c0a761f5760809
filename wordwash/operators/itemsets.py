"""Mine frequent word pairs and triples from posts with a level-wise, Apriori-style search.

Frequent words are encoded as item IDs, and posts with identical items are merged into one basket.
During candidate generation, ``a`` and ``b`` hold the prefix and ``rest`` its possible extensions.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordwash.functions.text import join_words
from wordwash.operators.execution import (
    Materializer,
    evaluate_once,
    prepare_join_side,
    materialize,
    temporary_tables,
)
from wordwash.operators.long_baskets import NO_ITEM, count_itemsets
from wordwash.operators.lookup import WordLookup

# Baskets with more items than this are counted with matrices instead of being exploded into rows.
LONG_BASKET = 32
ITEMS_PER_SHARD = 4_000_000

_MAX_GROUPS = 32


def frequent_word_sets(
    posts: DataFrame,
    min_posts: int = 5,
    support_denominator: int = 2000,
    long_basket: int = LONG_BASKET,
) -> DataFrame:
    """Return ``words, size, posts, support`` for frequent word pairs and triples.

    A set must occur in at least ``min_posts`` posts and have a support of at least
    ``1 / support_denominator``.
    """
    with temporary_tables(posts.sparkSession) as materializer:
        post_words = materializer(
            posts.filter(F.array_size("words") > 0).select(
                F.array_distinct("words").alias("words")
            )
        )
        total_posts = post_words.count()
        min_count = max(min_posts, -(-total_posts // support_denominator))
        items = materializer(_frequent_items(post_words, min_count))
        baskets = materializer(
            WordLookup(items)
            .attach(post_words, "words", "items")
            .groupBy(F.sort_array(F.array_compact("items")).alias("rest"))
            .agg(F.count("*").alias("posts"))
            .filter(F.array_size("rest") > 1)
        )
        itemsets = _frequent_itemsets(baskets, min_count, long_basket, materializer)
        for item in "abc":
            itemsets = itemsets.join(items.toDF(f"word_{item}", item), item, "left")
        words = F.sort_array(F.array("word_a", "word_b", "word_c"))
        return materialize(
            itemsets.select(
                join_words(words).alias("words"),
                F.nvl2("word_c", F.lit(3), F.lit(2)).alias("size"),
                "posts",
                (F.col("posts") / total_posts).alias("support"),
            )
        )


def _frequent_items(post_words: DataFrame, min_count: int) -> DataFrame:
    """Assign IDs to frequent words in ascending order of frequency, as ``word, value``.

    Itemsets are only extended with higher IDs, so the most common words have the fewest extensions.
    """
    doc_freqs = (
        post_words.select(F.explode("words").alias("word")).groupBy("word").count()
    )
    sorted_df = doc_freqs.filter(F.col("count") >= min_count).orderBy("count", "word")
    return sorted_df.select("word", F.monotonically_increasing_id().alias("value"))


def _frequent_itemsets(
    baskets: DataFrame, min_count: int, long_basket: int, set_aside: Materializer
) -> DataFrame:
    """Return frequent pairs and triples as ``a, b, c, posts``.

    In short baskets, a triple is only counted if all of its pairs are frequent.
    """
    is_long = F.array_size("rest") > long_basket
    short_df = baskets.filter(~is_long)
    long_df = baskets.filter(is_long)
    num_shards = -(
        -(long_df.agg(F.sum(F.array_size("rest"))).first()[0] or 0) // ITEMS_PER_SHARD
    )

    def find_frequent(
        candidates: DataFrame, pairs: DataFrame | None = None
    ) -> DataFrame:
        counts = _count(candidates)
        if num_shards:
            counts = set_aside(counts)
            counts = _count(
                counts.union(
                    _count_in_long_baskets(
                        long_df, num_shards, counts, pairs, min_count
                    )
                )
            )
        return counts.filter(F.col("posts") >= min_count)

    short_pairs = _extend_itemsets(_explode_with_suffix(short_df, "a"), "b").withColumn(
        "c", F.lit(NO_ITEM).cast("long")
    )
    pairs = set_aside(find_frequent(short_pairs))
    adjacency_df = prepare_join_side(_build_adjacency_lists(pairs), set_aside)
    for item in "ab":
        short_df = _prune_candidates(
            _explode_with_suffix(short_df, item), adjacency_df, item
        )
    return pairs.union(find_frequent(_extend_itemsets(short_df, "c"), pairs))


def _count_in_long_baskets(
    baskets: DataFrame,
    num_shards: int,
    counts: DataFrame,
    pairs: DataFrame | None,
    min_count: int,
) -> DataFrame:
    """Count pairs in long baskets, or triples if the frequent ``pairs`` are given.

    The result is to be added to ``counts``. Each task processes one shard of baskets and one group
    of first items. With a single shard, a task has each itemset's total and returns only frequent
    itemsets. Otherwise it returns a partial count per itemset and shard.
    """
    parallelism = baskets.sparkSession.sparkContext.defaultParallelism
    num_groups = max(1, min(_MAX_GROUPS, parallelism // num_shards))
    known_df, threshold = (
        (counts, min_count) if num_shards == 1 else (counts.limit(0), 1)
    )
    known_df, size = (known_df, 2) if pairs is None else (known_df.union(pairs), 3)

    def count_cogroup(
        key: tuple[pa.Scalar], shard: pa.Table, known_counts: pa.Table
    ) -> pa.Table:
        return count_itemsets(
            shard,
            known_counts,
            key[0].as_py() % num_groups,
            num_groups,
            size,
            threshold,
        )

    first_task = F.pmod(F.xxhash64("rest"), num_shards) * num_groups
    basket_tasks = F.sequence(first_task, first_task + num_groups - 1)
    itemset_tasks = F.sequence(
        F.col("a") % num_groups, F.lit(num_shards * num_groups - 1), F.lit(num_groups)
    )
    left, right = (
        df.withColumn("task", F.explode(task_ids)).repartition(
            2 * num_shards * num_groups, "task"
        )
        for df, task_ids in ((baskets, basket_tasks), (known_df, itemset_tasks))
    )
    cogrouped = left.groupBy("task").cogroup(right.groupBy("task"))
    return cogrouped.applyInArrow(count_cogroup, "a long, b long, c long, posts long")


def _explode_with_suffix(rows: DataFrame, item: str) -> DataFrame:
    """Explode all but the last element of ``rest`` into ``item``, leaving the suffix in ``rest``."""
    size = F.array_size("rest")
    return (
        rows.select(
            "*", F.posexplode(F.slice("rest", 1, size - 1)).alias("index", item)
        )
        .withColumn("rest", F.slice("rest", F.col("index") + 2, size))
        .drop("index")
    )


def _prune_candidates(rows: DataFrame, adjacency_df: DataFrame, item: str) -> DataFrame:
    """Filter ``rest`` to the items that form a frequent pair with ``item``."""
    joined_df = rows.join(adjacency_df.toDF(item, "partners"), item)
    candidates = F.sort_array(F.array_intersect("partners", "rest"))
    return (
        evaluate_once(joined_df, "rest", candidates)
        .drop("partners")
        .filter(F.array_size("rest") > 0)
    )


def _build_adjacency_lists(pairs: DataFrame) -> DataFrame:
    """Collect the items ``b`` paired with each item ``a``.

    List size is bounded by the number of frequent words, which does not grow with the post count.
    """
    return pairs.groupBy("a").agg(F.collect_list("b").alias("partners"))


def _extend_itemsets(rows: DataFrame, item: str) -> DataFrame:
    return rows.withColumn(item, F.explode("rest")).drop("rest")


def _count(rows: DataFrame) -> DataFrame:
    return rows.groupBy("a", "b", "c").agg(F.sum("posts").alias("posts"))
