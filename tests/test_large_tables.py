"""Tests for the code paths operators use when a table is too large to broadcast."""

import random
from collections import Counter
from functools import partial
from itertools import accumulate, combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    create_df,
    get_physical_plan,
    rows,
    run_as_stream,
)
from wordwash.operators import cleaning, execution, itemsets, lexicon, long_baskets
from wordwash.operators.itemsets import frequent_word_sets
from wordwash.operators.lookup import WordLookup
from wordwash.operators.ordering import (
    MAX,
    SUM,
    assign_row_numbers,
    with_running_aggregates,
    with_range_blocks,
)
from wordwash.operators.tiles import compare_in_tiles
from wordwash.plans.catalog import JOBS, STATEMENTS
from wordwash.session import session_settings
from wordwash.sources.tables import read_table

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.mark.parametrize("limit", [0, 1 << 20], ids=["join", "broadcast"])
def test_lookup_preserves_order_duplicates_and_empty_arrays(spark, limit):
    lookup_df = create_df(
        spark, [("a", 1), ("b", 2), ("c", None)], "word string, value int"
    )
    word_lists = [["b", "x", "a", "b", "c", None], ["a"], ["a"], [], None]
    texts_df = create_df(
        spark, [(words,) for words in word_lists], "words array<string>"
    )
    result_df = WordLookup(lookup_df, limit).attach(texts_df, "words", "values")
    assert ("ArrowEvalPython" in get_physical_plan(result_df)) == (limit > 0)
    expected = [(2, None, 1, 2, None, None), (1,), (1,), (), None]
    assert_rows_equal(result_df.select("values"), [(values,) for values in expected])


def test_lookup_join_fallback_supports_streaming(spark, odd, monkeypatch, tmp_path):
    posts_df, lexicon_df, inflections_df, slang_df = (
        read_table(spark, odd.path, name)
        for name in ("posts", "lexicon", "inflections", "slang_rules")
    )

    def transform(df):
        df = lexicon.lemmatize(
            cleaning.expand_slang(df, slang_df), lexicon_df, into="plain"
        )
        return lexicon.lemmatize_with_suffix_rules(
            lexicon.pos_filter(df, lexicon_df), lexicon_df, inflections_df
        )

    expected = rows(transform(posts_df.union(posts_df)))
    for module in (cleaning, lexicon):
        monkeypatch.setattr(
            module, "WordLookup", partial(WordLookup, max_broadcast_bytes=0)
        )
    assert_rows_equal(
        run_as_stream(posts_df.union(posts_df), transform, tmp_path), expected
    )


@pytest.mark.parametrize(
    "name",
    [
        "clean_posts",
        "clean_word_count",
        "clean_with_slang_rules",
        "pos_filter",
        "lemma_posts",
    ],
)
def test_lookup_join_fallback_matches_sql(spark, odd, monkeypatch, name):
    join_lookup = partial(WordLookup, max_broadcast_bytes=0)
    monkeypatch.setattr(cleaning, "MAX_INLINE_STOPWORDS", 3)
    monkeypatch.setattr(cleaning, "WordLookup", join_lookup)
    monkeypatch.setattr(lexicon, "WordLookup", join_lookup)
    with session_settings(spark, NO_BROADCAST_CONF):
        assert_rows_equal(JOBS[name](spark, odd.path), odd.sql(STATEMENTS[name]))


@pytest.mark.parametrize(
    "name", ["spelling_suggestions", "author_keywords", "search_posts"]
)
def test_large_aggregates_are_joined_without_broadcast(spark, odd, monkeypatch, name):
    monkeypatch.setattr(execution, "MAX_BROADCAST_FILE_BYTES", 0)
    result_df = JOBS[name](spark, odd.path)
    assert "BroadcastExchange" not in get_physical_plan(result_df)
    assert_rows_equal(result_df, odd.sql(STATEMENTS[name]))


def test_large_aggregate_join_splits_skewed_partitions(spark, monkeypatch):
    monkeypatch.setattr(execution, "MAX_BROADCAST_FILE_BYTES", 0)
    join_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    df = spark.range(0, 60_000, numPartitions=8).select(
        join_key, F.xxhash64("id").alias("filler")
    )
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
    }
    with session_settings(spark, skew_join_conf):
        joined_df = execution.join_aggregate(df, df.groupBy("key").count(), "key")
        assert len(joined_df.collect()) == 60_000
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize(
    ("long_basket", "shard"),
    [(0, 10_000), (4, 10_000), (4, 60), (100, 10_000)],
    ids=["all_long", "mixed", "sharded", "all_short"],
)
def test_counting_long_baskets_separately_preserves_itemsets(
    spark, monkeypatch, long_basket, shard
):
    monkeypatch.setattr(itemsets, "ITEMS_PER_SHARD", shard)
    monkeypatch.setattr(long_baskets, "_COUNTERS", 40)
    rng = random.Random(8)
    letters = "abcdefghijklmnopqrstuvwxyz"
    sizes = rng.choices([0, 1, 2, 3, 4, 14], [1, 1, 5, 8, 8, 2], k=200)
    baskets = [rng.choices(letters, range(1, 27), k=size) for size in sizes]
    counts = Counter(
        itemset
        for words in baskets
        for n in (2, 3)
        for itemset in combinations(sorted(set(words)), n)
    )
    posts_df = create_df(
        spark, [(words,) for words in [*baskets, None]], "words array<string>"
    )
    result_df = frequent_word_sets(posts_df, long_basket=long_basket).select(
        "words", "posts"
    )
    assert_rows_equal(
        result_df, [(" ".join(itemset), n) for itemset, n in counts.items() if n >= 5]
    )


def test_running_aggregates_carry_across_blocks(spark):
    values = random.Random(1).choices(range(100), k=300)
    df = create_df(spark, list(enumerate(values)), "place int, value int")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        blocks_df = with_range_blocks(df, ["place"])
    assert blocks_df.select("block").distinct().count() > 1

    value = F.col("value")
    result_df = with_running_aggregates(
        blocks_df, [], ["place"], total=(SUM, value), peak=(MAX, value)
    )
    expected = zip(
        range(300), accumulate(values, initial=0), [None, *accumulate(values, max)]
    )
    assert sorted(rows(result_df.select("place", "total", "peak"))) == list(expected)


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result_df, row_count = assign_row_numbers(
            spark.range(500), [F.desc("id")], "number"
        )
    assert row_count == 500 and sorted(rows(result_df)) == [
        (n, 499 - n) for n in range(500)
    ]


def test_skewed_cell_pairs_are_compared_once_in_bounded_tiles(spark):
    df = spark.range(120).selectExpr(
        "id", "if(id < 90, 0, id DIV 5) AS cell", "1 AS weight"
    )

    def compare(left, right):
        pairs = left.join(right, "cell", right_suffix="2").select(["cell", "id", "id2"])
        return pairs.append_column(
            "tile", pa.repeat(max(len(left), len(right)), len(pairs))
        )

    schema = "cell long, id long, id2 long, tile long"
    pairs_df = compare_in_tiles(
        df.filter("id < 100"), df, compare, schema, 20, execution.materialize
    )
    expected_df = df.filter("id < 100").join(df.toDF("id2", "cell", "_"), "cell")
    assert_rows_equal(
        pairs_df.drop("tile"), rows(expected_df.select("cell", "id", "id2"))
    )
    assert pairs_df.agg(F.max("tile")).first()[0] <= 30
