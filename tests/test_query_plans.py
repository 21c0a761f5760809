"""Tests for the physical plan properties that jobs need in order to scale."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import create_df, get_physical_plan, rows
from wordwash import Cleaner, decode, lemmatize, pos_filter, word_count
from wordwash.operators.ordering import top_per_group
from wordwash.session import (
    shuffle_partition_settings,
    session_settings,
    create_isolated_session,
)
from wordwash.sources.tables import read_table, repartition_if_needed


@pytest.fixture(autouse=True)
def whole_plans(spark):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield


@pytest.fixture
def posts(spark, small):
    return read_table(spark, small.path, "posts")


def test_cleaning_runs_once_in_the_jvm_without_a_shuffle(posts):
    plan = get_physical_plan(Cleaner().clean(posts).filter(F.length("text") > 20))
    assert plan.count("regexp_extract_all") == 1
    assert "Python" not in plan and "Exchange" not in plan


def test_per_word_cleaning_uses_one_codegen_stage(posts):
    plan_lines = (
        get_physical_plan(Cleaner().each_word(posts).select("word"))
        .strip()
        .splitlines()
    )
    assert all("*(1)" in line for line in plan_lines[:-1])
    assert "ReadSchema: struct<text:string>" in plan_lines[-1]


def test_cleaning_allows_predicate_pushdown_and_column_pruning(posts):
    plan = get_physical_plan(
        Cleaner().clean(posts).filter("post_id > 7").select("text")
    )
    assert "GreaterThan(post_id,7)" in plan
    assert "ReadSchema: struct<post_id:bigint,text:string>" in plan


def test_payload_is_parsed_once(spark, small):
    cleaned_df = Cleaner().clean(decode(read_table(spark, small.path, "topic_records")))
    assert (
        get_physical_plan(cleaned_df.filter("author_id <> ''")).count("from_json") == 1
    )


def test_word_count_partially_aggregates_before_single_shuffle(posts):
    plan = get_physical_plan(word_count(posts, "text"))
    assert plan.count("Exchange") == 1 and "partial_count" in plan
    assert "ReadSchema: struct<text:string>" in plan


def test_word_count_reads_the_lemma_column_by_default(spark):
    texts_df = create_df(spark, [("a b a",), (None,)], "lemm_text string")
    assert sorted(rows(word_count(texts_df))) == [("a", 2), ("b", 1)]


@pytest.mark.parametrize("operator", [pos_filter, lemmatize])
def test_lexicon_lookups_do_not_shuffle_the_posts(spark, small, posts, operator):
    plan = get_physical_plan(operator(posts, read_table(spark, small.path, "lexicon")))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_top_per_group_applies_partial_limit_before_shuffle(posts):
    plan = get_physical_plan(top_per_group(posts, ["author_id"], ["post_id"], 3))
    assert "row_number(), 3, Partial" in plan


def test_table_with_enough_splits_is_not_repartitioned(spark, posts, tmp_path):
    path = str(tmp_path / "posts")
    posts.repartition(spark.sparkContext.defaultParallelism).write.parquet(path)
    assert "Exchange" not in get_physical_plan(
        repartition_if_needed(spark.read.parquet(path), path)
    )


@pytest.mark.parametrize("in_one_group", [True, False])
def test_large_file_is_repartitioned_only_if_it_has_one_row_group(
    spark, tmp_path, in_one_group
):
    cores = spark.sparkContext.defaultParallelism
    path = str(tmp_path / "table.parquet")
    table = pa.table({"value": [os.urandom(1 << 20) for _ in range(4 * cores)]})
    pq.write_table(table, path, row_group_size=len(table) if in_one_group else 4)
    is_repartitioned = "Exchange" in get_physical_plan(
        repartition_if_needed(spark.read.parquet(path), path)
    )
    assert is_repartitioned == (in_one_group and cores > 1)


def test_isolated_session_sets_shuffle_partitions_without_changing_parent(spark):
    partitions_key = "spark.sql.shuffle.partitions"
    timezone_key = "spark.sql.session.timeZone"
    original_partitions = spark.conf.get(partitions_key)
    for requested, expected in [
        (0, spark.sparkContext.defaultParallelism),
        (9000, 9000),
    ]:
        isolated_session = create_isolated_session(
            spark, shuffle_partition_settings(spark, requested)
        )
        assert isolated_session.conf.get(partitions_key) == str(expected)
        assert isolated_session.conf.get(timezone_key) == spark.conf.get(timezone_key)
    assert spark.conf.get(partitions_key) == original_partitions
