"""Tests for stored tables and the jobs that maintain them."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, create_df, rows
from wordwash import Cleaner
from wordwash.operators.execution import temporary_tables
from wordwash.operators.maintenance import WordCountTable, sync_table
from wordwash.operators.search import WordIndex
from wordwash.plans import cleaning, search, vocabulary
from wordwash.plans.catalog import JOBS
from wordwash.session import checkpoint_root
from wordwash.sources.files import TempFolders
from wordwash.sources.stored import (
    COMPACT_AFTER,
    DELETED,
    KeyedTable,
    Table,
    AggregateTable,
)
from wordwash.sources.tables import read_table

SCHEMA = "key string, value bigint"


def test_labelled_write_is_idempotent_across_instances(spark, tmp_path):
    batch_df = create_df(spark, [("a", 1), ("a", 1)], SCHEMA)
    assert Table(spark, tmp_path, SCHEMA).write(batch_df, "first")
    reopened_table = Table(spark, tmp_path, SCHEMA)
    assert not reopened_table.write(batch_df, "first")
    assert reopened_table.write(batch_df, "second")
    assert rows(reopened_table.read()) == [("a", 1)] * 4


def test_failed_write_is_not_committed(spark, tmp_path):
    table = Table(spark, tmp_path, SCHEMA)
    value = F.when(F.col("id") == 7, F.raise_error("broken on purpose")).otherwise(
        F.col("id")
    )
    with pytest.raises(SparkRuntimeException):
        table.write(
            spark.range(8).select(F.lit("a").alias("key"), value.alias("value")), "load"
        )
    assert rows(table.read()) == []
    assert table.write(create_df(spark, [("a", 1)], SCHEMA), "load")


def test_upserts_deletes_and_replacement(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, SCHEMA, ["key"])
    table.write(create_df(spark, [("a", 1), ("b", 2), (None, 3)], SCHEMA))
    changes = [("a", 5, False), ("b", None, True), (None, 4, False)]
    table.write(create_df(spark, changes, f"{SCHEMA}, {DELETED} boolean"))
    assert_rows_equal(table.read(), [("a", 5), (None, 4)])
    previous_folders = sorted(str(folder) for folder in tmp_path.iterdir())
    assert table.unused_folders() == []
    table.replace(create_df(spark, [("z", 0)], SCHEMA))
    assert_rows_equal(table.read(), [("z", 0)])
    assert table.unused_folders() == previous_folders


def test_compaction_preserves_data_and_limits_folder_count(spark, tmp_path):
    table = AggregateTable(spark, tmp_path, SCHEMA, {"value": F.sum}, prune=True)
    num_writes = 2 * COMPACT_AFTER + 1
    for i in range(num_writes):
        table.write(create_df(spark, [("all", 1), (f"only{i}", i)], SCHEMA), f"w{i}")
    expected = [("all", num_writes), *((f"only{i}", i) for i in range(num_writes))]
    assert_rows_equal(
        AggregateTable(spark, tmp_path, SCHEMA, {"value": F.sum}).read(), expected
    )
    assert len(list(tmp_path.iterdir())) == COMPACT_AFTER + 3


def test_temp_folders_removes_only_folders_it_created(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    with TempFolders(spark) as folders:
        Path(folders.new(f"{tmp_path}/mine-")).mkdir()
        folders.discard(str(tmp_path / "theirs"))
    assert [path.name for path in tmp_path.iterdir()] == ["theirs"]


def test_temporary_tables_are_removed(spark):
    initial_folders = set(Path(checkpoint_root(spark)).iterdir())
    with temporary_tables(spark) as materialize:
        assert materialize(spark.range(5)).count() == 5
    assert set(Path(checkpoint_root(spark)).iterdir()) == initial_folders


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))


def test_sync_table_writes_only_changed_rows(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, SCHEMA, ["key"])
    table.write(create_df(spark, [("same", None), ("changed", 1), ("gone", 1)], SCHEMA))
    source_rows = [("same", None), ("changed", 2), ("new", 3)]
    for _ in range(2):
        sync_table(table, create_df(spark, source_rows, SCHEMA))
        assert_rows_equal(table.read(), source_rows)
    row_counts = [
        spark.read.parquet(str(folder)).count() for folder in sorted(tmp_path.iterdir())
    ]
    assert row_counts == [3, 3, 0]


def test_clean_posts_is_idempotent_and_rejects_different_input(
    spark, odd, small, tmp_path
):
    for _ in range(3):
        cleaning.clean_posts(spark, odd.path, str(tmp_path))
    with pytest.raises(ValueError, match="name a new folder"):
        cleaning.clean_posts(spark, small.path, str(tmp_path))
    assert_rows_equal(
        spark.read.parquet(str(tmp_path)), odd.sql(cleaning.CLEAN_POSTS_SQL)
    )


def test_small_appends_are_compacted(spark, tmp_path):
    table = Table(spark, tmp_path, SCHEMA, prune=True)
    for i in range(2 * COMPACT_AFTER):
        table.write(create_df(spark, [("same", 1)], SCHEMA), f"w{i}")
    assert not table.write(create_df(spark, [("same", 1)], SCHEMA), f"w{i}")
    assert rows(table.read()) == [("same", 1)] * 2 * COMPACT_AFTER
    assert len(table.read().inputFiles()) == 2


@pytest.mark.parametrize(
    "name",
    ["frequent_word_sets", "author_clusters", "word_neighbours", "repost_origins"],
)
def test_job_retains_only_checkpoints_used_by_its_result(spark, odd, name):
    checkpoint_dir = Path(checkpoint_root(spark))
    initial_folders = set(checkpoint_dir.iterdir())
    input_folders = {
        Path(file).parent.name for file in JOBS[name](spark, odd.path).inputFiles()
    }
    assert {
        folder.name for folder in set(checkpoint_dir.iterdir()) - initial_folders
    } == input_folders


def test_word_count_loads_are_idempotent_and_order_independent(spark, odd, tmp_path):
    records_df = read_table(spark, odd.path, "topic_records")
    for _ in range(2):
        table = WordCountTable(spark, str(tmp_path), Cleaner())
        table.load_days(records_df)
        table.load_archive(read_table(spark, odd.path, "posts"))
    assert_rows_equal(table.read(), odd.sql(vocabulary.MERGE_WORD_COUNTS_SQL))


def test_word_lookup_reads_subset_of_index_files(spark, odd, tmp_path):
    full_index_df = search.word_index(spark, odd.path, str(tmp_path))
    index = WordIndex(spark, str(tmp_path))
    result_df = index.look_up("coffee")
    assert_rows_equal(
        result_df, odd.sql(f"FROM ({search.WORD_INDEX_SQL}) WHERE word = 'coffee'")
    )
    assert 0 < len(result_df.inputFiles()) < len(full_index_df.inputFiles())
    assert rows(index.look_up("absent")) == []
