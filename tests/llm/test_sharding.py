from collections import Counter

from tests.llm.corpora import (
    assert_native_plan,
    prose,
    create_texts_df,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, rows
from wordwash.llm import assign_shards, queries, sharding, write_shards
from wordwash.operators import execution

RESULT_COLUMNS = ("doc_id", "shard_id", "shard_depth", "shard_bytes", "oversized")


def split(entries, max_bytes, bucket=1, depth=0):
    """Recursively bucket ``(doc_id, address, bytes)`` entries using extendible hashing."""
    size = sum(entry[2] for entry in entries)
    if size <= max_bytes or len({entry[1] for entry in entries}) == 1:
        return [(entry[0], bucket, depth, size, size > max_bytes) for entry in entries]
    shift = sharding.ADDRESS_BITS - depth - 1
    return [
        assignment
        for child in (2 * bucket, 2 * bucket + 1)
        for assignment in split(
            [e for e in entries if e[1] >> shift == child], max_bytes, child, depth + 1
        )
    ]


def brute_force_shards(docs, max_bytes, key="doc_id"):
    entries = rows(docs.select("doc_id", sharding.address(key), "text"))
    return split(
        [(i, address, len((text or "").encode())) for i, address, text in entries],
        max_bytes,
    )


def test_only_oversized_buckets_split(spark):
    docs = create_texts_df(
        spark, ((doc_id, prose(doc_id, doc_id % 40)) for doc_id in range(600))
    )
    sharded = assign_shards(docs, 400)
    assert_native_plan(sharded)
    assert_rows_equal(sharded.select(*RESULT_COLUMNS), brute_force_shards(docs, 400))
    depths = {depth for (depth,) in rows(sharded.select("shard_depth"))}
    assert min(depths) < sharding.BITS_PER_PAGE < max(depths)


def test_splits_hot_key_and_colocates_other_keys(spark, monkeypatch):
    monkeypatch.setattr(execution, "MAX_BROADCAST_FILE_BYTES", 0)
    docs = create_texts_df(spark, ((doc_id, "x" * 10) for doc_id in range(300)))
    docs = docs.selectExpr("*", "if(doc_id < 100, NULL, doc_id % 20) AS site")
    sharded = assign_shards(docs, 200, key="site")
    assert_rows_equal(
        sharded.select(*RESULT_COLUMNS), brute_force_shards(docs, 200, "site")
    )
    shards_per_site = Counter(
        site for site, _ in set(rows(sharded.select("site", "shard_id")))
    )
    assert shards_per_site.pop(None) >= 5 and set(shards_per_site.values()) == {1}


def test_edge_case_rows(spark):
    edge_cases = [
        (0, None),
        (1, ""),
        (2, "é" * 500_000),
        *[(3, "x" * 60)] * 2,
        (None, "a" * 100),
    ]
    docs = with_conflicting_columns(
        create_texts_df(spark, [*edge_cases, (None, "b" * 100), (4, "y" * 100)])
    )
    sharded = assign_shards(docs, 100)
    assert_rows_equal(sharded.select(*RESULT_COLUMNS), brute_force_shards(docs, 100))
    oversized = sharded.filter("oversized").select("doc_id", "slot")
    assert_rows_equal(oversized, [(2, "mine"), (3, "mine"), (3, "mine")])
    assert sharded.columns[: len(docs.columns)] == docs.columns


def test_empty_input(spark):
    assert rows(assign_shards(create_texts_df(spark, []), 100)) == []


def test_writes_one_file_per_shard(spark, tmp_path):
    docs = [(doc_id, prose(doc_id, 20)) for doc_id in range(100)]
    write_shards(
        assign_shards(create_texts_df(spark, docs), 2_000), str(tmp_path / "shards")
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "shards")).select("doc_id", "text"), docs
    )
    files_per_shard = Counter(
        file.parent for file in tmp_path.glob("shards/*/*.parquet")
    )
    assert len(files_per_shard) > 6 and set(files_per_shard.values()) == {1}


def test_shard_documents_matches_brute_force(spark, large):
    docs = queries.read(spark, large.path, "documents")
    sharded = queries.shard_documents(spark, large.path)
    assert_rows_equal(
        sharded.select(*RESULT_COLUMNS), brute_force_shards(docs, queries.SHARD_BYTES)
    )
