"""Test that streaming job results are independent of record order and crashes.

All posts are synthetic.
"""

import random
from collections import Counter
from pathlib import Path

import pytest

from tests.odd_tables import make_edge_case_tables
from tests.support import (
    Tables,
    assert_rows_equal,
    create_df,
    at_minute,
    get_physical_plan,
    make_record,
    rows,
)
from wordwash import Cleaner
from wordwash.plans import learning, sql, streams
from wordwash.plans.live import open_job
from wordwash.sources.stored import Table
from wordwash.sources.tables import read_table, table_path
from wordwash.sources.topics import RECORD_SCHEMA, FolderTopic
from wordwash.streaming import activity, posts, replay, trends, words
from wordwash.streaming.history import MAX_FILTER_RANGES, SeenRecords, merge_ranges

EXPECTED_SQL_BY_JOB = {
    "posts_by_record_id": streams.STREAM_UPSERT_BY_RECORD_ID_SQL,
    "validation": streams.STREAM_VALIDATE_RECORDS_SQL,
    "lemma_posts": streams.STREAM_LEMMA_POSTS_SQL,
    "first_deliveries": streams.STREAM_DROP_RESENT_SQL,
    "author_latest": streams.STREAM_AUTHOR_LATEST_SQL,
    "search_alerts": streams.STREAM_SEARCH_ALERTS_SQL,
    "word_counts": streams.STREAM_WORD_COUNT_SQL,
    "hourly_word_counts": streams.STREAM_HOURLY_WORD_COUNTS_SQL,
    "new_words": streams.STREAM_NEW_WORDS_SQL,
    "top_hashtags": streams.STREAM_SLIDING_TOP_HASHTAGS_SQL,
    "word_bursts": streams.STREAM_WORD_BURSTS_SQL,
    "author_sessions": streams.STREAM_AUTHOR_SESSIONS_SQL,
    "reply_times": streams.STREAM_REPLY_TIMES_SQL,
}


def process_records(job, *records):
    topic = FolderTopic(job.spark, f"{job.folder}/raw")
    topic.publish(create_df(job.spark, list(records), RECORD_SCHEMA))
    replay.drain(job, topic)
    return job.read()


def delete_last_commit(job_dir: Path) -> None:
    """Simulate a crash between a micro-batch's writes and its checkpoint commit."""
    commits_dir = job_dir / "checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def run_with_restarts(job_factory, job_dir: Path):
    """Process the edge-case records out of order across three runs, crashing the second run."""
    records = make_edge_case_tables()["topic_records"]
    rng = random.Random(5)
    records.sort(key=lambda row: -row[5].timestamp() * rng.choice([1, 1, 1, -1]))
    chunk_size = len(records) // 3
    process_records(job_factory(), *records[:chunk_size])
    process_records(job_factory(), *records[chunk_size : 2 * chunk_size])
    delete_last_commit(job_dir)
    return process_records(job_factory(), *records[2 * chunk_size :])


@pytest.mark.parametrize("name", EXPECTED_SQL_BY_JOB)
def test_jobs_recover_from_crashes(spark, odd, tmp_path, name):
    result_df = run_with_restarts(
        lambda: open_job(spark, name, odd.path, tmp_path), tmp_path
    )
    assert_rows_equal(result_df, odd.sql(EXPECTED_SQL_BY_JOB[name]))


def test_single_file_is_replayed_in_batches_from_temporary_copy(spark, odd):
    source_path = table_path(odd.path, "topic_records")
    with replay.in_batches(spark, source_path, min_batches=3) as topic:
        copied_df = spark.read.parquet(topic.path)
        assert len(copied_df.inputFiles()) > 2 * topic.batch_limit
        assert_rows_equal(copied_df, odd.sql("FROM topic_records"))
    assert Path(source_path).exists() and not Path(topic.path).exists()


def test_failed_merge_and_lost_checkpoint_do_not_double_count(
    spark, tmp_path, monkeypatch
):
    records = [make_record(0, "ann", "#tea"), make_record(1, "bob", "#tea")]
    failing_job = trends.TopHashtags(spark, tmp_path, hours=1)
    with monkeypatch.context() as patch:
        patch.setattr(failing_job.table, "write", None)
        with pytest.raises(Exception, match="not callable"):
            process_records(failing_job, *records)
    job = trends.TopHashtags(spark, tmp_path, hours=1)
    assert rows(process_records(job, records[0])) == [(at_minute(0), 1, "tea", 2)]
    replay.drain(
        job, FolderTopic(spark, f"{tmp_path}/raw"), f"{tmp_path}/new-checkpoint"
    )
    assert rows(job.read()) == [(at_minute(0), 1, "tea", 2)]


def test_append_sink_writes_plain_parquet_and_requires_matching_checkpoint(
    spark, tmp_path
):
    job = posts.FirstDeliveries(spark, tmp_path, Cleaner())
    assert rows(job.read()) == []
    process_records(job, make_record(0, "ann", "tea"))
    assert rows(spark.read.parquet(f"{tmp_path}/posts")) == [
        (at_minute(0).date(), "ann", "tea")
    ]

    topic = FolderTopic(spark, f"{tmp_path}/raw")
    with pytest.raises(ValueError, match="belong together"):
        replay.drain(job, topic, f"{tmp_path}/new-checkpoint")
    empty_sink_job = posts.FirstDeliveries(spark, tmp_path / "other", Cleaner())
    with pytest.raises(ValueError, match="belong together"):
        replay.drain(empty_sink_job, topic, f"{tmp_path}/checkpoint")


def test_append_sink_rejects_existing_stored_table(spark, tmp_path):
    Table(spark, tmp_path / "posts", "text string").write(
        create_df(spark, [("tea",)], "text string")
    )
    with pytest.raises(ValueError, match="stored table"):
        posts.FirstDeliveries(spark, tmp_path, Cleaner())


def test_late_record_merges_two_sessions(spark, tmp_path):
    job = activity.AuthorSessions(spark, tmp_path, Cleaner())
    assert (
        process_records(
            job, make_record(0, "ann", "one"), make_record(1, "ann", "two words", 60)
        ).count()
        == 2
    )
    merged_df = process_records(job, make_record(2, "ann", "middle", 30))
    assert rows(merged_df) == [("ann", at_minute(0), at_minute(60), 3, 4)]


def test_late_records_retract_burst(spark, tmp_path):
    job = trends.WordBursts(spark, tmp_path, Cleaner())
    burst = [make_record(offset, "ann", "storm", 25 * 60) for offset in range(1, 5)]
    assert rows(process_records(job, make_record(0, "ann", None), *burst)) == [
        (at_minute(25 * 60), "storm", 4, 0)
    ]
    assert (
        rows(
            process_records(
                job, *(make_record(n, "bob", "storm", 60) for n in range(5, 17))
            )
        )
        == []
    )


def test_archive_is_not_reshuffled_per_batch(spark, tmp_path, monkeypatch):
    archive_df = create_df(spark, [("tea",), ("z" * 40,)], "text string")
    job = words.NewWords(spark, tmp_path, Cleaner(), archive_df)
    plans, original_write = [], job.table.write

    def spy_write(batch, label):
        plans.append(get_physical_plan(batch))
        return original_write(batch, label)

    monkeypatch.setattr(job.table, "write", spy_write)
    result_df = process_records(job, make_record(0, "ann", f"tea jam {'z' * 40}"))
    assert rows(result_df) == [("jam", 1, at_minute(0), "ann")]
    (plan,) = plans
    assert "SortMergeJoin" in plan
    assert "Exchange" not in plan and "Sort [" not in plan


def test_closed_windows_are_written_once_and_late_records_dropped(spark, tmp_path):
    job = words.ClosedHourCounts(spark, tmp_path, Cleaner(), lateness="1 hour")
    assert (
        rows(
            process_records(
                job,
                make_record(0, "ann", "tea tea", 10),
                make_record(1, "ann", "cake", 90),
            )
        )
        == []
    )
    closed_df = process_records(
        job, make_record(2, "bob", "tea", 20), make_record(3, "ann", "jam", 130)
    )
    assert rows(closed_df) == [(at_minute(0), "tea", 3)]
    final_df = process_records(
        job, make_record(4, "bob", "tea", 30), make_record(5, "ann", "jam", 180)
    )
    assert_rows_equal(final_df, [(at_minute(0), "tea", 3), (at_minute(60), "cake", 1)])


def test_hourly_windows_close_as_replay_advances_watermark(spark, tmp_path):
    records = [
        make_record(0, "ann", "first", 10),
        make_record(1, "ann", "late within its span", 5),
        make_record(2, "ann", None, 300),
        make_record(3, "ann", "next span", 370),
        make_record(4, "ann", "dropped", 179),
        make_record(5, "ann", "kept", 180),
        make_record(6, "ann", "open", 720),
        make_record(0, "bob", "elsewhere", 179, partition=1),
    ]
    tables = Tables.write(tmp_path, topic_records=records)
    result_df = streams.stream_closed_hour_counts(spark, tables.path)
    window_texts = {
        0: "first late within its span",
        120: "elsewhere",
        180: "kept",
        360: "next span",
    }
    assert_rows_equal(
        result_df,
        [
            (at_minute(start), word, 1)
            for start in window_texts
            for word in window_texts[start].split()
        ],
    )


def test_deduplication_state_size_is_independent_of_payload_size(spark, tmp_path):
    rng = random.Random(7)

    def measure_state_bytes(text_length):
        job = posts.FirstDeliveries(spark, tmp_path / str(text_length), Cleaner())
        texts = (
            "".join(rng.choices("bcdfghjklm ", k=text_length)) + " end"
            for _ in range(100)
        )
        stored_df = process_records(
            job, *(make_record(n, "ann", text) for n, text in enumerate(texts))
        )
        assert stored_df.count() == 100
        return sum(
            file.stat().st_size
            for file in Path(job.folder).glob("checkpoint/state/**/*.*")
        )

    assert measure_state_bytes(20_000) < 1.1 * measure_state_bytes(20)


def test_restart_reuses_trained_tagger(spark, odd, tmp_path):
    open_job(spark, "lemmas_in_context", odd.path, tmp_path)
    empty_training_df = read_table(spark, odd.path, "tagged_sentences").limit(0)
    tables = empty_training_df, read_table(spark, odd.path, "inflections")
    result_df = run_with_restarts(
        lambda: posts.LemmasInContext(spark, tmp_path, *tables), tmp_path
    )
    assert_rows_equal(
        result_df, rows(streams.stream_lemmatize_in_context(spark, odd.path))
    )
    record_ids = odd.sql("SELECT topic_partition, record_offset FROM topic_records")
    assert_rows_equal(result_df.select(record_ids.column_names), record_ids)


def test_deduplication_with_watermark_drops_late_and_duplicate_records(spark, tmp_path):
    job = posts.FirstDeliveries(spark, tmp_path, Cleaner(), lateness="1 hour")
    early_records = [make_record(offset, "ann", "early") for offset in (0, 1)]
    process_records(job, *early_records, make_record(2, "ann", "new", 3000))
    result_df = process_records(
        job, make_record(3, "ann", "too late"), make_record(4, "ann", "new", 3001)
    )
    assert_rows_equal(result_df.select("text"), [("early",), ("new",)])


def test_heavy_hitters_when_vocabulary_exceeds_sketch_capacity(spark, tmp_path):
    rng = random.Random(6)
    tokens = ["".join(rng.choices("bcdfg", k=9)) for _ in range(60_000)]
    tokens += [
        word
        for n, word in enumerate(["aaa", "eee", "iii", "uuu"])
        for _ in range(80 << n)
    ]
    rng.shuffle(tokens)
    records = [make_record(n, "ann", " ".join(tokens[n::100])) for n in range(100)]
    process_records(words.HeavyWords(spark, tmp_path, Cleaner()), *records[:50])
    delete_last_commit(tmp_path)
    actual = rows(
        process_records(words.HeavyWords(spark, tmp_path, Cleaner()), *records[50:])
    )

    counts = Counter(tokens)
    assert sorted(word for word, _, _ in actual) == ["eee", "iii", "uuu"]
    for word, estimate, total in actual:
        assert total == len(tokens) and abs(estimate - counts[word]) <= 0.0005 * total


def test_heavy_hitters_on_edge_case_records(spark, odd):
    counts = Counter(dict(rows(odd.sql(streams.STREAM_WORD_COUNT_SQL))))
    estimates = dict(
        rows(streams.stream_heavy_words(spark, odd.path).drop("total_words"))
    )
    assert {word for word in counts if counts[word] >= 0.002 * counts.total()} <= set(
        estimates
    )
    assert all(
        estimates[word] == counts[word] >= 0.0015 * counts.total() for word in estimates
    )


def test_streaming_sentiment_matches_batch_predictions(spark, odd):
    scored_df = streams.stream_sentiment(spark, odd.path)
    expected_sql = f"SELECT topic_partition, record_offset, cleaned AS text FROM {sql.CLEANED_DELIVERIES}"
    assert_rows_equal(scored_df.drop("predicted"), odd.sql(expected_sql))

    texts = {key: " ".join(tokens) for key, tokens in odd.cleaned_words().items()}
    batch_labels = {
        texts[row[0]]: row[3] for row in rows(learning.train_sentiment(spark, odd.path))
    }
    label_pairs = [
        (batch_labels[text], label)
        for *_, text, label in rows(scored_df)
        if text in batch_labels
    ]
    assert label_pairs and all(expected == label for expected, label in label_pairs)


def test_seen_records_bitmap_tracks_individual_offsets(spark, tmp_path):
    schema = "topic_partition bigint, record_offset bigint"
    record_ids = [
        (p, offset) for p in (0, 1) for offset in (-65, -1, 0, 1, 62, 63, 64, 2**62)
    ]
    seen = SeenRecords(spark, str(tmp_path))
    seen.add(create_df(spark, record_ids[::3], schema), "first")
    seen.add(create_df(spark, record_ids[1::3], schema), "second")
    assert_rows_equal(
        seen.unseen(create_df(spark, record_ids, schema)), record_ids[2::3]
    )


def test_merge_ranges_closes_smallest_gaps_first():
    assert merge_ranges([(5, 6), (0, 9), (10, 10), (12, 12)]) == [(0, 10), (12, 12)]
    ranges = [(n * n, n * n) for n in range(2, MAX_FILTER_RANGES + 12)]
    assert merge_ranges(ranges) == [(4, 144), *ranges[11:]]
