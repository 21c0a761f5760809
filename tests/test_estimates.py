"""Tests that approximate aggregations stay within their stated error bounds."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import rows
from wordwash.operators import sketches
from wordwash.plans import estimates, sql


@pytest.fixture(params=["medium", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def collect_word_occurrences(tables) -> list[tuple]:
    return rows(tables.sql(f"SELECT day, author_id, word FROM {sql.POST_WORDS}"))


def test_daily_vocabulary(spark, tables):
    words_by_day = defaultdict(list)
    for day, _, word in collect_word_occurrences(tables):
        if day:
            words_by_day[day].append(word)
    actual = rows(estimates.approx_daily_vocabulary(spark, tables.path))
    assert sorted(row[:2] for row in actual) == sorted(
        (d, len(w)) for d, w in words_by_day.items()
    )
    for day, _, *vocab_sizes in actual:
        for estimate, window_days in zip(vocab_sizes, (1, 7, 100_000)):
            window = (
                date
                for date in words_by_day
                if day - timedelta(window_days) < date <= day
            )
            exact = len({word for date in window for word in words_by_day[date]})
            assert estimate == pytest.approx(exact, rel=0.05, abs=2)


def test_word_frequencies(spark, tables):
    counts = Counter(word for _, _, word in collect_word_occurrences(tables))
    actual = rows(estimates.approx_word_frequencies(spark, tables.path))
    assert sorted(row[:1] for row in actual) == sorted(
        rows(tables.sql("SELECT word FROM lexicon"))
    )
    assert {total for _, _, total in actual} == {counts.total()}
    errors = sorted(estimate - counts[word] for word, estimate, _ in actual)
    assert errors[0] >= 0
    assert errors[math.ceil(0.99 * len(errors)) - 1] <= math.ceil(
        counts.total() / 10_000
    )
    assert errors[-1] <= math.ceil(counts.total() / 100)


def test_count_min_sketch_size_is_bounded(spark):
    counts = spark.range(500_000).select(
        F.hex("id").alias("word"), F.lit(1).alias("count")
    )
    cell_count = sketches.build_count_min_sketch(counts).count()
    assert cell_count <= sketches.COUNT_MIN_DEPTH * sketches.COUNT_MIN_WIDTH


def test_word_reach(spark, tables):
    counts, authors = Counter(), defaultdict(set)
    for _, author, word in collect_word_occurrences(tables):
        counts[word] += 1
        authors[word] |= {author} - {None}
    actual = rows(estimates.approx_word_reach(spark, tables.path))
    assert {word: count for word, count, _ in actual} == counts
    for word, _, reach in actual:
        assert reach == pytest.approx(len(authors[word]), rel=0.05, abs=1)
        assert (reach == 0) == (not authors[word])


def test_length_quantiles(spark, tables):
    lengths = defaultdict(list)
    posts_sql = (
        f"SELECT posted_at::DATE, text, len(words) FROM {sql.with_words(sql.POSTS)}"
    )
    for day, text, word_count in rows(tables.sql(posts_sql)):
        if day and text is not None:
            lengths[day, "raw_chars"].append(len(text))
            lengths[day, "cleaned_words"].append(word_count)
    actual = rows(estimates.approx_length_quantiles(spark, tables.path))
    assert sorted(row[:3] for row in actual) == sorted(
        (*key, len(v)) for key, v in lengths.items()
    )
    for day, measure, post_count, *quantiles in actual:
        ranked = list(enumerate(sorted(lengths[day, measure]), start=1))
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in {
                v
                for rank, v in ranked
                if abs(rank - probability * post_count) <= 0.005 * post_count + 1
            }
