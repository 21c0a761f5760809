"""Check that word reports limit their shuffle volume without changing their results.

All posts are synthetic.
"""

from datetime import datetime
from itertools import product

import pytest

from tests.support import Tables, assert_rows_equal, create_df, at_minute
from wordwash import Cleaner
from wordwash.operators import authors, counts, execution
from wordwash.plans.catalog import JOBS, STATEMENTS
from wordwash.sources.tables import SCHEMAS

WORDS = ["".join(letters) for letters in product("bdfghjklmp", repeat=4)]

# Every row is duplicated, including its ID.
EDGE_CASE_POSTS = 2 * [
    (-1, "ann", "tea jam tea", at_minute(-1)),
    (-2, "ann", "jam pie", None),
    (-3, "ann", None, at_minute(0)),
    (-4, "Ann", "wth tea", datetime(1500, 1, 1)),
    (-5, "", "tea", datetime(9999, 1, 1)),
    (-6, "mute", "the", None),
    (-7, "mute", "", None),
    (-8, None, "tea pie", at_minute(0)),
]


def make_high_cardinality_posts(count: int) -> list[tuple]:
    """Generate five posts per author, each containing "tea" and ten words unique to that post."""
    texts = (" ".join(["tea", *WORDS[10 * n : 10 * n + 10]]) for n in range(count))
    return [(n, f"author{n // 5}", text, at_minute(0)) for n, text in enumerate(texts)]


def create_two_partition_df(spark, posts: list[tuple]):
    return create_df(spark, posts, SCHEMAS["posts"]).coalesce(2)


def count_shuffled_rows(node) -> int:
    """Return the total number of shuffle records written by an executed plan."""
    if node.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(node.plan())
    metric = node.metrics().get("shuffleRecordsWritten")
    children = node.children()
    child_total = sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )
    return child_total + (metric.get().value() if metric.isDefined() else 0)


@pytest.fixture
def shuffled_rows(monkeypatch):
    """Return a function that counts rows shuffled for a result and its materialized intermediates."""
    shuffle_counts = []
    materialize = execution._through_files

    def measure_shuffle(df) -> int:
        df.collect()
        shuffle_counts.append(
            count_shuffled_rows(df._jdf.queryExecution().executedPlan())
        )
        return sum(shuffle_counts)

    def measure_and_materialize(df, path):
        measure_shuffle(df)
        return materialize(df, path)

    monkeypatch.setattr(execution, "_through_files", measure_and_materialize)
    return measure_shuffle


def test_profiles_shuffle_posts_rather_than_words(spark, shuffled_rows):
    profiles_df = authors.author_profiles(
        create_two_partition_df(spark, make_high_cardinality_posts(1000)), Cleaner()
    )
    assert 0 < shuffled_rows(profiles_df) < 2000


def test_prolific_author_posts_are_aggregated_before_shuffle(spark, shuffled_rows):
    posts = make_high_cardinality_posts(200) + [
        (n, "feed", "tea news", at_minute(0)) for n in range(200, 5000)
    ]
    profiles_df = authors.author_profiles(
        create_two_partition_df(spark, posts), Cleaner()
    )
    assert 0 < shuffled_rows(profiles_df) < 500


def test_aggregation_partition_count_scales_with_input_size(spark):
    assert authors._aggregation_partition_count(
        spark, 10**10
    ) == 10 * authors._aggregation_partition_count(spark, 10**9)


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20], ids=["merged", "broadcast"])
@pytest.mark.parametrize(
    "share", [0, 0.25, 1000], ids=["all_prolific", "mixed", "all_gathered"]
)
def test_profiles_match_sql_on_edge_cases(
    spark, tmp_path, monkeypatch, share, broadcast_bytes
):
    monkeypatch.setattr(authors, "_PROLIFIC_SHARE", share)
    monkeypatch.setattr(execution, "MAX_BROADCAST_FILE_BYTES", broadcast_bytes)
    feed_posts = [
        (n, "feed", f"news {WORDS[n % 7]}", at_minute(n)) for n in range(1000, 1500)
    ]
    posts = EDGE_CASE_POSTS + make_high_cardinality_posts(100) + feed_posts
    tables = Tables.write(tmp_path, posts=posts, stop_words=[("the", "english")])
    expected = tables.sql(STATEMENTS["author_profiles"])
    assert_rows_equal(JOBS["author_profiles"](spark, tables.path), expected)


def test_authors_of_rare_words_are_not_shuffled(spark, shuffled_rows):
    # Each of 1,000 words is in 20 of the 4,000 posts, which is under one percent.
    posts = [(f"author{n}", WORDS[n % 200 : 1000 : 200]) for n in range(4000)]
    tokenized_df = create_df(
        spark, posts, "author_id string, words array<string>"
    ).coalesce(2)
    candidates_df = counts.stopword_candidates(
        tokenized_df, create_df(spark, [], SCHEMAS["stop_words"])
    )
    assert 0 < shuffled_rows(candidates_df) < 8000


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20], ids=["merged", "broadcast"])
@pytest.mark.parametrize(
    ("posts", "expected"),
    [
        (
            EDGE_CASE_POSTS,
            [
                ("tea", 8, 3, 0.8, "cafe"),
                ("jam", 4, 1, 0.4, ""),
                ("pie", 4, 1, 0.4, ""),
                ("what", 2, 1, 0.2, ""),
                ("hell", 2, 1, 0.2, ""),
            ],
        ),
        (
            EDGE_CASE_POSTS + make_high_cardinality_posts(500),
            [("tea", 508, 103, 508 / 510, "cafe")],
        ),
        (EDGE_CASE_POSTS[-1:], [("tea", 1, 0, 1.0, "cafe"), ("pie", 1, 0, 1.0, "")]),
        (EDGE_CASE_POSTS[-3:-1], []),
    ],
    ids=["all_common", "mostly_rare", "no_author", "no_word"],
)
def test_stopword_candidates_handles_edge_cases(
    spark, tmp_path, monkeypatch, posts, expected, broadcast_bytes
):
    monkeypatch.setattr(execution, "MAX_BROADCAST_FILE_BYTES", broadcast_bytes)
    tables = Tables.write(
        tmp_path, posts=posts, stop_words=[("the", "english"), ("tea", "cafe")]
    )
    assert_rows_equal(JOBS["stopword_candidates"](spark, tables.path), expected)


@pytest.mark.parametrize(
    ("percent", "kept"), [(0, 2), (25, 2), (26, 1), (100, 1), (101, 0)]
)
def test_stopword_candidates_respect_document_frequency_threshold(spark, percent, kept):
    posts = [
        ("ann", ["tea", "jam", "jam"]),
        *[("bob", ["tea"])] * 3,
        ("cy", []),
        ("di", None),
    ]
    tokenized_df = create_df(spark, posts, "author_id string, words array<string>")
    candidates_df = counts.stopword_candidates(
        tokenized_df, create_df(spark, [], SCHEMAS["stop_words"]), percent
    )
    assert_rows_equal(
        candidates_df, [("tea", 4, 2, 1.0, ""), ("jam", 1, 1, 0.25, "")][:kept]
    )
