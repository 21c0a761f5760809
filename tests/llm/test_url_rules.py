import random
import re

from pyspark.sql import functions as F

from tests.llm.corpora import assert_native_plan, with_conflicting_columns
from tests.support import assert_rows_equal, create_df, rows
from wordwash.llm import judge_urls, queries
from wordwash.llm.url_rules import index_rules
from wordwash.operators import execution

PAGE_SCHEMA = "page_id long, url string"
RULE_SCHEMA = "pattern string, action string"


def matches_pattern(pattern, url):
    """Match a URL without its scheme character by character, starting at each host label."""

    def match(remaining, pos):
        if remaining in ("", "$"):
            return remaining == "" or pos == len(url)
        char = url[pos : pos + 1]
        if remaining[0] == "*":
            return any(
                match(remaining[1:], next_pos) for next_pos in range(pos, len(url) + 1)
            )
        if remaining[0] == "^":
            boundary_match = pos in (0, len(url)) and match(remaining[1:], pos)
            return boundary_match or (
                char != "" and not char.isalnum() and match(remaining[1:], pos + 1)
            )
        return char == remaining[0] and match(remaining[1:], pos + 1)

    host = re.match("[^/?]*", url)[0]
    return any(
        match(pattern, pos)
        for pos in range(len(host) + 1)
        if pos == 0 or host[pos - 1] == "."
    )


def test_indexed_matching_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(execution, "MAX_BROADCAST_FILE_BYTES", 0)
    rng = random.Random(0)
    parts = ["ad", "ads", "x", "org", "1", *"..//-?=(+$"]
    urls = ["".join(rng.choices(parts, k=rng.randint(0, 9))) for _ in range(1_500)]
    patterns = {
        "".join(rng.choices([*parts, *"**^^"], k=rng.randint(2, 5))) for _ in range(300)
    }
    rules = [
        (p, rng.choice(["allow", "block"])) for p in sorted(patterns) if p.strip("*^$")
    ]
    expected = []
    for page_id, url in enumerate(urls):
        matching_rules = [
            (len(p), action, p) for p, action in rules if matches_pattern(p, url)
        ]
        expected.append((page_id, *max(matching_rules, default=(0, "allow", None))[1:]))
    pages = create_df(
        spark, [(n, f"http://{url}") for n, url in enumerate(urls)], PAGE_SCHEMA
    )
    verdicts = judge_urls(pages, create_df(spark, rules, RULE_SCHEMA))
    assert_native_plan(verdicts)
    assert_rows_equal(verdicts.select("page_id", "verdict", "rule"), expected)
    assert len({rule for *_, rule in expected}) > 60


def test_rule_is_indexed_by_rarest_complete_token(spark):
    patterns = ["example.org/en/1", "org/", "*ads*", "com/x$"]
    rules = create_df(spark, [(pattern, "block") for pattern in patterns], RULE_SCHEMA)
    tokens = create_df(
        spark, [(t,) for t in "example example org org en com".split()], "token string"
    )
    indexed = index_rules(rules, tokens).select("pattern", "token")
    assert_rows_equal(indexed, list(zip(patterns, ["en", "org", "", "x"])))


def test_edge_case_rows(spark):
    long_path = "/es/" + "a/" * 100_000
    cases = [
        (
            "HTTPS://Blog.Example.ORG/en/12?q#f",
            "blog.example.org",
            "/en/12",
            "example.org/en/1",
        ),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/"),
        ("http://example.org/ES/", "example.org", "/ES/", "org/"),
        ("http://example.org", "example.org", "", None),
        ("http://example.org:80/es/", "example.org:80", "/es/", None),
        ("http://a.net/b.org/", "a.net", "/b.org/", None),
        ("http://É.net?to=http://b.org/", "É.net", "", None),
        (f"x://example.org{long_path}", "example.org", long_path, "example.org/es/"),
        *[("://com/de/\n", "com", "/de/\n", "com/de/")] * 2,
        *[(url, "", "", None) for url in (None, "", "example.org/es/")],
    ]
    pages = with_conflicting_columns(
        create_df(spark, [(None, case[0]) for case in cases], PAGE_SCHEMA)
    )
    rules = create_df(
        spark,
        [*queries.SITE_RULES.items()] * 2 + [(None, "block"), ("*", None)],
        RULE_SCHEMA,
    )
    verdicts = judge_urls(pages, rules, default="unknown")
    expected = [
        (*case, queries.SITE_RULES.get(case[-1], "unknown"), "mine") for case in cases
    ]
    assert_rows_equal(
        verdicts.select("url", "host", "path", "rule", "verdict", "subject"), expected
    )


def test_priority_takes_precedence_over_pattern_length(spark):
    pages = create_df(spark, [(0, "http://a.org/long/path")], PAGE_SCHEMA)
    rules = create_df(spark, [("org/", "allow"), ("a.org/long/", "block")], RULE_SCHEMA)
    prioritized = rules.withColumn("priority", F.when(F.col("action") == "allow", 1))
    assert rows(judge_urls(pages, prioritized).select("verdict")) == [("allow",)]


def test_empty_pages_or_rules(spark):
    pages = create_df(spark, [(0, "http://a.org/")], PAGE_SCHEMA)
    rules = create_df(spark, [("*", "block")], RULE_SCHEMA)
    assert rows(judge_urls(pages.limit(0), rules)) == []
    assert rows(judge_urls(pages, rules.limit(0)).select("rule", "verdict")) == [
        (None, "allow")
    ]


def test_filter_urls_matches_reference_sql(spark, large):
    pages_cte = f"WITH pages AS (FROM '{large.path}/pages.parquet')"
    expected = large.sql(f"{pages_cte} SELECT * FROM ({queries.URL_VERDICTS_SQL})")
    assert_rows_equal(queries.filter_urls(spark, large.path), expected)
