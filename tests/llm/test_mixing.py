import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_rows_equal, create_df, rows
from wordwash.llm import allot_budgets, mix, queries
from wordwash.llm.mixing import ANY

DOC_SCHEMA = "doc_id long, text string, lang string, source string"
LEVELS = ["lang", "source"]


def compute_budgets(spark, capacities, weights, total_budget):
    leaves = [(list(path), capacity) for path, capacity in capacities.items()]
    depth = len(leaves[0][0])
    leaves = create_df(spark, leaves, "path array<string>, capacity long")
    return {
        "".join(path): n
        for path, n in rows(allot_budgets(leaves, depth, weights, total_budget))
    }


def reference_water_fill(capacities, weights, budget, node=""):
    """Allocate the budget by weight, repeatedly capping full children and redistributing the excess."""
    if node in capacities:
        return {node: budget}
    child_capacities = Counter()
    for leaf, capacity in capacities.items():
        if leaf.startswith(node):
            child_capacities[leaf[: len(node) + 1]] += capacity
    saturated = {}
    while True:
        active_weights = {
            child: weights[tuple(child)]
            for child in child_capacities
            if child not in saturated
        }
        allocations = {
            c: (budget - sum(saturated.values())) * w / sum(active_weights.values())
            for c, w in active_weights.items()
        }
        if not (
            newly_saturated := {
                child: child_capacities[child]
                for child in allocations
                if allocations[child] > child_capacities[child]
            }
        ):
            subtree_budgets = (
                reference_water_fill(capacities, weights, n, child)
                for child, n in (saturated | allocations).items()
            )
            return {
                leaf: n
                for leaf_budgets in subtree_budgets
                for leaf, n in leaf_budgets.items()
            }
        saturated |= newly_saturated


def test_shortfall_is_redistributed_to_siblings_before_ancestors(spark):
    weights = {("a",): 1, ("b",): 1, (ANY, "x"): 3, ("b", "x"): 1, ("c",): 0}
    capacities = {"ax": 10, "ay": 100, "bx": 1000, "by": 1000, "bz": 0, "cx": 1000}
    assert compute_budgets(spark, capacities, weights, 200) == {
        "ax": 10,
        "ay": 90,
        "bx": 50,
        "by": 50,
    }
    assert compute_budgets(spark, capacities, weights, 400) == {
        "ax": 10,
        "ay": 100,
        "bx": 145,
        "by": 145,
    }
    assert sum(compute_budgets(spark, capacities, weights, 10**15).values()) == 2110


def test_budgets_match_reference_water_fill(spark):
    rng = random.Random(0)
    leaves = map("".join, product("abc", "de", "fghi"))
    capacities = {leaf: int(10 ** rng.uniform(0, 4)) for leaf in leaves}
    weights = {
        tuple(leaf[:n]): rng.uniform(0.1, 3) for leaf in capacities for n in (1, 2, 3)
    }
    total_budget = sum(capacities.values()) // 2
    budgets = compute_budgets(spark, capacities, weights, total_budget)
    assert sum(budgets.values()) == total_budget and all(
        budgets[leaf] <= capacities[leaf] for leaf in budgets
    )
    assert budgets == pytest.approx(
        reference_water_fill(capacities, weights, total_budget), abs=3
    )


def test_each_leaf_samples_prefix_of_seeded_epoch_order(spark):
    docs = [
        (n, "x" * (1 + n % 9), "en", "hot" if n < 900 else "rare") for n in range(990)
    ]
    docs_df = create_df(spark, docs, DOC_SCHEMA)
    expected = []
    for source in ("hot", "rare"):
        cumulative_tokens = 0
        for epoch in range(3):
            sort_hash = F.xxhash64(F.lit("7"), F.lit(epoch).cast("long"), "doc_id")
            ordered_df = docs_df.filter(F.col("source") == source).orderBy(
                F.shiftrightunsigned(sort_hash, 11)
            )
            for doc_id, num_tokens in rows(
                ordered_df.select("doc_id", F.length("text"))
            ):
                expected += [(doc_id, epoch, num_tokens)] * (
                    cumulative_tokens + num_tokens / 2 <= 1_000
                )
                cumulative_tokens += num_tokens
    mixed_df = mix(
        docs_df.repartition(5),
        LEVELS,
        {},
        F.length("text"),
        2_000,
        max_epochs=3,
        seed=7,
    )
    assert_rows_equal(mixed_df.select("doc_id", "epoch", "n_tokens"), expected)
    assert {epoch for _, epoch, _ in expected} == {0, 1, 2}


def test_edge_cases(spark):
    included_rows = [
        *[(1, "repeated", "en", "a")] * 2,
        (2, "no language", None, "a"),
        (3, "no source", "en", None),
        (None, "no id", "en", "a"),
        (4, "x" * 1_000_000, "en", "a"),
    ]
    excluded_rows = [
        (5, None, "en", "a"),
        (6, "", "en", "a"),
        (7, "excluded", "fr", None),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, included_rows + excluded_rows, DOC_SCHEMA)
    )
    mixed_df = mix(
        docs_df, LEVELS, {("fr", None): 0}, F.length("text"), share=5, max_epochs=2
    )
    expected = [(*row, "mine", epoch) for row in included_rows for epoch in (0, 1)]
    assert_rows_equal(
        mixed_df.select("doc_id", "text", *LEVELS, "path", "epoch"), expected
    )


def test_empty_input(spark):
    assert (
        rows(mix(create_df(spark, [], DOC_SCHEMA), LEVELS, {}, F.length("text"))) == []
    )


def test_job_matches_target_weights(spark, large):
    mixture = rows(
        queries.mix_sources(spark, large.path).select("domain", "lang", "n_tokens")
    )
    proportions = Counter()
    total_tokens = sum(row[2] for row in mixture)
    for domain, lang, num_tokens in mixture:
        proportions.update(
            {domain: num_tokens / total_tokens, lang: num_tokens / total_tokens}
        )
    domain_weights = {"web": 0.6, "books": 0.2, "reference": 0.2}
    language_weights = {"en": 0.5, "de": 0.2, "fr": 0.15, "es": 0.15}
    assert proportions == pytest.approx(domain_weights | language_weights, abs=0.005)
