"""Tests for graph algorithms against brute-force reference implementations."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from tests.support import assert_rows_equal, create_df, get_physical_plan, rows
from wordwash.graphs.centrality import pagerank
from wordwash.graphs.communities import find_communities
from wordwash.graphs.components import connected_components
from wordwash.graphs.links import cached_network
from wordwash.operators.execution import temporary_tables
from wordwash.plans import authors, networks, sql

EDGE_SCHEMA = "source string, target string, weight bigint"
CLIQUE_SCHEMA = "names array<string>, weight bigint"


def solve_exact_pagerank(edges: dict[tuple[str, str], int]) -> dict[str, float]:
    """Compute exact PageRank by solving the linear system score = 0.15 + 0.85 * inflow."""
    node_index = {
        name: n for n, name in enumerate({name for edge in edges for name in edge})
    }
    transition = np.zeros((len(node_index), len(node_index)))
    for (source, target), weight in edges.items():
        transition[node_index[target], node_index[source]] = weight
    transition /= np.maximum(transition.sum(axis=0), 1)
    scores = np.linalg.solve(
        np.eye(len(node_index)) - 0.85 * transition, np.full(len(node_index), 0.15)
    )
    return dict(zip(node_index, scores))


def modularity(edges: dict[tuple[str, str], int], community: dict[str, str]) -> float:
    total_weight = sum(edges.values())
    internal_weight = 0
    volumes = Counter()
    for (source, target), weight in edges.items():
        internal_weight += weight * (community[source] == community[target])
        volumes.update({community[source]: weight})
        volumes.update({community[target]: weight})
    return internal_weight / total_weight - sum(
        (volume / (2 * total_weight)) ** 2 for volume in volumes.values()
    )


def create_edges_df(spark, edges: dict[tuple[str, str], int]):
    return create_df(
        spark, [(*edge, weight) for edge, weight in edges.items()], EDGE_SCHEMA
    )


def test_pagerank_with_sharded_hub_cycle_and_dangling_nodes(spark):
    edges = {("hub", f"leaf{n}"): n + 1 for n in range(40)}
    edges |= {(f"leaf{n}", "hub"): 1 for n in range(0, 40, 3)}
    edges |= {("a", "b"): 1, ("b", "a"): 9, ("outsider", "a"): 2}
    actual = pagerank(create_edges_df(spark, edges), links_per_shard=7).select(
        "name", "score"
    )
    assert dict(rows(actual)) == pytest.approx(solve_exact_pagerank(edges), rel=1e-6)


def test_message_passing_does_not_shuffle_or_sort_edges(spark):
    edges = create_edges_df(spark, {("a", "b"): 1, ("b", "c"): 2})
    with temporary_tables(spark) as materialize, cached_network(
        edges, materialize
    ) as graph:
        plan = get_physical_plan(graph.send(graph.nodes.select("node", "shards")))
    join_to_scan = plan[plan.index("SortMergeJoin") : plan.index("InMemoryTableScan")]
    assert "Exchange" not in join_to_scan and "Sort " not in join_to_scan


def test_keyword_rank(spark, odd):
    edges = Counter()
    for words in odd.cleaned_words().values():
        for left, right in pairwise(words):
            if left != right:
                edges.update([(left, right), (right, left)])
    actual = rows(networks.keyword_rank(spark, odd.path))
    assert {row[0]: row[3] for row in actual} == pytest.approx(
        solve_exact_pagerank(edges), rel=1e-6
    )
    for word, degree, strength, _ in actual:
        weights = [weight for (source, _), weight in edges.items() if source == word]
        assert (degree, strength) == (len(weights), sum(weights))


@pytest.mark.parametrize("size", ["small", "odd"])
def test_author_influence(spark, request, size):
    tables = request.getfixturevalue(size)
    edges = {row[:2]: row[2] for row in rows(tables.sql(authors.MENTION_EDGES_SQL))}
    scores = solve_exact_pagerank(edges)
    normalized = {name: score / sum(scores.values()) for name, score in scores.items()}
    actual = rows(networks.author_influence(spark, tables.path))
    assert {account: score for account, _, score in actual} == pytest.approx(
        normalized, rel=2e-6
    )
    in_degrees = Counter(target for _, target in edges)
    assert all(
        mentioned_by == in_degrees[account] for account, mentioned_by, _ in actual
    )


@pytest.mark.parametrize("links_per_task", [0, 50])
def test_connected_components_of_long_chain_star_and_pair(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr("wordwash.graphs.components.LINKS_PER_TASK", links_per_task)
    chain = [f"c{n:03}" for n in range(300)]
    random.Random(2).shuffle(chain)
    edges = [*pairwise(chain), *(("star", f"ray{n}") for n in range(50)), ("y", "x")]
    actual = connected_components(
        create_df(spark, edges, "source string, target string")
    )
    component_sizes = actual.groupBy("component", "size").count()
    assert_rows_equal(
        component_sizes, [("c000", 300, 300), ("ray0", 51, 51), ("x", 2, 2)]
    )


def test_detects_planted_communities(spark):
    groups = [[f"{letter}{n}" for n in range(6)] for letter in "abcd"]
    edges = {pair: 3 for group in groups for pair in combinations(group, 2)}
    edges |= {("a0", "b0"): 1, ("b1", "c1"): 1, ("x", "y"): 1}
    actual = find_communities(
        create_df(spark, list(edges.items()), CLIQUE_SCHEMA)
    ).select("name", "community")
    expected = [(name, group[0]) for group in [*groups, ["x", "y"]] for name in group]
    assert_rows_equal(actual, expected)


def test_cliques_with_hundreds_of_millions_of_edges(spark):
    cliques = [([f"{letter}{n:05}" for n in range(20_000)], 2) for letter in "ab"]
    actual = find_communities(create_df(spark, cliques, CLIQUE_SCHEMA))
    community_sizes = actual.groupBy("community", "strength").count()
    assert_rows_equal(
        community_sizes,
        [("a00000", 2 * 19_999, 20_000), ("b00000", 2 * 19_999, 20_000)],
    )


@pytest.mark.parametrize(
    ("size", "least_modularity"), [("medium", 0.5), ("odd", -0.01)]
)
def test_hashtag_communities(spark, request, size, least_modularity):
    tables = request.getfixturevalue(size)
    edges, strengths = Counter(), Counter()
    for (tags,) in rows(
        tables.sql(f"SELECT {sql.extract_prefixed_names('#', 'text')} FROM posts")
    ):
        for pair in combinations(sorted(set(tags or ())), 2):
            edges[pair] += 1
            strengths.update(pair)
    actual = rows(networks.hashtag_communities(spark, tables.path))
    assert {tag: strength for tag, strength, _ in actual} == strengths
    community = {tag: name for tag, _, name in actual}
    assert all(
        name <= tag and community[name] == name for tag, name in community.items()
    )
    assert modularity(edges, community) >= least_modularity
