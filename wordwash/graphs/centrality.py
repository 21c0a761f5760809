"""Weighted PageRank with a guaranteed error bound."""

import itertools
import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordwash.graphs.links import LINKS_PER_SHARD, PartitionedGraph, cached_network
from wordwash.operators.execution import (
    Materializer,
    materialize,
    read_in_session,
    temporary_tables,
)

# Iterations per Spark query. Results are then materialized, tested for convergence and extrapolated.
_STEPS_PER_CYCLE = 6

# Stop extrapolating after this many cycles, since plain power iteration is guaranteed to converge.
_EXTRAPOLATED_CYCLES = 20

# The error bound holds for graphs with up to this many nodes.
_MAX_NODES = 1 << 40


def pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-6,
    links_per_shard: int = LINKS_PER_SHARD,
) -> DataFrame:
    """Compute weighted PageRank over directed edges.

    Returns ``name, links_in, links_out, strength, score`` for every node. The scores solve
    ``score = 1 - damping + damping * inflow``. Normalized to sum to 1, they equal the PageRank in
    which dangling nodes distribute their score across all nodes.

    Iteration stops once the residuals guarantee every score is within the relative ``tolerance``.
    """
    with (
        temporary_tables(edges.sparkSession) as materialize_temp,
        cached_network(edges, materialize_temp, links_per_shard) as graph,
    ):
        scores = _iterate_until_converged(graph, damping, tolerance, materialize_temp)
        ranked = graph.nodes.join(scores, "node").drop("node", "shards", "weight_in")
        return read_in_session(edges.sparkSession, materialize(ranked))


def _iterate_until_converged(
    graph: PartitionedGraph,
    damping: float,
    tolerance: float,
    materialize_temp: Materializer,
) -> DataFrame:
    """Run power iteration until the scores are within ``tolerance`` and return ``node, score``."""
    min_score = 1 - damping
    score_columns = [f"score_{step}" for step in range(_STEPS_PER_CYCLE + 1)]
    latest = F.col(score_columns[-1])
    previous = F.col(score_columns[-2])
    unconverged_count_expr = F.count_if(
        F.abs(latest - previous) > tolerance * _tolerance_scale(latest, damping)
    )

    # Initialize from incoming weight: scores are nearly proportional to it, especially in
    # symmetric graphs.
    mean_weight = graph.nodes.agg(F.avg("weight_in")).first()[0] or 1
    scores = graph.nodes
    initial_score = min_score + damping * F.col("weight_in") / mean_weight
    for cycle in itertools.count():
        scores = scores.select("node", "shards", initial_score.alias(score_columns[0]))
        for step in range(1, len(score_columns)):
            scores = _power_iteration_step(
                graph, scores, score_columns[:step], score_columns[step], damping
            )
        scores = materialize_temp(scores)
        num_unconverged, inner_products = scores.agg(
            unconverged_count_expr, _residual_inner_products(score_columns)
        ).first()
        if not num_unconverged:
            break
        initial_score = latest
        if cycle < _EXTRAPOLATED_CYCLES:
            initial_score = F.greatest(
                _extrapolate_scores(score_columns[1:], np.array(inner_products)),
                F.lit(min_score),
            )
    return scores.select("node", latest.alias("score"))


def _tolerance_scale(score: Column, damping: float) -> Column:
    """Return the maximum residual allowed for a score, per unit of tolerance.

    Over all remaining iterations, residuals of ``1 - damping`` accumulate to at most the score.
    Residuals proportional to the score are amplified by at most the length of the longest
    non-negligible walk. Any convex combination of the two bounds is safe. The second avoids
    computing hub scores to unnecessary precision.
    """
    max_walk_length = 2 + math.log(_MAX_NODES / (1 - damping) ** 2, 1 / damping)
    return 0.9 * (1 - damping) + 0.1 * score / max_walk_length


def _power_iteration_step(
    graph: PartitionedGraph,
    scores: DataFrame,
    previous_columns: list[str],
    output_column: str,
    damping: float,
) -> DataFrame:
    """Add the next score as ``output_column``, carrying earlier scores forward via self-loops."""
    passthrough_exprs = [
        f"max(if(own, {column}, null)) AS {column}"
        for column in ("shards", *previous_columns)
    ]
    inflow = F.sum(F.col("share") * F.col(previous_columns[-1]))
    return (
        graph.send(scores)
        .groupBy(F.col("target").alias("node"))
        .agg(
            *map(F.expr, passthrough_exprs),
            (1 - damping + damping * inflow).alias(output_column),
        )
    )


def _residual_inner_products(score_columns: list[str]) -> Column:
    """Compute pairwise inner products of the residuals, scaled so that hubs don't dominate."""
    residuals = [
        f"({after} - {before})" for before, after in itertools.pairwise(score_columns)
    ]
    pairs = itertools.combinations_with_replacement(residuals, 2)
    sums = ", ".join(
        f"sum({left} * {right} / {score_columns[-1]})" for left, right in pairs
    )
    return F.expr(f"array({sums})")


def _extrapolate_scores(score_columns: list[str], inner_products: np.ndarray) -> Column:
    """Combine the iterates to minimize the residual, using reduced rank extrapolation.

    This cuts the number of iterations, and therefore shuffles, by half or more.
    """
    gram = np.zeros((len(score_columns), len(score_columns)))
    gram[np.triu_indices(len(score_columns))] = inner_products
    gram += np.triu(gram, 1).T + np.diag(1e-12 * np.diag(gram))
    weights = np.linalg.solve(gram, np.ones(len(score_columns)))
    return sum(
        float(weight) * F.col(name)
        for weight, name in zip(weights / weights.sum(), score_columns)
    )
