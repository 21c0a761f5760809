"""Modularity-based community detection using a parallel variant of the Louvain method.

The graph is given as cliques (fully connected sets of nodes). Their edges are never enumerated,
because a clique with thousands of nodes would have millions. Strength and modularity are computed
exactly from the number of clique members in each community.
"""

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordwash.graphs.components import resolve_merges, label_groups
from wordwash.operators.execution import Materializer, temporary_tables


def find_communities(cliques: DataFrame, min_gain: float = 0.01) -> DataFrame:
    """Detect communities in a graph given as cliques with columns ``names, weight``.

    Returns ``name, strength, community, size`` for every node. Nodes move to the neighbouring
    community with the highest modularity gain; communities are then aggregated into the nodes of a
    smaller graph and the process repeats. Both loops stop when modularity improves by less than
    ``min_gain``. Each community is labelled with its minimum node name.
    """
    cliques_with_id = cliques.withColumn("clique", F.monotonically_increasing_id())
    with temporary_tables(cliques.sparkSession) as materialize_temp:
        members = materialize_temp(
            cliques_with_id.select(
                "clique",
                "weight",
                F.explode("names").alias("name"),
                F.lit(1).alias("seats"),
                (F.col("weight") * (F.array_size("names") - 1)).alias("strength"),
            )
        )
        total_strength = members.agg(F.sum("strength")).first()[0] or 1
        merges = []
        while True:
            assignments, gain = _move_nodes(
                members, total_strength, min_gain, materialize_temp
            )
            merges.append(assignments)
            if gain < min_gain:
                return label_groups(resolve_merges(merges), "community")
            members = materialize_temp(_merge_nodes(members, assignments))


def _merge_nodes(members: DataFrame, assignments: DataFrame) -> DataFrame:
    """Aggregate each community into one node, summing its member counts (``seats``) per clique."""
    return (
        members.join(assignments.select("name", "group"), "name")
        .groupBy("clique", "weight", F.col("group").alias("name"))
        .agg(F.sum("seats").alias("seats"), F.sum("strength").alias("strength"))
    )


def _move_nodes(
    members: DataFrame,
    total_strength: int,
    min_gain: float,
    materialize_temp: Materializer,
) -> tuple[DataFrame, float]:
    """Run the Louvain local moving phase on one level of the graph.

    Returns the best ``name, strength, group`` assignment and its modularity gain over singletons.
    """
    nodes = members.groupBy("name").agg(F.sum("strength").alias("strength"))
    assignments = materialize_temp(nodes.withColumn("group", F.col("name")))
    assignments_with_totals = assignments.withColumn("mass", F.col("strength"))
    history = []
    for step in itertools.count():
        moves = materialize_temp(
            _choose_communities(
                _compute_candidate_weights(members, assignments_with_totals),
                total_strength,
                step,
            )
        )
        modularity = (moves.agg(F.sum("fit")).first()[0] or 0) / total_strength
        history.append((modularity, assignments))
        if step and modularity - history[-2][0] < min_gain:
            break
        assignments = moves.drop("fit")
        community_totals = assignments.groupBy("group").agg(
            F.sum("strength").alias("mass")
        )
        assignments_with_totals = assignments.join(
            materialize_temp(community_totals), "group"
        )
    modularity, assignments = max(history, key=lambda entry: entry[0])
    return assignments, modularity - history[0][0]


def _compute_candidate_weights(members: DataFrame, assignments: DataFrame) -> DataFrame:
    """Compute each node's weight to candidate communities (``pull``) and its own (``inside``).

    Each clique gives a member two candidates: its current community and the largest other
    community in that clique.
    """
    clique_window = Window.partitionBy("clique")
    member_count = (
        F.sum("seats").over(Window.partitionBy("clique", "group")).alias("held")
    )
    current, largest = F.col("own"), F.col("leader")
    second_largest = F.max(F.when(current != largest, current)).over(clique_window)
    is_current = F.col("at_home")
    edge_weight = F.col("weight") * F.col("seats")
    neighbour_count = F.when(is_current, F.col("held") - F.col("seats")).otherwise(
        F.col("held")
    )
    return (
        members.drop("strength")
        .join(assignments, "name")
        .repartition("clique")
        .withColumn("own", F.struct(member_count, "mass", "group"))
        .withColumn("leader", F.max(current).over(clique_window))
        .withColumn(
            "rival", F.when(current == largest, second_largest).otherwise(largest)
        )
        .select(
            "name", "strength", "weight", "seats", F.posexplode(F.array("own", "rival"))
        )
        .select(
            "name", "strength", "weight", "seats", "col.*", F.expr("pos = 0 AS at_home")
        )
        .filter(F.col("group").isNotNull())
        .groupBy("name", "strength", "group", "mass", "at_home")
        .agg(
            F.sum(edge_weight * neighbour_count).alias("pull"),
            F.sum(edge_weight * (F.col("held") - 1)).alias("inside"),
        )
    )


def _choose_communities(
    candidates: DataFrame, total_strength: int, step: int
) -> DataFrame:
    """Return each node's next ``group`` and its current modularity contribution (``fit``).

    All nodes move simultaneously, so neighbours could oscillate indefinitely. Moves to a community
    with higher total strength can't form a cycle and are always allowed. Other moves are limited
    to a pseudorandom half of the nodes, resampled every iteration.
    """
    is_current = F.col("at_home")
    strength_fraction = F.col("strength") / total_strength
    gain = F.col("pull") - strength_fraction * (
        F.col("mass") - F.when(is_current, F.col("strength")).otherwise(0)
    )
    candidate = F.struct("mass", "group").alias("option")
    is_unrestricted = F.lit(step > 0) & (
        F.pmod(F.xxhash64(F.lit(str(step)), "name"), F.lit(2)) == 0
    )
    chosen = F.when(is_unrestricted, F.col("best")).otherwise(
        F.greatest("best", "home")
    )
    return (
        candidates.groupBy("name", "strength")
        .agg(
            F.max(F.struct(gain, is_current, candidate))["option"].alias("best"),
            F.max(F.when(is_current, candidate)).alias("home"),
            F.max(
                F.when(is_current, F.col("inside") - strength_fraction * F.col("mass"))
            ).alias("fit"),
        )
        .select("name", "strength", chosen["group"].alias("group"), "fit")
    )
