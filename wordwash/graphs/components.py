"""Connected components by randomized contraction (Bögeholz, Brand and Todor, 2020)."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordwash.graphs.links import symmetrize_edges
from wordwash.operators.execution import (
    Materializer,
    join_aggregate,
    materialize,
    temporary_tables,
)

# Once at most this many edges remain, a single task finishes the merge with union-find.
LINKS_PER_TASK = 200_000

_ENDPOINT_COLUMNS = ("source", "target")


def connected_components(
    edges: DataFrame, materializer: Materializer = materialize
) -> DataFrame:
    """Find the connected components of an undirected graph without self-loops.

    Returns ``name, links, component, size`` for every node. Each component is labelled with its
    minimum node name. In each iteration, every node merges into the lowest-hash node among itself
    and its neighbours. The graph shrinks by a constant factor, so even a long chain takes a
    logarithmic number of iterations, each cheaper than the last. ``materializer`` stores the
    tables that the result depends on.
    """
    with temporary_tables(edges.sparkSession) as materialize_temp:
        edges = materialize_temp(edges.select(*_ENDPOINT_COLUMNS))
        merges = [materialize_temp(_choose_groups(edges, 0))]
        while (
            edges := materialize_temp(_contract_edges(edges, merges[-1]))
        ).count() > LINKS_PER_TASK:
            merges.append(materialize_temp(_choose_groups(edges, len(merges))))
        merges.append(materialize_temp(_merge_with_union_find(edges)))
        return label_groups(resolve_merges(merges), "component", materializer)


def resolve_merges(merges: list[DataFrame]) -> DataFrame:
    """Compose successive ``name, group`` mappings, returning the first with its final groups.

    The tables are joined in reverse order, smallest first, so that each is shuffled only once.
    """
    resolved = merges[-1]
    for mapping in reversed(merges[:-1]):
        final_groups = resolved.select(
            F.col("name").alias("group"), F.col("group").alias("final")
        )
        resolved = mapping.join(final_groups, "group", "left")
        resolved = resolved.withColumn("group", F.coalesce("final", "group")).drop(
            "final"
        )
    return resolved


def label_groups(
    members: DataFrame, output_column: str, materializer: Materializer = materialize
) -> DataFrame:
    """Replace ``group`` with its minimum ``name`` as ``output_column``, and add its ``size``."""
    members = materializer(members)
    groups = members.groupBy("group").agg(
        F.min("name").alias(output_column), F.count("*").alias("size")
    )
    return join_aggregate(members, groups, "group", set_aside=materializer).drop(
        "group"
    )


def _choose_groups(edges: DataFrame, step: int) -> DataFrame:
    # Pass the step as a string: codegen inlines numeric literals, forcing a recompile each time.
    source_key, target_key = (
        F.struct(
            F.xxhash64(F.lit(str(step)), endpoint).alias("lot"),
            F.col(endpoint).alias("name"),
        )
        for endpoint in _ENDPOINT_COLUMNS
    )
    return (
        symmetrize_edges(edges)
        .groupBy(F.col("source").alias("name"))
        .agg(
            F.count("*").alias("links"),
            F.min(F.least(source_key, target_key))["name"].alias("group"),
        )
    )


def _merge_with_union_find(edges: DataFrame) -> DataFrame:
    node_type = edges.schema["source"].dataType.simpleString()

    def union_find(edge_table: pa.Table) -> pa.Table:
        parents = {}

        def find_root(name):
            while (parent := parents.setdefault(name, name)) != name:
                parents[name], name = parents[parent], parent
            return name

        for source, target in zip(
            edge_table["source"].to_pylist(), edge_table["target"].to_pylist()
        ):
            parents[find_root(source)] = find_root(target)
        assignments = {
            "name": list(parents),
            "group": list(map(find_root, list(parents))),
        }
        return pa.table(
            {
                key: pa.array(names, edge_table["source"].type)
                for key, names in assignments.items()
            }
        )

    return edges.groupBy().applyInArrow(
        union_find, f"name {node_type}, group {node_type}"
    )


def _contract_edges(edges: DataFrame, assignments: DataFrame) -> DataFrame:
    for endpoint in _ENDPOINT_COLUMNS:
        edges = edges.join(
            assignments.select(F.col("name").alias(endpoint), "group"), endpoint
        )
        edges = edges.drop(endpoint).withColumnRenamed("group", endpoint)
    return (
        edges.filter(F.col("source") != F.col("target"))
        .select(
            F.least(*_ENDPOINT_COLUMNS).alias("source"),
            F.greatest(*_ENDPOINT_COLUMNS).alias("target"),
        )
        .distinct()
    )
