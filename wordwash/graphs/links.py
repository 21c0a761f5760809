"""Edge lists (``source, target, weight``) prepared for iterative joins with per-node values."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordwash.operators.execution import Materializer, read_in_session
from wordwash.session import shuffle_partition_settings, create_isolated_session

# Nodes with more outgoing edges than this are sharded across tasks to limit skew.
LINKS_PER_SHARD = 250_000
_LINKS_PER_PARTITION = 2_000_000


def symmetrize_edges(links: DataFrame) -> DataFrame:
    """Expand each undirected edge into two directed edges."""
    forward = F.struct("source", "target")
    reverse = F.struct(F.col("target").alias("source"), F.col("source").alias("target"))
    other_columns = [name for name in links.columns if name not in ("source", "target")]
    return links.select(F.inline(F.array(forward, reverse)), *other_columns)


@dataclass(frozen=True)
class PartitionedGraph:
    """A directed graph with numeric node IDs and ``links`` partitioned and sorted by ``keys``.

    ``nodes`` has the columns ``name, node, links_in, weight_in, links_out, strength, shards``;
    strength is the total outgoing edge weight. Every node also has a zero-weight self-loop, flagged
    ``own``, which keeps the node in every iteration and carries its values to the next.
    """

    nodes: DataFrame
    links: DataFrame
    keys: list[str]

    def send(self, node_values: DataFrame) -> DataFrame:
        """Join ``node, shards, ...`` rows to their outgoing edges, adding ``target, share, own``.

        Only ``node_values`` is shuffled. ``share`` is the edge weight divided by source strength.
        """
        if "shard" in self.keys:
            shard_ids = F.sequence(F.lit(0), F.col("shards") - 1)
            node_values = node_values.withColumn("shard", F.explode(shard_ids))
        return self.links.join(node_values.hint("merge"), self.keys)


@contextmanager
def cached_network(
    links: DataFrame, set_aside: Materializer, links_per_shard: int = LINKS_PER_SHARD
) -> Iterator[PartitionedGraph]:
    """Yield a graph in an isolated session, cached for the duration of the ``with`` block.

    Lost cache partitions are reloaded from shared storage.
    """
    spark = links.sparkSession
    links = set_aside(links.select("source", "target", "weight"))
    nodes = set_aside(_build_nodes(links, links_per_shard))
    num_edges, max_shards = nodes.agg(F.sum("links_out"), F.max("shards")).first()
    join_keys = ["node", "shard"] if (max_shards or 1) > 1 else ["node"]
    # Disable AQE: the join strategy and partitioning are fixed, so replanning only adds overhead.
    settings = shuffle_partition_settings(
        spark, (num_edges or 0) // _LINKS_PER_PARTITION
    )
    isolated_session = create_isolated_session(
        spark, settings | {"spark.sql.adaptive.enabled": "false"}
    )
    indexed_edges = read_in_session(
        isolated_session, set_aside(_index_edges(links, nodes))
    )
    cached_edges = (
        indexed_edges.repartition(*join_keys).sortWithinPartitions(join_keys).persist()
    )
    try:
        yield PartitionedGraph(
            read_in_session(isolated_session, nodes), cached_edges, join_keys
        )
    finally:
        cached_edges.unpersist()


def _build_nodes(links: DataFrame, links_per_shard: int) -> DataFrame:
    is_outgoing = F.col("end") == 0
    return (
        links.select(
            "weight", F.posexplode(F.array("source", "target")).alias("end", "name")
        )
        .groupBy("name")
        .agg(
            F.count_if(~is_outgoing).alias("links_in"),
            F.sum(F.when(is_outgoing, 0).otherwise(F.col("weight"))).alias("weight_in"),
            F.count_if(is_outgoing).alias("links_out"),
            F.sum(F.when(is_outgoing, F.col("weight")).otherwise(0)).alias("strength"),
        )
        .withColumn("node", F.monotonically_increasing_id())
        .withColumn("shards", F.floor(F.col("links_out") / links_per_shard) + 1)
    )


def _index_edges(links: DataFrame, nodes: DataFrame) -> DataFrame:
    sources = nodes.select(F.col("name").alias("source"), "node", "strength", "shards")
    targets = nodes.select(F.col("name").alias("target"), F.col("node").alias("other"))
    indexed_edges = (
        links.join(sources, "source")
        .join(targets, "target")
        .select(
            "node",
            F.pmod(F.xxhash64("other"), F.col("shards")).alias("shard"),
            F.col("other").alias("target"),
            (F.col("weight") / F.col("strength")).alias("share"),
            F.lit(False).alias("own"),
        )
    )
    return indexed_edges.union(
        nodes.selectExpr("node", "0", "node AS target", "0", "true")
    )
