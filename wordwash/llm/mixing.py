"""Sample a corpus to target mixture weights over a tree such as domain, language and source."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordwash.llm.ragged import small_arrow_batches
from wordwash.llm.rows import unwrap_struct, wrap_in_struct
from wordwash.operators.execution import (
    Materializer,
    prepare_join_side,
    materialize,
    temporary_tables,
)
from wordwash.operators.ordering import SUM, with_running_aggregates

ANY = "*"

Weights = Mapping[tuple[str | None, ...], float]
"""Each node's weight relative to its siblings, keyed by its path from the root.

``ANY`` is a wildcard; if several paths match, the one with the fewest wildcards takes precedence.
Unmatched nodes default to 1, and a weight of 0 excludes the subtree. Null is matched like any
other name.
"""


def allot_budgets(
    leaves: DataFrame,
    depth: int,
    weights: Weights,
    total: int,
    materializer: Materializer = materialize,
) -> DataFrame:
    """Allocate ``total`` tokens across ``path, capacity`` leaves, returning ``path, budget``.

    Each node divides its budget among its children by weight. Budget that exceeds a child's
    capacity is redistributed to its siblings. A node's capacity is the sum over its leaves, so a
    shortfall propagates to the ancestors only when no sibling can cover it. Budgets are integers
    that sum to the smaller of ``total`` and the total capacity. Excluded and empty leaves are
    omitted.
    """
    if any(weight < 0 for weight in weights.values()) or total < 0:
        raise ValueError("weights and the total must not be negative")
    levels = range(1, depth + 1)
    is_eligible = (
        F.least(F.col("capacity"), *(_node_weight(weights, level) for level in levels))
        > 0
    )
    leaves = leaves.filter(is_eligible)
    budgets = None
    for level in levels:
        nodes = (
            leaves.groupBy(F.slice("path", 1, level).alias("path"))
            .agg(F.sum("capacity").alias("capacity"))
            .withColumn("parent", F.slice("path", 1, level - 1))
            .withColumn("weight", _node_weight(weights, level))
        )
        if budgets is None:
            budgets = _water_fill_siblings(
                nodes.withColumn("pot", F.lit(total).cast("long"))
            )
        else:
            budgets = _water_fill_siblings(
                nodes.join(budgets.toDF("parent", "pot"), "parent")
            )
    return materializer(budgets)


def mix(
    docs: DataFrame,
    levels: Sequence[Column | str],
    weights: Weights,
    token_count: Column,
    total: int | None = None,
    share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Return each row once per time it is sampled, adding or replacing ``epoch`` and ``n_tokens``.

    ``levels`` define a row's path in the tree, and ``token_count`` is its number of tokens. The
    mixture targets ``total`` tokens or, if unset, a ``share`` of the corpus; see
    :func:`allot_budgets`. Each leaf is sampled for up to ``max_epochs`` epochs until its budget is
    reached. Each epoch has its own shuffle order, determined only by ``seed`` and the ids.
    Documents are never split: the last one is included if at least half of it fits. Increasing a
    leaf's budget therefore only adds rows.

    Rows with a null or zero token count are never sampled. Rows with the same path and ``doc_id``
    are sampled together; a null id falls back to the text hash. Empty input gives empty output.
    """
    path = F.array(
        *(F.col(level) if isinstance(level, str) else level for level in levels)
    )
    keys = {
        "path": path.cast("array<string>"),
        "identity": F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")),
    }
    with small_arrow_batches(docs.sparkSession), temporary_tables(
        docs.sparkSession
    ) as materializer:
        sampling_units = materializer(
            wrap_in_struct(docs, **keys, tokens=token_count.cast("long"))
            .groupBy(*keys)
            .agg(F.sum("tokens").alias("tokens"), F.count("*").alias("rows"))
            .filter("tokens > 0")
        )
        leaves = materializer(
            sampling_units.groupBy("path").agg(
                F.sum("tokens").alias("size"), F.count("*").alias("units")
            )
        )
        if total is None:
            total = round(share * (leaves.agg(F.sum("size")).first()[0] or 0))
        capacities = leaves.select(
            "path", (F.col("size") * max_epochs).alias("capacity")
        )
        budgets = allot_budgets(capacities, len(levels), weights, total, materializer)
        leaf_budgets = prepare_join_side(leaves.join(budgets, "path"), materializer)
        repeat_counts = prepare_join_side(
            _compute_repeat_counts(sampling_units.join(leaf_budgets, "path"), seed)
        )
    sampled_docs = wrap_in_struct(docs, **keys).join(repeat_counts, list(keys))
    sampled_docs = sampled_docs.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.col("uses") - 1))
    )
    return unwrap_struct(sampled_docs, epoch=F.col("epoch"), n_tokens=F.col("n_tokens"))


def _node_weight(weights: Weights, level: int) -> Column:
    """Return the weight of the node at the given level of ``path``."""
    patterns = sorted(
        (key for key in weights if len(key) == level), key=lambda key: key.count(ANY)
    )

    def matches_path(pattern: tuple[str | None, ...]) -> Column:
        literal_parts = (
            (index, name) for index, name in enumerate(pattern) if name != ANY
        )
        return reduce(
            and_,
            (F.col("path")[index].eqNullSafe(name) for index, name in literal_parts),
            F.lit(True),
        )

    return F.coalesce(
        *(F.when(matches_path(key), float(weights[key])) for key in patterns),
        F.lit(1.0)
    )


def _water_fill_siblings(nodes: DataFrame) -> DataFrame:
    """Allocate by water-filling: cap saturated siblings at capacity and split the rest by weight."""
    capacity, weight, parent_budget, is_saturated = map(
        F.col, ("capacity", "weight", "pot", "is_full")
    )
    sibling_window = Window.partitionBy("parent")
    sort_keys = [capacity / weight, F.col("path")]
    running_window = sibling_window.orderBy(sort_keys)
    reverse_window = sibling_window.orderBy([key.desc() for key in sort_keys])

    remaining_budget = parent_budget - F.sum(capacity).over(running_window) + capacity
    unsaturated_budget = parent_budget - F.sum(
        F.when(is_saturated, capacity).otherwise(0)
    ).over(sibling_window)
    # Round the running totals rather than each share so that the shares add up exactly.
    cumulative_budget = F.round(
        unsaturated_budget
        * F.try_divide("open_weight", F.max("open_weight").over(sibling_window))
    )
    node_budget = F.col("reached") - F.lag("reached", 1, 0).over(running_window)
    return (
        nodes.withColumn(
            "is_full",
            capacity * F.sum(weight).over(reverse_window) <= remaining_budget * weight,
        )
        .withColumn(
            "open_weight",
            F.sum(F.when(is_saturated, 0.0).otherwise(weight)).over(running_window),
        )
        .withColumn("reached", cumulative_budget.cast("long"))
        .select(
            "path",
            F.when(is_saturated, capacity).otherwise(node_budget).alias("budget"),
        )
    )


def _compute_repeat_counts(sampling_units: DataFrame, seed: int) -> DataFrame:
    """Compute how many times each document is sampled.

    Full epochs include every document, so only a leaf's last epoch needs sorting. A leaf of n
    documents is sorted in about sqrt(n) blocks, so each block fits in a task even under heavy skew.
    """
    random_bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(str(seed)), "whole_epochs", "identity"), 11
    )
    randomized_units = (
        sampling_units.withColumn("whole_epochs", F.expr("budget DIV size"))
        .withColumn("lot", random_bits / (1 << 53))
        .withColumn("block", F.floor(F.col("lot") * F.sqrt("units")))
    )
    running_totals = with_running_aggregates(
        randomized_units, ["path"], ["lot", "identity"], before=(SUM, F.col("tokens"))
    )
    return running_totals.selectExpr(
        "path",
        "identity",
        "tokens DIV rows AS n_tokens",
        "int(whole_epochs) + int(2 * before + tokens <= 2 * (budget % size)) AS uses",
    ).filter("uses > 0")
