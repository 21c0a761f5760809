"""A distributed suffix array over many sequences, with longest common prefixes (LCP).

Input rows have the columns ``place, start, end, symbol``. ``place`` is a globally unique position,
and each sequence covers the half-open range ``[start, end)``. A suffix is identified by its start
position and extends to the end of its sequence.
"""

from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordwash.operators.execution import Materializer
from wordwash.operators.ordering import assign_row_numbers

SUFFIXES_PER_BLOCK = 50_000
BLOCKS_PER_MERGE = 1_000


def build_suffix_array(
    symbols: DataFrame, set_aside: Materializer
) -> tuple[DataFrame, int]:
    """Return ``rank, place, lcp`` for every suffix, and the number of suffixes.

    Ranks are zero-based and in lexicographic order; ``lcp`` is the length of the prefix shared
    with the suffix at the previous rank.
    """
    ranked, count = assign_row_numbers(
        _rank_by_prefix_doubling(symbols, set_aside),
        ["names", "place"],
        "rank",
        set_aside,
    )
    return _with_lcp(ranked, symbols, set_aside), count


def longest_earlier_matches(
    suffixes: DataFrame, count: int, set_aside: Materializer
) -> DataFrame:
    """Find the longest prefix of each suffix that also occurs at an earlier position.

    Returns ``place, length, source``. An LCP interval is a maximal range of ranks whose suffixes
    share a prefix, i.e. all occurrences of one repeat. A suffix's match is the deepest interval in
    which it isn't the earliest occurrence. Blocks of ranks are traversed independently. For an
    interval touching a block boundary, only the earliest suffix is passed to the next, larger
    block, so a repeat of any frequency fits in a task.
    """
    matches, block_size = [], SUFFIXES_PER_BLOCK
    while True:
        is_last_pass = block_size >= count
        traversed = set_aside(_traverse_blocks(suffixes, block_size, is_last_pass))
        matches.append(
            traversed.filter("length > 0").select("place", "length", "source")
        )
        if is_last_pass:
            return reduce(DataFrame.union, matches)
        suffixes = traversed.filter("length = 0").select("rank", "place", "lcp")
        block_size *= BLOCKS_PER_MERGE


def _rank_by_prefix_doubling(symbols: DataFrame, set_aside: Materializer) -> DataFrame:
    """Return ``place, end, names``, where ``names[k]`` ranks suffixes by their first ``2^k`` symbols.

    Uses prefix doubling (Manber and Myers, 1993): each round ranks the pair of a suffix's current
    rank and the rank of the suffix ``2^k`` positions ahead. Only distinct pairs are sorted, and a
    sequence stays active only while it is longer than the current prefix length.
    """
    sequence_length = F.col("end") - F.col("start")
    max_length = symbols.agg(F.max(sequence_length)).first()[0] or 0
    sequence_window = Window.partitionBy("end").orderBy("place")
    current_rank = F.element_at("names", -1)
    pair_columns = ["own", "partner"]
    active = symbols.select("place", "start", "end", F.array("symbol").alias("names"))
    increasing_id = F.monotonically_increasing_id()
    finished, prefix_length = [], 1
    while prefix_length < max_length:
        lead_rank = F.lead(current_rank, prefix_length, np.iinfo(np.int64).min).over(
            sequence_window
        )
        paired = set_aside(
            active.withColumns({"own": current_rank, "partner": lead_rank})
        )
        finished.append(paired.filter(sequence_length <= prefix_length))
        paired = paired.filter(sequence_length > prefix_length)
        distinct_pairs = (
            paired.select(pair_columns).distinct().repartitionByRange(*pair_columns)
        )
        pair_ranks = distinct_pairs.sortWithinPartitions(pair_columns).withColumn(
            "name", increasing_id
        )
        active = paired.join(pair_ranks, pair_columns).select(
            "place",
            "start",
            "end",
            F.array_append("names", F.col("name")).alias("names"),
        )
        prefix_length *= 2
    parts = (part.select("place", "end", "names") for part in [*finished, active])
    return reduce(DataFrame.union, parts)


def _with_lcp(
    ranked: DataFrame, symbols: DataFrame, set_aside: Materializer
) -> DataFrame:
    """Compute each LCP: bound it within a factor of two using prefix ranks, then compare symbols.

    If two adjacent suffixes remain adjacent when advanced by one position, both matches end at the
    same position. Comparing only the remaining pairs takes O(n log n) steps (Kärkkäinen, Manzini
    and Puglisi, 2009).
    """
    predecessors = ranked.selectExpr(
        "rank + 1 AS rank",
        "place AS other",
        "end - place AS other_rest",
        "names AS other_names",
    )
    ranks_equal = F.zip_with("names", "other_names", lambda left, right: left == right)
    matching_levels = F.array_position(ranks_equal, False) - 1
    shorter_length = F.least(
        F.col("end") - F.col("place"), F.coalesce("other_rest", F.lit(0))
    )
    # Null if no prefix rank differs; the shorter suffix is then a prefix of the longer one.
    exclusive_upper_bound = F.when(
        matching_levels >= 0, F.pow(2, matching_levels).cast("long")
    )
    next_predecessor = F.lead("other").over(Window.partitionBy("end").orderBy("place"))
    lcp_bounds = set_aside(
        ranked.join(predecessors, "rank", "left")
        .select(
            *("rank", "place", "end", "other"),
            F.least(shorter_length, F.shiftright(exclusive_upper_bound, 1)).alias(
                "low"
            ),
            F.least(shorter_length, exclusive_upper_bound - 1).alias("high"),
        )
        .withColumn("follows", next_predecessor.eqNullSafe(F.col("other") + 1))
    )

    mismatches = (
        lcp_bounds.filter("low < high AND NOT follows")
        .select(
            "place",
            "other",
            F.explode(F.sequence("low", F.col("high") - 1)).alias("step"),
        )
        .join(
            symbols.selectExpr("place AS here", "symbol AS own"),
            F.expr("here = place + step"),
        )
        .join(
            symbols.selectExpr("place AS there", "symbol"),
            F.expr("there = other + step"),
        )
        .filter("own != symbol")
        .groupBy("place")
        .agg(F.min("step").alias("mismatch"))
    )
    match_end = F.expr(
        "IF(low = high OR NOT follows, place + coalesce(mismatch, high), NULL)"
    )
    reverse_window = Window.partitionBy("end").orderBy(F.desc("place"))
    lcp = F.last(match_end, ignorenulls=True).over(reverse_window) - F.col("place")
    return lcp_bounds.join(mismatches, "place", "left").select(
        "rank", "place", lcp.alias("lcp")
    )


@dataclass
class _LcpInterval:
    """An LCP interval on the traversal stack.

    ``firsts`` holds the earliest suffix of each child fully contained in the block, and
    ``is_whole`` is true if every child is fully contained.
    """

    depth: int
    firsts: list[int] = field(default_factory=list)
    is_whole: bool = True

    def add(self, earliest: int | None) -> None:
        if earliest is None:
            self.is_whole = False
        else:
            self.firsts.append(earliest)


def _traverse_blocks(
    suffixes: DataFrame, block_size: int, is_last_pass: bool
) -> DataFrame:
    return (
        suffixes.withColumn("block", F.expr(f"rank DIV {block_size}"))
        .groupBy("block")
        .applyInArrow(
            lambda table: _traverse_lcp_intervals(table.sort_by("rank"), is_last_pass),
            "rank long, place long, lcp long, length long, source long",
        )
    )


def _traverse_lcp_intervals(suffixes: pa.Table, is_last_pass: bool) -> pa.Table:
    """Traverse a block's LCP intervals bottom-up and return the matched and unresolved suffixes."""
    positions = suffixes["place"].to_pylist()
    lcps = suffixes["lcp"].to_numpy().copy()
    lengths = np.zeros_like(lcps)
    sources = np.zeros_like(lcps)
    boundary_indices = set() if is_last_pass else {0, len(positions) - 1}
    unresolved = list(boundary_indices)
    stack = [_LcpInterval(-1)]
    for suffix_index, next_lcp in enumerate([*lcps[1:].tolist(), -1]):
        earliest = None if suffix_index in boundary_indices else suffix_index
        while stack[-1].depth > next_lcp:
            interval = stack.pop()
            interval.add(earliest)
            earliest = min(interval.firsts, key=positions.__getitem__, default=None)
            for occurrence in interval.firsts:
                if occurrence != earliest:
                    lengths[occurrence], sources[occurrence] = (
                        interval.depth,
                        positions[earliest],
                    )
            if earliest is not None and not interval.is_whole:
                unresolved.append(earliest)
                earliest = None
        if stack[-1].depth < next_lcp:
            stack.append(_LcpInterval(next_lcp))
        stack[-1].add(earliest)

    output_mask = lengths > 0
    if unresolved:
        unresolved = np.sort(unresolved)
        lcps[unresolved] = np.minimum.reduceat(lcps, np.append(0, unresolved[:-1] + 1))
        output_mask[unresolved] = True
    suffix_columns = {"rank": suffixes["rank"], "place": suffixes["place"], "lcp": lcps}
    return pa.table(suffix_columns | {"length": lengths, "source": sources}).filter(
        output_mask
    )
