"""Count pairs and triples of long baskets within a task to avoid emitting infrequent itemsets."""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NO_ITEM = -1

_COUNTERS = 1 << 22


def count_itemsets(
    baskets: pa.Table,
    known: pa.Table,
    group: int,
    num_groups: int,
    size: int,
    least: int,
) -> pa.Table:
    """Count the itemsets whose first item ``a`` belongs to ``group``, as ``a, b, c, posts``.

    ``baskets`` has the columns ``rest, posts``. An itemset is returned if its count plus its count
    in ``known`` reaches the threshold ``least``. For triples, ``known`` also contains the frequent
    pairs, and only those are extended.
    """
    item_lists = baskets["rest"].combine_chunks()
    flat_items = item_lists.flatten().to_numpy()
    basket_ids = item_lists.value_parent_indices().to_numpy()
    end_offsets = np.cumsum(item_lists.value_lengths().to_numpy())
    weights = baskets["posts"].to_numpy()
    items, codes = np.unique(flat_items, return_inverse=True)
    known = np.column_stack(
        [known[name].to_numpy() for name in ("a", "b", "c", "posts")]
    )
    known = known[np.isin(known[:, 1], items)]
    known = known[np.argsort(known[:, 0])]
    known_prefixes = known[:, 0].copy()

    positions = np.flatnonzero(flat_items % num_groups == group)
    positions = positions[np.argsort(flat_items[positions])]
    prefixes, start_offsets = np.unique(flat_items[positions], return_index=True)
    count_fn = _count_pairs if size == 2 else _count_triples
    results = [np.zeros((4, 0), np.int64)]
    for prefix, prefix_positions in zip(
        prefixes, np.split(positions, start_offsets[1:])
    ):
        tails = [
            codes[pos + 1 : end]
            for pos, end in zip(
                prefix_positions, end_offsets[basket_ids[prefix_positions]]
            )
        ]
        known_counts = known[
            slice(*np.searchsorted(known_prefixes, [prefix, prefix + 1])), 1:
        ]
        for extensions in count_fn(
            items, tails, weights[basket_ids[prefix_positions]], known_counts, least
        ):
            results.append(np.array(np.broadcast_arrays(prefix, *extensions), np.int64))
    return pa.table(list(np.hstack(results)), ["a", "b", "c", "posts"])


def _count_pairs(
    items: np.ndarray,
    tails: list[np.ndarray],
    weights: np.ndarray,
    known: np.ndarray,
    least: int,
) -> Iterator[tuple]:
    counts = np.bincount(
        np.concatenate(tails), weights.repeat(list(map(len, tails))), len(items)
    )
    totals = counts + np.bincount(
        np.searchsorted(items, known[:, 0]), known[:, 2], len(items)
    )
    (b_idx,) = np.nonzero((totals >= least) & (counts > 0))
    yield items[b_idx], NO_ITEM, counts[b_idx].astype(np.int64)


def _count_triples(
    items: np.ndarray,
    tails: list[np.ndarray],
    weights: np.ndarray,
    known: np.ndarray,
    least: int,
) -> Iterator[tuple]:
    """Count triples as a blockwise, weighted ``X.T @ X`` of the basket-by-candidate matrix."""
    is_pair = known[:, 1] == NO_ITEM
    candidates = np.sort(known[is_pair, 0])
    if len(candidates) < 2:
        return
    known = known[np.isin(known[:, 1], candidates)]
    known_rows, known_columns = np.searchsorted(candidates, known[:, :2].T)
    column_indices = np.full(len(items), len(candidates))
    column_indices[np.searchsorted(items, candidates)] = np.arange(len(candidates))

    block_size = max(1, _COUNTERS // len(candidates))
    for offset in range(0, len(candidates), block_size):
        counts = 0
        for start in range(0, len(tails), block_size):
            block = tails[start : start + block_size]
            incidence = np.zeros((len(block), len(candidates) + 1))
            for row, tail in zip(incidence, block):
                row[column_indices[tail]] = 1
            incidence = incidence[:, :-1]
            counts += (
                incidence[:, offset : offset + block_size].T
                * weights[start : start + block_size]
            ) @ incidence
        totals = counts.copy()
        in_block = known_rows // block_size == offset // block_size
        totals[known_rows[in_block] - offset, known_columns[in_block]] += known[
            in_block, 2
        ]
        b_idx, c_idx = np.nonzero(np.triu((totals >= least) & (counts > 0), offset + 1))
        yield candidates[offset + b_idx], candidates[c_idx], counts[
            b_idx, c_idx
        ].astype(np.int64)
