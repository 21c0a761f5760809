"""Bin packing within a partition, with a lower bound on the number of bins required."""

from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np

_NUM_DUAL_FEASIBLE_FUNCTIONS = 20


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Assign items, longest first, to the fullest bin they fit in and return zero-based bin IDs."""
    bin_ids = np.zeros(len(lengths), np.int64)
    num_bins = 0
    free_capacities: list[int] = []
    bins_by_free_capacity: dict[int, list[int]] = defaultdict(list)
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        best_fit_index = bisect_left(free_capacities, length)
        if best_fit_index == len(free_capacities):
            bin_id = num_bins
            free_capacity = capacity
            num_bins = num_bins + 1
        else:
            free_capacity = free_capacities[best_fit_index]
            bin_id = bins_by_free_capacity[free_capacity].pop()
            if not bins_by_free_capacity[free_capacity]:
                del free_capacities[best_fit_index]
        bin_ids[item] = bin_id
        if not bins_by_free_capacity[free_capacity - length]:
            insort(free_capacities, free_capacity - length)
        bins_by_free_capacity[free_capacity - length].append(bin_id)
    return bin_ids


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack the items.

    A dual-feasible function resizes items so that any feasible packing stays feasible, which makes
    the resized volume a valid bound too. This takes the best of the functions of Fekete and
    Schepers (2001): the identity or a staircase function, applied after dropping items below a
    threshold and rounding items above ``capacity - threshold`` up to a full bin.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    thresholds = np.arange(capacity // 2 + 1)
    num_rounded_up = len(lengths) - np.cumsum(counts)[capacity - thresholds]

    def compute_bound(resized: np.ndarray, bin_size: int) -> int:
        cumulative_volume = np.concatenate([[0], np.cumsum(counts * resized)])
        volume_in_range = (
            cumulative_volume[capacity - thresholds + 1] - cumulative_volume[thresholds]
        )
        return int(
            (num_rounded_up + (volume_in_range + bin_size - 1) // bin_size).max()
        )

    def apply_staircase(num_steps: int) -> np.ndarray:
        step, remainder = np.divmod((num_steps + 1) * sizes, capacity)
        return np.where(remainder == 0, num_steps * sizes, step * capacity)

    staircase_bounds = (
        compute_bound(apply_staircase(num_steps), num_steps * capacity)
        for num_steps in range(1, _NUM_DUAL_FEASIBLE_FUNCTIONS + 1)
    )
    return max(compute_bound(sizes, capacity), *staircase_bounds)


def repack_underfilled_bins(
    bin_ids: np.ndarray, lengths: np.ndarray, capacity: int
) -> np.ndarray:
    """Repack underfilled bins if that reduces the bin count, and return zero-based bin IDs."""
    bin_ids = np.unique(bin_ids, return_inverse=True)[1]
    in_underfilled_bin = np.bincount(bin_ids, lengths)[bin_ids] < capacity
    repacked = bin_ids.copy()
    repacked[in_underfilled_bin] = len(bin_ids) + best_fit_decreasing(
        lengths[in_underfilled_bin], capacity
    )
    repacked = np.unique(repacked, return_inverse=True)[1]
    return repacked if repacked.max() < bin_ids.max() else bin_ids


def compute_bin_layout(
    bin_ids: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each item, the index of its bin's first item and its offset within the bin."""
    order = np.argsort(bin_ids, kind="stable")
    offsets = np.empty(len(bin_ids), np.int64)
    offsets[order] = np.cumsum(lengths[order]) - lengths[order]
    first_indices = order[np.searchsorted(bin_ids[order], bin_ids)]
    return first_indices, offsets - offsets[first_indices]
