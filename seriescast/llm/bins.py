"""Bin packing for one shard: dominance reduction, then best-fit decreasing.

The reduction follows Martello and Toth, "Lower bounds and reduction procedures for the bin packing problem" (1990).
A set of items A dominates a set B if B can be partitioned into subsets that are each no larger than a distinct item
of A. If a feasible set containing an item dominates all others containing it, some optimal packing uses it as a bin.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict

import numpy as np


def assign_bins(sizes: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin id and offset within the bin. Items of equal size are assigned in input order."""
    fixed_bins, remaining = reduce_by_dominance(sizes, capacity)
    items_by_size = defaultdict(list)
    for item in reversed(range(len(sizes))):
        items_by_size[sizes[item]].append(item)
    bin_ids = np.empty(len(sizes), np.int64)
    offsets = np.empty(len(sizes), np.int64)
    for bin_id, item_sizes in enumerate(
        fixed_bins + best_fit_decreasing(remaining, capacity)
    ):
        offset = 0
        for size in item_sizes:
            item = items_by_size[size].pop()
            bin_ids[item], offsets[item] = bin_id, offset
            offset += size
    return bin_ids, offsets


def reduce_by_dominance(
    sizes: list[int], capacity: int
) -> tuple[list[list[int]], list[int]]:
    """Return the bins of up to three items that can be fixed without losing optimality, and the remaining sizes.

    Fixing a bin removes alternatives and may make another set dominant, so passes repeat until no new bin is fixed.
    """
    remaining, fixed_bins = sorted(sizes), []
    while True:
        n_fixed_before = len(fixed_bins)
        for size in sorted(set(remaining), reverse=True):
            while _remove_if_present(remaining, size):
                dominant_sizes = _find_dominant_items(remaining, capacity - size)
                if dominant_sizes is None:
                    insort(remaining, size)
                    break
                for dominant_size in dominant_sizes:
                    _remove_if_present(remaining, dominant_size)
                fixed_bins.append([size, *dominant_sizes])
        if len(fixed_bins) == n_fixed_before:
            return fixed_bins, remaining


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[list[int]]:
    """Assign each size, largest first, to the fullest bin with enough remaining capacity."""
    bins: list[list[int]] = []
    open_bins: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        best_fit_index = bisect_left(open_bins, (size, 0))
        if best_fit_index == len(open_bins):
            free_space, bin_id = capacity, len(bins)
            bins.append([])
        else:
            free_space, bin_id = open_bins.pop(best_fit_index)
        bins[bin_id].append(size)
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    return bins


def _remove_if_present(sizes: list[int], size: int) -> bool:
    index = bisect_right(sizes, size) - 1
    found = index >= 0 and sizes[index] == size
    if found:
        del sizes[index]
    return found


def _find_dominant_items(sizes: list[int], free_space: int) -> list[int] | None:
    """Return up to two of the sorted sizes that dominate all other ways to fill ``free_space``, or None if unproven."""
    n_fitting = bisect_right(sizes, free_space)
    if n_fitting == 0:
        return []
    largest = sizes[n_fitting - 1]
    if largest == free_space or n_fitting == 1 or sizes[0] + sizes[1] > free_space:
        return [largest]
    if n_fitting > 2 and sum(sizes[:3]) <= free_space:
        return None

    # At most two items fit. If a second fits with the largest, only two items larger than that second could do better.
    n_fitting_with_largest = bisect_right(sizes, free_space - largest, hi=n_fitting - 1)
    if n_fitting_with_largest:
        second = sizes[n_fitting_with_largest - 1]
        next_index = bisect_right(sizes, second)
        has_competing_pair = (
            next_index + 1 < n_fitting
            and sizes[next_index] + sizes[next_index + 1] <= free_space
        )
        return None if has_competing_pair else [largest, second]
    return [largest] if _max_pair_sum(sizes, free_space) <= largest else None


def _max_pair_sum(sizes: list[int], free_space: int) -> int:
    max_sum, left = 0, 0
    while (
        left < len(sizes)
        and (right := bisect_right(sizes, free_space - sizes[left]) - 1) > left
    ):
        max_sum = max(max_sum, sizes[left] + sizes[right])
        left = bisect_right(sizes, sizes[left])
    return max_sum
