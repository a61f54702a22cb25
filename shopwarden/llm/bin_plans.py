"""Bin packing on a histogram of item sizes: Martello-Toth reduction, then best-fit decreasing.

Items of the same size are interchangeable, so bins with identical contents are planned as a group.
Time and memory depend only on the bin capacity, not on the number of items.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class BinGroup(NamedTuple):
    """A group of `count` identical bins, with `contents` given as (item size, quantity) pairs."""

    contents: tuple[tuple[int, int], ...]
    count: int


def plan_bins(counts: Mapping[int, int], capacity: int) -> list[BinGroup]:
    """Build a packing plan for `counts[size]` items of each size from 1 to `capacity`."""
    if not all(1 <= size <= capacity for size in counts):
        raise ValueError(f"sizes must lie between 1 and {capacity}")
    histogram = np.zeros(capacity + 1, np.int64)
    histogram[list(counts)] = list(counts.values())
    dominant_bins = take_dominant_bins(histogram)
    return dominant_bins + _best_fit_decreasing(histogram)


def take_dominant_bins(histogram: np.ndarray) -> list[BinGroup]:
    """Return bins that are guaranteed to appear in some optimal packing.

    Their items are subtracted in place from `histogram`, which is indexed by item size.
    """
    dominant_bins, changed = [], True
    while changed:
        changed = False
        for size in np.flatnonzero(histogram)[::-1].tolist():
            while (
                histogram[size]
                and (dominant_items := _find_dominant_items(size, histogram))
                is not None
            ):
                # Removing items only eliminates alternatives, so the set stays dominant until exhausted.
                contents = Counter([size, *dominant_items])
                num_bins = int(
                    min(
                        histogram[item_size] // quantity
                        for item_size, quantity in contents.items()
                    )
                )
                for item_size, quantity in contents.items():
                    histogram[item_size] -= quantity * num_bins
                dominant_bins.append(BinGroup(tuple(contents.items()), num_bins))
                changed = True
    return dominant_bins


def _find_dominant_items(size: int, histogram: np.ndarray) -> list[int] | None:
    """Return up to two item sizes that form a dominant set with this item, or None if not found.

    A set is dominant if any other items that could share the bin would fit in its items' slots.
    """
    free_space = len(histogram) - 1 - size
    other_counts = histogram[: free_space + 1] - (np.arange(free_space + 1) == size)
    candidates = np.repeat(np.arange(free_space + 1), np.minimum(other_counts, 3))
    if not len(candidates):
        return []
    largest = int(candidates[-1])
    if (
        largest == free_space
        or len(candidates) == 1
        or candidates[:2].sum() > free_space
    ):
        return [largest]
    if len(candidates) > 2 and candidates[:3].sum() <= free_space:
        return None

    # At most two more items fit. Pair each candidate with the largest preceding one that still fits.
    pair_idx = (
        np.minimum(
            candidates.searchsorted(free_space - candidates, "right"),
            np.arange(len(candidates)),
        )
        - 1
    )
    larger = candidates[pair_idx >= 0]
    smaller = candidates[pair_idx[pair_idx >= 0]]
    if (larger + smaller).max() <= largest:
        return [largest]
    if larger[-1] == largest and smaller[-1] == smaller.max():
        return [largest, int(smaller[-1])]
    return None


def _best_fit_decreasing(histogram: np.ndarray) -> list[BinGroup]:
    """Assign each item, largest first, to the fullest bin with enough free space."""
    capacity = len(histogram) - 1
    by_free_space: list[tuple[int, BinGroup]] = []
    for size in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[size])
        while remaining:
            idx = bisect_left(by_free_space, (size,))
            free_space, group = (
                by_free_space.pop(idx)
                if idx < len(by_free_space)
                else (capacity, BinGroup((), remaining))
            )
            items_per_bin = min(free_space // size, remaining)
            num_bins = min(group.count, remaining // items_per_bin)
            insort(
                by_free_space,
                (
                    free_space - items_per_bin * size,
                    BinGroup((*group.contents, (size, items_per_bin)), num_bins),
                ),
            )
            if group.contents and num_bins < group.count:
                insort(
                    by_free_space,
                    (free_space, BinGroup(group.contents, group.count - num_bins)),
                )
            remaining -= num_bins * items_per_bin
    return [group for _, group in by_free_space]
