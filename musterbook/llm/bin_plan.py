"""Build a bin packing plan from a histogram of item sizes.

Items of equal size are interchangeable, so a plan lists packing patterns and their bin counts.
Plan size and running time depend on the capacity, not on the number of items.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Mapping
from typing import NamedTuple


class BinPattern(NamedTuple):
    """A bin's ``contents`` as (size, item count) pairs, and how many ``bins`` use that pattern."""

    contents: tuple[tuple[int, int], ...]
    bins: int


def _find_dominant_items(
    size_counts: Mapping[int, int], free_space: int
) -> tuple[int, ...] | None:
    """Return a dominant set of up to two items for ``free_space``, or None if none is found.

    A set dominates another if the other can be split into parts that each fit in place of one of
    its items (Martello and Toth, 1990). Some optimal packing then contains the dominant set.
    """
    if size_counts.get(free_space):
        return (free_space,)
    candidates = sorted(
        size
        for size in size_counts
        if size <= free_space
        for _ in range(min(size_counts[size], 3))
    )
    if not candidates:
        return ()
    if len(candidates) >= 3 and sum(candidates[:3]) <= free_space:
        return None
    largest = candidates[-1]
    pairs = [
        (size, candidates[num_partners - 1])
        for index, size in enumerate(candidates)
        if (num_partners := bisect_right(candidates, free_space - size, hi=index))
    ]
    larger_pairs = [pair for pair in pairs if sum(pair) > largest]
    if not larger_pairs:
        return (largest,)
    best = larger_pairs[-1]
    return (
        best
        if best[0] == largest and all(pair[1] <= best[1] for pair in larger_pairs)
        else None
    )


def reduce_by_dominance(
    size_counts: Mapping[int, int], capacity: int
) -> tuple[list[BinPattern], Counter]:
    """Return the bins that can be fixed without losing optimality, and the remaining items."""
    remaining = +Counter(size_counts)
    fixed_patterns = []
    while True:
        previous_count = len(fixed_patterns)
        for size in sorted(remaining, reverse=True):
            while remaining[size]:
                remaining[size] -= 1
                dominant_items = _find_dominant_items(remaining, capacity - size)
                remaining[size] += 1
                if dominant_items is None:
                    break
                # Removing items only eliminates alternatives, so the set stays dominant.
                contents = Counter((size, *dominant_items))
                num_bins = min(
                    remaining[item_size] // count
                    for item_size, count in contents.items()
                )
                remaining.subtract(
                    {
                        item_size: count * num_bins
                        for item_size, count in contents.items()
                    }
                )
                fixed_patterns.append(BinPattern(tuple(contents.items()), num_bins))
        if len(fixed_patterns) == previous_count:
            return fixed_patterns, +remaining


def best_fit_decreasing(
    size_counts: Mapping[int, int], capacity: int
) -> list[BinPattern]:
    """Put each item, largest first, into the fullest bin that has room for it."""
    by_free_space: defaultdict[int, list[BinPattern]] = defaultdict(list)
    for size in sorted(size_counts, reverse=True):
        remaining = size_counts[size]
        while remaining:
            free_space = next(
                (space for space in range(size, capacity) if by_free_space[space]),
                capacity,
            )
            contents, num_bins = (
                by_free_space[free_space].pop()
                if free_space < capacity
                else BinPattern((), remaining)
            )
            # The selected bin remains the best fit until it cannot hold another item of this size.
            items_per_bin = min(free_space // size, remaining)
            bins_used = min(num_bins, remaining // items_per_bin)
            by_free_space[free_space - items_per_bin * size].append(
                BinPattern((*contents, (size, items_per_bin)), bins_used)
            )
            if contents and bins_used < num_bins:
                by_free_space[free_space].append(
                    BinPattern(contents, num_bins - bins_used)
                )
            remaining -= bins_used * items_per_bin
    return [
        pattern
        for free_space in sorted(by_free_space)
        for pattern in by_free_space[free_space]
    ]


def plan_bins(size_counts: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Apply dominance reduction, then pack the remaining items with best-fit decreasing."""
    fixed_patterns, remaining = reduce_by_dominance(size_counts, capacity)
    return fixed_patterns + best_fit_decreasing(remaining, capacity)
