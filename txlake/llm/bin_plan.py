"""Bin packing over a histogram of item lengths, whose size is bounded by the bin capacity, not the corpus size."""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple


class BinPattern(NamedTuple):
    """A group of ``bins`` identical bins. ``items`` lists the contents of each bin as (length, count) pairs."""

    items: tuple[tuple[int, int], ...]
    bins: int


class _RemainingItems:
    """A sorted multiset of the item lengths that have not been packed yet."""

    def __init__(self, histogram: Mapping[int, int]):
        self.counts = Counter(
            {length: count for length, count in histogram.items() if count}
        )
        self.lengths = sorted(self.counts)

    def change(self, length: int, delta: int) -> None:
        if not self.counts[length]:
            insort(self.lengths, length)
        self.counts[length] += delta
        if not self.counts[length]:
            self.lengths.remove(length)

    def longest(self, free_space: int) -> int:
        """Return the largest remaining length that fits in ``free_space``, or 0 if none does."""
        index = bisect_right(self.lengths, free_space)
        return self.lengths[index - 1] if index else 0

    def shortest_above(self, lower_bound: int, limit: int) -> list[int]:
        index = bisect_right(self.lengths, lower_bound)
        lengths = self.lengths[index : index + limit]
        return [
            length for length in lengths for _ in range(min(self.counts[length], limit))
        ][:limit]

    def partner(self, length: int, free_space: int) -> int:
        """Return the length of the longest other item that fits together with an item of ``length``, or 0."""
        other = self.longest(free_space - length)
        return (
            self.longest(other - 1)
            if other == length and self.counts[length] == 1
            else other
        )


def _find_dominant_fill(
    remaining: _RemainingItems, free_space: int
) -> list[int] | None:
    """Return up to two items that dominate every other way to fill ``free_space``, or None if that can't be proven.

    Set A dominates set B if B can be partitioned into subsets that each fit within a distinct item of A.
    A set that dominates all others is part of at least one optimal packing.
    """
    longest = remaining.longest(free_space)
    if not longest:
        return []
    shortest = remaining.shortest_above(0, 3)
    if longest == free_space or len(shortest) < 2 or sum(shortest[:2]) > free_space:
        return [longest]
    if len(shortest) == 3 and sum(shortest) <= free_space:
        return None

    # No three items fit, so only pairs need to be considered.
    feasible_lengths = remaining.lengths[: bisect_right(remaining.lengths, free_space)]
    max_pair_sum = max(
        length + other
        for length in feasible_lengths
        if (other := remaining.partner(length, free_space))
    )
    if longest >= max_pair_sum:
        return [longest]
    second = remaining.partner(longest, free_space)
    next_longer = remaining.shortest_above(second, 2)
    if (
        second
        and longest + second == max_pair_sum
        and (len(next_longer) < 2 or sum(next_longer) > free_space)
    ):
        return [longest, second]
    return None


def reduce_by_dominance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[BinPattern], dict[int, int]]:
    """Apply the Martello-Toth (1990) reduction, returning bins of an optimal packing and the remaining histogram.

    Removing items only eliminates alternatives, so a dominant set can be repeated until its items run out.
    """
    remaining = _RemainingItems(histogram)
    fixed_patterns = []
    changed = True
    while changed:
        changed = False
        for length in reversed(list(remaining.lengths)):
            while remaining.counts[length]:
                remaining.change(length, -1)
                dominant_fill = _find_dominant_fill(remaining, capacity - length)
                remaining.change(length, 1)
                if dominant_fill is None:
                    break
                items = Counter([length, *dominant_fill])
                num_bins = min(
                    remaining.counts[item] // copies for item, copies in items.items()
                )
                for item, copies in items.items():
                    remaining.change(item, -copies * num_bins)
                fixed_patterns.append(BinPattern(tuple(items.items()), num_bins))
                changed = True
    return fixed_patterns, {
        length: remaining.counts[length] for length in remaining.lengths
    }


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[BinPattern]:
    """Assign each item, longest first, to the fullest bin it fits in. Identical bins are filled as a batch."""
    open_bins: list[tuple[int, BinPattern]] = []
    for length in sorted(histogram, reverse=True):
        num_unpacked = histogram[length]
        while num_unpacked:
            index = bisect_left(open_bins, length, key=lambda entry: entry[0])
            fits_open_bin = index < len(open_bins)
            free_space, (items, num_bins) = (
                open_bins.pop(index)
                if fits_open_bin
                else (capacity, BinPattern((), num_unpacked))
            )
            copies = min(free_space // length, num_unpacked)
            num_filled = min(num_bins, num_unpacked // copies)
            num_unpacked -= num_filled * copies
            insort(
                open_bins,
                (
                    free_space - copies * length,
                    BinPattern((*items, (length, copies)), num_filled),
                ),
            )
            if fits_open_bin and num_filled < num_bins:
                insort(
                    open_bins, (free_space, BinPattern(items, num_bins - num_filled))
                )
    return [pattern for _, pattern in open_bins]


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Apply the dominance reduction, then pack the remaining items with best-fit decreasing."""
    if any(length is None or not 0 < length <= capacity for length in histogram):
        raise ValueError(f"Every length must be from 1 to {capacity}")
    fixed_patterns, remaining_histogram = reduce_by_dominance(histogram, capacity)
    return fixed_patterns + best_fit_decreasing(remaining_histogram, capacity)
