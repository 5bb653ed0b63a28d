"""Bin packing on a length histogram, using dominance reduction followed by best-fit decreasing.

Items of equal length are interchangeable, so each step processes identical bins in bulk.
Time and memory depend only on the bin capacity, not on the number of items.

The reduction follows Martello and Toth, "Lower bounds and reduction procedures for the bin
packing problem" (1990).
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple


class BinPattern(NamedTuple):
    """A group of `count` identical bins. `content` lists the `(length, n_items)` pairs in each."""

    content: tuple[tuple[int, int], ...]
    count: int


def plan_bins(histogram: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Pack all items into bins, given a histogram of item lengths from 1 to `capacity`."""
    fixed_bins, remaining = reduce_by_dominance(histogram, capacity)
    return fixed_bins + best_fit_decreasing(remaining, capacity)


def reduce_by_dominance(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[BinPattern], Counter]:
    """Return bins of up to three items that belong to an optimal packing, and the remaining items.

    Removing items only eliminates alternatives, so a bin stays dominant while its items are
    available. Removal can also make other bins dominant, so multiple passes are needed.
    """
    remaining, fixed_bins, changed = +Counter(histogram), [], True
    while changed:
        changed = False
        for length in sorted(remaining, reverse=True):
            while remaining[length] and (
                items := _find_dominant_bin(length, remaining, capacity)
            ):
                content = Counter(items)
                count = min(remaining[item] // n for item, n in content.items())
                remaining -= Counter({item: n * count for item, n in content.items()})
                fixed_bins.append(BinPattern(tuple(content.items()), count))
                changed = True
    return fixed_bins, remaining


def best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[BinPattern]:
    """Assign each item, longest first, to the fullest bin with enough free space."""
    open_bins = [(capacity, BinPattern((), sum(histogram.values())))]
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            space, (content, count) = open_bins.pop(bisect_left(open_bins, (length,)))
            # The chosen bin remains the best fit for items of this length until no more fit.
            per_bin = min(space // length, remaining)
            n_bins = min(count, remaining // per_bin)
            insort(
                open_bins,
                (
                    space - per_bin * length,
                    BinPattern((*content, (length, per_bin)), n_bins),
                ),
            )
            if n_bins < count:
                insort(open_bins, (space, BinPattern(content, count - n_bins)))
            remaining -= per_bin * n_bins
    return [pattern for _, pattern in open_bins if pattern.content]


def _find_dominant_bin(
    length: int, remaining: Counter, capacity: int
) -> tuple[int, ...]:
    """Return the item lengths of a bin that dominates all other bins with an item of `length`.

    Using a dominant bin never increases the bin count. Returns `()` if dominance cannot be proven.
    """
    space = capacity - length
    # No rule considers more than three additional items, so three copies per length are enough.
    candidates = sorted(
        candidate
        for candidate, n in remaining.items()
        if candidate <= space
        for _ in range(min(3, n - (candidate == length)))
    )
    if not candidates:
        return (length,)
    longest = candidates[-1]
    if longest == space:
        return length, longest
    if len(candidates) >= 3 and sum(candidates[:3]) <= space:
        return ()
    if _max_pair_sum(candidates, space) <= longest:
        return length, longest
    cutoff = bisect_right(candidates, space - longest, hi=len(candidates) - 1)
    next_pair = candidates[cutoff : cutoff + 2]
    if cutoff and (len(next_pair) < 2 or sum(next_pair) > space):
        return length, longest, candidates[cutoff - 1]
    return ()


def _max_pair_sum(sorted_lengths: list[int], limit: int) -> int:
    """Return the largest sum of two items that does not exceed `limit`, or 0 if no pair fits."""
    low, high, best = 0, len(sorted_lengths) - 1, 0
    while low < high:
        if (total := sorted_lengths[low] + sorted_lengths[high]) > limit:
            high -= 1
        else:
            low, best = low + 1, max(best, total)
    return best
