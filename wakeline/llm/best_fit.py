"""Best-fit decreasing bin packing over a histogram of item lengths.

Items of equal length are interchangeable, as are open bins with equal free space. Placing items in
runs produces the same packing as placing them individually, in a number of steps that depends on
the bin capacity rather than the item count.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple


class PlacementRun(NamedTuple):
    """An assignment of consecutive items to consecutive bins.

    The run starts at ``first_item`` and ``first_bin``. Each bin receives ``per_bin`` items,
    beginning at ``offset`` within the bin.
    """

    first_item: int
    first_bin: int
    per_bin: int
    offset: int


class OpenBins:
    """Ranges of open bins indexed by free space, with a max segment tree for best-fit lookups."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._greatest = [0] * (2 * self._leaves)
        self._ranges: dict[int, list[range]] = defaultdict(list)

    def tightest(self, length: int) -> int | None:
        """Return the smallest free space that fits ``length``, or None. Takes logarithmic time."""
        if self._greatest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._greatest[2 * node] < length)
        return node - self._leaves

    def put(self, free_space: int, bins: range) -> None:
        if free_space and bins:
            self._ranges[free_space].append(bins)
            self._update(free_space)

    def take(self, free_space: int) -> range:
        bins = self._ranges[free_space].pop()
        self._update(free_space)
        return bins

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._greatest[node] = free_space if self._ranges[free_space] else 0
        while node := node // 2:
            self._greatest[node] = max(
                self._greatest[2 * node], self._greatest[2 * node + 1]
            )


def best_fit_runs(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[PlacementRun]:
    """Yield placement runs for a length histogram, numbering items from 0 by decreasing length."""
    open_bins = OpenBins(capacity)
    next_item = 0
    n_bins = 0
    for length, remaining in sorted(length_counts.items(), reverse=True):
        while remaining:
            free_space = open_bins.tightest(length) or capacity
            # Once a bin receives an item, it remains the best fit for as long as another one fits.
            per_bin = min(remaining, free_space // length)
            if free_space == capacity:
                bins = range(n_bins, n_bins := n_bins + remaining // per_bin)
            else:
                bins = open_bins.take(free_space)
            filled = bins[: remaining // per_bin]
            open_bins.put(free_space, bins[len(filled) :])
            open_bins.put(free_space - per_bin * length, filled)
            yield PlacementRun(next_item, filled.start, per_bin, capacity - free_space)
            next_item = next_item + per_bin * len(filled)
            remaining = remaining - per_bin * len(filled)
