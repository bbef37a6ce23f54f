"""Sorts suffixes with merge sort, using rolling hashes to compare each pair in logarithmic time."""

import itertools

import numpy as np

from wakeline.llm.arrays import enumerate_runs

# Small enough that the product of two residues fits in 64 bits.
_PRIME = (1 << 31) - 1


def sort_suffixes(
    data: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    group_sizes: np.ndarray,
    modulus: int = _PRIME,
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the strings ``data[start : start + length]`` within each contiguous group.

    Returns the sort order and the LCP array: the length of each string's longest common prefix with
    its predecessor in the group (-1 for the first). The result is exact: it is verified byte by
    byte, and a hash collision triggers a retry with a different base.
    """
    group_idx, positions = enumerate_runs(group_sizes)
    non_first = np.flatnonzero(positions > 0)
    for attempt in itertools.count():
        base = int(np.random.default_rng(attempt).integers(2, modulus))
        suffixes = _HashedSuffixes(data, starts, lengths, base, modulus)
        order = _merge_sort(suffixes, positions, group_sizes[group_idx])
        lcp = np.full(len(order), -1)
        lcp[non_first] = suffixes.common_extension(
            order[non_first - 1], order[non_first]
        )
        if suffixes.verify(order[non_first - 1], order[non_first], lcp[non_first]):
            return order, lcp


class _HashedSuffixes:
    """Vectorised pairwise suffix comparison. Arguments ``a`` and ``b`` hold suffix indices."""

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        base: int,
        modulus: int,
    ) -> None:
        powers = np.ones(1, np.int64)
        while (n_missing := len(data) + 1 - len(powers)) > 0:
            next_powers = powers[:n_missing] * pow(base, len(powers), modulus) % modulus
            powers = np.concatenate([powers, next_powers])
        self._prefix_hashes = np.concatenate(
            [[0], np.cumsum(data * powers[:-1] % modulus)]
        )
        self._scales = powers[starts]
        self._modulus = modulus
        self._data = data
        self._starts = starts
        self._lengths = lengths

    def common_extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Binary search for the length of each pair's longest prefix with matching hashes."""
        low = np.zeros(len(a), np.int64)
        high = np.minimum(self._lengths[a], self._lengths[b])
        for _ in range(int(high.max(initial=0)).bit_length()):
            mid = (low + high + 1) // 2
            hash_diff = (
                self._hash(a, mid) * self._scales[b]
                - self._hash(b, mid) * self._scales[a]
            )
            is_match = hash_diff % self._modulus == 0
            low = np.where(is_match, mid, low)
            high = np.where(is_match, high, mid - 1)
        return low

    def precedes(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return whether ``a`` sorts before ``b``, breaking ties by suffix index."""
        lcp = self.common_extension(a, b)
        next_a = self._byte_at(a, lcp)
        next_b = self._byte_at(b, lcp)
        return np.where(next_a == next_b, a < b, next_a < next_b)

    def verify(self, a: np.ndarray, b: np.ndarray, lcp: np.ndarray) -> bool:
        """Check byte by byte that every pair is in order and has exactly the given LCP length."""
        pair_idx, positions = enumerate_runs(lcp)
        left, right = (
            self._data[self._starts[side][pair_idx] + positions] for side in (a, b)
        )
        next_a = self._byte_at(a, lcp)
        next_b = self._byte_at(b, lcp)
        return np.array_equal(left, right) and bool(
            np.all((next_a < next_b) | (next_a < 0))
        )

    def _hash(self, suffix: np.ndarray, length: np.ndarray) -> np.ndarray:
        start = self._starts[suffix]
        return (
            self._prefix_hashes[start + length] - self._prefix_hashes[start]
        ) % self._modulus

    def _byte_at(self, suffix: np.ndarray, offset: np.ndarray) -> np.ndarray:
        values = self._data.take(self._starts[suffix] + offset, mode="clip").astype(
            np.int16
        )
        return np.where(offset < self._lengths[suffix], values, -1)


def _merge_sort(
    suffixes: _HashedSuffixes, positions: np.ndarray, group_sizes: np.ndarray
) -> np.ndarray:
    """Run a bottom-up merge sort on all groups at once.

    Each merge uses binary search to find the insertion point in the left run for every suffix of
    the right run.
    """
    order, width = np.arange(len(positions)), 1
    while width < group_sizes.max(initial=0):
        right_idx = np.flatnonzero(positions // width % 2 == 1)
        high = right_idx - positions[right_idx] % width
        low = high - width
        while len(active := np.flatnonzero(low < high)):
            mid = (low[active] + high[active]) // 2
            is_after_mid = suffixes.precedes(order[mid], order[right_idx[active]])
            low[active[is_after_mid]] = mid[is_after_mid] + 1
            high[active[~is_after_mid]] = mid[~is_after_mid]
        sort_keys = 2 * np.arange(len(order)) + 1
        sort_keys[right_idx] = 2 * low
        order = order[np.argsort(sort_keys, kind="stable")]
        width = 2 * width
    return order
