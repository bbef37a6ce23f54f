"""Compute word shingles, MinHash signatures and LSH band keys for a batch of texts."""

from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wakeline.llm.arrays import (
    Words,
    combine_hashes,
    dense_ranks,
    enumerate_runs,
    finalize_hashes,
)


@dataclass(frozen=True)
class MinHashSettings:
    """MinHash LSH settings for near-duplicate detection.

    ``similarity`` is the minimum Jaccard similarity between the shingle sets of near duplicates.
    Banding and the signature filter each have a false negative rate of at most ``miss_rate`` at
    exactly that threshold, and a much lower rate for more similar pairs.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    hashes: int = 256
    miss_rate: float = 1e-5
    seed: int = 0

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.hashes < 1 or not 0 < self.similarity <= 1:
            raise ValueError(
                "shingle_words and hashes must be positive, similarity in (0, 1]"
            )

    @property
    def threshold(self) -> Fraction:
        """The decimal value of ``similarity`` as an exact fraction, for integer comparisons."""
        return Fraction(self.similarity).limit_denominator(1_000_000)

    @property
    def band_rows(self) -> int:
        """The largest (most selective) number of rows per band that satisfies ``miss_rate``."""
        for rows in range(self.hashes, 1, -1):
            if (1 - self.similarity**rows) ** (self.hashes // rows) <= self.miss_rate:
                return rows
        return 1

    @property
    def min_agreement(self) -> int:
        """The number of MinHash values that must match before two sets are compared exactly."""
        n, p = self.hashes, self.threshold
        cdf = accumulate(comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1))
        return next(
            k for k, probability in enumerate(cdf) if probability > self.miss_rate
        )


class ShingleSets:
    """The distinct ``size``-word shingles of each text, after ASCII lowercasing.

    A text with fewer words has one shingle, and a text with no words has none. ``members`` holds
    shingle ids that are collision-free within this batch; ``offsets`` marks the start of each set.
    """

    def __init__(self, texts: pa.Array, size: int) -> None:
        self.words = Words(pc.ascii_lower(texts.cast(pa.binary()).view(pa.string())))
        codes, word_hashes = self.words.coded()
        word_counts = np.diff(self.words.offsets)
        text_idx, pos = enumerate_runs(
            np.maximum(word_counts - size + 1, word_counts > 0)
        )
        starts = self.words.offsets[text_idx] + pos
        remaining = word_counts[text_idx] - pos
        # Reserve code 0 as padding for texts shorter than one shingle.
        word_hashes = np.insert(word_hashes, 0, 0)
        shingle_ids = np.zeros(len(text_idx), np.int64)
        hashes = np.zeros(len(text_idx), np.uint64)
        for step in range(size):
            word_codes = np.where(
                step < remaining, codes.take(starts + step, mode="clip") + 1, 0
            )
            if int(shingle_ids.max(initial=0)) * len(word_hashes) >= 1 << 62:
                shingle_ids = dense_ranks(shingle_ids)
            shingle_ids = shingle_ids * len(word_hashes) + word_codes
            hashes = combine_hashes(hashes, word_hashes[word_codes], step)
        pairs, first_idx = np.unique(
            text_idx << 32 | dense_ranks(shingle_ids), return_index=True
        )
        self.members = pairs & 0xFFFFFFFF
        self.offsets = np.searchsorted(pairs >> 32, np.arange(len(word_counts) + 1))
        self.sizes = np.diff(self.offsets)
        self._keys = finalize_hashes(hashes[first_idx]) >> np.uint64(32)

    def signatures(self, settings: MinHashSettings) -> np.ndarray:
        """Return MinHash signatures indexed by ``[text, hash function]``.

        Uses the universal hash family ``(a x + b mod 2^64) >> 32``.
        """
        coefficients = np.random.default_rng(settings.seed).integers(
            1 << 64, size=(settings.hashes, 2), dtype=np.uint64
        )
        non_empty = np.flatnonzero(self.sizes)
        min_hashes = np.zeros((settings.hashes, len(self.sizes)), np.uint64)
        starts = self.offsets[non_empty]
        values = np.empty_like(self._keys)
        for row, (a, b) in zip(min_hashes, coefficients):
            np.multiply(self._keys, a, out=values)
            values += b
            row[non_empty] = np.minimum.reduceat(values, starts)
        return (min_hashes >> np.uint64(32)).T

    def similar(
        self, text_idx: int, candidates: np.ndarray, threshold: Fraction
    ) -> np.ndarray:
        """Return a mask of candidates with exact Jaccard similarity >= ``threshold`` to a text."""
        in_text = np.zeros(len(self.members), bool)
        in_text[self._set(text_idx)] = True
        intersection_sizes = np.array(
            [np.count_nonzero(in_text[self._set(idx)]) for idx in candidates], np.int64
        )
        union_sizes = self.sizes[text_idx] + self.sizes[candidates] - intersection_sizes
        return (
            intersection_sizes * threshold.denominator
            >= union_sizes * threshold.numerator
        )

    def _set(self, text_idx: int) -> np.ndarray:
        return self.members[self.offsets[text_idx] : self.offsets[text_idx + 1]]


def compute_band_keys(signatures: np.ndarray, band_rows: int) -> np.ndarray:
    """Hash each band's index and MinHash values into LSH keys, indexed by ``[text, band]``."""
    n_bands = signatures.shape[1] // band_rows
    keys = np.tile(np.arange(n_bands, dtype=np.uint64), (len(signatures), 1))
    for row in range(band_rows):
        keys = finalize_hashes(
            combine_hashes(
                keys, signatures[:, row : n_bands * band_rows : band_rows], row
            )
        )
    return keys.view(np.int64)
