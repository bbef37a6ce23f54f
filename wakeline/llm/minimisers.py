"""Compute minimisers: the first-ranked n-gram of a window, identical wherever the window occurs.

N-grams are ranked by hash, except that the corpus's most frequent ones rank last. A window that
only partly overlaps a common passage therefore takes its minimiser from outside that passage, and
the windows that still have a frequent minimiser are mostly duplicates of each other.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wakeline.llm.arrays import combine_hashes, finalize_hashes
from wakeline.llm.columns import split_text_batches

# N-grams are counted in a fixed number of hash slots, at most a quarter of them marked frequent.
_SLOT_BITS = 22
# Windows are processed in blocks that fit in the CPU cache.
_BLOCK_SIZE = 1 << 15
_POSITION_BITS = 24


class MinimiserRuns(NamedTuple):
    """Runs of consecutive windows that share a minimiser, as positions in a symbol array."""

    start: np.ndarray
    stop: np.ndarray
    anchor: np.ndarray
    minimiser: np.ndarray
    frequent: np.ndarray


def find_frequent_ngrams(
    texts: DataFrame,
    extract_symbols: Callable[[pa.Array], np.ndarray],
    ngram_size: int,
    min_count: int,
) -> np.ndarray:
    """Flag the hash slots of n-grams that occur about ``min_count`` times or more in ``text``.

    Each task counts all its n-grams and reports the slots well above its collision noise. The mask
    takes 4 MB regardless of corpus size, and affects only how windows are grouped, never results.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << _SLOT_BITS, np.uint32)
        for batch in split_text_batches(batches):
            for _, block in _blocks(extract_symbols(batch["text"]), ngram_size):
                np.add.at(
                    counts,
                    _hashes_to_slots(_hash_ngrams(block, ngram_size)),
                    np.uint32(1),
                )
        mean_count = counts.mean()
        slots = np.flatnonzero(counts > mean_count + 6 * np.sqrt(mean_count) + 4)
        yield pa.record_batch({"slot": slots, "excess": counts[slots] - mean_count})

    slot_totals = (
        texts.select("text")
        .mapInArrow(count_ngrams, "slot long, excess double")
        .groupBy("slot")
        .agg(F.sum("excess").alias("excess"))
        .filter(col("excess") >= min_count)
        .toArrow()
    )
    frequent_mask = np.zeros(1 << _SLOT_BITS, bool)
    ranked_slots = slot_totals.sort_by(
        [("excess", "descending"), ("slot", "ascending")]
    )
    frequent_mask[ranked_slots["slot"][: len(frequent_mask) // 4].to_numpy()] = True
    return frequent_mask


def iter_minimiser_runs(
    symbols: np.ndarray,
    offsets: np.ndarray,
    window_size: int,
    ngram_size: int,
    frequent_mask: np.ndarray,
    anchored: bool = True,
) -> Iterator[MinimiserRuns]:
    """Yield runs that cover every window of the texts starting at ``offsets`` exactly once.

    ``anchor`` is the minimiser's start position; ties within a window go to the leftmost n-gram.
    If ``anchored`` is false, adjacent runs with equal minimisers are merged, which keeps the output
    compact for repetitive text.
    """
    for block_start, block in _blocks(symbols, window_size):
        hashes = _hash_ngrams(block, ngram_size)
        is_frequent = frequent_mask[_hashes_to_slots(hashes)]
        anchors = _find_minimiser_positions(
            hashes, is_frequent, window_size - ngram_size + 1
        )
        boundaries = np.flatnonzero(np.diff(anchors, prepend=-1, append=-1))
        run_anchors = anchors[boundaries[:-1]]
        text_indices = np.searchsorted(offsets, block_start + run_anchors, "right") - 1
        if not anchored:
            is_run_start = np.append(
                True, (np.diff(text_indices) != 0) | (np.diff(hashes[run_anchors]) != 0)
            )
            boundaries = boundaries[np.append(is_run_start, True)]
            run_anchors = run_anchors[is_run_start]
            text_indices = text_indices[is_run_start]
        start = np.maximum(block_start + boundaries[:-1], offsets[text_indices])
        stop = np.minimum(
            block_start + boundaries[1:] + window_size - 1, offsets[text_indices + 1]
        )
        runs = MinimiserRuns(
            start,
            stop,
            block_start + run_anchors,
            hashes[run_anchors].view(np.int64),
            is_frequent[run_anchors],
        )
        has_full_window = stop - start >= window_size
        yield MinimiserRuns(*[values[has_full_window] for values in runs])


def _blocks(symbols: np.ndarray, span: int) -> Iterator[tuple[int, np.ndarray]]:
    """Yield overlapping blocks such that each window of ``span`` symbols lies in exactly one."""
    for start in range(0, len(symbols) - span + 1, _BLOCK_SIZE):
        yield start, symbols[start : start + _BLOCK_SIZE + span - 1]


def _hash_ngrams(symbols: np.ndarray, ngram_size: int) -> np.ndarray:
    hashes = symbols.astype(np.uint64)
    for iteration, step in enumerate(doubling_steps(ngram_size)):
        hashes = combine_hashes(hashes[:-step], hashes[step:], iteration**3)
    return finalize_hashes(hashes)


def _hashes_to_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _SLOT_BITS)).view(np.int64)


def _find_minimiser_positions(
    hashes: np.ndarray, is_frequent: np.ndarray, span: int
) -> np.ndarray:
    """Return the minimiser's position in each sliding window of ``span`` n-grams."""
    ranks = (hashes >> np.uint64(_POSITION_BITS + 2)).view(np.int64) << _POSITION_BITS
    ranks |= is_frequent.astype(np.int64) << 62
    ranks |= np.arange(len(ranks))
    for step in doubling_steps(span):
        ranks = np.minimum(ranks[:-step], ranks[step:])
    return ranks & ((1 << _POSITION_BITS) - 1)


def doubling_steps(span: int) -> Iterator[int]:
    """Yield the shifts that build a sliding aggregate over ``span`` elements by doubling."""
    covered = 1
    while covered < span:
        step = min(covered, span - covered)
        yield step
        covered += step
