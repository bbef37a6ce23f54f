"""Helpers for the flat NumPy and Arrow arrays that tasks work on."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_ODD_MULTIPLIER = 0x9E3779B97F4A7C15


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def enumerate_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every element of consecutive runs, the number of its run and its place in that run."""
    run = np.repeat(np.arange(len(lengths)), lengths)
    return run, np.arange(len(run)) - lengths_to_offsets(lengths)[run]


def bounded_slices(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that weigh at most ``limit`` each, or hold a single heavier element."""
    before, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1, int(np.searchsorted(before, before[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def dense_ranks(keys: np.ndarray) -> np.ndarray:
    """Numbers from 0 without gaps that are equal exactly where the keys are, found by sorting."""
    return np.unique(keys, return_inverse=True)[1]


def byte_lengths(values: pa.Array) -> np.ndarray:
    """The size of each string or binary value."""
    return pc.binary_length(values).to_numpy()


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values end to end, and the offsets of the values in them."""
    offsets = lengths_to_offsets(byte_lengths(values))
    if offsets[-1] == 0:
        return np.empty(0, np.uint8), offsets
    values = values.cast(pa.binary())
    _, bounds, data = values.buffers()
    first = int(np.frombuffer(bounds, np.int32)[values.offset])
    return np.frombuffer(data, np.uint8, offsets[-1], first), offsets


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``flat_bytes``; the data is not copied."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def combine_hashes(left: np.ndarray, right: np.ndarray, step: int) -> np.ndarray:
    """64-bit hashes of ordered pairs. Each ``step`` of building a longer hash mixes differently."""
    mixed = left * np.uint64(_ODD_MULTIPLIER + 8 * step)
    mixed += right
    return mixed


def finalize_hashes(hashes: np.ndarray) -> np.ndarray:
    """Let every bit of a combined hash bear on its high bits."""
    mixed = hashes * np.uint64(_ODD_MULTIPLIER)
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(_ODD_MULTIPLIER)
    return mixed


class Words:
    """The words of some texts: the runs of bytes other than space and tab to carriage return.

    ``values`` holds the words of all texts in order, and ``offsets`` says where each text begins.
    """

    def __init__(self, texts: pa.Array) -> None:
        pieces = pc.ascii_split_whitespace(texts.cast(pa.binary()).view(pa.string()))
        flat = pieces.flatten().view(pa.binary())
        is_word = byte_lengths(flat) > 0
        self.values = flat.filter(is_word)
        self.offsets = lengths_to_offsets(is_word)[pieces.offsets.to_numpy()]

    def coded(self) -> tuple[np.ndarray, np.ndarray]:
        """Each word's code, exact among these texts, and each code's hash, valid anywhere."""
        encoded = self.values.dictionary_encode()
        hashes = map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        )
        return encoded.indices.to_numpy().astype(np.int64), np.fromiter(
            hashes, np.uint64
        )

    def joined(self, offsets: np.ndarray, separator: bytes = b" ") -> pa.Array:
        """One value for the words between each two consecutive ``offsets``."""
        runs = pa.ListArray.from_arrays(offsets.astype(np.int32), self.values)
        return pc.binary_join(runs, separator)
