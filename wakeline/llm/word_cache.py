"""Tokenizes each distinct word once, for tokenizers that split by the byte-level BPE pattern.

The pattern has no lookbehind and always splits at certain boundaries. Texts are split at those
boundaries, so encoding the segments separately gives exactly the same ids as the whole text.
"""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from wakeline.llm.arrays import binary_array, flatten_bytes
from wakeline.sources.files import FileSystemClient

# The pre-tokenization regex used by byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TOKEN_ID_DTYPE = np.dtype("<u4")

_CACHE_BYTES = 16 << 20


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


# Possible leading UTF-8 bytes of a control character or any Unicode whitespace.
_WHITESPACE_START_MASK = _build_byte_mask(bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3")
_LETTER_MASK = _build_byte_mask(
    bytes(byte for byte in range(128) if chr(byte).isalpha())
)
_DELIMITER_MASK = _build_byte_mask(b".,;:!?\n")


def find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets 0 to ``len(data)`` where the pattern splits in any context.

    It always splits before a space that precedes a word, and between an ASCII letter and a
    delimiter.
    """
    is_split = np.zeros(len(data) + 1, bool)
    space_idx = np.flatnonzero(data[:-1] == ord(" "))
    is_split[space_idx] = ~_WHITESPACE_START_MASK[data[space_idx + 1]]
    delimiter_idx = np.flatnonzero(_DELIMITER_MASK[data[1:]]) + 1
    is_split[delimiter_idx] = _LETTER_MASK[data[delimiter_idx - 1]]
    return is_split


def read_vocabulary(spark: SparkSession, path: str | None, default_name: str) -> bytes:
    """Read the file at a URI or local path, defaulting to ``default_name`` in ``$TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], default_name)
    return (
        FileSystemClient(spark).read_bytes(path)
        if "://" in path
        else Path(path).read_bytes()
    )


class WordCache:
    """Size-bounded cache of token ids per word. Evicts the most recently added half when full.

    Frequent words tend to appear early, so they stay cached. ``encode_words`` receives the cache
    misses in sorted order and returns their packed ids.
    """

    def __init__(self, encode_words: Callable[[list[bytes]], list[bytes]]) -> None:
        self._encode_words = encode_words
        self._words = self._ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offset into them."""
        data, offsets = flatten_bytes(texts)
        is_split = find_safe_split_points(data)
        is_split[offsets] = True
        split_offsets = np.flatnonzero(is_split)
        words = binary_array(data, split_offsets).dictionary_encode()
        ids_per_word = self._look_up(words.dictionary)
        packed_ids, word_offsets = flatten_bytes(ids_per_word.take(words.indices))
        text_offsets = word_offsets[np.searchsorted(split_offsets, offsets)]
        return packed_ids.view(TOKEN_ID_DTYPE), text_offsets // TOKEN_ID_DTYPE.itemsize

    def _look_up(self, words: pa.Array) -> pa.Array:
        # Probe the smaller set of input words with the cached ones to avoid a large hash table.
        matches = pc.index_in(self._words, words)
        cache_idx = np.full(len(words), -1)
        cache_idx[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_idx < 0)
        misses = misses[pc.sort_indices(words.take(misses)).to_numpy()]
        cache_idx[misses] = len(self._words) + np.arange(len(misses))
        new_words = words.take(misses)
        new_ids = pa.array(
            self._encode_words(new_words.to_numpy(False).tolist()), pa.binary()
        )
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, new_ids])
        packed_ids = self._ids.take(cache_idx)
        while self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            n_retained = len(self._words) // 2
            self._words, self._ids = self._words[:n_retained], self._ids[:n_retained]
        return packed_ids
