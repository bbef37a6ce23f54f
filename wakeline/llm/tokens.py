"""Token ids from the ``tokenizers`` library, packed as little-endian unsigned 32-bit integers."""

import json
from collections.abc import Callable
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from wakeline.llm.arrays import binary_array, flatten_bytes, lengths_to_offsets
from wakeline.llm.columns import apply_per_batch, text_bytes
from wakeline.llm.word_cache import (
    TOKEN_ID_DTYPE,
    WordCache,
    read_vocabulary,
    find_safe_split_points,
)

_WORDS_PER_CALL = 512


def encode_text(
    text: Column | str, end_id: int, tokenizer_path: str | None = None
) -> Column:
    """Encode the full text as packed token ids followed by ``end_id``. Null is treated as empty.

    No other special tokens are added, and any that appear in the input are encoded as plain text.
    """
    encode = make_batch_encoder(SparkSession.active(), end_id, tokenizer_path)
    return apply_per_batch(encode, text_bytes(text), result="binary")


def make_batch_encoder(
    spark: SparkSession, end_id: int, tokenizer_path: str | None = None
) -> Callable[[pa.Array], pa.Array]:
    """Return a function that tasks can call to encode a batch of texts like ``encode_text``."""
    definition = read_vocabulary(spark, tokenizer_path, "byte_bpe_50k.json")
    broadcast_definition = spark.sparkContext.broadcast(definition)

    def encode(texts: pa.Array) -> pa.Array:
        ids, offsets = _get_encoder(broadcast_definition.value).encode(texts)
        terminated_ids = np.insert(ids, offsets[1:], end_id)
        return binary_array(
            terminated_ids,
            (offsets + np.arange(len(offsets))) * TOKEN_ID_DTYPE.itemsize,
        )

    return encode


class _Encoder:
    """Encodes through a word cache when that gives identical ids, and whole texts otherwise."""

    def __init__(self, definition: bytes) -> None:
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.encode = self._encode_whole
        if _uses_regex_split_only(json.loads(definition)):
            vocabulary = self._tokenizer.get_vocab()
            # Byte-level tokens use one character per byte, so string length equals byte length.
            self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
            self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
            self.encode = WordCache(self._encode_words).encode

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [self._ids(text) for text in texts.to_pylist()]
        return np.concatenate(ids), lengths_to_offsets(list(map(len, ids)))

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Encode words in batches, concatenating them only where the tokenizer is sure to split."""
        data, offsets = flatten_bytes(pa.array(words, pa.binary()))
        is_batch_boundary = ~find_safe_split_points(data)[offsets]
        is_batch_boundary[::_WORDS_PER_CALL] = True
        boundaries = np.flatnonzero(is_batch_boundary).tolist()
        packed_ids = []
        for start, stop in pairwise(boundaries):
            ids = self._ids(b"".join(words[start:stop]))
            if stop - start == 1:
                packed_ids.append(ids.tobytes())
            elif (
                token_ends := offsets[start]
                + lengths_to_offsets(self._token_bytes[ids])
            )[-1] == offsets[stop]:
                packed_offsets = (
                    np.searchsorted(token_ends, offsets[start : stop + 1])
                    * TOKEN_ID_DTYPE.itemsize
                )
                packed_ids.extend(
                    binary_array(ids, packed_offsets).to_numpy(zero_copy_only=False)
                )
            else:
                # Invalid UTF-8 was replaced, so token lengths no longer align with word boundaries.
                packed_ids.extend(
                    self._ids(word).tobytes() for word in words[start:stop]
                )
        return packed_ids

    def _ids(self, text: bytes) -> np.ndarray:
        encoding = self._tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_ID_DTYPE)


def _uses_regex_split_only(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and all(token["special"] for token in definition.get("added_tokens", []))
    )


@lru_cache(maxsize=1)
def _get_encoder(definition: bytes) -> _Encoder:
    return _Encoder(definition)
