"""Byte-level BPE on Spark columns: encoding, decoding and incremental edits to encoded text."""

import struct
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array, coalesce, lit
from tokenizers import Regex, pre_tokenizers

from wakeline.llm.arrays import binary_array, flatten_bytes, lengths_to_offsets
from wakeline.llm.columns import apply_per_batch, apply_per_document, text_bytes
from wakeline.llm.prefix_bpe import Vocabulary
from wakeline.llm.word_cache import (
    SPLIT_PATTERN,
    WordCache,
    read_vocabulary,
    find_safe_split_points,
)

_MAX_STABLE_CHARACTER = "\u052f"


class BytePairCodec:
    """BPE codec for a ``.tiktoken`` rank file. Token ids match tiktoken without special tokens.

    Values are processed independently and without a shuffle, so row ids, duplicate rows and other
    columns do not affect the result. Null text and null id arrays are treated as empty. Text is
    never truncated.
    """

    def __init__(self, spark: SparkSession, ranks_path: str | None = None) -> None:
        rank_file = read_vocabulary(spark, ranks_path, "byte_bpe_50k.tiktoken")
        self._rank_file = spark.sparkContext.broadcast(rank_file)

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids, processing each match of the split pattern separately."""
        return self._apply(_WorkerCodec.encode, text_bytes(text), "array<int>")

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes, skipping null and unknown ids."""
        return self._apply(_WorkerCodec.decode, _id_list(ids), "binary")

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of ``ids`` and ``decoded``, using one Python worker instead of two."""
        return self._apply(
            _WorkerCodec.round_trip, text_bytes(text), "ids array<int>, decoded binary"
        )

    def replace(
        self, ids: Column | str, start: Column, stop: Column, text: Column | str
    ) -> Column:
        """Return the token ids after replacing the byte range ``[start, stop)`` with ``text``.

        The result matches a full re-encode, but only the words around the edit are encoded.
        Offsets are clamped to the text bounds, and a null offset means the end of the text.
        """

        def replace(*edit_args: list[int] | int | bytes | None) -> list[int]:
            return _get_worker_codec(self._rank_file.value).replace(*edit_args)

        bounds = start.cast("long"), stop.cast("long")
        return apply_per_document(
            replace, _id_list(ids), *bounds, text_bytes(text), result="array<int>"
        )

    def append(self, ids: Column | str, text: Column | str) -> Column:
        """Return the token ids after appending ``text`` to the encoded text."""
        return self.replace(ids, lit(None), lit(None), text)

    def _apply(self, method: Callable, values: Column, return_type: str) -> Column:
        def apply_codec(batch: pa.Array) -> pa.Array:
            return method(_get_worker_codec(self._rank_file.value), batch)

        return apply_per_batch(apply_codec, values, result=return_type)


def _id_list(ids: Column | str) -> Column:
    return coalesce(ids, array()).cast("array<int>")


class _WorkerCodec:
    """Codec state cached in each Python worker and reused across tasks."""

    def __init__(self, rank_file: bytes) -> None:
        self._words = WordCache(self._encode_words)
        self._vocabulary = Vocabulary(rank_file)
        self._pattern = regex.compile(SPLIT_PATTERN)
        self._splitter = pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated")
        tokens = self._vocabulary.tokens
        self._unknown = max(tokens) + 1
        self._tokens = pa.array(
            [tokens.get(rank, b"") for rank in range(self._unknown + 1)]
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        ids, offsets = self._words.encode(texts)
        return pa.ListArray.from_arrays(offsets, ids.view(np.int32))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        data, token_offsets = self._spell(id_lists.flatten())
        return binary_array(
            data, token_offsets[lengths_to_offsets(id_lists.value_lengths().to_numpy())]
        )

    def round_trip(self, texts: pa.Array) -> pa.Array:
        ids = self.encode(texts)
        return pa.record_batch(
            {"ids": ids, "decoded": self.decode(ids)}
        ).to_struct_array()

    def replace(
        self, ids: list[int], start: int | None, stop: int | None, text: bytes
    ) -> list[int]:
        data, token_offsets = self._spell(pa.array(ids, pa.int32()))
        start = len(data) if start is None else min(max(start, 0), len(data))
        stop = len(data) if stop is None else min(max(stop, start), len(data))
        # Whether a split point is safe depends on the byte before it and the two bytes after it.
        split_points = np.flatnonzero(find_safe_split_points(data))
        left = split_points[split_points + 2 <= start].max(initial=0)
        right = split_points[split_points - 1 >= stop].min(initial=len(data))
        edited = data[left:start].tobytes() + text + data[stop:right].tobytes()
        left_idx, right_idx = np.searchsorted(token_offsets, [left, right])
        return (
            ids[:left_idx]
            + self._words.encode(pa.array([edited]))[0].tolist()
            + ids[right_idx:]
        )

    def _spell(self, ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        clamped_ids = np.minimum(
            ids.fill_null(-1).to_numpy().view(np.uint32), self._unknown
        )
        return flatten_bytes(self._tokens.take(clamped_ids))

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        pieces_per_word = [self._split(word.decode(errors="replace")) for word in words]
        packed_ids = self._encode_pieces(
            {piece for pieces in pieces_per_word for piece in pieces}
        )
        return [b"".join(map(packed_ids.get, pieces)) for pieces in pieces_per_word]

    def _split(self, word: str) -> list[str]:
        """Pre-tokenize a word with the split pattern.

        ``regex`` is faster, but recognizes letters missing from tiktoken's Unicode tables. The
        tables agree through Cyrillic; beyond that, use ``tokenizers``, which matches tiktoken.
        """
        if word.isascii() or max(word) <= _MAX_STABLE_CHARACTER:
            return self._pattern.findall(word)
        return [piece for piece, _ in self._splitter.pre_tokenize_str(word)]

    def _encode_pieces(self, pieces: set[str]) -> dict[str, bytes]:
        """Encode pieces in sorted order to reuse the last-token table across common prefixes."""
        vocabulary = self._vocabulary
        packed_ids = {}
        previous = b""
        table = []
        for piece in sorted(pieces):
            data = piece.encode()
            if data in vocabulary.ranks:
                ids = [vocabulary.ranks[data]]
            else:
                table = vocabulary.last_tokens(
                    data, table[: _common_prefix_length(previous, data) + 1]
                )
                previous, ids = data, vocabulary.read_off(table)
            packed_ids[piece] = struct.pack(f"<{len(ids)}I", *ids)
        return packed_ids


def _common_prefix_length(a: bytes, b: bytes) -> int:
    """Return the length of the longest common prefix."""
    length = min(len(a), len(b))
    suffix_bits = (int.from_bytes(a[:length]) ^ int.from_bytes(b[:length])).bit_length()
    return length - (suffix_bits + 7) // 8


@lru_cache(maxsize=1)
def _get_worker_codec(rank_file: bytes) -> _WorkerCodec:
    return _WorkerCodec(rank_file)
