"""Removes long duplicate byte substrings by sorting suffixes within minimiser buckets.

Equal strings have the same minimiser at the same offset, so each bucket needs only two sparse
suffix arrays: one for the text after each minimiser and one for the reversed text before it. Two
strings are equal if they fall into the same LCP (longest common prefix) interval in both arrays.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wakeline.llm.arrays import enumerate_runs, flatten_bytes
from wakeline.llm.columns import (
    apply_per_document,
    text_bytes,
    unique_column_name,
    with_struct_fields,
)
from wakeline.llm.repeats import (
    SkewSettings,
    TokenizedTexts,
    get_uncovered_spans,
    with_repeated_spans,
)
from wakeline.llm.suffix_sort import sort_suffixes

_RESULT_SCHEMA = "kept binary, n_bytes long, n_removed long, removed array<struct<start: int, stop: int>>"


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 400, balance: SkewSettings = SkewSettings()
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` UTF-8 bytes that occurs more than once.

    All occurrences are removed, including overlapping ones and those within a single document.
    Matches are found in the original input and never cross document boundaries. Returns every row
    with ``kept`` (binary, since a removal may split a character), ``n_bytes``, ``n_removed`` and
    ``removed``, the maximal removed spans. Existing columns with these names are overwritten; all
    others are preserved.

    A null text is treated as empty. Each row is a separate document even if its id is null or
    duplicated, so duplicate rows match each other. Texts are never truncated. Empty input produces
    an empty result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be at least 1")
    spans_col = unique_column_name(docs, "spans")
    spans_df = with_repeated_spans(
        docs, _ByteWindowMatcher(min_bytes), spans_col, balance
    )
    result = apply_per_document(
        _remove_byte_spans, text_bytes(), col(spans_col), result=_RESULT_SCHEMA
    )
    return with_struct_fields(spans_df, result).drop(spans_col)


@dataclass(frozen=True)
class _ByteWindowMatcher:
    window: int
    gram: int = 32
    spares_first: bool = False
    anchored: bool = True

    def units(self, texts: pa.Array) -> TokenizedTexts:
        data, offsets = flatten_bytes(texts)
        return TokenizedTexts(data, offsets, data.tobytes(), None)

    def window_keys(
        self, texts: pa.Array, anchors: np.ndarray, buckets: np.ndarray
    ) -> np.ndarray:
        """Key each window by its minimiser offset and its backward and forward LCP intervals."""
        data, offsets = flatten_bytes(texts)
        starts = offsets[:-1] + anchors
        bucket_sizes = np.unique(buckets, return_counts=True)[1]
        forward = self._intervals(
            *sort_suffixes(data, starts, offsets[1:] - starts, bucket_sizes)
        )
        backward = self._intervals(
            *sort_suffixes(data[::-1], len(data) - starts, anchors, bucket_sizes)
        )
        fragment_idx, positions = enumerate_runs(np.diff(offsets) - self.window + 1)
        left_len = anchors[fragment_idx] - positions
        radix = len(anchors) + 1
        left_ids = backward[fragment_idx, left_len]
        right_ids = forward[fragment_idx, self.window - left_len]
        return (left_ids.astype(np.int64) * radix + right_ids) * self.window + left_len

    def _intervals(self, order: np.ndarray, lcp: np.ndarray) -> np.ndarray:
        """Return ``[suffix, depth]`` interval ids, equal where the first ``depth`` bytes match."""
        intervals = np.empty((len(order), self.window + 1), np.int32)
        intervals[order] = np.cumsum(
            lcp[:, None] < np.arange(self.window + 1), 0, np.int32
        )
        return intervals


def _remove_byte_spans(text: bytes, spans: list[list[int]] | None) -> tuple:
    removed = list(map(tuple, spans or []))
    deduped_text = b"".join(
        text[start:stop] for start, stop in get_uncovered_spans(removed, len(text))
    )
    return deduped_text, len(text), len(text) - len(deduped_text), removed
