"""Removes passages that duplicate an earlier document, using super-k-mer partitioning."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from wakeline.llm.arrays import Words, dense_ranks, enumerate_runs, flatten_bytes
from wakeline.llm.columns import (
    apply_per_document,
    text_bytes,
    unique_column_name,
    with_struct_fields,
)
from wakeline.llm.minimisers import doubling_steps
from wakeline.llm.repeats import (
    SkewSettings,
    TokenizedTexts,
    get_uncovered_spans,
    with_repeated_spans,
)

_WORD_PATTERN = re.compile(rb"[^\x20\x09-\x0D]+")
_RESULT_SCHEMA = "text string, n_words long, n_removed long, removed array<struct<start: int, stop: int>>"


def remove_repeated_passages(
    docs: DataFrame, window_words: int = 50, balance: SkewSettings = SkewSettings()
) -> DataFrame:
    """Remove every window of ``window_words`` words that also occurs under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared exactly. Windows are matched against the
    original input, before any removal. Returns every row with the deduplicated ``text`` (a word is
    removed with its trailing whitespace), plus ``n_words``, ``n_removed`` and ``removed``, the
    maximal removed spans as word positions. Existing columns with these names are overwritten; all
    others are preserved.

    A null text has no words and, like any text shorter than a window, is left unchanged. Repeats
    within a document or between rows with the same id are not removed. Null ids sort last. Texts
    are never truncated. Empty input produces an empty result.
    """
    if window_words < 1:
        raise ValueError("window_words must be at least 1")
    spans_col = unique_column_name(docs, "spans")
    spans_df = with_repeated_spans(
        docs, _WordWindowMatcher(window_words), spans_col, balance
    )
    result = apply_per_document(
        _remove_word_spans, text_bytes(), col(spans_col), result=_RESULT_SCHEMA
    )
    result_with_text = result.withField("text", coalesce(result["text"], "text"))
    return with_struct_fields(spans_df, result_with_text).drop(spans_col)


@dataclass(frozen=True)
class _WordWindowMatcher:
    window: int
    gram: int = 6
    spares_first: bool = True
    anchored: bool = False

    def units(self, texts: pa.Array) -> TokenizedTexts:
        words = Words(texts)
        codes, hashes = words.coded()
        data, byte_offsets = flatten_bytes(
            pc.binary_join_element_wise(words.values, b"", b" ")
        )
        return TokenizedTexts(
            hashes[codes], words.offsets, data.tobytes(), byte_offsets
        )

    def window_keys(
        self, texts: pa.Array, anchors: np.ndarray, buckets: np.ndarray
    ) -> np.ndarray:
        """Rank word windows by prefix doubling, so that equal windows get the same key."""
        words = Words(texts)
        ranks = words.values.dictionary_encode().indices.to_numpy().astype(np.int64)
        for step in doubling_steps(self.window):
            ranks = dense_ranks(ranks[:-step] << 32 | ranks[step:])
        fragment_idx, positions = enumerate_runs(
            np.diff(words.offsets) - self.window + 1
        )
        return ranks[words.offsets[fragment_idx] + positions]


def _remove_word_spans(text: bytes, spans: list[list[int]] | None) -> tuple:
    """Remove word spans from a text. Unchanged text is returned as None to avoid serialising it."""
    n_words = len(text.split())
    if not spans:
        return None, n_words, 0, []
    offsets = [match.start() for match in _WORD_PATTERN.finditer(text)] + [len(text)]
    offsets[0] = 0
    deduped_text = b"".join(
        text[offsets[a] : offsets[b]] for a, b in get_uncovered_spans(spans, n_words)
    )
    n_removed = sum(stop - start for start, stop in spans)
    return (
        deduped_text.decode(errors="replace"),
        n_words,
        n_removed,
        list(map(tuple, spans)),
    )
