"""Find duplicate windows across a corpus and report the spans they cover.

Consecutive windows that share a minimiser form a fragment. Each fragment is compressed and shuffled
to its minimiser's bucket, where a ``WindowMatcher`` compares windows exactly. Hashes are used only
for partitioning.

A bucket does not need to fit in a task's memory. Identical fragments are combined before the
shuffle, buckets of frequent minimisers are salted, and each bucket is streamed, retaining only one
representative per distinct window. Unresolved fragments from salted or oversized buckets go through
another pass with fewer salts and longer minimisers.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    lit,
    struct,
    substring,
    xxhash64,
)

from wakeline.llm.arrays import bounded_slices, enumerate_runs
from wakeline.llm.columns import (
    arrow_schema,
    apply_per_document,
    prepare_workers,
    split_text_batches,
    text_bytes,
    unique_column_name,
)
from wakeline.llm.minimisers import find_frequent_ngrams, iter_minimiser_runs
from wakeline.operators.balance import join_lookup
from wakeline.sources.workspace import materialize

_SPAN_SCHEMA = "doc_id long, fingerprint long, start int, stop int"
# `repeated` means every window in the fragment is a known duplicate. `packed` is null when an
# identical fragment carries the payload through the shuffle.
_FRAGMENT_SCHEMA = f"{_SPAN_SCHEMA}, anchor int, bucket long, salted boolean, repeated boolean, packed binary"
# A span to remove or, if `text` is not null, a fragment for the next pass.
_RESULT_SCHEMA = f"{_SPAN_SCHEMA}, text binary"

_MAX_DOC_ID = (1 << 63) - 1
_ZSTD_DICT_BYTES = 1 << 16
_ZSTD_DICT_SAMPLES = 2000
_SAMPLE_BYTES = 1000


class TokenizedTexts(NamedTuple):
    """Texts as a flat array of symbols, one per unit (word or byte)."""

    symbols: np.ndarray
    offsets: np.ndarray
    data: bytes
    byte_offsets: np.ndarray | None

    def locate(self, positions: np.ndarray) -> np.ndarray:
        """Convert unit positions to byte offsets in ``data``."""
        return positions if self.byte_offsets is None else self.byte_offsets[positions]


class WindowMatcher(Protocol):
    """Defines how windows are built and which duplicate occurrences are removed.

    With ``spares_first``, a window is kept in the lowest-id document that contains it. Otherwise,
    all occurrences of a duplicate window are removed. ``gram`` is the minimiser length, and
    ``anchored`` requires all windows in a fragment to share the same minimiser occurrence.
    """

    window: int
    gram: int
    spares_first: bool
    anchored: bool

    def units(self, texts: pa.Array) -> TokenizedTexts:
        """Tokenize texts into units (words or bytes)."""

    def window_keys(
        self, texts: pa.Array, anchors: np.ndarray, buckets: np.ndarray
    ) -> np.ndarray:
        """Return an exact-match integer key for each window. Fragments must be in bucket order."""


@dataclass(frozen=True)
class SkewSettings:
    """Skew-handling settings. These affect work distribution but never the results.

    An n-gram with at least ``frequent_count`` occurrences is a hot key, and its bucket is split
    ``salts`` ways. A task compares fragments in batches of about ``task_windows`` window lengths.
    """

    frequent_count: int = 512
    salts: int = 1024
    task_windows: int = 8192


def with_repeated_spans(
    docs: DataFrame,
    matcher: WindowMatcher,
    output_col: str,
    skew: SkewSettings = SkewSettings(),
) -> DataFrame:
    """Add a column of sorted, merged ``(start, stop)`` duplicate spans in units (null if none)."""
    join_key = unique_column_name(docs, f"{output_col}_key")
    texts = docs.select(_row_key().alias("key"), text_bytes().alias("text"))
    spans = (
        _find_repeated_spans(
            texts.selectExpr("key.*", "0 as start", "text"), matcher, skew
        )
        .groupBy(struct("doc_id", "fingerprint").alias(join_key))
        .agg(collect_set(array("start", "stop")).alias(output_col))
        .withColumn(
            output_col,
            apply_per_document(
                _merge_spans, col(output_col), result="array<array<int>>"
            ),
        )
    )
    joined = join_lookup(
        docs.withColumn(join_key, _row_key()), spans, [join_key], "left"
    )
    return joined.drop(join_key)


def get_uncovered_spans(
    spans: Iterable[Iterable[int]], length: int
) -> list[tuple[int, int]]:
    """Return the ranges within ``[0, length)`` not covered by the merged ``spans``."""
    bounds = [0, *[bound for span in spans for bound in span], length]
    return [
        (start, stop) for start, stop in zip(bounds[::2], bounds[1::2]) if start < stop
    ]


def _merge_spans(spans: list[list[int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    merged: list[tuple[int, int]] = []
    for start, stop in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], stop))
        else:
            merged.append((start, stop))
    return merged


def _row_key() -> Column:
    """Build a key whose text hash separates rows with duplicate or null ids. Null ids sort last."""
    doc_id = coalesce(col("doc_id").cast("long"), lit(_MAX_DOC_ID))
    return struct(doc_id.alias("doc_id"), xxhash64("text").alias("fingerprint"))


def _find_repeated_spans(
    texts: DataFrame, matcher: WindowMatcher, skew: SkewSettings
) -> DataFrame:
    prepare_workers(texts.sparkSession)
    sc = texts.sparkSession.sparkContext
    zstd_dict = _train_zstd_dict(texts)
    ngram_size = min(matcher.gram, matcher.window)
    span_dfs = []
    schemas = arrow_schema(_FRAGMENT_SCHEMA), arrow_schema(_RESULT_SCHEMA)
    while True:
        hot_ngrams = find_frequent_ngrams(
            texts,
            lambda values: matcher.units(values).symbols,
            ngram_size,
            skew.frequent_count,
        )
        shuffle_pass = _ShufflePass(
            matcher, skew, ngram_size, sc.broadcast(hot_ngrams), zstd_dict, *schemas
        )
        results = materialize(
            texts.mapInArrow(shuffle_pass.cut, _FRAGMENT_SCHEMA)
            .repartition("bucket")
            .sortWithinPartitions("bucket", "doc_id")
            .mapInArrow(shuffle_pass.compare, _RESULT_SCHEMA)
        )
        span_dfs.append(results.filter("text is null").drop("text"))
        texts = results.filter("text is not null").drop("stop")
        if texts.count() == 0:
            return reduce(DataFrame.union, span_dfs)
        ngram_size = min(2 * ngram_size, matcher.window)
        skew = replace(skew, salts=max(1, skew.salts // 32))


def _train_zstd_dict(texts: DataFrame) -> bytes:
    """Train a zstandard dictionary for fragments. Compression is lossless with any dictionary."""
    rows = texts.select(substring("text", 1, _SAMPLE_BYTES)).take(_ZSTD_DICT_SAMPLES)
    samples = [bytes(row[0]) for row in rows if row[0]]
    try:
        return zstandard.train_dictionary(
            _ZSTD_DICT_BYTES, samples, k=200, d=6
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough text to train on, so fall back to the raw samples as the dictionary.
        return b" ".join([b"", *samples])[:_ZSTD_DICT_BYTES]


@dataclass(slots=True)
class _Fragment:
    doc_id: int
    fingerprint: int
    start: int
    stop: int
    anchor: int
    bucket: int
    salted: bool
    repeated: bool = False
    packed: bytes | None = None

    def absorb(self, other: "_Fragment") -> bool:
        """Extend this resolved span if ``other`` continues it. Return whether they were merged."""
        key = (self.doc_id, self.fingerprint, self.bucket)
        is_compatible = self.packed is None and key == (
            other.doc_id,
            other.fingerprint,
            other.bucket,
        )
        if can_merge := is_compatible and self.start <= other.start <= self.stop:
            self.stop = max(self.stop, other.stop)
        return can_merge


@dataclass(frozen=True)
class _ShufflePass:
    """The map side (``cut``) and reduce side (``compare``) of one shuffle."""

    matcher: WindowMatcher
    balance: SkewSettings
    gram: int
    frequent: Broadcast
    codebook: bytes
    fragment_schema: pa.Schema
    outcome_schema: pa.Schema

    def cut(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Split texts into fragments and resolve duplicates within each batch."""
        zstd_dict = zstandard.ZstdCompressionDict(self.codebook)
        compress = zstandard.ZstdCompressor(
            dict_data=zstd_dict, write_dict_id=False
        ).compress
        for texts in split_text_batches(batches):
            rows, first_by_content = [], {}
            for fragment, content in self._fragments(texts.sort_by("doc_id")):
                first = first_by_content.setdefault(content, fragment)
                should_keep = (
                    self.matcher.spares_first and first.doc_id == fragment.doc_id
                )
                if first is fragment or should_keep:
                    fragment.packed = compress(content)
                else:
                    fragment.repeated, first.repeated = (
                        True,
                        not self.matcher.spares_first,
                    )
                    if rows[-1].absorb(fragment):
                        continue
                rows.append(fragment)
            columns = [
                [getattr(row, name) for row in rows]
                for name in self.fragment_schema.names
            ]
            yield pa.record_batch(columns, schema=self.fragment_schema)

    def _fragments(self, texts: pa.RecordBatch) -> Iterator[tuple[_Fragment, bytes]]:
        units = self.matcher.units(texts["text"])
        doc_ids, fingerprints, base_offsets = _columns_to_numpy(
            texts, "doc_id", "fingerprint", "start"
        )
        # Use one salt per task so that a retry sends every window to the same bucket.
        salt = TaskContext.get().partitionId() % self.balance.salts
        minimiser_args = (
            self.matcher.window,
            self.gram,
            self.frequent.value,
            self.matcher.anchored,
        )
        for runs in iter_minimiser_runs(units.symbols, units.offsets, *minimiser_args):
            text_idx = np.searchsorted(units.offsets, runs.start, "right") - 1
            shift = base_offsets[text_idx] - units.offsets[text_idx]
            columns = (
                units.locate(runs.start),
                units.locate(runs.stop),
                doc_ids[text_idx],
                fingerprints[text_idx],
                runs.start + shift,
                runs.stop + shift,
                runs.anchor - runs.start,
                runs.minimiser ^ (runs.frequent * salt),
                runs.frequent & (self.balance.salts > 1),
            )
            for byte_start, byte_stop, *fields in zip(
                *[column.tolist() for column in columns]
            ):
                yield _Fragment(*fields), units.data[byte_start:byte_stop]

    def compare(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Find duplicate windows in a stream of fragments sorted by bucket and document."""
        max_units = self.balance.task_windows * self.matcher.window
        buffered, oversized_buckets = (
            pa.RecordBatch.from_pylist([], self.fragment_schema),
            [],
        )

        def needs_next_pass(rows: pa.RecordBatch) -> np.ndarray:
            is_salted, buckets = _columns_to_numpy(rows, "salted", "bucket")
            return is_salted | np.isin(buckets, oversized_buckets)

        for batch in batches:
            for batch_slice in bounded_slices(_lengths(batch), max_units):
                incoming = batch[batch_slice].cast(self.fragment_schema)
                yield self._outcomes(incoming.filter(incoming["repeated"]))
                rows = pa.concat_batches(
                    [buffered, incoming.filter(incoming["packed"].is_valid())]
                )
                spans, is_representative, is_unresolved = self._judge(rows)
                yield spans
                last_bucket = incoming["bucket"][-1].as_py()
                buffer_mask = is_representative & (
                    rows["bucket"].to_numpy() == last_bucket
                )
                if (
                    _lengths(rows)[buffer_mask].sum() > max_units
                    and self.gram < self.matcher.window
                ):
                    oversized_buckets, buffer_mask = [
                        *oversized_buckets[-1:],
                        last_bucket,
                    ], np.zeros_like(buffer_mask)
                yield self._passed_on(
                    rows.filter(needs_next_pass(rows) & is_unresolved & ~buffer_mask)
                )
                buffered = rows.filter(buffer_mask)
        yield self._passed_on(buffered.filter(needs_next_pass(buffered)))

    def _judge(
        self, rows: pa.RecordBatch
    ) -> tuple[pa.RecordBatch, np.ndarray, np.ndarray]:
        """Return duplicate spans, plus masks of the representative and unresolved fragments.

        A fragment is a representative if it contains the first occurrence of a window.
        """
        buckets = rows["bucket"].to_numpy()
        is_singleton = ~np.isin(buckets, buckets[1:][buckets[1:] == buckets[:-1]])
        is_representative = is_singleton.copy()
        is_unresolved = is_singleton.copy()
        candidates = np.flatnonzero(~is_singleton)
        rows = rows.take(candidates)
        if len(rows) == 0:
            return self._outcomes(rows), is_representative, is_unresolved

        doc_ids, starts, anchors = _columns_to_numpy(rows, "doc_id", "start", "anchor")
        keys = self.matcher.window_keys(
            self._unpack(rows), anchors, buckets[candidates]
        )
        fragment_idx, window_offset = enumerate_runs(
            _lengths(rows) - self.matcher.window + 1
        )
        _, first_idx, key_idx, counts = np.unique(
            keys, return_index=True, return_inverse=True, return_counts=True
        )
        if self.matcher.spares_first:
            is_duplicate = (
                doc_ids[fragment_idx] > doc_ids[fragment_idx[first_idx]][key_idx]
            )
        else:
            is_duplicate = counts[key_idx] > 1
        is_representative[candidates[fragment_idx[first_idx]]] = True
        is_unresolved[candidates[fragment_idx[~is_duplicate]]] = True

        extends_span = is_duplicate & np.roll(is_duplicate, 1) & (window_offset > 0)
        is_start = is_duplicate & ~extends_span
        is_end = is_duplicate & ~np.roll(extends_span, -1)
        spans = self._outcomes(
            rows.take(fragment_idx[is_start]),
            start=starts[fragment_idx[is_start]] + window_offset[is_start],
            stop=starts[fragment_idx[is_end]]
            + window_offset[is_end]
            + self.matcher.window,
        )
        return spans, is_representative, is_unresolved | is_representative

    def _unpack(self, rows: pa.RecordBatch) -> pa.Array:
        decompress = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(self.codebook)
        ).decompress
        return pa.array(map(decompress, rows["packed"].to_pylist()), pa.binary())

    def _passed_on(self, rows: pa.RecordBatch) -> pa.RecordBatch:
        return self._outcomes(rows, text=self._unpack(rows))

    def _outcomes(
        self, rows: pa.RecordBatch, **overrides: np.ndarray | pa.Array
    ) -> pa.RecordBatch:
        columns = {name: rows[name] for name in self.outcome_schema.names[:-1]}
        columns["text"] = pa.nulls(len(rows), pa.binary())
        return pa.record_batch(columns | overrides, schema=self.outcome_schema)


def _columns_to_numpy(rows: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [rows[name].to_numpy(zero_copy_only=False) for name in names]


def _lengths(fragments: pa.RecordBatch) -> np.ndarray:
    return fragments["stop"].to_numpy() - fragments["start"].to_numpy()
