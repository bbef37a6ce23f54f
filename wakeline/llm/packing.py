"""Pack tokenized documents into training sequences, splitting only those longer than a sequence.

Spark sorts and numbers all chunks by decreasing length and builds a length histogram. The histogram
has at most one row per length and is enough to map each chunk's row number to its position. The
result matches a single best-fit-decreasing run over the whole corpus, regardless of partitioning.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    desc,
    inline,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from wakeline.llm.arrays import (
    binary_array,
    enumerate_runs,
    flatten_bytes,
    lengths_to_offsets,
)
from wakeline.llm.best_fit import best_fit_runs
from wakeline.llm.columns import apply_per_batch, unique_column_name, with_struct_fields
from wakeline.llm.tokens import encode_text
from wakeline.llm.word_cache import TOKEN_ID_DTYPE
from wakeline.operators.ordering import number_rows
from wakeline.sources.workspace import materialize


def chunk_documents(
    docs: DataFrame, capacity: int, end_id: int, tokenizer_path: str | None = None
) -> DataFrame:
    """Return one row per chunk: ``doc_id``, ``piece``, ``start``, ``length`` and packed ``tokens``.

    Each document is tokenized and terminated with ``end_id``. Documents longer than ``capacity``
    are split into chunks of that length; only the first chunk may be shorter. Null or empty text
    yields just ``end_id``. Each input row is a separate document, even if its id is null or
    duplicated. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    chunk_bytes = capacity * TOKEN_ID_DTYPE.itemsize

    def split_into_chunks(documents: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(documents)
        chunk_counts = -(-np.diff(offsets) // chunk_bytes)
        doc_idx, chunk_idx = enumerate_runs(chunk_counts)
        ends = (
            offsets[doc_idx + 1] - (chunk_counts[doc_idx] - 1 - chunk_idx) * chunk_bytes
        )
        boundaries = np.insert(ends, 0, 0)
        fields = {
            "piece": chunk_idx,
            "start": (boundaries[:-1] - offsets[doc_idx]) // TOKEN_ID_DTYPE.itemsize,
            "length": np.diff(boundaries) // TOKEN_ID_DTYPE.itemsize,
            "tokens": binary_array(data, boundaries),
        }
        chunks = pa.record_batch(fields).to_struct_array()
        return pa.ListArray.from_arrays(lengths_to_offsets(chunk_counts), chunks)

    schema = "array<struct<piece: int, start: long, length: long, tokens: binary>>"
    chunks = apply_per_batch(
        split_into_chunks, encode_text("text", end_id, tokenizer_path), result=schema
    )
    return docs.select("doc_id", inline(chunks))


def pack_chunks(chunks: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Sequences are numbered from 0 and filled without gaps. Ties on length are broken by ``doc_id``
    and ``piece``. Existing ``sequence_id`` and ``offset`` columns are overwritten; all others are
    preserved. Empty input yields an empty DataFrame.
    """
    row_id_col = unique_column_name(chunks, "row")
    staged = materialize(chunks.withColumn(row_id_col, monotonically_increasing_id()))
    valid_length = when(col("length").between(1, capacity), col("length"))
    length_counts = dict(staged.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(f"every length must be between 1 and {capacity}")
    runs = np.array(list(best_fit_runs(length_counts, capacity)), np.int64).reshape(
        -1, 4
    )
    plan = chunks.sparkSession.sparkContext.broadcast(runs)

    @arrow_udf("sequence_id long, offset long")
    def assign_positions(items: pa.Array, lengths: pa.Array) -> pa.Array:
        item_idx = items.to_numpy()
        length = lengths.to_numpy()
        run_idx = np.searchsorted(plan.value[:, 0], item_idx, "right") - 1
        first_item, first_bin, items_per_bin, offset = plan.value[run_idx].T
        bin_idx, slot_idx = np.divmod(item_idx - first_item, items_per_bin)
        positions = {
            "sequence_id": first_bin + bin_idx,
            "offset": offset + slot_idx * length,
        }
        return pa.record_batch(positions).to_struct_array()

    sort_keys = [desc("length"), "doc_id", "piece", row_id_col]
    rank_col = unique_column_name(staged, "number")
    ranked = number_rows(
        staged.select("length", "doc_id", "piece", row_id_col), sort_keys, rank_col
    ).rows
    joined = staged.join(ranked.select(row_id_col, rank_col), row_id_col)
    return with_struct_fields(
        joined, assign_positions(col(rank_col) - 1, "length")
    ).drop(row_id_col, rank_col)


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence: ``tokens``, plus its chunks' ``doc_ids`` and ``lengths``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "length", "tokens")))
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.tokens", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "tokens"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
        )
    )
