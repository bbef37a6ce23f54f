"""Exact maximum inner product search over quantised vectors, using a bit-sliced index.

The index is built map-side, with one row per block. Query batches are cogrouped with stripes of
index blocks. Each (batch, stripe) tile returns ``k`` candidates per query, which are reduced to the
top ``k`` before and after the final shuffle. Neither side is broadcast, so both can be large.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from wakeline.llm.bit_slices import SlicedBlock
from wakeline.llm.vectors import as_matrix, is_finite_vector
from wakeline.operators.ordering import number_rows, top_n_per_key
from wakeline.shipping import ship_library
from wakeline.sources.workspace import materialize

_LONG = np.iinfo(np.int64)
_MAX_COMPONENT = float(1 << 61)
# Each query is replicated once per stripe, and a task holds one stripe in memory.
_STRIPE_BLOCKS = 32


def build_index(
    embeddings: DataFrame, scale: int = 1024, block_rows: int = 16_384
) -> DataFrame:
    """Build an index with one row per numbered ``block``: sorted ``ids``, ``floors``, ``slices``.

    Each component ``x`` is quantised to ``floor(scale * x)``. Rows with a null id, a null vector or
    a null or non-finite component are dropped. Duplicates are kept, and other columns are ignored.
    """
    ship_library(embeddings.sparkSession)
    blocks_df = _quantise_embeddings(embeddings, scale).mapInArrow(
        partial(_slice_blocks, block_rows),
        "ids array<long>, floors array<long>, slices binary",
    )
    materialized_df = materialize(
        blocks_df.withColumn("block", monotonically_increasing_id())
    )
    return number_rows(materialized_df, ["block"], "block").rows


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    scale: int = 1024,
    task_queries: int = 2_048,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Queries are filtered and quantised like indexed rows, then deduplicated by id, keeping the
    lexicographically smallest vector. A query never matches its own id, and ties go to the smaller
    id. The shorter of two vectors is zero-padded. Components are clamped to +/-2^61 and scores to
    the range of a long. If either input is empty, so is the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    ship_library(index.sparkSession)
    queries_df = (
        _quantise_embeddings(queries, scale)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    queries_df = materialize(queries_df)
    n_cores = index.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(1, index.count())
    n_batches = queries_df.count() // task_queries + 1
    n_stripes = max(min(n_blocks, n_cores), -(-n_blocks // _STRIPE_BLOCKS))
    # Set the task count explicitly, or Spark would coalesce these small but CPU-heavy partitions.
    n_tasks = min(n_batches * n_stripes, 64 * n_cores)

    def group_by_tile(df: DataFrame, batch: Column, stripe: Column) -> GroupedData:
        tiled_df = df.withColumns({"batch": batch, "stripe": stripe})
        assigned_df = tiled_df.withColumn(
            "task", expr(f"int((batch * {n_stripes}L + stripe) % {n_tasks})")
        )
        return assigned_df.repartitionById(n_tasks, "task").groupBy(
            "task", "batch", "stripe"
        )

    def search_tile(query_rows: pa.Table, blocks: pa.Table) -> pa.Table:
        return _compute_top_k(query_rows, blocks, k)

    candidates_df = (
        group_by_tile(
            queries_df,
            _bucket_id(n_batches, xxhash64("vec_id")),
            _explode_bucket_ids(n_stripes),
        )
        .cogroup(
            group_by_tile(
                index,
                _explode_bucket_ids(n_batches),
                _bucket_id(n_stripes, col("block")),
            )
        )
        .applyInArrow(search_tile, "query_id long, vec_id long, score long")
    )
    ranked_df = top_n_per_key(
        candidates_df, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return ranked_df.select("query_id", "rank", "vec_id", "score")


def _bucket_id(n_buckets: int, key: Column) -> Column:
    return pmod(key, lit(n_buckets)).cast("int")


def _explode_bucket_ids(n_buckets: int) -> Column:
    return explode(sequence(lit(0), lit(n_buckets - 1)))


def _quantise_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    def quantise(value: Column) -> Column:
        scaled = value.cast("double") * scale
        return floor(greatest(least(scaled, lit(_MAX_COMPONENT)), lit(-_MAX_COMPONENT)))

    valid_df = embeddings.filter(
        col("vec_id").isNotNull() & is_finite_vector("embedding")
    )
    vector = transform("embedding", quantise)
    return valid_df.select(col("vec_id").cast("long"), vector.alias("vector"))


def _slice_blocks(
    block_rows: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in pa.table(batch.sort_by("vec_id")).to_batches(block_rows):
            vectors = as_matrix(rows["vector"])
            block = SlicedBlock.of(
                vectors if vectors.size else as_matrix(rows["vector"], 1)
            )
            yield pa.record_batch(
                {
                    "ids": [rows["vec_id"].to_numpy()],
                    "floors": [block.floors],
                    "slices": [block.slices.tobytes()],
                }
            )


def _compute_top_k(queries: pa.Table, stripe: pa.Table, k: int) -> pa.Table:
    blocks, results = [], []
    for ids, floors, slices in zip(stripe["ids"], stripe["floors"], stripe["slices"]):
        block = SlicedBlock.from_bytes(
            slices.as_buffer(), floors.values.to_numpy(), len(ids)
        )
        blocks.append((ids.values.to_numpy(), block))
    n_dims = max((len(block.floors) for _, block in blocks), default=0)
    for query_id, vector in zip(
        queries["vec_id"].to_pylist(), as_matrix(queries["vector"], n_dims)
    ):
        candidates = []
        for ids, block in blocks:
            row_idx, scores = block.top(vector[: len(block.floors)], k, ids != query_id)
            candidates += zip(
                ids[row_idx],
                (min(max(score, _LONG.min), _LONG.max) for score in scores),
            )
        candidates.sort(key=lambda pair: (-pair[1], pair[0]))
        results += [(query_id, *pair) for pair in candidates[:k]]
    columns = np.array(results, np.int64).reshape(-1, 3).T
    return pa.table(list(columns), names=["query_id", "vec_id", "score"])
