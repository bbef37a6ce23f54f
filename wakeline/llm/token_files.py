"""Writes a corpus as binary token files ordered by document id, and reads it back.

The output folder contains ``shards/``, with one plane file per document id range, and
``documents/``, a Parquet manifest of document locations. The manifest is written last and is the
source of truth for which files belong to the corpus. Each task attempt writes to a unique file
name, so a lost executor leaves at most an orphaned file.
"""

import uuid
from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate, chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, expr, xxhash64

from wakeline.functions.literals import complex_literal
from wakeline.llm.arrays import bounded_slices, flatten_bytes
from wakeline.llm.columns import prepare_workers, split_text_batches, text_bytes
from wakeline.llm.plane_format import PlaneReader, PlaneWriter
from wakeline.llm.tokens import make_batch_encoder
from wakeline.llm.word_cache import TOKEN_ID_DTYPE
from wakeline.sources.files import FileSystemClient, join
from wakeline.sources.named_files import resolve_filesystem, create_shared_folder
from wakeline.sources.workspace import materialize

# Reads are distributed across tasks in file splits of this many tokens.
_TOKENS_PER_BATCH = 1 << 21

Batches = Iterator[pa.RecordBatch]


def write_token_files(
    docs: DataFrame,
    folder: str,
    end_id: int,
    tokenizer_path: str | None = None,
    block_ids: int = 1 << 16,
) -> None:
    """Write the token ids of each ``text``, followed by ``end_id``, in ascending ``doc_id`` order.

    A null or empty text produces only ``end_id``. Rows with duplicate ids are all written, ordered
    by a hash of their text, and null ids sort last. Other columns are ignored. Empty input produces
    a folder with no documents. Raises ``FileExistsError`` if the folder already contains a corpus.
    """
    spark = docs.sparkSession
    if block_ids < 1:
        raise ValueError("block_ids must be at least 1")
    if FileSystemClient(spark).exists(join(folder, "documents")):
        raise FileExistsError(f"{folder} already holds token files")
    prepare_workers(spark)
    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    sorted_df = (
        docs.select("doc_id", "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    texts_df = sorted_df.select(col("doc_id").cast("long"), text_bytes().alias("text"))
    encode = make_batch_encoder(spark, end_id, tokenizer_path)
    manifest_df = materialize(
        texts_df.mapInArrow(
            partial(
                _write_shard,
                create_shared_folder(spark, join(folder, "shards")),
                encode,
                block_ids,
            ),
            "doc_id long, n_tokens long, file string, file_start long, shard int",
        )
    )
    # Safe to collect: only one token count per task.
    shard_sizes = dict(manifest_df.groupBy("shard").agg(F.sum("n_tokens")).collect())
    shard_offsets = [
        0,
        *accumulate(
            shard_sizes.get(shard, 0) for shard in range(max(shard_sizes, default=0))
        ),
    ]
    start = complex_literal(shard_offsets, "array<long>")[col("shard")] + col(
        "file_start"
    )
    manifest_df.withColumn("start", start).drop("shard").write.parquet(
        join(folder, "documents")
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and packed ``tokens``."""
    prepare_workers(spark)
    manifest_df = spark.read.parquet(join(folder, "documents"))
    # The manifest is tiny compared with the token data, so Spark cannot size these tasks itself.
    n_tasks = (manifest_df.agg(F.sum("n_tokens")).first()[0] or 0) // (
        8 * _TOKENS_PER_BATCH
    ) + 1
    partitioned_df = manifest_df.repartition(
        n_tasks, "file", expr(f"file_start div {_TOKENS_PER_BATCH}")
    )
    return partitioned_df.sortWithinPartitions("start").mapInArrow(
        partial(
            _read_documents, FileSystemClient(spark).qualified(join(folder, "shards"))
        ),
        "doc_id long, start long, n_tokens long, tokens binary",
    )


def _write_shard(
    folder: str, encode: Callable, block_ids: int, batches: Batches
) -> Batches:
    chunks = split_text_batches(batches)
    if (first_chunk := next(chunks, None)) is None:
        return
    shard = TaskContext.get().partitionId()
    file_name = f"{shard:06d}-{uuid.uuid4().hex}.planes"
    fs, root = resolve_filesystem(folder)
    with fs.open_output_stream(join(root, file_name)) as sink:
        writer = PlaneWriter(sink, block_ids)
        for batch in chain([first_chunk], chunks):
            data, offsets = flatten_bytes(encode(batch["text"]))
            token_offsets = writer.n_ids + offsets // TOKEN_ID_DTYPE.itemsize
            writer.write(memoryview(data))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(token_offsets),
                    "file": pa.repeat(file_name, len(batch)),
                    "file_start": token_offsets[:-1],
                    "shard": np.full(len(batch), shard, np.int32),
                }
            )
        writer.finish()


def _read_documents(folder: str, batches: Batches) -> Batches:
    fs, root = resolve_filesystem(folder)
    for batch in batches:
        for row_slice in bounded_slices(
            batch["n_tokens"].to_numpy(), _TOKENS_PER_BATCH
        ):
            tokens = []
            for file_name, rows in groupby(
                batch[row_slice].to_pylist(), itemgetter("file")
            ):
                with fs.open_input_file(join(root, file_name)) as source:
                    reader = PlaneReader(source)
                    tokens += [
                        reader.read(row["file_start"], row["n_tokens"]) for row in rows
                    ]
            metadata = batch[row_slice].select(["doc_id", "start", "n_tokens"])
            yield metadata.append_column("tokens", pa.array(tokens, pa.binary()))
