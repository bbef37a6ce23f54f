"""Write text files with names taken from the data, which Spark's built-in writers do not support.

Executors write each file to a temporary path and rename it once complete. Existing files are
skipped, so task retries and reruns are idempotent.
"""

import os
import re
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow import compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from wakeline.shipping import ship_library
from wakeline.sources.files import FileSystemClient, join
from wakeline.sources.workspace import materialize, runs_locally, new_scratch_path

_BLOCK_BYTES = 8 << 20

Batches = Iterator[pa.RecordBatch]


def write_whole_files(files: DataFrame, folder: str) -> int:
    """Write each row's ``text`` to its ``file_name`` and return the number of files created."""
    return _run_writer(files.select("file_name", "text"), _write_texts, folder)


def write_chunked_files(text_df: DataFrame, folder: str) -> int:
    """Concatenate ``text`` into one file per ``file_name`` and return the number of files created.

    The input must be globally sorted by file name and then by position within the file. A large
    file may span many partitions: each writes its chunk to shared scratch storage, so the final
    task for that file only has to concatenate the bytes.
    """
    spark = text_df.sparkSession
    ship_library(spark)
    scratch = FileSystemClient(spark).make_folder(new_scratch_path(spark, "stretches"))
    chunks_df = text_df.select("file_name", "text").mapInArrow(
        partial(_write_chunks, scratch),
        "file_name string, path string, start long, stop long",
    )
    chunk_index_df = materialize(
        chunks_df.withColumn("partition", spark_partition_id())
    )
    sorted_chunks_df = chunk_index_df.repartition("file_name").sortWithinPartitions(
        "file_name", "partition"
    )
    return _run_writer(sorted_chunks_df, partial(_merge_chunks, scratch), folder)


def create_shared_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder for executors to write to and return its qualified path.

    On a cluster, a plain path that resolves to local disk is rejected, since each executor would
    write to its own disk. Use an explicit ``file:///...`` URI for a shared mount.
    """
    fs_client = FileSystemClient(spark)
    is_local = fs_client.qualified(folder).startswith("file:")
    if is_local and not folder.startswith("file:") and not runs_locally(spark):
        raise ValueError(
            f"{folder} is a local folder; name one that all executors share"
        )
    return fs_client.make_folder(folder)


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), os.path.normpath(uri.removeprefix("file:"))
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def _run_writer(rows: DataFrame, writer, folder: str) -> int:
    ship_library(rows.sparkSession)
    target_folder = create_shared_folder(rows.sparkSession, folder)
    return sum(
        result.new
        for result in rows.mapInArrow(
            partial(writer, target_folder), "new long"
        ).collect()
    )


def _write_texts(folder: str, batches: Batches) -> Batches:
    rows = (
        row
        for batch in batches
        for row in zip(batch["file_name"].to_pylist(), batch["text"])
    )
    yield _create_files(folder, ((name, [text.as_buffer()]) for name, text in rows))


def _write_chunks(scratch: str, batches: Batches) -> Batches:
    filesystem, root = resolve_filesystem(scratch)
    path = join(root, uuid.uuid4().hex)
    fragments = (
        fragment for batch in batches for fragment in _concat_text_by_file(batch)
    )
    chunks = []
    with filesystem.open_output_stream(path) as sink:
        for name, file_fragments in groupby(fragments, key=itemgetter(0)):
            start = sink.tell()
            for _, text in file_fragments:
                sink.write(text.as_buffer())
            chunks.append(
                {"file_name": name, "path": path, "start": start, "stop": sink.tell()}
            )
    if chunks:
        yield pa.RecordBatch.from_pylist(chunks)


def _concat_text_by_file(
    batch: pa.RecordBatch,
) -> Iterator[tuple[str, pa.StringScalar]]:
    runs = pc.run_end_encode(batch["file_name"])
    texts = pa.ListArray.from_arrays([0, *runs.run_ends.to_pylist()], batch["text"])
    return zip(runs.values.to_pylist(), pc.binary_join(texts, ""))


def _merge_chunks(scratch: str, folder: str, batches: Batches) -> Batches:
    filesystem, _ = resolve_filesystem(scratch)

    def read_blocks(chunks: Iterable[dict]) -> Iterator[bytes]:
        for chunk in chunks:
            with filesystem.open_input_file(chunk["path"]) as source:
                for offset in range(chunk["start"], chunk["stop"], _BLOCK_BYTES):
                    yield source.read_at(
                        min(_BLOCK_BYTES, chunk["stop"] - offset), offset
                    )

    rows = (row for batch in batches for row in batch.to_pylist())
    chunks_by_file = groupby(rows, key=itemgetter("file_name"))
    yield _create_files(
        folder, ((name, read_blocks(chunks)) for name, chunks in chunks_by_file)
    )


def _create_files(
    folder: str, contents: Iterable[tuple[str, Iterable]]
) -> pa.RecordBatch:
    filesystem, root = resolve_filesystem(folder)
    created_count = 0
    for name, blocks in contents:
        # The name comes from the data, so percent-encode it to prevent path traversal.
        target_path = join(root, quote(name, safe=" +,=()"))
        if filesystem.get_file_info(target_path).type == fs.FileType.NotFound:
            temp_path = join(root, f".{uuid.uuid4().hex}.draft")
            with filesystem.open_output_stream(temp_path) as sink:
                for block in blocks:
                    sink.write(block)
            filesystem.move(temp_path, target_path)
            created_count += 1
    return pa.record_batch({"new": [created_count]})
