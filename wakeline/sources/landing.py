"""Snapshot landing zones: a folder of JSON files, or a table with one row per file."""

from dataclasses import dataclass
from functools import partial
from typing import Protocol
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, replace, try_url_decode, when

from wakeline.operators.balance import is_large_file
from wakeline.shipping import ship_library
from wakeline.sources.files import FileSystemClient
from wakeline.sources.named_files import Batches, resolve_filesystem, write_whole_files
from wakeline.sources.snapshots import has_snapshot_name, snapshot_file_name
from wakeline.sources.tables import FILES_PER_BATCH, file_stream

FILE_IDENTITY = ["file_name", "size_bytes", "modified_at"]

_FILE_SCHEMA = "value string"
_SNAPSHOT_FILES = {"wholetext": True, "pathGlobFilter": snapshot_file_name("?*")}
_ENTRIES_PER_BATCH = 10_000
_CONTENT_BYTES_PER_BATCH = 1 << 20


class LandingZone(Protocol):
    """A source of raw snapshots awaiting ingestion."""

    def listing(self) -> DataFrame:
        """Return the ``FILE_IDENTITY`` columns for every file, regardless of its name."""

    def read(self, listed: DataFrame) -> DataFrame:
        """Return ``file_name`` and ``payload`` for a subset of the listing."""


@dataclass(frozen=True)
class LandingFolder:
    """A folder listed and read on the executors, so a run opens only the files it requests."""

    spark: SparkSession
    path: str

    def listing(self) -> DataFrame:
        ship_library(self.spark)
        return self.spark.range(1, numPartitions=1).mapInArrow(
            partial(_list_folder, FileSystemClient(self.spark).qualified(self.path)),
            "file_name string, size_bytes long, modified_at timestamp, path string",
        )

    def read(self, listed: DataFrame) -> DataFrame:
        read_files = partial(
            _read_files, FileSystemClient(self.spark).qualified(self.path)
        )

        def read_payloads(is_large: bool) -> DataFrame:
            selected_df = listed.filter(is_large_file("size_bytes") == is_large)
            # The listing is small, so without a repartition a single task would read every file.
            repartitioned_df = selected_df.repartition(
                self.spark.sparkContext.defaultParallelism
            )
            return repartitioned_df.mapInArrow(
                read_files, "file_name string, payload binary"
            ).selectExpr("file_name", "string(payload)", f"{is_large} as is_large")

        return read_payloads(False).union(read_payloads(True))


@dataclass(frozen=True)
class LandingTable:
    """A landing zone that stores files as rows of ``file_name``, ``modified_at`` and ``payload``."""

    files: DataFrame

    def listing(self) -> DataFrame:
        """List files with a size of -1 (unknown), as computing sizes would scan every payload."""
        return self.files.withColumn("size_bytes", lit(-1).cast("long")).select(
            FILE_IDENTITY
        )

    def read(self, listed: DataFrame) -> DataFrame:
        is_recent = col("modified_at") >= listed.agg(F.min("modified_at")).scalar()
        matched_df = self.files.filter(is_recent).join(listed, "file_name", "left_semi")
        return matched_df.select("file_name", "payload")


def restore_files(archive_df: DataFrame, folder: str) -> int:
    """Restore ``file_name`` and ``payload`` rows to a landing folder; return the new file count."""
    return write_whole_files(archive_df.withColumnRenamed("payload", "text"), folder)


def stream_landing(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream non-empty snapshot files as ``file_name``, ``is_large`` and ``payload``."""
    files_df = file_stream(spark, _FILE_SCHEMA, files_per_batch).text(
        folder, **_SNAPSHOT_FILES
    )
    # Decode twice: Spark URI-encodes the name, which was already percent-encoded on write.
    file_name = _url_decode(_url_decode(col("_metadata.file_name")))
    return files_df.select(
        file_name.alias("file_name"),
        is_large_file("_metadata.file_size").alias("is_large"),
        col("value").alias("payload"),
    )


def is_candidate_file() -> Column:
    """Return a predicate for files that have a snapshot name and a nonzero or unknown size."""
    return has_snapshot_name() & (col("size_bytes") != 0)


def get_skipped_files(listing_df: DataFrame) -> DataFrame:
    """Return ``file_name`` and ``reason`` for listed files that are empty or incorrectly named."""
    reason = when(has_snapshot_name(), "the file has no content")
    return listing_df.filter(~is_candidate_file()).select(
        "file_name", reason.otherwise("not named states_<id>.json").alias("reason")
    )


def _list_folder(folder: str, _: Batches) -> Batches:
    filesystem, root = resolve_filesystem(folder)
    entries = filesystem.get_file_info(fs.FileSelector(root, allow_not_found=True))
    files = [
        info for info in entries if info.is_file and not info.base_name.startswith(".")
    ]
    for start in range(0, len(files), _ENTRIES_PER_BATCH):
        batch_files = files[start : start + _ENTRIES_PER_BATCH]
        modified_micros = [info.mtime_ns // 1000 for info in batch_files]
        yield pa.record_batch(
            {
                "file_name": [unquote(info.base_name) for info in batch_files],
                "size_bytes": [info.size for info in batch_files],
                "modified_at": pa.array(modified_micros, pa.timestamp("us", "UTC")),
                "path": [info.path for info in batch_files],
            }
        )


def _read_files(folder: str, listed: Batches) -> Batches:
    """Read the listed files into Arrow batches of ``file_name`` and ``payload``.

    Small files share a batch, since passing a batch to Spark costs more than reading a small file.
    """
    filesystem, _ = resolve_filesystem(folder)
    for batch in listed:
        payloads, buffered_bytes = [], 0
        for stop, path in enumerate(batch["path"].to_pylist(), start=1):
            with filesystem.open_input_file(path) as source:
                payloads.append(source.read())
            buffered_bytes += len(payloads[-1])
            if buffered_bytes >= _CONTENT_BYTES_PER_BATCH or stop == len(batch):
                file_names = batch["file_name"][stop - len(payloads) : stop]
                yield pa.record_batch({"file_name": file_names, "payload": payloads})
                payloads, buffered_bytes = [], 0


def _url_decode(name: Column) -> Column:
    return coalesce(try_url_decode(replace(name, lit("+"), lit("%2B"))), name)
