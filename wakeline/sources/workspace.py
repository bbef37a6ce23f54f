"""Scratch storage for intermediate results in the cluster's shared checkpoint folder.

Results are written as tables, so they survive executor loss. Each application uses its own
folder under ``spark.checkpoint.dir`` and deletes it on exit.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from wakeline.sources.files import FileSystemClient, join

_application_folders: dict[str, str] = {}
_block_folder: ContextVar[str | None] = ContextVar("block_folder", default=None)


def get_application_folder(spark: SparkSession) -> str:
    """Return a folder shared by all executors for the lifetime of the application."""
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        shared_root = _get_shared_root(spark)
        folder = FileSystemClient(spark).make_temporary_folder(shared_root, "wakeline")
        _application_folders.setdefault(app_id, folder)
    return _application_folders[app_id]


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the application's folder."""
    return join(
        _block_folder.get() or get_application_folder(spark),
        f"{label}-{uuid.uuid4().hex}",
    )


@contextmanager
def freeing_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit. Results needed later must be written elsewhere."""
    with FileSystemClient(spark).folder_for_block(
        get_application_folder(spark), "block"
    ) as folder:
        token = _block_folder.set(folder)
        try:
            yield
        finally:
            _block_folder.reset(token)


def runs_locally(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute the DataFrame once and return it with its lineage truncated."""
    return _write_and_read(rows, new_scratch_path(rows.sparkSession, "rows"))


def materialize_with_size(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like ``materialize``, but also return the uncompressed size in bytes."""
    spark = rows.sparkSession
    folder = new_scratch_path(spark, "rows")
    write_options = {"compression": "none", "parquet.enable.dictionary": "false"}
    return _write_and_read(rows, folder, **write_options), FileSystemClient(
        spark
    ).size_bytes(folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of the block. Lineage stays intact."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _write_and_read(rows: DataFrame, folder: str, **options: str) -> DataFrame:
    rows.write.options(**options).parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return FileSystemClient(spark).qualified(checkpoint_dir)
    if not runs_locally(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file:{tempfile.gettempdir()}"
