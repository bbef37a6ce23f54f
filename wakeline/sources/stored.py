"""Versioned outputs with atomic commits, so readers never see missing or partially written data.

Every write goes to a new generation folder. A small numbered manifest, written last, lists the
current folders, so a job that fails midway leaves the previous version intact. This module never
deletes data: ``superseded`` lists the paths that a retention job can expire. A single writer is
assumed; a concurrent writer fails on commit.
"""

import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import reduce
from itertools import zip_longest
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from wakeline.operators.ordering import latest_per_key
from wakeline.settings import FILE_FORMATS, require_choice
from wakeline.sources.files import FileSystemClient, join, limit_listing_parallelism
from wakeline.sources.history_csv import create_csv_writer, read_csv

# In a keyed table, a row with this flag set marks its key as deleted.
TOMBSTONE_COLUMN = "_removed"

_MANIFESTS_DIR = "_manifests"
_VERSION_HINT_FILE = "latest"
_VERSION_HINT_INTERVAL = 16
_GENERATION_COLUMN = "generation"
_PARTITION_COLUMN = "part"
_UNPARTITIONED = ""


class VersionedFolder:
    """A folder pinned to the version current at open time, or to this instance's last commit."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self.files = FileSystemClient(spark)
        self.version = self._latest_version()
        self.manifest = {}
        if self.exists:
            self.manifest = self.files.read_json(self._manifest_path(self.version))

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def parts(self) -> dict[str, list[str]]:
        """The current folders of each partition, relative to ``path``."""
        return self.manifest.get("parts", {})

    @property
    def notes(self) -> dict[str, Any]:
        """Metadata recorded with the last commit, such as its micro-batch ID."""
        return self.manifest.get("notes", {})

    @property
    def published_at(self) -> str | None:
        """The ISO 8601 timestamp of the last commit."""
        return self.manifest.get("published_at")

    def folders(self, partitions: Iterable[str] | None = None) -> list[str]:
        """Return the current data paths, optionally limited to the given partitions."""
        if not self.exists:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        selected_parts = self.parts if partitions is None else sorted(set(partitions))
        return [
            join(self.path, name)
            for part in selected_parts
            for name in self.parts.get(part, [])
        ]

    @contextmanager
    def replacing(self, **notes: Any) -> Iterator[str]:
        """Yield a new generation folder and commit it as a full overwrite if the block succeeds."""
        generation = self._new_generation()
        yield join(self.path, generation)
        self._publish({_UNPARTITIONED: [generation]}, notes=notes)

    def replace_files(self, contents: dict[str, bytes], **notes: Any) -> None:
        """Overwrite the folder with small files, given as a mapping of file name to bytes."""
        with self.replacing(**notes) as folder:
            for name, content in contents.items():
                self.files.write_bytes(join(folder, name), content)

    def superseded(self) -> list[str]:
        """List old manifests and unreferenced generations. Call only when no writer is running."""
        active_generations = {
            name.partition("/")[0] for names in self.parts.values() for name in names
        }
        all_generations = [
            name
            for name in self.files.names(self.path)
            if name.startswith(_GENERATION_COLUMN)
        ]
        old_manifests = [
            self._manifest_path(version)
            for version in self._versions()
            if version < self.version
        ]
        return old_manifests + [
            join(self.path, name)
            for name in all_generations
            if name not in active_generations
        ]

    def _latest_version(self) -> int:
        """Find the latest version, probing forward from the hint to avoid listing all manifests."""
        hint_path = join(self.path, _MANIFESTS_DIR, _VERSION_HINT_FILE)
        version = int(
            self.files.exists(hint_path) and self.files.read_bytes(hint_path) or 0
        )
        if not self.files.exists(self._manifest_path(version)):
            return max(self._versions(), default=0)
        while self.files.exists(self._manifest_path(version + 1)):
            version += 1
        return version

    def _versions(self) -> list[int]:
        names = self.files.names(join(self.path, _MANIFESTS_DIR))
        return [
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        ]

    def _new_generation(self) -> str:
        return self._generation_prefix(self.version + 1) + uuid.uuid4().hex[:8]

    @staticmethod
    def _generation_prefix(version: int) -> str:
        return f"{_GENERATION_COLUMN}-{version:08d}-"

    def _publish(self, parts: dict[str, list[str]], **metadata: Any) -> None:
        manifest = {
            "published_at": datetime.now(UTC).isoformat(),
            **metadata,
            "parts": parts,
        }
        self.files.create_json(self._manifest_path(self.version + 1), manifest)
        self.version, self.manifest = self.version + 1, manifest
        if self.version % _VERSION_HINT_INTERVAL == 0:
            self.files.write_bytes(
                join(self.path, _MANIFESTS_DIR, _VERSION_HINT_FILE),
                b"%d" % self.version,
            )

    def _manifest_path(self, version: int) -> str:
        return join(self.path, _MANIFESTS_DIR, f"{version:08d}.json")


class StoredTable(VersionedFolder):
    """A versioned table of Parquet, CSV or JSON files, written in full or by partition.

    ``partition`` must evaluate to a non-empty string for each row. Readers do not need to know the
    partition expression or the ``key``; a keyed table returns only the latest version of each key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition: Column | None = None,
        file_format: str | None = None,
    ) -> None:
        super().__init__(spark, path)
        self.partition = partition
        self.key: list[str] = self.manifest.get("key", [])
        self.file_format = file_format or self.manifest.get("format", "parquet")
        require_choice("file_format", self.file_format, (*FILE_FORMATS, "json"))

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a micro-batch is already committed, as can happen when Spark retries it."""
        return "batch_id" in self.notes and self.notes["batch_id"] >= batch_id

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the current rows, optionally limited to the given partitions."""
        folders = self.folders(partitions)
        if not self.key:
            return self._scan(folders)
        selected_parts = (
            self.parts.keys()
            if partitions is None
            else self.parts.keys() & set(partitions)
        )
        df = self._resolved([self.parts[part] for part in sorted(selected_parts)])
        return (
            df.filter(~col(TOMBSTONE_COLUMN)).drop(TOMBSTONE_COLUMN)
            if TOMBSTONE_COLUMN in df.columns
            else df
        )

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition values of the given rows."""
        return [row[0] for row in rows.select(self.partition).distinct().collect()]

    def clustered(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows to limit files per partition, splitting large partitions across tasks."""
        if self.partition is None:
            return rows.hint("rebalance")
        return (
            rows.withColumn(_PARTITION_COLUMN, self.partition)
            .hint("rebalance", _PARTITION_COLUMN)
            .drop(_PARTITION_COLUMN)
        )

    def in_order(self, rows: DataFrame, sort_columns: Sequence[str]) -> DataFrame:
        """Sort rows so that each partition is ordered when its files are read in name order."""
        return rows.withColumn(_PARTITION_COLUMN, self.partition).orderBy(
            _PARTITION_COLUMN, *sort_columns
        )

    def replace(self, rows: DataFrame, **notes: Any) -> None:
        """Overwrite the entire table with the given rows."""
        self._commit(rows, self._write(rows), notes)

    def append(self, rows: DataFrame, **notes: Any) -> None:
        """Append the rows to the table."""
        updated_parts = {
            part: self.parts.get(part, []) + new_folders
            for part, new_folders in self._write(rows).items()
        }
        self._commit(rows, self.parts | updated_parts, notes)

    def replace_partitions(self, rows: DataFrame, **notes: Any) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        self._commit(rows, self.parts | self._write(rows), notes)

    def compact(self) -> None:
        """Compact each partition fragmented by appends into one folder. Run only between writes."""
        parts_to_compact = {
            part: names for part, names in self.parts.items() if len(names) > 1
        }
        for part in parts_to_compact:
            generation = self._new_generation()
            df = self.read([part])
            if TOMBSTONE_COLUMN in self._schema().names:
                df = df.withColumn(TOMBSTONE_COLUMN, lit(False))
            self._writer(df.hint("rebalance")).save(join(self.path, generation))
            parts_to_compact[part] = [generation]
        if parts_to_compact:
            self._commit(df, self.parts | parts_to_compact, self.notes)

    def _schema(self) -> StructType:
        return StructType.fromJson(self.manifest["schema"])

    def _scan(self, folders: list[str]) -> DataFrame:
        limit_listing_parallelism(self.spark)
        if self.manifest["format"] == "csv":
            return read_csv(self.spark, folders, self._schema())
        return (
            self.spark.read.schema(self._schema())
            .format(self.manifest["format"])
            .load(folders)
        )

    def _resolved(self, partition_folders: list[list[str]]) -> DataFrame:
        """Read the folders, keeping only the latest version of each key if the table is keyed.

        Partitions with a single folder skip deduplication to avoid a shuffle.
        """

        def scan_folders(names: Iterable[str | None]) -> DataFrame:
            return self._scan([join(self.path, name) for name in names if name])

        if not self.key:
            return scan_folders(name for names in partition_folders for name in names)
        single_folder_df = scan_folders(
            names[0] for names in partition_folders if len(names) == 1
        )
        delta_layers = zip_longest(
            *[names for names in partition_folders if len(names) > 1]
        )
        delta_dfs = [
            scan_folders(names).withColumn("_layer", lit(index))
            for index, names in enumerate(delta_layers)
        ]
        if not delta_dfs:
            return single_folder_df
        latest_df = latest_per_key(
            reduce(DataFrame.union, delta_dfs), self.key, ["_layer"]
        )
        return single_folder_df.union(latest_df.drop("_layer"))

    def _write(self, rows: DataFrame) -> dict[str, list[str]]:
        generation = self._new_generation()
        folder = join(self.path, generation)
        if self.partition is None:
            self._writer(rows).save(folder)
            return {_UNPARTITIONED: [generation]}
        with_partition_df = (
            rows
            if _PARTITION_COLUMN in rows.columns
            else rows.withColumn(_PARTITION_COLUMN, self.partition)
        )
        self._write_partitions(with_partition_df, _PARTITION_COLUMN, folder)
        return {
            unquote(name.removeprefix(f"{_PARTITION_COLUMN}=")): [
                join(generation, name)
            ]
            for name in self.files.names(folder)
            if name.startswith(f"{_PARTITION_COLUMN}=")
        }

    def _write_partitions(self, rows: DataFrame, column: str, folder: str) -> None:
        self._writer(rows).partitionBy(column).save(folder)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        if self.file_format == "csv":
            return create_csv_writer(rows, partition_by=[_PARTITION_COLUMN])
        return rows.write.format(self.file_format)

    def _commit(
        self, rows: DataFrame, parts: dict[str, list[str]], notes: dict[str, Any]
    ) -> None:
        schema = rows.drop(_PARTITION_COLUMN).schema.jsonValue()
        self._publish(
            parts, format=self.file_format, schema=schema, key=self.key, notes=notes
        )


def hash_partition(column: str, num_buckets: int) -> Column:
    """Return a partition expression that hashes a column into a fixed number of buckets."""
    return pmod(xxhash64(column), lit(num_buckets)).cast("string")
