"""Small-file I/O and directory listing on any file system in the cluster's Hadoop configuration."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class FileEntry(NamedTuple):
    """Metadata for one file in a directory listing."""

    name: str
    size_bytes: int
    modified_ms: int


def join(folder: str, *names: str) -> str:
    """Join path segments onto a folder given as a plain path or a URI."""
    return "/".join([folder.rstrip("/"), *names])


def limit_listing_parallelism(spark: SparkSession) -> None:
    """Limit parallel file listing to one task per core, unless already set on the session.

    By default Spark launches one task per path, and that overhead far exceeds the listing cost.
    """
    if spark.conf.get(_LISTING_PARALLELISM_KEY, None) is None:
        spark.conf.set(_LISTING_PARALLELISM_KEY, spark.sparkContext.defaultParallelism)


class FileSystemClient:
    """Hadoop FileSystem wrapper for reports, manifests and models. Tables use Spark's readers."""

    def __init__(self, spark: SparkSession) -> None:
        self._jvm = spark.sparkContext._jvm
        self._hadoop = self._jvm.org.apache.hadoop.fs
        self._path_class = self._hadoop.Path
        self._configuration = spark.sparkContext._jsc.hadoopConfiguration()

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, so that it resolves the same way on every node."""
        filesystem, hadoop_path = self._locate(path)
        return filesystem.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        filesystem, hadoop_path = self._locate(path)
        return filesystem.exists(hadoop_path)

    def make_folder(self, path: str) -> str:
        """Create a folder if it does not exist and return its ``qualified`` path."""
        filesystem, hadoop_path = self._locate(path)
        filesystem.mkdirs(hadoop_path)
        return self.qualified(path)

    def make_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named folder that is deleted when the application exits."""
        path = join(parent, f"{prefix}-{uuid.uuid4().hex}")
        filesystem, hadoop_path = self._locate(path)
        filesystem.mkdirs(hadoop_path)
        filesystem.deleteOnExit(hadoop_path)
        return path

    @contextmanager
    def folder_for_block(self, parent: str, prefix: str) -> Iterator[str]:
        """Create a uniquely named folder that is deleted when the context exits."""
        path = join(parent, f"{prefix}-{uuid.uuid4().hex}")
        filesystem, hadoop_path = self._locate(path)
        filesystem.mkdirs(hadoop_path)
        try:
            yield path
        finally:
            filesystem.delete(hadoop_path, True)

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder, or an empty list if it does not exist.

        The names are fetched in bulk to avoid a JVM call per entry.
        """
        filesystem, hadoop_path = self._locate(folder)
        if not filesystem.exists(hadoop_path):
            return []
        paths = self._hadoop.FileUtil.stat2Paths(filesystem.listStatus(hadoop_path))
        joined_paths = self._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)[
            1:-1
        ]
        separator = "," + join(filesystem.makeQualified(hadoop_path).toString(), "")
        return sorted(f",{joined_paths}".split(separator)[1:])

    def entries(self, folder: str) -> list[FileEntry]:
        """List files with their sizes and modification times. Intended for small folders."""
        filesystem, hadoop_path = self._locate(folder)
        return sorted(
            FileEntry(
                status.getPath().getName(),
                status.getLen(),
                status.getModificationTime(),
            )
            for status in filesystem.listStatus(hadoop_path)
            if status.isFile()
        )

    def size_bytes(self, path: str) -> int:
        """Return the total size in bytes of all files under a path."""
        filesystem, hadoop_path = self._locate(path)
        return filesystem.getContentSummary(hadoop_path).getLength()

    def read_bytes(self, path: str) -> bytes:
        filesystem, hadoop_path = self._locate(path)
        stream = filesystem.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, path: str, content: bytes) -> None:
        filesystem, hadoop_path = self._locate(path)
        stream = filesystem.create(hadoop_path)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def read_json(self, path: str) -> Any:
        return json.loads(self.read_bytes(path))

    def write_json(self, path: str, document: Any) -> None:
        self.write_bytes(path, json.dumps(document, indent=2).encode())

    def create_json(self, path: str, document: Any) -> None:
        """Atomically create a JSON file, raising ``FileExistsError`` if the path exists."""
        temp_path = join(path.rpartition("/")[0], f".{uuid.uuid4().hex}.draft")
        self.write_json(temp_path, document)
        filesystem, hadoop_path = self._locate(path)
        if filesystem.exists(hadoop_path) or not filesystem.rename(
            self._path_class(temp_path), hadoop_path
        ):
            raise FileExistsError(f"another writer has created {path}")

    def _locate(self, path: str) -> tuple[Any, Any]:
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path
