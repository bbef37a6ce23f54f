"""A stored table optimized for many small partitions, such as one per snapshot.

Spark's writer has a high per-file overhead, and its output committer moves files sequentially on a
single node. A stored table does not need that commit step, since a generation is not visible until
a manifest references it. Tasks therefore write Parquet files directly to their final location.
"""

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain, groupby, islice
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow import compute as pc
from pyarrow import fs
from pyarrow import parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame

from wakeline.shipping import ship_library
from wakeline.sources.files import join
from wakeline.sources.named_files import Batches, resolve_filesystem
from wakeline.sources.stored import StoredTable

# Below this row count, dictionary encoding and statistics only add file size and write time.
_SMALL_PARTITION_ROWS = 100


class SmallPartitionsTable(StoredTable):
    """A table whose tasks write partition files directly with Arrow.

    The input must be deterministic across task retries, as a materialized table is. Falls back to
    Spark's writer for non-Parquet formats and for file systems that Arrow cannot open.
    """

    def _write_partitions(self, df: DataFrame, column: str, folder: str) -> None:
        if self.file_format != "parquet" or not _arrow_can_open(
            self.files.qualified(folder)
        ):
            super()._write_partitions(df, column, folder)
            return
        ship_library(self.spark)
        write_files = partial(_write_files, self.files.make_folder(folder), column)
        df.sortWithinPartitions(column).mapInArrow(write_files, "files long").collect()


def _arrow_can_open(uri: str) -> bool:
    try:
        resolve_filesystem(uri)
    except (pa.ArrowException, OSError):
        return False
    return True


def _write_files(folder: str, column: str, batches: Batches) -> Batches:
    """Write one file per partition value, named after the task's partition ID.

    Each file is written to a temporary path and renamed once complete.
    """
    filesystem, root = resolve_filesystem(folder)
    file_name = f"part-{TaskContext.get().partitionId():05d}.parquet"
    file_count = 0
    for value, slices in groupby(
        _split_by_partition_value(batches, column), key=itemgetter(0)
    ):
        partition_path = join(root, f"{column}={quote(value, safe=' +,()')}")
        filesystem.create_dir(partition_path)
        temp_path = join(partition_path, f".{uuid.uuid4().hex}.draft")
        _write_file(filesystem, temp_path, map(itemgetter(1), slices))
        filesystem.move(temp_path, join(partition_path, file_name))
        file_count += 1
    yield pa.record_batch({"files": [file_count]})


def _write_file(filesystem: fs.FileSystem, path: str, batches: Batches) -> None:
    first_batches = list(islice(batches, 2))
    is_large = sum(map(len, first_batches)) >= _SMALL_PARTITION_ROWS
    options = {
        "use_dictionary": is_large,
        "write_statistics": is_large,
        "store_schema": False,
    }
    with pq.ParquetWriter(
        path, first_batches[0].schema, filesystem, **options
    ) as writer:
        for batch in chain(first_batches, batches):
            writer.write_batch(batch)


def _split_by_partition_value(
    batches: Batches, column: str
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        runs = pc.run_end_encode(batch[column])
        data_batch = batch.drop_columns([column])
        run_ends = runs.run_ends.to_pylist()
        for value, start, stop in zip(
            runs.values.to_pylist(), [0, *run_ends], run_ends
        ):
            yield value, data_batch[start:stop]
