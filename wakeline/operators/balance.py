"""Partitioning and join helpers that mitigate data skew from hot keys and large files."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from copy import copy
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from wakeline.sources.files import FileSystemClient
from wakeline.sources.workspace import materialize_with_size

BROADCAST_LIMIT_BYTES = 32 << 20
LARGE_FILE_BYTES = 4 << 20
# Groups known to have at most this many rows can be sorted in a single task.
TASK_ROWS = 200_000
# On-disk input bytes per shuffle partition. The data is several times larger once shuffled.
PARTITION_INPUT_BYTES = 8 << 20

_RECORDS_PER_CHUNK = 8192
_HOT_KEY_SHARE = 0.001
_NUM_SALTS = 512
_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS_CONF = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_AQE_COALESCE_CONFS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)
_MAX_SAMPLED_FILES = 50


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a freshly read table if it has too few partitions to use all cores."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if rows.rdd.getNumPartitions() < parallelism
        else rows
    )


@contextmanager
def shuffles_sized_for(rows: DataFrame) -> Iterator[None]:
    """Temporarily raise the shuffle partition count to suit the input size of ``rows``.

    AQE coalesces small partitions but does not split large ones for a window or sort, so with a
    fixed count the data per task grows with the table. An explicit ``initialPartitionNum`` is not
    overridden. Spark ignores that setting when coalescing is disabled, so
    ``spark.sql.shuffle.partitions`` is raised instead in that case.
    """
    conf = rows.sparkSession.conf
    target_partitions = _estimate_input_bytes(rows) // PARTITION_INPUT_BYTES
    coalesce_enabled = all(
        conf.get(key).lower() == "true" for key in _AQE_COALESCE_CONFS
    )
    conf_key = (
        _INITIAL_PARTITIONS_CONF if coalesce_enabled else _SHUFFLE_PARTITIONS_CONF
    )
    original_value = conf.get(conf_key, None)
    if int(conf.get(_SHUFFLE_PARTITIONS_CONF)) >= target_partitions or (
        coalesce_enabled and original_value is not None
    ):
        yield
        return
    conf.set(conf_key, target_partitions)
    try:
        yield
    finally:
        if original_value is None:
            conf.unset(conf_key)
        else:
            conf.set(conf_key, original_value)


def _estimate_input_bytes(rows: DataFrame) -> int:
    """Return the total size of the input files, extrapolating from a sample if there are many."""
    fs = FileSystemClient(rows.sparkSession)
    paths = sorted(rows.inputFiles())
    sampled_paths = paths[:: len(paths) // _MAX_SAMPLED_FILES + 1]
    sizes = [fs.size_bytes(unquote(path)) for path in sampled_paths]
    return sum(sizes) * len(paths) // max(len(sizes), 1)


def is_large_file(size_bytes: str) -> Column:
    """Return whether a file is too large for a single task to parse all of its records."""
    return col(size_bytes) > LARGE_FILE_BYTES


def explode_files(
    files: DataFrame,
    extract_records: Callable[[DataFrame], DataFrame],
    file_key: str,
    position_col: str,
) -> DataFrame:
    """Explode whole-file rows into records and rebalance those from large files across tasks.

    If ``files`` has an ``is_large`` column from a directory listing, records from small files are
    not shuffled, and each branch opens only its own files. Otherwise, splitting by size would scan
    all content twice, so it is scanned once and all records are rebalanced. Records are shuffled in
    contiguous chunks by ``file_key`` and ``position_col``, which keeps a small file together.
    """

    def rebalance(records: DataFrame) -> DataFrame:
        chunk_key = xxhash64(file_key, floor(col(position_col) / _RECORDS_PER_CHUNK))
        keyed = records.withColumn("_stretch", chunk_key)
        return keyed.hint("rebalance", "_stretch").drop("_stretch")

    if "is_large" not in files.columns:
        return rebalance(extract_records(files))
    small_file_records = extract_records(files.filter("not is_large"))
    return small_file_records.unionByName(
        rebalance(extract_records(files.filter("is_large")))
    )


class Lookup:
    """A lookup table with few rows per key, materialized once so that its size is known."""

    def __init__(self, rows: DataFrame) -> None:
        self.rows, self._size_bytes = materialize_with_size(rows)

    def select(self, *columns: Column | str) -> "Lookup":
        """Return a projection of this lookup that reuses its materialized data and size."""
        projected = copy(self)
        projected.rows = self.rows.select(*columns)
        return projected

    def join_to(
        self, facts: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join a potentially skewed fact table to this lookup.

        Lookups up to ``BROADCAST_LIMIT_BYTES`` are broadcast to avoid shuffling ``facts``; larger
        ones use a salted join. ``how`` must be inner, left, left_semi or left_anti.
        """
        if self._size_bytes <= BROADCAST_LIMIT_BYTES:
            return facts.join(broadcast(self.rows), list(on), how)
        return salted_join(facts, self.rows, on, how)


def join_lookup(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts`` to a single-use lookup table via ``Lookup.join_to``."""
    return Lookup(lookup).join_to(facts, on, how)


def salted_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join that salts hot keys in ``facts``, including null, to reduce skew.

    Only lookup rows for hot keys are replicated, and there are at most ``1 / _HOT_KEY_SHARE`` hot
    keys. The salt comes from the input partition ID, so it needs no source column, also distributes
    duplicate rows, and is stable across task retries.
    """
    key_hash = xxhash64(*on)
    hot_keys = (
        facts.select(key_hash.alias("key"))
        .freqItems(["key"], _HOT_KEY_SHARE)
        .first()[0]
    )
    num_salts = when(key_hash.isin(hot_keys), _NUM_SALTS).otherwise(1)
    salt_col = f"_salt_{uuid.uuid4().hex}"
    salted_facts = facts.withColumn(salt_col, pmod(spark_partition_id(), num_salts))
    salted_lookup = lookup.withColumn(
        salt_col, explode(sequence(lit(0), num_salts - 1))
    )
    return salted_facts.join(salted_lookup, [*on, salt_col], how).drop(salt_col)
