"""Incrementally written tables whose write cost scales with the batch size, not the table size.

Each write is appended as a delta. Keyed tables are merge-on-read: readers keep the latest version
of each key. Once a partition has many deltas, its small ones are compacted, so both the folder
count and the write amplification grow logarithmically with the table size.
"""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, struct

from wakeline.sources.files import join
from wakeline.sources.stored import TOMBSTONE_COLUMN, StoredTable

MAX_DELTAS = 12


class AppendOnlyTable(StoredTable):
    """A table for frequent appends that automatically compacts small deltas."""

    def add(self, rows: DataFrame, **notes: Any) -> None:
        """Compact accumulated deltas, then append the rows, rebalanced to limit the file count."""
        self._fold_small_deltas()
        self.append(self.clustered(rows), **notes)

    def _fold_small_deltas(self) -> None:
        parts_to_compact = {
            part: names
            for part, names in self.parts.items()
            if len(names) >= MAX_DELTAS
        }
        if parts_to_compact:
            retained_deltas = {
                part: names[: self._worth_keeping(names)]
                for part, names in parts_to_compact.items()
            }
            merged_df = self._resolved(
                [
                    names[len(retained_deltas[part]) :]
                    for part, names in parts_to_compact.items()
                ]
            )
            compacted_deltas = self._write(self.clustered(merged_df))
            updated_parts = {
                part: names + compacted_deltas.get(part, [])
                for part, names in retained_deltas.items()
            }
            self._commit(merged_df, self.parts | updated_parts, self.notes)

    def _worth_keeping(self, names: list[str]) -> int:
        """Count the oldest deltas to leave uncompacted, each larger than all newer ones combined."""
        sizes = [self.files.size_bytes(join(self.path, name)) for name in names]
        small_delta_indices = (
            i for i in range(len(sizes) - 2) if sizes[i] <= sum(sizes[i + 1 :])
        )
        return next(small_delta_indices, len(sizes) - 2)


class KeyedTable(AppendOnlyTable):
    """A table with one row per ``key`` (null-safe). ``partition`` must be a function of the key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        partition: Column | None = None,
        file_format: str | None = None,
    ) -> None:
        super().__init__(spark, path, partition, file_format)
        self.key = list(key)

    def near(self, rows: DataFrame) -> DataFrame:
        """Read only the partitions that the given rows belong to."""
        return self.read(None if self.partition is None else self.partitions_of(rows))

    def upsert(self, rows: DataFrame, **notes: Any) -> None:
        """Insert or replace rows by key. The input must not contain duplicate keys."""
        self.add(rows, **notes)

    def reconcile(
        self, existing_df: DataFrame | None, desired_df: DataFrame, **notes: Any
    ) -> None:
        """Write the upserts and tombstones that turn ``existing_df`` into ``desired_df``.

        ``existing_df`` is a subset of the stored rows, or None to upsert all of ``desired_df``.
        """
        if existing_df is None:
            self.upsert(desired_df.withColumn(TOMBSTONE_COLUMN, lit(False)), **notes)
            return
        old_df, new_df = (
            df.select(
                struct(*self.key).alias("key"), struct(*desired_df.columns).alias(name)
            )
            for df, name in ((existing_df, "old"), (desired_df, "new"))
        )
        changed_df = old_df.join(new_df, "key", "full").filter("not old <=> new")
        delta_df = changed_df.selectExpr(
            "coalesce(new, old) as row", f"new is null as {TOMBSTONE_COLUMN}"
        )
        self.upsert(delta_df.select("row.*", TOMBSTONE_COLUMN), **notes)
