"""Load landed files into the snapshot and history tables, by full rebuild or incremental merge."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct

from wakeline.concurrency import run_concurrently
from wakeline.jobs.ingest import MAX_CACHE_AGE_HOURS, FreshnessResult, check_freshness
from wakeline.operators.history import build_history
from wakeline.schema import HISTORY_KEY
from wakeline.sources.files import join
from wakeline.sources.keyed import KeyedTable
from wakeline.sources.landing import (
    FILE_IDENTITY,
    LandingZone,
    LandingFolder,
    is_candidate_file,
    get_skipped_files,
)
from wakeline.sources.small_partitions import SmallPartitionsTable
from wakeline.sources.snapshots import (
    has_snapshot_name,
    parse_files,
    snapshot_file_name,
    snapshot_id,
    select_states,
    select_unreadable_files,
)
from wakeline.sources.stored import StoredTable
from wakeline.sources.stored_history import StoredHistory
from wakeline.sources.workspace import materialize


class Processed(NamedTuple):
    """The processed tables: snapshots partitioned by id, history, rejected and ingested files."""

    snapshots: StoredTable
    history: StoredHistory
    rejected: KeyedTable
    taken: KeyedTable

    @classmethod
    def open(
        cls, spark: SparkSession, path: str, file_format: str | None = None
    ) -> "Processed":
        partition_key = snapshot_id("source_snapshot")
        return cls(
            SmallPartitionsTable(
                spark, join(path, "snapshots"), partition_key, file_format
            ),
            StoredHistory(spark, join(path, "history"), file_format),
            KeyedTable(
                spark, join(path, "rejected"), ["file_name"], file_format=file_format
            ),
            KeyedTable(spark, join(path, "taken"), ["file_name"]),
        )

    def newest_snapshot(self) -> DataFrame:
        """Read only the non-empty snapshot whose file name sorts last."""
        if not self.snapshots.parts:
            raise FileNotFoundError(
                f"there is no processed snapshot in {self.snapshots.path}"
            )
        return self.snapshots.read([max(self.snapshots.parts, key=snapshot_file_name)])


class IngestStats(NamedTuple):
    """Counts of the snapshot files and states a run ingested, and the history keys it changed."""

    new_files: int = 0
    rejected_files: int = 0
    new_states: int = 0
    inserted: int = 0
    replaced: int = 0


class RefreshResult(NamedTuple):
    """The result of a scheduled run. If ``freshness.proceed`` is false, nothing was changed."""

    freshness: FreshnessResult
    intake: IngestStats


def preprocess(
    spark: SparkSession, raw_dir: str, output_dir: str, file_format: str = "parquet"
) -> Processed:
    """Rebuild the processed tables from all landed files, overwriting previous outputs."""
    processed = Processed.open(spark, output_dir, file_format)
    landing = LandingFolder(spark, raw_dir)
    files_df = materialize(landing.listing())
    if files_df.filter(has_snapshot_name()).isEmpty():
        raise FileNotFoundError(f"no file in {raw_dir} is named states_<id>.json")
    _rebuild_history(processed, _FileBatch(landing, files_df))
    return processed


def refresh_history(
    landing: LandingZone,
    output_dir: str,
    now: datetime,
    max_age_hours: float = MAX_CACHE_AGE_HOURS,
    file_format: str = "parquet",
) -> RefreshResult:
    """Incrementally ingest unprocessed files that have landed by ``now``.

    The resulting history matches a full rebuild. A rebuild only happens on the first run, after a
    format change, or if an ingested file was modified or deleted. The ingested-files table is
    written last and every other step is idempotent, so an interrupted run causes no data loss or
    duplicates.
    """
    files_df = materialize(landing.listing())
    freshness = check_freshness(files_df, now, max_age_hours)
    if not freshness.proceed:
        return RefreshResult(freshness, IngestStats())
    processed = Processed.open(files_df.sparkSession, output_dir, file_format)
    landed_df = files_df.filter(col("modified_at") <= now)
    if _can_update_incrementally(processed, files_df):
        batch = _FileBatch(
            landing, landed_df.join(processed.taken.read(), "file_name", "left_anti")
        )
        change_counts = _upsert_new_files(processed, batch)
    else:
        batch = _FileBatch(landing, landed_df)
        _rebuild_history(processed, batch)
        change_counts = processed.history.read().count(), 0
    return RefreshResult(freshness, IngestStats(*batch.counts(), *change_counts))


def upsert_history(batch_df: DataFrame, history_dir: str) -> DataFrame:
    """Upsert a batch into the history table, creating it if needed, and return the merged history.

    An incoming state replaces the stored state with the same key, regardless of arrival order.
    Only the batch is written. ``outcome`` is ``inserted``, ``updated`` or ``kept``.
    """
    history = StoredHistory(batch_df.sparkSession, history_dir)
    incoming_df = materialize(batch_df)
    join_key = struct(*HISTORY_KEY).alias("key")
    # Stored directories are immutable, so this lazy DataFrame keeps reading the pre-upsert table.
    key_status_df = history.compare(incoming_df).select(join_key, "is_known")
    history.overwrite(incoming_df)
    outcome = "case is_known when true then 'updated' when false then 'inserted' else 'kept' end"
    merged_df = (
        history.states().select("*", join_key).join(key_status_df, "key", "left")
    )
    return merged_df.withColumn("outcome", expr(outcome)).drop("key", "is_known")


def export_csv(history_df: DataFrame, export_dir: str) -> DataFrame:
    """Export the history as CSV, overwriting any previous export, and read it back."""
    table = StoredTable(history_df.sparkSession, export_dir, file_format="csv")
    table.replace(history_df)
    return table.read()


class _FileBatch:
    """A batch of landed files, parsed once and materialized."""

    def __init__(self, landing: LandingZone, files_df: DataFrame) -> None:
        parsed_df = materialize(
            parse_files(landing.read(files_df.filter(is_candidate_file())))
        )
        self.files = files_df.select(FILE_IDENTITY)
        self.states = select_states(parsed_df)
        self.unusable = select_unreadable_files(parsed_df).union(
            get_skipped_files(files_df)
        )

    def counts(self) -> list[int]:
        """Count the snapshot files, unreadable snapshot files and states."""
        count_fns = (
            df.filter(has_snapshot_name()).count for df in (self.files, self.unusable)
        )
        return run_concurrently(self.files.sparkSession, *count_fns, self.states.count)


def _can_update_incrementally(processed: Processed, files_df: DataFrame) -> bool:
    if processed.taken.notes.get("file_format") != processed.history.file_format:
        return False
    return processed.taken.read().join(files_df, FILE_IDENTITY, "left_anti").isEmpty()


def _rebuild_history(processed: Processed, batch: _FileBatch) -> None:
    snapshots, history, rejected, ingested = processed
    if ingested.exists:
        # Clear the file_format metadata so the next run rebuilds if this one is interrupted.
        ingested.replace(batch.files.limit(0))
    run_concurrently(
        history.spark,
        lambda: snapshots.replace(batch.states),
        lambda: history.rebuild(build_history(batch.states)),
        lambda: rejected.replace(rejected.clustered(batch.unusable)),
    )
    ingested.replace(batch.files, file_format=history.file_format)


def _upsert_new_files(processed: Processed, batch: _FileBatch) -> tuple[int, int]:
    """Upsert new files and return the counts of inserted and updated history keys."""
    snapshots, history, rejected, ingested = processed
    if batch.files.isEmpty():
        return 0, 0
    upserts_df = materialize(
        history.compare(build_history(batch.states)).filter("is_later")
    )
    *_, change_counts = run_concurrently(
        history.spark,
        lambda: snapshots.replace_partitions(batch.states),
        lambda: history.overwrite(upserts_df),
        lambda: rejected.upsert(batch.unusable),
        upserts_df.selectExpr("count_if(not is_known)", "count_if(is_known)").first,
    )
    ingested.upsert(batch.files, file_format=history.file_format)
    return tuple(change_counts)
