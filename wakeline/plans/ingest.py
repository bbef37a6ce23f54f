"""Queries that ingest raw snapshots and CSV archives and build the state history."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros

from wakeline.functions.literals import create_local_df
from wakeline.jobs.chain import run_pipeline
from wakeline.jobs.ingest import decide_fallbacks, land_area
from wakeline.jobs.preprocess import (
    Processed,
    export_csv,
    preprocess,
    refresh_history,
    upsert_history,
)
from wakeline.operators.balance import spread
from wakeline.operators.history import (
    build_history,
    deduplicate_by_content,
    with_history_position,
)
from wakeline.operators.ordering import number_rows
from wakeline.schema import STATE_COLUMNS
from wakeline.settings import Settings
from wakeline.sources.csv_archive import check_headers, parse_typed_records
from wakeline.sources.landing import LandingTable, restore_files
from wakeline.sources.snapshots import audit_files, flatten_files
from wakeline.sources.stored_history import StoredHistory
from wakeline.sources.tables import read_states, read_table
from wakeline.sources.workspace import new_scratch_path


def read_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the state vectors and deduplicate them, keeping the latest record of each state."""
    return build_history(read_states(spark, tables_dir))


def restore_landing_folder(spark: SparkSession, tables_dir: str) -> str:
    """Restore the raw snapshots as files in a new landing directory and return its path."""
    landing_dir = new_scratch_path(spark, "raw")
    restore_files(read_table(spark, tables_dir, "raw_snapshots"), landing_dir)
    return landing_dir


def ingest_area_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one raw JSON file per snapshot, filtered to the home area, and summarise each file."""
    landed_df = land_area(
        read_states(spark, tables_dir), new_scratch_path(spark, "raw")
    )
    return landed_df.drop("feed_differs")


def fetch_fallback_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Determine whether each run fetched data, can fall back to a cached file, or must stop."""
    runs_df = read_table(spark, tables_dir, "job_runs")
    return decide_fallbacks(runs_df, read_table(spark, tables_dir, "raw_snapshots"))


def snapshot_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify each landed file and count its malformed entries before processing."""
    return audit_files(spread(read_table(spark, tables_dir, "raw_snapshots")))


def flatten_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten the raw snapshots into one typed row per state, including duplicates."""
    return flatten_files(spread(read_table(spark, tables_dir, "raw_snapshots")))


def preprocess_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the snapshot and history tables from the landing directory and return the history."""
    raw_dir = restore_landing_folder(spark, tables_dir)
    return preprocess(
        spark, raw_dir, new_scratch_path(spark, "processed")
    ).history.states()


def scheduled_history_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Simulate five incremental runs that each load only new files or stop on stale input.

    Four runs start when 25%, 50%, 75% and 100% of the files have landed. Another starts one day
    after the first.
    """
    landing = LandingTable(read_table(spark, tables_dir, "raw_snapshots"))
    quartiles = _landing_quartiles(landing.listing())
    start_times = sorted(
        quartiles + [first + timedelta(days=1) for first in quartiles[:1]]
    )
    processed_dir = new_scratch_path(spark, "processed")
    rows = []
    for run_no, started_at in enumerate(start_times, start=1):
        freshness, load_stats = refresh_history(landing, processed_dir, started_at)
        history = Processed.open(spark, processed_dir).history
        history_count = history.read().count() if history.exists else 0
        rows.append(
            (run_no, started_at.isoformat(), *freshness, *load_stats, history_count)
        )
    schema = """run_no int, started_at timestamp, decision string, cached_file string,
                age_hours double, new_files bigint, rejected_files bigint, new_states bigint,
                inserted bigint, replaced bigint, history_rows bigint"""
    return create_local_df(spark, rows, schema)


def history_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the history, upsert the landed snapshots, and return each state's merge outcome."""
    history_dir = new_scratch_path(spark, "history")
    StoredHistory(spark, history_dir).overwrite(read_history(spark, tables_dir))
    merged_df = upsert_history(
        build_history(flatten_snapshots(spark, tables_dir)), history_dir
    )
    return merged_df.select(
        "icao24",
        "last_contact",
        "time_position",
        "outcome",
        "source_snapshot",
        "callsign",
        "latitude",
        "longitude",
        "baro_altitude",
        "velocity",
        "on_ground",
    )


def history_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the deduplicated history with row numbers in chronological order."""
    columns = [*STATE_COLUMNS, "source_snapshot"]
    numbered_df = with_history_position(
        read_history(spark, tables_dir).select("state_id", *columns)
    )
    return numbered_df.select("state_id", "history_pos", *columns)


def distinct_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate states by content, counting the copies and source snapshots of each."""
    return deduplicate_by_content(read_states(spark, tables_dir))


def history_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the history to CSV and read it back. The round trip is lossless."""
    return export_csv(
        read_history(spark, tables_dir), new_scratch_path(spark, "export")
    )


def normalize_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse all archived CSV files into typed records, mapping columns by header name."""
    return parse_typed_records(spread(read_table(spark, tables_dir, "csv_exports")))


def export_schema_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check each archived file's header for required columns and feature columns."""
    return check_headers(read_table(spark, tables_dir, "csv_exports"))


def end_to_end_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the full pipeline from scratch on the landed files and return one row per stage."""
    raw_dir = restore_landing_folder(spark, tables_dir)
    return run_pipeline(
        spark, Settings(raw_dir=raw_dir, work_dir=new_scratch_path(spark, "work"))
    )


def _landing_quartiles(listing_df: DataFrame) -> list[datetime]:
    numbered_df, file_count = number_rows(
        listing_df, ["modified_at", "file_name"], "place"
    )
    ranks = [-(-file_count * quartile // 4) for quartile in range(1, 5)]
    quartiles_df = numbered_df.filter(col("place").isin(ranks))
    micros_by_rank = dict(
        quartiles_df.select("place", unix_micros("modified_at")).collect()
    )
    epoch = datetime.fromtimestamp(0, UTC)
    return [
        epoch + timedelta(microseconds=micros_by_rank[rank])
        for rank in ranks
        if file_count
    ]
