"""Streaming aggregations whose state is one small row per aircraft or per snapshot."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, max_by, struct

from wakeline.operators.history import filter_identified_aircraft
from wakeline.operators.sequences import TRACK_ORDER
from wakeline.operators.validation import validate_groups
from wakeline.sources.files import join
from wakeline.sources.keyed import KeyedTable
from wakeline.streaming.job import StreamJob, build_foreach_batch_job

LATEST_COLUMNS = (
    "state_id",
    "last_contact",
    "callsign",
    "latitude",
    "longitude",
    "baro_altitude",
    "velocity",
    "on_ground",
)


def maintain_latest_states(states: DataFrame, folder: str) -> StreamJob:
    """Maintain the latest state per aircraft; older, late states only increment ``reports``."""
    latest = max_by(struct(*LATEST_COLUMNS), struct(*TRACK_ORDER))
    per_aircraft = (
        filter_identified_aircraft(states)
        .filter("last_contact is not null")
        .groupBy("icao24")
        .agg(latest.alias("latest"), count("*").alias("reports"))
        .select("icao24", "latest.*", "reports")
    )
    return _build_upsert_job(per_aircraft, folder, ["icao24"])


def maintain_check_results(states: DataFrame, folder: str) -> StreamJob:
    """Maintain the column validation results for each snapshot."""
    keys = ["source_snapshot", "check_rule", "column_name"]
    return _build_upsert_job(validate_groups(states, keys[0]), folder, keys)


def _build_upsert_job(
    updates: DataFrame, folder: str, keys: Sequence[str]
) -> StreamJob:
    """Build a job that upserts the aggregates updated by each micro-batch."""
    table_dir = join(folder, "table")

    def apply_batch(batch: DataFrame, _batch_id: int) -> None:
        KeyedTable(batch.sparkSession, table_dir, keys).upsert(batch)

    return build_foreach_batch_job(updates, folder, table_dir, apply_batch)
