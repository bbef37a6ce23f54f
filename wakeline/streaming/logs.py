"""Append-only streams for typed states, alerts and predictions."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions.attention import DEFAULT_THRESHOLDS, Thresholds, is_alert
from wakeline.learning.predictor import PREDICTION_COLUMNS, Predictor
from wakeline.operators.alerts import ASSESSMENT_COLUMNS, score_states
from wakeline.sources.files import join
from wakeline.sources.keyed import KeyedTable, AppendOnlyTable
from wakeline.sources.landing import LandingFolder, stream_landing, get_skipped_files
from wakeline.sources.snapshots import (
    parse_files,
    select_states,
    select_unreadable_files,
)
from wakeline.sources.tables import FILES_PER_BATCH
from wakeline.sources.workspace import materialize
from wakeline.streaming.job import StreamJob, build_append_job, build_foreach_batch_job


def log_landed_states(
    spark: SparkSession,
    raw_dir: str,
    folder: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamJob:
    """Flatten incoming files into the ``states`` table and record invalid ones in ``rejected``.

    Each micro-batch rejects the files it cannot parse. Spark skips empty and misnamed files, so
    the landing folder is scanned for them once each time the job is built.
    """
    states_dir = join(folder, "states")

    def record_rejected(files: DataFrame) -> None:
        KeyedTable(files.sparkSession, join(folder, "rejected"), ["file_name"]).upsert(
            files
        )

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        states = AppendOnlyTable(batch.sparkSession, states_dir)
        # Small files create many tasks, so read them once and compact them into a few large files.
        parsed = materialize(batch.hint("rebalance"))
        if not states.has_batch(batch_id):
            states.add(select_states(parsed), batch_id=batch_id)
        if not select_unreadable_files(parsed).isEmpty():
            record_rejected(select_unreadable_files(parsed))

    record_rejected(get_skipped_files(LandingFolder(spark, raw_dir).listing()))
    landed_files = stream_landing(spark, raw_dir, files_per_batch)
    return build_foreach_batch_job(
        parse_files(landed_files), folder, states_dir, apply_batch
    )


def log_alerts(
    states: DataFrame, folder: str, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> StreamJob:
    """Append an alert for every incoming state with watch or critical status."""
    alerts = score_states(states, thresholds).filter(is_alert())
    columns = [
        "state_id",
        "icao24",
        "last_contact",
        "source_snapshot",
        *ASSESSMENT_COLUMNS,
    ]
    return build_append_job(alerts.select(*columns), folder)


def log_predictions(states: DataFrame, models_dir: str, folder: str) -> StreamJob:
    """Append a prediction from the saved models for every incoming state with a position."""
    predictor = Predictor.load_for_single_states(states.sparkSession, models_dir)
    states_with_position = states.filter(
        "latitude is not null and longitude is not null"
    )
    columns = ["state_id", "icao24", "last_contact", *PREDICTION_COLUMNS]
    return build_append_job(
        predictor.publish(states_with_position).select(*columns), folder
    )
