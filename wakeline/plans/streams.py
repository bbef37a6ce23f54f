"""Streaming jobs. Each starts from scratch and runs until all available input is processed."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.plans.ingest import restore_landing_folder
from wakeline.plans.models import saved_models
from wakeline.schema import STATE_COLUMNS
from wakeline.sources.tables import stream_table
from wakeline.sources.workspace import new_scratch_path
from wakeline.streaming.aggregates import maintain_check_results, maintain_latest_states
from wakeline.streaming.history import maintain_history, maintain_pairs
from wakeline.streaming.logs import log_alerts, log_landed_states, log_predictions
from wakeline.streaming.shadow import maintain_shadow_results
from wakeline.streaming.windows import maintain_segments, maintain_traffic_windows


def stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest raw files into an append-only log of typed states as they arrive."""
    return log_landed_states(
        spark, restore_landing_folder(spark, tables_dir), _folder(spark)
    ).drain()


def stream_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain the deduplicated history, upserting revised states."""
    history = maintain_history(_states(spark, tables_dir), _folder(spark)).drain()
    return history.select("state_id", *STATE_COLUMNS, "source_snapshot")


def stream_latest_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain the latest state of each aircraft."""
    return maintain_latest_states(_states(spark, tables_dir), _folder(spark)).drain()


def stream_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emit an alert for each state with watch or critical status."""
    return log_alerts(_states(spark, tables_dir), _folder(spark)).drain()


def stream_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain consecutive state pairs, updating them as late or revised states arrive."""
    return maintain_pairs(_states(spark, tables_dir), _folder(spark)).drain()


def stream_traffic_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate traffic and alerts in five-minute tumbling event-time windows."""
    return maintain_traffic_windows(_states(spark, tables_dir), _folder(spark)).drain()


def stream_track_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessionize each aircraft's states into segments of continuous contact."""
    return maintain_segments(_states(spark, tables_dir), _folder(spark)).drain()


def stream_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain column validation results for each snapshot."""
    return maintain_check_results(_states(spark, tables_dir), _folder(spark)).drain()


def stream_shadow_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join predictions to states and aggregate shadow-test results by batch and model version."""
    predictions = stream_table(spark, tables_dir, "stored_predictions")
    return maintain_shadow_results(
        predictions, _states(spark, tables_dir), _folder(spark)
    ).drain()


def stream_model_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Use the saved models to score each state that has a position."""
    models_dir = saved_models(spark, tables_dir)
    return log_predictions(
        _states(spark, tables_dir), models_dir, _folder(spark)
    ).drain()


def _states(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_table(spark, tables_dir, "state_vectors")


def _folder(spark: SparkSession) -> str:
    return new_scratch_path(spark, "stream")
