"""Operator queries and commands for one deployment, backed by its pipeline's work directory."""

import time
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from wakeline.functions.literals import create_local_df
from wakeline.functions.text import display_name
from wakeline.jobs.chain import Chain
from wakeline.jobs.registry import ModelRegistry
from wakeline.jobs.reports import OWN_SITE_ID
from wakeline.learning.predictor import ESSENTIAL_FILES, PREDICTION_COLUMNS, Predictor
from wakeline.learning.serving import predict_with_decision_support
from wakeline.operators.aircraft import distinct_aircraft
from wakeline.operators.alerts import build_operator_briefing, describe_flights
from wakeline.operators.history import with_state_id
from wakeline.operators.monitoring import explain_gates, monitor_runs, with_readiness
from wakeline.schema import TABLE_SCHEMAS
from wakeline.sources.files import join


def briefing(pipeline: Chain) -> DataFrame:
    """Build the briefing for the latest processed snapshot, including current deployment health."""
    monitoring_df = monitor_runs(
        pipeline.records(), pipeline.settings.monitor, ESSENTIAL_FILES
    )
    status, readiness = with_readiness(monitoring_df).select("status", "label").first()
    return build_operator_briefing(
        _read_latest_snapshot(pipeline),
        status,
        readiness,
        pipeline.settings.alerts.thresholds,
    )


def flights(pipeline: Chain) -> DataFrame:
    """Return the states of the latest processed snapshot, by descending attention score."""
    flights_df = describe_flights(
        _read_latest_snapshot(pipeline), pipeline.settings.alerts.thresholds
    )
    return flights_df.orderBy(desc("attention_score"), "state_id")


def gates(pipeline: Chain) -> DataFrame:
    """Return the current status and reason for each of the six quality gates."""
    gates_df = explain_gates(
        pipeline.records(), pipeline.settings.monitor, ESSENTIAL_FILES
    )
    return gates_df.select("gate", "status", "message")


def predictions(pipeline: Chain, aircraft_ids: list[str]) -> DataFrame:
    """Compute a prediction, rule-based status and shadow test for each of a few aircraft."""
    aircraft_df = distinct_aircraft(
        create_local_df(pipeline.spark, zip(aircraft_ids), "icao24 string")
    )
    history_df = with_state_id(pipeline.processed().history.states())
    predictor = Predictor.load(pipeline.spark, pipeline.folder.models)
    return predict_with_decision_support(
        aircraft_df, history_df, predictor, pipeline.settings.alerts.thresholds
    ).select(
        "icao24",
        display_name().alias("callsign"),
        "outcome",
        "status",
        "recommended_action",
        *PREDICTION_COLUMNS,
        "shadow_distance_m",
        "shadow_status",
    )


def set_stage(
    pipeline: Chain, model_key: str, stage: str, note: str | None = None
) -> DataFrame:
    """Transition one of the deployment's models to a lifecycle stage and return the registry."""
    now = datetime.now(UTC)
    change = (time.time_ns(), OWN_SITE_ID, model_key, stage, note, now.isoformat())
    registry = ModelRegistry(
        pipeline.spark, join(pipeline.settings.work_dir, "registry")
    )
    return registry.apply(
        create_local_df(pipeline.spark, [change], TABLE_SCHEMAS["stage_changes"])
    )


def _read_latest_snapshot(pipeline: Chain) -> DataFrame:
    """Read the latest snapshot, using file position (unique within a snapshot) as ``state_id``."""
    return pipeline.processed().newest_snapshot().withColumnRenamed("pos", "state_id")
