"""Queries for air traffic summaries and operator alerts."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.learning.zero_shot import classify_narratives
from wakeline.operators import alerts
from wakeline.operators.aircraft import (
    distinct_aircraft,
    first_aircraft,
    latest_windows,
    look_up_tracks,
)
from wakeline.operators.history import newest_snapshot
from wakeline.operators.monitoring import monitor_runs, with_readiness
from wakeline.operators.profiles import count_alerts_by_profile, build_profile_briefings
from wakeline.operators.risk import rank_replies, with_narrative
from wakeline.operators.snapshot_catalog import summarize_snapshots
from wakeline.operators.traffic import count_by_area, approx_distinct_by_hour
from wakeline.plans.ingest import read_history
from wakeline.plans.operations import read_run_records
from wakeline.sources.tables import read_states, read_table


def snapshot_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count rows, aircraft and countries per snapshot, and flag the latest snapshot."""
    return summarize_snapshots(read_states(spark, tables_dir))


def area_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count traffic in each watch area, or report the area's missing bounds."""
    areas = read_table(spark, tables_dir, "watch_areas")
    return count_by_area(read_states(spark, tables_dir), areas)


def approx_traffic_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return approximate distinct counts of aircraft and countries, per hour and overall."""
    return approx_distinct_by_hour(read_states(spark, tables_dir))


def active_aircraft(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the first 250 distinct aircraft per snapshot, as covered by a capped scoring batch."""
    return first_aircraft(read_states(spark, tables_dir))


def aircraft_history_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the full chronological history of each requested aircraft."""
    requested_aircraft = distinct_aircraft(
        read_table(spark, tables_dir, "prediction_requests")
    )
    columns = [
        "state_id",
        "last_contact",
        "latitude",
        "longitude",
        "baro_altitude",
        "on_ground",
    ]
    return look_up_tracks(read_states(spark, tables_dir), requested_aircraft, columns)


def kinematic_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Project each state 90 seconds ahead by dead reckoning."""
    return alerts.with_forecast(read_states(spark, tables_dir)).select(
        "state_id", "forecast_latitude", "forecast_longitude", "forecast_altitude_m"
    )


def attention_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each state's status, score, matched rules and recommended action."""
    scored = alerts.score_states(read_states(spark, tables_dir))
    return scored.select("state_id", *alerts.ASSESSMENT_COLUMNS)


def attention_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the ten highest-scoring alerts in each snapshot."""
    return alerts.build_snapshot_queues(read_states(spark, tables_dir))


def watch_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the first twelve alerts among the last 150 states of each snapshot."""
    return alerts.build_watch_lists(read_states(spark, tables_dir))


def radar_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scale each position to pixel coordinates on its snapshot's radar view."""
    return alerts.scale_to_canvas(read_states(spark, tables_dir))


def flight_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Format the latest snapshot for operators, with assessment, forecast and reason."""
    return alerts.describe_flights(newest_snapshot(read_states(spark, tables_dir)))


def recent_flights(spark: SparkSession, tables_dir: str, limit: int = 150) -> DataFrame:
    """Return ``flight_records`` for the last ``limit`` states of the latest snapshot."""
    latest_snapshot = newest_snapshot(read_states(spark, tables_dir))
    return alerts.describe_flights(alerts.get_latest_states(latest_snapshot, limit))


def operations_briefing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarize the latest snapshot and the health of the latest run in one row."""
    latest_run = with_readiness(
        monitor_runs(read_run_records(spark, tables_dir).latest())
    )
    status, readiness = latest_run.select("status", "label").first() or (None, None)
    latest_snapshot = newest_snapshot(read_states(spark, tables_dir))
    return alerts.build_operator_briefing(latest_snapshot, status, readiness)


def profile_briefings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build each user's briefing on the latest snapshot using their own thresholds."""
    profiles = read_table(spark, tables_dir, "alert_profiles")
    return build_profile_briefings(
        newest_snapshot(read_states(spark, tables_dir)), profiles
    )


def profile_alert_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backtest each user's thresholds on the full history and return the alert rates."""
    profiles = read_table(spark, tables_dir, "alert_profiles")
    return count_alerts_by_profile(read_history(spark, tables_dir), profiles)


def risk_narratives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Describe each aircraft's latest state as input for a text classifier."""
    latest_states = latest_windows(read_states(spark, tables_dir))
    return with_narrative(latest_states).select("icao24", "state_id", "narrative")


def zero_shot_risk_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify each aircraft's narrative into four risk labels using the stored language model."""
    encoded_files = read_table(spark, tables_dir, "risk_model_files")
    model_files = encoded_files.selectExpr(
        "file_name", "unbase64(content_base64) as content"
    )
    return classify_narratives(risk_narratives(spark, tables_dir), model_files)


def risk_label_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank the labels in each logged text classifier response by score."""
    requests = read_table(spark, tables_dir, "prediction_requests")
    replies = (
        requests.filter("risk_reply is not null")
        .select("request_id", "risk_reply")
        .distinct()
    )
    return rank_replies(replies, "risk_reply")
