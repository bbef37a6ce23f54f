"""Score aircraft states and build the alert queues, watch lists and briefings for operators."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    count,
    desc,
    expr,
    format_string,
    least,
    lit,
    struct,
    transform,
    when,
)

from wakeline.functions import attention
from wakeline.functions.attention import (
    DEFAULT_THRESHOLDS,
    Thresholds,
    alert_counts,
    is_alert,
)
from wakeline.functions.geo import dead_reckoning, has_forecast_inputs
from wakeline.functions.literals import complex_literal
from wakeline.functions.text import display_name
from wakeline.operators.balance import join_lookup
from wakeline.operators.ordering import collect_limited_rows, top_n_per_key

QUEUE_LENGTH = 10
TRAFFIC_LIST_LENGTH = 80
WATCH_LIST_WINDOW = 150
WATCH_LIST_LENGTH = 12
ASSESSMENT_COLUMNS = (
    "status",
    "attention_score",
    "matched_settings",
    "recommended_action",
)

# Radar canvas axes: (coordinate column, pixel position of its minimum, signed length in pixels).
_CANVAS_AXES = {"x": ("longitude", 40, 820), "y": ("latitude", 480, -440)}
_MIN_SPAN_DEGREES = 0.001

_RULE_DESCRIPTIONS = {
    "low_altitude_m": "low altitude at speed",
    "descent_rate_ms": "steep descent near the ground",
    "unstable_vertical_rate_ms": "unstable vertical rate",
    "high_velocity_ms": "high velocity",
    "forecast_low_altitude": "low forecast altitude",
}
_PRIORITY_REASONS = {
    "missing-data": "there is no flight data to assess",
    "critical": "at least one is in a critical state",
    "elevated": "at least one needs watching",
    "stale-data": "none needs attention, but monitoring has warnings",
    "nominal": "all are within limits",
}


def score_states(
    states: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add the ``ASSESSMENT_COLUMNS``. Each threshold can be a number or a column of ``states``."""
    rules = attention.matched_rules(thresholds)
    return (
        states.withColumns(
            {
                "attention_score": attention.attention_score(rules),
                "matched_settings": attention.matched_settings(rules),
            }
        )
        .withColumn(
            "status", attention.attention_status(col("attention_score"), thresholds)
        )
        .withColumn("recommended_action", attention.recommended_action(col("status")))
    )


def with_forecast(states: DataFrame) -> DataFrame:
    """Add ``forecast_latitude``, ``forecast_longitude`` and ``forecast_altitude_m``."""
    forecast = dead_reckoning()._asdict()
    return states.withColumns(
        {f"forecast_{name}": value for name, value in forecast.items()}
    )


def describe_flights(
    states: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Build the operator's flight table with display name, assessment, forecast and reason."""
    forecast = struct(
        *[value.alias(name) for name, value in dead_reckoning()._asdict().items()]
    )
    return score_states(states, thresholds).select(
        "state_id",
        "icao24",
        display_name().alias("callsign"),
        "origin_country",
        "latitude",
        "longitude",
        "baro_altitude",
        "velocity",
        "on_ground",
        *ASSESSMENT_COLUMNS,
        when(has_forecast_inputs(), forecast).alias("forecast"),
        _status_reason().alias("reason"),
    )


def get_top_alerts(alerts: DataFrame, key: str, limit: int = QUEUE_LENGTH) -> DataFrame:
    """Return the highest-scoring alerts per key, with their rank in ``queue_pos``."""
    return top_n_per_key(
        alerts, [key], [desc("attention_score"), "state_id"], limit, "queue_pos"
    )


def build_snapshot_queues(states: DataFrame, limit: int = QUEUE_LENGTH) -> DataFrame:
    """Return each snapshot's top alerts along with its total alert counts."""
    alerts = score_states(states).filter(is_alert())
    queue = get_top_alerts(alerts, "source_snapshot", limit).select(
        "source_snapshot",
        "queue_pos",
        "state_id",
        "icao24",
        "status",
        "attention_score",
    )
    return queue.join(
        alerts.groupBy("source_snapshot").agg(*alert_counts()), "source_snapshot"
    )


def get_latest_states(states: DataFrame, limit: int = WATCH_LIST_WINDOW) -> DataFrame:
    """Return the last ``limit`` states of each snapshot by ``state_id``."""
    newest_first = [desc("state_id")]
    return top_n_per_key(
        states, ["source_snapshot"], newest_first, limit, "_place"
    ).drop("_place")


def build_watch_lists(
    states: DataFrame,
    window_size: int = WATCH_LIST_WINDOW,
    limit: int = WATCH_LIST_LENGTH,
) -> DataFrame:
    """Return the first ``limit`` alerts among each snapshot's latest states, by arrival order."""
    alerts = score_states(get_latest_states(states, window_size)).filter(is_alert())
    with_counts = alerts.withColumn(
        "watch_count", count("*").over(Window.partitionBy("source_snapshot"))
    )
    return top_n_per_key(
        with_counts, ["source_snapshot"], ["state_id"], limit, "list_pos"
    ).select(
        "source_snapshot",
        "list_pos",
        "state_id",
        display_name().alias("display_name"),
        "status",
        "watch_count",
    )


def scale_to_canvas(states: DataFrame) -> DataFrame:
    """Min-max scale each snapshot's positions to radar canvas pixels, with north at the top."""
    points = states.filter("longitude is not null and latitude is not null").select(
        "state_id", "source_snapshot", "longitude", "latitude"
    )
    extent_aggs, pixel_exprs = [], []
    for axis, (coordinate, origin, length) in _CANVAS_AXES.items():
        span = f"greatest(max({coordinate}) - min({coordinate}), {_MIN_SPAN_DEGREES}D)"
        extent_aggs += [
            F.min(coordinate).alias(f"{axis}_min"),
            expr(span).alias(f"{axis}_span"),
        ]
        pixel_exprs.append(
            f"{origin} + {length} * (({coordinate} - {axis}_min) / {axis}_span) {axis}"
        )
    snapshot_extents = points.groupBy("source_snapshot").agg(*extent_aggs)
    return join_lookup(points, snapshot_extents, ["source_snapshot"]).selectExpr(
        "state_id", "source_snapshot", *pixel_exprs
    )


def build_operator_briefing(
    snapshot: DataFrame,
    monitoring_status: str | None,
    readiness: str | None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Summarize a snapshot in one row: counts, queue, ranked traffic, priority and briefing."""
    scored = score_states(snapshot, thresholds)
    sort_keys = ["calm", "state_id"]
    ranked = scored.select((-col("attention_score")).alias("calm"), "state_id")
    traffic = collect_limited_rows(
        ranked.orderBy(*sort_keys).limit(TRAFFIC_LIST_LENGTH), sort_keys
    )
    # Alerts always score higher than other states, so the queue is a prefix of the traffic list.
    queue = F.slice(
        "traffic", 1, least("attention_count", lit(QUEUE_LENGTH)).cast("int")
    )
    fallback = when(col("monitoring_status") == "warn", "stale-data").otherwise(
        "nominal"
    )
    priority = when(col("aircraft_count") == 0, "missing-data").otherwise(
        attention.traffic_priority(otherwise=fallback)
    )
    briefing_text = format_string(
        "The snapshot has %d aircraft; priority is %s because %s.",
        "aircraft_count",
        "priority",
        complex_literal(_PRIORITY_REASONS, "map<string,string>")[col("priority")],
    )
    return (
        scored.agg(
            F.max("source_snapshot").alias("source_snapshot"),
            count("*").alias("aircraft_count"),
            *alert_counts(),
        )
        .withColumn("traffic", traffic.select("entries.state_id").scalar())
        .select(
            "source_snapshot",
            "aircraft_count",
            "attention_count",
            "critical_count",
            queue.alias("attention_queue"),
            "traffic",
            lit(monitoring_status).cast("string").alias("monitoring_status"),
            lit(readiness).cast("string").alias("readiness"),
        )
        .withColumn("priority", priority)
        .withColumn("briefing", briefing_text)
    )


def _status_reason() -> Column:
    descriptions = complex_literal(_RULE_DESCRIPTIONS, "map<string,string>")
    matches = array_join(
        transform("matched_settings", lambda rule: descriptions[rule]), ", "
    )
    return (
        when(col("status") == "ground", "The aircraft is on the ground.")
        .when(array_size("matched_settings") == 0, "The aircraft is within limits.")
        .otherwise(format_string("The aircraft shows %s.", matches))
    )
