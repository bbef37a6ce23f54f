"""Column names and types shared by all stages. The library never uses schema inference."""

from collections.abc import Mapping

# Fields of a state array in a raw snapshot, in feed order.
STATE_TYPES = {
    "icao24": "string",
    "callsign": "string",
    "origin_country": "string",
    "time_position": "bigint",
    "last_contact": "bigint",
    "longitude": "double",
    "latitude": "double",
    "baro_altitude": "double",
    "on_ground": "boolean",
    "velocity": "double",
    "true_track": "double",
    "vertical_rate": "double",
    "sensors": "array<int>",
    "geo_altitude": "double",
    "squawk": "string",
    "spi": "boolean",
    "position_source": "int",
}
HISTORY_TYPES = STATE_TYPES | {
    "snapshot_time": "bigint",
    "snapshot_time_utc": "timestamp",
    "source_snapshot": "string",
    "event_time_utc": "timestamp",
}
STATE_COLUMNS = tuple(STATE_TYPES)
HISTORY_COLUMNS = tuple(HISTORY_TYPES)
TIMESTAMP_COLUMNS = ("snapshot_time_utc", "event_time_utc")

# Deduplication key: rows that match on these columns represent the same state.
HISTORY_KEY = ("last_contact", "icao24", "time_position")

MEASURES = (
    "longitude",
    "latitude",
    "baro_altitude",
    "velocity",
    "true_track",
    "vertical_rate",
    "geo_altitude",
)
FLAGS = ("on_ground", "spi")
CATEGORIES = ("origin_country", *FLAGS, "position_source")
FEATURES = (*MEASURES, *FLAGS, "position_source")
TRACK_COLUMNS = ("icao24", "last_contact", "latitude", "longitude", "on_ground")

# Keys that identify the two models in reports, model directories and the registry.
TRAJECTORY_MODEL = "trajectory_lstm"
ON_GROUND_MODEL = "on_ground_lstm"
MODEL_KEYS = (TRAJECTORY_MODEL, ON_GROUND_MODEL)


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Format a mapping of column names to types as a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())


_PREDICTION_COLUMNS_DDL = (
    "next_latitude double, next_longitude double, next_on_ground_probability double"
)

TABLE_SCHEMAS = {
    "state_vectors": to_ddl(
        {"state_id": "bigint"}
        | HISTORY_TYPES
        | dict.fromkeys(TIMESTAMP_COLUMNS, "string")
    ),
    "raw_snapshots": "file_name string, modified_at timestamp, payload string",
    "csv_exports": "export_id bigint, exported_at timestamp, content string",
    "stored_predictions": (
        "prediction_id bigint, state_id bigint, icao24 string, source_snapshot string, "
        f"generated_at timestamp, model_version int, {_PREDICTION_COLUMNS_DDL}, next_on_ground_threshold double"
    ),
    "prediction_requests": (
        "request_id bigint, requested_at timestamp, icao24 string, "
        f"service_reply struct<{_PREDICTION_COLUMNS_DDL}>, risk_reply string"
    ),
    "job_runs": (
        "run_id bigint, site_id bigint, started_at timestamp, fetch_ok boolean, "
        "snapshot_written_at timestamp"
    ),
    "stage_reports": "run_id bigint, kind string, body string",
    "model_artifacts": "run_id bigint, name string, size_bytes bigint, updated_at timestamp",
    "stage_changes": (
        "change_id bigint, site_id bigint, model_key string, stage string, note string, "
        "updated_at timestamp"
    ),
    "alert_profiles": (
        "profile_id bigint, low_altitude_m double, descent_rate_ms double, "
        "unstable_vertical_rate_ms double, high_velocity_ms double, attention_threshold int, "
        "critical_threshold int"
    ),
    "risk_model_files": "file_name string, content_base64 string",
    "watch_areas": (
        "area_id bigint, area_name string, lamin double, lomin double, lamax double, lomax double"
    ),
}
