"""Audit the prediction log and serve fallback predictions from it when the model is unavailable."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit

from wakeline.functions.text import normalize_aircraft_id
from wakeline.operators.alerts import with_forecast
from wakeline.operators.balance import join_lookup
from wakeline.operators.evaluation import shadow_distance, shadow_status
from wakeline.operators.history import filter_identified_aircraft
from wakeline.operators.ordering import asof_join_running_max, latest_per_key

PREDICTION_COLUMNS = ("next_latitude", "next_longitude", "next_on_ground_probability")
ONLINE_PATTERN = "online_model_as_a_service"
FALLBACK_PATTERN = "batch_offline_fallback"


def deduplicate_predictions(log_df: DataFrame, *columns: str) -> DataFrame:
    """Select ``prediction_id`` and the given columns, dropping duplicate rows."""
    return log_df.select("prediction_id", *columns).distinct()


def with_outcomes(predictions: DataFrame, sequences: DataFrame) -> DataFrame:
    """Join predictions to their observed outcomes on ``state_id``, dropping unmatched rows."""
    return predictions.join(sequences.drop("icao24"), "state_id")


def forecast_positions(states: DataFrame) -> DataFrame:
    """Return each state's dead-reckoning position, the baseline for shadow testing."""
    return with_forecast(states).select(
        "state_id", "forecast_latitude", "forecast_longitude"
    )


def with_shadow_test(predictions: DataFrame) -> DataFrame:
    """Add ``distance_m`` and ``status`` to predictions already joined to their state's forecast."""
    distance_df = predictions.withColumn("distance_m", shadow_distance())
    return distance_df.withColumn("status", shadow_status("distance_m"))


def run_shadow_test(predictions: DataFrame, states: DataFrame) -> DataFrame:
    """Compare each prediction with the dead-reckoning forecast for its state, if available."""
    # Salt the join key so predictions with a null state_id do not all shuffle to one task.
    salted_df = predictions.withColumn("_apart", coalesce("state_id", "prediction_id"))
    forecasts = forecast_positions(states).withColumn("_apart", col("state_id"))
    return with_shadow_test(
        salted_df.join(forecasts, ["state_id", "_apart"], "left")
    ).drop("_apart")


def summarize_batches(log_df: DataFrame, states: DataFrame) -> DataFrame:
    """Return each batch's size, generation time and counts of active and skipped aircraft."""
    predictions = deduplicate_predictions(
        log_df, "source_snapshot", "icao24", "generated_at"
    )
    active_df = filter_identified_aircraft(states).select(
        "source_snapshot", "icao24", lit(True).alias("active")
    )
    return (
        predictions.unionByName(active_df, allowMissingColumns=True)
        .groupBy("source_snapshot", "icao24")
        .agg(
            F.max("generated_at").alias("generated_at"),
            count("prediction_id").alias("made"),
            F.max("active").alias("active"),
        )
        .groupBy("source_snapshot")
        .agg(
            F.max("generated_at").alias("generated_at"),
            F.sum("made").alias("predictions"),
            count_if("active").alias("active_aircraft"),
            expr("count_if(active and made = 0) as skipped_count"),
        )
        .filter("predictions > 0")
    )


def look_up_latest_batch(aircraft: DataFrame, log_df: DataFrame) -> DataFrame:
    """Look up each aircraft's prediction in the latest batch, returning nulls if it has none."""
    latest_batch = log_df.filter(
        col("generated_at") == log_df.agg(F.max("generated_at")).scalar()
    )
    predictions = latest_batch.select(
        "icao24", "prediction_id", "generated_at", "model_version", *PREDICTION_COLUMNS
    )
    return aircraft.join(
        latest_per_key(predictions, ["icao24"], ["prediction_id"]), "icao24", "left"
    )


def resolve_requests(requests: DataFrame, log_df: DataFrame) -> DataFrame:
    """Resolve requests from the service reply, falling back to the latest batch as of request time."""
    normalized_requests = requests.select(
        "request_id",
        "requested_at",
        normalize_aircraft_id().alias("icao24"),
        "service_reply",
    )
    online_responses = (
        normalized_requests.filter("service_reply is not null")
        .select(
            "request_id",
            "icao24",
            lit(ONLINE_PATTERN).alias("pattern"),
            "service_reply.*",
        )
        .distinct()
    )
    failed_requests = (
        normalized_requests.filter("service_reply is null")
        .drop("service_reply")
        .distinct()
    )
    batch_times = log_df.select("generated_at").distinct()
    asof_df = asof_join_running_max(
        failed_requests, "requested_at", batch_times, "generated_at", "generated_at"
    )
    join_keys = ["generated_at", "icao24"]
    predictions = log_df.filter("generated_at is not null").select(
        *join_keys, "prediction_id", *PREDICTION_COLUMNS
    )
    requested_predictions = predictions.join(
        asof_df.select(join_keys).distinct(), join_keys, "left_semi"
    )
    latest_predictions = latest_per_key(
        requested_predictions, join_keys, ["prediction_id"]
    )
    fallback_responses = join_lookup(
        asof_df, latest_predictions, join_keys, "left"
    ).selectExpr(
        "request_id",
        "icao24",
        f"if(prediction_id is null, 'unserved', '{FALLBACK_PATTERN}') as pattern",
        "prediction_id",
        *PREDICTION_COLUMNS,
    )
    return fallback_responses.unionByName(online_responses, allowMissingColumns=True)
