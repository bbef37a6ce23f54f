"""Queries that evaluate alert rules and logged predictions against observed outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from wakeline.operators import backtests, prediction_log
from wakeline.operators.aircraft import distinct_aircraft
from wakeline.operators.evaluation import (
    DEFAULT_THRESHOLD,
    compute_confusion_metrics,
    compute_position_metrics,
    sweep_thresholds,
)
from wakeline.operators.sequences import build_sequences
from wakeline.plans.ingest import read_history
from wakeline.plans.sequences import read_sequences
from wakeline.schema import FEATURES
from wakeline.sources.tables import read_states, read_table


def baseline_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute error metrics for the two untrained baselines: last position and dead reckoning."""
    return backtests.evaluate_baseline_predictors(read_sequences(spark, tables_dir))


def approx_error_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the mean and the approximate median and p95 of dead-reckoning error per country."""
    history = read_history(spark, tables_dir)
    sequences = build_sequences(history, features=[*FEATURES, "origin_country"])
    return backtests.approx_dead_reckoning_errors(sequences, "origin_country")


def alert_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute how often the next state is on the ground for each combination of matched rules."""
    return backtests.summarize_outcomes_by_rules(read_sequences(spark, tables_dir))


def stored_prediction_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute position error metrics for each model version's logged predictions."""
    renames = {
        "next_latitude": "predicted_latitude",
        "next_longitude": "predicted_longitude",
    }
    labeled = _read_predictions_with_outcomes(spark, tables_dir, *renames).dropna(
        subset=list(renames)
    )
    metrics = compute_position_metrics(
        labeled.withColumnsRenamed(renames), ["model_version"]
    )
    return metrics.withColumnRenamed("sequences", "predictions")


def on_ground_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the confusion matrix and its metrics per model version at the logged thresholds."""
    threshold = coalesce("next_on_ground_threshold", lit(DEFAULT_THRESHOLD))
    return compute_confusion_metrics(
        _read_on_ground_probabilities(spark, tables_dir), ["model_version"], threshold
    )


def threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Evaluate 19 decision thresholds per model version and flag the best one."""
    return sweep_thresholds(
        _read_on_ground_probabilities(spark, tables_dir), ["model_version"]
    )


def shadow_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each logged prediction with the dead-reckoning forecast from the same state."""
    predictions = _read_predictions(
        spark, tables_dir, "next_latitude", "next_longitude"
    )
    results = prediction_log.run_shadow_test(
        predictions, read_states(spark, tables_dir)
    )
    return results.select(
        "prediction_id", "model_version", "state_id", "distance_m", "status"
    )


def batch_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each logged batch's size and its count of active aircraft without a prediction."""
    log = read_table(spark, tables_dir, "stored_predictions")
    return prediction_log.summarize_batches(log, read_states(spark, tables_dir))


def serve_prediction_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve requests from the model service, falling back to the latest batch at request time."""
    requests = read_table(spark, tables_dir, "prediction_requests")
    log = read_table(spark, tables_dir, "stored_predictions")
    return prediction_log.resolve_requests(requests, log)


def latest_batch_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Look up the latest batch's prediction for each requested aircraft."""
    requested_aircraft = distinct_aircraft(
        read_table(spark, tables_dir, "prediction_requests")
    )
    log = read_table(spark, tables_dir, "stored_predictions")
    return prediction_log.look_up_latest_batch(requested_aircraft, log)


def _read_predictions(
    spark: SparkSession, tables_dir: str, *estimates: str
) -> DataFrame:
    log = read_table(spark, tables_dir, "stored_predictions")
    return prediction_log.deduplicate_predictions(
        log, "state_id", "model_version", *estimates
    )


def _read_predictions_with_outcomes(
    spark: SparkSession, tables_dir: str, *estimates: str
) -> DataFrame:
    predictions = _read_predictions(spark, tables_dir, *estimates)
    return prediction_log.with_outcomes(predictions, read_sequences(spark, tables_dir))


def _read_on_ground_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    estimates = ("next_on_ground_probability", "next_on_ground_threshold")
    labeled = _read_predictions_with_outcomes(spark, tables_dir, *estimates)
    return labeled.withColumnRenamed(estimates[0], "probability").filter(
        "probability is not null"
    )
