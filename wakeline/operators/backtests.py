"""Backtest baseline predictors and alert rules against each sequence's next observed state."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    percentile_approx,
)

from wakeline.functions.geo import great_circle_m, has_forecast_inputs
from wakeline.operators.alerts import score_states, with_forecast
from wakeline.operators.evaluation import compute_position_metrics
from wakeline.operators.profiling import SKETCH_ACCURACY


def evaluate_baseline_predictors(sequences: DataFrame) -> DataFrame:
    """Compute exact error metrics for ``last_position`` and, where available, ``kinematic``."""
    predictions = with_forecast(sequences).selectExpr(
        "*",
        """stack(2, 'last_position', latitude, longitude,
                    'kinematic', forecast_latitude, forecast_longitude)
           as (predictor, predicted_latitude, predicted_longitude)""",
    )
    non_null = predictions.filter("predicted_latitude is not null")
    return compute_position_metrics(non_null, ["predictor"], few_keys=True).drop(
        "baseline_mae_distance_m"
    )


def approx_dead_reckoning_errors(sequences: DataFrame, key: str) -> DataFrame:
    """Summarize dead-reckoning errors per key, using approximate quantiles to avoid a sort."""
    errors = with_forecast(sequences.filter(has_forecast_inputs())).select(
        key, great_circle_m("forecast_", "target_").alias("error_m")
    )
    quantiles = percentile_approx("error_m", [0.5, 0.95], SKETCH_ACCURACY)
    return errors.groupBy(key).agg(
        count("*").alias("sequences"),
        avg("error_m").alias("mae_distance_m"),
        quantiles[0].alias("median_distance_m"),
        quantiles[1].alias("p95_distance_m"),
    )


def summarize_outcomes_by_rules(sequences: DataFrame) -> DataFrame:
    """Compute how often the next state is on the ground, per status and set of matched rules."""
    return (
        score_states(sequences)
        .groupBy("status", array_join("matched_settings", ",").alias("matched_rules"))
        .agg(
            count("*").alias("sequences"),
            count_distinct("icao24").alias("aircraft"),
            count_if("target_on_ground").alias("next_on_ground"),
        )
        .withColumn("ground_rate", col("next_on_ground") / col("sequences"))
    )
