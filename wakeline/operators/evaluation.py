"""Model-agnostic evaluation metrics for predictions.

Position metrics require the state's current position and the ``predicted_*`` and ``target_*``
columns. On-ground classification metrics require ``probability`` and ``target_on_ground``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, when

from wakeline.functions.geo import great_circle_m
from wakeline.operators.distributions import describe
from wakeline.sources.workspace import materialize

DEFAULT_THRESHOLD = 0.5
# Candidate thresholds are the multiples of 1 / THRESHOLD_STEPS strictly between 0 and 1.
THRESHOLD_STEPS = 20
ALIGNMENT_TOLERANCE_M = 5000

DISTANCE_METRICS = (
    "mae_distance_m",
    "median_distance_m",
    "p95_distance_m",
    "rmse_distance_m",
)
AXIS_METRICS = ("mae_latitude", "mae_longitude", "rmse_latitude", "rmse_longitude")
AXES = ("latitude", "longitude")
_F1 = """coalesce(try_divide(
    2 * true_positives, 2 * true_positives + false_positives + false_negatives), 0)"""


def with_errors(df: DataFrame) -> DataFrame:
    """Add the prediction's ``error_m`` and the no-movement baseline's ``baseline_error_m``."""
    return df.withColumns(
        {
            "error_m": great_circle_m("predicted_", "target_"),
            "baseline_error_m": great_circle_m("", "target_"),
        }
    )


def skill_score() -> Column:
    """Return the relative reduction in mean distance error compared with the baseline."""
    return expr("1 - try_divide(mae_distance_m, baseline_mae_distance_m)")


def compute_mean_errors(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute count, mean errors and skill score per key; cheaper than ``compute_position_metrics``."""
    return (
        with_errors(df)
        .groupBy(*keys)
        .agg(
            count("*").alias("sequences"),
            avg("error_m").alias("mae_distance_m"),
            avg("baseline_error_m").alias("baseline_mae_distance_m"),
        )
        .withColumn("skill_score", skill_score())
    )


def compute_position_metrics(
    df: DataFrame, keys: Sequence[str], few_keys: bool = False
) -> DataFrame:
    """Compute distance metrics, per-axis metrics and skill score per key, with exact quantiles."""
    axis_errors = [f"abs(predicted_{axis} - target_{axis}) as {axis}" for axis in AXES]
    errors = with_errors(df).selectExpr(
        *keys, "error_m as value", "baseline_error_m", *axis_errors
    )
    totals = {
        "baseline": F.sum("baseline_error_m"),
        "square": expr("sum(value * value)"),
    }
    for axis in AXES:
        totals |= {
            f"{axis}_miss": F.sum(axis),
            f"{axis}_square": expr(f"sum({axis} * {axis})"),
        }
    quantiles = {"median_distance_m": 0.5, "p95_distance_m": 0.95}
    metrics = describe(
        materialize(errors), keys, quantiles, totals, few_keys=few_keys
    ).selectExpr(
        *keys,
        "value_count as sequences",
        "mean_value as mae_distance_m",
        *quantiles,
        "sqrt(square / value_count) as rmse_distance_m",
        *[f"{axis}_miss / value_count as mae_{axis}" for axis in AXES],
        *[f"sqrt({axis}_square / value_count) as rmse_{axis}" for axis in AXES],
        "baseline / value_count as baseline_mae_distance_m",
    )
    return metrics.withColumn("skill_score", skill_score())


def compute_confusion_metrics(
    df: DataFrame, keys: Sequence[str], threshold: Column
) -> DataFrame:
    """Compute the confusion matrix and derived metrics per key at the given threshold."""
    on_ground_recall = "try_divide(true_positives, true_positives + false_negatives)"
    airborne_recall = "try_divide(true_negatives, true_negatives + false_positives)"
    return (
        df.withColumn("positive", col("probability") >= threshold)
        .groupBy(*keys)
        .agg(
            count("*").alias("cases"),
            expr("count_if(positive and target_on_ground) as true_positives"),
            expr("count_if(positive and not target_on_ground) as false_positives"),
            expr("count_if(not positive and target_on_ground) as false_negatives"),
            expr("count_if(not positive and not target_on_ground) as true_negatives"),
            avg("probability").alias("mean_probability"),
        )
        .selectExpr(
            *keys,
            "true_positives",
            "false_positives",
            "false_negatives",
            "true_negatives",
            "(true_positives + true_negatives) / cases as accuracy",
            f"""coalesce(({on_ground_recall} + {airborne_recall}) / 2,
                         {on_ground_recall}, {airborne_recall}) as balanced_accuracy""",
            """coalesce(try_divide(true_positives, true_positives + false_positives), 0)
               as precision_score""",
            f"coalesce({on_ground_recall}, 0) as recall_score",
            f"{_F1} as f1",
            "(true_positives + false_negatives) / cases as positive_rate_true",
            "(true_positives + false_positives) / cases as positive_rate_predicted",
            "mean_probability",
        )
    )


def sweep_thresholds(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute F1 at every threshold in one pass; ``chosen`` flags the lowest with the best F1.

    If the labels contain only one class, there is nothing to tune and the default is chosen.
    """
    # Pre-aggregate rows by the highest threshold they meet, so each row updates only one counter.
    thresholds = [
        step / THRESHOLD_STEPS for step in reversed(range(1, THRESHOLD_STEPS))
    ]
    when_clauses = " ".join(
        f"when probability >= {value}D then {value}D" for value in thresholds
    )
    bucket = expr(f"case {when_clauses} end as probability")
    bucket_counts = df.groupBy(*keys, "target_on_ground", bucket).agg(
        count("*").alias("_rows")
    )

    def count_if(condition: str) -> str:
        return f"coalesce(sum(_rows) filter (where {condition}), 0)"

    count_structs = ", ".join(
        f"""struct({step} as step, {step / THRESHOLD_STEPS}D as threshold,
                   {count_if(f"{is_positive} and target_on_ground")} as true_positives,
                   {count_if(f"{is_positive} and not target_on_ground")} as false_positives)"""
        for step in range(1, THRESHOLD_STEPS)
        for is_positive in [f"probability >= {step / THRESHOLD_STEPS}D"]
    )
    f1_scores = """transform(steps, s -> coalesce(try_divide(
        2 * s.true_positives, s.true_positives + s.false_positives + on_ground), 0))"""
    default_step = round(DEFAULT_THRESHOLD * THRESHOLD_STEPS)
    best_step = f"if(on_ground in (0, cases), {default_step}, array_position(scores, array_max(scores)))"
    return (
        bucket_counts.groupBy(*keys)
        .agg(
            expr(count_if("true")).alias("cases"),
            expr(count_if("target_on_ground")).alias("on_ground"),
            expr(f"array({count_structs}) as steps"),
        )
        .withColumn("scores", expr(f1_scores))
        .selectExpr("*", "inline(steps)")
        .selectExpr(
            *keys,
            "step",
            "threshold",
            "true_positives",
            "false_positives",
            "on_ground - true_positives as false_negatives",
            "scores[step - 1] as f1",
            f"step = {best_step} as chosen",
        )
    )


def compute_class_weights(sequences: DataFrame) -> DataFrame:
    """Compute balanced class weights for the on-ground label; null unless both classes occur."""
    counts = sequences.selectExpr(
        "count_if(target_on_ground) as grounded",
        "count_if(not target_on_ground) as airborne",
    )
    return counts.selectExpr(
        "*",
        "stack(2, true, grounded, false, airborne) as (target_on_ground, sequences)",
    ).selectExpr(
        "target_on_ground",
        "sequences",
        "if(least(grounded, airborne) > 0, (grounded + airborne) / (2 * sequences), null) weight",
    )


def shadow_distance() -> Column:
    """Return the distance in metres from the dead-reckoning forecast to the ``next_*`` position."""
    return great_circle_m("forecast_", "next_")


def shadow_status(distance_col: str) -> Column:
    """Label a shadow distance ``aligned`` (below tolerance), ``review`` or ``unavailable`` (null)."""
    return (
        when(col(distance_col).isNull(), "unavailable")
        .when(col(distance_col) < ALIGNMENT_TOLERANCE_M, "aligned")
        .otherwise("review")
    )
