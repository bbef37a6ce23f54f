"""Shadow tests of predictions against their states, regardless of arrival order.

Either side of the join can be arbitrarily late, so neither can be evicted. Both are stored in
narrow Parquet tables, range-partitioned by ``state_id``, rather than in a state store. That ID
increases over time, so a micro-batch reads only the latest partition and those of its late rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, lit, try_divide

from wakeline.functions.coerce import floor_to_interval
from wakeline.operators.prediction_log import forecast_positions, with_shadow_test
from wakeline.sources.files import join
from wakeline.sources.keyed import KeyedTable
from wakeline.sources.workspace import cached
from wakeline.streaming.job import StreamJob, build_foreach_batch_job

_GROUP_KEYS = ("source_snapshot", "model_version")
_PREDICTION_COLUMNS = (
    "prediction_id",
    "state_id",
    *_GROUP_KEYS,
    "next_latitude",
    "next_longitude",
)
_FORECAST_COLUMNS = ("state_id", "forecast_latitude", "forecast_longitude")
_STATUSES = ("aligned", "review", "unavailable")


def maintain_shadow_results(
    predictions: DataFrame, states: DataFrame, folder: str, ids_per_range: int = 1 << 36
) -> StreamJob:
    """Maintain shadow-test counts and the mean distance per snapshot and model version.

    ``ids_per_range`` should cover roughly one to two hours of ``state_id`` values.
    """
    results_dir = join(folder, "results")

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        partition_expr = floor_to_interval(col("state_id"), ids_per_range).cast(
            "string"
        )
        results_table = KeyedTable(spark, results_dir, _GROUP_KEYS)
        predictions_table = KeyedTable(
            spark, join(folder, "predictions"), _PREDICTION_COLUMNS[:2], partition_expr
        )
        forecasts_table = KeyedTable(
            spark, join(folder, "forecasts"), _FORECAST_COLUMNS[:1], partition_expr
        )
        with cached(batch):
            partitions = forecasts_table.partitions_of(batch)
            new_forecasts = batch.filter("prediction_id is null").select(
                *_FORECAST_COLUMNS
            )
            incoming_predictions = (
                batch.filter("prediction_id is not null")
                .select(*_PREDICTION_COLUMNS)
                .distinct()
            )
            existing_forecasts = (
                forecasts_table.read(partitions)
                if forecasts_table.exists
                else new_forecasts.limit(0)
            )
            existing_predictions = (
                predictions_table.read(partitions)
                if predictions_table.exists
                else incoming_predictions.limit(0)
            )
            new_predictions = incoming_predictions.join(
                existing_predictions, "prediction_id", "left_anti"
            )
            # Write the results first: they depend on the other two tables' pre-upsert contents.
            if not results_table.has_batch(batch_id):
                matched = new_predictions.join(
                    existing_forecasts.union(new_forecasts), "state_id"
                )
                matched = matched.unionByName(
                    existing_predictions.join(new_forecasts, "state_id")
                )
                _upsert_running_totals(
                    results_table,
                    _aggregate_results(with_shadow_test(matched)),
                    batch_id,
                )
            predictions_table.upsert(new_predictions)
            forecasts_table.upsert(new_forecasts)

    combined_stream = forecast_positions(states).unionByName(
        predictions.filter("state_id is not null").select(*_PREDICTION_COLUMNS),
        allowMissingColumns=True,
    )
    return build_foreach_batch_job(combined_stream, folder, results_dir, apply_batch)


def _aggregate_results(test_results: DataFrame) -> DataFrame:
    return test_results.groupBy(*_GROUP_KEYS).agg(
        *[count_if(col("status") == status).alias(status) for status in _STATUSES],
        avg("distance_m").alias("mean_distance_m"),
    )


def _upsert_running_totals(
    results_table: KeyedTable, batch_totals: DataFrame, batch_id: int
) -> None:
    partials = batch_totals.withColumn("is_new", lit(True))
    if results_table.exists:
        partials = partials.unionByName(results_table.read(), allowMissingColumns=True)
    measured_count = col("aligned") + col("review")
    weighted_mean = try_divide(
        F.sum(col("mean_distance_m") * measured_count), F.sum(measured_count)
    )
    totals = partials.groupBy(*_GROUP_KEYS).agg(
        *[F.sum(status).alias(status) for status in _STATUSES],
        weighted_mean.alias("mean_distance_m"),
        F.max("is_new").alias("is_new"),
    )
    results_table.upsert(totals.filter("is_new").drop("is_new"), batch_id=batch_id)
