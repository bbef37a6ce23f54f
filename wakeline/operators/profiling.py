"""Profile state columns: exact statistics for reports, approximate ones for large histories."""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_distinct,
    expr,
    inline,
    lit,
    percentile_approx,
    struct,
)

from wakeline.operators.distributions import describe, unpivot_numeric_columns
from wakeline.operators.ordering import local_running_sums
from wakeline.schema import CATEGORIES, MEASURES

# The relative rank error of a quantile sketch is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1000
# The approximate KS error is at most 1 / SCREENING_BINS plus twice the sketch error.
SCREENING_BINS = 64


def profile_columns(
    df: DataFrame,
    key: str,
    measures: Sequence[str] = MEASURES,
    categories: Sequence[str] = CATEGORIES,
) -> DataFrame:
    """Compute exact counts, moments, medians and most frequent values per key and column."""
    keys = [key, "column_name"]
    unpivoted = unpivot_numeric_columns(
        df, [key], list(zip(measures, measures)), "column_name"
    )
    cardinality = unpivoted.groupBy(*keys).agg(
        count_distinct("value").alias("distinct_count")
    )
    numeric_stats = (
        describe(unpivoted, keys, {"median_value": 0.5})
        .join(cardinality, keys)
        .selectExpr(
            *keys,
            "value_count",
            "null_count",
            "distinct_count",
            "min_value",
            "max_value",
            "mean_value",
            "sqrt(try_divide(squared_deviations, value_count - 1)) as std_value",
            "median_value",
        )
    )
    categorical_stats = (
        df.unpivot(
            key, [col(name).cast("string") for name in categories], keys[1], "label"
        )
        .groupBy(*keys, "label")
        .agg(count("*").alias("occurrences"), count("label").alias("n"))
        .groupBy(*keys)
        .agg(
            F.sum("n").alias("value_count"),
            expr("sum(occurrences - n)").alias("null_count"),
            count("label").alias("distinct_count"),
            expr("min_by(label, struct(-n, label))").alias("top_value"),
            expr("nullif(max(n), 0)").alias("top_count"),
        )
    )
    return numeric_stats.unionByName(categorical_stats, allowMissingColumns=True)


def approx_quartiles(df: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Estimate the quartiles of each measure in a single pass using a bounded-size sketch."""
    summaries = [
        struct(
            lit(name).alias("feature"),
            count(name).alias("value_count"),
            percentile_approx(name, [0.25, 0.5, 0.75], SKETCH_ACCURACY).alias("q"),
        )
        for name in measures
    ]
    return (
        df.agg(array(*summaries).alias("summaries"))
        .select(inline("summaries"))
        .selectExpr(
            "feature", "value_count", "q[0] as p25", "q[1] as p50", "q[2] as p75"
        )
    )


def approx_ks_by_group(
    df: DataFrame, key: str, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Estimate the Kolmogorov-Smirnov distance between each group and the whole table.

    Values are binned at the table's quantiles, and the empirical CDFs are compared at both edges
    of each bin that a group occupies. Each cut point gets its own bin, so ties add no error.
    """
    bin_cols = [f"{name}_bin" for name in measures]
    bucketizer = Bucketizer(
        splitsArray=_compute_bin_edges(df, measures),
        inputCols=list(measures),
        outputCols=bin_cols,
        handleInvalid="keep",
    )
    # Adding zero normalizes -0.0 to 0.0; the bin search would otherwise treat them as different.
    binned = bucketizer.transform(
        df.selectExpr(key, *[f"{m} + 0D as {m}" for m in measures])
    )
    group_counts = (
        unpivot_numeric_columns(
            binned, [key], list(zip(measures, bin_cols)), "column_name"
        )
        .filter("value is not null")
        .groupBy(key, "column_name", "value")
        .agg(count("*").alias("own"))
    )
    pooled_counts = group_counts.groupBy("column_name", "value").agg(
        F.sum("own").alias("pooled")
    )
    # Small enough to broadcast: at most 2 * SCREENING_BINS rows per measure.
    pooled_cumulative = local_running_sums(
        pooled_counts, ["column_name"], ["value"], ["pooled"]
    )
    cdf_distance = """greatest(
        abs(own_running / own_total - pooled_running / pooled_total),
        abs((own_running - own) / own_total - (pooled_running - pooled) / pooled_total))"""
    return (
        local_running_sums(group_counts, [key, "column_name"], ["value"], ["own"])
        .join(broadcast(pooled_cumulative), ["column_name", "value"])
        .groupBy(key, "column_name")
        .agg(
            F.max("own_total").alias("value_count"),
            F.max("pooled_total").alias("total_count"),
            F.max(expr(cdf_distance)).alias("statistic"),
        )
    )


def _compute_bin_edges(df: DataFrame, measures: Sequence[str]) -> list[list[float]]:
    probabilities = [step / SCREENING_BINS for step in range(1, SCREENING_BINS)]
    edges = []
    for quantiles in df.approxQuantile(
        list(measures), probabilities, 1 / SKETCH_ACCURACY
    ):
        upper_edges = [math.nextafter(quantile, math.inf) for quantile in quantiles]
        edges.append(sorted({-math.inf, 0.0, *quantiles, *upper_edges, math.inf}))
    return edges
