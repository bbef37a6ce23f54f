"""Two-sample drift tests computed from value counts of the reference and current samples.

The input is a DataFrame of states with a boolean ``is_current`` that is false for reference rows.
Each statistic is an aggregate over a table that holds, for each distinct value, the counts ``r``
(reference) and ``c`` (current), their running sums and their totals.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, expr, when

from wakeline.functions.literals import texts
from wakeline.functions.tails import (
    chi_square_tail,
    kolmogorov_tail,
    two_sided_normal_tail,
)
from wakeline.operators.ordering import local_running_sums, running_sums
from wakeline.schema import CATEGORIES, FLAGS, MEASURES
from wakeline.settings import DriftSettings

SIGNIFICANCE_LEVEL = 0.05
DISTANCE_THRESHOLD = 0.1
# Above this reference sample size even tiny shifts are significant, so effect size is used instead.
LARGE_SAMPLE_THRESHOLD = 1000
# A measure with at most this many distinct values is treated as categorical.
LOW_CARDINALITY_THRESHOLD = 5
MIN_STDDEV = 0.001

_CDF_DIFF_AT = "abs(try_divide(r_running, r_total) - try_divide(c_running, c_total))"
_CDF_DIFF_BEFORE = (
    "abs(try_divide(r_running - r, r_total) - try_divide(c_running - c, c_total))"
)
_CENTRED_VALUE = "(value - try_divide(mass_total, r_total))"
_P = "try_divide(r, r_total)"
_Q = "try_divide(c, c_total)"
_JS_DIVERGENCE = (
    f"sum(coalesce({_P} * log2(try_divide(2 * {_P}, {_P} + {_Q})), 0)"
    f" + coalesce({_Q} * log2(try_divide(2 * {_Q}, {_P} + {_Q})), 0)) / 2"
)

_AGGREGATES = {
    "reference_count": "sum(r)",
    "current_count": "sum(c)",
    "categories": "count_if(r + c > 0)",
    "ks": f"max(greatest({_CDF_DIFF_AT}, {_CDF_DIFF_BEFORE}))",
    # Area between the two CDFs. Summation by parts avoids looking ahead to the next row.
    "distance": f"abs(sum({_CENTRED_VALUE} * ({_CDF_DIFF_BEFORE} - {_CDF_DIFF_AT})))",
    "reference_std": f"sqrt(sum({_P} * pow({_CENTRED_VALUE}, 2)))",
    "chi_square": f"sum(try_divide(pow({_P} - {_Q}, 2) * r_total * c_total, r + c))",
    "divergence": _JS_DIVERGENCE,
    "jensen_shannon": f"sqrt(least(1, greatest(0, {_JS_DIVERGENCE})))",
    "reference_hits": "sum(r) filter (where r_running + c_running = r_total + c_total)",
    "current_hits": "sum(c) filter (where r_running + c_running = r_total + c_total)",
}
_BOTH_SAMPLES_NONEMPTY = "reference_count > 0 and current_count > 0"
_WASSERSTEIN = f"distance / greatest(reference_std, {MIN_STDDEV}D)"
_SCALED_KS = "statistic / sqrt(1 / reference_count + 1 / current_count)"
_POOLED = "(reference_hits + current_hits) / (reference_count + current_count)"
_PROPORTION_Z = (
    "coalesce(try_divide(current_hits / current_count - reference_hits / reference_count,"
    f" sqrt({_POOLED} * (1 - {_POOLED}) * (1 / reference_count + 1 / current_count))), 0)"
)


def run_ks_test(samples: DataFrame, columns: Sequence[str] = MEASURES) -> DataFrame:
    """Compute the exact two-sample Kolmogorov-Smirnov statistic and its asymptotic p-value."""
    results = _compute_statistics(
        _compute_cumulative_counts(samples, [], columns), columns, "ks"
    ).selectExpr("column_name", "reference_count", "current_count", "ks as statistic")
    return _flag_drift_by_p_value(results, kolmogorov_tail(_SCALED_KS))


def compute_wasserstein_distance(
    samples: DataFrame, columns: Sequence[str] = MEASURES
) -> DataFrame:
    """Compute the exact Wasserstein distance, normalized by the reference standard deviation."""
    summary = _compute_statistics(
        _compute_cumulative_counts(samples, [], columns),
        columns,
        "distance",
        "reference_std",
    )
    return _flag_drift_by_distance(
        summary.selectExpr(
            "column_name", "distance", "reference_std", f"{_WASSERSTEIN} statistic"
        )
    )


def chi_square(samples: DataFrame, columns: Sequence[str] = CATEGORIES) -> DataFrame:
    """Run Pearson's chi-square test on the sample-by-category contingency table."""
    summary = _compute_statistics(
        _count_values_with_totals(samples, columns), columns, "categories", "chi_square"
    )
    results = summary.selectExpr(
        "column_name", "int(categories)", "chi_square as statistic"
    )
    return _flag_drift_by_p_value(
        results, chi_square_tail("statistic", "categories - 1")
    )


def jensen_shannon(
    samples: DataFrame, columns: Sequence[str] = CATEGORIES
) -> DataFrame:
    """Compute the Jensen-Shannon distance between category distributions (base 2, so 0 to 1)."""
    summary = _compute_statistics(
        _count_values_with_totals(samples, columns),
        columns,
        "categories",
        "jensen_shannon",
    )
    return _flag_drift_by_distance(
        summary.selectExpr(
            "column_name", "int(categories)", "jensen_shannon as statistic"
        )
    )


def run_two_proportion_z_test(
    samples: DataFrame, flags: Sequence[str] = FLAGS
) -> DataFrame:
    """Run a pooled z-test on the proportion of true values in each flag column."""
    results = (
        samples.unpivot("is_current", list(flags), "column_name", "flag")
        .groupBy("column_name")
        .agg(
            expr("count(flag) filter (where not is_current) as reference_count"),
            expr("count(flag) filter (where is_current) as current_count"),
            expr("count_if(flag and not is_current) as reference_hits"),
            expr("count_if(flag and is_current) as current_hits"),
        )
        .filter(_BOTH_SAMPLES_NONEMPTY)
        .selectExpr(
            "column_name",
            "reference_hits / reference_count as reference_share",
            "current_hits / current_count as current_share",
            f"{_PROPORTION_Z} as statistic",
        )
    )
    return _flag_drift_by_p_value(results, two_sided_normal_tail("statistic"))


def compare_columns(
    samples: DataFrame,
    keys: Sequence[str] = (),
    settings: DriftSettings = DriftSettings(),
    small_groups: bool = False,
) -> DataFrame:
    """Test each column for drift per key, choosing the test by column type and sample size.

    Set ``small_groups`` only if each key's row count is known to fit in a single task. This skips
    range partitioning and most of the shuffling.
    """
    counts = _compute_cumulative_counts(samples, keys, settings.columns, small_groups)
    summary = counts.groupBy(*keys, "column_no").agg(*count_aggregates(*_AGGREGATES))
    results = choose_tests(summary, col("column_no") < len(settings.measures))
    return results.select(
        *keys,
        column_name(settings.columns),
        "test_name",
        "statistic",
        "p_value",
        "drifted",
    )


def choose_tests(summary: DataFrame, is_measure: Column) -> DataFrame:
    """Add ``test_name``, ``statistic``, ``p_value`` and ``drifted`` from precomputed statistics."""
    test_name_expr = f"""
        case when not ({_BOTH_SAMPLES_NONEMPTY}) then 'removed'
             when reference_count > {LARGE_SAMPLE_THRESHOLD}
                 then if(is_continuous, 'wasserstein', 'jensen_shannon')
             when is_continuous then 'ks'
             when categories > 2 then 'chi_square'
             else 'proportion' end"""
    statistic_expr = f"""
        case test_name when 'wasserstein' then {_WASSERSTEIN}
                       when 'jensen_shannon' then jensen_shannon
                       when 'ks' then ks
                       when 'chi_square' then chi_square
                       when 'proportion' then {_PROPORTION_Z} end"""
    test_name = col("test_name")
    p_value = (
        when(test_name == "ks", kolmogorov_tail(_SCALED_KS))
        .when(test_name == "chi_square", chi_square_tail("statistic", "categories - 1"))
        .when(test_name == "proportion", two_sided_normal_tail("statistic"))
    )
    drifted = coalesce(
        col("p_value") < SIGNIFICANCE_LEVEL, col("statistic") >= DISTANCE_THRESHOLD
    )
    return (
        summary.withColumn(
            "is_continuous",
            is_measure & (col("categories") > LOW_CARDINALITY_THRESHOLD),
        )
        .withColumn("test_name", expr(test_name_expr))
        .withColumn("statistic", expr(statistic_expr))
        .withColumn("p_value", p_value)
        .withColumn("drifted", drifted)
    )


def column_name(columns: Sequence[str]) -> Column:
    """Map ``column_no``, the index used during shuffles, back to its column name."""
    return texts(columns)[col("column_no")].alias("column_name")


def _count_values(
    samples: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Count occurrences of each value in the reference and current samples.

    Strings go in ``label`` and all other types in ``value``. Nulls keep a row with zero counts.
    """
    dtypes = dict(samples.dtypes)
    stack_args = ", ".join(
        (
            f"{index}, double(null), {name}"
            if dtypes[name] == "string"
            else f"{index}, double({name}), string(null)"
        )
        for index, name in enumerate(columns)
    )
    is_not_null = "(value is not null or label is not null)"
    return (
        samples.selectExpr(
            *keys,
            "is_current",
            f"stack({len(columns)}, {stack_args}) as (column_no, value, label)",
        )
        .groupBy(*keys, "column_no", "value", "label")
        .agg(
            expr(f"count_if({is_not_null} and not is_current) as r"),
            expr(f"count_if({is_not_null} and is_current) as c"),
        )
    )


def _compute_cumulative_counts(
    samples: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    small_groups: bool = False,
) -> DataFrame:
    if small_groups and keys:
        samples = samples.select(*keys, "is_current", *columns).repartition(*keys)
    counts = _count_values(samples, keys, columns).withColumn("mass", expr("r * value"))
    accumulate = local_running_sums if small_groups else running_sums
    return accumulate(
        counts, [*keys, "column_no"], ["value", "label"], ["r", "c", "mass"]
    )


def _count_values_with_totals(samples: DataFrame, columns: Sequence[str]) -> DataFrame:
    counts = _count_values(samples, [], columns)
    # The totals have one row per column, so they are small enough to broadcast.
    totals = counts.groupBy("column_no").agg(
        expr("sum(r) r_total"), expr("sum(c) c_total")
    )
    return counts.join(broadcast(totals), "column_no")


def count_aggregates(*names: str) -> list[Column]:
    """Return aggregate expressions that compute the named statistics from value counts."""
    return [expr(f"{_AGGREGATES[name]} as {name}") for name in names]


def _compute_statistics(
    counts: DataFrame, columns: Sequence[str], *statistics: str
) -> DataFrame:
    aggregates = count_aggregates("reference_count", "current_count", *statistics)
    summary = (
        counts.groupBy("column_no").agg(*aggregates).filter(_BOTH_SAMPLES_NONEMPTY)
    )
    return summary.select("*", column_name(columns))


def _flag_drift_by_p_value(results: DataFrame, p_value: Column) -> DataFrame:
    with_p_value = results.withColumn("p_value", p_value)
    return with_p_value.withColumn("drifted", col("p_value") < SIGNIFICANCE_LEVEL)


def _flag_drift_by_distance(results: DataFrame) -> DataFrame:
    return results.withColumn("drifted", col("statistic") >= DISTANCE_THRESHOLD)
