"""Run the drift gate on many archived files against a single reference file.

The reference is not replicated per file. Between consecutive values in a file only the reference
CDF changes, so each statistic can be derived by evaluating that CDF at the file's values with as-of
joins. Cost therefore scales with total input size rather than file count times reference size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    bool_and,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from wakeline.functions.coerce import finite_number, from_text
from wakeline.operators.balance import join_lookup
from wakeline.operators.drift import choose_tests, count_aggregates
from wakeline.operators.drift_gate import with_gate_decision
from wakeline.operators.ordering import asof_join_running_max, running_sums
from wakeline.schema import HISTORY_TYPES
from wakeline.settings import DriftSettings
from wakeline.sources.csv_archive import field_counts
from wakeline.sources.workspace import materialize

# Identifiers and timestamps are excluded because they always differ between files.
DROPPED_COLUMNS = (
    "icao24",
    "callsign",
    "time_position",
    "last_contact",
    "sensors",
    "squawk",
    "snapshot_time",
    "snapshot_time_utc",
    "source_snapshot",
    "event_time_utc",
    "captured_at_utc",
)

# Columns are compared as numbers or strings. An unknown column may need both, depending on the file.
_COLUMN_KEYS = ["column_name", "as_numbers"]
_TEST_KEYS = ["export_id", *_COLUMN_KEYS]


def detect_file_drift(
    files: DataFrame,
    reference: DataFrame | None,
    excluded_columns: Sequence[str] = DROPPED_COLUMNS,
    settings: DriftSettings = DriftSettings(),
) -> DataFrame:
    """Return each file's drift gate decision over the columns it shares with ``reference``.

    ``reference`` holds a single file. If it is None, the file with the most rows is used. Columns
    not listed in ``settings`` are treated as measures if all non-null values in both files are
    numeric, and as strings otherwise. Each file's content is read once.
    """
    current_counts = count_field_values(files, excluded_columns, settings)
    reference_counts = (
        current_counts
        if reference is None
        else count_field_values(reference, excluded_columns, settings)
    )
    largest_file = (
        _get_file_row_counts(reference_counts)
        .orderBy(desc("lines"), "export_id")
        .first()
    )
    reference_id, reference_rows = largest_file or (None, 0)
    results = compare_value_counts(
        current_counts,
        reference_counts.filter(col("export_id") == reference_id),
        settings,
    )
    filters = {
        "used_columns": "test_name != 'removed'",
        "removed_columns": "test_name = 'removed'",
        "drifted_columns": "drifted",
    }
    summaries = results.groupBy("export_id").agg(
        *[
            expr(f"collect_list(column_name) filter (where {c}) as {n}")
            for n, c in filters.items()
        ]
    )
    report = _get_file_row_counts(current_counts).join(summaries, "export_id", "left")
    report = report.select(
        "export_id",
        lit(reference_id)
        .cast(files.schema["export_id"].dataType)
        .alias("reference_export_id"),
        col("lines").alias("current_rows"),
        lit(reference_rows).cast("long").alias("reference_rows"),
        *[sort_array(coalesce(name, array())).alias(name) for name in filters],
    )
    gate_input = report.withColumn("tested_columns", array_size("used_columns"))
    return with_gate_decision(gate_input, settings).drop("tested_columns")


def compare_value_counts(
    current: DataFrame, reference: DataFrame, settings: DriftSettings
) -> DataFrame:
    """Test each file's columns against the reference, choosing tests as in ``compare_columns``."""
    is_numeric = bool_and("is_number").alias("as_numbers")
    reference_types = (
        reference.groupBy("column_name")
        .agg(is_numeric)
        .withColumnRenamed("as_numbers", "allowed")
    )
    column_types = materialize(
        join_lookup(
            current.groupBy(_TEST_KEYS[:2]).agg(is_numeric),
            reference_types,
            ["column_name"],
        ).selectExpr("export_id", "column_name", "as_numbers and allowed as as_numbers")
    )
    required_types = column_types.select(_COLUMN_KEYS).distinct()
    reference_cdfs = _aggregate_value_counts(
        join_lookup(reference, required_types, ["column_name"]), _COLUMN_KEYS, "r"
    )
    reference_cdfs = reference_cdfs.withColumn("mass", expr("r * value"))
    reference_cdfs = materialize(
        running_sums(reference_cdfs, _COLUMN_KEYS, ["value", "label"], ["r", "mass"])
    )
    counts = _aggregate_value_counts(
        join_lookup(current, column_types, _TEST_KEYS[:2]), _TEST_KEYS, "c"
    )
    cdf_points = _with_reference_cumulative_counts(
        running_sums(counts, _TEST_KEYS, ["value", "label"], ["c"]), reference_cdfs
    )

    summary = column_types.join(
        _compute_drift_statistics(cdf_points), _TEST_KEYS, "left"
    )
    summary = summary.join(_distances(cdf_points, reference_cdfs), _TEST_KEYS, "left")
    is_measure = col("as_numbers") & ~col("column_name").isin(*settings.categories)
    results = choose_tests(
        summary.fillna(0, ["reference_count", "current_count"]), is_measure
    )
    return results.select(
        "export_id", "column_name", "test_name", "statistic", "p_value", "drifted"
    )


def count_field_values(
    files: DataFrame, excluded_columns: Sequence[str], settings: DriftSettings
) -> DataFrame:
    """Return ``field_counts`` with each value parsed into ``number``, plus an ``is_number`` flag."""
    text, name = col("text"), col("column_name")
    number = finite_number(text)
    is_number = text.isNull() | col("number").isNotNull()
    for dtype in dict.fromkeys(HISTORY_TYPES[column] for column in settings.columns):
        has_dtype = name.isin(
            [column for column in settings.columns if HISTORY_TYPES[column] == dtype]
        )
        is_number = when(has_dtype, dtype != "string").otherwise(is_number)
        if dtype not in ("string", "double"):
            number = when(has_dtype, from_text(text, dtype).cast("double")).otherwise(
                number
            )
    fields = field_counts(files, excluded_columns).withColumn("number", number)
    return materialize(fields.withColumn("is_number", is_number))


def _get_file_row_counts(value_counts: DataFrame) -> DataFrame:
    return value_counts.filter("column_name is null").select("export_id", "lines")


def _aggregate_value_counts(
    fields: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    typed = fields.selectExpr(
        *keys,
        "if(as_numbers, number, null) value",
        "if(as_numbers, null, text) label",
        "lines",
    )
    non_null = typed.filter("value is not null or label is not null")
    return non_null.groupBy(*keys, "value", "label").agg(
        F.sum("lines").alias(count_col)
    )


def _with_reference_cumulative_counts(
    counts: DataFrame, reference_cdfs: DataFrame
) -> DataFrame:
    """Add the reference count, cumulative sums and totals to each distinct value in a file."""
    asof_key = struct(*_COLUMN_KEYS, "value", "label").alias("place")
    cdf_steps = reference_cdfs.select(
        asof_key, struct(asof_key, "r", "r_running", "mass_running").alias("step")
    )
    joined = asof_join_running_max(
        counts.select("*", asof_key), "place", cdf_steps, "place", "step"
    )
    is_same_column = " and ".join(
        f"step.place.{name} = {name}" for name in _COLUMN_KEYS
    )
    totals = reference_cdfs.groupBy(_COLUMN_KEYS).agg(
        F.sum("r").alias("r_total"),
        count("*").alias("reference_values"),
        expr("sqrt(sum(r / r_total * pow(value - mass_total / r_total, 2))) as spread"),
    )
    cdf_points = joined.selectExpr(
        *counts.columns,
        "if(step.place = place, step.r, 0) as r",
        f"if({is_same_column}, step.r_running, 0) as r_running",
        f"if({is_same_column}, step.mass_running, 0) as mass_running",
    )
    return materialize(join_lookup(cdf_points, totals, _COLUMN_KEYS))


def _compute_drift_statistics(cdf_points: DataFrame) -> DataFrame:
    """Compute drift statistics per file and column.

    Reference values missing from a file are pooled, since no statistic distinguishes between them.
    """
    partial_stats = cdf_points.groupBy(_TEST_KEYS).agg(
        F.max("r_total").alias("reference_count"),
        expr("max(reference_values) + count_if(r = 0) as categories"),
        F.max("spread").alias("reference_std"),
        expr("1 - sum(r) / max(r_total) as unmatched"),
        max_by("r", "c_running").alias("reference_hits"),
        max_by("c", "c_running").alias("current_hits"),
        *count_aggregates("current_count", "ks", "chi_square", "divergence"),
    )
    return partial_stats.withColumns(
        {
            "chi_square": expr("chi_square + unmatched * current_count"),
            "jensen_shannon": expr(
                "sqrt(least(1, greatest(0, divergence + unmatched / 2)))"
            ),
        }
    )


def _distances(cdf_points: DataFrame, reference_cdfs: DataFrame) -> DataFrame:
    """Compute the Wasserstein distance (area between the CDFs) as an optimal transport cost.

    Each value in a file receives the reference mass between two ranks. Mass below the value moves
    up and the rest moves down, so the cost depends on the reference's cumulative sums at those two
    ranks and at the value itself.
    """
    ranked = cdf_points.filter("as_numbers").selectExpr(
        "*",
        "(c_running - c) / c_total * r_total as low",
        "c_running / c_total * r_total as high",
    )
    rank_bounds = ranked.selectExpr(
        *_TEST_KEYS,
        "r_total",
        """(value * (2 * least(greatest(r_running, low), high) - low - high)
            - if(r_running > low and r_running < high, 2 * mass_running, 0)) / 2 as cost""",
        """stack(2, low, if(r_running <= low, -1, 1), high, if(r_running >= high, -1, 1))
           as (rank, sign)""",
    )
    asof_key = struct(*_COLUMN_KEYS, "rank").alias("place")
    cdf_steps = reference_cdfs.selectExpr(
        "*", "double(r_running - r) as rank", "mass_running - mass as mass_before"
    ).select(asof_key, struct(asof_key, "mass_before", "value").alias("step"))
    joined = asof_join_running_max(
        rank_bounds.select("*", asof_key), "place", cdf_steps, "place", "step"
    )
    mass_at_rank = "step.mass_before + (rank - step.place.rank) * step.value"
    distance = expr(f"abs(sum((cost + sign * ({mass_at_rank})) / r_total)) as distance")
    return joined.groupBy(_TEST_KEYS).agg(distance)
