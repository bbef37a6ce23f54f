"""Data quality checks. All checks on a table are evaluated in a single pass."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    arrays_zip,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    get,
    inline,
    lit,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
)

from wakeline.functions.coerce import finite_number
from wakeline.functions.literals import complex_literal, texts
from wakeline.schema import HISTORY_COLUMNS
from wakeline.sources.csv_archive import parse_text_records

SOFT_TOLERANCE_PERCENT = 1
WHOLE_TABLE = "*"
# These columns only record ingestion order and are excluded from the column order check.
_METADATA_COLUMNS = ("state_id", "pos")


@dataclass(frozen=True)
class Check:
    """A validation rule for one column: ``not_null``, ``format``, ``range`` or ``in_set``.

    ``expected`` is the regex pattern, the two inclusive bounds or the allowed values. All rules
    except ``not_null`` ignore nulls. A soft check allows up to 1% of the checked values to fail.
    """

    rule: str
    column: str
    expected: str | tuple = ()
    soft: bool = False

    def counts(self, data_type: str | None) -> tuple[Column, Column]:
        """Return aggregate expressions that count the checked and the unexpected values."""
        if data_type is None:
            return lit(1).cast("bigint"), lit(1).cast("bigint")
        value = col(self.column)
        if self.rule == "not_null":
            return count("*"), count_if(value.isNull())
        checked = count(value)
        return checked, checked - count_if(self._accepts(value, data_type == "string"))

    def _accepts(self, value: Column, is_string: bool) -> Column:
        if self.rule == "format":
            return (
                value.rlike(rf"(?d)\A{self.expected}\z")
                if is_string
                else value.isNotNull()
            )
        if is_string and isinstance(self.expected[0], bool):
            return value.isin(*map(str, self.expected))
        typed = finite_number(value) if is_string else value
        return (
            typed.between(*self.expected)
            if self.rule == "range"
            else typed.isin(*self.expected)
        )


_OFFSET_TIMESTAMP_PATTERN = r"\d{4}-\d{2}-\d{2}.*\+\d{2}:\d{2}"

# Column-level checks. A valid history must also be non-empty and have HISTORY_COLUMNS in order.
HISTORY_CHECKS = (
    Check("not_null", "icao24"),
    Check("not_null", "last_contact"),
    Check("not_null", "snapshot_time"),
    Check("not_null", "source_snapshot"),
    Check("not_null", "origin_country", soft=True),
    Check("format", "icao24", r"[0-9a-f]{6}"),
    Check("format", "source_snapshot", r"states_\d{8}T\d{6}Z\.json"),
    Check("format", "snapshot_time_utc", _OFFSET_TIMESTAMP_PATTERN, soft=True),
    Check("format", "event_time_utc", _OFFSET_TIMESTAMP_PATTERN, soft=True),
    Check("range", "latitude", (-90, 90), soft=True),
    Check("range", "longitude", (-180, 180), soft=True),
    Check("range", "velocity", (0, 400), soft=True),
    Check("range", "true_track", (0, 360), soft=True),
    Check("in_set", "on_ground", (True, False)),
    Check("in_set", "position_source", (0, 1, 2), soft=True),
)


def check_results(
    dtypes: Mapping[str, str], checks: Sequence[Check] = HISTORY_CHECKS
) -> Column:
    """Build an aggregate with one result per check. Checks on columns not in ``dtypes`` fail."""
    checked, unexpected = zip(
        *(check.counts(dtypes.get(check.column)) for check in checks)
    )
    metadata = [
        {
            "rule": check.rule,
            "name": check.column,
            "percent": SOFT_TOLERANCE_PERCENT * check.soft,
        }
        for check in checks
    ]
    check_stats = arrays_zip(
        complex_literal(
            metadata, "array<struct<rule: string, name: string, percent: int>>"
        ).alias("of"),
        array(*checked).alias("checked"),
        array(*unexpected).alias("unexpected"),
    )
    return transform(
        check_stats,
        lambda stats: struct(
            stats["of"]["rule"].alias("check_rule"),
            stats["of"]["name"].alias("column_name"),
            stats["checked"].alias("checked"),
            stats["unexpected"].alias("unexpected"),
            (
                stats["unexpected"] * 100 <= stats["checked"] * stats["of"]["percent"]
            ).alias("success"),
        ),
    )


def validate_table(
    history: DataFrame, checks: Sequence[Check] = HISTORY_CHECKS
) -> DataFrame:
    """Return one row per check, including the table-level row count and column order checks."""
    data_columns = tuple(
        name for name in history.columns if name not in _METADATA_COLUMNS
    )
    table_results = array(
        _table_check_result("row_count", count("*") > 0),
        _table_check_result("column_order", lit(data_columns == HISTORY_COLUMNS)),
    )
    results = concat(table_results, check_results(dict(history.dtypes), checks))
    return history.agg(results.alias("results")).select(inline("results"))


def validate_groups(
    df: DataFrame, key: str, checks: Sequence[Check] = HISTORY_CHECKS
) -> DataFrame:
    """Return one row per group and column-level check. Supports streaming DataFrames."""
    results = check_results(dict(df.dtypes), checks)
    return df.groupBy(key).agg(results.alias("results")).select(key, inline("results"))


def validate_archive(
    exports: DataFrame, checks: Sequence[Check] = HISTORY_CHECKS
) -> DataFrame:
    """Validate the raw text of each archived CSV file and list its failed checks."""
    records = parse_text_records(exports)
    has_lines = count("line_no") > 0
    summaries = records.groupBy("export_id").agg(
        get(collect_list("header"), 0).alias("header"),
        count("line_no").alias("data_rows"),
        when(has_lines, check_results(dict(records.dtypes), checks)).alias("results"),
    )
    labels = texts(f"{check.rule}:{check.column}" for check in checks)
    column_failures = F.filter(
        labels,
        lambda label, index: ~array_contains("header", substring_index(label, ":", -1))
        | ~col("results")[index]["success"],
    )
    table_failures = array(
        when(col("data_rows") == 0, f"row_count:{WHOLE_TABLE}"),
        when(col("header") != texts(HISTORY_COLUMNS), f"column_order:{WHOLE_TABLE}"),
    )
    failures = sort_array(concat(column_failures, array_compact(table_failures)))
    return summaries.select(
        "export_id", "data_rows", failures.alias("failed_checks")
    ).withColumn(
        "status", expr("if(array_size(failed_checks) = 0, 'passed', 'failed')")
    )


def _table_check_result(rule: str, success: Column) -> Column:
    return struct(
        lit(rule).alias("check_rule"),
        lit(WHOLE_TABLE).alias("column_name"),
        lit(1).cast("bigint").alias("checked"),
        (~success).cast("bigint").alias("unexpected"),
        success.alias("success"),
    )
