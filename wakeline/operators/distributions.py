"""Exact quantiles and moments for groups of any size.

Spark's built-in ``percentile`` and ``median`` buffer a group's values in a single task's memory.
This module instead builds a fine-grained histogram to find the bin containing each target rank. A
second pass ranks the distinct values in those bins only, so the remaining rows are never shuffled.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    flatten,
    inline,
    lit,
    struct,
    transform,
    var_pop,
    xxhash64,
)

from wakeline.functions.literals import complex_literal
from wakeline.operators.balance import TASK_ROWS, Lookup
from wakeline.operators.ordering import local_running_sums, running_sums

# Monotonically non-decreasing in the value. Bin width is about 0.1% of the value, and the cap
# keeps the number of bins under a million across the full double range.
_BIN_EXPR = "floor(4096 * signum(value) * sqrt(sqrt(sqrt(least(abs(value), 1e16)))))"


def unpivot_numeric_columns(
    df: DataFrame,
    id_columns: Sequence[str],
    columns: Sequence[tuple[str, str]],
    label_col: str,
) -> DataFrame:
    """Unpivot ``(name, column)`` pairs, with names in ``label_col`` and doubles in ``value``."""
    value_columns = [expr(f"double({column}) as {name}") for name, column in columns]
    return df.unpivot(list(id_columns), value_columns, label_col, "value")


def describe(
    df: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float],
    additive_aggs: Mapping[str, Column] | None = None,
    max_task_rows: int = TASK_ROWS,
    few_keys: bool = False,
) -> DataFrame:
    """Summarize the ``value`` column per key. ``df`` is scanned twice, so should be cheap to read.

    The result has ``value_count``, ``null_count``, ``min_value``, ``max_value``, ``mean_value``,
    ``squared_deviations``, and one column per entry in ``quantiles`` (linearly interpolated) and
    ``additive_aggs`` (which must be additive over disjoint sets of values). Set ``few_keys`` if key
    cardinality does not grow with the data, to avoid joining the first pass back to the input.
    """
    binned = df.withColumn("bin", expr(_BIN_EXPR))
    # A struct of the keys is never null, which makes joins on it null-safe.
    group_key = struct(lit(0).alias("_any"), *keys).alias("group")
    summary = _summarize_bins(binned, keys, quantiles, additive_aggs or {}).select(
        "*", group_key
    )
    positions = (
        _LiteralQuantilePositions(summary)
        if few_keys
        else _TableQuantilePositions(summary)
    )
    counts = (
        positions.narrow(binned.select(group_key, "bin", "value"))
        .groupBy("group", "bin", "value")
        .agg(count("*").alias("n"))
    )
    accumulate = (
        local_running_sums if positions.largest_bin <= max_task_rows else running_sums
    )
    ranked = accumulate(counts, ["group", "bin"], ["value"], ["n"])
    bounds = positions.attach(ranked).filter(
        "offset >= n_running - n and offset < n_running"
    )
    interpolated = bounds.groupBy("group").agg(*map(_interpolate, quantiles))
    return positions.summary.join(interpolated, "group", "left").drop("group", "places")


class _TableQuantilePositions:
    """Quantile positions stored in a lookup table, for any number of groups."""

    def __init__(self, summary: DataFrame) -> None:
        self._lookup = Lookup(summary)
        self.summary = self._lookup.rows
        self.largest_bin = (
            self.summary.selectExpr("max(array_max(places.size))").first()[0] or 0
        )

    def narrow(self, binned: DataFrame) -> DataFrame:
        """Filter to rows whose bin contains a quantile position for their group."""
        target_bins = self._lookup.select(
            "group", expr("explode(array_distinct(places.bin)) as bin")
        )
        # Filtering on bin alone drops most rows, and the bin count is bounded, so broadcast is safe.
        candidates = binned.join(
            broadcast(target_bins.rows.select("bin").distinct()), "bin", "left_semi"
        )
        return target_bins.join_to(candidates, ["group", "bin"])

    def attach(self, df: DataFrame) -> DataFrame:
        """Join each row to every quantile position in its group and bin."""
        return self._lookup.select("group", inline("places")).join_to(
            df, ["group", "bin"]
        )


class _LiteralQuantilePositions:
    """Quantile positions embedded in the query plan as a literal, for a small number of groups."""

    def __init__(self, summary: DataFrame) -> None:
        bin_hashes = transform(
            "places", lambda position: xxhash64("group", position.bin)
        )
        summary_rows = summary.withColumn("_marks", bin_hashes).collect()
        groups = [row.asDict(recursive=True) for row in summary_rows]
        self._marks = sorted(
            {bin_hash for group in groups for bin_hash in group.pop("_marks")}
        )
        self._groups = complex_literal(
            groups, f"array<{summary.schema.simpleString()}>"
        )
        self.summary = summary.sparkSession.range(1, numPartitions=1).select(
            inline(self._groups)
        )
        sizes = [
            position["size"]
            for group in groups
            for position in group["places"]
            if position
        ]
        self.largest_bin = max(sizes, default=0)

    def narrow(self, binned: DataFrame) -> DataFrame:
        """Filter with one hash lookup per row. ``attach`` drops false positives from collisions."""
        return binned.filter(xxhash64("group", "bin").isin(self._marks))

    def attach(self, df: DataFrame) -> DataFrame:
        return df.select("*", inline(self._in_bin()))

    def _in_bin(self) -> Column:
        positions = flatten(
            F.filter(self._groups, lambda row: row.group == col("group")).places
        )
        return F.filter(positions, lambda position: position.bin == col("bin"))


def _summarize_bins(
    binned: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float],
    additive_aggs: Mapping[str, Column],
) -> DataFrame:
    """Compute counts, moments and quantile positions per key.

    ``places`` holds the positions of the two values that bracket each quantile.
    """
    histogram = binned.groupBy(*keys, "bin").agg(
        count("*").alias("occurrences"),
        count("value").alias("n"),
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
        F.sum("value").alias("mass"),
        var_pop("value").alias("variance"),
        *[aggregate.alias(name) for name, aggregate in additive_aggs.items()],
    )
    position_exprs = [
        f"""min(struct(bin, n as size, '{name}' as quantile, {rank} - (n_running - n) as offset,
                       {fractional_rank} % 1 as weight)) filter (where n_running > {rank} and n > 0)"""
        for name, probability in quantiles.items()
        for fractional_rank in [f"{probability}D * (n_total - 1)"]
        for rank in (f"floor({fractional_rank})", f"ceil({fractional_rank})")
    ]
    bin_mean_offset = "try_divide(mass, n) - try_divide(mass_total, n_total)"
    return (
        local_running_sums(histogram, keys, ["bin"], ["n", "mass"])
        .groupBy(*keys)
        .agg(
            F.sum("n").alias("value_count"),
            expr("sum(occurrences - n) as null_count"),
            F.min("least").alias("min_value"),
            F.max("greatest").alias("max_value"),
            expr("try_divide(sum(mass), sum(n)) as mean_value"),
            expr(
                f"sum(n * (variance + pow({bin_mean_offset}, 2))) as squared_deviations"
            ),
            *[F.sum(name).alias(name) for name in additive_aggs],
            expr(f"array({', '.join(position_exprs)}) as places"),
        )
    )


def _interpolate(name: str) -> Column:
    lower, upper, weight = (
        f"{aggregate} filter (where quantile = '{name}')"
        for aggregate in ("min(value)", "max(value)", "max(weight)")
    )
    return expr(f"{lower} + ({upper} - {lower}) * {weight}").alias(name)
