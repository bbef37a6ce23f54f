"""Skew-resistant ranking, running totals and as-of joins.

A window function sorts each of its partitions in a single task. These operators instead range
partition rows on the full sort key, as a distributed sort does, so a large group spans many ranges
of similar size. Each range is processed independently, then adjusted using aggregates of the other
ranges. Range boundaries are sampled, so the ranges are materialized before being read twice.
"""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    desc,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
)

from wakeline.functions.literals import complex_literal
from wakeline.sources.workspace import materialize

SortOrder = Sequence[Column | str]

# monotonically_increasing_id stores the row index in these low bits and the partition ID above them.
_ROW_INDEX_BITS = 33


class NumberedRows(NamedTuple):
    """A DataFrame with row numbers and its total row count."""

    rows: DataFrame
    total: int


def top_n_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    limit: int,
    row_number_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``row_number_col``.

    For limits up to 1000 Spark also applies the limit before the shuffle, so each task emits at most
    ``limit`` rows per key regardless of group size.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumn(row_number_col, F.row_number().over(window)).filter(
        f"{row_number_col} <= {limit}"
    )


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordered by ``order_cols``. Null keys compare equal."""
    return top_n_per_key(
        rows, keys, [desc(name) for name in order_cols], 1, "_place"
    ).drop("_place")


def collect_limited_rows(limited_df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Aggregate the result of a ``limit`` into one ``entries`` array, sorted ascending by ``order``."""
    entry = struct(*order, *[name for name in limited_df.columns if name not in order])
    return limited_df.agg(sort_array(collect_list(entry)).alias("entries"))


def number_limited_rows(
    limited_df: DataFrame, order: Sequence[str], row_number_col: str
) -> DataFrame:
    """Add 1-based row numbers to the result of a ``limit``, sorted ascending by ``order``."""
    exploded_df = collect_limited_rows(limited_df, order).select(posexplode("entries"))
    return exploded_df.selectExpr("col.*", f"pos + 1 as {row_number_col}")


def number_rows(rows: DataFrame, order: SortOrder, row_number_col: str) -> NumberedRows:
    """Assign consecutive global row numbers starting at 1. ``order`` must have no ties."""
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed_df = materialize(
        sorted_df.withColumn(row_number_col, monotonically_increasing_id())
    )
    partition_id = shiftright(row_number_col, _ROW_INDEX_BITS).cast("int")
    partition_sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(
            partition_sizes.get(i, 0)
            for i in range(max(partition_sizes, default=0) + 1)
        ),
    ]
    row_index = col(row_number_col) % (1 << _ROW_INDEX_BITS)
    row_number = complex_literal(offsets, "array<bigint>")[partition_id] + row_index + 1
    return NumberedRows(indexed_df.withColumn(row_number_col, row_number), offsets[-1])


def running_sums(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], amounts: Sequence[str]
) -> DataFrame:
    """Add ``<amount>_running`` (inclusive cumulative sum) and ``<amount>_total`` per key."""
    partitioned_df = _partition_by_range(rows, [*keys, *order])
    preceding_window, full_window = _range_summary_windows(keys)
    offsets = {}
    for name in amounts:
        offsets[f"{name}_running"] = F.sum(name).over(preceding_window)
        offsets[f"{name}_total"] = F.sum(name).over(full_window) - col(name)
    # At most one key spans each range boundary, so this averages fewer than two rows per range.
    boundary_offsets = (
        partitioned_df.groupBy("_range", *keys)
        .agg(*[F.sum(name).alias(name) for name in amounts])
        .select(
            struct("_range", *keys).alias("_piece"),
            struct(*[offset.alias(name) for name, offset in offsets.items()]).alias(
                "_rest"
            ),
            count("*").over(full_window).alias("_pieces"),
        )
        .filter("_pieces > 1")
    )
    return (
        local_running_sums(
            _assign_one_range_per_task(partitioned_df),
            ["_range", *keys],
            order,
            amounts,
        )
        .withColumn("_piece", struct("_range", *keys))
        .join(broadcast(boundary_offsets), "_piece", "left")
        .withColumns(
            {name: expr(f"{name} + coalesce(_rest.{name}, 0)") for name in offsets}
        )
        .drop("_range", "_piece", "_rest", "_pieces")
    )


def local_running_sums(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], amounts: Sequence[str]
) -> DataFrame:
    """Compute ``running_sums`` with a plain window, for groups known to fit in a single task."""
    window = Window.partitionBy(*keys).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return rows.withColumns(
        {f"{name}_running": F.sum(name).over(running_window) for name in amounts}
        | {f"{name}_total": F.sum(name).over(full_window) for name in amounts}
    )


def asof_join_running_max(
    probes: DataFrame,
    probe_time_col: str,
    events: DataFrame,
    event_time_col: str,
    value_col: str,
) -> DataFrame:
    """Add to each probe row the maximum ``value_col`` among events at or before its timestamp.

    This is an as-of join without join keys: probes and events are unioned into one timeline and a
    running maximum is computed over it. Rows with equal timestamps are distributed by content hash.
    """
    event_rows = events.filter(col(event_time_col).isNotNull()).select(
        col(event_time_col).alias("_time"), lit(False).alias("_is_probe"), value_col
    )
    probe_rows = probes.withColumns(
        {"_time": col(probe_time_col), "_is_probe": lit(True)}
    )
    timeline = probe_rows.unionByName(event_rows, allowMissingColumns=True).withColumns(
        {"_line": lit(0), "_tie": F.hash(*probes.columns, value_col)}
    )
    order = ["_time", "_is_probe", "_tie"]
    partitioned_df = _partition_by_range(timeline, order)
    preceding_window, _ = _range_summary_windows(["_line"])
    # One row per range, so this is small enough to broadcast.
    preceding_max_df = (
        partitioned_df.groupBy("_line", "_range")
        .agg(F.max(value_col).alias(value_col))
        .select("_range", F.max(value_col).over(preceding_window).alias("_carried"))
    )
    running_window = Window.partitionBy("_range").orderBy(*order)
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        _assign_one_range_per_task(partitioned_df)
        .withColumn(value_col, F.max(value_col).over(running_window))
        .filter("_is_probe")
        .join(broadcast(preceding_max_df), "_range")
        .select(*probes.columns, greatest(value_col, "_carried").alias(value_col))
    )


def _partition_by_range(rows: DataFrame, order: SortOrder) -> DataFrame:
    return materialize(
        rows.repartitionByRange(*order).withColumn("_range", spark_partition_id())
    )


def _assign_one_range_per_task(partitioned_df: DataFrame) -> DataFrame:
    """Repartition by range ID (one file per range); hash partitioning would assign ranges unevenly."""
    parallelism = partitioned_df.sparkSession.sparkContext.defaultParallelism
    return partitioned_df.repartitionById(
        max(len(partitioned_df.inputFiles()), parallelism), "_range"
    )


def _range_summary_windows(keys: Sequence[str]) -> tuple[WindowSpec, WindowSpec]:
    """Return two windows over a key's per-range aggregates: preceding ranges and all ranges."""
    window = Window.partitionBy(*keys).orderBy("_range")
    return (
        window.rowsBetween(Window.unboundedPreceding, -1),
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing),
    )
