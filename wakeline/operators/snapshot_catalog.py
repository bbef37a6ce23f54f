"""List, summarize and order the snapshots in a table of states."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc

from wakeline.operators.history import latest_snapshot_name
from wakeline.operators.ordering import NumberedRows, number_rows


def summarize_snapshots(states: DataFrame) -> DataFrame:
    """Count rows, distinct aircraft and countries per snapshot, and flag the latest snapshot."""
    return (
        states.groupBy("source_snapshot")
        .agg(
            F.max("snapshot_time").alias("snapshot_time"),
            count("*").alias("row_count"),
            count_distinct("icao24").alias("aircraft"),
            count_distinct("origin_country").alias("countries"),
        )
        .withColumn("is_newest", col("source_snapshot") == latest_snapshot_name(states))
    )


def number_snapshots(states: DataFrame) -> NumberedRows:
    """Return each snapshot with its ``row_count`` and a ``snapshot_no`` assigned in name order."""
    row_counts = states.groupBy("source_snapshot").agg(count("*").alias("row_count"))
    return number_rows(row_counts, ["source_snapshot"], "snapshot_no")


def split_reference_current(states: DataFrame) -> DataFrame:
    """Add ``is_current``: false for the first half of the snapshots by name, true for the rest."""
    catalog, total = number_snapshots(states)
    cutoff_row = (
        catalog.filter(f"snapshot_no = {total // 2 + 1}")
        .select("source_snapshot")
        .first()
    )
    cutoff = cutoff_row.source_snapshot if cutoff_row else ""
    return states.withColumn("is_current", col("source_snapshot") >= cutoff)


def get_latest_snapshot_names(states: DataFrame, limit: int) -> list[str]:
    """Return up to ``limit`` snapshot names in descending order (latest first)."""
    names = states.select("source_snapshot").distinct().orderBy(desc("source_snapshot"))
    return [row.source_snapshot for row in names.take(limit)]
