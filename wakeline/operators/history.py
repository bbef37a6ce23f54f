"""Build a deduplicated state history. The feed repeats and revises states; the latest is kept.

``state_id`` defines the arrival order and can be of any orderable type.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    isnotnull,
    isnull,
    lit,
    struct,
)

from wakeline.functions.coerce import floor_to_interval, iso_instant
from wakeline.functions.text import normalize_aircraft_id
from wakeline.operators.ordering import latest_per_key, number_rows
from wakeline.schema import HISTORY_KEY, TIMESTAMP_COLUMNS, STATE_COLUMNS

HOUR_S = 3600
DAY_S = 24 * HOUR_S
UNKNOWN_TIME_PARTITION = "unknown"


def with_state_id(states: DataFrame) -> DataFrame:
    """Add ``state_id`` to flattened states if missing, ordered by file name, then file position."""
    if "state_id" in states.columns:
        return states
    return states.withColumn("state_id", struct("source_snapshot", "pos"))


def build_history(states: DataFrame) -> DataFrame:
    """Deduplicate states, keeping the entire latest record per key. Key matching is null-safe."""
    order_cols = (
        ["state_id"] if "state_id" in states.columns else ["source_snapshot", "pos"]
    )
    return latest_per_key(states, HISTORY_KEY, order_cols)


def with_upsert_flags(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Add ``is_known`` (key already exists) and ``is_later`` (new key or newer record) flags.

    Records are compared by ``state_id`` if both have one, otherwise by file name and position.
    """
    join_key = struct(*HISTORY_KEY).alias("_key")
    order_exprs = {"by_id": col("state_id")}
    if "pos" in incoming_df.columns:
        order_exprs["by_place"] = struct("source_snapshot", "pos")
    existing_version = struct(
        *[expr.alias(name) for name, expr in order_exprs.items()]
    ).alias("_rival")
    # Semi-join first to avoid shuffling the existing states when Spark can broadcast the batch.
    matched_df = existing_df.select(join_key, existing_version).join(
        incoming_df.select(join_key), "_key", "left_semi"
    )
    is_later_exprs = [expr > col("_rival")[name] for name, expr in order_exprs.items()]
    joined_df = incoming_df.select("*", join_key).join(matched_df, "_key", "left")
    return joined_df.select(
        *incoming_df.columns,
        isnotnull("_rival").alias("is_known"),
        (isnull("_rival") | coalesce(*is_later_exprs)).alias("is_later"),
    )


def with_history_position(history: DataFrame) -> DataFrame:
    """Add ``history_pos``, the row number by contact time (nulls last), then arrival order."""
    return number_rows(
        history, [asc_nulls_last("last_contact"), "state_id"], "history_pos"
    ).rows


def cast_history_timestamps(history: DataFrame) -> DataFrame:
    """Parse any timestamp columns stored as ISO strings into timestamps."""
    dtypes = dict(history.dtypes)
    string_cols = [name for name in TIMESTAMP_COLUMNS if dtypes[name] == "string"]
    return history.withColumns({name: iso_instant(col(name)) for name in string_cols})


def deduplicate_by_content(states: DataFrame) -> DataFrame:
    """Return one row per group of records with identical content, for feeds without a usable key."""
    return (
        states.groupBy(*STATE_COLUMNS)
        .agg(
            F.max("state_id").alias("state_id"),
            F.min("state_id").alias("first_state_id"),
            count("*").alias("copies"),
            count_distinct("source_snapshot").alias("snapshots"),
        )
        .select(
            "state_id",
            "first_state_id",
            "icao24",
            "last_contact",
            "copies",
            "snapshots",
        )
    )


def hour_partition(time_col: str = "last_contact") -> Column:
    """Return the epoch time truncated to the hour, as a string partition value."""
    return floor_to_interval(col(time_col), HOUR_S).cast("string")


def history_partition() -> Column:
    """Return the partition value: the ``last_contact`` hour, or the ``time_position`` day if null.

    The value is derived from the key, so all versions of a state land in the same partition. States
    with neither timestamp share one partition, which holds at most one row per aircraft.
    """
    day = floor_to_interval(col("time_position"), DAY_S).cast("string")
    return coalesce(hour_partition(), concat_ws("-", lit(UNKNOWN_TIME_PARTITION), day))


def latest_snapshot_name(states: DataFrame) -> Column:
    """Return the maximum snapshot name as a scalar subquery that Spark can push down to the scan."""
    return states.agg(F.max("source_snapshot")).scalar()


def newest_snapshot(states: DataFrame) -> DataFrame:
    """Filter states to the latest snapshot by name."""
    return states.filter(col("source_snapshot") == latest_snapshot_name(states))


def filter_identified_aircraft(df: DataFrame) -> DataFrame:
    """Trim and lowercase ``icao24``, dropping rows where it is null or empty."""
    return df.withColumn("icao24", normalize_aircraft_id()).filter("icao24 != ''")
