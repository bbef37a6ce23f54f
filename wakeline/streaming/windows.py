"""Event-time windows and sessions that stay exact with arbitrarily late data.

Each micro-batch is reduced to partial aggregates and merged with the affected stored rows; only
those rows are written. Merging sums counts and is not idempotent, so each output table records
its last micro-batch ID to skip replays.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from wakeline.functions.attention import alert_counts, traffic_priority
from wakeline.functions.coerce import floor_to_interval
from wakeline.operators.alerts import score_states
from wakeline.operators.history import HOUR_S, hour_partition
from wakeline.operators.sequences import MAX_GAP_S
from wakeline.sources.files import join
from wakeline.sources.keyed import KeyedTable
from wakeline.sources.workspace import cached
from wakeline.streaming.job import StreamJob, build_foreach_batch_job

INTERVAL_S = 300


def maintain_traffic_windows(
    states: DataFrame, folder: str, interval_s: int = INTERVAL_S
) -> StreamJob:
    """Maintain traffic and alert counts per tumbling window.

    The aircraft seen in each window are also stored, to keep the distinct count exact.
    """
    intervals_dir = join(folder, "intervals")
    visit_key = ["interval_start", "icao24"]
    count_columns = ("states", "aircraft", "attention_count", "critical_count")

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        partition_expr = hour_partition("interval_start")
        visits = KeyedTable(
            batch.sparkSession, join(folder, "visits"), visit_key, partition_expr
        )
        intervals = KeyedTable(
            batch.sparkSession, intervals_dir, visit_key[:1], partition_expr
        )
        batch_counts = batch.groupBy(visit_key).agg(
            count("*").alias("states"), *alert_counts()
        )
        with cached(batch_counts):
            hours = visits.partitions_of(batch_counts)
            new_visits = batch_counts.filter("icao24 is not null").select(visit_key)
            if visits.exists:
                new_visits = new_visits.join(visits.read(hours), visit_key, "left_anti")
            # Write the intervals first: they depend on the visits table's pre-upsert contents.
            if not intervals.has_batch(batch_id):
                partials = batch_counts.unionByName(
                    new_visits.withColumn("aircraft", lit(1)), True
                )
                if intervals.exists:
                    existing_totals = intervals.read(hours).join(
                        batch_counts, visit_key[:1], "left_semi"
                    )
                    partials = partials.unionByName(existing_totals, True)
                totals = (
                    partials.groupBy(visit_key[:1])
                    .agg(*_sum_columns(*count_columns))
                    .fillna(0)
                )
                totals_with_priority = totals.withColumn("priority", traffic_priority())
                intervals.upsert(totals_with_priority, batch_id=batch_id)
            visits.upsert(new_visits)

    scored = score_states(states.filter("last_contact is not null")).select(
        floor_to_interval(col("last_contact"), interval_s).alias("interval_start"),
        "icao24",
        "status",
    )
    return build_foreach_batch_job(scored, folder, intervals_dir, apply_batch)


def maintain_segments(
    states: DataFrame, folder: str, max_gap_s: int = MAX_GAP_S
) -> StreamJob:
    """Sessionize each aircraft's contacts into segments; a late row may merge two segments.

    Segments are partitioned by end hour. Those ending more than ``max_gap_s`` before a
    micro-batch's earliest contact cannot change, so partitions before that cutoff are pruned.
    """
    segments_dir = join(folder, "segments")

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        key = ["icao24", "segment_end"]
        table = KeyedTable(
            batch.sparkSession, segments_dir, key, hour_partition("segment_end")
        )
        if table.has_batch(batch_id):
            return
        partial_segments = _build_partial_segments(batch, max_gap_s)
        if not table.parts:
            table.reconcile(
                None, merge_segments(partial_segments, max_gap_s), batch_id=batch_id
            )
            return
        with cached(partial_segments):
            [earliest_contact] = partial_segments.agg(F.min("segment_start")).first()
            if earliest_contact is not None:
                recent_hours = [
                    hour
                    for hour in table.parts
                    if int(hour) + HOUR_S > earliest_contact - max_gap_s
                ]
                existing_segments = table.read(recent_hours).join(
                    partial_segments, "icao24", "left_semi"
                )
                merged_segments = merge_segments(
                    existing_segments.unionByName(partial_segments), max_gap_s
                )
                table.reconcile(existing_segments, merged_segments, batch_id=batch_id)

    contacts = states.filter("icao24 is not null and last_contact is not null")
    projected = contacts.select("icao24", "last_contact", "on_ground")
    return build_foreach_batch_job(projected, folder, segments_dir, apply_batch)


def merge_segments(segments: DataFrame, max_gap_s: int) -> DataFrame:
    """Merge segments of the same aircraft that overlap or are at most ``max_gap_s`` apart."""
    window = Window.partitionBy("icao24").orderBy("segment_start", "segment_end")
    max_previous_end = F.max("segment_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        segments.withColumn(
            "opens", col("segment_start") - max_previous_end > max_gap_s
        )
        .withColumn("segment_no", count_if("opens").over(window))
        .groupBy("icao24", "segment_no")
        .agg(
            F.min("segment_start").alias("segment_start"),
            F.max("segment_end").alias("segment_end"),
            *_sum_columns("reports", "ground_reports"),
        )
        .drop("segment_no")
    )


def _build_partial_segments(contacts: DataFrame, max_gap_s: int) -> DataFrame:
    """Pre-aggregate contacts into one segment per aircraft and ``max_gap_s`` time bucket.

    No gap within a bucket can exceed ``max_gap_s``. This leaves a few dozen rows per aircraft per
    day to sort, regardless of reporting frequency.
    """
    return (
        contacts.groupBy(
            "icao24", floor_to_interval(col("last_contact"), max_gap_s).alias("stretch")
        )
        .agg(
            F.min("last_contact").alias("segment_start"),
            F.max("last_contact").alias("segment_end"),
            count("*").alias("reports"),
            count_if("on_ground").alias("ground_reports"),
        )
        .drop("stretch")
    )


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]
