"""Incremental updates to the history and its training pairs from new, late and revised states.

A revision can arrive at any time, so no watermark could expire a key, and a state store would
grow into a second copy of the history. The stored table serves as the state instead: each
micro-batch reads only the affected hourly partitions and writes only the changed rows.
"""

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame

from wakeline.operators.history import (
    HOUR_S,
    build_history,
    hour_partition,
    with_upsert_flags,
)
from wakeline.operators.sequences import MAX_GAP_S, PAIR_COLUMNS, build_sequences
from wakeline.schema import HISTORY_KEY, TRACK_COLUMNS
from wakeline.sources.files import join
from wakeline.sources.keyed import KeyedTable
from wakeline.sources.stored_history import StoredHistory
from wakeline.sources.workspace import cached
from wakeline.streaming.job import StreamJob, build_foreach_batch_job

_PAIR_KEY = ("icao24", "last_contact", "state_id")


def maintain_history(states: DataFrame, folder: str) -> StreamJob:
    """Maintain the last delivered version of each state. ``folder`` may be a processed folder."""
    history_dir = join(folder, "history")

    def apply_batch(batch: DataFrame, _batch_id: int) -> None:
        history = StoredHistory(batch.sparkSession, history_dir)
        history.overwrite(history.compare(build_history(batch)).filter("is_later"))

    return build_foreach_batch_job(states, folder, history_dir, apply_batch)


def maintain_pairs(
    states: DataFrame, folder: str, max_gap_s: int = MAX_GAP_S
) -> StreamJob:
    """Maintain pairs of consecutive states per aircraft, deleting stale pairs.

    A changed state can only affect pairs of its aircraft that start up to ``max_gap_s`` before it.
    Those pairs are recomputed from the stored states, and only the differences are written.
    """
    pairs_dir = join(folder, "pairs")
    max_gap_hours = math.ceil(max_gap_s / HOUR_S)

    def build_pairs(points: DataFrame) -> DataFrame:
        return build_sequences(points, max_gap_s=max_gap_s, features=()).select(
            *PAIR_COLUMNS
        )

    def apply_batch(batch: DataFrame, _batch_id: int) -> None:
        spark = batch.sparkSession
        points = KeyedTable(
            spark, join(folder, "points"), HISTORY_KEY, hour_partition()
        )
        pairs = KeyedTable(spark, pairs_dir, _PAIR_KEY, hour_partition())
        with cached(build_history(batch)) as incoming:
            hours = points.partitions_of(incoming)
            flagged = with_upsert_flags(
                incoming, points.read(hours) if points.exists else incoming.limit(0)
            )
            points.upsert(flagged.filter("is_later").select(*incoming.columns))
            if not pairs.exists:
                pairs.reconcile(None, build_pairs(points.read()))
                return
            aircraft = incoming.select("icao24").distinct()
            affected_hours = _expand_hour_partitions(hours, -max_gap_hours, 0)
            existing_pairs, candidate_points = (
                df.join(aircraft, "icao24", "left_semi")
                for df in (
                    pairs.read(affected_hours),
                    points.read(
                        _expand_hour_partitions(affected_hours, 0, max_gap_hours)
                    ),
                )
            )
            pairs.reconcile(
                existing_pairs,
                build_pairs(candidate_points).filter(
                    pairs.partition.isin(affected_hours)
                ),
            )

    # Keep states without a position: they may be revisions that invalidate a usable state.
    keyed_states = states.filter("icao24 is not null and last_contact is not null")
    projected = keyed_states.select("state_id", "time_position", *TRACK_COLUMNS)
    return build_foreach_batch_job(projected, folder, pairs_dir, apply_batch)


def _expand_hour_partitions(
    hours: Iterable[str], min_offset: int, max_offset: int
) -> set[str]:
    return {
        str(int(hour) + offset * HOUR_S)
        for hour in hours
        for offset in range(min_offset, max_offset + 1)
    }
