"""Build training sequences: sliding windows of an aircraft's states, with the next as the target.

Each sequence is one flat row. The window's last state keeps its column names, the state ``k``
steps before it has the suffix ``_lag<k>``, and the target state has the prefix ``target_``.
"""

import math
from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, desc, expr, when

from wakeline.functions.coerce import floor_to_interval
from wakeline.operators.balance import TASK_ROWS, Lookup
from wakeline.operators.ordering import number_rows, top_n_per_key
from wakeline.schema import FEATURES, TRACK_COLUMNS
from wakeline.settings import TrainingSettings, require_positive, require_fraction
from wakeline.sources.workspace import materialize

MAX_GAP_S = TrainingSettings.max_gap_s
TRACK_ORDER = ("last_contact", "state_id")
SEQUENCE_ORDER = ("target_time", "icao24", "target_state_id")

_SLICE_KEYS = ("icao24", "_slice")
_TARGET_COLUMNS = {
    "target_state_id": "state_id",
    "target_time": "last_contact",
    "target_latitude": "latitude",
    "target_longitude": "longitude",
    "target_on_ground": "on_ground",
}
PAIR_COLUMNS = (
    "state_id",
    "icao24",
    "last_contact",
    "latitude",
    "longitude",
    *_TARGET_COLUMNS,
    "delta_latitude",
    "delta_longitude",
)


class DatasetSplit(NamedTuple):
    """Sequences labeled with ``sequence_pos`` and ``subset``, plus the size of each subset.

    ``cut_times`` maps the last fit and last training positions to their target times. Positions
    are computed at read time, so only filters on these times can skip the files of other subsets.
    """

    rows: DataFrame
    fit_count: int
    validation_count: int
    test_count: int
    cut_times: dict[int, int]

    @property
    def training_count(self) -> int:
        return self.fit_count + self.validation_count

    @property
    def total(self) -> int:
        return self.training_count + self.test_count

    @property
    def training(self) -> DataFrame:
        """The ``fit`` and ``validation`` sequences."""
        return self._up_to(self.training_count)

    @property
    def held_out(self) -> DataFrame:
        """The ``validation`` and ``test`` sequences."""
        return self._after(self.fit_count)

    @property
    def test(self) -> DataFrame:
        return self._after(self.training_count)

    def subset(self, name: str) -> DataFrame:
        """Return the subset with the given name."""
        return (
            self.test if name == "test" else self.training.filter(col("subset") == name)
        )

    def _up_to(self, cutoff: int) -> DataFrame:
        df = self.rows.filter(f"sequence_pos <= {cutoff}")
        return df.filter(col("target_time") <= self.cut_times[cutoff]) if cutoff else df

    def _after(self, cutoff: int) -> DataFrame:
        df = self.rows.filter(f"sequence_pos > {cutoff}")
        return df.filter(col("target_time") >= self.cut_times[cutoff]) if cutoff else df


def lag_column_name(name: str, lag: int) -> str:
    """Return the column name for ``name`` at ``lag`` steps before the window's last state."""
    return f"{name}_lag{lag}" if lag else name


def window_columns(name: str, window_size: int) -> list[str]:
    """Return the column names for ``name`` at each step of a window, oldest first."""
    return [lag_column_name(name, lag) for lag in reversed(range(window_size))]


def feature_matrix(window_size: int, features: Sequence[str] = FEATURES) -> Column:
    """Build one feature array per state in the window, oldest first; booleans become 1 or 0."""
    steps = [
        ", ".join(f"double({lag_column_name(name, lag)})" for name in features)
        for lag in reversed(range(window_size))
    ]
    return array(*[expr(f"array({step})") for step in steps])


def filter_track_points(history: DataFrame) -> DataFrame:
    """Keep states with a non-null aircraft ID, timestamp, position and on-ground flag."""
    return history.filter(" and ".join(f"{name} is not null" for name in TRACK_COLUMNS))


def build_sequences(
    history: DataFrame,
    window_size: int = 1,
    max_gap_s: int | None = MAX_GAP_S,
    features: Sequence[str] = FEATURES,
    slice_rows: int = TASK_ROWS,
) -> DataFrame:
    """Build a row per run of ``window_size`` states plus a target, with no gap over ``max_gap_s``.

    To bound task size, tracks are partitioned into slices of at most ``slice_rows`` rows. Each
    slice is padded with the first states of the next to complete windows that cross the boundary.
    """
    require_positive("window_size", window_size)
    lag_cols = list(
        dict.fromkeys(["state_id", "last_contact", "latitude", "longitude", *features])
    )
    points = filter_track_points(history).select(
        *dict.fromkeys([*TRACK_COLUMNS, *lag_cols])
    )
    sliced = slice_tracks(points, window_size, max_gap_s, slice_rows).repartition(
        *_SLICE_KEYS
    )
    leading_rows = top_n_per_key(
        sliced, _SLICE_KEYS, TRACK_ORDER, window_size, "_borrowed"
    )
    overlap = leading_rows.withColumn("_slice", col("_slice") - 1).repartition(
        *_SLICE_KEYS
    )
    padded = sliced.unionByName(overlap, allowMissingColumns=True)

    def lead_sql(name: str, offset: int) -> str:
        window_spec = (
            f"partition by {', '.join(_SLICE_KEYS)} order by {', '.join(TRACK_ORDER)}"
        )
        return f"lead({name}, {offset}) over ({window_spec})" if offset else name

    windows = padded.selectExpr(
        "icao24",
        "_borrowed",
        *[
            f"{lead_sql(name, step)} as {column}"
            for name in lag_cols
            for step, column in enumerate(window_columns(name, window_size))
        ],
        *[
            f"{lead_sql(name, window_size)} as {target}"
            for target, name in _TARGET_COLUMNS.items()
        ],
    ).filter("_borrowed is null and target_time is not null")
    if max_gap_s:
        time_cols = [*window_columns("last_contact", window_size), "target_time"]
        for earlier, later in zip(time_cols, time_cols[1:]):
            windows = windows.filter(f"{later} - {earlier} <= {max_gap_s}")
    return windows.drop("_borrowed").selectExpr(
        "*",
        "target_latitude - latitude as delta_latitude",
        "target_longitude - longitude as delta_longitude",
    )


def slice_tracks(
    points: DataFrame, window_size: int, max_gap_s: int | None, slice_rows: int
) -> DataFrame:
    """Add a ``_slice`` partition key so that each sequence spans at most two adjacent slices.

    With ``max_gap_s`` set, slices are time buckets as long as the longest possible sequence, which
    avoids a sort. Skewed aircraft, with more than ``slice_rows`` rows in a bucket, are sliced by
    rank instead. Without ``max_gap_s``, all aircraft are sliced by rank.
    """

    def slice_by_rank(tracks: DataFrame) -> DataFrame:
        numbered = number_rows(tracks, ["icao24", *TRACK_ORDER], "_slice").rows
        slice_size = max(min(slice_rows, 1000 * window_size), window_size)
        return numbered.withColumn("_slice", expr(f"_slice div {slice_size}"))

    if not max_gap_s:
        return slice_by_rank(points)
    bucket_s = window_size * max_gap_s
    time_bucket = expr(
        f"(last_contact - pmod(last_contact, {bucket_s})) div {bucket_s}"
    )
    oversized = (
        points.groupBy("icao24", time_bucket).count().filter(col("count") > slice_rows)
    )
    if oversized.count() == 0:
        return points.withColumn("_slice", time_bucket)
    hot_keys = Lookup(oversized.select("icao24").distinct())
    points = materialize(points)
    non_skewed = hot_keys.join_to(points, ["icao24"], "left_anti").withColumn(
        "_slice", time_bucket
    )
    return non_skewed.unionByName(
        slice_by_rank(hot_keys.join_to(points, ["icao24"], "left_semi"))
    )


def get_latest_sequences(sequences: DataFrame, limit: int) -> DataFrame:
    """Return the latest ``limit`` sequences by target time."""
    return sequences.orderBy(*[desc(name) for name in SEQUENCE_ORDER]).limit(limit)


def split_by_time(
    sequences: DataFrame,
    test_share: float = TrainingSettings.test_share,
    validation_share: float = TrainingSettings.validation_share,
) -> DatasetSplit:
    """Hold out the latest sequences for testing and the latest of the rest for validation."""
    require_fraction("test_share", test_share)
    require_fraction("validation_share", validation_share)
    numbered, total = number_rows(sequences, SEQUENCE_ORDER, "sequence_pos")
    training_count = _count_after_holdout(total, test_share)
    fit_count = _count_after_holdout(training_count, validation_share)
    subset = expr(
        f"case when sequence_pos <= {fit_count} then 'fit'"
        f" when sequence_pos <= {training_count} then 'validation' else 'test' end"
    )
    boundary_rows = numbered.filter(col("sequence_pos").isin(fit_count, training_count))
    cut_times = dict(boundary_rows.select("sequence_pos", "target_time").collect())
    sizes = fit_count, training_count - fit_count, total - training_count
    return DatasetSplit(numbered.withColumn("subset", subset), *sizes, cut_times)


def _count_after_holdout(count: int, holdout_share: float) -> int:
    return math.floor(count * (1 - Fraction(str(holdout_share))))


def compute_track_statistics(
    history: DataFrame, max_gap_s: int = MAX_GAP_S
) -> DataFrame:
    """Compute each aircraft's usable state count, sequence count and longest gap between contacts.

    States are pre-aggregated per second, so a slice of ``max_gap_s`` seconds has at most that many
    rows. Gaps are measured first within slices, where every consecutive pair is a sequence, and
    then between an aircraft's slices, of which there are only a few dozen per day.
    """
    per_second = filter_track_points(history).groupBy("icao24", "last_contact").count()
    points = per_second.withColumn(
        "slice", floor_to_interval(col("last_contact"), max_gap_s)
    )
    slice_window = Window.partitionBy("icao24", "slice").orderBy("last_contact")
    gap_s = col("last_contact") - F.lag("last_contact").over(slice_window)
    slices = (
        points.withColumn("gap", coalesce(gap_s, when(col("count") > 1, 0)))
        .groupBy("icao24", "slice")
        .agg(
            F.sum("count").alias("states"),
            F.min("last_contact").alias("opens"),
            F.max("last_contact").alias("closes"),
            F.max("gap").alias("inner_gap"),
        )
    )
    aircraft_window = Window.partitionBy("icao24").orderBy("slice")
    tracks = materialize(
        slices.withColumn(
            "entry_gap", col("opens") - F.lag("closes").over(aircraft_window)
        )
        .groupBy("icao24")
        .agg(
            F.sum("states").alias("observations"),
            F.min("opens").alias("first_contact"),
            F.max("closes").alias("final_contact"),
            expr("max(greatest(inner_gap, entry_gap))").alias("longest_gap_s"),
            expr(f"sum(states - 1) + count_if(entry_gap <= {max_gap_s})").alias(
                "sequences"
            ),
        )
    )
    max_observations = tracks.agg(F.max("observations")).scalar()
    return tracks.withColumn("is_longest", col("observations") == max_observations)
