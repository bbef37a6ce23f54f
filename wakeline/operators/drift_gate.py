"""The drift gate: verdicts on pairs of snapshots, and its replay over a whole history."""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_size,
    col,
    expr,
    greatest,
    least,
    sort_array,
    try_divide,
    when,
)

from wakeline.functions.literals import create_local_df, texts
from wakeline.operators.balance import TASK_ROWS, join_lookup
from wakeline.operators.drift import compare_columns
from wakeline.operators.snapshot_catalog import number_snapshots
from wakeline.settings import DriftSettings
from wakeline.sources.workspace import materialize

# The replay holds the pass or fail of one page of this many snapshots in memory, and nothing else.
REPLAY_PAGE_SIZE = 20_000

_FAILING_DECISIONS = ("no_columns", "dataset_drift_detected")
_PAIR_KEYS = ("current_no", "reference_no")
_LOOK_AHEAD = 3


class SnapshotPair(NamedTuple):
    """Two snapshots by their ``snapshot_no``."""

    current_no: int
    reference_no: int


def compare_snapshots(
    reference: DataFrame,
    current: DataFrame,
    settings: DriftSettings = DriftSettings(),
    small_groups: bool = False,
) -> DataFrame:
    """The test of each column between two tables of states. A column one lacks has no values."""
    reference_side, current_side = (
        side.selectExpr(
            *[
                name if name in side.columns else f"null as {name}"
                for name in settings.columns
            ],
            f"{is_current} as is_current",
        )
        for side, is_current in ((reference, False), (current, True))
    )
    return compare_columns(
        reference_side.unionByName(current_side), [], settings, small_groups
    )


def summarize_tests(
    tests: DataFrame, keys: Sequence[str], settings: DriftSettings
) -> DataFrame:
    """Fold the column tests of each comparison into which were removed, tested and drifted."""
    tested = expr("collect_list(column_name) filter (where test_name != 'removed')")
    drifted = expr("collect_list(column_name) filter (where drifted)")
    return tests.groupBy(*keys).agg(
        array_size(tested).alias("tested_columns"),
        sort_array(array_except(texts(settings.columns), tested)).alias(
            "removed_columns"
        ),
        sort_array(drifted).alias("drifted_columns"),
    )


def detect_dataset_drift(
    tests: DataFrame, settings: DriftSettings = DriftSettings()
) -> DataFrame:
    """One row on one comparison: its columns, the share that drifted, and if that is too many."""
    summary = summarize_tests(tests, [], settings).withColumn(
        "drifted_share", _drifted_share()
    )
    return summary.withColumn(
        "dataset_drifted", col("drifted_share") >= settings.drift_share
    )


def with_gate_decision(summaries: DataFrame, settings: DriftSettings) -> DataFrame:
    """Add ``decision`` and ``gate_passed`` to summaries that have the row counts of both sides.

    Samples too small or too unequal to compare pass: they are no evidence of drift.
    """
    fewer = least("current_rows", "reference_rows")
    more = greatest("current_rows", "reference_rows")
    decision = (
        when(col("tested_columns") == 0, "no_columns")
        .when(fewer < settings.min_rows, "insufficient_rows")
        .when(more > fewer * settings.max_row_ratio, "reference_not_comparable")
        .when(_drifted_share() >= settings.drift_share, "dataset_drift_detected")
        .otherwise("passed")
    )
    decided = summaries.withColumn("decision", decision)
    return decided.withColumn("gate_passed", ~col("decision").isin(*_FAILING_DECISIONS))


class SnapshotSeries:
    """The snapshots of a table of states in order, ready for comparing many pairs at once."""

    def __init__(
        self,
        states: DataFrame,
        settings: DriftSettings = DriftSettings(),
        task_rows: int = TASK_ROWS,
    ) -> None:
        self._states = states.select("source_snapshot", *settings.columns)
        self._settings = settings
        self._task_rows = task_rows
        self._catalog, self._total = number_snapshots(states)
        self._has_large_pairs = not self._catalog.filter(
            f"2 * row_count > {task_rows}"
        ).isEmpty()

    def compare_neighbours(self) -> DataFrame:
        """The column tests of every snapshot against the one before it."""
        numbers = self._catalog.selectExpr(
            "snapshot_no current_no", "snapshot_no - 1 reference_no"
        )
        pairs = self._described(numbers)
        names = pairs.select(*_PAIR_KEYS, "source_snapshot", "reference_snapshot")
        return (
            self._compare(pairs, self._states)
            .join(names, list(_PAIR_KEYS))
            .drop(*_PAIR_KEYS)
        )

    def replay_gate(self, page_size: int = REPLAY_PAGE_SIZE) -> DataFrame:
        """Judge each snapshot against the last one that passed.

        Each verdict decides the next comparison, but one job per snapshot would take forever. So
        the replay guesses that every unjudged snapshot passes, judges all pairs on that path in
        one job, and repeats this only for the places where a failure has changed the path.
        """
        pages, reference_no = [], 1
        for first in range(1, self._total + 1, page_size):
            page = range(first, min(first + page_size, self._total + 1))
            verdicts, reference_no = self._replay_page(page, reference_no)
            pages.append(verdicts)
        return reduce(
            DataFrame.unionByName, pages or [self._judge([], self._states)]
        ).drop(*_PAIR_KEYS)

    def _replay_page(self, page: range, reference_no: int) -> tuple[DataFrame, int]:
        states = self._states_of(page, reference_no)
        passed: dict[SnapshotPair, bool] = {}
        judged = []
        while unjudged := _get_pairs_to_evaluate(
            path := _simulate_gate_path(page, reference_no, passed), passed
        ):
            judged.append(materialize(self._judge(unjudged, states)))
            for *pair, gate_passed in (
                judged[-1].select(*_PAIR_KEYS, "gate_passed").collect()
            ):
                passed[SnapshotPair(*pair)] = gate_passed
        on_path = reduce(DataFrame.unionByName, judged).join(
            self._table(path), list(_PAIR_KEYS)
        )
        last = path[-1]
        return materialize(on_path), (
            last.current_no if passed[last] else last.reference_no
        )

    def _states_of(self, page: range, reference_no: int) -> DataFrame:
        """The states of a page and of the reference it starts from, as a filter on the scan."""
        ends = self._catalog.filter(
            col("snapshot_no").isin(page[0], page[-1], reference_no)
        )
        names = dict(ends.select("snapshot_no", "source_snapshot").collect())
        snapshot = col("source_snapshot")
        in_page = snapshot.between(names[page[0]], names[page[-1]])
        return self._states.filter(in_page | (snapshot == names[reference_no]))

    def _judge(self, wanted: Sequence[SnapshotPair], states: DataFrame) -> DataFrame:
        pairs = self._described(self._table(wanted))
        summaries = summarize_tests(
            self._compare(pairs, states), _PAIR_KEYS, self._settings
        )
        return with_gate_decision(
            summaries.join(pairs, list(_PAIR_KEYS)), self._settings
        )

    def _table(self, pairs: Sequence[SnapshotPair]) -> DataFrame:
        return create_local_df(
            self._states.sparkSession, pairs, "current_no long, reference_no long"
        )

    def _described(self, pairs: DataFrame) -> DataFrame:
        catalog = self._catalog.select("snapshot_no", "source_snapshot", "row_count")
        current = catalog.toDF("current_no", "source_snapshot", "current_rows")
        reference = catalog.toDF("reference_no", "reference_snapshot", "reference_rows")
        return pairs.join(current, "current_no").join(reference, "reference_no")

    def _compare(self, pairs: DataFrame, states: DataFrame) -> DataFrame:
        roles = pairs.selectExpr(
            *_PAIR_KEYS,
            f"current_rows + reference_rows > {self._task_rows} as is_large",
            "stack(2, source_snapshot, true, reference_snapshot, false) as (snapshot, is_current)",
        )
        named = states.withColumnRenamed("source_snapshot", "snapshot")
        sides = join_lookup(named, roles, ["snapshot"])
        small = sides.filter("not is_large")
        large = sides.filter("is_large")
        tests = compare_columns(small, _PAIR_KEYS, self._settings, small_groups=True)
        if not self._has_large_pairs:
            return tests
        return tests.unionByName(compare_columns(large, _PAIR_KEYS, self._settings))


def _drifted_share() -> Column:
    return try_divide(array_size("drifted_columns"), "tested_columns")


def _simulate_gate_path(
    page: range, reference_no: int, passed: Mapping[SnapshotPair, bool]
) -> list[SnapshotPair]:
    """The comparisons that the gate makes in a page if all those not judged yet pass."""
    path = []
    for current_no in page:
        path.append(SnapshotPair(current_no, reference_no))
        if passed.get(path[-1], True):
            reference_no = current_no
    return path


def _get_pairs_to_evaluate(
    path: Sequence[SnapshotPair], passed: Mapping[SnapshotPair, bool]
) -> list[SnapshotPair]:
    """The unjudged pairs of a path, and more for a reference that failures keep in place.

    The longer it has been kept, the further it is tried ahead, so a run of ``n`` failures takes
    about ``log n`` jobs.
    """
    wanted = set()
    for current_no, reference_no in set(path) - passed.keys():
        failures = max(current_no - reference_no - 1, 0)
        last_no = min(current_no + _LOOK_AHEAD * failures, path[-1].current_no)
        wanted.update(
            SnapshotPair(no, reference_no) for no in range(current_no, last_no + 1)
        )
    return sorted(wanted - passed.keys())
