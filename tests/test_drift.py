"""Tests for drift detection, the drift gate and replay, checked against pure-Python statistics."""

import json

import pytest
from pyspark.sql.functions import collect_set

from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_df,
    records,
    snapshot_name,
    make_state,
    read_table_rows,
)
from wakeline.functions.tails import chi_square_tail, kolmogorov_tail
from wakeline.jobs.gates import check_snapshot_drift, replay_drift_gate
from wakeline.operators.drift_gate import SnapshotSeries
from wakeline.plans import quality
from wakeline.schema import CATEGORIES, FLAGS, MEASURES
from wakeline.sources.stored import StoredTable
from wakeline.sources.tables import read_states


def split_rows_in_half(tables):
    snapshots = list(
        brute_force.snapshots(read_table_rows(tables, "state_vectors")).values()
    )
    return sum(snapshots[: len(snapshots) // 2], []), sum(
        snapshots[len(snapshots) // 2 :], []
    )


def split_column_in_half(tables, column):
    return [brute_force.values(half, column) for half in split_rows_in_half(tables)]


def verdict(statistic, p_value):
    return {"statistic": statistic, "p_value": p_value, "drifted": p_value < 0.05}


def snapshot(number, num_rows, shift=0):
    return [
        make_state(
            1000 * number + i,
            source_snapshot=snapshot_name(number),
            origin_country=f"Land {shift}",
            **{name: float(i % 30 + shift) for name in MEASURES},
        )
        for i in range(num_rows)
    ]


def test_tail_probabilities_are_accurate_over_wide_range(spark):
    cases = [
        (float(factor * dof), dof)
        for dof in (0, 1, 2, 3, 10, 61, 1000, 20_001)
        for factor in (
            0,
            1e-9,
            0.01,
            0.14,
            0.16,
            0.5,
            0.98,
            1,
            1.03,
            1.5,
            3,
            9,
            22,
            80,
            1e6,
        )
    ]
    p_values_df = spark.createDataFrame(cases, "x double, freedom int").select(
        "*",
        chi_square_tail("x", "freedom").alias("chi"),
        kolmogorov_tail("x").alias("ks"),
    )
    for row in p_values_df.collect():
        assert row.chi == pytest.approx(
            brute_force.chi_square_tail(row.x, row.freedom), rel=1e-7
        )
        if row.x > 0.005:
            assert row.ks == pytest.approx(brute_force.kolmogorov_tail(row.x), rel=1e-9)


def test_chi_square(spark, tables):
    expected = []
    for column in CATEGORIES:
        reference, current = split_column_in_half(tables, column)
        metadata = {"column_name": column, "categories": len({*reference, *current})}
        expected.append(metadata | verdict(*brute_force.chi_square(reference, current)))
    assert_same_rows(quality.drift_chi_square(spark, tables), expected)


def test_two_proportions(spark, tables):
    expected = []
    for column in FLAGS:
        reference, current = split_column_in_half(tables, column)
        proportions = {
            "reference_share": sum(reference) / len(reference),
            "current_share": sum(current) / len(current),
        }
        result = verdict(*brute_force.proportion(reference, current))
        expected.append({"column_name": column} | proportions | result)
    assert_same_rows(quality.drift_proportion(spark, tables), expected)


def test_detects_dataset_drift_when_drifted_share_reaches_threshold(spark, tables):
    gate_result = brute_force.gate(*split_rows_in_half(tables))
    expected = {
        name: value for name, value in gate_result.items() if name.endswith("_columns")
    }
    drifted_share = len(gate_result["drifted_columns"]) / gate_result["tested_columns"]
    expected |= {
        "drifted_share": drifted_share,
        "dataset_drifted": drifted_share >= 0.7,
    }
    assert_same_rows(quality.drift_dataset_summary(spark, tables), [expected])


def compare_consecutive_snapshots(tables):
    snapshots = brute_force.snapshots(read_table_rows(tables, "state_vectors"))
    return [
        {
            "source_snapshot": current,
            "column_name": column,
            "reference_snapshot": previous,
        }
        | brute_force.compare_column(snapshots[previous], snapshots[current], column)
        for previous, current in zip(snapshots, list(snapshots)[1:])
        for column in MEASURES + CATEGORIES
    ]


def test_compares_each_snapshot_with_previous(spark, tables):
    assert_same_rows(
        quality.drift_column_report(spark, tables),
        compare_consecutive_snapshots(tables),
    )


def test_snapshots_exceeding_task_row_limit_give_same_results(spark, awkward_tables):
    expected = compare_consecutive_snapshots(awkward_tables)
    assert len({row["test_name"] for row in expected}) == 6
    series = SnapshotSeries(read_states(spark, awkward_tables), task_rows=100)
    assert_same_rows(series.compare_neighbours().select(*expected[0]), expected)


@pytest.mark.parametrize("task_rows", [10, 10_000])
def test_gate_evaluates_latest_snapshot(spark, tables, monkeypatch, task_rows):
    monkeypatch.setattr("wakeline.jobs.gates.TASK_ROWS", task_rows)
    snapshots = brute_force.snapshots(read_table_rows(tables, "state_vectors"))
    *_, reference, current = snapshots
    gate_result = brute_force.gate(snapshots[reference], snapshots[current])
    metadata = {
        "current_snapshot": current,
        "reference_snapshot": reference,
        "current_rows": len(snapshots[current]),
        "reference_rows": len(snapshots[reference]),
    }
    next_reference = {
        "next_reference": current if gate_result["gate_passed"] else reference
    }
    assert_same_rows(
        quality.drift_gate(spark, tables), [metadata | gate_result | next_reference]
    )


def test_reference_is_replaced_only_by_passing_snapshot(spark, tmp_path):
    reference_dir = str(tmp_path / "reference")
    report_path = tmp_path / "drift.json"
    batches = [
        (snapshot(1, 40), "passed", 1),
        (snapshot(2, 40, shift=100), "dataset_drift_detected", 1),
        (snapshot(3, 801, shift=100), "reference_not_comparable", 3),
    ]
    for rows, decision, reference_number in batches:
        result = check_snapshot_drift(
            make_df(spark, rows), reference_dir, str(report_path)
        )
        report = json.loads(report_path.read_text())
        assert (report["decision"], bool(report["reason"])) == (decision, True)
        assert (
            result.passed
            == (report["status"] == "passed")
            == (rows is not batches[1][0])
        )
        reference_df = (
            StoredTable(spark, reference_dir)
            .read()
            .select("source_snapshot")
            .distinct()
        )
        assert records(reference_df) == [
            {"source_snapshot": snapshot_name(reference_number)}
        ]


def test_snapshot_without_comparable_columns_fails(spark, tmp_path):
    current_df = make_df(spark, snapshot(1, 40)).select("icao24", "source_snapshot")
    result = check_snapshot_drift(
        current_df, str(tmp_path / "ref"), str(tmp_path / "drift.json")
    )
    assert (result.passed, result.report["decision"]) == (False, "no_columns")


def test_replay_matches_sequential_evaluation(spark, tables, tmp_path):
    expected = brute_force.replay_drift_decisions(
        read_table_rows(tables, "state_vectors")
    )
    decisions_df = replay_drift_gate(read_states(spark, tables), str(tmp_path))
    assert_same_rows(decisions_df.select(*expected[0]), expected)
    last_passed = max(row["source_snapshot"] for row in expected if row["gate_passed"])
    reference_df = (
        StoredTable(spark, str(tmp_path)).read().agg(collect_set("source_snapshot"))
    )
    assert reference_df.first()[0] == [last_passed]


def test_replay_retains_reference_across_pages(spark, awkward_tables):
    expected = brute_force.replay_drift_decisions(
        read_table_rows(awkward_tables, "state_vectors")
    )
    assert len({row["decision"] for row in expected}) == 5
    decisions_df = SnapshotSeries(read_states(spark, awkward_tables)).replay_gate(
        page_size=7
    )
    assert_same_rows(decisions_df.select(*expected[0]), expected)


def test_replay_returns_no_rows_for_empty_input(spark, tmp_path):
    assert replay_drift_gate(make_df(spark, []), str(tmp_path)).count() == 0


def test_replay_query_evaluates_every_snapshot(spark, sample_tables):
    expected = brute_force.replay_drift_decisions(
        read_table_rows(sample_tables, "state_vectors")
    )
    for row in expected:
        row["drifted_count"] = len(row.pop("drifted_columns"))
        del row["removed_columns"]
    assert_same_rows(
        quality.drift_gate_replay(spark, sample_tables).select(*expected[0]), expected
    )
