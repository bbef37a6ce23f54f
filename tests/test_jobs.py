"""Tests for job outputs, input validation and idempotency."""

import json
from datetime import timedelta
from pathlib import Path
from unittest.mock import Mock

import pytest

from tests import brute_force
from tests.support import (
    assert_same_rows,
    index_by_key,
    make_df,
    records,
    read_all_parquet_rows,
    run_sql,
    snapshot_name,
    make_state,
    read_table_rows,
)
from wakeline.jobs.gates import check_quality
from wakeline.jobs.ingest import land_area
from wakeline.jobs.monitor import write_monitor_report
from wakeline.jobs.preprocess import export_csv, preprocess, upsert_history
from wakeline.jobs.registry import ModelRegistry
from wakeline.operators.monitoring import CHECKS
from wakeline.operators.registry import STAGES
from wakeline.plans import ingest, operations_sql, shared_sql
from wakeline.plans.operations import read_run_records
from wakeline.schema import STATE_COLUMNS
from wakeline.settings import BoundingBox, MonitorSettings
from wakeline.sources.landing import restore_files
from wakeline.sources.tables import read_states, read_table


def test_land_area_writes_states_inside_bounding_box(spark, awkward_tables, tmp_path):
    land_area(
        read_states(spark, awkward_tables),
        str(tmp_path),
        BoundingBox(42.5, 15.5, 44, 17),
    )
    expected = {}
    for name, rows in brute_force.snapshots(
        read_table_rows(awkward_tables, "state_vectors")
    ).items():
        states_in_box = [
            [row[column] for column in STATE_COLUMNS]
            for row in sorted(rows, key=lambda row: row["state_id"])
            if 42.5 <= (row["latitude"] or 0) <= 44
            and 15.5 <= (row["longitude"] or 0) <= 17
        ]
        time = max(brute_force.values(rows, "snapshot_time"), default=None)
        expected[name] = {"time": time, "states": states_in_box or None}
    assert {
        path.name: json.loads(path.read_text()) for path in tmp_path.iterdir()
    } == expected


def test_land_area_rerun_does_not_overwrite_or_duplicate_files(spark, tmp_path):
    land_area(make_df(spark, [make_state(1)]), str(tmp_path))
    [first_file] = tmp_path.iterdir()
    original_content = first_file.read_text()
    new_states = [
        make_state(1, callsign="CHANGED"),
        make_state(2, source_snapshot="../states_outside.json"),
    ]
    land_area(make_df(spark, new_states), str(tmp_path))
    assert len(list(tmp_path.iterdir())) == 2
    assert first_file.read_text() == original_content


def test_land_area_summarizes_existing_file_from_its_content(spark, tmp_path):
    states = [
        make_state(i, icao24=f"a{i}", source_snapshot=snapshot_name(i // 3))
        for i in range(9)
    ]
    land_area(make_df(spark, states[:5]), str(tmp_path))
    summary_df = land_area(make_df(spark, states), str(tmp_path)).orderBy("file_name")
    assert summary_df.drop("file_name", "snapshot_time").collect() == [
        (3, "a0", "a2", False),
        (2, "a3", "a4", True),
        (3, "a6", "a8", False),
    ]


def test_bounding_box_error_lists_missing_bounds():
    with pytest.raises(ValueError, match="lacks lomin, lomax"):
        BoundingBox(lamin=1, lamax=2)


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_preprocess_overwrites_snapshots_and_history(
    spark, awkward_tables, tmp_path, file_format
):
    old_dir, raw_dir, output_dir = (
        tmp_path / name for name in ("old", "raw", "processed")
    )
    land_area(make_df(spark, [make_state(1)]), str(old_dir))
    preprocess(spark, str(old_dir), str(output_dir))
    restore_files(read_table(spark, awkward_tables, "raw_snapshots"), str(raw_dir))
    processed = preprocess(spark, str(raw_dir), str(output_dir), file_format)

    files = read_table_rows(awkward_tables, "raw_snapshots")
    states = brute_force.flatten(files)
    assert_same_rows(processed.snapshots.read(), states)
    assert len(processed.snapshots.parts) == len(brute_force.snapshots(states))
    assert_same_rows(
        processed.newest_snapshot(), brute_force.snapshots(states).popitem()[1]
    )
    assert_same_rows(
        processed.history.states(), brute_force.last_by_key(states).values()
    )
    invalid_files = {
        file["file_name"] for file in files if brute_force.parse_snapshot(file) is None
    }
    assert (
        index_by_key(processed.rejected.read().dropna(), "file_name").keys()
        == invalid_files
    )


def test_written_history_is_sorted_by_last_contact(spark, sample_tables):
    history_df = ingest.preprocess_snapshots(spark, sample_tables)
    states = brute_force.flatten(read_table_rows(sample_tables, "raw_snapshots"))
    assert_same_rows(history_df, brute_force.last_by_key(states).values())
    rows_per_file = [
        records(spark.read.parquet(path)) for path in sorted(history_df.inputFiles())
    ]
    contact_times = brute_force.values(sum(rows_per_file, []), "last_contact")
    assert contact_times == sorted(contact_times)


def test_preprocess_fails_without_snapshot_files(spark, tmp_path):
    (tmp_path / "notes.json").write_text("{}")
    with pytest.raises(FileNotFoundError, match="states_<id>.json"):
        preprocess(spark, str(tmp_path), str(tmp_path / "processed"))


def test_landed_states_are_upserted_into_history(spark, tables):
    existing = brute_force.last_by_key(run_sql(tables, f"from {shared_sql.HISTORY}"))
    batch = brute_force.last_by_key(
        brute_force.flatten(read_table_rows(tables, "raw_snapshots"))
    )
    merged_df = ingest.history_upsert(spark, tables)
    expected = []
    for key, row in (existing | batch).items():
        outcome = (
            "kept" if key not in batch else "updated" if key in existing else "inserted"
        )
        expected.append({name: row.get(name, outcome) for name in merged_df.columns})
    assert_same_rows(merged_df, expected)


def test_upsert_history_is_idempotent(spark, tmp_path):
    upsert_history(
        make_df(spark, [make_state(1), make_state(2, last_contact=None)]), str(tmp_path)
    )
    batch_df = make_df(
        spark, [make_state(2, last_contact=None, velocity=None), make_state(9000)]
    )
    first_df, second_df = (upsert_history(batch_df, str(tmp_path)) for _ in range(2))
    assert sorted(row.outcome for row in first_df.collect()) == [
        "inserted",
        "kept",
        "updated",
    ]
    assert_same_rows(second_df.drop("outcome"), first_df.drop("outcome"))


def test_export_csv_overwrites_previous_export(spark, tmp_path):
    export_csv(make_df(spark, [make_state(1), make_state(2)]), str(tmp_path))
    assert_same_rows(
        export_csv(make_df(spark, [make_state(3)]), str(tmp_path)), [make_state(3)]
    )


def test_quality_report_is_written_on_success_and_failure(spark, tmp_path):
    path = tmp_path / "validation.json"
    valid_df = make_df(spark, [make_state(1)])
    assert check_quality(valid_df, str(path)).passed
    assert json.loads(path.read_text())["status"] == "passed"

    assert not check_quality(valid_df.drop("velocity"), str(path)).passed
    report = json.loads(path.read_text())
    failed = [
        (c["check_rule"], c["column_name"])
        for c in report["checks"]
        if not c["success"]
    ]
    assert (report["status"], failed) == (
        "failed",
        [("column_order", "*"), ("range", "velocity")],
    )


def test_registry_handles_out_of_order_and_duplicate_changes(
    spark, awkward_tables, tmp_path
):
    changes = read_table_rows(awkward_tables, "stage_changes")
    for batch in (changes[70:], changes[:3], changes[:90], changes[:90]):
        registry = ModelRegistry(spark, str(tmp_path))
        stages_df = registry.apply(make_df(spark, batch, "stage_changes"))
    assert_same_rows(
        stages_df, run_sql(awkward_tables, operations_sql.MODEL_STAGE_UPSERT)
    )
    rejected = index_by_key(
        registry.rejected.read().filter("reason is not null"), "change_id"
    )
    assert rejected.keys() == {
        row["change_id"] for row in changes if row["stage"] not in STAGES
    }


def test_one_change_writes_one_row_to_each_registry_table(
    spark, awkward_tables, tmp_path
):
    changes = read_table_rows(awkward_tables, "stage_changes")
    ModelRegistry(spark, str(tmp_path)).apply(make_df(spark, changes, "stage_changes"))
    count_before = read_all_parquet_rows(tmp_path)
    change = changes[0] | {"change_id": -1, "stage": STAGES[0]}
    ModelRegistry(spark, str(tmp_path)).apply(make_df(spark, [change], "stage_changes"))
    assert read_all_parquet_rows(tmp_path) - count_before == 2


def test_interrupted_registry_update_is_recovered_by_next_batch(
    spark, awkward_tables, tmp_path
):
    changes = read_table_rows(awkward_tables, "stage_changes")
    ModelRegistry(spark, str(tmp_path)).apply(
        make_df(spark, changes[:30], "stage_changes")
    )
    failing_registry = ModelRegistry(spark, str(tmp_path))
    failing_registry.stages.upsert = Mock(
        side_effect=RuntimeError("stopped for the test")
    )
    with pytest.raises(RuntimeError, match="stopped"):
        failing_registry.apply(make_df(spark, changes[20:70], "stage_changes"))
    stages_df = ModelRegistry(spark, str(tmp_path)).apply(
        make_df(spark, changes[70:], "stage_changes")
    )
    assert_same_rows(
        stages_df, run_sql(awkward_tables, operations_sql.MODEL_STAGE_UPSERT)
    )


def test_registry_update_reads_only_affected_ledger_week(
    spark, awkward_tables, tmp_path
):
    old_change = read_table_rows(awkward_tables, "stage_changes")[0] | {
        "stage": STAGES[0]
    }
    new_change = old_change | {
        "change_id": -1,
        "updated_at": old_change["updated_at"] + timedelta(weeks=5),
    }
    registry = ModelRegistry(spark, str(tmp_path))
    registry.apply(make_df(spark, [old_change], "stage_changes"))
    for file in (tmp_path / "ledger").rglob("*.parquet"):
        # Corrupt the file so that any attempt to read it fails.
        file.write_bytes(b"no table")
    [stage] = registry.apply(make_df(spark, [new_change], "stage_changes")).collect()
    assert (stage.change_id, stage.valid_changes) == (-1, 2)


def test_monitor_report_explains_each_check_with_custom_thresholds(
    spark, awkward_tables, tmp_path
):
    strict_settings = MonitorSettings(max_age_hours=0.5)
    write_monitor_report(
        read_run_records(spark, awkward_tables), str(tmp_path), strict_settings
    )
    contents = [
        path.read_text() for path in Path(tmp_path).glob("generation-*/part-*.json")
    ]
    runs = [json.loads(line) for text in contents for line in text.splitlines()]
    assert len(runs) == len(read_table_rows(awkward_tables, "job_runs"))
    for run in runs:
        assert run["production_data"] != "ok"
        reported_statuses = {
            check["name"]: check["status"]
            for check in run["checks"]
            if check["message"]
        }
        assert reported_statuses == {name: run[name] for name in CHECKS}
