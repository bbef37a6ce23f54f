"""Tests that scheduled runs ingest only new files and all writers share one history table."""

import json
import math
import os
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest

from tests import brute_force
from tests.support import (
    START,
    assert_same_rows,
    index_by_key,
    make_df,
    snapshot_name,
    make_state,
    read_table_rows,
    write_table,
)
from wakeline.jobs.preprocess import (
    IngestStats,
    Processed,
    preprocess,
    refresh_history,
    upsert_history,
)
from wakeline.plans import ingest
from wakeline.schema import STATE_COLUMNS
from wakeline.sources.landing import LandingFolder
from wakeline.sources.stored import StoredTable
from wakeline.sources.tables import stream_table
from wakeline.streaming.history import maintain_history


class Site:
    """Test environment with a landing directory and a processed output directory."""

    def __init__(self, spark, base_dir):
        self.spark, self.files = spark, []
        self.raw_dir = base_dir / "raw"
        self.output_dir = str(base_dir / "processed")
        self.raw_dir.mkdir()

    def land(self, snapshot_number, *states):
        vectors = [[row[name] for name in STATE_COLUMNS] for row in states]
        payload = json.dumps({"time": START, "states": vectors})
        name = snapshot_name(snapshot_number)
        self.files.append({"file_name": name, "payload": payload})
        (self.raw_dir / name).write_text(payload)
        return self.raw_dir / name

    def refresh(self, hours_later=0):
        now = datetime.now(UTC) + timedelta(hours=hours_later)
        return refresh_history(
            LandingFolder(self.spark, str(self.raw_dir)), self.output_dir, now
        )

    def processed(self):
        return Processed.open(self.spark, self.output_dir)

    def assert_equals_a_rebuild(self):
        states = brute_force.flatten(self.files)
        processed = self.processed()
        assert_same_rows(processed.snapshots.read(), states)
        assert_same_rows(
            processed.history.states(), brute_force.last_by_key(states).values()
        )


@pytest.fixture
def site(spark, tmp_path):
    env = Site(spark, tmp_path)
    env.land(5, make_state(1), make_state(2), make_state(3, last_contact=None))
    preprocess(spark, str(env.raw_dir), env.output_dir)
    return env


def test_refresh_is_incremental_and_late_file_does_not_overwrite_newer_rows(site):
    # Corrupt the file but preserve its size and mtime; reparsing it would lose its states.
    [ingested_file] = site.raw_dir.iterdir()
    original_stat = ingested_file.stat()
    ingested_file.write_text("?" * original_stat.st_size)
    os.utime(ingested_file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))

    site.land(2, make_state(1, velocity=1.0), make_state(4))
    site.land(
        7,
        make_state(2, velocity=2.0),
        make_state(3, last_contact=None),
        make_state(9000),
    )
    (site.raw_dir / snapshot_name(8)).write_text("{")
    (site.raw_dir / snapshot_name(9)).touch()
    assert site.refresh().intake == IngestStats(4, 2, 5, inserted=2, replaced=2)
    assert site.refresh().intake == IngestStats()
    site.assert_equals_a_rebuild()
    assert site.processed().rejected.read().count() == 2


def test_deleted_file_triggers_rebuild(site):
    snapshot_path = site.land(6, make_state(1, velocity=1.0))
    site.refresh()
    snapshot_path.unlink()
    site.files.pop()
    assert site.refresh().intake.new_files == 1
    site.assert_equals_a_rebuild()


def test_refresh_is_noop_for_stale_or_missing_input(site):
    site.land(6, make_state(8))
    paths_before = set(Path(site.output_dir).rglob("*"))
    assert [site.refresh(hours).freshness.decision for hours in (13, -1)] == [
        "too_old",
        "no_cache",
    ]
    assert set(Path(site.output_dir).rglob("*")) == paths_before


def test_interrupted_refresh_recovers_without_data_loss_or_duplicates(
    site, monkeypatch
):
    site.land(6, make_state(1, velocity=1.0), make_state(8))
    original_publish = StoredTable._publish

    def fail_on_ingest_log_publish(table, *args, **kwargs):
        if table.path.endswith("taken"):
            raise RuntimeError("stopped for the test")
        original_publish(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr(StoredTable, "_publish", fail_on_ingest_log_publish)
        site.refresh()
    assert site.refresh().intake.new_files == 1
    site.assert_equals_a_rebuild()


def test_batch_and_streaming_upserts_update_preprocessed_history(spark, site, tmp_path):
    merged_df = upsert_history(
        make_df(spark, [make_state(1, velocity=1.0)]), site.processed().history.path
    )
    assert sorted(row.outcome for row in merged_df.collect()) == [
        "kept",
        "kept",
        "updated",
    ]
    stream_rows = [
        make_state(2, velocity=2.0, source_snapshot=snapshot_name(6)),
        make_state(4, velocity=4.0),
    ]
    stream_rows.append(make_state(3, last_contact=None, velocity=3.0))
    stream_df = stream_table(
        spark, write_table(tmp_path, "state_vectors", stream_rows), "state_vectors"
    )
    maintain_history(stream_df, site.output_dir).drain()
    states_by_velocity = index_by_key(site.processed().history.states(), "velocity")
    assert sorted(states_by_velocity) == [1.0, 2.0, 4.0, 120.0]


def test_scheduled_runs_match_python_replay(spark, tables):
    files = read_table_rows(tables, "raw_snapshots")
    arrival_times = sorted(file["modified_at"] for file in files)
    run_times = [
        arrival_times[math.ceil(len(files) * fraction) - 1]
        for fraction in (0.25, 0.5, 0.75, 1)
    ]
    snapshot_files = [
        file for file in files if brute_force.is_snapshot_name(file["file_name"])
    ]
    expected, ingested, history = [], [], {}
    for run_no, now in enumerate(
        sorted([*run_times, run_times[0] + timedelta(hours=24)]), start=1
    ):
        available = [file for file in snapshot_files if file["modified_at"] <= now]
        latest = max(available, key=lambda file: file["file_name"])
        age_hours = (now - latest["modified_at"]) / timedelta(hours=1)
        stats = IngestStats()
        if age_hours <= 12:
            new_files, ingested = [
                file for file in available if file not in ingested
            ], available
            previous_history, history = history, brute_force.last_by_key(
                brute_force.flatten(available)
            )
            stats = IngestStats(
                len(new_files),
                sum(brute_force.parse_snapshot(file) is None for file in new_files),
                len(brute_force.flatten(new_files)),
                len(history) - len(previous_history),
                sum(row != history[key] for key, row in previous_history.items()),
            )
        decision = "cached" if age_hours <= 12 else "too_old"
        expected.append(
            (
                run_no,
                now,
                decision,
                latest["file_name"],
                age_hours,
                *stats,
                len(history),
            )
        )
    runs_df = ingest.scheduled_history_refresh(spark, tables)
    assert_same_rows(
        runs_df, [dict(zip(runs_df.columns, row, strict=True)) for row in expected]
    )


def test_scheduled_refresh_has_no_runs_for_empty_input(spark, tmp_path):
    empty_tables = write_table(tmp_path, "raw_snapshots", [])
    assert ingest.scheduled_history_refresh(spark, empty_tables).count() == 0
