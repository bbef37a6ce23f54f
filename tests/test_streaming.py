"""Tests that streams match batch results across arrival orders, batching, restarts and replays."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force
from tests.flights import POLL_S, make_fleet_states
from tests.support import (
    START,
    make_arrow_table,
    assert_same_rows,
    index_by_key,
    make_df,
    read_all_parquet_rows,
    run_sql,
    read_table_rows,
)
from wakeline.operators import balance
from wakeline.operators.validation import HISTORY_CHECKS
from wakeline.plans import streams, streams_sql
from wakeline.sources.landing import restore_files
from wakeline.sources.stored import StoredTable
from wakeline.sources.tables import stream_table
from wakeline.streaming import aggregates, history, logs, shadow, windows

STATES = ["state_vectors"]
JOBS = [
    (history.maintain_history, STATES, streams_sql.STREAM_HISTORY),
    (history.maintain_pairs, STATES, streams_sql.STREAM_SEQUENCES),
    (aggregates.maintain_latest_states, STATES, streams_sql.STREAM_LATEST_STATE),
    (aggregates.maintain_check_results, STATES, streams_sql.STREAM_VALIDATION),
    (windows.maintain_traffic_windows, STATES, streams_sql.STREAM_TRAFFIC_WINDOWS),
    (windows.maintain_segments, STATES, streams_sql.STREAM_TRACK_SEGMENTS),
    (logs.log_alerts, STATES, streams_sql.STREAM_ALERTS),
    (
        shadow.maintain_shadow_results,
        ["stored_predictions", *STATES],
        streams_sql.STREAM_SHADOW_COMPARE,
    ),
]


def make_input_batches(rows):
    """Split rows randomly into two large batches and a small one touching only some partitions."""
    rows = random.Random(11).sample(rows, len(rows))
    return rows[4 : len(rows) // 3], rows[len(rows) // 3 :], rows[:4]


def drain_and_crash_after_one_write(job, monkeypatch):
    """Fail a micro-batch after it publishes one table but before Spark commits the batch."""
    publish = StoredTable._publish

    def publish_and_crash(*args, **kwargs):
        publish(*args, **kwargs)
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(StoredTable, "_publish", publish_and_crash)
        job.drain()


@pytest.mark.parametrize(
    "maintain, sources, statement", JOBS, ids=[j[0].__name__ for j in JOBS]
)
def test_stream_recovers_from_restarts_and_crash(
    spark, awkward_tables, tmp_path, monkeypatch, maintain, sources, statement
):
    def create_job():
        inputs = [
            stream_table(spark, str(tmp_path), name, files_per_batch=1)
            for name in sources
        ]
        return maintain(*inputs, str(tmp_path / "stream"))

    for i in range(3):
        for name in sources:
            folder = Path(tmp_path, f"{name}.parquet")
            folder.mkdir(exist_ok=True)
            batch = make_input_batches(read_table_rows(awkward_tables, name))[i]
            pq.write_table(make_arrow_table(name, batch), folder / f"{i}.parquet")
        if i == 1 and maintain is not logs.log_alerts:
            drain_and_crash_after_one_write(create_job(), monkeypatch)
        else:
            result = create_job().drain()
    expected = run_sql(awkward_tables, statement)
    assert_same_rows(result.select(*expected[0]), expected, tolerance=1e-8)


@pytest.mark.parametrize(
    "maintain, sources, statement", JOBS, ids=[j[0].__name__ for j in JOBS]
)
def test_small_batch_with_late_data_has_bounded_write_amplification(
    spark, tmp_path, maintain, sources, statement
):
    initial = make_fleet_states(aircraft=60, polls=100)
    late_row = initial[0] | {"state_id": 200_000, "last_contact": START + 1}
    on_time_row = initial[-1] | {
        "state_id": 200_001,
        "last_contact": START + 100 * POLL_S,
    }
    row_counts = []
    for i, states in enumerate([initial, [late_row, on_time_row]]):
        rows = [row | {"prediction_id": row["state_id"]} for row in states]
        for name in sources:
            Path(tmp_path, f"{name}.parquet").mkdir(exist_ok=True)
            pq.write_table(
                make_arrow_table(name, rows), tmp_path / f"{name}.parquet/{i}.parquet"
            )
        inputs = [stream_table(spark, str(tmp_path), name) for name in sources]
        result = maintain(*inputs, str(tmp_path / "stream")).drain()
        row_counts.append(read_all_parquet_rows(tmp_path / "stream"))
    rows_per_state = (
        len(HISTORY_CHECKS) if maintain is aggregates.maintain_check_results else 3
    )
    assert row_counts[1] - row_counts[0] <= 2 * rows_per_state
    expected = run_sql(tmp_path, statement)
    assert_same_rows(result.select(*expected[0]), expected, tolerance=1e-8)


def test_ingests_files_exactly_once_and_quarantines_invalid_files(
    spark, awkward_tables, tmp_path, monkeypatch
):
    files = read_table_rows(awkward_tables, "raw_snapshots")
    raw_dir = str(tmp_path / "raw")
    folder = tmp_path / "stream"
    for i, batch in enumerate(make_input_batches(files)):
        restore_files(make_df(spark, batch, "raw_snapshots"), raw_dir)
        job = logs.log_landed_states(spark, raw_dir, str(folder))
        if i == 1:
            drain_and_crash_after_one_write(job, monkeypatch)
        else:
            log = job.drain()
    assert_same_rows(log, brute_force.flatten(files))
    rejected = index_by_key(
        StoredTable(spark, str(folder / "rejected")).read(), "file_name"
    )
    invalid = {
        file["file_name"] for file in files if brute_force.parse_snapshot(file) is None
    }
    assert rejected.keys() == invalid


def test_stream_ingest_matches_flattened_snapshots(spark, sample_tables, monkeypatch):
    sizes = sorted(
        len(file["payload"]) for file in read_table_rows(sample_tables, "raw_snapshots")
    )
    monkeypatch.setattr(balance, "LARGE_FILE_BYTES", sizes[len(sizes) // 2])
    expected = brute_force.flatten(read_table_rows(sample_tables, "raw_snapshots"))
    assert_same_rows(streams.stream_ingest(spark, sample_tables), expected)
