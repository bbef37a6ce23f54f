"""Tests for physical plan properties that determine whether a query scales on a large cluster."""

import re

import pytest
from wakeline.learning.serving import predict_aircraft
from wakeline.plans import audits, ingest, quality, sequences, traffic
from wakeline.sources import workspace
from wakeline.sources.tables import read_table


@pytest.fixture
def plan_of(spark, sample_tables, capsys, monkeypatch):
    """Return a function that captures a query's intermediate write plans, then its final plan."""
    write_and_read = workspace._write_and_read

    def explain_and_write(df, *args, **kwargs):
        df.explain("formatted")
        return write_and_read(df, *args, **kwargs)

    def explain(query):
        query(spark, sample_tables).explain("formatted")
        return capsys.readouterr().out

    monkeypatch.setattr(workspace, "_write_and_read", explain_and_write)
    return explain


@pytest.mark.parametrize(
    "query",
    [
        traffic.area_traffic,
        traffic.profile_alert_rates,
        traffic.snapshot_summary,
        ingest.fetch_fallback_decisions,
        audits.threshold_sweep,
    ],
)
def test_plan_has_no_cartesian_or_nested_loop_join(plan_of, query):
    assert not re.search("CartesianProduct|NestedLoopJoin", plan_of(query))


@pytest.mark.parametrize(
    "query",
    [sequences.temporal_split, quality.drift_ks, audits.serve_prediction_requests],
)
def test_global_ordering_avoids_single_partition(plan_of, query):
    assert "SinglePartition" not in plan_of(query)


def test_latest_snapshot_filter_is_pushed_down(plan_of):
    assert re.search(
        r"PushedFilters: .*EqualTo\(source_snapshot", plan_of(traffic.flight_records)
    )


def test_sequences_prune_columns_and_deduplicate_before_shuffle(plan_of):
    plan = plan_of(sequences.training_sequences)
    assert not re.search("ReadSchema: .*(callsign|velocity)", plan)
    assert "row_number(), 1, Partial" in plan
    assert not re.search(r"hashpartitioning\(icao24#\d+, \d+\)", plan)


def test_snapshot_is_parsed_once_without_python_udfs(plan_of):
    plan = plan_of(ingest.flatten_snapshots)
    assert plan.count("from_json(StructField(_values") == 1
    assert "Python" not in plan


@pytest.mark.parametrize(
    "query",
    [ingest.flatten_snapshots, ingest.normalize_exports, quality.validate_exports],
)
def test_file_content_is_scanned_once(plan_of, query):
    assert len(re.findall("ReadSchema: .*(payload|content)", plan_of(query))) == 1
