"""Tests for model versioning and for requests that fall back to the saved models."""

import json
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from tests.flights import make_fleet_states
from tests.support import make_df, run_sql, read_table_rows
from wakeline.jobs.versions import ModelVersions
from wakeline.learning.serving import LOCAL_PATTERN, serve_requests
from wakeline.learning.training import InsufficientSequencesError
from wakeline.plans import audits_sql
from wakeline.schema import MODEL_KEYS
from wakeline.sources.tables import read_table


def serving_inputs(spark, tables):
    names = ("prediction_requests", "stored_predictions", "state_vectors")
    return [read_table(spark, tables, name) for name in names]


def answers_by_brute_force(tables, predictions):
    tracks = defaultdict(list)
    for row in read_table_rows(tables, "state_vectors"):
        icao24 = (row["icao24"] or "").strip().lower()
        if icao24 and None not in (row["last_contact"], row["snapshot_time"]):
            tracks[icao24].append(row)
    request_times = {
        r["request_id"]: r["requested_at"]
        for r in read_table_rows(tables, "prediction_requests")
    }
    for request in run_sql(tables, audits_sql.SERVE_PREDICTION_REQUESTS):
        response = {"outcome": "served", "state_id": None} | request
        if request["pattern"] == "unserved":
            requested_at = request_times[request["request_id"]].timestamp()
            known_states = [
                row
                for row in tracks[request["icao24"]]
                if row["snapshot_time"] <= requested_at
            ]
            sort_keys = [(row["last_contact"], row["state_id"]) for row in known_states]
            _, state_id = max(sort_keys, default=(0, None))
            response |= {
                "state_id": state_id,
                "outcome": "no_position" if known_states else "not_found",
            }
            if state_id in predictions:
                response |= {
                    "outcome": "served",
                    "pattern": LOCAL_PATTERN,
                } | predictions[state_id]
        yield response


def test_local_fallback_requires_saved_models_unless_disabled(
    spark, awkward_tables, tmp_path
):
    inputs = [*serving_inputs(spark, awkward_tables), str(tmp_path)]
    with pytest.raises(FileNotFoundError):
        serve_requests(*inputs)
    outcomes = {
        row.outcome for row in serve_requests(*inputs, use_local_model=False).collect()
    }
    assert outcomes == {"served", "unserved"}


def test_versions_remain_loadable_and_are_tracked_in_experiments_and_batches(
    spark, tmp_path
):
    registry_dir = str(tmp_path / "registry")
    states_df = make_df(spark, make_fleet_states())
    ModelVersions(spark, registry_dir).retrain(states_df.filter("state_id < 6000"))
    with pytest.raises(InsufficientSequencesError):
        ModelVersions(spark, registry_dir).retrain(states_df.filter("state_id < 2000"))
    versions = ModelVersions(spark, registry_dir)
    assert versions.retrain(states_df) == 2
    model_v1 = versions.load(1)
    model_v2 = versions.load(2)
    assert model_v1.preprocessing != model_v2.preprocessing

    header = versions.predict(states_df, states_df, str(tmp_path / "batch")).header
    [experiment_path] = Path(registry_dir).glob("runs/000002-*/experiments/[0-9]*.json")
    for metadata in (header, json.loads(experiment_path.read_text())):
        assert metadata["model_versions"] == dict.fromkeys(MODEL_KEYS, 2)
        assert metadata["model_generation"] == model_v2.generation
    lineage = versions.trace().collect()
    assert {(row.version, row.batch_count) for row in lineage} == {(1, None), (2, 40)}
    assert len({row.model_uri for row in lineage if Path(row.model_uri).is_file()}) == 4
