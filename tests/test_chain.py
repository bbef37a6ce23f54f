"""Tests for the pipeline from raw files to monitoring, including restarts, config and the CLI."""

import json
import os
import time
from dataclasses import replace
from pathlib import Path

import pandas as pd
import pytest
from tests.flights import make_fleet_states
from tests.support import index_by_key, make_df, records, make_state, write_table
from wakeline.cli import main
from wakeline.jobs import desk
from wakeline.jobs.chain import Chain, run_pipeline
from wakeline.jobs.ingest import land_area
from wakeline.plans import ingest
from wakeline.settings import Settings, load_settings
from wakeline.sources.stored import StoredTable


def landed(spark, base_dir, states):
    settings = Settings(raw_dir=str(base_dir / "raw"), work_dir=str(base_dir / "work"))
    land_area(make_df(spark, states), settings.raw_dir)
    return settings


def run_and_list_executed_stages(spark, settings):
    return [
        name for name, outcome in Chain(spark, settings).run().items() if outcome.ran
    ]


def run_and_collect_outcomes(spark, settings, only=None):
    return [
        (row.status, row.amount)
        for row in run_pipeline(spark, settings, only).collect()
    ]


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    settings = landed(spark, tmp_path_factory.mktemp("chain"), make_fleet_states())
    settings = replace(settings, file_format="csv")
    assert run_and_collect_outcomes(spark, settings) == [
        ("ok", amount) for amount in (480, 17, 40, 440, 40, 6)
    ]
    return settings


def test_monitoring_finds_all_upstream_outputs(spark, finished):
    pipeline = Chain(spark, finished)
    [report] = records(StoredTable(spark, pipeline.monitoring_dir).read())
    assert report["status"] == "ok", report["checks"]
    assert {gate.status for gate in desk.gates(pipeline).collect()} == {"pass"}


def test_desk_queries_read_from_work_dir(spark, finished):
    pipeline = Chain(spark, finished)
    [briefing] = records(desk.briefing(pipeline))
    assert (briefing["aircraft_count"], briefing["monitoring_status"]) == (40, "ok")
    assert "40 aircraft" in briefing["briefing"]
    assert [flight.state_id for flight in desk.flights(pipeline).collect()] == briefing[
        "traffic"
    ]
    predictions = index_by_key(
        desk.predictions(pipeline, [" F00001", "nobody"]), "icao24"
    )
    assert [predictions[icao24]["outcome"] for icao24 in sorted(predictions)] == [
        "predicted",
        "not_found",
    ]


def test_stale_raw_files_stop_pipeline(spark, tmp_path):
    settings = landed(spark, tmp_path, [make_state(1)])
    [raw_file] = Path(settings.raw_dir).iterdir()
    os.utime(raw_file, (0, time.time() - 13 * 3600))
    assert run_and_collect_outcomes(spark, settings) == [("failed", 0)] + 5 * [
        ("skipped", None)
    ]
    assert not Chain(spark, settings).processed().history.exists


def test_failed_check_blocks_training_and_new_file_triggers_rerun(spark, tmp_path):
    settings = landed(spark, tmp_path, make_fleet_states(aircraft=3, polls=3))
    skipped = [("skipped", None)]
    assert run_and_collect_outcomes(spark, settings, only="validate") == skipped
    insufficient_data_outcomes = [("ok", 9), ("ok", 17), ("ok", 3), ("failed", 6)]
    assert (
        run_and_collect_outcomes(spark, settings)
        == insufficient_data_outcomes + 2 * skipped
    )

    landed(
        spark,
        tmp_path,
        [make_state(1, icao24="NOT HEX", source_snapshot="states_z.json")],
    )
    assert (
        run_and_collect_outcomes(spark, settings)
        == [("ok", 10), ("failed", 15), ("ok", 1)] + 3 * skipped
    )


def test_cli_ingests_runs_and_reports_failure(spark, tmp_path, capsys):
    write_table(tmp_path, "state_vectors", [make_state(1)])
    dir_args = [
        "--raw-dir",
        str(tmp_path / "raw"),
        "--work-dir",
        str(tmp_path / "work"),
    ]
    assert main(["run", *dir_args]) == 1
    assert main(["ingest", str(tmp_path / "state_vectors.parquet"), *dir_args]) == 0
    assert main(["run", "--stage", "preprocess", *dir_args]) == 0
    assert "preprocess: ok, amount 1" in capsys.readouterr().out
    assert (
        main(
            [
                "query",
                "snapshot_summary",
                str(tmp_path),
                "--output",
                str(tmp_path / "o"),
            ]
        )
        == 0
    )
    assert StoredTable(spark, str(tmp_path / "o")).read().first().row_count == 1


def test_cli_validates_and_trains_on_plain_csv_history(spark, tmp_path):
    path = str(tmp_path / "history.csv")
    dir_args = ["--work-dir", str(tmp_path / "work")]
    history = pd.DataFrame(make_fleet_states()).drop(columns="state_id")
    history.assign(icao24="?").to_csv(path, index=False)
    assert main(["validate", path, *dir_args]) == 1
    history.to_csv(path, index=False)
    assert main(["validate", path, *dir_args]) == 0
    assert main(["train", path, *dir_args]) == 0
    assert (
        json.loads((tmp_path / "work/reports/training.json").read_text())[
            "test_sequences"
        ]
        == 88
    )
    for stage in ("Staging", "Production"):
        assert main(["set-stage", "on_ground_lstm", stage, *dir_args]) == 0
    [model] = (
        StoredTable(spark, str(tmp_path / "work/registry/stages")).read().collect()
    )
    assert (model.stage, model.valid_changes) == ("Production", 2)


def test_example_config_matches_defaults():
    assert (
        load_settings(str(Path(__file__).parents[1] / "params.example.toml"))
        == Settings()
    )


def test_config_file_overrides_only_specified_keys(tmp_path):
    path = tmp_path / "params.toml"
    path.write_text(
        '[training]\nfeatures = ["latitude"]\n[training.network]\nepochs = 3\n'
    )
    settings = load_settings(str(path))
    assert (settings.training.features, settings.training.network.epochs) == (
        ("latitude",),
        3,
    )
    assert replace(settings, training=Settings().training) == load_settings()


@pytest.mark.parametrize(
    "parameters, complaint",
    [
        ({"training": {"windowsize": 2}}, "unknown parameters: windowsize"),
        ({"training": {"target_mode": "polar"}}, "target_mode"),
        ({"alerts": {"low_altitude_m": 10}}, "low_altitude_m"),
        ({"area": {"lamin": None}}, "lacks lamin"),
        ({"file_format": "orc"}, "file_format"),
    ],
)
def test_rejects_invalid_config(tmp_path, parameters, complaint):
    path = tmp_path / "params.json"
    path.write_text(json.dumps(parameters))
    with pytest.raises(ValueError, match=complaint):
        load_settings(str(path))
