"""Tests that training and scoring avoid unnecessary scans."""

import re

import pytest

from tests.flights import make_fleet_states
from tests.support import assert_same_rows, make_df
from wakeline.jobs import predict
from wakeline.learning import task_sums
from wakeline.learning.training import split_history, train
from wakeline.schema import MODEL_KEYS
from wakeline.settings import TrainingSettings


def test_joint_training_shares_passes_and_matches_separate_training(spark, monkeypatch):
    original_summing = task_sums._summing
    pass_counts = []

    def summing_spy(*args):
        run_pass = original_summing(*args)

        def run_pass_spy(contribution):
            pass_counts[-1] += 1
            return run_pass(contribution)

        return run_pass_spy

    def fit_weights(model_keys):
        pass_counts.append(0)
        return train(
            make_df(spark, make_fleet_states()), model_keys=model_keys
        ).predictor.weights

    monkeypatch.setattr(task_sums, "_summing", summing_spy)
    joint_weights = fit_weights(MODEL_KEYS)
    for key in MODEL_KEYS:
        expected = fit_weights([key])[key]["coefficients"]
        assert joint_weights[key]["coefficients"] == pytest.approx(expected, abs=1e-7)
    assert pass_counts[0] == max(pass_counts[1:])


def test_splits_push_down_time_filters_and_keep_boundary_rows(spark, capsys):
    split = split_history(make_df(spark, make_fleet_states()), TrainingSettings())
    for df, condition in (
        (split.training, "subset != 'test'"),
        (split.held_out, "subset != 'fit'"),
        (split.test, "subset = 'test'"),
    ):
        df.explain("formatted")
        assert re.search(
            r"PushedFilters: .*OrEqual\(target_time", capsys.readouterr().out
        )
        assert_same_rows(df, split.rows.filter(condition), tolerance=0)


def test_batch_prediction_filters_history_to_snapshot_aircraft(
    spark, tmp_path, monkeypatch
):
    states = make_fleet_states()
    states[11]["icao24"] = " F00000"
    history = make_df(spark, states)
    models_dir = str(tmp_path / "models")
    train(history).predictor.save(spark, models_dir)
    predict_aircraft = predict.predict_aircraft
    input_counts = []

    def predict_aircraft_spy(aircraft, aircraft_history, predictor):
        input_counts.append(aircraft_history.count())
        return predict_aircraft(aircraft, aircraft_history, predictor)

    monkeypatch.setattr(predict, "predict_aircraft", predict_aircraft_spy)
    snapshot = make_df(spark, states[:1])
    batch = predict.predict_snapshot(
        snapshot, history, models_dir, str(tmp_path / "batch")
    )
    assert input_counts == [12]
    assert batch.predictions().select("icao24", "state_id").collect() == [
        ("f00000", 11_000)
    ]
