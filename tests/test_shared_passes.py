"""Tests for fitting multiple position models in shared passes over the sequences."""

import numpy as np
import pytest

from tests.flights import make_fleet_states
from tests.support import make_df
from wakeline.learning import linear
from wakeline.learning.experiments import predict_out_of_fold
from wakeline.learning.scaling import Preprocessing
from wakeline.operators.sequences import build_sequences
from wakeline.settings import TrainingSettings
from wakeline.sources.workspace import materialize


def fit_reference_regression(sequences, scaling, settings):
    """Return the prediction features and fitted values of a reference reweighted regression."""
    exprs = ["hypot(delta_latitude, delta_longitude)", *linear._position_terms(scaling)]
    df = linear._with_inputs(sequences, scaling).selectExpr(
        *exprs, *scaling.scaled_targets()
    )
    matrix = np.array(df.collect(), float)
    error = matrix[:, 0]
    features = matrix[:, 1:-2]
    targets = matrix[:, -2:]
    scales = [scaling.scales[name].scale for name in scaling.targets]
    for floor in linear._ERROR_FLOORS:
        weights = 1 / (np.maximum(error, floor) * (settings.robust_degrees + error))
        scatter = weights @ (features - np.average(features, 0, weights)) ** 2
        penalty = np.diag(settings.ridge * scatter + 1e-9 * weights.sum())
        model = np.linalg.solve(
            features.T * weights @ features + penalty, features.T * weights @ targets
        )
        error = np.hypot(*((targets - features @ model) * scales).T)
    return features, features @ model


def test_each_model_uses_its_own_filter_and_scaling(spark):
    states = make_fleet_states()
    for row in states[::7]:
        row["velocity"] = None
    sequences = materialize(build_sequences(make_df(spark, states), window_size=2))
    model_specs = []
    for condition, mode in (
        ("state_id % 3 != 0", "delta"),
        ("state_id % 2 = 0", "absolute"),
    ):
        settings = TrainingSettings(window_size=2, target_mode=mode)
        model_specs.append(
            (condition, Preprocessing.fit(sequences.filter(condition), settings))
        )
    fitted = linear.fit_position_models(sequences, model_specs, settings)
    for (condition, scaling), model in zip(model_specs, fitted, strict=True):
        features, expected = fit_reference_regression(
            sequences.filter(condition), scaling, settings
        )
        assert features @ model["coefficients"] == pytest.approx(expected, abs=1e-7)


def test_out_of_fold_prediction_does_not_persist_sequences(spark, monkeypatch):
    history = make_df(spark, make_fleet_states())
    monkeypatch.setattr(
        type(history), "persist", lambda *_: pytest.fail("rows were cached")
    )
    assert predict_out_of_fold(history).count() == 40 * 11
