"""Tests for training, saving, scoring and explaining linear models, evaluated on held-out data."""

import json
from collections import Counter
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest

from tests import brute_force
from tests.flights import make_fleet_states
from tests.support import make_df, records
from wakeline.jobs.predict import predict_snapshot
from wakeline.learning.training import InsufficientSequencesError, train
from wakeline.settings import TrainingSettings


def f1_at(threshold, rows):
    confusion = Counter(
        (row["probability"] >= threshold, row["target_on_ground"]) for row in rows
    )
    numerator = 2 * confusion[True, True]
    return numerator / (numerator + confusion[True, False] + confusion[False, True])


def error_m(row, prefix):
    position = row[f"{prefix}latitude"], row[f"{prefix}longitude"]
    return brute_force.great_circle_m(
        position, (row["target_latitude"], row["target_longitude"])
    )


def test_training_handles_invalid_positions_null_feature_and_single_class(spark):
    rows = [row | {"on_ground": False, "spi": None} for row in make_fleet_states()]
    rows[3] |= {"latitude": 98.0, "longitude": -170.0}
    settings = TrainingSettings(window_size=2, target_mode="absolute")
    result = train(make_df(spark, rows).drop("geo_altitude"), settings)
    assert result.split.total == 400
    assert "geo_altitude" not in result.settings.features
    assert result.predictor.threshold == 0.5
    position_metrics, on_ground_metrics = result.evaluate()
    assert position_metrics["skill_score"] > 0.9
    assert on_ground_metrics["accuracy"] == 1


def test_training_rejects_invalid_input(spark):
    history_df = make_df(spark, make_fleet_states(aircraft=9))
    with pytest.raises(ValueError, match="required columns latitude, on_ground"):
        train(history_df.drop("latitude", "on_ground"))
    with pytest.raises(ValueError, match=r"all feature columns \(spi\)"):
        train(history_df.drop("spi"), TrainingSettings(features=("spi",)))
    with pytest.raises(InsufficientSequencesError, match="gives 99"):
        train(history_df)
