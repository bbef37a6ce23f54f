"""Tests for linear model training, which reads stored sequences with one file split per task."""

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql.functions import array, expr

from tests.flights import make_fleet_states
from tests.support import make_df
from wakeline.learning import linear
from wakeline.learning.training import train
from wakeline.schema import MODEL_KEYS, ON_GROUND_MODEL


def test_training_does_not_cache_expanded_examples(spark, monkeypatch):
    history_df = make_df(spark, make_fleet_states())
    monkeypatch.setattr(
        type(history_df), "persist", lambda *_: pytest.fail("rows were cached")
    )
    assert set(train(history_df).predictor.weights) == set(MODEL_KEYS)


def test_on_ground_model_matches_spark_ml(spark):
    states = make_fleet_states()
    for row in states[::5]:
        row["spi"] = True
    for row in states[::7]:
        row["position_source"] = 2
    result = train(make_df(spark, states), model_keys=[ON_GROUND_MODEL])
    preprocessing = result.predictor.preprocessing
    class_weights = result.class_weights
    examples_df = linear._with_inputs(result.split.training, preprocessing).select(
        array_to_vector(array(*linear._on_ground_terms(preprocessing)[1:])).alias(
            "features"
        ),
        expr("double(target_on_ground) as label"),
        expr(
            f"if(target_on_ground, {class_weights[True]}D, {class_weights[False]}D) as weight"
        ),
    )
    expected = GeneralizedLinearRegression(
        family="binomial", weightCol="weight", regParam=3e-3, maxIter=25, tol=0.1
    ).fit(examples_df)
    actual = result.predictor.weights[ON_GROUND_MODEL]["coefficients"]
    assert actual == pytest.approx(
        [expected.intercept, *expected.coefficients], abs=1e-8
    )
