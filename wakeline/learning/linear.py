"""Linear models over scaled features and derived aircraft motion terms.

Training takes a few passes over the data. Inference uses native column expressions, with no UDFs.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, expr, hypot, least, lit, zeroifnull

from wakeline.functions.geo import course_displacement, forecast_altitude
from wakeline.learning.least_squares import solve, weighted_moments
from wakeline.learning.logistic import newton_moments, newton_step
from wakeline.learning.network import Weights
from wakeline.learning.scaling import Preprocessing, guard_overflow
from wakeline.learning.task_sums import Fit, Steps, run_fits
from wakeline.schema import MEASURES, ON_GROUND_MODEL, TRAJECTORY_MODEL
from wakeline.settings import TrainingSettings

# Error floor in degrees for each pass of the position fit; smaller errors are clamped to it.
_ERROR_FLOORS = (0.25, 0.01, 0.002)
_MOTION_FEATURES = {"latitude", "velocity", "true_track"}
# Knots of the piecewise-linear motion-altitude interaction, in standard deviations above the mean.
_ALTITUDE_KNOTS = (1.0, 1.5)
_TOUCHDOWN_SCALE_M = 300
# Log-odds assigned to the observed class when the training data contains only one.
_SINGLE_CLASS_LOGIT = 20.0
_NEWTON_STEPS, _NEWTON_TOLERANCE = 25, 0.1


def fit_position_models(
    sequences: DataFrame,
    model_specs: Sequence[tuple[str, Preprocessing]],
    settings: TrainingSettings,
) -> list[Weights]:
    """Fit one position model for each (SQL filter condition, preprocessing) pair."""
    [fitted] = run_fits(sequences, [_position_fit(model_specs, settings)])
    return fitted


def fit_models(
    sequences: DataFrame,
    model_keys: Sequence[str],
    preprocessing: Preprocessing,
    class_weights: dict[bool, float] | None,
    settings: TrainingSettings,
) -> dict[str, Weights]:
    """Fit the position model, the on-ground model or both, sharing passes over the data."""
    fits, weights = {}, {}
    if TRAJECTORY_MODEL in model_keys:
        fits[TRAJECTORY_MODEL] = _position_fit([("true", preprocessing)], settings)
    if ON_GROUND_MODEL in model_keys:
        if class_weights is None:
            weights[ON_GROUND_MODEL] = _single_class_model(sequences, preprocessing)
        else:
            fits[ON_GROUND_MODEL] = _on_ground_fit(preprocessing, class_weights)
    for key, [fitted] in zip(fits, run_fits(sequences, list(fits.values()))):
        weights[key] = fitted
    return {key: weights[key] for key in model_keys}


def _position_fit(
    model_specs: Sequence[tuple[str, Preprocessing]], settings: TrainingSettings
) -> Fit:
    """Build a fit with one robust ridge regression per (SQL condition, preprocessing) pair.

    The loss is linear in the distance for small errors and logarithmic for large ones, because a
    few extreme outliers from corrupt positions would otherwise dominate the fit. Spark ML has no
    such loss, so it is minimised by iteratively reweighted least squares, with all models and both
    axes sharing each pass. The models use the same features and window, so each pass reads a
    sequence once and scales it per model.
    """
    conditions, scalings = zip(*model_specs)
    derived = _derived_inputs(scalings[0])
    input_columns = {
        **{f"_in_model_{i}": expr(condition) for i, condition in enumerate(conditions)},
        **{f"_wanted_{name}": col(name) for name in _distinct_targets(scalings)},
        "_moved": hypot("delta_latitude", "delta_longitude"),
        "_north": derived["_north"],
        "_east": derived["_east"],
        **_feature_values(scalings[0]),
    }
    compute_moments = partial(weighted_moments, partial(_position_examples, scalings))
    target_scales = np.array(
        [[p.scales[name].scale for name in p.targets] for p in scalings]
    )

    def run_irls() -> Steps:
        num_terms, coefficients = len(_position_terms(scalings[0])), None
        for error_floor in _ERROR_FLOORS:
            loss_params = error_floor, settings.robust_degrees
            sums = yield partial(
                compute_moments, coefficients, target_scales, *loss_params, num_terms
            )
            coefficients = solve(sums, num_terms, settings.ridge)
        return [{"coefficients": fitted} for fitted in coefficients]

    return Fit(input_columns, run_irls())


def _on_ground_fit(
    preprocessing: Preprocessing, class_weights: dict[bool, float]
) -> Fit:
    """Build a class-weighted logistic regression fit.

    With so few terms, Newton's method converges in a few passes.
    """
    weight = expr(
        f"if(target_on_ground, {class_weights[True]}D, {class_weights[False]}D)"
    )
    input_columns = {
        "_label": col("target_on_ground"),
        "_weight": weight,
        "_touchdown": _derived_inputs(preprocessing)["_touchdown"],
        **_feature_values(preprocessing),
    }
    num_terms = len(_on_ground_terms(preprocessing))
    compute_moments = partial(
        newton_moments, partial(_on_ground_examples, preprocessing)
    )

    def run_newton() -> Steps:
        sums = yield partial(compute_moments, None, num_terms)
        coefficients = newton_step(sums, num_terms, is_first=True)
        for _ in range(_NEWTON_STEPS):
            sums = yield partial(compute_moments, coefficients, num_terms)
            previous = coefficients
            coefficients = newton_step(sums, num_terms, is_first=False)
            if np.abs(coefficients - previous).max() < _NEWTON_TOLERANCE:
                break
        return [{"coefficients": coefficients}]

    return Fit(input_columns, run_newton())


def _single_class_model(sequences: DataFrame, preprocessing: Preprocessing) -> Weights:
    terms = _on_ground_terms(preprocessing)[1:]
    [on_ground] = sequences.select("target_on_ground").first()
    return {
        "coefficients": np.array(
            [_SINGLE_CLASS_LOGIT if on_ground else -_SINGLE_CLASS_LOGIT]
            + [0] * len(terms)
        )
    }


def _feature_values(preprocessing: Preprocessing) -> dict[str, Column]:
    columns = [column for _, column in preprocessing.window_columns()]
    return {f"{i}_{column}": col(column) for i, column in enumerate(columns)}


def with_predictions(
    windows: DataFrame, preprocessing: Preprocessing, weights: dict[str, Weights]
) -> DataFrame:
    """Add the predicted position and/or on-ground ``probability`` for the models in ``weights``."""
    outputs = []
    if TRAJECTORY_MODEL in weights:
        axis_coefs = weights[TRAJECTORY_MODEL]["coefficients"].T
        outputs += preprocessing.position(
            [_dot(_position_terms(preprocessing), c) for c in axis_coefs]
        )
    if ON_GROUND_MODEL in weights:
        log_odds = _dot(
            _on_ground_terms(preprocessing), weights[ON_GROUND_MODEL]["coefficients"]
        )
        outputs.append(f"1 / (1 + exp(-({log_odds}))) as probability")
    return _with_inputs(windows, preprocessing).selectExpr(*windows.columns, *outputs)


def _with_inputs(windows: DataFrame, preprocessing: Preprocessing) -> DataFrame:
    """Add the scaled and derived input columns."""
    scaled = zip(_input_names(preprocessing), map(expr, preprocessing.inputs()))
    return windows.withColumns(dict(scaled) | _derived_inputs(preprocessing))


def _derived_inputs(preprocessing: Preprocessing) -> dict[str, Column]:
    """Return inputs that need no scaling. Each is zero if a source feature is null or unused."""
    features = set(preprocessing.features)
    north = east = touchdown = lit(0.0)
    if features >= _MOTION_FEATURES:
        north, east = course_displacement(expr(guard_overflow("coalesce(velocity, 0)")))
    if features >= set(MEASURES):
        touchdown = exp(-forecast_altitude() / _TOUCHDOWN_SCALE_M)
    return {
        "_north": zeroifnull(north),
        "_east": zeroifnull(east),
        "_touchdown": least(zeroifnull(touchdown), lit(1.0)),
    }


def _input_names(preprocessing: Preprocessing) -> list[str]:
    return [f"_scaled_{column}" for _, column in preprocessing.window_columns()]


def _position_terms(preprocessing: Preprocessing) -> list[str]:
    altitude = (
        "_scaled_baro_altitude" if "baro_altitude" in preprocessing.features else "0"
    )
    factors = ["1", *[f"greatest({altitude} - {knot}D, 0)" for knot in _ALTITUDE_KNOTS]]
    motion_terms = [
        f"{delta} * {factor}" for delta in ("_north", "_east") for factor in factors
    ]
    return ["1", *_input_names(preprocessing), *motion_terms]


def _distinct_targets(scalings: Sequence[Preprocessing]) -> list[str]:
    return list(dict.fromkeys(name for scaling in scalings for name in scaling.targets))


def _position_examples(
    scalings: Sequence[Preprocessing], no: int, block: np.ndarray
) -> np.ndarray:
    """Stack the distance moved, ``_position_terms`` and targets for the model at index ``no``."""
    scaling = scalings[no]
    target_names = _distinct_targets(scalings)
    model_block = block[len(scalings) :].compress(block[no] == 1, axis=1)
    all_targets, (distance, *deltas), features = np.split(
        model_block, [len(target_names), len(target_names) + 3]
    )
    names, columns = zip(*scaling.window_columns())
    inputs = scaling.scale_matrix(names, features)
    altitude = (
        inputs[columns.index("baro_altitude")] if "baro_altitude" in columns else 0
    )
    factors = [1, *[np.maximum(altitude - knot, 0) for knot in _ALTITUDE_KNOTS]]
    motion_terms = [delta * factor for delta in deltas for factor in factors]
    model_targets = all_targets[[target_names.index(name) for name in scaling.targets]]
    scaled_targets = scaling.scale_matrix(scaling.targets, model_targets)
    return np.vstack(
        [distance, np.ones_like(distance), inputs, *motion_terms, scaled_targets]
    )


def _on_ground_terms(preprocessing: Preprocessing) -> list[str]:
    return ["1", *_input_names(preprocessing), "_touchdown"]


def _on_ground_examples(scaling: Preprocessing, block: np.ndarray) -> np.ndarray:
    """Stack the label, class weight and ``_on_ground_terms``."""
    (label, weight, touchdown), features = np.split(block, [3])
    inputs = scaling.scale_matrix(
        [name for name, _ in scaling.window_columns()], features.copy()
    )
    return np.vstack([label, weight, np.ones_like(label), inputs, touchdown])


def _dot(terms: Sequence[str], coefficients: np.ndarray) -> str:
    pairs = zip(coefficients.tolist(), terms, strict=True)
    return " + ".join(f"{coefficient!r}D * {term}" for coefficient, term in pairs)
