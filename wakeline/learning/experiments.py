"""Evaluate how the position model generalises across aircraft, regions and training settings."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, when, xxhash64

from wakeline.concurrency import run_concurrently
from wakeline.functions.geo import inside
from wakeline.functions.text import normalize_aircraft_id
from wakeline.learning.linear import fit_position_models, with_predictions
from wakeline.learning.network import Weights
from wakeline.learning.scaling import Preprocessing, fit_scales
from wakeline.learning.training import require_sequences, split_history
from wakeline.operators.balance import join_lookup
from wakeline.operators.evaluation import AXES, compute_mean_errors, with_errors
from wakeline.operators.ordering import number_rows
from wakeline.operators.sequences import DatasetSplit, build_sequences
from wakeline.schema import TRAJECTORY_MODEL
from wakeline.settings import HOME_AREA, TARGET_MODES, BoundingBox, TrainingSettings
from wakeline.sources.workspace import materialize

FOLDS = 5
WINDOW_SIZES = (1, 2)
_SCORES = ("mae_distance_m", "baseline_mae_distance_m", "skill_score")


def assign_folds(sequences: DataFrame, num_folds: int, seed: int) -> DataFrame:
    """Add a ``fold`` column by assigning aircraft round-robin in a seeded random order.

    The number of aircraft per fold differs by at most one.
    """
    keyed = sequences.withColumn("aircraft", normalize_aircraft_id())
    aircraft = keyed.select("aircraft").distinct()
    sort_keys = [xxhash64(lit(seed), "aircraft"), "aircraft"]
    numbered, aircraft_count = number_rows(aircraft, sort_keys, "place")
    if aircraft_count < 2:
        raise ValueError(
            f"holding aircraft out needs sequences of at least 2, not {aircraft_count}"
        )
    fold_lookup = numbered.selectExpr(
        "aircraft", f"int((place - 1) % {num_folds} + 1) as fold"
    )
    return join_lookup(keyed, fold_lookup, ["aircraft"]).drop("aircraft")


def predict_out_of_fold(
    history: DataFrame,
    settings: TrainingSettings = TrainingSettings(),
    num_folds: int = FOLDS,
) -> DataFrame:
    """Return each sequence with its errors, holding its fold out of both scaling and fitting."""
    raw_sequences = build_sequences(
        history, settings.window_size, settings.max_gap_s, settings.features
    )
    sequences = materialize(
        assign_folds(materialize(raw_sequences), num_folds, settings.seed)
    )
    fold_ids = range(1, num_folds + 1)
    training_sets = sequences.selectExpr(
        "*", f"explode(array_remove(sequence(1, {num_folds}), fold)) held_out"
    )
    scales = fit_scales(training_sets, settings, ["held_out"]).collect()
    preprocessing = {
        fold: Preprocessing.from_rows(
            (row for row in scales if row.held_out == fold), settings
        )
        for fold in fold_ids
    }
    models = fit_position_models(
        sequences,
        [(f"fold != {fold}", preprocessing[fold]) for fold in fold_ids],
        settings,
    )
    predictions = [
        _with_position_predictions(
            sequences.filter(f"fold = {fold}"), preprocessing[fold], model
        )
        for fold, model in zip(fold_ids, models)
    ]
    return with_errors(reduce(DataFrame.unionByName, predictions))


def compare_regions(
    history: DataFrame,
    home_area: BoundingBox = HOME_AREA,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Train on the home area only and return the test errors inside and outside it."""
    split = require_sequences(split_history(history, settings), settings)
    home_training = split.training.filter(inside(home_area))
    preprocessing, training_count = run_concurrently(
        history.sparkSession,
        lambda: Preprocessing.fit(home_training, settings),
        home_training.count,
    )
    if training_count == 0:
        raise ValueError(f"no training sequence starts in {home_area}")
    [model] = fit_position_models(home_training, [("true", preprocessing)], settings)
    test = split.test.withColumn(
        "area", when(inside(home_area), "inside").otherwise("outside")
    )
    return compute_mean_errors(
        _with_position_predictions(test, preprocessing, model), ["area"]
    ).selectExpr(
        "area",
        f"{training_count}L as training_sequences",
        "sequences as test_sequences",
        *_SCORES,
    )


def compare_settings(
    history: DataFrame,
    window_sizes: Sequence[int] = WINDOW_SIZES,
    target_modes: Sequence[str] = TARGET_MODES,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Fit one position model per window size and target mode, and return their test errors."""
    variants = [
        [replace(settings, window_size=size, target_mode=mode) for mode in target_modes]
        for size in window_sizes
    ]
    results = run_concurrently(
        history.sparkSession, *[partial(_fit_variants, history, v) for v in variants]
    )
    predictions = [
        _with_position_predictions(split.test, preprocessing, model).selectExpr(
            f"{preprocessing.window_size} as window_size",
            f"'{preprocessing.target_mode}' as target_mode",
            f"{split.training_count}L as training_sequences",
            *[
                f"{prefix}{axis}"
                for prefix in ("", "predicted_", "target_")
                for axis in AXES
            ],
        )
        for window_results in results
        for split, preprocessing, model in window_results
    ]
    keys = ["window_size", "target_mode", "training_sequences"]
    scores = compute_mean_errors(reduce(DataFrame.unionByName, predictions), keys)
    return scores.selectExpr(*keys, "sequences as test_sequences", *_SCORES)


def _with_position_predictions(
    sequences: DataFrame, preprocessing: Preprocessing, model: Weights
) -> DataFrame:
    return with_predictions(sequences, preprocessing, {TRAJECTORY_MODEL: model})


def _fit_variants(
    history: DataFrame, variants: list[TrainingSettings]
) -> list[tuple[DatasetSplit, Preprocessing, Weights]]:
    """Fit variants that differ only in target mode, sharing their sequences and data passes."""
    split = require_sequences(split_history(history, variants[0]), variants[0])
    modes = [variant.target_mode for variant in variants]
    scales = fit_scales(split.training, variants[0], target_modes=modes).collect()
    scalings = [Preprocessing.from_rows(scales, variant) for variant in variants]
    models = fit_position_models(
        split.training, [("true", s) for s in scalings], variants[0]
    )
    return [(split, scaling, model) for scaling, model in zip(scalings, models)]
