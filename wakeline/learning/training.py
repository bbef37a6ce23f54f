"""Train and evaluate models on track history."""

import sys
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit

from wakeline.concurrency import run_concurrently
from wakeline.learning.linear import fit_models
from wakeline.learning.predictor import Predictor
from wakeline.learning.recurrent import Progress, train_networks
from wakeline.learning.scaling import Preprocessing
from wakeline.operators.balance import shuffles_sized_for
from wakeline.operators.evaluation import (
    AXES,
    DISTANCE_METRICS,
    compute_confusion_metrics,
    compute_position_metrics,
    sweep_thresholds,
    compute_class_weights,
)
from wakeline.operators.sequences import DatasetSplit, build_sequences, split_by_time
from wakeline.schema import MODEL_KEYS, ON_GROUND_MODEL, TRACK_COLUMNS, TRAJECTORY_MODEL
from wakeline.settings import TrainingSettings
from wakeline.sources.workspace import materialize


class InsufficientSequencesError(ValueError):
    """Raised when the history yields too few sequences for training."""

    def __init__(self, found: int, required: int) -> None:
        super().__init__(
            f"training needs {required} sequences, but the history gives {found}"
        )
        self.found = found


class Evaluation(NamedTuple):
    """Test metrics for both models, keyed by metric name."""

    position: dict[str, float]
    on_ground: dict[str, float]


@dataclass(frozen=True)
class TrainingResult:
    """Fitted models with their training data and settings. ``progress`` is empty for linear models.

    ``held_out`` contains the validation and test sequences with their materialized predictions.
    """

    predictor: Predictor
    split: DatasetSplit
    settings: TrainingSettings
    class_weights: dict[bool, float] | None
    progress: dict[str, Progress]
    held_out: DataFrame

    def test_predictions(self) -> DataFrame:
        return self.held_out.filter("subset = 'test'")

    def evaluate(self) -> Evaluation:
        """Compute test metrics and validation losses for both models."""
        test_df = self.test_predictions()
        comparison_df = test_df.selectExpr(
            *[f"{prefix}{axis}" for prefix in ("", "target_") for axis in AXES],
            """stack(2, 'model', predicted_latitude, predicted_longitude,
                        'baseline', latitude, longitude)
               as (predictor, predicted_latitude, predicted_longitude)""",
        )
        (baseline, position), on_ground, losses = run_concurrently(
            test_df.sparkSession,
            lambda: sorted(
                compute_position_metrics(
                    comparison_df, ["predictor"], few_keys=True
                ).collect()
            ),
            lambda: compute_confusion_metrics(
                test_df, [], lit(self.predictor.threshold)
            ).first(),
            self._validation_losses,
        )
        baseline_metrics = {
            f"baseline_{name}": baseline[name] for name in DISTANCE_METRICS
        }
        return Evaluation(
            position.asDict()
            | baseline_metrics
            | {"final_validation_loss": losses.position},
            on_ground.asDict() | {"final_validation_loss": losses.on_ground},
        )

    def _validation_losses(self) -> Row:
        """Return the mean squared error on the scaled targets and the mean cross-entropy."""
        scaling = self.predictor.preprocessing
        squared_errors = [
            f"pow((predicted_{axis} - target_{axis}) / {scaling.scales[target].scale!r}D, 2)"
            for axis, target in zip(AXES, scaling.targets)
        ]
        likelihood = "if(target_on_ground, probability, 1 - probability)"
        return (
            self.held_out.filter("subset = 'validation'")
            .selectExpr(
                f"avg({' + '.join(squared_errors)}) / 2 as position",
                f"abs(avg(ln(greatest({likelihood}, {sys.float_info.min!r}D)))) as on_ground",
            )
            .first()
        )


def resolve_training_settings(
    columns: list[str], settings: TrainingSettings
) -> TrainingSettings:
    """Return the settings with features restricted to those present in ``columns``.

    Raises ``ValueError`` if a required column is missing or no features remain.
    """
    features = tuple(name for name in settings.features if name in columns)
    errors = []
    if missing := [name for name in TRACK_COLUMNS if name not in columns]:
        errors.append(f"the required columns {', '.join(missing)}")
    if not features:
        errors.append(f"all feature columns ({', '.join(settings.features)})")
    if errors:
        raise ValueError(f"the history lacks {' and '.join(errors)}")
    return replace(settings, features=features)


def split_history(history: DataFrame, settings: TrainingSettings) -> DatasetSplit:
    """Build sequences from the history and split them chronologically."""
    sequence_args = settings.window_size, settings.max_gap_s, settings.features
    with shuffles_sized_for(history):
        sequences = build_sequences(history, *sequence_args)
        return split_by_time(sequences, settings.test_share, settings.validation_share)


def require_sequences(split: DatasetSplit, settings: TrainingSettings) -> DatasetSplit:
    """Return the split, or raise if it has too few sequences or an empty fit subset."""
    if split.total < settings.min_sequences or split.fit_count == 0:
        raise InsufficientSequencesError(
            split.total, max(settings.min_sequences, split.total + 1)
        )
    return split


def train(
    history: DataFrame,
    settings: TrainingSettings = TrainingSettings(),
    model_keys: Sequence[str] = MODEL_KEYS,
) -> TrainingResult:
    """Fit the models on the earlier sequences in the history and tune the decision threshold.

    Use ``model_keys`` to skip one of the linear models. Recurrent networks share their passes over
    the data, so both are always trained.
    """
    settings = resolve_training_settings(history.columns, settings)
    spark = history.sparkSession
    split = require_sequences(split_history(history, settings), settings)
    training = split.training
    preprocessing, class_weights = run_concurrently(
        spark,
        lambda: Preprocessing.fit(training, settings),
        lambda: _class_weights(training),
    )
    if settings.model_kind == "recurrent":
        progress = train_networks(split, preprocessing, class_weights, settings)
        weights = {key: network.kept_weights for key, network in progress.items()}
    else:
        progress = {}
        weights = fit_models(
            training, model_keys, preprocessing, class_weights, settings
        )
    predictor = Predictor(settings.model_kind, preprocessing, weights)
    held_out_df = materialize(predictor.predict(split.held_out))
    if ON_GROUND_MODEL in weights:
        tuning_df = held_out_df.filter(col("subset") == settings.threshold_subset)
        if settings.threshold_subset == "fit":
            tuning_df = predictor.predict(split.subset("fit"))
        best_row = sweep_thresholds(tuning_df, []).filter("chosen").first()
        predictor = replace(predictor, threshold=best_row.threshold)
    return TrainingResult(
        predictor, split, settings, class_weights, progress, held_out_df
    )


def _class_weights(training: DataFrame) -> dict[bool, float] | None:
    weights = {
        row.target_on_ground: row.weight
        for row in compute_class_weights(training).collect()
    }
    return None if None in weights.values() else weights
