"""Imputation and standardisation, fitted on training sequences and applied as SQL expressions."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row

from wakeline.operators.distributions import describe, unpivot_numeric_columns
from wakeline.operators.sequences import lag_column_name, window_columns
from wakeline.settings import TrainingSettings

# Target columns of the position model for each target mode.
TARGET_COLUMNS = {
    "delta": ("delta_latitude", "delta_longitude"),
    "absolute": ("target_latitude", "target_longitude"),
}
# Bound on input magnitude, so that squaring a value cannot overflow float32.
_OVERFLOW_LIMIT = 1e18


class ScalingParams(NamedTuple):
    """The median used to impute nulls, and the mean and scale used to standardise values."""

    median: float
    mean: float
    scale: float


# Maps every value to zero for a feature that had no values in the training data.
_UNSEEN_FEATURE_SCALE = ScalingParams(0.0, 0.0, math.inf)


def guard_overflow(expr: str) -> str:
    """Return SQL that clamps a non-null model input so downstream arithmetic stays finite."""
    return f"greatest(-{_OVERFLOW_LIMIT}D, least({_OVERFLOW_LIMIT}D, {expr}))"


def fit_scales(
    sequences: DataFrame,
    settings: TrainingSettings,
    group_keys: Sequence[str] = (),
    target_modes: Iterable[str] = (),
) -> DataFrame:
    """Compute the median, mean and scale of each feature and target per group.

    ``group_keys`` should have low cardinality. A feature's statistics cover all states in the
    window. Post-imputation moments are derived from those of the non-null values, which avoids a
    second pass. ``target_modes`` lists modes to include in addition to ``settings.target_mode``.
    """
    modes = dict.fromkeys([settings.target_mode, *target_modes])
    source_columns = [
        (name, column)
        for name in settings.features
        for column in window_columns(name, settings.window_size)
    ] + [(name, name) for mode in modes for name in TARGET_COLUMNS[mode]]
    unpivoted = unpivot_numeric_columns(
        sequences, group_keys, source_columns, "feature"
    )
    null_fraction = "null_count / (value_count + null_count)"
    shift = "(median_value - mean_value)"
    variance = f"""(squared_deviations + value_count * {null_fraction} * pow({shift}, 2))
                   / (value_count + null_count)"""
    return describe(
        unpivoted, [*group_keys, "feature"], {"median_value": 0.5}, few_keys=True
    ).selectExpr(
        *group_keys,
        "feature",
        "null_count",
        "median_value",
        f"if(min_value = max_value, min_value, mean_value + {shift} * {null_fraction}) as mean_value",
        f"if(min_value = max_value, 1, sqrt({variance})) as scale_value",
    )


@dataclass(frozen=True)
class Preprocessing:
    """Converts windows to model inputs and model outputs to positions, mostly using SQL."""

    features: tuple[str, ...]
    window_size: int
    target_mode: str
    scales: dict[str, ScalingParams]

    @classmethod
    def fit(cls, training: DataFrame, settings: TrainingSettings) -> "Preprocessing":
        return cls.from_rows(fit_scales(training, settings).collect(), settings)

    @classmethod
    def from_rows(
        cls, rows: Iterable[Row], settings: TrainingSettings
    ) -> "Preprocessing":
        """Build from ``fit_scales`` rows. All-null features get no scaling parameters."""
        scales = {
            row.feature: ScalingParams(
                row.median_value, row.mean_value, row.scale_value
            )
            for row in rows
            if row.median_value is not None
        }
        return cls(
            settings.features, settings.window_size, settings.target_mode, scales
        )

    @classmethod
    def from_json(cls, data: dict[str, Any]) -> "Preprocessing":
        scales = {
            name: ScalingParams(**params) for name, params in data["scales"].items()
        }
        return cls(
            tuple(data["features"]), data["window_size"], data["target_mode"], scales
        )

    def to_json(self) -> dict[str, Any]:
        scales = {
            name: params._asdict() for name, params in sorted(self.scales.items())
        }
        return vars(self) | {"scales": scales}

    @property
    def targets(self) -> tuple[str, str]:
        return TARGET_COLUMNS[self.target_mode]

    def window_columns(self) -> list[tuple[str, str]]:
        """Return (feature, column name) pairs for every state in the window, oldest first."""
        lags = reversed(range(self.window_size))
        return [
            (name, lag_column_name(name, lag)) for lag in lags for name in self.features
        ]

    def scaled_features(self) -> list[str]:
        """Return SQL to impute and standardise ``window_columns``; unfitted features are null."""
        return [
            self._standardized(name, column) for name, column in self.window_columns()
        ]

    def scaled_targets(self) -> list[str]:
        return [self._standardized(name, name) for name in self.targets]

    def inputs(self) -> list[str]:
        """Return finite, non-null versions of ``scaled_features`` for use as model inputs.

        Multiplies by the reciprocal, because division checks would bloat Spark's generated code.
        """
        inputs = []
        for name, column in self.window_columns():
            median, mean, scale = self.scales.get(name, _UNSEEN_FEATURE_SCALE)
            expr = f"(coalesce(double({column}), {median!r}D) - {mean!r}D) * {1 / scale!r}D"
            inputs.append(guard_overflow(expr))
        return inputs

    def scale_matrix(self, names: Sequence[str], values: np.ndarray) -> np.ndarray:
        """Apply the ``inputs`` transform to a matrix with one row per name and NaN for null."""
        scales = np.array(
            [self.scales.get(name, _UNSEEN_FEATURE_SCALE) for name in names]
        )
        median, mean, scale = scales.T[:, :, None]
        scaled = np.where(np.isnan(values), median, values)
        scaled -= mean
        scaled *= 1 / scale
        return scaled.clip(-_OVERFLOW_LIMIT, _OVERFLOW_LIMIT, out=scaled)

    def position(self, outputs: Sequence[str]) -> list[str]:
        """Return SQL for ``predicted_latitude`` and ``predicted_longitude`` from scaled outputs."""
        exprs = []
        for axis, output, target in zip(
            ("latitude", "longitude"), outputs, self.targets
        ):
            _, mean, scale = self.scales[target]
            origin = axis if self.target_mode == "delta" else "0"
            exprs.append(
                f"{origin} + (({output}) * {scale!r}D + {mean!r}D) predicted_{axis}"
            )
        return exprs

    def _standardized(self, name: str, column: str) -> str:
        if name not in self.scales:
            return "double(null)"
        median, mean, scale = self.scales[name]
        return f"(coalesce(double({column}), {median!r}D) - {mean!r}D) / {scale!r}D"
