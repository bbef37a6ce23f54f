"""Job settings and their defaults, with overrides loaded from a single config file."""

import json
import tomllib
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, is_dataclass, replace
from pathlib import Path
from typing import Any

from wakeline.schema import CATEGORIES, FEATURES, MEASURES

FILE_FORMATS = ("parquet", "csv")
TARGET_MODES = ("delta", "absolute")
MODEL_KINDS = ("linear", "recurrent")


def require_choice(name: str, value: str, choices: Collection[str]) -> None:
    """Raise ``ValueError`` if ``value`` is not one of ``choices``."""
    if value not in choices:
        raise ValueError(f"{name} must be one of {', '.join(choices)}, not {value!r}")


def require_fraction(name: str, value: float) -> None:
    """Raise ``ValueError`` for a fraction outside (0, 1), which would leave a split empty."""
    if not 0 < value < 1:
        raise ValueError(f"{name} must lie strictly between 0 and 1, not {value}")


def require_positive(name: str, value: int) -> None:
    """Raise ``ValueError`` if ``value`` is less than 1."""
    if value < 1:
        raise ValueError(f"{name} must be at least 1, not {value}")


@dataclass(frozen=True)
class BoundingBox:
    """An area defined by inclusive latitude and longitude bounds, in degrees."""

    lamin: float | None = None
    lomin: float | None = None
    lamax: float | None = None
    lomax: float | None = None

    def __post_init__(self) -> None:
        if missing_bounds := [
            name for name, bound in asdict(self).items() if bound is None
        ]:
            raise ValueError(f"the bounding box lacks {', '.join(missing_bounds)}")


HOME_AREA = BoundingBox(lamin=42.5, lomin=15.5, lamax=46.5, lomax=19.8)


# Allowed range (inclusive) for each user-configurable alert threshold.
ALERT_RANGES = {
    "low_altitude_m": (50, 3000),
    "descent_rate_ms": (-50, -0.1),
    "unstable_vertical_rate_ms": (1, 60),
    "high_velocity_ms": (20, 400),
    "attention_threshold": (1, 100),
    "critical_threshold": (1, 100),
}


@dataclass(frozen=True)
class AlertSettings:
    """User-configurable thresholds for the attention rules."""

    low_altitude_m: float = 300
    descent_rate_ms: float = -6
    unstable_vertical_rate_ms: float = 12
    high_velocity_ms: float = 170
    attention_threshold: int = 45
    critical_threshold: int = 75

    def __post_init__(self) -> None:
        for name, (min_value, max_value) in ALERT_RANGES.items():
            if not min_value <= getattr(self, name) <= max_value:
                raise ValueError(f"{name} must lie from {min_value} to {max_value}")

    @property
    def thresholds(self) -> dict[str, float]:
        return asdict(self)


@dataclass(frozen=True)
class DriftSettings:
    """Columns compared by the drift gate and thresholds for blocking a snapshot."""

    measures: tuple[str, ...] = MEASURES
    categories: tuple[str, ...] = CATEGORIES
    min_rows: int = 30
    max_row_ratio: float = 20.0
    drift_share: float = 0.7

    @property
    def columns(self) -> tuple[str, ...]:
        return self.measures + self.categories


@dataclass(frozen=True)
class NetworkSettings:
    """Architecture and training hyperparameters for the recurrent networks.

    Sequences are hash-partitioned into ``shards`` that train in parallel in each epoch. More shards
    use more cores but make less progress per epoch; results do not depend on the cluster itself.
    If a shard would exceed ``shard_rows`` sequences, a multiple of ``shards`` is used.
    """

    lstm_units: int = 64
    dense_units: int = 32
    dropout: float = 0.2
    epochs: int = 20
    patience: int = 4
    batch_size: int = 64
    learning_rate: float = 0.004
    shards: int = 4
    shard_rows: int = 250_000

    def __post_init__(self) -> None:
        for name in (
            "lstm_units",
            "dense_units",
            "epochs",
            "patience",
            "batch_size",
            "shards",
        ):
            require_positive(name, getattr(self, name))
        require_positive("shard_rows", self.shard_rows)

    def shards_for(self, num_sequences: int) -> int:
        """Return the shard count for the given number of sequences."""
        return self.shards * max(
            1, -(-num_sequences // (self.shards * self.shard_rows))
        )


@dataclass(frozen=True)
class TrainingSettings:
    """Settings for building sequences from the history and training models on them.

    Set ``max_gap_s`` to ``None`` or 0 to disable the gap limit. ``threshold_subset`` selects the
    split used to tune the on-ground decision threshold. ``ridge`` regularizes the linear position
    model towards the target mean, and that model's loss grows only logarithmically for errors
    beyond ``robust_degrees``.
    """

    features: tuple[str, ...] = FEATURES
    window_size: int = 1
    max_gap_s: int | None = 1800
    min_sequences: int = 100
    test_share: float = 0.2
    validation_share: float = 0.2
    target_mode: str = "delta"
    model_kind: str = "linear"
    threshold_subset: str = "test"
    ridge: float = 0.0001
    robust_degrees: float = 1.0
    seed: int = 42
    network: NetworkSettings = NetworkSettings()

    def __post_init__(self) -> None:
        require_positive("window_size", self.window_size)
        require_fraction("test_share", self.test_share)
        require_fraction("validation_share", self.validation_share)
        require_choice("target_mode", self.target_mode, TARGET_MODES)
        require_choice("model_kind", self.model_kind, MODEL_KINDS)
        require_choice(
            "threshold_subset", self.threshold_subset, ("fit", "validation", "test")
        )


@dataclass(frozen=True)
class ExplainSettings:
    """Settings for permutation importance, which is computed on the full test set."""

    enabled: bool = True
    repeats: int = 5
    top_n: int = 10
    seed: int = 42

    def __post_init__(self) -> None:
        require_positive("repeats", self.repeats)


@dataclass(frozen=True)
class MonitorSettings:
    """Thresholds for run health checks."""

    max_mean_distance_m: float = 75_000.0
    max_axis_mae: float = 5.0
    min_skill_score: float = 0.0
    min_accuracy: float = 0.85
    min_f1: float = 0.1
    max_age_hours: float = 72.0


@dataclass(frozen=True)
class Settings:
    """Top-level pipeline configuration. The pipeline stops if the latest raw file is stale."""

    raw_dir: str = "data/raw"
    work_dir: str = "data/work"
    file_format: str = "parquet"
    max_raw_age_hours: float = 12.0
    area: BoundingBox = HOME_AREA
    alerts: AlertSettings = AlertSettings()
    drift: DriftSettings = DriftSettings()
    training: TrainingSettings = TrainingSettings()
    explain: ExplainSettings = ExplainSettings()
    monitor: MonitorSettings = MonitorSettings()

    def __post_init__(self) -> None:
        require_choice("file_format", self.file_format, FILE_FORMATS)


def load_settings(path: str | None = None) -> Settings:
    """Load settings from a TOML or JSON file, using defaults for omitted keys."""
    if path is None:
        return Settings()
    text = Path(path).read_text(encoding="utf-8")
    parse = json.loads if path.endswith(".json") else tomllib.loads
    return _apply_overrides(Settings(), parse(text))


def _apply_overrides(defaults: Any, overrides: Mapping[str, Any]) -> Any:
    if unknown_keys := sorted(overrides.keys() - asdict(defaults).keys()):
        raise ValueError(f"unknown parameters: {', '.join(unknown_keys)}")
    changes = {}
    for name, value in overrides.items():
        if is_dataclass(section := getattr(defaults, name)):
            changes[name] = _apply_overrides(section, value)
        else:
            changes[name] = tuple(value) if isinstance(value, list) else value
    return replace(defaults, **changes)
