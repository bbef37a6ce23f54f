"""Model registry that links each version to its training run, metrics and prediction batch."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wakeline.functions.literals import create_local_df
from wakeline.jobs.predict import PredictionBatch, predict_snapshot
from wakeline.jobs.train import TrainingFolder, run_training
from wakeline.learning.predictor import SAVED_FORMS, Predictor
from wakeline.operators.evaluation import DISTANCE_METRICS
from wakeline.schema import MODEL_KEYS, ON_GROUND_MODEL, TRAJECTORY_MODEL, to_ddl
from wakeline.settings import TrainingSettings
from wakeline.sources.files import FileSystemClient, join
from wakeline.sources.keyed import KeyedTable

_PRIMARY_METRICS = {TRAJECTORY_MODEL: "skill_score_vs_baseline", ON_GROUND_MODEL: "f1"}
_VERSION_TYPES = {
    "model_key": "string",
    "version": "int",
    "run_no": "int",
    "model_uri": "string",
    "training_sequences": "bigint",
    "test_sequences": "bigint",
    "test_score": "double",
    "final_validation_loss": "double",
    **{f"baseline_{name}": "double" for name in DISTANCE_METRICS},
    "run_folder": "string",
}
_VERSION_KEY_COLUMNS = ["model_key", "version"]


class ModelVersions:
    """File-based model registry with one directory per run for its models, reports and metadata."""

    def __init__(self, spark: SparkSession, registry_dir: str) -> None:
        self._spark, self._folder = spark, registry_dir
        self._versions = KeyedTable(
            spark, join(registry_dir, "versions"), _VERSION_KEY_COLUMNS
        )
        self._batches = KeyedTable(
            spark, join(registry_dir, "batches"), _VERSION_KEY_COLUMNS
        )

    @property
    def newest(self) -> int:
        """The latest version of both models, or 0 if the registry is empty."""
        return self._versions.notes.get("runs", 0)

    def retrain(
        self, history: DataFrame, settings: TrainingSettings = TrainingSettings()
    ) -> int:
        """Train both models and register them as the next version if training succeeds."""
        version = self.newest + 1
        run = TrainingFolder(
            join(self._folder, "runs", f"{version:06d}-{uuid.uuid4().hex[:8]}")
        )
        run_training(
            history, run, settings, model_versions=dict.fromkeys(MODEL_KEYS, version)
        )
        report = FileSystemClient(self._spark).read_json(run.report("training"))
        rows = [
            (
                key,
                version,
                version,
                join(report["model_generation"], key + SAVED_FORMS["full"]),
                report["training_sequences"],
                report["test_sequences"],
                metrics[_PRIMARY_METRICS[key]],
                metrics["final_validation_loss"],
                *map(metrics.get("baseline", {}).get, DISTANCE_METRICS),
                run.path,
            )
            for key, metrics in report["models"].items()
        ]
        self._versions.upsert(
            create_local_df(self._spark, rows, to_ddl(_VERSION_TYPES)), runs=version
        )
        return version

    def load(self, version: int) -> Predictor:
        """Load a registered version's models, preprocessing parameters and threshold."""
        return Predictor.load(self._spark, self._models_dir(version))

    def predict(
        self, snapshot: DataFrame, history: DataFrame, output_dir: str
    ) -> PredictionBatch:
        """Score a snapshot with the latest version and record it as that version's latest batch."""
        versions = dict.fromkeys(MODEL_KEYS, self.newest)
        dirs = self._models_dir(self.newest), output_dir
        batch = predict_snapshot(snapshot, history, *dirs, model_versions=versions)
        header = batch.header
        rows = [
            (*version_key, header["source_snapshot"], header["count"])
            for version_key in header["model_versions"].items()
        ]
        schema = (
            "model_key string, version int, batch_snapshot string, batch_count bigint"
        )
        self._batches.upsert(create_local_df(self._spark, rows, schema))
        return batch

    def trace(self) -> DataFrame:
        """Return one row per model and version with its run metrics and latest batch, if any."""
        versions = self._versions.read().drop("run_folder")
        if not self._batches.exists:
            return versions
        return versions.join(self._batches.read(), _VERSION_KEY_COLUMNS, "left")

    def _models_dir(self, version: int) -> str:
        version_row = self._versions.read().filter(col("version") == version).first()
        if version_row is None:
            raise FileNotFoundError(f"{self._folder} has no version {version}")
        return TrainingFolder(version_row.run_folder).models
