"""The end-to-end pipeline from landed files to monitoring, with quality gates and restart support.

Stages exchange data through the work directory. A completed stage writes a checkpoint with a
fingerprint of its parameters and inputs, and is not rerun while that fingerprint is unchanged.
"""

import hashlib
import uuid
from collections.abc import Callable
from datetime import UTC, datetime
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64

from wakeline.functions.literals import create_local_df
from wakeline.jobs.gates import check_drift, check_quality
from wakeline.jobs.ingest import check_freshness
from wakeline.jobs.monitor import write_monitor_report
from wakeline.jobs.predict import PredictionBatch, predict_latest_snapshot
from wakeline.jobs.preprocess import Processed, refresh_history
from wakeline.jobs.reports import model_listing, reports_table, run_table
from wakeline.jobs.train import (
    TrainingFolder,
    report_compression,
    report_importance,
    run_training,
)
from wakeline.learning.predictor import ESSENTIAL_FILES
from wakeline.learning.training import InsufficientSequencesError
from wakeline.operators.history import with_state_id
from wakeline.operators.monitoring import CHECKS, RunRecords
from wakeline.settings import Settings, require_choice
from wakeline.sources.files import FileSystemClient, join
from wakeline.sources.landing import FILE_IDENTITY, LandingFolder
from wakeline.sources.stored import VersionedFolder
from wakeline.sources.workspace import cached, freeing_scratch

# Stages in execution order, mapped to their upstream dependencies.
STAGE_DEPENDENCIES = {
    "preprocess": (),
    "validate": ("preprocess",),
    "drift": ("preprocess",),
    "train": ("validate", "drift"),
    "batch_predict": ("train",),
    "monitor": ("batch_predict",),
}


class StageOutcome(NamedTuple):
    """A stage's result. ``attempt`` is unique per execution; ``ran`` is true if it ran just now."""

    status: str
    amount: int | None = None
    attempt: str | None = None
    ran: bool = False


class Chain:
    """The stages of one deployment. Each returns a success flag and a count of items processed."""

    def __init__(self, spark: SparkSession, settings: Settings) -> None:
        self.spark = spark
        self.settings = settings
        self.files = FileSystemClient(spark)
        self.landing = LandingFolder(spark, settings.raw_dir)
        self.folder = TrainingFolder(settings.work_dir)
        self.processed_dir = join(settings.work_dir, "processed")
        self.reference_dir = join(settings.work_dir, "reference")
        self.predictions_dir = join(settings.work_dir, "predictions")
        self.monitoring_dir = join(settings.work_dir, "monitoring")

    def run(self, only_stage: str | None = None) -> dict[str, StageOutcome]:
        """Run all stale stages, or just ``only_stage`` if given.

        ``only_stage`` runs even if it is up to date. Like any other stage, it is skipped unless
        its dependencies are complete, up to date and ``ok``.
        """
        if only_stage is not None:
            require_choice("stage", only_stage, STAGE_DEPENDENCIES)
        outcomes: dict[str, StageOutcome] = {}
        for name, dependencies in STAGE_DEPENDENCIES.items():
            if all(outcomes[dep].status == "ok" for dep in dependencies):
                upstream = [outcomes[dep].attempt for dep in dependencies]
                outcomes[name] = self._visit(name, upstream, only_stage)
            else:
                outcomes[name] = StageOutcome("skipped")
            if name == only_stage:
                return {name: outcomes[name]}
        return outcomes

    def preprocess(self) -> tuple[bool, int]:
        options = self.settings.max_raw_age_hours, self.settings.file_format
        result = refresh_history(
            self.landing, self.processed_dir, datetime.now(UTC), *options
        )
        row_count = (
            self.processed().history.read().count() if result.freshness.proceed else 0
        )
        return row_count > 0, row_count

    def validate(self) -> tuple[bool, int]:
        result = check_quality(
            self.processed().history.states(), self.folder.report("validation")
        )
        return result.passed, result.report["passed_checks"]

    def drift(self) -> tuple[bool, int]:
        dirs = self.processed_dir, self.reference_dir
        result = check_drift(
            self.spark, *dirs, self.folder.report("drift"), self.settings.drift
        )
        return result.passed, result.report["current_rows"]

    def train(self) -> tuple[bool, int]:
        history_df = with_state_id(self.processed().history.states())
        try:
            training_result, _ = run_training(
                history_df, self.folder, self.settings.training
            )
        except InsufficientSequencesError as exc:
            return False, exc.found
        report_compression(self.spark, self.folder)
        if self.settings.explain.enabled:
            report_importance(training_result, self.folder, self.settings.explain)
        else:
            self.files.write_json(
                self.folder.report("explainability"), {"status": "disabled"}
            )
        return True, training_result.split.total

    def batch_predict(self) -> tuple[bool, int]:
        dirs = self.processed_dir, self.folder.models, self.predictions_dir
        return True, predict_latest_snapshot(self.spark, *dirs).header["count"]

    def monitor(self) -> tuple[bool, int]:
        write_monitor_report(
            self.records(), self.monitoring_dir, self.settings.monitor, ESSENTIAL_FILES
        )
        return True, len(CHECKS)

    def processed(self) -> Processed:
        """Open the current version of the processed tables."""
        return Processed.open(self.spark, self.processed_dir)

    def records(self, now: datetime | None = None) -> RunRecords:
        """Return the stage outputs written so far as the records of a single run."""
        reports: dict[str, Any] = {
            report_type: self.files.read_bytes(path).decode()
            for report_type in (
                "validation",
                "drift",
                "training",
                "compression",
                "explainability",
            )
            if self.files.exists(path := self.folder.report(report_type))
        }
        reports["batch"] = PredictionBatch(self.spark, self.predictions_dir).header
        snapshots = self.processed().snapshots
        published_at = snapshots.published_at if snapshots.parts else None
        return RunRecords(
            run_table(self.spark, now or datetime.now(UTC), published_at),
            reports_table(self.spark, reports),
            model_listing(self.spark, self.folder.models),
        )

    def _visit(
        self, name: str, upstream: list[str | None], only_stage: str | None
    ) -> StageOutcome:
        checkpoint = VersionedFolder(
            self.spark, join(self.settings.work_dir, "receipts", name)
        )
        fingerprint = hashlib.sha256(
            repr((self._inputs(name), upstream)).encode()
        ).hexdigest()
        if name != only_stage and checkpoint.notes.get("fingerprint") == fingerprint:
            return StageOutcome(*checkpoint.notes["outcome"])
        if only_stage not in (None, name):
            return StageOutcome("skipped")
        # Invalidate the checkpoint first: an interrupted stage may already have replaced outputs.
        checkpoint.replace_files({})
        run_stage: Callable[[], tuple[bool, int]] = getattr(self, name)
        with freeing_scratch(self.spark):
            succeeded, item_count = run_stage()
        outcome = ("ok" if succeeded else "failed", item_count, uuid.uuid4().hex)
        checkpoint.replace_files({}, fingerprint=fingerprint, outcome=outcome)
        return StageOutcome(*outcome, ran=True)

    def _inputs(self, name: str) -> Any:
        """Return the inputs to a stage's fingerprint, excluding its upstream stages."""
        settings = self.settings
        if name == "preprocess":
            with cached(self.landing.listing()) as files_df:
                digest = files_df.agg(
                    count("*"), bit_xor(xxhash64(*FILE_IDENTITY))
                ).first()
                freshness = check_freshness(
                    files_df, datetime.now(UTC), settings.max_raw_age_hours
                )
            return (
                settings.file_format,
                tuple(digest),
                freshness.decision,
                freshness.cached_file,
            )
        return {
            "drift": settings.drift,
            "train": (settings.training, settings.explain),
            "monitor": settings.monitor,
        }.get(name)


def run_pipeline(
    spark: SparkSession, settings: Settings, only_stage: str | None = None
) -> DataFrame:
    """Run the pipeline or one stage, and return a row per stage with its status and item count."""
    outcomes = Chain(spark, settings).run(only_stage)
    rows = [
        (name, stage_no, outcomes[name].status, outcomes[name].amount)
        for stage_no, name in enumerate(STAGE_DEPENDENCIES, start=1)
        if name in outcomes
    ]
    return create_local_df(
        spark, rows, "stage string, stage_no int, status string, amount bigint"
    )
