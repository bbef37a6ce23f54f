"""Queries for job run monitoring and the model registry across sites."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.jobs.monitor import write_monitor_report
from wakeline.jobs.registry import ModelRegistry
from wakeline.operators import monitoring, run_reports
from wakeline.operators.artifacts import compute_size_ratios, with_inventory
from wakeline.operators.balance import spread
from wakeline.operators.registry import (
    get_accepted_changes,
    get_current_stages,
    registry_view,
)
from wakeline.sources.tables import read_table
from wakeline.sources.workspace import new_scratch_path


def read_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the stage reports, repartitioned across all cores because parsing dominates the cost."""
    return spread(read_table(spark, tables_dir, "stage_reports"))


def read_run_records(spark: SparkSession, tables_dir: str) -> monitoring.RunRecords:
    """Read the job runs with their stage reports and model artifacts."""
    return monitoring.RunRecords(
        read_table(spark, tables_dir, "job_runs"),
        read_reports(spark, tables_dir),
        read_table(spark, tables_dir, "model_artifacts"),
    )


def monitor_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the six health check results and the overall status of each run."""
    records = read_run_records(spark, tables_dir)
    return write_monitor_report(records, new_scratch_path(spark, "monitoring")).select(
        "run_id",
        "model_artifacts",
        "model_quality",
        "model_compression",
        "model_explainability",
        "batch_predictions",
        "prediction_age_hours",
        "production_data",
        "status",
    )


def quality_gates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each run's six quality gates with normalised status values."""
    return monitoring.normalize_gates(read_run_records(spark, tables_dir))


def quality_gate_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each run's six quality gates with their metrics and a summary message."""
    return monitoring.explain_gates(read_run_records(spark, tables_dir))


def site_health_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarise each site's latest run: report statuses, batch size and model availability."""
    return monitoring.summarize_sites(read_run_records(spark, tables_dir))


def artifact_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each run's missing model artifacts, file count and total size."""
    runs_df = read_table(spark, tables_dir, "job_runs")
    return with_inventory(
        runs_df, read_table(spark, tables_dir, "model_artifacts")
    ).selectExpr(
        "run_id",
        "model_artifacts as status",
        "missing",
        "file_count",
        "total_bytes",
        "last_updated_at",
    )


def artifact_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the size ratios of each model's ONNX, gzipped and quantised artifacts."""
    return compute_size_ratios(read_table(spark, tables_dir, "model_artifacts"))


def model_quality_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the production thresholds that each run's training metrics fail to meet."""
    return monitoring.with_model_quality(
        _read_training_facts(spark, tables_dir)
    ).selectExpr(
        "run_id",
        "model_quality as status",
        "failures",
        "training.mae_distance_m / 1000 as mean_distance_km",
    )


def model_readiness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label each run's models as strong, usable or limited, with a shadow monitoring status."""
    return monitoring.with_readiness(_read_training_facts(spark, tables_dir)).select(
        "run_id", "label", "trajectory_mae", "on_ground_accuracy", "shadow_status"
    )


def logged_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the range and latest value of each logged training metric per site."""
    runs_df = read_table(spark, tables_dir, "job_runs")
    return run_reports.metric_ranges(runs_df, read_reports(spark, tables_dir))


def explanation_warnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the reliability warnings for each feature-importance report."""
    return run_reports.flag_explanations(read_reports(spark, tables_dir))


def top_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the ten most important features per report and task, with bar chart widths."""
    return run_reports.rank_features(read_reports(spark, tables_dir))


def model_stage_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all requested stage changes to a new registry, and return it."""
    registry = ModelRegistry(spark, new_scratch_path(spark, "registry"))
    return registry.apply(read_table(spark, tables_dir, "stage_changes"))


def model_registry_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List both models for each site with their lifecycle stage and latest training run."""
    runs_df = read_table(spark, tables_dir, "job_runs")
    stages_df = get_current_stages(
        get_accepted_changes(read_table(spark, tables_dir, "stage_changes"))
    )
    return registry_view(runs_df, stages_df, read_reports(spark, tables_dir))


def _read_training_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    runs_df = read_table(spark, tables_dir, "job_runs")
    reports_df = read_reports(spark, tables_dir)
    return run_reports.with_report_facts(runs_df, reports_df, ["training"])
