"""Data quality and drift gates that run before training. Both write a report, pass or fail."""

from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, lit, struct, to_json

from wakeline.functions.literals import complex_literal, collect_small_result
from wakeline.jobs.preprocess import Processed
from wakeline.operators.archive_drift import DROPPED_COLUMNS, detect_file_drift
from wakeline.operators.balance import TASK_ROWS
from wakeline.operators.drift_gate import (
    SnapshotSeries,
    compare_snapshots,
    with_gate_decision,
    summarize_tests,
)
from wakeline.operators.validation import validate_table
from wakeline.settings import DriftSettings
from wakeline.sources.files import FileSystemClient
from wakeline.sources.named_files import write_whole_files
from wakeline.sources.stored import StoredTable, VersionedFolder
from wakeline.sources.workspace import materialize

_DRIFT_REASONS = {
    "no_columns": "No column has values in both snapshots.",
    "insufficient_rows": "A snapshot has under {min_rows} rows, too few to show drift.",
    "reference_not_comparable": "One snapshot has over {max_row_ratio:g} times the other's rows.",
    "dataset_drift_detected": "At least {drift_share:.0%} of the tested columns have drifted.",
    "passed": "Under {drift_share:.0%} of the tested columns have drifted.",
}


class GateResult(NamedTuple):
    """Whether a gate passed, the report that was written, and the findings as a DataFrame."""

    passed: bool
    report: dict[str, Any]
    findings: DataFrame


def check_quality(history_df: DataFrame, report_path: str) -> GateResult:
    """Run the data quality suite on the history and write its JSON report, pass or fail."""
    checks, findings_df = collect_small_result(validate_table(history_df))
    passed = all(check.success for check in checks)
    num_passed = sum(check.success for check in checks)
    report = {
        "status": _status(passed),
        "success": passed,
        "passed_checks": num_passed,
        "statistics": {
            "evaluated_expectations": len(checks),
            "successful_expectations": num_passed,
        },
        "checks": [check.asDict() for check in checks],
    }
    FileSystemClient(history_df.sparkSession).write_json(report_path, report)
    return GateResult(passed, report, findings_df)


def check_drift(
    spark: SparkSession,
    processed_dir: str,
    reference_dir: str,
    report_path: str,
    settings: DriftSettings = DriftSettings(),
) -> GateResult:
    """Run ``check_snapshot_drift`` on the latest snapshot in ``processed_dir``."""
    current_df = Processed.open(spark, processed_dir).newest_snapshot()
    return check_snapshot_drift(current_df, reference_dir, report_path, settings)


def check_snapshot_drift(
    current_df: DataFrame,
    reference_dir: str,
    report_path: str,
    settings: DriftSettings = DriftSettings(),
) -> GateResult:
    """Check a snapshot for drift from the stored reference, which it replaces if the gate passes.

    If no reference exists, the snapshot becomes the initial reference and is compared with itself.
    """
    spark = current_df.sparkSession
    reference_table = StoredTable(spark, reference_dir)
    is_first_run = not reference_table.exists
    if is_first_run:
        reference_table.replace(current_df)
    reference_df = reference_table.read()
    current_stats, reference_stats = (
        df.selectExpr("max(source_snapshot) as name", "count(*) as size").first()
        for df in (current_df, reference_df)
    )
    fits_one_task = current_stats.size + reference_stats.size <= TASK_ROWS
    tests, tests_df = collect_small_result(
        compare_snapshots(reference_df, current_df, settings, fits_one_task)
    )
    summary_df = summarize_tests(tests_df, [], settings).select(
        lit(current_stats.name).cast("string").alias("current_snapshot"),
        lit(reference_stats.name).cast("string").alias("reference_snapshot"),
        lit(current_stats.size).cast("bigint").alias("current_rows"),
        lit(reference_stats.size).cast("bigint").alias("reference_rows"),
        "*",
    )
    [result], findings_df = collect_small_result(
        with_gate_decision(summary_df, settings).selectExpr(
            "*",
            "if(gate_passed, current_snapshot, reference_snapshot) as next_reference",
        )
    )
    report = {
        "status": _status(result.gate_passed),
        "reason": _drift_reasons(settings)[result.decision],
        **result.asDict(),
        "test_count": result.tested_columns,
        "failed_test_count": len(result.drifted_columns),
        "columns": [test.asDict() for test in sorted(tests)],
    }
    FileSystemClient(spark).write_json(report_path, report)
    if result.gate_passed and not is_first_run:
        reference_table.replace(current_df)
    return GateResult(result.gate_passed, report, findings_df)


def check_file_drift(
    files_df: DataFrame,
    reference_df: DataFrame | None,
    reports_dir: str,
    dropped_columns: Sequence[str] = DROPPED_COLUMNS,
    settings: DriftSettings = DriftSettings(),
) -> GateResult:
    """Check CSV files for drift from a reference file (default: the longest); all must pass.

    Writes one JSON summary per file, replacing all previous summaries in ``reports_dir``.
    """
    results_df = materialize(
        detect_file_drift(files_df, reference_df, dropped_columns, settings)
    )
    reason = complex_literal(_drift_reasons(settings), "map<string,string>")[
        col("decision")
    ]
    summaries_df = results_df.select(
        format_string("export_%s.json", "export_id").alias("file_name"),
        to_json(struct("*", reason.alias("reason"))).alias("text"),
    )
    with VersionedFolder(files_df.sparkSession, reports_dir).replacing() as path:
        write_whole_files(summaries_df, path)
    num_failed = results_df.filter("not gate_passed").count()
    return GateResult(
        num_failed == 0, {"failed_files": num_failed, "summaries": path}, results_df
    )


def store_reference(
    states_df: DataFrame, snapshot_name: str | None, reference_dir: str
) -> None:
    """Store the named snapshot from ``states_df`` as the drift reference."""
    snapshot_df = states_df.filter(col("source_snapshot") == snapshot_name)
    StoredTable(states_df.sparkSession, reference_dir).replace(snapshot_df)


def replay_drift_gate(
    states_df: DataFrame, reference_dir: str, settings: DriftSettings = DriftSettings()
) -> DataFrame:
    """Evaluate the drift gate on each snapshot in order and store the final reference."""
    results_df = SnapshotSeries(states_df, settings).replay_gate()
    [final_reference] = results_df.selectExpr(
        "max_by(if(gate_passed, source_snapshot, reference_snapshot), source_snapshot)"
    ).first()
    if final_reference is not None:
        store_reference(states_df, final_reference, reference_dir)
    return results_df


def _drift_reasons(settings: DriftSettings) -> dict[str, str]:
    return {
        decision: text.format(**vars(settings))
        for decision, text in _DRIFT_REASONS.items()
    }


def _status(passed: bool) -> str:
    return "passed" if passed else "failed"
