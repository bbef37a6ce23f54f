"""The monitoring job. Failed checks are reported but do not fail the job."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wakeline.operators.artifacts import SITE_ARTIFACTS
from wakeline.operators.monitoring import (
    CHECKS,
    RunRecords,
    check_details,
    monitor_runs,
)
from wakeline.settings import MonitorSettings
from wakeline.sources.stored import StoredTable


def write_monitor_report(
    records: RunRecords,
    report_dir: str,
    settings: MonitorSettings = MonitorSettings(),
    expected_files: Sequence[str] = SITE_ARTIFACTS,
) -> DataFrame:
    """Write one JSON line per run with its status and check messages, and return the report."""
    report_df = monitor_runs(records, settings, expected_files).select(
        "run_id",
        "status",
        *CHECKS,
        "prediction_age_hours",
        "data_age_hours",
        check_details().alias("checks"),
    )
    table = StoredTable(report_df.sparkSession, report_dir, file_format="json")
    table.replace(report_df)
    return table.read()
