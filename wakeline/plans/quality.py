"""Queries for data-quality validation, column profiling and drift detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, when

from wakeline.jobs.gates import (
    check_file_drift,
    check_quality,
    check_snapshot_drift,
    replay_drift_gate,
    store_reference,
)
from wakeline.operators import drift
from wakeline.operators.balance import spread
from wakeline.operators.drift_gate import SnapshotSeries, detect_dataset_drift
from wakeline.operators.profiling import (
    profile_columns,
    approx_ks_by_group,
    approx_quartiles,
)
from wakeline.operators.snapshot_catalog import (
    split_reference_current,
    get_latest_snapshot_names,
)
from wakeline.operators.validation import validate_archive
from wakeline.plans.ingest import read_history
from wakeline.sources.files import join
from wakeline.sources.tables import read_states, read_table
from wakeline.sources.workspace import new_scratch_path


def validate_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the data-quality checks on the history and return the result of each."""
    report_path = join(new_scratch_path(spark, "reports"), "validation.json")
    return check_quality(read_history(spark, tables_dir), report_path).findings


def validate_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the failed data-quality checks for each archived CSV file."""
    return validate_archive(spread(read_table(spark, tables_dir, "csv_exports")))


def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute exact statistics of the monitored columns in the reference and current periods."""
    period = when(col("is_current"), "current").otherwise("reference")
    return profile_columns(
        _read_reference_and_current(spark, tables_dir).withColumn("side", period),
        "side",
    )


def drift_ks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run a Kolmogorov-Smirnov test per numeric column, reference vs. current."""
    return drift.run_ks_test(_read_reference_and_current(spark, tables_dir))


def drift_wasserstein(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the normalised Wasserstein distance per numeric column, reference vs. current."""
    return drift.compute_wasserstein_distance(
        _read_reference_and_current(spark, tables_dir)
    )


def drift_chi_square(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run a chi-square test per categorical column, reference vs. current."""
    return drift.chi_square(_read_reference_and_current(spark, tables_dir))


def drift_jensen_shannon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the Jensen-Shannon distance per categorical column, reference vs. current."""
    return drift.jensen_shannon(_read_reference_and_current(spark, tables_dir))


def drift_proportion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run a two-proportion z-test per boolean column, reference vs. current."""
    return drift.run_two_proportion_z_test(
        _read_reference_and_current(spark, tables_dir)
    )


def drift_dataset_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detect dataset-level drift between the reference and current periods."""
    return detect_dataset_drift(
        drift.compare_columns(_read_reference_and_current(spark, tables_dir))
    )


def drift_column_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each snapshot with the previous one, using the appropriate drift test per column."""
    results_df = SnapshotSeries(read_states(spark, tables_dir)).compare_neighbours()
    return results_df.select(
        "source_snapshot",
        "column_name",
        "reference_snapshot",
        "test_name",
        "statistic",
        "p_value",
        "drifted",
    )


def drift_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the drift gate on the latest snapshot, with the previous one stored as the reference."""
    states_df = read_states(spark, tables_dir)
    latest_name, *previous_names = get_latest_snapshot_names(states_df, 2) or [None]
    reference_dir = new_scratch_path(spark, "reference")
    if previous_names:
        store_reference(states_df, previous_names[0], reference_dir)
    current_df = states_df.filter(col("source_snapshot") == latest_name)
    report_path = join(new_scratch_path(spark, "reports"), "drift.json")
    return check_snapshot_drift(current_df, reference_dir, report_path).findings


def drift_gate_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the drift gate in order, comparing each snapshot with the last one that passed."""
    decisions_df = replay_drift_gate(
        read_states(spark, tables_dir), new_scratch_path(spark, "reference")
    )
    return decisions_df.select(
        "source_snapshot",
        "reference_snapshot",
        "tested_columns",
        array_size("drifted_columns").alias("drifted_count"),
        "decision",
        "gate_passed",
    )


def export_drift_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the drift gate on each archived file, using the longest file as the reference."""
    exports_df = spread(read_table(spark, tables_dir, "csv_exports"))
    return check_file_drift(
        exports_df, None, new_scratch_path(spark, "reports")
    ).findings


def approx_feature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute approximate quartiles of each numeric column over the full history."""
    return approx_quartiles(read_history(spark, tables_dir))


def approx_snapshot_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the Kolmogorov-Smirnov distance between each snapshot and all stored states."""
    return approx_ks_by_group(read_states(spark, tables_dir), "source_snapshot")


def _read_reference_and_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_reference_current(read_states(spark, tables_dir))
