"""Tests for the drift gate on archived CSV files, checked against pure-Python statistics."""

import json
import random
from pathlib import Path

from tests import brute_force
from tests.support import assert_same_rows, read_table_rows, write_table
from wakeline.cli import main
from wakeline.operators.archive_drift import (
    DROPPED_COLUMNS,
    compare_value_counts,
    count_field_values,
)
from wakeline.plans import quality
from wakeline.schema import CATEGORIES, HISTORY_TYPES, MEASURES
from wakeline.settings import DriftSettings


def compare_shared_columns(reference, current):
    """Return the drift test result for each column shared by two parsed files."""
    results = {}
    for name in sorted(set(reference[0]) & set(current[0]) - set(DROPPED_COLUMNS)):
        samples = [
            [row[name] for row in file[1] if name in row]
            for file in (reference, current)
        ]
        if name in MEASURES + CATEGORIES:
            data_type = HISTORY_TYPES[name]
        else:
            numbers = [
                brute_force.coerce_value(text, "double")
                for text in samples[0] + samples[1]
            ]
            data_type = "string" if None in numbers else "double"
        typed_samples = [
            [{name: brute_force.coerce_value(text, data_type)} for text in sample]
            for sample in samples
        ]
        results[name] = brute_force.compare_column(
            *typed_samples, name, is_measure=data_type == "double"
        )
    return results


def make_synthetic_csv(seed, num_rows, shift=0.0, fuel="{:.1f}"):
    rng = random.Random(seed)
    generators = {
        "velocity": lambda: f"{rng.gauss(100 + 30 * shift, 20):.0f}",
        "latitude": lambda: rng.choice(["", "", "junk", f"{rng.gauss(44 + shift, 1)}"]),
        "on_ground": lambda: rng.choice(["", "", "", "True", "no"]),
        "position_source": lambda: str(rng.randrange(int(7 + 3 * shift))),
        "origin_country": lambda: rng.choice(["", "", "", "", "A", "B", f"C{seed}"]),
        "fuel": lambda: fuel.format(rng.expovariate(1) + shift),
        "never": lambda: "",
        "icao24": lambda: "abc123",
    }
    header = rng.sample(sorted(generators), len(generators))
    rows = [header, *([generators[name]() for name in header] for _ in range(num_rows))]
    return "\n".join(map(",".join, rows))


def test_statistics_from_value_counts_match_full_sample_statistics(spark):
    contents = [
        make_synthetic_csv(0, 1500),
        make_synthetic_csv(1, 200),
        make_synthetic_csv(2, 300, shift=1.0),
        make_synthetic_csv(3, 1, shift=-9.0 / 5),
        make_synthetic_csv(4, 80, fuel="{:.0f} t"),
        make_synthetic_csv(5, 0),
        "other\n1",
    ]
    exports_df = spark.createDataFrame(
        enumerate(contents), "export_id long, content string"
    )
    counts_df = count_field_values(exports_df, DROPPED_COLUMNS, DriftSettings())
    drift_df = compare_value_counts(
        counts_df, counts_df.filter("export_id = 0"), DriftSettings()
    )
    parsed_files = list(map(brute_force.read_export, contents))
    expected = []
    for export_id, file in enumerate(parsed_files):
        for name, result in compare_shared_columns(parsed_files[0], file).items():
            abs_statistic = {
                "statistic": result["statistic"] and abs(result["statistic"])
            }
            expected.append(
                {"export_id": export_id, "column_name": name} | result | abs_statistic
            )
    assert len({row["test_name"] for row in expected}) == 6
    actual_df = drift_df.selectExpr(
        *[f"abs({c}) {c}" if c == "statistic" else c for c in drift_df.columns]
    )
    assert_same_rows(actual_df, expected, tolerance=1e-7)


def test_gate_uses_export_with_most_rows_as_reference(spark, tables):
    rows = read_table_rows(tables, "csv_exports")
    files = {row["export_id"]: brute_force.read_export(row["content"]) for row in rows}
    reference_id = max(sorted(files), key=lambda export_id: len(files[export_id][1]))
    reference, expected = files[reference_id], []
    for export_id, file in files.items():
        drift_flags = {
            name: result["drifted"]
            for name, result in compare_shared_columns(reference, file).items()
        }
        gate_result = brute_force.decide_drift(
            drift_flags, len(reference[1]), len(file[1])
        )
        del gate_result["tested_columns"]
        metadata = {
            "export_id": export_id,
            "reference_export_id": reference_id,
            "current_rows": len(file[1]),
            "reference_rows": len(reference[1]),
            "used_columns": [
                name for name, drifted in drift_flags.items() if drifted is not None
            ],
        }
        expected.append(metadata | gate_result)
    assert_same_rows(quality.export_drift_gate(spark, tables), expected)


def test_gate_returns_no_rows_for_empty_archive(spark, tmp_path):
    assert (
        quality.export_drift_gate(
            spark, write_table(tmp_path, "csv_exports", [])
        ).count()
        == 0
    )


def test_cli_fails_on_drift_and_writes_summary_per_file(spark, tmp_path):
    paths = [
        str(tmp_path / f"{name}.csv") for name in ("reference", "alike", "shifted")
    ]
    for seed, path in enumerate(paths):
        Path(path).write_text(make_synthetic_csv(seed, 300, shift=float(seed == 2)))
    options = ["--reference", paths[0], "--work-dir", str(tmp_path / "work")]
    assert main(["drift", *paths[1:], *options]) == 1
    summaries = [
        json.loads(path.read_text()) for path in sorted(tmp_path.rglob("export_*.json"))
    ]
    assert [summary["decision"] for summary in summaries] == [
        "passed",
        "dataset_drift_detected",
    ]
    assert "70%" in summaries[1]["reason"] and "fuel" in summaries[1]["drifted_columns"]
