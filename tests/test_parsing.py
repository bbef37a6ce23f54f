"""Tests for JSON snapshot, CSV archive and classifier response parsing against plain Python."""

import re
from datetime import UTC, datetime

import pandas as pd
import pytest

from tests import brute_force
from tests.support import (
    assert_same_rows,
    index_by_key,
    records,
    make_state,
    read_table_rows,
)
from wakeline.operators.validation import HISTORY_CHECKS
from wakeline.plans import ingest, quality, traffic
from wakeline.schema import (
    FEATURES,
    HISTORY_COLUMNS,
    HISTORY_TYPES,
    TIMESTAMP_COLUMNS,
    TRACK_COLUMNS,
)
from wakeline.sources.csv_archive import NORMALIZED_COLUMNS
from wakeline.sources.history_files import read_typed_history
from wakeline.sources.snapshots import audit_files, flatten_files
from wakeline.sources.tables import read_table


def read_exports(tables):
    for export in read_table_rows(tables, "csv_exports"):
        yield export["export_id"], *brute_force.read_export(export["content"])


def test_snapshots_are_flattened_and_typed(spark, tables):
    expected = brute_force.flatten(read_table_rows(tables, "raw_snapshots"))
    assert_same_rows(ingest.flatten_snapshots(spark, tables), expected, tolerance=0)


def test_repartitioning_large_files_does_not_change_result(spark, awkward_tables):
    files_df = read_table(spark, awkward_tables, "raw_snapshots")
    flagged_df = files_df.selectExpr("*", "octet_length(payload) > 2000 as is_large")
    assert_same_rows(flatten_files(flagged_df), flatten_files(files_df))


def test_every_file_is_audited(spark, tables):
    expected = []
    for file in read_table_rows(tables, "raw_snapshots"):
        name_match = re.fullmatch(r"states_(.+)\.json", file["file_name"])
        document = brute_force.parse_snapshot(file)
        entries = (document or {}).get("states") or []
        lengths = [len(entry) for entry in entries if isinstance(entry, list)]
        counts = {
            "entries": len(entries),
            "short_entries": sum(length < 17 for length in lengths),
            "long_entries": sum(length > 17 for length in lengths),
            "bad_entries": len(entries) - len(lengths),
        }
        if document is None:
            status = "unreadable" if name_match else "bad_name"
            counts = dict.fromkeys(counts)
        else:
            status = "ok" if entries else "empty"
        metadata = {
            "file_name": file["file_name"],
            "snapshot_id": name_match and name_match[1],
            "status": status,
        }
        expected.append(metadata | counts)
    assert_same_rows(ingest.snapshot_file_audit(spark, tables), expected)


def test_export_columns_are_mapped_by_header_and_cast(spark, tables):
    expected = [
        {"export_id": export_id, "line_no": line_no}
        | {
            n: brute_force.coerce_value(line.get(n), HISTORY_TYPES[n])
            for n in NORMALIZED_COLUMNS
        }
        for export_id, _, lines in read_exports(tables)
        for line_no, line in enumerate(lines, start=1)
    ]
    assert_same_rows(ingest.normalize_exports(spark, tables), expected, tolerance=0)


@pytest.mark.parametrize("suffix", ["csv", "parquet"])
def test_reading_pandas_history_casts_types_and_preserves_order(
    spark, tmp_path, suffix
):
    rows = [
        make_state(2, callsign="NA", sensors=[1, 2]),
        make_state(1, time_position=None, on_ground=None),
    ]
    path = str(tmp_path / f"history.{suffix}")
    getattr(pd.DataFrame(rows).drop(columns="state_id"), f"to_{suffix}")(
        path, index=False
    )
    timestamps = dict.fromkeys(TIMESTAMP_COLUMNS, datetime(2025, 3, 11, tzinfo=UTC))
    expected = [
        {name: row[name] for name in HISTORY_COLUMNS} | timestamps for row in rows
    ]
    assert (
        records(read_typed_history(spark, path).orderBy("state_id").drop("state_id"))
        == expected
    )


def test_export_headers_are_checked(spark, tables):
    expected = [
        {
            "export_id": export_id,
            "column_count": len(header),
            "order_ok": tuple(header) == HISTORY_COLUMNS,
            "missing_required": [name for name in TRACK_COLUMNS if name not in header],
            "features": [name for name in FEATURES if name in header],
            "trainable": set(TRACK_COLUMNS) <= set(header),
        }
        for export_id, header, _ in read_exports(tables)
    ]
    assert_same_rows(ingest.export_schema_check(spark, tables), expected)


def passes_check(check, text):
    number = brute_force.coerce_value(text, "double")
    if check.rule == "not_null":
        return text is not None
    if check.rule == "format":
        return re.fullmatch(check.expected, text)
    if check.rule == "range":
        return number is not None and check.expected[0] <= number <= check.expected[1]
    return (
        text in ("True", "False")
        if check.column == "on_ground"
        else number in (0, 1, 2)
    )


def test_exports_are_validated_as_text(spark, tables):
    expected = []
    for export_id, header, lines in read_exports(tables):
        failed = ["row_count:*"] * (not lines)
        failed += ["column_order:*"] * (tuple(header) != HISTORY_COLUMNS)
        for check in HISTORY_CHECKS:
            raw_values = [line.get(check.column) for line in lines]
            checked_values = [
                text
                for text in raw_values
                if text is not None or check.rule == "not_null"
            ]
            violations = sum(not passes_check(check, text) for text in checked_values)
            if check.column not in header or 100 * violations > check.soft * len(
                checked_values
            ):
                failed.append(f"{check.rule}:{check.column}")
        result = {
            "failed_checks": sorted(failed),
            "status": "failed" if failed else "passed",
        }
        expected.append({"export_id": export_id, "data_rows": len(lines)} | result)
    assert_same_rows(quality.validate_exports(spark, tables), expected)


def test_soft_check_tolerates_exactly_one_percent_violations(spark, awkward_tables):
    results = index_by_key(quality.validate_exports(spark, awkward_tables), "export_id")
    assert (results[1]["data_rows"], results[1]["failed_checks"]) == (100, [])
    assert results[2]["data_rows"] == 99
    assert "range:velocity" in results[2]["failed_checks"]


def test_classifier_labels_are_ranked_by_score(spark, tables):
    expected = {}
    for request in read_table_rows(tables, "prediction_requests"):
        if request["risk_reply"] is None:
            continue
        response, pairs = brute_force.parse_json(request["risk_reply"]), []
        if isinstance(response, dict):
            pairs = zip(response.get("labels", []), response.get("scores", []))
        elif isinstance(response, list):
            pairs = [
                (e.get("label"), e.get("score"))
                for e in response
                if isinstance(e, dict)
            ]
        valid_pairs = [
            (label, float(score))
            for label, score in pairs
            if isinstance(label, str) and brute_force.is_number(score)
        ]
        ranked = sorted(valid_pairs, key=lambda pair: -pair[1])
        expected[request["request_id"]] = {
            "request_id": request["request_id"],
            "labels": [label for label, _ in ranked],
            "scores": [score for _, score in ranked],
            "top_label": ranked[0][0] if ranked else None,
            "top_score": ranked[0][1] if ranked else None,
        }
    assert_same_rows(traffic.risk_label_ranking(spark, tables), expected.values())


def test_json_parsing_is_strict_but_allows_duplicate_keys_in_any_session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    valid_json = '{"time":1,"states":[["abc123"]]}'
    # Synthetic payloads: documents with trailing content, plus one with a malformed entry.
    suffixes = [',"x":1', ",{}", '],"x":[1', ',{"_end":""}]}', "}", "]", " x"]
    payloads = [valid_json + suffix for suffix in suffixes] + [
        '{"states":[{"a":1,"a":2},["abc123"]]}'
    ]
    rows = [(f"states_{i}.json", payload) for i, payload in enumerate(payloads)]
    files_df = session.createDataFrame(rows, "file_name string, payload string")
    statuses = [
        row.status for row in audit_files(files_df).orderBy("file_name").collect()
    ]
    assert statuses == ["unreadable"] * len(suffixes) + ["ok"]
    assert flatten_files(files_df).select("icao24", "pos").collect() == [("abc123", 1)]
