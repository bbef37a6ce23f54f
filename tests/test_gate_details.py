"""Tests for quality gate metrics, checked against reports parsed in Python."""

import json
from tests.support import make_df
from wakeline.operators.monitoring import explain_gates
from wakeline.plans import operations


def field(document, *path, allowed_types=(int, float)):
    for key in path:
        document = document.get(key) if isinstance(document, dict) else None
    return document if type(document) in allowed_types else None


def count(document, *path):
    number = field(document, *path)
    return int(number) if number is not None and number % 1 == 0 else None


def test_gate_message_reports_metrics_or_why_they_are_missing(spark, awkward_tables):
    records = operations.read_run_records(spark, awkward_tables).latest()
    statistics = {"evaluated_expectations": 17.0, "successful_expectations": 15}
    body = json.dumps({"success": False, "statistics": statistics})
    report = {"run_id": records.runs.first().run_id, "kind": "validation", "body": body}
    gates_df = explain_gates(
        records._replace(reports=make_df(spark, [report], "stage_reports"))
    )
    assert "int" not in dict(gates_df.dtypes).values()
    messages = dict(gates_df.select("gate", "message").collect())
    assert (
        messages["validation"]
        == "The validation gate says 'fail': checks 17, failing 2."
    )
    assert (
        messages["drift"]
        == "The drift gate says 'missing': its report is absent or empty."
    )
