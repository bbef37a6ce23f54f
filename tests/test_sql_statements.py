"""Tests that every query expressible in SQL matches its DuckDB reference statement."""

from importlib import import_module

import pytest

from tests.support import assert_same_rows, run_sql, write_table
from wakeline.plans import sequences, sequences_sql, traffic, traffic_sql
from wakeline.schema import TABLE_SCHEMAS

AREAS = ("ingest", "quality", "traffic", "sequences", "audits", "operations", "streams")


def iter_queries_with_sql():
    for area in AREAS:
        module = import_module(f"wakeline.plans.{area}")
        for name, statement in vars(
            import_module(f"wakeline.plans.{area}_sql")
        ).items():
            if name[0].isupper() and hasattr(module, name.lower()):
                yield pytest.param(
                    getattr(module, name.lower()), statement, id=name.lower()
                )


@pytest.mark.parametrize("query, statement", list(iter_queries_with_sql()))
def test_query_matches_reference_sql(spark, awkward_tables, query, statement):
    expected = run_sql(awkward_tables, statement)
    assert expected
    assert_same_rows(query(spark, awkward_tables), expected, tolerance=1e-8)


@pytest.mark.parametrize(
    "query, statement, free_text",
    [
        (traffic.flight_records, traffic_sql.FLIGHT_RECORD_FACTS, "reason"),
        (traffic.recent_flights, traffic_sql.RECENT_FLIGHT_FACTS, "reason"),
        (traffic.operations_briefing, traffic_sql.BRIEFING_FACTS, "briefing"),
        (
            sequences.inference_windows,
            sequences_sql.INFERENCE_WINDOW_FACTS,
            "latest_state",
        ),
    ],
    ids=[
        "flight_records",
        "recent_flights",
        "operations_briefing",
        "inference_windows",
    ],
)
def test_query_matches_reference_sql_excluding_free_text(
    spark, tables, query, statement, free_text
):
    assert_same_rows(query(spark, tables).drop(free_text), run_sql(tables, statement))


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for name in TABLE_SCHEMAS:
        write_table(folder, name, [])
    return str(folder)


@pytest.mark.parametrize("query, statement", list(iter_queries_with_sql()))
def test_query_matches_reference_sql_on_empty_tables(
    spark, empty_tables, query, statement
):
    assert_same_rows(query(spark, empty_tables), run_sql(empty_tables, statement))
