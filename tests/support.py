"""Test helpers for building rows, reading tables without Spark, and comparing results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wakeline.schema import TABLE_SCHEMAS

START = 1_741_651_200


def snapshot_name(number):
    return f"states_20250311T{number:06d}Z.json"


def make_state(state_id, **overrides):
    """Build a synthetic level-flight state vector that passes validation and triggers no alerts."""
    last_contact = overrides.get("last_contact", START + state_id)
    return {
        "state_id": state_id,
        "icao24": "abc123",
        "callsign": "TEST1",
        "origin_country": "Atlantis",
        "time_position": last_contact,
        "last_contact": last_contact,
        "longitude": 17.0,
        "latitude": 44.0,
        "baro_altitude": 5000.0,
        "on_ground": False,
        "velocity": 120.0,
        "true_track": 90.0,
        "vertical_rate": 0.0,
        "sensors": None,
        "geo_altitude": 5100.0,
        "squawk": "0012",
        "spi": False,
        "position_source": 0,
        "snapshot_time": START,
        "snapshot_time_utc": "2025-03-11 00:00:00+00:00",
        "source_snapshot": snapshot_name(1),
        "event_time_utc": "2025-03-11 00:00:00+00:00",
    } | overrides


def make_arrow_table(table_name, rows):
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    )


def make_df(spark, rows, table_name="state_vectors"):
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_table(tables_dir, table_name, rows):
    pq.write_table(
        make_arrow_table(table_name, rows), Path(tables_dir, f"{table_name}.parquet")
    )
    return str(tables_dir)


def read_table_rows(tables_dir, table_name):
    return pq.read_table(Path(tables_dir, f"{table_name}.parquet")).to_pylist()


def read_all_parquet_rows(directory):
    """Count the rows in all Parquet part files under a directory, including superseded rows."""
    return sum(
        pq.read_metadata(path).num_rows
        for path in Path(directory).rglob("part-*.parquet")
    )


def run_sql(tables_dir, statement):
    with duckdb.connect() as connection:
        connection.execute("set timezone = 'UTC'")
        for path in Path(tables_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"create view {path.stem} as from '{files}'")
        return pa.table(connection.sql(statement)).to_pylist()


def records(result):
    return (
        result.toArrow().to_pylist() if isinstance(result, DataFrame) else list(result)
    )


def index_by_key(result, *key):
    rows = records(result)
    rows_by_key = {
        tuple(row[k] for k in key) if len(key) > 1 else row[key[0]]: row for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that rows match in any order, with the same column order and floats within tolerance."""
    actual, expected = (
        sorted(records(rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"{actual_row}\nexpected\n{expected_row}"


def _sort_key(row):
    exact_values = [
        repr(value) for value in row.values() if isinstance(value, int | str | None)
    ]
    return exact_values, [value for value in row.values() if isinstance(value, float)]


def _values_match(actual, expected, tolerance):
    if isinstance(actual, float) and isinstance(expected, int | float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    if isinstance(actual, dict) and isinstance(expected, dict):
        values = list(actual.values()), list(expected.values())
        return list(actual) == list(expected) and _values_match(*values, tolerance)
    if isinstance(actual, list) and isinstance(expected, list):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _values_match(a, b, tolerance) for a, b in pairs
        )
    return actual == expected
