"""Tests for reading, parsing and storing small snapshots with low per-file and per-row overhead."""

import json

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import col, lit

from tests import brute_force
from tests.support import START, assert_same_rows, records, snapshot_name, make_state
from wakeline.schema import STATE_COLUMNS
from wakeline.sources import landing, snapshots
from wakeline.sources.small_partitions import SmallPartitionsTable

# Synthetic JSON edge cases: some can be cast directly, others need further validation.
JSON_FIELD_VALUES = """null true false 0 -0.0 -7 2.0 1.25 1e3 1e-9 999999999 2147483648 999999999999999999
    9223372036854775808 "" "null" "true" "12" "a,b]" "[1]" "é\\"" "\\\\" [] [1,2] [-1] [1.5]
    [2147483648] [null] [[1]] {"a":1}""".split()


def landed(spark, state_vectors):
    states = ", ".join(f"[{', '.join(fields)}]" for fields in state_vectors)
    file = snapshot_name(1), f'{{"time": {START}, "states": [{states}, "[1]", null]}}'
    return spark.createDataFrame([file], "file_name string, payload string")


def valid_json_fields():
    state = make_state(
        1, origin_country="Atlantis, Union of", sensors=[4, 2], vertical_rate=-1.5
    )
    return [json.dumps(state[name]) for name in STATE_COLUMNS]


def test_type_coercion_matches_reference_for_every_field(spark):
    fields = valid_json_fields()
    cases = [
        [*fields[:i], value, *fields[i + 1 :]]
        for i in range(len(fields))
        for value in JSON_FIELD_VALUES
    ]
    files = landed(spark, cases)
    expected = brute_force.flatten(records(files))
    assert_same_rows(snapshots.flatten_files(files), expected, tolerance=0)


def test_well_formed_state_skips_per_field_coercion(spark, monkeypatch):
    monkeypatch.setattr(
        snapshots, "from_text", lambda _, data_type: lit(None).cast(data_type)
    )
    files = landed(spark, [valid_json_fields()])
    expected = brute_force.flatten(records(files))
    assert_same_rows(snapshots.flatten_files(files), expected, tolerance=0)


def test_batches_small_files_and_flushes_after_large_file(tmp_path):
    contents = {f"{i}.json": b"%d" % i * (2 << 20 if i == 2 else i) for i in range(50)}
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    listing = {
        "file_name": list(contents),
        "path": [str(tmp_path / name) for name in contents],
    }
    batches = list(
        landing._read_files(f"file:{tmp_path}", iter([pa.record_batch(listing)]))
    )
    assert [len(batch) for batch in batches] == [3, 47]
    assert dict(zip(*pa.Table.from_batches(batches).to_pydict().values())) == contents


def test_only_large_files_use_dictionary_encoding(spark, tmp_path):
    df = spark.range(1000, numPartitions=1).selectExpr(
        "if(id < 10, 'few', 'many') as size"
    )
    table = SmallPartitionsTable(spark, str(tmp_path), col("size"))
    table.replace(df)
    has_dictionary = {
        path.parent.name: pq.read_metadata(path)
        .row_group(0)
        .column(0)
        .has_dictionary_page
        for path in tmp_path.rglob("*.parquet")
    }
    assert has_dictionary == {"part=few": False, "part=many": True}
    assert_same_rows(table.read(), df)
