"""Tests for writing many small partitions directly from tasks."""

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import array, expr, lit

from tests.support import assert_same_rows
from wakeline.jobs.preprocess import Processed
from wakeline.sources.snapshots import snapshot_file_name

# Synthetic IDs containing characters that are special in paths or glob patterns.
IDS = ["plain", "a b+c", "50%41", "x=[1]*{2}?", "../up:é"]


def test_snapshot_table_round_trips_without_partitioned_writer(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    file_names = array(*[lit(snapshot_file_name(snapshot_id)) for snapshot_id in IDS])
    df = session.range(50, numPartitions=2).select(
        "id",
        file_names[expr("int(id % 5)")].alias("source_snapshot"),
        expr("timestamp_seconds((id - 30) * 2000000000) as at"),
        expr("if(id % 2 = 0, array(int(id)), null) as sensors"),
    )
    monkeypatch.setattr(
        DataFrameWriter, "partitionBy", lambda *_: pytest.fail("slow writer")
    )
    table = Processed.open(session, str(tmp_path)).snapshots
    table.replace(df)
    assert sorted(table.parts) == sorted(IDS)
    assert_same_rows(table.read(), df)
    assert_same_rows(table.read([IDS[3]]), df.filter("id % 5 = 3"))
    table.replace(df.limit(0))
    assert not table.parts
