"""Tests that listing a table with many partitions launches few tasks."""

from pyspark.sql.functions import col

from wakeline.sources.stored import StoredTable


def test_partitions_are_listed_with_one_task_per_core(spark, tmp_path):
    session = spark.newSession()
    session.conf.unset("spark.sql.sources.parallelPartitionDiscovery.parallelism")
    table = StoredTable(session, str(tmp_path), col("id").cast("string"))
    table.replace(session.range(50))
    tracker = spark.sparkContext.statusTracker()
    df = table.read()
    [stage_id] = tracker.getJobInfo(max(tracker.getJobIdsForGroup())).stageIds
    assert (
        tracker.getStageInfo(stage_id).numTasks == spark.sparkContext.defaultParallelism
    )
    assert df.count() == 50
