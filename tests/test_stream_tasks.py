"""Tests that streaming many small files uses far fewer tasks than files."""

import json

from tests.support import snapshot_name
from wakeline.sources.stored import StoredTable
from wakeline.streaming.logs import log_landed_states


def test_stream_ingest_does_not_launch_one_task_per_file(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    for i in range(300):
        # Synthetic snapshot with a single aircraft.
        (raw_dir / snapshot_name(i)).write_text(
            json.dumps({"time": i, "states": [["abc123"]]})
        )
    session = spark.newSession()
    session.conf.unset("spark.sql.sources.parallelPartitionDiscovery.parallelism")
    job = log_landed_states(session, str(raw_dir), str(tmp_path / "log"))
    query = job.writer.trigger(availableNow=True).start()
    query.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(str(query.runId)))
    stages = map(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    assert 0 < sum(stage.numCompletedTasks for stage in stages if stage) < 100
    assert StoredTable(spark, job.table_dir).read().count() == 300
