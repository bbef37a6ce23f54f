"""Tests that training and scoring scale the shuffle partition count with input size."""

import pytest
from pyspark.sql.functions import spark_partition_id, udf

from tests.flights import make_fleet_states
from tests.support import write_table
from wakeline.learning import serving, training
from wakeline.operators import balance
from wakeline.plans import streams
from wakeline.sources.tables import read_states

INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
PARTITIONS = 9


@pytest.fixture
def session(spark):
    """Return a session in which AQE never coalesces non-empty partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", True)
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", 1)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", 1)
    return session


@pytest.fixture
def fleet_tables(tmp_path, monkeypatch):
    """Write synthetic fleet data and set the partition size to yield ``PARTITIONS`` partitions."""
    folder = tmp_path / "all states"
    folder.mkdir()
    write_table(folder, "state_vectors", make_fleet_states())
    size = (folder / "state_vectors.parquet").stat().st_size
    monkeypatch.setattr(balance, "PARTITION_INPUT_BYTES", size // PARTITIONS)
    return str(folder)


@pytest.fixture
def sorting_tasks(monkeypatch):
    """Record the number of tasks that sort and write the sequences in each training run."""
    split_by_time, counts = training.split_by_time, []

    def split_by_time_spy(*args):
        split = split_by_time(*args)
        counts.append(len(split.rows.inputFiles()))
        return split

    monkeypatch.setattr(training, "split_by_time", split_by_time_spy)
    return counts


@pytest.fixture
def ranking_tasks(tmp_path, monkeypatch):
    """Return a function that reports the partition ID of each aircraft's latest state."""
    latest_windows = serving.latest_windows
    folder = tmp_path / "ranked"
    folder.mkdir()

    def record_partition(icao24, partition_id):
        (folder / icao24).write_text(str(partition_id))
        return True

    def latest_windows_spy(*args):
        recording_filter = udf(record_partition, "boolean")(
            "icao24", spark_partition_id()
        )
        return latest_windows(*args).filter(recording_filter)

    monkeypatch.setattr(serving, "latest_windows", latest_windows_spy)
    return lambda: {path.name: int(path.read_text()) for path in folder.iterdir()}


@pytest.mark.parametrize("own", [None, "5"])
def test_shuffle_sizing_preserves_session_config(session, fleet_tables, own):
    if own:
        session.conf.set(INITIAL_PARTITIONS, own)
    with balance.shuffles_sized_for(read_states(session, fleet_tables)):
        assert session.conf.get(INITIAL_PARTITIONS) == (own or str(PARTITIONS))
    assert session.conf.get(INITIAL_PARTITIONS, None) == own


def test_stream_scoring_task_count_scales_with_input_size(
    session, fleet_tables, sorting_tasks
):
    assert streams.stream_model_scoring(session, fleet_tables).count() == 40 * 12
    assert sorting_tasks == [PARTITIONS]


@pytest.mark.parametrize("switch", ["enabled", "coalescePartitions.enabled"])
def test_task_count_scales_with_input_size_without_aqe_coalescing(
    session, fleet_tables, sorting_tasks, switch
):
    session.conf.set(f"spark.sql.adaptive.{switch}", False)
    session.conf.set("spark.sql.shuffle.partitions", 3)
    assert streams.stream_model_scoring(session, fleet_tables).count() == 40 * 12
    assert sorting_tasks == [PARTITIONS]
    assert session.conf.get("spark.sql.shuffle.partitions") == "3"
