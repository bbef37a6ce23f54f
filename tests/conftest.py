import os
from pathlib import Path

import pytest

from tests.awkward_tables import write_edge_case_tables
from wakeline.session import create_local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session with AQE partition coalescing disabled and a time zone far from UTC.

    This makes small inputs span range partitions and exposes reliance on the session time zone.
    """
    session = create_local_session(
        cores=4,
        memory="6g",
        options={
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def larger_tables():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory, spark):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session", params=["sample_tables", "awkward_tables"])
def tables(request):
    return request.getfixturevalue(request.param)
