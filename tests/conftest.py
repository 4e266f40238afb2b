import os

import pytest

from aislewise.operators.joins import BROADCAST_BYTES_KEY
from aislewise.operators.skew import MIN_HOT_ROWS_KEY
from aislewise.session import build_session
from aislewise.sources.scratch import CHECKPOINT_DIR, release_scratch
from tests.odd_shop import write_edge_case_dataset, write_tables
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "2",
        # Use a zone far from UTC to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    with build_session("local[*]", conf) as session:
        session.sparkContext.setLogLevel("OFF")
        if not session.conf.get(CHECKPOINT_DIR, None):
            session.sparkContext.setCheckpointDir(
                str(tmp_path_factory.mktemp("checkpoints"))
            )
        yield session
        release_scratch(session)


@pytest.fixture(scope="session")
def test_data():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_shop(test_data):
    return f"{test_data}/sf0.001"


@pytest.fixture(scope="session")
def medium_shop(test_data):
    return f"{test_data}/sf0.01"


@pytest.fixture(scope="session")
def large_shop(test_data):
    return f"{test_data}/sf0.1"


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory):
    return write_edge_case_dataset(tmp_path_factory.mktemp("odd_shop"))


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty_shop"))


@pytest.fixture
def as_if_large(spark):
    """Simulate large-scale data by disabling broadcast joins and lowering the hot key threshold."""
    no_broadcast_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        BROADCAST_BYTES_KEY: "-1",
    }
    with settings(spark, {**no_broadcast_conf, MIN_HOT_ROWS_KEY: "20"}):
        yield
