import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from factorloom.limits import BROADCAST_BYTES, TASK_ROWS
from factorloom.session import get_or_create_session
from factorloom.sources.scratch import CHECKPOINT_DIR
from tests.odd_data import make_edge_case_tables
from tests.support import settings, write_data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a session in a time zone with daylight saving time, which must not affect results."""
    builder = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    session = get_or_create_session("tests", builder)
    session.sparkContext.setLogLevel("OFF")
    if session.conf.get(CHECKPOINT_DIR, None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture
def as_if_huge(spark):
    """Lower the size thresholds so that small inputs use the query plans for cluster-scale data."""
    overrides = {
        BROADCAST_BYTES: 0,
        TASK_ROWS: 600,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.shuffle.partitions": 4,
    }
    with settings(spark, overrides):
        yield


@pytest.fixture(params=["small", "huge"])
def at_any_size(request):
    """Run a test once with the small-data query plans and once with the large-data plans."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


def sample_dir(name):
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_dir():
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("empty"))
