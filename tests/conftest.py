import os
from pathlib import Path

import pytest

from tests import awkward_data
from tests.support import LARGE_SCALE_CONF, settings, write_tables
from tillworks import build_session
from tillworks.schemas import TABLE_SCHEMAS

# The suite runs thousands of tiny queries that finish before the optimizing JIT compiler would pay off.
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with daylight saving time, which must not affect any result."""
    session = build_session(
        "tillworks tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": _FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture
def large_scale(spark):
    with settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_sample(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_data.tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLE_SCHEMAS, [])
    )


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "warehouse")
