import os
from pathlib import Path

import pytest

from earlybell.operators.skew import SLICE_ROWS_SETTING
from earlybell.session import get_session
from tests.odd_school import generate_edge_case_tables
from tests.support import SMALL_SLICE_ROWS, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        # A half-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = get_session(4, options)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def small_slices(spark):
    """Treat any key with more than twenty rows as skewed, so that small inputs exercise skew handling."""
    spark.conf.set(SLICE_ROWS_SETTING, SMALL_SLICE_ROWS)
    yield
    spark.conf.unset(SLICE_ROWS_SETTING)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing, so that small shuffles keep multiple partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def any_dir(request):
    if request.param == "odd_dir":
        request.getfixturevalue("small_slices")
    return request.getfixturevalue(request.param)
