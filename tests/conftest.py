"""Fixtures shared by all tests."""

import os

import pytest

from spendmap.operators.joins import BROADCAST_LIMIT_SETTING
from spendmap.session import build_session, using_settings
from spendmap.sources.files import unique_name
from spendmap.sources.inputs import Inputs
from spendmap.sources.jdbc import Database
from tests import awkward


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with DST to catch results that depend on the time zone."""
    session = build_session(
        "spendmap-tests",
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def sample(spark, sample_dir):
    return Inputs(spark, sample_dir)


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"), awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return awkward.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, spark):
    """Run a test twice: with default settings, then with dimension table broadcasts disabled."""
    settings = {BROADCAST_LIMIT_SETTING: "0"} if request.param == "shuffle" else {}
    with using_settings(spark, settings):
        yield request.param


@pytest.fixture
def many_partitions(spark):
    """Disable AQE coalescing so small shuffles span multiple partitions, as large ones do."""
    with using_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def database(spark):
    return Database.embedded(spark, f"test_{unique_name()}")
