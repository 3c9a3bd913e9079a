"""Fixtures for the shared Spark session and the test data directories."""

import os

import pytest

from cardsieve.runtime import settings
from cardsieve.runtime.session import configured, session_builder
from tests import awkward_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a large UTC offset so that queries that depend on the session time zone fail.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def tiny_data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture
def as_if_large(spark):
    """Lower the size thresholds to force the large-table code paths: split skewed groups and disable broadcasts."""
    with configured(
        spark, {settings.HOT_GROUP_ROWS: "6", settings.MAX_BROADCAST_BYTES: "0"}
    ):
        yield


@pytest.fixture(scope="session")
def awkward_dir(spark, tiny_data_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("awkward")
    awkward_tables.write_all_tables(output_dir, tiny_data_dir)
    return str(output_dir)
