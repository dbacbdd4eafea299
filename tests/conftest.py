"""Shared fixtures for the Spark session, lakes and input tables."""

import os
import uuid

import pytest

from tallylake import Lake
from tallylake.operators.sizing import (
    BROADCAST_BYTES,
    ROWS_PER_CHUNK,
    SMALL_INPUT_BYTES,
)
from tallylake.schemas import INPUT_SCHEMAS
from tallylake.session import build_session
from tests.odd_tables import generate_edge_case_tables
from tests.support import settings, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, tmp_path / "lake")


@pytest.fixture
def sql_lake(spark, tmp_path):
    """A lake whose tables are registered in a dedicated database."""
    return Lake(spark, tmp_path / "sql lake", database=f"test_{uuid.uuid4().hex}")


@pytest.fixture
def large_plans(spark):
    """Force large-input query plans on small test data: disable broadcast joins and split hot keys."""
    thresholds = {
        SMALL_INPUT_BYTES: 0,
        BROADCAST_BYTES: 0,
        ROWS_PER_CHUNK: 20,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, thresholds):
        yield


@pytest.fixture(scope="session")
def samples_root():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(samples_root):
    return os.path.join(samples_root, "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir(samples_root):
    """A sample dataset with enough history to measure model accuracy."""
    return os.path.join(samples_root, "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{table: [] for table in INPUT_SCHEMAS}
    )
