"""Shared fixtures. Set TEST_DATA_DIR to the directory containing the sample tables."""

import os
from pathlib import Path

import pytest

from orderloom.session import build_session
from orderloom.sources.warehouse import Warehouse
from tests import odd_tables
from tests.support import BROADCAST_THRESHOLD_KEY, session_setting, write_tables


def get_sample_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.buffer.pageSize": "1m",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_dir():
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables.generate_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse.open(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def run_on(spark, tmp_path):
    """Return a function that runs a job on the given input tables, with all other tables empty."""
    return lambda job, **tables: job(spark, write_tables(tmp_path / "tables", **tables))


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins to simulate dimension tables that are too large to broadcast."""
    with session_setting(spark, BROADCAST_THRESHOLD_KEY, "-1"):
        yield
