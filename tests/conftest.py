"""Shared fixtures for the Spark session and test data directories."""

import os
import time
from pathlib import Path

import pytest

from tests.odd_data import build_edge_case_tables, write_data_dir
from tests.support import CLUSTER_LIKE_CONF, settings
from tillwatch.model.bundle import load_model
from tillwatch.plans.inputs import DEPLOYED_VERSION
from tillwatch.session import build_session

# Pin the time zone, since collected timestamps are converted to the process's local time.
os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "tillwatch-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd(tmp_path_factory, small):
    return write_data_dir(
        tmp_path_factory.mktemp("odd"), small, build_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory, small):
    return write_data_dir(tmp_path_factory.mktemp("empty"), small, {})


@pytest.fixture(scope="session")
def model(spark, small):
    return load_model(spark, small, DEPLOYED_VERSION)


@pytest.fixture
def like_a_cluster(spark):
    with settings(spark, CLUSTER_LIKE_CONF):
        yield
