"""Shared fixtures for the Spark session and test data folders."""

import os
from pathlib import Path

import pytest

from orderloom.session import build_session, overridden
from tests.odd_data import EdgeCaseDataGenerator, write_tables
from tests.tables import MULTI_PARTITION_CONF

QUICK_START_JVM = [
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=256m",
    "-XX:+UseParallelGC",
    "-Xmn256m",
]


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "2g",
        # The suite runs thousands of tiny queries, so compilation time dominates execution time.
        "spark.driver.extraJavaOptions": " ".join(QUICK_START_JVM),
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.shuffle.partitions": "8",
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.ui.showConsoleProgress": "false",
        # A time zone with daylight saving exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def spread(spark):
    with overridden(spark, MULTI_PARTITION_CONF):
        yield


def get_sample_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def tiny() -> str:
    return get_sample_folder("sf0.001")


@pytest.fixture(scope="session")
def small() -> str:
    return get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def medium() -> str:
    return get_sample_folder("sf0.1")


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), **EdgeCaseDataGenerator(1).tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
