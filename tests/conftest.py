"""Shared fixtures for the Spark session and the datasets under ``TEST_DATA_DIR``."""

import os
from collections.abc import Iterator
from functools import cache
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from lakewright.operators.ordered import MIN_SLICE_ROWS_SETTING
from lakewright.session import build_session, session_settings
from lakewright.sources.scans import create_local_dataframe


@cache
def _get_spark_session(shared_folder: Path) -> SparkSession:
    """Build the session once per process, even if multiple test suites register the fixture."""
    session = build_session(
        master="local[*]",
        settings={
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.checkpoint.dir": str(shared_folder),
            # Use a time zone with DST to catch jobs that assume a UTC session.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    return _get_spark_session(tmp_path_factory.getbasetemp() / "shared")


@pytest.fixture(scope="session")
def frame(spark):
    """Build a small DataFrame from rows and a schema."""
    return lambda rows, schema: create_local_dataframe(spark, rows, schema)


@pytest.fixture
def tiny_slices(spark) -> Iterator[None]:
    """Lower the hot-key threshold so that small inputs exercise the slicing code path."""
    with session_settings(spark, {MIN_SLICE_ROWS_SETTING: "2"}):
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
def tiny_data(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_data(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def data_dir(request, data_root) -> str:
    """Provide the small dataset and, if available, its variant with extra nulls and duplicates."""
    if request.param == "odd" and not (data_root / "odd").exists():
        pytest.skip("there is no odd copy of the tables")
    return str(data_root / request.param)
