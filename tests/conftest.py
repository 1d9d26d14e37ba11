"""Shared fixtures for the Spark session and test data directories."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from rollcall.session import LOCAL_DISK_SETTINGS, build_session
from tests.awkward import write_edge_case_tables
from tests.support import TABLE_SCHEMAS, get_sample_data_dir, read_table, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a session in a time zone with daylight saving, which must not affect any result."""
    session = build_session(
        "rollcall tests",
        {
            **LOCAL_DISK_SETTINGS,
            "spark.master": "local[4,2]",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.driver.memory": "4g",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.shuffle.partitions": "2",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the smallest sample data directory."""
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return a sample data directory that is large enough for training."""
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a small data directory of edge cases: ties, boundary values, nulls and hot keys."""
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=7)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a data directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def data_dir(
    small_dir: str, awkward_dir: str, tmp_path_factory: pytest.TempPathFactory
) -> str:
    """Return a data directory whose tables union the sample rows and the edge-case rows."""
    tables = {
        name: read_table(small_dir, name) + read_table(awkward_dir, name)
        for name in TABLE_SCHEMAS
    }
    return write_tables(tmp_path_factory.mktemp("mixed"), **tables)


@pytest.fixture
def output(tmp_path) -> str:
    """Return a job output path that does not exist yet."""
    return str(tmp_path / "output")
