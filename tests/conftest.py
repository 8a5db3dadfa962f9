"""Shared fixtures for the local Spark session and input table directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from stridelake import limits
from stridelake.session import build_session, configured
from stridelake.streaming.runtime import Deployment
from tests.awkward import generate_edge_case_tables, write_tables

# Low limits trigger the large-data code paths with a few hundred rows. The time zone observes daylight saving time.
_STRESS_SETTINGS = {
    limits.SMALL_INPUT_BYTES.key: "0",
    limits.MIN_SLICE_ROWS.key: "1",
    limits.MAX_BROADCAST_ROWS.key: "0",
    limits.MAX_TASK_EDGES.key: "40",
    "spark.sql.session.timeZone": "America/St_Johns",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
    }
    session = build_session("stridelake-tests", "local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def strained(spark: SparkSession) -> Iterator[SparkSession]:
    """Configure the session to split every hot key, disable lookup broadcasts and use a non-UTC time zone."""
    with configured(spark, _STRESS_SETTINGS):
        yield spark


@pytest.fixture
def deployment(tmp_path: Path) -> Deployment:
    """Return a deployment whose streaming queries process all available data and then stop."""
    return Deployment(
        str(tmp_path / "output"), str(tmp_path / "progress"), interval=None
    )


@pytest.fixture(scope="session")
def sample_folder() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables.")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward() -> dict[str, list[dict]]:
    return generate_edge_case_tables()


@pytest.fixture(scope="session")
def awkward_folder(
    spark: SparkSession, awkward: dict, tmp_path_factory: pytest.TempPathFactory
) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward)


@pytest.fixture(scope="session")
def empty_folder(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})
