"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import SparkSession

from eventlake.session import build_session
from eventlake.storage.scratch import tidy_run
from tests import made_up
from tests.settings import LARGE_DATA_CONF, overridden


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a session with a large UTC offset, to catch results that depend on the session time zone."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        # The suite runs thousands of tiny jobs, where the optimizing JIT compiler only adds overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    with tidy_run():
        yield session
    session.stop()


@pytest.fixture
def database() -> str:
    """Return a unique database name for the test."""
    return f"test_{uuid4().hex}"


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    with overridden(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(params=["small", "as if large"])
def either_size(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    with overridden(spark, {} if request.param == "small" else LARGE_DATA_CONF):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), made_up.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("empty"), {name: [] for name in made_up.SCHEMAS}
    )
