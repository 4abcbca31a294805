"""Fixtures shared by all tests."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from reviewtone.model import SentimentModel
from reviewtone.session import build_session
from reviewtone.sources.models import ModelRegistry
from tests.awkward import build_edge_case_tables
from tests.scenes import StreamHarness
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A Spark session with a large UTC offset, to expose any dependence on the session time zone."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Above this limit Spark evicts skipped stages first, even those of a job whose shuffles are being counted.
        "spark.ui.retainedStages": "100000",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Root directory of the sample tables at each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root: Path) -> str:
    """Path to the sample tables with 4,000 reviews."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to the small edge-case tables."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **build_edge_case_tables())


@pytest.fixture(scope="session")
def empty(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a dataset in which every table except ``saved_models`` is empty."""
    return write_tables(
        tmp_path_factory.mktemp("empty"),
        saved_models=build_edge_case_tables()["saved_models"],
    )


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Data directory, parametrized over the sample and edge-case tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def model(spark: SparkSession, sample: str) -> SentimentModel:
    """The ``tuned`` model from the sample data."""
    return ModelRegistry.in_folder(spark, sample).get("tuned")


@pytest.fixture
def scene(spark: SparkSession, tmp_path: Path) -> StreamHarness:
    """A streaming test harness with an empty topic and a working directory for the job that reads it."""
    return StreamHarness(spark, tmp_path)
