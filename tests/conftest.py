"""Shared fixtures: one Spark session for the test run, and a fresh warehouse and landing area per test."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path
from uuid import uuid4

import hypothesis
import pytest
from pyspark.sql import SparkSession

from quayside import LandingArea, Snapshot, Warehouse, build_session
from tests.builders import FileUploader, as_on_large_data

hypothesis.settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(hypothesis.HealthCheck),
    phases=[hypothesis.Phase.explicit, hypothesis.Phase.generate],
)
hypothesis.settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local session that retries a failed task once, to mimic task retries on a cluster."""
    folder = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(folder / "shared"),
            "spark.sql.warehouse.dir": str(folder / "catalog"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def snapshot(spark: SparkSession, data_dir: Path) -> Snapshot:
    return Snapshot(spark, str(data_dir / "sf0.01"))


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(
        spark, str(tmp_path / "warehouse"), prefix=f"test_{uuid4().hex[:12]}_"
    )


@pytest.fixture
def sender(tmp_path: Path) -> FileUploader:
    return FileUploader(tmp_path / "landing")


@pytest.fixture
def landing(spark: SparkSession, sender: FileUploader) -> LandingArea:
    return LandingArea(spark, str(sender.folder))


@pytest.fixture
def large_data(spark: SparkSession) -> Iterator[None]:
    with as_on_large_data(spark):
        yield


@pytest.fixture(params=["small", "large"])
def any_data_size(request: pytest.FixtureRequest) -> None:
    """Run a test twice to cover both the small-data and large-data code paths."""
    if request.param == "large":
        request.getfixturevalue("large_data")
