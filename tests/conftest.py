"""Shared SparkSession and dataset fixtures."""

import os
from pathlib import Path

import pytest

from orderlake.session import get_session
from tests import awkward_shop
from tests.support import Workspace, write_dataset

# Disable the optimizing JIT compiler: its overhead outweighs the gain on thousands of tiny jobs.
JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a local SparkSession in a time zone far from UTC, with a half-hour offset and DST."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = get_session(
        "orderlake tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def work(tmp_path) -> Workspace:
    """Return a temporary workspace for a single test's tables."""
    return Workspace(tmp_path)


@pytest.fixture(scope="session")
def sample_shop() -> str:
    """Return the path to a few thousand realistic orders with snapshots, changes, exports and requests."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the sample data folders.", 4
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Write a small dataset with hot keys, boundary values and malformed input; return its path."""
    return write_dataset(tmp_path_factory.mktemp("awkward"), **awkward_shop.tables())


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory) -> str:
    """Write a dataset that is empty except for the model registry; return its path."""
    return write_dataset(
        tmp_path_factory.mktemp("empty"), model_versions=awkward_shop.versions()
    )
