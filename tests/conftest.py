"""Fixtures for a local Spark session, test datasets, and size limits that force the large-data code paths."""

import os

import pytest
from pyspark.sql import SparkSession

from lariat.limits import SETTINGS
from lariat.workspace import session_settings
from tests.awkward_tables import write_edge_case_tables
from tests.support import get_test_data_dir

EDGE_CASE_DATASET = "awkward"


def _folder_names(*defaults: str) -> list[str]:
    """Return the dataset names for the query tests. Override the defaults with e.g. `TEST_FOLDERS=sf0.01,sf0.1`."""
    override = os.environ.get("TEST_FOLDERS")
    return override.split(",") if override else list(defaults)


def _resolve_data_dir(name: str, request: pytest.FixtureRequest) -> str:
    return (
        request.getfixturevalue("awkward_dir")
        if name == EDGE_CASE_DATASET
        else get_test_data_dir(name)
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", 8)
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", False)
        .config("spark.ui.showConsoleProgress", False)
        .config("spark.python.sql.dataFrameDebugging.enabled", False)
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", True)
        # A half-hour offset exposes any hour or week that is not computed in UTC.
        .config("spark.sql.session.timeZone", "Asia/Kolkata")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp(EDGE_CASE_DATASET))


@pytest.fixture(scope="session", params=_folder_names(EDGE_CASE_DATASET, "sf0.001"))
def data_dir(request) -> str:
    """Provide each dataset directory used to test the fast queries."""
    return _resolve_data_dir(request.param, request)


@pytest.fixture(scope="session", params=_folder_names(EDGE_CASE_DATASET))
def training_dir(request) -> str:
    """Provide each dataset directory used to test the training and streaming queries."""
    return _resolve_data_dir(request.param, request)


@pytest.fixture
def limits(spark):
    """Temporarily override the library's size limits, e.g. `with limits(cells_per_task=50):`."""
    return lambda **overrides: session_settings(
        spark, {SETTINGS[name]: value for name, value in overrides.items()}
    )
