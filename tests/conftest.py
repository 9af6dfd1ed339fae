from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from eventsluice import DeliveryFiles, Lake
from tests.awkward_data import make_edge_case_tables, write_data_folder
from tests.brute_force.tables import Tables

# Datasets used to compare each plan with its brute-force reference. "awkward" (edge cases) and "empty"
# are generated by the tests; any other name is a folder under TEST_DATA_DIR.
DATA_FOLDERS = os.environ.get("TEST_DATA_FOLDERS", "awkward,sf0.01").split(",")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a Spark session with a fractional-hour UTC offset to catch results that depend on its time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "root"))


@pytest.fixture
def inbox(tmp_path) -> Path:
    """Create the input directory for the ``source`` fixture."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    return input_dir


@pytest.fixture
def source(spark, inbox) -> DeliveryFiles:
    return DeliveryFiles(spark, str(inbox))


@pytest.fixture(scope="session")
def sample_data() -> Tables:
    return Tables(str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"))


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> Tables:
    return Tables(
        write_data_folder(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())
    )


@pytest.fixture(scope="session", params=DATA_FOLDERS)
def data(request, awkward_data, tmp_path_factory) -> Tables:
    if request.param == "awkward":
        return awkward_data
    if request.param == "empty":
        return Tables(write_data_folder(tmp_path_factory.mktemp("empty"), {}))
    return Tables(str(Path(os.environ["TEST_DATA_DIR"]) / request.param))
