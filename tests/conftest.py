"""Shared fixtures: the Spark session and the synthetic and sample datasets used to test every query."""

import os
import uuid
from pathlib import Path

import pytest

from tests.made_up import write_synthetic_tables
from tests.tables import FileStreamInput, Tables
from topicflow.session import build_session, configured
from topicflow.sources.tables import read_regions

# Disable AQE coalescing so that small inputs span multiple partitions, as large data would.
MULTI_PARTITION_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.driver.memory": "6g",
        # Sharing the codegen cache speeds up the many small queries.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
        # Use a zone with DST, far from UTC+8, to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    return build_session("topicflow-tests", "local[*]", conf)


@pytest.fixture
def many_chunks(spark):
    with configured(spark, MULTI_PARTITION_CONF):
        yield


@pytest.fixture(scope="session")
def made_up(tmp_path_factory):
    """Small synthetic tables with edge-case rows and hot keys."""
    data_dir = tmp_path_factory.mktemp("made_up")
    write_synthetic_tables(data_dir)
    return Tables(data_dir)


@pytest.fixture(scope="session")
def sample():
    """Stored tables of realistic traffic; TEST_SCALE overrides the scale factor."""
    return Tables(
        Path(os.environ["TEST_DATA_DIR"]) / os.environ.get("TEST_SCALE", "sf0.01")
    )


@pytest.fixture(scope="session")
def largest_sample():
    return Tables(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(params=["made_up", "sample"])
def tables(request):
    if request.param == "made_up":
        request.getfixturevalue("many_chunks")
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def regions(spark, made_up):
    return read_regions(spark, made_up.folder)


@pytest.fixture
def inbox(tmp_path):
    return FileStreamInput(tmp_path / "inbox")


@pytest.fixture
def folder(tmp_path):
    """Output path for the job under test."""
    return str(tmp_path / "job")
