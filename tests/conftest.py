"""Shared fixtures for the Spark session and test tables."""

import os
from pathlib import Path

import pytest

from curate.notices import Notice
from curate.session import build_session, using_settings
from curate.storage.lake import Lake
from curate.storage.location import Location
from curate.storage.scratch import SHARED_FOLDER_SETTING
from tests.awkward_tables import (
    generate_edge_case_rows,
    generate_skewed_rows,
    write_tables,
)
from tests.support import TABLE_FIXTURES


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with daylight saving time to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(SHARED_FOLDER_SETTING, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def generated_tables() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the tables in sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_rows(seed=1)
    )


@pytest.fixture(scope="session")
def lopsided_tables(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("lopsided"), generate_skewed_rows(seed=2)
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=TABLE_FIXTURES)
def any_tables(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def notices() -> list[Notice]:
    return []


@pytest.fixture
def large_table_plans(spark):
    """Simulate large-table query plans by disabling automatic broadcast joins and AQE partition coalescing."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with using_settings(spark, settings):
        yield


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    return Location(spark, tmp_path)


@pytest.fixture
def lake(folder) -> Lake:
    return Lake.under(folder)
