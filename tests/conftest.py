"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from shelfledger.runtime import create_session
from tests.awkward_tables import INPUT_TABLES, generate_edge_case_tables
from tests.builders import write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = create_session("shelfledger tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("empty"), {table: [] for table in INPUT_TABLES}
    )


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@pytest.fixture
def as_on_a_cluster(spark):
    """Disable partition coalescing and automatic broadcast joins, and use a time zone with daylight saving time."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "5",
        "spark.sql.session.timeZone": "America/New_York",
    }
    with session_settings(spark, settings):
        yield
