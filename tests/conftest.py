"""Shared fixtures: a local Spark session, sample tables, and settings that simulate large datasets."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from airshed.session import (
    MAX_BROADCAST_BYTES,
    MAX_GROUP_ROWS,
    build_session,
    session_settings,
)
from tests.odd_tables import write_edge_case_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.driver.memory": "2g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn300m",
        "spark.buffer.pageSize": "1m",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def sample(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    return write_edge_case_folder(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def small_tasks(spark):
    """Treat any key with over 40 rows as too large for a task."""
    with session_settings(spark, {MAX_GROUP_ROWS: 40}):
        yield


@pytest.fixture
def small_broadcasts(spark):
    """Treat all but the smallest tables as too large to broadcast."""
    with session_settings(
        spark, {MAX_BROADCAST_BYTES: 100, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        yield
