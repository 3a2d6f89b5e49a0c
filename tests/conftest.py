"""Shared fixtures: one local Spark session and the folder of stored test tables."""

from __future__ import annotations

import os

import pytest

from tillroll.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        app_name="tillroll-tests",
        shuffle_partitions=8,
        extra={"spark.ui.showConsoleProgress": "false", "spark.default.parallelism": "4"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]
