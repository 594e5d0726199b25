"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from shoplake.session import OUTPUT_DIR_CONF, create_session


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR, no default)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="shoplake-tests-")
    session = create_session(
        app_name="shoplake-tests", master="local[4]", shuffle_partitions=8,
        extra={"spark.ui.showConsoleProgress": "false",
               "spark.sql.ansi.enabled": "true",
               OUTPUT_DIR_CONF: f"{scratch}/out"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="shoplake-case-")


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(data_root(), "odd")
