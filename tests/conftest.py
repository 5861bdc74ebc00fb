"""Shared fixtures: one local Spark session and the test-table folders."""

from __future__ import annotations

import os
import tempfile

import pytest


def data_dir(scale: str) -> str:
    """Folder of the tables at a scale ('sf0.001', 'sf0.01', 'sf0.1', 'odd')."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    from carelake.session import OUTPUT_ROOT_CONF, build_session

    out = tempfile.mkdtemp(prefix="carelake-test-", dir="/tmp")
    session = build_session(master="local[8]", shuffle_partitions=8,
                            extra={OUTPUT_ROOT_CONF: out, "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")
