"""Shared Spark session and test-data location."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from logsift.session import build_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        master="local[*]",
        app_name="logsift-tests",
        shuffle_partitions=8,
        extra={
            "spark.ui.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": tempfile.mkdtemp(prefix="logsift-tests-"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch() -> str:
    """A new folder for one test's outputs."""
    return tempfile.mkdtemp(prefix="logsift-test-")
