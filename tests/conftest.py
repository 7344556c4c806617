"""Shared fixtures: one local Spark session and the table folders under test."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from plexus.session import build_session


def data_dir(name: str) -> str:
    """A table folder (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("plexus-tests", master="local[8]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="plexus-test-"))
    yield session


@pytest.fixture
def tmp_out(tmp_path) -> str:
    return str(tmp_path)
