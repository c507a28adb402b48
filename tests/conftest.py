"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from tests import awkward
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    # Use a large UTC offset to expose results that depend on the session time zone.
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.driver.memory", "4g")
        .config("spark.buffer.pageSize", "1m")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory containing a few thousand generated reviews and all related tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Directory containing a few hand-written rows per table, mostly edge cases."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Directory containing an empty version of every table."""
    return write_tables(tmp_path_factory.mktemp("empty"))
