"""Shared fixtures: one local Spark session and the test-table folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set", allow_module_level=True)
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="aerolake-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("aerolake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "6g")
        .config("spark.checkpoint.dir", scratch)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "rdd"))
    yield session
    session.stop()
