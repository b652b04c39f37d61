"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def scale_dir(sf: str) -> str:
    return os.path.join(data_root(), sf)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="triplake-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("triplake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "4g")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return scale_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return scale_dir("sf0.001")


@pytest.fixture()
def tmp_root() -> str:
    return tempfile.mkdtemp(prefix="triplake-case-")
