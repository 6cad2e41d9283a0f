"""Shared pytest fixtures."""

from __future__ import annotations

import os
import uuid
from pathlib import Path

import pytest

from holdfast.session import get_spark_session
from holdfast.settings import Settings
from holdfast.sources.zones import Lake
from tests.data_sets import write_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    options = {
        # Allow one retry per failed task to mimic a cluster.
        "spark.master": "local[8,2]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(scratch_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
    }
    session = get_spark_session("holdfast-tests", Settings(), options=options)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that sets session options, and restore the original values on teardown."""
    original_values = {}

    def set_option(name: str, value: object) -> None:
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_option
    for name, value in reversed(original_values.items()):
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


def _test_data_dir(scale_factor: str) -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_tables() -> Path:
    """Return the test data directory for the smallest scale factor."""
    return _test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def supplied_tables() -> Path:
    """Return the test data directory for a scale factor large enough for model training."""
    return _test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> Path:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> Path:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def database() -> str:
    """Return a unique catalog database name for the test."""
    return f"test_{uuid.uuid4().hex}"


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    """Return an empty lake without catalog tables."""
    return Lake(spark, str(tmp_path / "lake"), database=None)
