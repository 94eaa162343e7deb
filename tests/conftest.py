"""Shared pytest fixtures."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from firstdue import build_session
from tests.support.inputs import generate_edge_case_tables, write_inputs

pytest.register_assert_rewrite("tests.support.results")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a local SparkSession in a time zone far from UTC to expose time zone dependencies.

    Failed tasks are retried, as they would be on a cluster.
    """
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "firstdue-tests",
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Santiago",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample datasets at three scale factors."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root: Path) -> str:
    """Return the path to a realistic dataset of about 2,000 loans."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large(data_root: Path) -> str:
    """Return the path to a realistic dataset of about 20,000 loans."""
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def tangled(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a small dataset with ties, duplicates, nulls and conflicting records."""
    return write_inputs(
        tmp_path_factory.mktemp("tangled"), generate_edge_case_tables(seed=1, loans=400)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a dataset of empty input tables."""
    return write_inputs(tmp_path_factory.mktemp("empty"), {})
