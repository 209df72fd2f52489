"""Shared fixtures: a session-scoped SparkSession and an isolated lake per test."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward_data import write_edge_case_data
from tierwell import TAXI, Lake, LandingFolder, Namespace
from tierwell.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a SparkSession in a time zone with DST, to expose time zone dependencies."""
    session = build_session(
        "tierwell-tests",
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": 4,
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": tmp_path_factory.mktemp("warehouse"),
            "spark.checkpoint.dir": tmp_path_factory.mktemp("shared"),
            "spark.ui.showConsoleProgress": False,
            "spark.python.sql.dataFrameDebugging.enabled": False,
            "spark.sql.artifact.isolation.enabled": False,
            "spark.sql.codegen.cache.maxEntries": 2000,
            "spark.log.level": "OFF",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample data for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> Path:
    return write_edge_case_data(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session", params=["sample", "awkward"])
def data_dir(
    request: pytest.FixtureRequest, data_root: Path, awkward_dir: Path
) -> Path:
    """Return a complete data directory, parametrized over the sample and edge-case datasets."""
    return data_root / "sf0.01" if request.param == "sample" else awkward_dir


@pytest.fixture
def namespace(spark: SparkSession, tmp_path: Path) -> Namespace:
    return Namespace(spark, f"test_{uuid.uuid4().hex}", tmp_path / "lake")


@pytest.fixture
def lake(namespace: Namespace) -> Lake:
    return Lake(namespace, TAXI)


@pytest.fixture
def landing(spark: SparkSession, tmp_path: Path) -> LandingFolder:
    return LandingFolder(spark, tmp_path / "landing", TAXI.naming)


@pytest.fixture
def resent(spark: SparkSession, tmp_path: Path) -> LandingFolder:
    return LandingFolder(spark, tmp_path / "resent", TAXI.naming)
