"""Shared fixtures: the Spark session, input directories and empty data stores."""

import os
import uuid
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from snapshotlake.plans.lake import Lake
from snapshotlake.plans.warehouse import Warehouse
from snapshotlake.session import build_session
from snapshotlake.sources.raw_zone import RawZone
from tests.odd_tables import EdgeCaseTables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    root = tmp_path_factory.mktemp("spark")
    # Allow one retry per task, since a cluster would also retry failed tasks.
    session = build_session(
        "local[*,2]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(root / "checkpoints"),
            "spark.sql.warehouse.dir": str(root / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the session time zone, so use one far from UTC.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def regular_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root: Path) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **EdgeCaseTables(seed=7).all())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def folder(tmp_path: Path) -> str:
    return str(tmp_path)


@pytest.fixture
def zone(spark: SparkSession, folder: str) -> RawZone:
    return RawZone(spark, f"{folder}/zone")


@pytest.fixture
def lake(spark: SparkSession, folder: str) -> Lake:
    return Lake(spark, f"{folder}/lake")


@pytest.fixture
def prefix() -> str:
    return f"test_{uuid.uuid4().hex[:8]}_"


@pytest.fixture
def warehouse(spark: SparkSession, folder: str, prefix: str) -> Warehouse:
    return Warehouse(spark, f"{folder}/warehouse", prefix).create()
