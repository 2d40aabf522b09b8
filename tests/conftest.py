"""Shared fixtures for the Spark session and the input data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from roadledger.session import build_session
from roadledger.sources.inputs import ParquetFolder
from roadledger.sources.store import Store
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a local session that retries a failed task once, to mimic retries on a cluster."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.sql.artifact.isolation.enabled": "false",
        # The tests run many tiny jobs, for which the optimising JIT compiler costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def unbroadcast(spark: SparkSession) -> SparkSession:
    """Return a session without auto broadcast joins or partition coalescing, so query plans match those at scale."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="session")
def folders(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Return the directories of the sample (``given``), edge-case (``awkward``) and ``empty`` datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.01.",
            returncode=pytest.ExitCode.USAGE_ERROR,
        )
    return {
        "given": str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"),
        "awkward": made_up.write_tables(
            tmp_path_factory.mktemp("awkward"), **made_up.generate_edge_case_tables()
        ),
        "empty": made_up.write_tables(
            tmp_path_factory.mktemp("empty"), raw_lines=[made_up.HEADER_ONLY_LINE]
        ),
    }


@pytest.fixture(scope="session")
def awkward(spark: SparkSession, folders: dict[str, str]) -> ParquetFolder:
    return ParquetFolder(spark, folders["awkward"])


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    return Store(spark, str(tmp_path / "store"))
