"""Fixtures shared by all tests."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from epitally.session import start_session
from epitally.sources import tables
from epitally.sources.outputs import OutputFolder
from tests.awkward_tables import write_awkward_tables
from tests.support import physical_plan, spark_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
    }
    session = start_session(cores=8, settings=settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def sample_tables(scale_factor: str) -> str:
    """Return the sample data directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytest.ExitCode.USAGE_ERROR,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def small_tables() -> str:
    return sample_tables("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return sample_tables("sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    return sample_tables("sf0.1")


@pytest.fixture
def out(spark: SparkSession, tmp_path: Path) -> OutputFolder:
    return OutputFolder(spark, str(tmp_path / "out"))


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_awkward_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def written_plans(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Iterator[list[str]]:
    """Capture the physical plan of every table written during the test."""
    plans, original_replacing = [], tables._replacing

    def capture_plan(df, partition_by):
        plans.append(physical_plan(df))
        return original_replacing(df, partition_by)

    monkeypatch.setattr(tables, "_replacing", capture_plan)
    with spark_settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        yield plans
