"""Shared fixtures for the Spark session and the customer dataset."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import SparkSession

from cohortwise.runtime import session_builder
from cohortwise.sources.book import DataCatalog
from cohortwise.sources.output import OutputFolder
from tests.odd_book import write_edge_case_dataset
from tests.tables import make_sql_runner


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A local Spark session that retries a failed task once, to mimic a cluster.

    The JVM's optimising JIT compiler is disabled because the jobs are too short to benefit from it.
    """
    session = (
        session_builder()
        .master("local[4,2]")
        .config("spark.driver.memory", "2g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def book_dir(data_dir: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """The path to a copy of the smallest customer dataset, with edge-case rows added to every table."""
    dataset_dir = tmp_path_factory.mktemp("book")
    write_edge_case_dataset(data_dir / "sf0.001", dataset_dir)
    return str(dataset_dir)


@pytest.fixture(scope="session")
def book(spark: SparkSession, book_dir: str) -> DataCatalog:
    return DataCatalog(spark, book_dir)


@pytest.fixture(scope="session")
def sql(book_dir: str) -> Callable[[str], pd.DataFrame]:
    return make_sql_runner(book_dir)


@pytest.fixture
def output(spark: SparkSession, tmp_path: Path) -> OutputFolder:
    return OutputFolder(spark, str(tmp_path / "output"))


@pytest.fixture
def query_output(output: OutputFolder, monkeypatch: pytest.MonkeyPatch) -> OutputFolder:
    """The output folder that built-in queries write to during the test."""
    monkeypatch.setattr(OutputFolder, "scratch", lambda *_: output)
    return output
