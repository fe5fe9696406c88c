"""Shared fixtures for the Spark session and input directories."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from dipwatch.session import build_session
from tests.lakes import write_lake
from tests.odd_tables import make_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    spark_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(spark_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # On tiny tables, the optimizing JIT compiler (C2) costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_root(data_dir: Path) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large_root(data_dir: Path) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def make_lake(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., str]:
    """Return a factory that writes the given tables to a new directory and creates all other tables empty."""
    return lambda **tables: write_lake(tmp_path_factory.mktemp("lake"), **tables)


@pytest.fixture(scope="session")
def odd_root(make_lake: Callable[..., str]) -> str:
    return make_lake(**make_edge_case_tables())


@pytest.fixture(scope="session")
def idle_root(make_lake: Callable[..., str]) -> str:
    """Create a lake with features and monitors but no traffic or history."""
    tables = make_edge_case_tables()
    return make_lake(features=tables["features"], monitors=tables["monitors"])


@pytest.fixture
def output(tmp_path: Path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)
