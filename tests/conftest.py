"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tests.builders import make_edge_case_tables, write_tables
from tests.comparison import CLUSTER_LIKE_CONFIG

TEST_SPARK_CONFIG = {
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a local session in a time zone with daylight saving. Results must not depend on the time zone."""
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=TEST_SPARK_CONFIG)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Santiago")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides Spark config values, and restore the originals after the test."""
    original_conf: dict[str, str] = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_on_a_cluster(configure: Callable[[str, str], None]) -> None:
    """Disable auto-broadcast and partition coalescing for one test, so small inputs are planned like large ones."""
    for key, value in CLUSTER_LIKE_CONFIG.items():
        configure(key, value)


@pytest.fixture(scope="session")
def small_data() -> str:
    """Return the path to a dataset of about 7,000 sales lines."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def medium_data() -> str:
    """Return the path to a dataset of about 70,000 sales lines, enough to evaluate a model."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small synthetic tables with nulls, duplicates, extreme IDs and a skewed key, and return their path."""
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())
