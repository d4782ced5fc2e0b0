"""Shared fixtures for the Spark session and test data."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests import samples
from tests.awkward import EdgeCaseTableGenerator
from tieout.operators.similar_names import BROADCAST_ENTRIES_SETTING
from tieout.operators.skew import ROWS_PER_CELL_SETTING
from tieout.session import build_session
from tieout.sizing import SMALL_TABLE_CONF_KEY


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "3g",
        "spark.buffer.pageSize": "1m",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # Use a non-UTC time zone to catch results that depend on a UTC session.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    # Allow one retry per task, since failed tasks are retried on a cluster.
    session = build_session("local[4,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    """Treat every input as large and every repeated key as skewed, forcing the cluster-scale code paths."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        SMALL_TABLE_CONF_KEY: "-1",
        ROWS_PER_CELL_SETTING: "4",
        BROADCAST_ENTRIES_SETTING: "0",
    }
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key in overrides:
        spark.conf.unset(key)


@pytest.fixture(params=["small", "large"])
def either_size(request) -> None:
    """Run a test once with the default configuration and once with :func:`as_if_large`."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="session")
def exports() -> str:
    """Return a directory of realistic exports with 10,000 usage rows."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def larger_exports() -> str:
    """Return a directory like :func:`exports`, with ten times as many rows."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_exports(tmp_path_factory) -> str:
    """Return a directory of small edge-case exports with nulls, duplicates, ties and unusual text."""
    return samples.write_tables(
        tmp_path_factory.mktemp("awkward"), EdgeCaseTableGenerator().build()
    )


@pytest.fixture(scope="session")
def empty_exports(tmp_path_factory) -> str:
    """Return a directory of empty exports."""
    return samples.write_tables(tmp_path_factory.mktemp("empty"), {})
