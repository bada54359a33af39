"""Fixtures shared by all tests: a Spark session and a small market dataset."""

import os
from functools import cache
from pathlib import Path

import pytest

from barcast.plans.catalog import QUERIES
from barcast.session import build_session
from barcast.sources.layout import BUCKETS_SETTING
from tests.compare import SqlResults
from tests.market import make_edge_case_rows, read_rows, write_table


def pytest_configure(config):
    if "TEST_DATA_DIR" not in os.environ:
        raise pytest.UsageError(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001, sf0.01 and sf0.1."
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[4]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "3",
        "spark.default.parallelism": "1",
        BUCKETS_SETTING: "2",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("barcast tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory) -> str:
    """Create a data directory with the smallest sample tables plus the edge-case rows from `tests.market`."""
    market_dir = tmp_path_factory.mktemp("market")
    sample_dir = Path(os.environ["TEST_DATA_DIR"], "sf0.001")
    for name, rows in make_edge_case_rows().items():
        write_table(market_dir, name, read_rows(sample_dir, name))
        write_table(market_dir, name, rows)
    return str(market_dir)


@pytest.fixture(scope="session")
def expected(data_dir) -> SqlResults:
    return SqlResults(data_dir)


@pytest.fixture(scope="session")
def result(spark, data_dir):
    """Return a function that runs a named query on the test data and caches its result as an Arrow table."""
    return cache(lambda name: QUERIES[name](spark, data_dir).toArrow())


@pytest.fixture
def small_batches(spark):
    """Limit Arrow batches to seven rows, so that even a short series spans several batches."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
