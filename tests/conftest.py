"""Shared fixtures for the local Spark session and test data directories."""

from __future__ import annotations

import os

import pytest

from stockwright.session import build_session
from stockwright.sources.tables import Tables
from tests.builders import write_tables
from tests.odd_tables import generate_edge_case_tables

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    # JIT compilation takes longer than execution on tables this small, so use only the C1 compiler.
    java_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    )
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": f"{java_options} -Dderby.system.home={spark_dir}",
        "spark.buffer.pageSize": "2m",
        "spark.checkpoint.dir": str(spark_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def get_test_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def partitioned_dir(spark, odd_dir, tmp_path_factory):
    """Return a directory of the edge-case tables, with orders and stock partitioned by date."""
    source = Tables(spark, odd_dir)
    target = Tables(spark, str(tmp_path_factory.mktemp("days")))
    for name in ("store_orders", "stock_snapshots"):
        source.read(name).write.partitionBy("batch_date").parquet(target.location(name))
    for name in ("products", "suppliers"):
        source.read(name).write.parquet(target.location(name))
    return target.data_dir


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tables(spark, tmp_path_factory):
    """Return a factory that writes each table's rows to a new directory and returns its path."""
    return lambda **rows: write_tables(tmp_path_factory.mktemp("tables"), **rows)


@pytest.fixture
def lake_dir(tmp_path):
    return str(tmp_path / "lake")


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for the duration of the test."""
    original_settings = {}

    def override_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
