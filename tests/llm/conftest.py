"""Fixtures for the corpus operators."""

import pytest
from pyspark.sql import DataFrameWriter

from stockwright.operators.joins import BROADCAST_BYTES_CONF


@pytest.fixture
def without_broadcasts(configure):
    """Disable broadcast joins so that lookups use the same join strategy as on a large corpus."""
    configure({BROADCAST_BYTES_CONF: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def stored_plans(monkeypatch):
    """Capture the physical plan of each intermediate result written to Parquet during the test."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().sparkPlan().toString())
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans
