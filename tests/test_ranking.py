"""Tests for ranks and running totals over groups that span multiple partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from stockwright.operators.ranking import GROUP_SIZE_CONFIG_KEY, with_running_totals
from tests.builders import values


@pytest.fixture(autouse=True)
def many_small_blocks(configure):
    configure({GROUP_SIZE_CONFIG_KEY: "3", "spark.sql.shuffle.partitions": "24"})
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.mark.parametrize("keys", [["group"], []])
def test_running_totals_match_plain_window(spark, keys):
    # Skew the data: half of the rows have a null group key, and some groups have a single row.
    group_expr = (
        "CASE WHEN id % 2 = 0 THEN NULL WHEN id < 50 THEN -id ELSE id % 14 END AS group"
    )
    df = spark.range(2000).selectExpr("id", group_expr, "id * 37 % 101 - 50 AS amount")
    order_by = [desc("amount"), "id"]
    window = Window.partitionBy(*keys)
    expected_df = df.select(
        "*",
        F.sum("amount").over(window.orderBy(*order_by)),
        F.sum("amount").over(window),
    ).toDF(*df.columns, "so_far", "so_far_in_group")
    assert values(
        with_running_totals(df, keys, order_by, so_far=col("amount"))
    ) == values(expected_df)
