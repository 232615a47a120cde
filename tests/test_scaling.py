"""Tests for the optimizations that keep shuffles, files and task memory proportional to the input."""

import gzip
import json
import re
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit

from stockwright.operators import aggregate
from stockwright.operators.groups import MAX_GROUP_ROWS_CONF, ROWS_PER_TASK_CONF
from stockwright.operators.inventory import find_first_stock_breaches
from stockwright.operators.joins import BROADCAST_BYTES_CONF
from stockwright.operators.lines import sold_lines
from stockwright.operators.quality import latest_orders
from stockwright.plans import daily
from stockwright.plans.ingest import lake_catalog_setup
from stockwright.session import MAX_FILE_WRITERS_CONFIG_KEY, default_setting
from stockwright.sources.lake import Lake
from stockwright.sources.tables import Tables
from tests.builders import (
    stock_snapshot,
    get_data_file_mtimes,
    day,
    item,
    order,
    values,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def find_shuffles_with_column(plan, column):
    """Return the Exchange nodes in a formatted plan that reference the column."""
    nodes = (node for node in plan.split("\n\n") if re.match(r"\(\d+\) Exchange", node))
    return [node for node in nodes if re.search(rf"\b{column}#", node)]


def read_decompressed_lines(table):
    files = (
        gzip.decompress(Path(path).read_bytes())
        for path in get_data_file_mtimes(table.path)
    )
    return [line for content in files for line in content.decode().splitlines()]


def get_compression_codecs(files):
    return {pq.read_metadata(path).row_group(0).column(0).compression for path in files}


def test_raw_tables_are_compressed_and_written_without_sorting(
    spark, tables, lake_dir, configure, monkeypatch
):
    max_writers_by_path = {}
    original_save = DataFrameWriter.save

    def spy_save(writer, path):
        max_writers_by_path[path] = int(spark.conf.get(MAX_FILE_WRITERS_CONFIG_KEY))
        original_save(writer, path)

    monkeypatch.setattr(DataFrameWriter, "save", spy_save)
    configure({MAX_FILE_WRITERS_CONFIG_KEY: "0"})
    spark.conf.unset(MAX_FILE_WRITERS_CONFIG_KEY)
    data = tables(
        store_orders=[order(item("A"), order_id="X")],
        stock_snapshots=[stock_snapshot("A", 1)],
    )
    lake_catalog_setup(spark, data, lake_dir)
    lake = Lake.at(spark, lake_dir)
    assert [
        json.loads(line)["order_id"]
        for line in read_decompressed_lines(lake.raw_orders)
    ] == ["X"]
    assert read_decompressed_lines(lake.raw_stock)[1:] == ["2025-03-03,WH-1,A,1,0"]
    assert all(
        max_writers_by_path[table.path]
        for table in (lake.raw_orders, lake.raw_stock, lake.sold_lines)
    )
    assert spark.conf.get(MAX_FILE_WRITERS_CONFIG_KEY, None) is None


def test_default_setting_does_not_override_session_config(spark, configure):
    configure({MAX_FILE_WRITERS_CONFIG_KEY: "2"})
    with default_setting(spark, MAX_FILE_WRITERS_CONFIG_KEY):
        assert spark.conf.get(MAX_FILE_WRITERS_CONFIG_KEY) == "2"
    assert spark.conf.get(MAX_FILE_WRITERS_CONFIG_KEY) == "2"


@pytest.mark.parametrize(
    "most_rows, crowded", [("100", False), ("2", True), ("0", True)]
)
def test_distinct_counts_are_exact_and_expand_only_skewed_groups(
    spark, tables, plan_of, configure, most_rows, crowded
):
    configure({MAX_GROUP_ROWS_CONF: most_rows, ROWS_PER_TASK_CONF: "1"})
    orders = [
        order(item("A", 2), item("A", 4), item("B", None), order_id="X"),
        order(item("A", 1), order_id="X", store_id="STORE-2"),
        order(item("A", 1), None, order_id=None, store_id=None),
        order(item("A", 5), order_id="X", on=1),
    ]
    totals_df = aggregate.sku_daily(
        sold_lines(Tables(spark, tables(store_orders=orders)).orders)
    )
    assert ("Expand" in plan_of(totals_df)) == crowded
    assert values(totals_df) == [
        (day(0), "", None, 0, 0, None, None),
        (day(0), "A", 8, 1, 2, 2.0, 8.0),
        (day(0), "B", None, 1, 1, None, None),
        (day(1), "A", 5, 1, 1, 5.0, 5.0),
    ]


def test_corrections_above_broadcast_threshold_do_not_shuffle_full_rows(
    spark, tables, plan_of, configure
):
    configure({BROADCAST_BYTES_CONF: "1"})
    late_order = order(item("A", 4), item("C", 1), on=1, order_date=str(day(0)))
    orders_df = Tables(
        spark, tables(store_orders=[order(item("A", 2), item("B", 3)), late_order])
    ).orders
    stored_df = aggregate.sku_daily(sold_lines(orders_df)).replace(
        3, 99, "total_quantity"
    )
    lines_df = aggregate.get_lines_with_sales_date(orders_df)
    restated_df = aggregate.upsert_corrections(
        stored_df, lines_df, aggregate.compute_late_corrections(lines_df)
    )
    plan = plan_of(restated_df)
    assert find_shuffles_with_column(
        plan, "order_id"
    ) and not find_shuffles_with_column(plan, "unit_price")
    actual = values(restated_df, "sku", "total_quantity", "num_orders")
    assert actual == [("A", 6, 2), ("B", 99, 1), ("C", 1, 1)]


def test_aggregate_json_output_is_compressed(spark, tables, lake_dir):
    daily.stage_run_report(spark, tables(store_orders=[order(item("A", 30))]), lake_dir)
    (line,) = read_decompressed_lines(Lake.at(spark, lake_dir).sku_daily_json)
    assert json.loads(line)["total_quantity"] == 30


@pytest.mark.parametrize(
    "job",
    [
        daily.daily_replenishment_run,
        daily.aggregate_publication,
        daily.replenishment_resume,
        daily.net_demand_calculation,
        daily.sku_daily_aggregation,
    ],
)
def test_batch_shuffles_lines_once_with_only_key_columns(
    spark, tables, plan_of, monkeypatch, job
):
    checkpointed_dfs = []
    df_class = type(spark.range(0))
    original_checkpoint = type(spark.range(0)).checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: checkpointed_dfs.append(df) or original_checkpoint(df),
    )
    job(spark, tables(store_orders=[order(item("A", 30))]))
    plans = "".join(plan_of(df.select("*")) for df in checkpointed_dfs)
    (lines_shuffle,) = find_shuffles_with_column(plans, "store_id")
    assert "order_id" in lines_shuffle and not re.search("quantity|sum", lines_shuffle)


def test_batch_writes_sold_lines_with_zstd(spark, tables, lake_dir):
    data = tables(store_orders=[order(item("A", 30), item(" a", None))])
    daily.daily_replenishment_run(spark, data, lake_dir)
    lines_table = Lake.at(spark, lake_dir).sold_lines
    assert get_compression_codecs(get_data_file_mtimes(lines_table.path)) == {"ZSTD"}
    assert values(lines_table.read(), "line_no", "sku", "quantity") == [
        (1, "A", 30),
        (2, " a", None),
    ]


def test_publication_stats_do_not_shuffle_metric_columns(
    spark, tables, lake_dir, plan_of
):
    orders = [order(item("A", 2), item("A ", 3), None), order(item("B", None), on=1)]
    stats_df = daily.aggregate_publication(spark, tables(store_orders=orders), lake_dir)
    (sku_shuffle,) = find_shuffles_with_column(plan_of(stats_df), "sku")
    assert not re.search("total|sum|count", sku_shuffle)
    assert get_compression_codecs(
        get_data_file_mtimes(Lake.at(spark, lake_dir).sku_daily_parquet.path)
    ) == {"ZSTD"}
    assert values(stats_df) == [
        (day(day_offset), file_format, *metrics)
        for day_offset, metrics in enumerate([(3, 3, 5, 5.0), (1, 1, 0, 0.0)])
        for file_format in ("csv", "json", "parquet")
    ]


def test_average_quantity_is_computed_after_shuffles(spark, tables, plan_of):
    max_int = 2**31 - 1
    quantities_by_sku = {
        "A": [1, 0, None, 0],
        "B": [None],
        "C": [max_int, max_int],
        "D": [-3, 2],
    }
    orders = [
        order(*(item(sku, units) for units in quantities))
        for sku, quantities in quantities_by_sku.items()
    ]
    totals_df = aggregate.sku_daily(
        sold_lines(Tables(spark, tables(store_orders=orders)).orders)
    )
    scans = [
        line
        for line in plan_of(totals_df).splitlines()
        if line.startswith("ReadSchema")
    ]
    assert scans and not any("avg_quantity_per_order" in scan for scan in scans)
    actual = values(totals_df, "sku", "avg_quantity_per_order")
    assert actual == [("A", 1 / 3), ("B", None), ("C", max_int), ("D", -0.5)]


@pytest.mark.parametrize("most_rows", ["100", "1"])
def test_sku_is_last_column_in_shuffled_lines(
    spark, tables, lake_dir, plan_of, configure, most_rows
):
    configure({MAX_GROUP_ROWS_CONF: most_rows})
    orders = [order(item("A", 30), item("B", 10)), order(item("A", 10))]
    data = tables(store_orders=orders, stock_snapshots=[stock_snapshot("A", 20)])
    net_demand_df = daily.net_demand_calculation(spark, data, lake_dir)
    assert values(net_demand_df, "sku", "net_demand") == [("A", 70), ("B", 60)]
    plan = plan_of(aggregate.sku_daily(Lake.at(spark, lake_dir).sold_lines.read()))
    (lines_shuffle,) = (
        node
        for node in find_shuffles_with_column(plan, "store_id")
        if "rangepartitioning" in node
    )
    assert re.search(r"Input \[4\]: \[order_id#\d+, .*, sku#\d+\]", lines_shuffle)


def test_aggregate_sums_are_written_with_zstd(spark, tables):
    orders_df = Tables(
        spark, tables(store_orders=[order(item("A", 2), item("A", 4))])
    ).orders
    totals_df = aggregate.sku_daily(sold_lines(orders_df))
    assert get_compression_codecs(
        set(totals_df.inputFiles()) - set(orders_df.inputFiles())
    ) == {"ZSTD"}
    assert values(totals_df) == [(day(0), "A", 6, 1, 1, 3.0, 6.0)]


def test_deduplication_compares_only_duplicates_and_handles_hash_collisions(
    spark, tables, plan_of
):
    ids_df = spark.range(300_000).select(concat(lit("ORDER-"), "id").alias("id"))
    hash_groups_df = ids_df.groupBy(F.hash("id")).agg(
        F.min("id").alias("low"), F.max("id").alias("high")
    )
    _, duplicate_id, colliding_id = hash_groups_df.filter("low < high").first()
    orders = [
        order(item("A", 9), order_id=duplicate_id),
        order(item("B", 1), order_id=duplicate_id, on=1),
        order(item("C", 2), order_id=colliding_id),
        order(item("D", 3), order_id="SINGLE"),
        order(item("E", 4), order_id=None),
    ]
    latest_df = latest_orders(Tables(spark, tables(store_orders=orders)).orders)
    assert "LeftAnti" in plan_of(latest_df)
    assert values(latest_df, "order_id", "items.sku", "total_quantity", "copies") == [
        (duplicate_id, ["B"], 1, 2),
        (colliding_id, ["C"], 2, 1),
        ("SINGLE", ["D"], 3, 1),
    ]


@pytest.mark.parametrize("most_rows, crowded", [("100", False), ("3", True)])
def test_breach_detection_shuffles_lines_once_unless_sku_is_skewed(
    spark, tables, plan_of, configure, most_rows, crowded
):
    configure({MAX_GROUP_ROWS_CONF: most_rows})
    items_by_hour = {
        8: [item("A", 4), item("B", 9), item("B", -9), item("C", None), item("D", 1)],
        9: [item("A", 2), item("A", 3), item("B", 6), item("UNCOUNTED", 9)],
        10: [item("A", -9)],
    }
    timestamps = {hour: datetime(2025, 3, 3, hour) for hour in items_by_hour}
    orders = [
        order(*items, received_at=timestamps[hour])
        for hour, items in items_by_hour.items()
    ]
    stock = [
        stock_snapshot("A", 5),
        stock_snapshot("B", 5),
        stock_snapshot("C", -1),
        stock_snapshot("D", 1),
    ]
    data = Tables(spark, tables(store_orders=orders, stock_snapshots=stock))
    lines_df = sold_lines(data.orders)
    breaches_df = find_first_stock_breaches(
        lines_df, aggregate.aggregate_daily_sales(lines_df), data.stock
    )
    plan = plan_of(breaches_df)
    assert (
        len(find_shuffles_with_column(plan, "quantity")) == 1
        and ("Union" in plan) == crowded
    )
    assert values(breaches_df, "sku", "breach_at", "demand_at_breach") == [
        ("A", timestamps[9], 9),
        ("B", timestamps[9], 6),
        ("C", timestamps[8], 0),
    ]
