"""Tests that streaming results are independent of batch boundaries, arrival order and restarts."""

from datetime import datetime, time

import pyarrow.parquet as pq
import pytest

from stockwright.functions.frames import create_small_dataframe
from stockwright.plans import streams
from stockwright.sources.lake import Lake
from stockwright.sources.tables import Tables
from stockwright.streaming.orders import OrderDeduplicator, HourlySales
from tests.builders import (
    append_rows,
    stock_snapshot,
    get_data_file_mtimes,
    day,
    item,
    order,
    product,
    values,
)

STREAMED_TABLES = {
    streams.stream_order_file_ingest: ["order_files"],
    streams.stream_sku_daily_demand: ["store_orders"],
    streams.stream_order_dedup: ["store_orders"],
    streams.stream_store_hourly_sales: ["store_orders"],
    streams.stream_latest_stock: ["stock_snapshots"],
    streams.stream_stock_alerts: ["stock_snapshots"],
    streams.stream_stock_breach: ["store_orders"],
    streams.stream_net_demand: ["store_orders", "stock_snapshots"],
}


def test_backlog_is_processed_in_multiple_micro_batches(spark, tables, lake_dir):
    data = tables()
    for units in (1, 2, 4):
        append_rows(data, "store_orders", [order(item("A", units))])
    hourly_sales = HourlySales(Lake.at(spark, lake_dir))
    rate_limited_df = Tables(spark, data).stream("store_orders", bytes_per_trigger=1)
    query = hourly_sales.start(rate_limited_df, every="1 second")
    query.processAllAvailable()
    query.stop()
    assert sum(progress.numInputRows > 0 for progress in query.recentProgress) == 3
    assert values(hourly_sales.totals.read(), "order_count", "total_quantity") == [
        (3, 7)
    ]


def test_deduplication_writes_only_current_micro_batch_between_compactions(
    spark, lake_dir
):
    table = OrderDeduplicator(Lake.at(spark, lake_dir)).orders
    rows_written = []
    for batch_id in range(20):
        arrivals = [(f"{batch_id}-{i}", 12) for i in range(10)]
        if batch_id == 18:
            arrivals[0] = ("0-0", 9)
        rows = [
            {
                "order_id": order_id,
                "received_at": datetime(2025, 3, 3, hour),
                "received_on": day(0),
            }
            for order_id, hour in arrivals
        ]
        mtimes_before = get_data_file_mtimes(lake_dir)
        # Replay the first compaction to simulate crash recovery.
        for _ in range(1 + (batch_id == 7)):
            table(
                create_small_dataframe(spark, rows, OrderDeduplicator.ORDERS), batch_id
            )
        new_files = get_data_file_mtimes(lake_dir).keys() - mtimes_before.keys()
        rows_written.append(sum(pq.read_metadata(path).num_rows for path in new_files))
    assert rows_written == [*[10] * 7, 80, *[10] * 7, 80, *[10] * 4]
    deduplicated = values(table.read(), "order_id", "received_at")
    assert (
        len(deduplicated) == len(dict(deduplicated)) == 199
        and dict(deduplicated)["0-0"].hour == 9
    )


def test_late_arriving_stock_removes_net_demand_row(spark, tables, lake_dir):
    data = tables(store_orders=[order(item("A", 30))], products=[product("A")])
    assert streams.stream_net_demand(spark, data, lake_dir).isEmpty()
    append_rows(data, "stock_snapshots", [stock_snapshot("A", 10)])
    assert values(streams.stream_net_demand(spark, data, lake_dir)) == [
        (day(0), "A", 30, 10, 20)
    ]
    append_rows(data, "stock_snapshots", [stock_snapshot("A", 20, warehouse_id="WH-2")])
    assert streams.stream_net_demand(spark, data, lake_dir).isEmpty()


def test_breach_is_updated_only_by_orders_at_or_before_its_timestamp(
    spark, tables, lake_dir
):
    data = tables(stock_snapshots=[stock_snapshot("A", 10)])

    def add_order_and_get_breaches(hour, units):
        received_at = datetime.combine(day(0), time(hour))
        append_rows(
            data, "store_orders", [order(item("A", units), received_at=received_at)]
        )
        breaches = streams.stream_stock_breach(spark, data, lake_dir).collect()
        return [(row.breach_at.hour, row.demand_at_breach) for row in breaches]

    assert add_order_and_get_breaches(9, 10) == []
    assert add_order_and_get_breaches(11, 2) == [(11, 12)]
    assert add_order_and_get_breaches(12, 5) == [(11, 12)]
    assert add_order_and_get_breaches(11, -3) == [(12, 14)]
    assert add_order_and_get_breaches(13, -50) == [(12, 14)]
    assert add_order_and_get_breaches(8, -4) == []


def test_older_snapshot_does_not_overwrite_newer_snapshot(spark, tables, lake_dir):
    data = tables()
    for day_offset, units in ((1, 10), (2, 5), (0, 99), (2, 1)):
        append_rows(data, "stock_snapshots", [stock_snapshot("A", units, day_offset)])
        latest_df = streams.stream_latest_stock(spark, data, lake_dir)
    assert values(latest_df) == [("WH-1", "A", day(2), 6, 0, 2)]


def test_batch_rewrites_only_affected_partitions_and_quarantines_stale_orders(
    spark, tables, lake_dir
):
    data = tables(store_orders=[order(item("A"))])
    streams.stream_sku_daily_demand(spark, data, lake_dir)
    first_day_mtimes = get_data_file_mtimes(f"{lake_dir}/streams/daily_demand/totals")
    stale_order = order(item("A"), on=3, order_date=str(day(0)), order_id="STALE")
    append_rows(
        data,
        "store_orders",
        [stale_order, order(item("A", 4), on=3, order_date=str(day(1)))],
    )

    totals_df = streams.stream_sku_daily_demand(spark, data, lake_dir)

    assert values(totals_df) == [
        (day(0), "A", 1, 0, 1, 1.0),
        (day(1), "A", 1, 1, 4, 4.0),
    ]
    assert first_day_mtimes.items() <= get_data_file_mtimes(lake_dir).items()
    quarantined_df = spark.read.parquet(
        Lake.at(spark, lake_dir).path("streams/daily_demand/set_aside")
    )
    assert values(quarantined_df, "order_id") == [("STALE",)]
