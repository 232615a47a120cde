"""Daily batch pipeline stages. Each stage reads the persisted output of the previous one.

A stage processes all requested days in one Spark job, overwrites only those date partitions,
and returns an outcome per day. Only these per-day totals are collected to the driver.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, replace
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, format_string

from stockwright.operators import aggregate, demand, exceptions, ordering, stand_ins
from stockwright.operators.joins import join_lookup
from stockwright.operators.lines import sold_lines
from stockwright.session import run_concurrently
from stockwright.sources.catalog import Catalog
from stockwright.sources.day_table import (
    DayTable,
    collect_distinct_days,
    rebalance_by_day,
    safe_folder_name,
    repartition_one_file_per_key,
)
from stockwright.sources.lake import ORDERS_FOLDER, Lake
from stockwright.sources.run_log import Outcome
from stockwright.sources.storage import materialize
from stockwright.sources.tables import TableSource, try_read_table

log = logging.getLogger(__name__)

Days = Sequence[date]
Outcomes = dict[date, Outcome]

NO_ORDERS = Outcome("NO_ORDERS")
NO_STOCK = Outcome("NO_STOCK")


def run_aggregate_stage(lake: Lake, orders: DataFrame, days: Days) -> Outcomes:
    """Write the sold lines and SKU aggregate for ``days``. Days with no lines are marked failed."""
    lake.sold_lines.replace_days(sold_lines(filter_days(days, orders)), days)
    return store_aggregate(lake, aggregate.sku_daily(lake.sold_lines.read(days)), days)


def store_aggregate(lake: Lake, rows: DataFrame, days: Days) -> Outcomes:
    """Write the SKU aggregate for ``days``, sorted by total quantity descending."""
    rows = materialize(rows)
    return run_concurrently(
        lake.spark,
        lambda: _collect_sales_outcomes(rows, days),
        lambda: _write_sorted(lake.sku_daily, rows, days, desc("total_quantity")),
    )[0]


def run_publish_stage(lake: Lake, catalog: Catalog, days: Days) -> Outcomes:
    """Copy the stored aggregate to Parquet and JSON Lines, and register a catalog table for each.

    Each copy's daily row counts must match the aggregate's. The JSON copy is best-effort: on
    failure, its table is dropped and a warning is logged.
    """
    catalog.create_database(lake.path("catalog"))
    sku_daily = materialize(_read_registered_copy(catalog, lake.sku_daily, days))
    outcomes = _collect_sales_outcomes(sku_daily, days)
    expected_counts = {
        day: outcome.row_count for day, outcome in outcomes.items() if outcome.row_count
    }

    def publish(table: DayTable) -> None:
        table.replace_days(sku_daily, days)
        actual_counts = (
            _read_registered_copy(catalog, table, days).groupBy("batch_date").count()
        )
        if dict(actual_counts.collect()) != expected_counts:
            raise OSError(
                f"{table.path} does not hold the {sum(expected_counts.values())} rows it should"
            )
        log.info(
            "published %d rows as %s", sum(expected_counts.values()), table.file_format
        )

    def publish_json() -> None:
        try:
            publish(lake.sku_daily_json)
        except (PySparkException, Py4JJavaError, OSError) as error:
            catalog.drop(_published_table_name("json"))
            log.warning(
                "the JSON copy of the aggregate failed: %s",
                str(error).partition("\n")[0],
            )

    run_concurrently(lake.spark, lambda: publish(lake.sku_daily_parquet), publish_json)
    return outcomes


def read_published_copies(
    lake: Lake, catalog: Catalog, days: Days
) -> dict[str, DataFrame]:
    """Return the stored aggregate and its registered copies for ``days``, keyed by file format."""
    copies = {"csv": lake.sku_daily.read(days)}
    for file_format in ("parquet", "json"):
        if catalog.has(table_name := _published_table_name(file_format)):
            copies[file_format] = filter_days(days, catalog.read(table_name))
    return copies


def run_demand_stage(
    lake: Lake,
    sales: DataFrame,
    stock: DataFrame,
    master_data: TableSource,
    days: Days,
    policy: str,
) -> Outcomes:
    """Write net demand by descending order value. Days missing sales or stock are marked failed."""
    stock = filter_days(days, stock)

    def materialize_demand() -> tuple[DataFrame, bool]:
        net_demand, used_fallback = compute_demand_with_fallback(
            sales, stock, master_data, policy
        )
        return materialize(net_demand), used_fallback

    (net_demand, used_fallback), failures = run_concurrently(
        lake.spark, materialize_demand, lambda: find_missing_inputs(days, sales, stock)
    )
    totals = demand.aggregate_demand_totals(net_demand).withColumnRenamed(
        "sku_count", "row_count"
    )
    outcomes, _ = run_concurrently(
        lake.spark,
        lambda: _collect_outcomes(totals, days),
        lambda: _write_sorted(lake.net_demand, net_demand, days, desc("order_value")),
    )
    return _with_fallback_flag(outcomes, used_fallback) | failures


def compute_demand_with_fallback(
    sales: DataFrame,
    stock: DataFrame,
    master_data: TableSource,
    policy: str = "round10",
) -> tuple[DataFrame, bool]:
    """Return net demand and whether fallback data replaced an unreadable product master."""
    products = try_read_table(master_data, "products")
    if products is None:
        log.warning("carrying on with stand-in products")
        return (
            demand.apply_order_policy(stand_ins.compute_needs(sales, stock), policy),
            True,
        )
    return (
        demand.apply_order_policy(
            demand.compute_net_demand(sales, stock, products), policy
        ),
        False,
    )


def find_missing_inputs(days: Days, sales: DataFrame, stock: DataFrame) -> Outcomes:
    """Return a failure outcome for each day with no sales or no stock snapshots."""
    days_without_sales = set(days) - set(collect_distinct_days(sales))
    days_without_stock = set(days) - set(collect_distinct_days(stock))
    return dict.fromkeys(days_without_stock, NO_STOCK) | dict.fromkeys(
        days_without_sales, NO_ORDERS
    )


def run_orders_stage(lake: Lake, master_data: TableSource, days: Days) -> Outcomes:
    """Write the supplier orders, order manifest and skipped suppliers for ``days``."""
    drafts, used_fallback = build_drafts_with_fallback(
        lake.net_demand.read(days), master_data
    )
    return _with_fallback_flag(
        store_orders(lake, materialize(drafts), days), used_fallback
    )


def build_drafts_with_fallback(
    net_demand: DataFrame, master_data: TableSource
) -> tuple[DataFrame, bool]:
    """Return draft order lines and whether fallback data replaced unreadable master data."""
    products, suppliers = (
        try_read_table(master_data, name) for name in ("products", "suppliers")
    )
    if products is None or suppliers is None:
        log.warning("carrying on with stand-in suppliers and pack rules")
        return stand_ins.draft_lines(net_demand), True
    return ordering.build_draft_lines(net_demand, products, suppliers), False


def store_orders(lake: Lake, drafts: DataFrame, days: Days) -> Outcomes:
    """Write one CSV per day and supplier, sorted by line total descending, plus a file manifest."""
    lines = ordering.filter_placeable_lines(drafts)
    partitioned_lines = repartition_by_order(lines, desc("line_total"), "sku")
    manifest = ordering.build_manifest(lines).withColumn("location", order_location())
    column_renames = {"line_count": "row_count", "order_count": "supplier_count"}
    return run_concurrently(
        lake.spark,
        lambda: _collect_outcomes(
            ordering.compute_order_totals(manifest).withColumnsRenamed(column_renames),
            days,
        ),
        lambda: write_manifest(lake, manifest, days),
        lambda: _write_skipped_suppliers(
            lake, ordering.summarize_skipped_suppliers(drafts), days
        ),
        lambda: lake.supplier_orders.replace_days(partitioned_lines, days),
    )[0]


def write_manifest(lake: Lake, manifest: DataFrame, days: Days) -> None:
    lake.order_manifest.replace_days(
        repartition_one_file_per_key(manifest, ["batch_date"]), days
    )


def repartition_by_order(rows: DataFrame, *sort_cols: str | Column) -> DataFrame:
    """Repartition rows to produce one sorted file per day and supplier."""
    rows_with_folder = rows.withColumn(
        "supplier_folder", safe_folder_name("supplier_id")
    )
    return repartition_one_file_per_key(
        rows_with_folder, ["batch_date", "supplier_folder"], *sort_cols
    )


def order_location() -> Column:
    """Return the partition path holding a supplier's daily order file, relative to the lake root."""
    pattern = f"{ORDERS_FOLDER}/batch_date=%s/supplier_folder=%s"
    return format_string(
        pattern, col("batch_date").cast("string"), safe_folder_name("supplier_id")
    )


def read_sent_lines(lake: Lake, days: Days) -> DataFrame:
    """Read the lines of the order files listed in the manifest."""
    lines = lake.supplier_orders.read(days).withColumn("location", order_location())
    return join_lookup(
        lines, lake.order_manifest.read(days).select("location"), ["location"], "semi"
    )


def run_exceptions_stage(
    lake: Lake, days: Days, thresholds: exceptions.Thresholds
) -> Outcomes:
    """Write the exceptions for ``days``, plus a JSON report for each day that has any."""
    flags = exceptions.flag_exceptions(lake.net_demand.read(days), thresholds)
    exception_rows = materialize(exceptions.format_exceptions(flags))
    counts = exceptions.count_by_severity(exception_rows).withColumnRenamed(
        "total_exceptions", "row_count"
    )

    def write_reports() -> None:
        reports = repartition_one_file_per_key(
            exceptions.render_report(exception_rows), ["batch_date"], "place"
        )
        lake.exception_reports.replace_days(reports, days)

    return run_concurrently(
        lake.spark,
        lambda: _collect_outcomes(counts, days),
        lambda: lake.exceptions.replace_days(exception_rows, days),
        write_reports,
    )[0]


def log_outcomes(stage: str, outcomes: Mapping[date, Outcome]) -> None:
    """Log the metrics for each successful day and a warning for each failed day."""
    for day, outcome in sorted(outcomes.items()):
        if outcome.failed:
            log.warning("%s failed for %s: %s", stage, day, outcome.status)
        else:
            metrics = (
                f"{name}={value}" for name, value in asdict(outcome).items() if value
            )
            log.info("%s for %s: %s", stage, day, " ".join(metrics))


def filter_days(days: Days, rows: DataFrame) -> DataFrame:
    return rows.filter(col("batch_date").isin(list(days)))


def _collect_outcomes(
    totals: DataFrame, days: Days, default_outcome: Outcome = Outcome()
) -> Outcomes:
    if "total_value" in totals.columns:
        totals = totals.withColumn("total_value", col("total_value").cast("double"))
    outcomes = dict.fromkeys(days, default_outcome)
    for row in totals.collect():
        metrics = row.asDict()
        day = metrics.pop("batch_date")
        outcomes[day] = Outcome(**metrics)
    return outcomes


def _collect_sales_outcomes(sku_daily: DataFrame, days: Days) -> Outcomes:
    totals = aggregate.aggregate_sales_totals(sku_daily).withColumnRenamed(
        "sku_count", "row_count"
    )
    return _collect_outcomes(totals, days, NO_ORDERS)


def _with_fallback_flag(outcomes: Outcomes, used_fallback: bool) -> Outcomes:
    return {
        day: replace(outcome, stand_ins=used_fallback)
        for day, outcome in outcomes.items()
    }


def _write_sorted(
    table: DayTable, rows: DataFrame, days: Days, sort_col: Column
) -> None:
    """Write each date partition so that it is globally sorted when read in filename order."""
    table.replace_days(rows.orderBy("batch_date", sort_col, "sku"), days)


def _write_skipped_suppliers(lake: Lake, skipped: DataFrame, days: Days) -> None:
    table = lake.skipped_suppliers
    table.replace_days(rebalance_by_day(skipped), days)
    if count := skipped.select("supplier_id").distinct().count():
        log.warning(
            "%d unknown or inactive suppliers get no order; see %s", count, table.path
        )


def _read_registered_copy(catalog: Catalog, table: DayTable, days: Days) -> DataFrame:
    table_name = _published_table_name(table.file_format)
    catalog.register(table_name, table, replace=True)
    catalog.add_days(table_name)
    catalog.verify(table_name, table)
    return filter_days(days, catalog.read(table_name))


def _published_table_name(file_format: str) -> str:
    return f"sku_daily_{file_format}"
