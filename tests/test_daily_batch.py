"""Tests for daily batch outputs and for rerun, restart and failure handling."""

import csv
import json
from decimal import Decimal
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from stockwright.plans import daily, data_quality, procurement
from stockwright.sources.catalog import Catalog
from stockwright.sources.day_table import DayTable
from stockwright.sources.lake import Lake
from stockwright.sources.run_log import Outcome, RunLog
from tests.builders import (
    stock_snapshot,
    get_data_file_mtimes,
    day,
    item,
    order,
    product,
    supplier,
    values,
)
from tests.compare import assert_matches_sql

MASTER_DATA = {
    "products": [
        product("A"),
        product("B", unit_price=Decimal(900)),
        product("C", "SUP-2"),
    ],
    "suppliers": [supplier(), supplier("SUP-2")],
}
STOCK_SNAPSHOTS = [stock_snapshot("A", 0, on) for on in (0, 1, 3)]


@pytest.fixture
def week(tables):
    """Input tables with two valid days, a day without stock and a day without orders."""
    first_order = order(item("A", 2000), item("B", 10), item("C", 30))
    orders = [first_order, order(item("A", 10), on=1), order(item("A", 10), on=2)]
    return tables(store_orders=orders, stock_snapshots=STOCK_SNAPSHOTS, **MASTER_DATA)


@pytest.fixture
def corrected(tables):
    """Corrected input for day 0, with no demand for the second supplier and no exceptions."""
    return tables(
        store_orders=[order(item("A", 20))],
        stock_snapshots=STOCK_SNAPSHOTS,
        **MASTER_DATA,
    )


def texts(folder):
    return [
        Path(path).read_text(encoding="utf-8") for path in get_data_file_mtimes(folder)
    ]


def read_skus_from_files(folder):
    return [
        row["sku"]
        for text in texts(folder)
        for row in csv.DictReader(text.splitlines())
    ]


def test_run_audits_every_day_and_writes_sorted_files(spark, week, lake_dir, caplog):
    assert values(daily.daily_replenishment_run(spark, week, lake_dir)) == [
        (day(0), "OK", 3, 3, 14075.0, 2, 14075.0, 1),
        (day(1), "OK", 1, 1, 25.0, 1, 25.0, 0),
        (day(2), "NO_STOCK", 1, None, None, None, None, None),
        (day(3), "NO_ORDERS", 0, None, None, None, None, None),
    ]
    assert f"demand failed for {day(2)}: NO_STOCK" in caplog.text
    lake = Lake.at(spark, lake_dir)
    assert lake.sold_lines.read().count() == 5
    assert read_skus_from_files(lake.sku_daily.folder(day(0))) == ["A", "C", "B"]
    assert len(get_data_file_mtimes(lake.sku_daily.folder(day(0)))) == 1
    assert read_skus_from_files(lake.net_demand.folder(day(0))) == ["B", "A", "C"]
    locations = dict(
        values(lake.order_manifest.read([day(0)]), "supplier_id", "location")
    )
    first_order_path = lake.path(locations["SUP-1"])
    assert len(get_data_file_mtimes(first_order_path)) == 1
    assert read_skus_from_files(first_order_path) == ["B", "A"]
    entry = {
        "type": "LARGE_ORDER",
        "severity": "WARNING",
        "sku": "A",
        "product_name": "Thé A",
    }
    entry |= {"quantity": 2000, "message": "Commande volumineuse: 2,000 unités"}
    assert [json.loads(text) for text in texts(lake.exception_reports.path)] == [
        {"date": "2025-03-03", "total_exceptions": 1, "exceptions": [entry]}
    ]


@pytest.mark.parametrize("open_files", ["0", "4"])
def test_multiple_files_from_one_task_stay_sorted(
    spark, small_dir, lake_dir, configure, open_files
):
    configure({"spark.sql.maxConcurrentOutputFileWriters": open_files})
    daily.daily_replenishment_run(spark, small_dir, lake_dir)
    lake = Lake.at(spark, lake_dir)
    for table, column in (
        (lake.sku_daily, "total_quantity"),
        (lake.net_demand, "order_value"),
        (lake.supplier_orders, "line_total"),
    ):
        for text in texts(table.path):
            amounts = [
                float(row[column] or "-inf")
                for row in csv.DictReader(text.splitlines())
            ]
            assert amounts == sorted(amounts, reverse=True)
    reports = [json.loads(text) for text in texts(lake.exception_reports.path)]
    assert reports and all(
        len(report["exceptions"]) == report["total_exceptions"] for report in reports
    )


def test_path_unsafe_supplier_ids_get_separate_order_files(spark, tables, lake_dir):
    supplier_by_sku = dict(
        zip("ABCDEFG", ["", "..", "a/b", "é", "è", "a\0b", "x" * 300])
    )
    data_dir = tables(
        store_orders=[order(*(item(sku, 10) for sku in supplier_by_sku))],
        stock_snapshots=STOCK_SNAPSHOTS,
        products=[product(sku, code) for sku, code in supplier_by_sku.items()],
        suppliers=list(map(supplier, supplier_by_sku.values())),
    )
    lines_df = daily.supplier_order_generation(spark, data_dir, lake_dir)
    assert values(lines_df, "sku", "supplier_id") == list(supplier_by_sku.items())
    assert len(get_data_file_mtimes(f"{lake_dir}/output/supplier_orders")) == len(
        supplier_by_sku
    )
    lake = Lake.at(spark, lake_dir)
    assert values(lake.supplier_orders.read(), "sku", "supplier_id") == list(
        supplier_by_sku.items()
    )
    locations = dict(values(lake.order_manifest.read(), "supplier_id", "location"))
    assert all(
        read_skus_from_files(lake.path(locations[code])) == [sku]
        for sku, code in supplier_by_sku.items()
    )


def test_rerun_fully_overwrites_only_its_partition(spark, week, corrected, lake_dir):
    lake = Lake.at(spark, lake_dir)
    daily.daily_replenishment_run(spark, week, lake_dir)
    other_day_mtimes = {
        p: mtime
        for p, mtime in get_data_file_mtimes(lake_dir).items()
        if str(day(0)) not in p
    }

    daily.daily_replenishment_run(spark, corrected, lake_dir, day="2025-03-03")

    assert other_day_mtimes.items() <= get_data_file_mtimes(lake_dir).items()
    stored_df = lake.supplier_orders.read([day(0)])
    assert values(stored_df, "supplier_id", "sku", "quantity_ordered") == [
        ("SUP-1", "A", 20)
    ]
    assert texts(lake.exception_reports.path) == []
    assert values(lake.audit.read(), "batch_date", "skus_sold") == [
        (day(offset), skus_sold) for offset, skus_sold in enumerate([1, 1, 1, 0])
    ]


def test_failed_rerun_removes_stale_orders(spark, week, tables, lake_dir):
    daily.daily_replenishment_run(spark, week, lake_dir, day=day(0))
    no_stock_dir = tables(store_orders=[order(item("A", 20))], **MASTER_DATA)
    audit_df = daily.daily_replenishment_run(spark, no_stock_dir, lake_dir, day=day(0))
    assert audit_df.first().status == "NO_STOCK"
    assert get_data_file_mtimes(f"{lake_dir}/output") == {}


def test_stages_run_individually_from_stored_upstream_output(
    spark, week, tables, lake_dir
):
    def run_stage(data_dir, stage):
        return (
            daily.daily_replenishment_run(spark, data_dir, lake_dir, day(0), stage)
            .first()
            .status
        )

    no_orders_dir = tables(stock_snapshots=STOCK_SNAPSHOTS, **MASTER_DATA)
    assert run_stage(week, "aggregate") == "INCOMPLETE"
    assert run_stage(no_orders_dir, "orders") == "NO_INPUT"
    statuses = [
        run_stage(no_orders_dir, stage) for stage in ("demand", "orders", "exceptions")
    ]
    assert statuses == ["INCOMPLETE", "INCOMPLETE", "OK"]


@pytest.mark.parametrize(
    "text", ["2025-3-3", "2025-02-30", "20250303", "2025-03-03 ", ""]
)
def test_rejects_malformed_date(spark, empty_dir, text):
    with pytest.raises(ValueError, match="YYYY-MM-DD"):
        daily.daily_replenishment_run(spark, empty_dir, day=text)


def test_requested_day_without_order_lines_raises(spark, week):
    with pytest.raises(LookupError, match="no order lines"):
        daily.sku_daily_aggregation(spark, week, day=day(3))


@pytest.mark.parametrize("broken_table", ["sku_daily", "net_demand", "supplier_orders"])
def test_resume_overwrites_partial_output(
    spark, week, lake_dir, monkeypatch, broken_table
):
    replace_days = DayTable.replace_days

    def fail_after_partial_write(table, df, days):
        if not table.path.endswith(broken_table):
            return replace_days(table, df, days)
        replace_days(table, df.filter("sku = 'C'"), days)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DayTable, "replace_days", fail_after_partial_write)
        daily.daily_replenishment_run(spark, week, lake_dir)
    aggregate_mtimes = get_data_file_mtimes(f"{lake_dir}/processed/sku_daily")

    resumed_df = daily.replenishment_resume(spark, week, lake_dir)

    assert_matches_sql(resumed_df, week, daily.REPLENISHMENT_RESUME_SQL)
    final_mtimes = get_data_file_mtimes(lake_dir)
    assert (aggregate_mtimes.items() <= final_mtimes.items()) == (
        broken_table != "sku_daily"
    )
    daily.replenishment_resume(spark, week, lake_dir)
    assert get_data_file_mtimes(lake_dir) == final_mtimes


def test_run_log_ignores_truncated_line(spark, tmp_path):
    outcomes = {day(0): Outcome(total_value=float("inf")), day(1): Outcome()}
    RunLog(spark, str(tmp_path / "whole")).append("aggregate", outcomes)
    (tmp_path / "cut").mkdir()
    (log_file,) = (tmp_path / "whole").glob("*.json")
    (tmp_path / "cut" / log_file.name).write_text(log_file.read_text()[:-20])
    log = RunLog(spark, str(tmp_path / "cut"))
    assert [log.outcome("aggregate", batch_date) for batch_date in outcomes] == [
        outcomes[day(0)],
        None,
    ]


def test_run_falls_back_to_placeholders_without_master_data(
    spark, week, lake_dir, caplog
):
    lake = Lake.at(spark, lake_dir)
    daily.daily_replenishment_run(spark, week, lake_dir, day(1), masters=lake.masters)
    assert "stand-in products" in caplog.text and "stand-in suppliers" in caplog.text
    assert values(lake.supplier_orders.read().drop("supplier_folder")) == [
        (
            day(1),
            "SUP_001",
            "A",
            "Produit 0",
            "Catégorie A",
            60,
            1,
            1,
            100,
            6000,
            "pièce",
        )
    ]


def test_skipped_suppliers_are_all_stored_and_log_a_warning(
    spark, tables, lake_dir, caplog
):
    codes = [f"GONE-{i:02d}" for i in range(25)]
    data_dir = tables(
        store_orders=[order(*(item(code, 20) for code in codes))],
        stock_snapshots=STOCK_SNAPSHOTS,
        products=[product(code, code) for code in codes],
    )
    assert daily.supplier_order_generation(spark, data_dir, lake_dir).isEmpty()
    skipped_table = Lake.at(spark, lake_dir).skipped_suppliers
    stored_rows = values(skipped_table.read(), "supplier_id", "reason")
    assert stored_rows == [(code, "UNKNOWN_SUPPLIER") for code in codes]
    assert (
        f"25 unknown or inactive suppliers get no order; see {skipped_table.path}"
        in caplog.text
    )


def test_partition_is_sorted_across_multiple_files(spark, tables, lake_dir, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    data_dir = tables(
        store_orders=[order(*(item(str(units), units) for units in range(200)))]
    )
    daily.sku_daily_aggregation(spark, data_dir, lake_dir)
    folder = Lake.at(spark, lake_dir).sku_daily.path
    assert len(get_data_file_mtimes(folder)) > 1
    assert read_skus_from_files(folder) == [
        str(units) for units in reversed(range(200))
    ]


def test_run_with_database_publishes_three_tables(spark, week, lake_dir):
    daily.daily_replenishment_run(spark, week, lake_dir, database="published")
    catalog = Catalog(spark, "published")
    counts = {name: catalog.row_count(name) for name in catalog.table_names()}
    assert counts == {"sku_daily_csv": 5, "sku_daily_json": 5, "sku_daily_parquet": 5}


def block(lake_dir, folder):
    """Create a file at the output directory's path so that writes to it fail."""
    path = Path(lake_dir, folder)
    path.parent.mkdir(parents=True)
    path.touch()


def test_failed_json_copy_only_logs_warning(spark, week, lake_dir, caplog):
    block(lake_dir, "published/sku_daily_json")
    published_df = daily.aggregate_publication(spark, week, lake_dir, day(0))
    assert values(published_df, "file_format") == [("csv",), ("parquet",)]
    assert "JSON copy of the aggregate failed" in caplog.text


def test_failed_parquet_copy_fails_job(spark, week, lake_dir):
    block(lake_dir, "published/sku_daily_parquet")
    with pytest.raises(Py4JJavaError):
        daily.aggregate_publication(spark, week, lake_dir, day(0))


def test_order_documents_are_json_and_rerun_removes_stale_files(
    spark, week, corrected, lake_dir
):
    folder = Lake.at(spark, lake_dir).order_documents.folder(day(0))
    procurement.supplier_order_documents(spark, week, lake_dir)
    assert [json.loads(text)["supplier_id"] for text in texts(folder)] == [
        "SUP-1",
        "SUP-2",
    ]

    procurement.supplier_order_documents(spark, corrected, lake_dir)

    (text,) = texts(folder)
    assert "Société SUP-1" in text
    summary = {
        "total_items": 1,
        "total_quantity": 24,
        "total_value": 60.0,
        "currency": "MAD",
    }
    assert json.loads(text)["summary"] == summary


def test_large_exception_reports_are_valid_json_in_report_order(
    spark, odd_dir, lake_dir
):
    lake = Lake.at(spark, lake_dir)
    daily.exception_check(spark, odd_dir, lake_dir)
    procurement.exception_report_documents(spark, odd_dir, lake_dir)

    def read_entries(table):
        documents = map(json.loads, texts(table.path))
        return [
            (
                doc["total_exceptions"],
                [(e["type"], e["sku"]) for e in doc["exceptions"]],
            )
            for doc in documents
        ]

    assert len(read_entries(lake.exception_reports)) > 1
    assert read_entries(lake.exception_reports) == read_entries(lake.exception_digests)


def test_late_order_merge_into_aggregate_is_idempotent(spark, tables, lake_dir):
    late_order = order(
        item("A", 5), item("NEW", 1), on=1, order_date=str(day(0)), store_id="STORE-2"
    )
    data_dir = tables(
        store_orders=[
            order(item("A", 1), item("B", 2)),
            order(item("A", 7), on=1),
            late_order,
        ]
    )
    aggregate_table = Lake.at(spark, lake_dir).sku_daily
    daily.sku_daily_aggregation(spark, data_dir, lake_dir)
    unaffected_mtimes = get_data_file_mtimes(aggregate_table.folder(day(1)))
    for _ in range(2):
        data_quality.late_order_restatement(spark, data_dir, lake_dir)
        assert values(aggregate_table.read()) == [
            (day(0), "A", 6, 2, 2, 3.0, 6.0),
            (day(0), "B", 2, 1, 1, 2.0, 2.0),
            (day(0), "NEW", 1, 1, 1, 1.0, 1.0),
            (day(1), "A", 7, 1, 1, 7.0, 7.0),
        ]
    assert get_data_file_mtimes(aggregate_table.folder(day(1))) == unaffected_mtimes
