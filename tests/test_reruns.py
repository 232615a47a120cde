"""Tests for reruns on an existing lake: late input, stale output and changed master data."""

import csv
import json
from decimal import Decimal
from pathlib import Path

import pytest

from stockwright.plans import changes, daily, ingest, procurement
from stockwright.sources.catalog import Catalog
from stockwright.sources.lake import Lake
from tests.builders import (
    append_rows,
    stock_snapshot,
    get_data_file_mtimes,
    day,
    item,
    order,
    order_file,
    product,
    raw_file,
    supplier,
    values,
)
from tests.odd_tables import STOCK_HEADER

MASTER_DATA = {"products": list(map(product, "ABC")), "suppliers": [supplier()]}


@pytest.fixture
def one_sale(tables):
    return tables(
        store_orders=[order(item("A", 20))],
        stock_snapshots=[stock_snapshot("A", 0)],
        **MASTER_DATA,
    )


def test_resume_retries_failed_days_after_input_arrives(spark, tables, lake_dir):
    data = tables(
        store_orders=[order(item("A", 20))],
        stock_snapshots=[stock_snapshot("A", 0, 1)],
        **MASTER_DATA,
    )
    report = sorted(daily.stage_run_report(spark, data, lake_dir).collect())
    assert [
        row.stage for row in report[:5]
    ] == "aggregate ingest demand orders exceptions".split()
    assert [(row.outcome, row.reason) for row in report] == [
        *[("DONE", None)] * 2,
        ("FAILED", "NO_STOCK"),
        *[("SKIPPED", None)] * 2,
        ("FAILED", "NO_ORDERS"),
        *[("SKIPPED", None)] * 4,
    ]
    assert all(
        r.seconds is None if r.outcome == "SKIPPED" else r.seconds > 0 for r in report
    )
    append_rows(data, "stock_snapshots", [stock_snapshot("A", 10)])
    append_rows(data, "store_orders", [order(item("A", 30), on=1)])

    audit_df = daily.daily_replenishment_run(spark, data, lake_dir, resume=True)

    lake = Lake.at(spark, lake_dir)
    assert values(audit_df, "status") == [("OK",), ("OK",)]
    assert values(lake.supplier_orders.read(), "quantity_ordered") == [(10,), (30,)]
    assert Catalog(spark, lake.default_database).row_count("sku_daily_parquet") == 2


def test_fallbacks_are_logged_and_replaced_when_master_data_is_restored(
    spark, one_sale, lake_dir
):
    lake = Lake.at(spark, lake_dir)

    def run(**options):
        daily.daily_replenishment_run(spark, one_sale, lake_dir, resume=True, **options)
        log = lake.open_log()
        fallback_flags = [
            log.outcome(stage, day(0)).stand_ins for stage in ("demand", "orders")
        ]
        return fallback_flags, values(
            lake.supplier_orders.read(), "supplier_id", "line_total"
        )

    assert run(masters=lake.masters) == ([True, True], [("SUP_001", 7000)])
    assert run() == ([False, False], [("SUP-1", 50)])


def test_recomputed_aggregate_invalidates_stale_demand(spark, one_sale, lake_dir):
    no_input_audit_df = daily.daily_replenishment_run(
        spark, one_sale, lake_dir, stage="demand"
    )
    assert no_input_audit_df.first().status == "NO_INPUT"
    assert (
        daily.supplier_order_generation(spark, one_sale, lake_dir)
        .first()
        .quantity_ordered
        == 20
    )
    append_rows(one_sale, "store_orders", [order(item("A", 2000))])
    daily.sku_daily_aggregation(spark, one_sale, lake_dir)
    assert values(daily.exception_check(spark, one_sale, lake_dir), "quantity") == [
        (2020,)
    ]
    manifest_df = procurement.supplier_order_manifest(spark, one_sale, lake_dir)
    supplier_orders_df = Lake.at(spark, lake_dir).supplier_orders.read()
    assert (
        values(manifest_df, "total_quantity")
        == values(supplier_orders_df, "quantity_ordered")
        == [(2020,)]
    )


def test_other_jobs_preserve_pack_moq_run_output(spark, one_sale, lake_dir):
    daily.daily_replenishment_run(spark, one_sale, lake_dir, policy="pack_moq")
    mtimes_before = get_data_file_mtimes(lake_dir)
    ingest.lake_catalog_setup(spark, one_sale, lake_dir)
    manifest_df = procurement.supplier_order_manifest(spark, one_sale, lake_dir)
    assert values(manifest_df, "total_quantity") == [(24,)]
    assert mtimes_before.items() <= get_data_file_mtimes(lake_dir).items()


def test_amendments_diff_against_sent_files_without_modifying_them(
    spark, tables, lake_dir
):
    data = tables(
        store_orders=[
            order(item("A", 20), item("B", 30), on=day_offset) for day_offset in (0, 1)
        ],
        stock_snapshots=[stock_snapshot("A", 0, day_offset) for day_offset in (0, 1)],
        # Synthetic input: the second day's only file is truncated.
        order_files=[
            order_file("a", item("B", 50), item("C", 10)),
            raw_file("b", "[", on=1),
        ],
        **MASTER_DATA,
    )
    lake = Lake.at(spark, lake_dir)
    expected = [
        (day(0), "SUP-1", "A", "CANCEL", 20, 0, Decimal(-50)),
        (day(0), "SUP-1", "B", "CHANGE", 30, 50, Decimal(50)),
        (day(0), "SUP-1", "C", "ADD", 0, 10, Decimal(25)),
    ]
    assert values(changes.supplier_order_amendments(spark, data, lake_dir)) == expected
    sent_mtimes = get_data_file_mtimes(lake.supplier_orders.path)
    append_rows(data, "store_orders", [order(item("A", 500))])

    assert values(changes.supplier_order_amendments(spark, data, lake_dir)) == expected
    assert values(lake.order_amendments.read().drop("supplier_folder")) == expected
    assert (
        len(sent_mtimes) == 2
        and get_data_file_mtimes(lake.supplier_orders.path) == sent_mtimes
    )
    assert values(lake.rejected_order_files.read(), "file_path") == [(f"{day(1)}/b",)]


def test_raw_file_run_quarantines_bad_input_and_overwrites_on_rerun(
    spark, tables, lake_dir, caplog
):
    def run(order_files, stock_line):
        stock_files = [raw_file("s.csv", f"{STOCK_HEADER}\n{stock_line}\nd,WH-1,A,5,0")]
        data = tables(order_files=order_files, stock_files=stock_files, **MASTER_DATA)
        rows = values(ingest.replenishment_from_raw_files(spark, data, lake_dir))
        (path,) = get_data_file_mtimes(lake.supplier_orders.path)
        return rows, [
            line["sku"] for line in csv.DictReader(Path(path).read_text().splitlines())
        ]

    lake = Lake.at(spark, lake_dir)
    # Synthetic input: a truncated file and a stock line with a non-numeric quantity.
    files = [order_file("a", item("A", 20), item("B", 40)), raw_file("b", "[")]
    rows, written_skus = run(
        [*files, order_file("c", item("A", 9), on=1)], "d,WH-1,B,many,0"
    )
    assert rows == [(day(0), "SUP-1", "A", 20, 50.0), (day(0), "SUP-1", "B", 40, 100.0)]
    assert (
        written_skus == ["B", "A"] and f"failed for {day(1)}: NO_STOCK" in caplog.text
    )
    assert values(lake.rejected_order_files.read(), "raw_text") == [("[",)]
    assert values(lake.rejected_stock_lines.read(), "line_no", "reason") == [
        (2, "BAD_NUMBER")
    ]

    rows, written_skus = run([raw_file("b", json.dumps([]))], "d,WH-1,B,40,0")
    assert (rows, written_skus) == ([(day(0), "SUP-1", "A", 20, 50.0)], ["A"])
    assert get_data_file_mtimes(f"{lake_dir}/quarantine") == {}
