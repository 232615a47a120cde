"""Tests for raw file ingestion: parsing, quarantine, landing and reloading."""

import hashlib
from pathlib import Path

from stockwright.plans import data_quality, ingest, streams
from stockwright.sources.lake import Lake
from stockwright.sources.tables import Tables
from stockwright.streaming.orders import FileIngest
from tests.builders import (
    append_rows,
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
from tests.odd_tables import BAD_ORDER_FILES, STOCK_HEADER


def test_malformed_order_files_are_quarantined_in_full(spark, tables, lake_dir):
    valid_file = order_file("good.json", item("A", 2, 3))
    # Synthetic test data: files that are malformed after a valid first order.
    corrupted = [
        valid_file["file_text"][:-1] + suffix
        for suffix in ("", ",]", ', {"order_id": 1}]', "] x")
    ]
    payloads = [
        *BAD_ORDER_FILES,
        *corrupted,
        '[{"items": [{"unit_price": NaN}]}]',
        "[], []",
    ]
    invalid_files = [raw_file(f"{i}.json", text) for i, text in enumerate(payloads)]
    lines_df = ingest.order_file_flattening(
        spark, tables(order_files=[valid_file, *invalid_files]), lake_dir
    )
    assert values(lines_df, "file_path", "sku", "quantity", "unit_price") == [
        (valid_file["file_path"], "A", 2, 3.0)
    ]
    rejected_df = Lake.at(spark, lake_dir).rejected_order_files.read()
    assert values(rejected_df, "file_path", "raw_text") == sorted(
        (file["file_path"], file["file_text"]) for file in invalid_files
    )


def test_malformed_stock_line_does_not_affect_valid_lines(spark, tables, lake_dir):
    # Synthetic test data: malformed lines between valid ones.
    lines = [
        STOCK_HEADER,
        "d,W, A ,-5,",
        "",
        "d,W,B,1",
        STOCK_HEADER,
        "d,W,C,1.5,0",
        ",,,7,0",
    ]
    data_dir = tables(stock_files=[raw_file("stock.csv", "\r\n".join(lines))])
    loaded_df = ingest.stock_file_load(spark, data_dir, lake_dir)
    assert values(loaded_df, "sku", "available_qty", "reserved_qty") == [
        (None, 7, 0),
        (" A ", -5, None),
    ]
    rejected_df = Lake.at(spark, lake_dir).rejected_stock_lines.read()
    assert values(rejected_df, "line_no", "reason", "raw_text") == [
        (4, "FIELD_COUNT", lines[3]),
        (5, "BAD_NUMBER", lines[4]),
        (6, "BAD_NUMBER", lines[5]),
    ]


def test_redelivery_overwrites_partition_and_clears_its_quarantine(
    spark, tables, lake_dir
):
    initial_files = [
        order_file("a.json", item("OLD")),
        raw_file("b", "["),
        order_file("c", None, on=1),
    ]
    ingest.order_file_flattening(spark, tables(order_files=initial_files), lake_dir)
    redelivery_dir = tables(order_files=[order_file("a.json", item("NEW"))])
    ingest.order_file_flattening(spark, redelivery_dir, lake_dir)
    lake = Lake.at(spark, lake_dir)
    assert values(lake.file_order_lines.read(), "batch_date", "sku") == [
        (day(0), "NEW"),
        (day(1), ""),
    ]
    assert lake.rejected_order_files.read().isEmpty()


def test_landing_preserves_bytes_and_overwrites_only_matching_file(
    spark, tables, lake_dir
):
    initial_files = [raw_file("a", "old"), raw_file("b", "")]
    ingest.raw_order_landing(spark, tables(order_files=initial_files), lake_dir)
    text = " é é\r\n"
    manifest_df = ingest.raw_order_landing(
        spark, tables(order_files=[raw_file("a", text)]), lake_dir
    )
    assert values(manifest_df, "size_bytes", "sha256") == [
        (len(text.encode()), hashlib.sha256(text.encode()).hexdigest())
    ]
    landed_df = Lake.at(spark, lake_dir).landed_order_files.read()
    assert values(landed_df, "content") == [(b"",), (text.encode(),)]


def test_reload_overwrites_only_partitions_with_a_valid_file(spark, tables, lake_dir):
    orders = [order(item("OLD"), on=offset) for offset in range(3)]
    files = [
        order_file("a", item("NEW")),
        raw_file("b", "[]", 1),
        raw_file("c", "[", 2),
    ]
    ingest.order_day_reload(spark, tables(store_orders=orders), lake_dir)
    skipped_partition = Lake.at(spark, lake_dir).order_lines.folder(day(2))
    original_mtimes = get_data_file_mtimes(skipped_partition)
    data_dir = tables(
        store_orders=orders, order_files=[*files, order_file("d", item("NEW"), on=3)]
    )
    for _ in range(2):
        reloaded_df = ingest.order_day_reload(spark, data_dir, lake_dir)
        assert values(reloaded_df, "batch_date", "sku", "source") == [
            (day(0), "NEW", "FILES"),
            (day(2), "OLD", "TABLE"),
            (day(3), "NEW", "FILES"),
        ]
    assert get_data_file_mtimes(skipped_partition) == original_mtimes


def test_raw_files_in_date_folders_are_processed_end_to_end(
    spark, tmp_path, lake_dir, caplog
):
    data_dir = tmp_path / "drop"
    input_files = {
        "orders/2025-03-03/store 1+2.json": order_file("", item("A", 30))["file_text"],
        "orders/2025-03-03/empty.json": "",
        "orders/archive/old.json": order_file("", item("A", 500))["file_text"],
        "orders/2025-02-30/odd.json": order_file("", item("A", 500))["file_text"],
        "orders/2025-03-04/other day.json": "",
        "stock/2025-03-03/stock.csv": f"{STOCK_HEADER}\n2025-03-03,WH-1,A,10,0\n",
    }
    for name, text in input_files.items():
        Path(data_dir, name).parent.mkdir(parents=True, exist_ok=True)
        Path(data_dir, name).write_text(text)
    append_rows(data_dir, "products", [product("A")])
    append_rows(data_dir, "suppliers", [supplier()])

    partial_audit = ingest.daily_run_from_files(
        spark, str(data_dir), lake_dir, day(0), "aggregate"
    ).first()
    audit_df = ingest.daily_run_from_files(
        spark, str(data_dir), lake_dir, day(0), resume=True
    )

    assert partial_audit.status == "INCOMPLETE"
    assert values(audit_df) == [(day(0), "OK", 1, 1, 50.0, 1, 50.0, 0)]
    rejected_df = Lake.at(spark, lake_dir).rejected_order_files.read()
    assert values(rejected_df, "file_path") == [("orders/2025-03-03/empty.json",)]
    assert Lake.at(spark, lake_dir).landed_order_files.read().count() == 2
    assert "2025-02-30 is not named after a day" in caplog.text
    assert Tables(spark, str(data_dir)).files_of("order_files", day(5)).isEmpty()
    streamed_df = streams.stream_order_file_ingest(spark, str(data_dir), lake_dir)
    assert values(streamed_df) == [(day(0), "STORE-1", 1, 1, 30)]
    empty_files_df = FileIngest(Lake.at(spark, lake_dir)).empty_files.read()
    assert values(empty_files_df, "batch_date", "reason") == [
        (day(0), "BAD_JSON"),
        (day(1), "BAD_JSON"),
    ]


def test_every_line_is_either_clean_or_quarantined(spark, odd_dir, lake_dir):
    invalid_df = data_quality.order_line_validation(spark, odd_dir, lake_dir)
    clean_df = Lake.at(spark, lake_dir).clean_lines.read()
    line_count = sum(
        len(row["items"] or []) for row in Tables(spark, odd_dir).orders.collect()
    )
    assert clean_df.count() + invalid_df.count() == line_count
    assert (
        clean_df.filter("quantity > 0 AND unit_price > 0").count()
        == clean_df.count()
        > 0
    )


def test_deduplication_stores_latest_version_with_its_items(spark, tables, lake_dir):
    versions = [
        order(item("A", 9), order_id="X"),
        order(item("B", 1), order_id="X", on=1),
    ]
    data_dir = tables(store_orders=[*versions, order(item("C"), order_id=None)])
    data_quality.order_deduplication(spark, data_dir, lake_dir)
    lake = Lake.at(spark, lake_dir)
    assert values(lake.latest_orders.read(), "order_id", "items.sku", "copies") == [
        ("X", ["B"], 2)
    ]
    assert values(lake.unidentified_orders.read(), "items.sku") == [(["C"],)]
