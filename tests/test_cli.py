"""Tests for the command-line interface."""

import json

import pytest

from stockwright import cli
from tests.builders import stock_snapshot, item, order, product, supplier, values


@pytest.fixture
def run(spark, tables, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    data_dir = tables(
        store_orders=[order(item("A", 20), item("B", 50))],
        stock_snapshots=[stock_snapshot("A", 0)],
        products=[product("A"), product("B")],
        suppliers=[supplier()],
    )
    return lambda job, *options: cli.main([job, "--data-dir", data_dir, *options])


def test_exit_code_reflects_daily_run_status(run, capsys):
    assert (
        run("daily_replenishment_run", "--day", "2025-03-03", "--stage", "aggregate")
        == 0
    )
    assert (
        run("daily_replenishment_run", "--day", "2025-03-04", "--stage", "aggregate")
        == 1
    )
    assert "NO_ORDERS" in capsys.readouterr().out


def test_single_stage_exits_with_1_when_stock_snapshots_are_missing(
    spark, tables, monkeypatch, caplog
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    options = [
        "--data-dir",
        tables(store_orders=[order(item("A"))]),
        "--day",
        "2025-03-03",
    ]
    assert cli.main(["net_demand_calculation", *options]) == 1
    assert "there are no stock counts" in caplog.text
    assert cli.main(["exception_check", *options]) == 0


def test_rejects_malformed_day_before_running_the_job(run):
    with pytest.raises(SystemExit, match="2"):
        run("daily_replenishment_run", "--day", "03/03/2025")


def test_passes_options_to_the_job_and_writes_output(run, spark, lake_dir):
    assert (
        run(
            "top_demand_preview",
            "--count",
            "1",
            "--output",
            lake_dir,
            "--format",
            "csv",
        )
        == 0
    )
    assert values(spark.read.csv(lake_dir, header=True), "sku") == [("B",)]


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    for name in cli.find_jobs():
        assert name in parser.format_help()
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
