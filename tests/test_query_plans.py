"""Tests that physical plans include the optimizations the jobs rely on for large tables."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from stockwright.operators.joins import BROADCAST_BYTES_CONF, join_lookup
from stockwright.plans import daily, data_quality, procurement, stock
from stockwright.plans.common import load_demand
from stockwright.plans.stages import filter_days
from stockwright.sources.day_table import DayTable
from stockwright.sources.tables import Tables
from tests.builders import day


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_demand_prunes_unused_nested_item_fields(spark, small_dir, plan_of):
    plan = plan_of(procurement.unplaced_demand(spark, small_dir))
    (scan,) = re.findall(r"ReadSchema: .*items.*", plan)
    assert "quantity" in scan
    assert not re.search("product_name|unit_price|order_id|store_id", scan)


def test_single_day_demand_uses_partition_pruning(spark, partitioned_dir, plan_of):
    plan = plan_of(filter_days([day(1)], load_demand(Tables(spark, partitioned_dir))))
    scans = [
        node
        for node in plan.split("\n\n")
        if "Location" in node and "batch_date" in node
    ]
    assert len(scans) == 3
    assert all(re.search(f"PartitionFilters: .*{day(1)}", scan) for scan in scans)


@pytest.mark.parametrize("job", [procurement.top_demand_preview])
def test_top_n_limit_is_applied_before_shuffle(spark, small_dir, plan_of, job):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(job(spark, small_dir)))


@pytest.mark.parametrize(
    "job",
    [
        data_quality.orphan_reference_check,
        data_quality.quantity_reconciliation,
        stock.days_of_cover,
        stock.warehouse_transfer_proposals,
        stock.idle_stock,
    ],
)
def test_master_tables_are_broadcast_only_below_size_threshold(
    spark, small_dir, plan_of, configure, job
):
    assert "BroadcastHashJoin" in plan_of(job(spark, small_dir))
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    assert not re.search("Broadcast|Cartesian|Python", plan_of(job(spark, small_dir)))


def test_lookup_over_broadcast_limit_distributes_hot_key_in_one_scan(
    spark, plan_of, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("id")
    facts_df = spark.range(0, 30_000, numPartitions=64).select(skewed_key)
    lookup_df = spark.range(40_000).withColumn("label", lit("x"))
    assert "SortMergeJoin" not in plan_of(join_lookup(facts_df, lookup_df, ["id"]))
    configure({BROADCAST_BYTES_CONF: "100", "spark.sql.shuffle.partitions": "64"})
    joined_df = join_lookup(facts_df, lookup_df, ["id"])
    plan = plan_of(joined_df)
    assert "SortMergeJoin" in plan and plan.count("Range (0, 30000") == 1
    key_partitions = joined_df.select("id", spark_partition_id()).collect()
    hot_key_counts = Counter(
        partition_id for key, partition_id in key_partitions if key == 0
    )
    assert (
        len(key_partitions) == 30_000
        and max(hot_key_counts.values()) <= hot_key_counts.total() / 10
    )


@pytest.mark.parametrize(
    "job",
    [
        daily.exception_check,
        procurement.exception_report_documents,
        procurement.supplier_order_documents,
    ],
)
def test_documents_are_written_without_collect_list_or_window(
    spark, odd_dir, plan_of, monkeypatch, job
):
    written_dfs = []
    overwrite = DayTable.overwrite_partitions
    df_class = type(spark.range(0))
    checkpoint = type(spark.range(0)).checkpoint
    monkeypatch.setattr(
        df_class, "checkpoint", lambda df: written_dfs.append(df) or checkpoint(df)
    )

    def record_overwrite(table, df):
        written_dfs.append(df)
        overwrite(table, df)

    monkeypatch.setattr(DayTable, "overwrite_partitions", record_overwrite)
    job(spark, odd_dir)
    plans = "".join(map(plan_of, written_dfs))
    assert "StructsToJson" in plans and not re.search("collect_list|Window", plans)
