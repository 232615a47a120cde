"""Tests for shard assignment, checked against a single-process cumulative sum."""

from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql.functions import col, lit

from stockwright.llm.sharding import assign_shards, shard_documents, write_shards
from tests.llm.corpus import (
    DOCS_SCHEMA,
    assert_conflicting_columns_preserved,
    create_df,
    add_conflicting_columns,
)


def group_by_shard(rows):
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.shard, row.slot)):
        shards[row.shard].append(row)
    assert all(
        [row.slot for row in shard_rows] == list(range(len(shard_rows)))
        for shard_rows in shards.values()
    )
    return shards


def test_shards_are_contiguous_ranges_of_cumulative_size(spark, configure, tmp_path):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    rng = Random(1)
    sizes = [rng.choice([1, 20, 900]) for _ in range(2000)]
    df = create_df(spark, "id long, bytes long", enumerate(sizes)).repartition(5)
    sharded_df = assign_shards(df, col("bytes"), 8, group=col("id"))
    total = sum(sizes)
    expected = [
        (2 * end - size) * 4 // total for size, end in zip(sizes, accumulate(sizes))
    ]
    ordered_rows = [
        row
        for shard_rows in group_by_shard(sharded_df.collect()).values()
        for row in shard_rows
    ]
    assert [(row.id, row.shard) for row in ordered_rows] == list(enumerate(expected))

    write_shards(sharded_df, f"{tmp_path}/shards")
    files = sorted(Path(tmp_path).rglob("part-*"))
    assert [i for path in files for i in pq.read_table(path)["id"].to_pylist()] == list(
        range(2000)
    )


def test_identical_texts_share_a_shard_unless_it_would_cause_skew(spark):
    small_groups = [(i, f"text {i // 10:04d}") for i in range(2010)]
    skewed_group = [(7, "same same")] * 1000
    shards = group_by_shard(
        shard_documents(
            create_df(spark, DOCS_SCHEMA, small_groups + skewed_group), 8
        ).collect()
    )
    shards_per_text = Counter(
        text
        for shard_rows in shards.values()
        for text in {row.text for row in shard_rows}
    )
    assert shards_per_text.pop("same same") >= 3 and set(shards_per_text.values()) == {
        1
    }
    assert len(shards) == 8 and all(
        abs(len(shard_rows) - 3010 / 8) <= 10 for shard_rows in shards.values()
    )


def test_assigns_a_slot_to_every_edge_case_row(spark):
    docs = [(1, None), (None, ""), (None, ""), (2, "é"), (3, "x" * 3_000_000)]
    docs_df = add_conflicting_columns(create_df(spark, DOCS_SCHEMA, docs)).withColumn(
        "shard", lit("old")
    )
    rows = shard_documents(docs_df, 8).collect()
    assert sorted(row.size for row in rows) == [1, 1, 1, 3, 3_000_001]
    assert group_by_shard(rows).keys() <= set(range(8))
    assert_conflicting_columns_preserved(rows)
