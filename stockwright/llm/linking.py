"""Shared near-duplicate helpers: exact-duplicate grouping, tiling and connected components.

Exact duplicates form an equivalence *class*, which is one ``node`` of the similarity graph. An
index assigns nodes to candidate *groups* whose members must be compared. Each group is split into
*tiles* of bounded size, and a task compares one tile at a time without materializing pairs as rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from stockwright.operators.components import connected_components
from stockwright.operators.joins import join_lookup
from stockwright.sources.storage import store

_ROWS_PER_BATCH = 50_000
_EDGES_PER_TASK = 2_000_000


def group_by_digest(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per non-null ``digest`` with its ``node``, ``copies`` and minimum ``id``.

    ``extra_cols`` are taken from one arbitrary row of each group. The result is materialized.
    """
    classes = (
        df.dropna(subset="digest")
        .groupBy("digest")
        .agg(
            count("*").alias("copies"),
            F.min("id").alias("id"),
            any_value(struct(*extra_cols)).alias("one"),
        )
    )
    node = monotonically_increasing_id().alias("node")
    return store(classes.select(node, "digest", "copies", "id", "one.*"))


def find_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the minimum node of its connected component.

    ``edges`` (``node``, ``root``) should already be materialized. Each partition first contracts
    its edges into star graphs. Most components are small, so the distributed algorithm is left
    with little more than those that span multiple partitions.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            table = pa.Table.from_batches(batches)
            nodes, endpoints = np.unique(
                np.concatenate(table.columns), return_inverse=True
            )
            roots = nodes[
                find_component_roots(
                    len(nodes), endpoints, np.roll(endpoints, table.num_rows)
                )
            ]
            yield pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)

    coalesced = edges.select("node", "root").coalesce(
        1 + edges.count() // _EDGES_PER_TASK
    )
    return connected_components(
        store(coalesced.mapInArrow(contract_partition, "node long, root long"))
    )


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the minimum node of each node's component. Edges must be given in both directions."""
    roots = np.arange(num_nodes)
    while not np.array_equal(roots[src], roots[dst]):
        np.minimum.at(roots, roots[src], roots[dst])
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
    return roots


def assign_component_ids(classes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each class with ``component_id``, the minimum ``id`` in its connected component."""
    nodes = classes.select("node", "digest", "copies", "id")
    components = store(find_components(edges).join(nodes.select("node", "id"), "node"))
    min_ids = store(components.groupBy("root").agg(F.min("id").alias("smallest")))
    labeled = nodes.join(
        join_lookup(components.drop("id"), min_ids, ["root"]), "node", "left"
    )
    component_id = coalesce("smallest", "id").alias("component_id")
    return labeled.select("node", "digest", "copies", "id", component_id)


def replicate_to_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Replicate ``members`` (``group``, ``node``, ``weight``, ``family``) to their group's tiles.

    Each group is hash-partitioned into blocks of about ``block_weight``. There is one ``tile`` per
    ``block`` and per pair of blocks (``tile_blocks`` is 1 or 2), so each pair of members is assigned
    to one tile. Members of a family are already known to be connected, so the blocks of a large
    group's highest-weight family (its core) are not paired with each other. This avoids quadratic
    cost on large clusters of near duplicates.
    """
    family_weights = members.groupBy("group", "family").agg(
        F.sum("weight").alias("weight")
    )
    group_stats = family_weights.groupBy("group").agg(
        F.sum("weight").alias("total"), F.max(struct("weight", "family")).alias("core")
    )
    layouts = group_stats.filter(col("total") > block_weight).select(
        "group",
        col("core.family").alias("core"),
        ceil((col("total") - col("core.weight")) / block_weight).alias("open_blocks"),
        ceil(col("core.weight") / block_weight).alias("core_blocks"),
    )
    with_layout = join_lookup(members, store(layouts), ["group"], "left")
    with_layout = with_layout.fillna({"open_blocks": 1, "core_blocks": 0}).filter(
        col("open_blocks") > 0
    )

    open_blocks = col("open_blocks")
    core_blocks = col("core_blocks")
    in_core = col("family").eqNullSafe(col("core"))
    node_hash = xxhash64("node")
    block = when(in_core, open_blocks + pmod(node_hash, core_blocks)).otherwise(
        pmod(node_hash, open_blocks)
    )
    target_blocks = sequence(
        lit(0), when(in_core, open_blocks).otherwise(open_blocks + core_blocks) - 1
    )
    replicated = with_layout.select(
        *members.columns, block.alias("block"), explode(target_blocks).alias("to")
    )
    tile = shiftleft(least("block", "to"), 32) + greatest("block", "to")
    tile_blocks = when(col("block") == col("to"), 1).otherwise(2)
    return replicated.withColumns({"tile": tile, "tile_blocks": tile_blocks}).drop("to")


def map_tiles(
    tiled: DataFrame,
    compare: Callable[..., Sequence[np.ndarray]],
    input_cols: Sequence[str],
    output_cols: Sequence[str],
) -> DataFrame:
    """Apply ``compare`` to the ``input_cols`` of each (``group``, ``tile``), sorted by ``node``.

    ``compare`` must return one integer array per name in ``output_cols``. Most tiles have only two
    or three members, so they share Arrow batches to avoid the per-group cost of ``applyInArrow``.
    """

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        results, buffer_size = [], 0
        for _, members in groupby(rows, key=itemgetter(0, 1)):
            results.append(np.array(compare(*list(zip(*members))[2:]), np.int64))
            buffer_size += results[-1].shape[1] + 1
            if buffer_size >= _ROWS_PER_BATCH:
                yield pa.record_batch(list(np.hstack(results)), names=output_cols)
                results, buffer_size = [], 0
        if results:
            yield pa.record_batch(list(np.hstack(results)), names=output_cols)

    partitioned = tiled.repartition("group", "tile").sortWithinPartitions(
        "group", "tile", "node"
    )
    schema = ", ".join(f"`{name}` long" for name in output_cols)
    keys = col("group").alias("_group"), col("tile").alias("_tile")
    return partitioned.select(*keys, *input_cols).mapInArrow(compare_partition, schema)


def compute_block_weight(members: DataFrame, min_weight: int, max_weight: int) -> int:
    """Return the average ``weight`` per shuffle partition, clamped to the given bounds."""
    num_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total_weight = members.agg(F.sum("weight")).first()[0] or 0
    return min(max(total_weight // num_partitions, min_weight), max_weight)
