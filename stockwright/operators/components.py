"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from stockwright.operators.joins import join_lookup
from stockwright.sources.storage import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest node in its component.

    Each step connects neighbours to their local minimum, so long chains converge in a roughly
    logarithmic number of steps and the edge count never grows. Minima are computed by aggregation,
    and the root of a large component is joined as a hot key, so no task collects a whole component.
    """
    endpoints = edge_list.columns
    edges = edge_list.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
    )
    edges = edges.filter(col("node") != col("root"))
    while not _is_forest_of_stars(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.unionByName(edges.select(col("root").alias("node"), "root").distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
    joined = join_lookup(edges, materialize(min_neighbours), ["root"], "left")
    return joined.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    source_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return (
        edges.join(min_neighbours, "node")
        .select(source_node, "lowest")
        .toDF("node", "root")
        .distinct()
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node has at most one root and no root points to another node."""
    nodes_and_roots = edges.select("node").union(edges.select("root").distinct())
    return nodes_and_roots.groupBy("node").count().filter(col("count") > 1).isEmpty()
