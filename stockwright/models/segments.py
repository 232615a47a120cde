"""Segment stores with k-means on the category mix of their orders."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    collect_set,
    get,
    lit,
    map_from_entries,
    sort_array,
    sqrt,
    struct,
    transform,
    try_element_at,
    zip_with,
)

from stockwright.functions.quantities import zero_if_null
from stockwright.operators.joins import join_lookup
from stockwright.session import run_concurrently
from stockwright.sources.storage import materialize

# k-means can converge to a poor local optimum, so keep the best of several restarts.
_NUM_RESTARTS = 8


def build_store_profiles(
    lines: DataFrame, products: DataFrame, min_lines: int
) -> DataFrame:
    """Compute line shares by category for stores with at least ``min_lines`` known-SKU lines."""
    lines_by_category = map_from_entries(collect_list(struct("category", "count")))
    stores = (
        join_lookup(lines, products.select("sku", "category"), ["sku"])
        .filter(col("store_id").isNotNull())
        .groupBy("store_id", "category")
        .count()
        .groupBy("store_id")
        .agg(F.sum("count").alias("line_count"), lines_by_category.alias("lines"))
        .filter(col("line_count") >= min_lines)
        .withColumn(
            "categories", products.agg(sort_array(collect_set("category"))).scalar()
        )
    )
    shares = transform(
        "categories",
        lambda category: zero_if_null(try_element_at("lines", category))
        / col("line_count"),
    )
    return stores.select("store_id", "line_count", shares.alias("profile"))


def segment(profiles: DataFrame, num_segments: int) -> DataFrame:
    """Assign each store a zero-based ``segment`` and compute its ``distance`` to the centroid."""
    features = materialize(profiles).withColumn(
        "features", array_to_vector(col("profile"))
    )
    if features.isEmpty():
        assignments = features.withColumn("segment", lit(0))
        centroids = [[0.0]]
    else:
        model = _fit_best_kmeans(features, num_segments)
        assignments = model.transform(features)
        centroids = [c.tolist() for c in model.clusterCenters()]
    centroid = get(lit(centroids), "segment")
    squared_diffs = zip_with(
        "profile", centroid, lambda share, mean_share: (share - mean_share) ** 2
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return assignments.select(
        "store_id", "line_count", "segment", distance.alias("distance")
    )


def _fit_best_kmeans(features: DataFrame, num_segments: int) -> KMeansModel:
    # Run to full convergence so that each centroid equals the mean of its segment.
    params = {
        "k": num_segments,
        "tol": 1e-9,
        "maxIter": 500,
        "predictionCol": "segment",
    }
    fit_jobs = (
        partial(KMeans(seed=seed, **params).fit, features)
        for seed in range(_NUM_RESTARTS)
    )
    return min(
        run_concurrently(features.sparkSession, *fit_jobs),
        key=lambda model: model.summary.trainingCost,
    )
