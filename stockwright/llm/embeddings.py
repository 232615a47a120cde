"""Find near-duplicate vectors using a pivot-permutation index.

See Chavez et al. (2008) and Tellez et al. (2013).

Each vector is represented by its ranked nearest pivots and added to each pivot's inverted list.
Two vectors are candidates if they share enough pivots, and are linked if their double-precision
cosine similarity meets the threshold. A pair appears in every list it shares, but is only counted
in the one whose pivot ranks first for the lower node id. Oversized lists are split by their
members' other pivots, since a candidate pair must share one of those too.

Identical vectors collapse into one node. By the triangle inequality, vectors within half the
threshold angle of a pivot form a clique (a ``family``), so their links are counted without
pairwise comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    lit,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from stockwright.llm import linking
from stockwright.operators.joins import join_lookup
from stockwright.sources.storage import store

_INDEXED_VECTOR_SCHEMA = (
    "node long, copies long, space long, family long, pivots array<int>, vector binary"
)


@dataclass(frozen=True)
class PivotSettings:
    """Similarity threshold and index parameters for near-duplicate detection.

    Attributes:
        threshold: minimum cosine similarity for two vectors to be linked.
        nearest: number of nearest pivots used to represent a vector.
        min_shared: minimum number of pivots two vectors must share to be compared.
        max_pivots: maximum size of the sample used to fit the pivots. The sample size is four
            times the square root of the number of distinct vectors, capped at this value.
        block_rows: minimum and maximum vectors per block of a long list; a task holds two blocks.
        split_rows: lists longer than this are split by a second pivot. Does not affect results.
    """

    threshold: float = 0.98
    nearest: int = 8
    min_shared: int = 2
    max_pivots: int = 8192
    block_rows: tuple[int, int] = (128, 2048)
    split_rows: int = 32_768

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or not 2 <= self.min_shared <= self.nearest:
            raise ValueError(
                "threshold must be in (0, 1], and min_shared from 2 to nearest"
            )


def find_near_duplicate_vectors(
    vectors: DataFrame,
    within: Column | None = None,
    settings: PivotSettings = PivotSettings(),
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vectors``.

    Rows are compared only if they have the same ``embedding`` length and the same non-null
    ``within`` value. Null vectors, zero vectors and vectors with a null or non-finite element are
    never linked. ``n_links`` counts the other directly linked rows, including exact duplicates.
    ``component_id`` is the smallest id in the connected component, with nulls ordered last, and
    ``kept`` is true if it equals the row's id. There are no false positives; use
    :func:`measure_recall` to estimate recall.
    """
    hashed_rows, distinct_vectors = _group_exact_duplicates(vectors, within)
    indexed_vectors = store(
        _assign_pivots(
            distinct_vectors, _fit_pivots(distinct_vectors, settings), settings
        )
    )
    postings = _build_inverted_lists(indexed_vectors, settings)
    tiles = linking.replicate_to_tiles(
        postings, linking.compute_block_weight(postings, *settings.block_rows)
    )
    input_cols = [
        "tile_blocks",
        "block",
        "heading",
        "node",
        "copies",
        "family",
        "pivots",
        "vector",
    ]
    compare = partial(_compare_tile, settings=settings)
    tile_edges = linking.map_tiles(
        tiles, compare, input_cols, ["node", "root", "links"]
    )
    edges = store(tile_edges.unionByName(_build_family_edges(indexed_vectors)))

    link_counts = edges.groupBy("node").agg(F.sum("links").alias("links"))
    components = linking.assign_component_ids(distinct_vectors, edges)
    n_links = coalesce("links", lit(0)) + col("copies") - 1
    linked_nodes = components.join(link_counts, "node", "left").withColumn(
        "n_links", n_links
    )
    linked_nodes = store(
        linked_nodes.filter(col("n_links") > 0).select(
            "digest", "n_links", "component_id"
        )
    )
    component_id = coalesce("component_id", "id")
    return join_lookup(
        hashed_rows.select("id", "digest"), linked_nodes, ["digest"], "left"
    ).select(
        col("id").alias("vec_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        col("id").eqNullSafe(component_id).alias("kept"),
    )


def measure_recall(
    vectors: DataFrame,
    results: DataFrame,
    within: Column | None = None,
    settings: PivotSettings = PivotSettings(),
    every: int = 50,
) -> float:
    """Compute the link recall of ``results`` on query rows whose id is a multiple of ``every``.

    Ground truth comes from a blockwise brute-force comparison of the queries against all rows.
    Returns 1 if there are no true links.
    """
    hashed_rows, distinct_vectors = _group_exact_duplicates(vectors, within)
    queries = (
        hashed_rows.filter(col("id") % every == 0)
        .groupBy("digest")
        .agg(count("*").alias("asked"))
    )
    members = distinct_vectors.join(queries, "digest", "left").fillna({"asked": 0})
    # Put all non-query rows in one family so that their blocks are not paired with each other.
    family = when(col("asked") > 0, col("node")).otherwise(-1)
    members = members.withColumns(
        {"group": col("space"), "weight": lit(1), "family": family}
    )

    def count_links(tile_blocks, blocks, nodes, copies, query_counts, embeddings):
        left, right, pair_mask = _pairs_in_tile(
            tile_blocks[0], np.array(blocks), np.array(nodes)
        )
        unit_vectors = _normalize_rows(np.array(embeddings))
        copies = np.array(copies)
        query_counts = np.array(query_counts)
        is_linked = pair_mask & (
            unit_vectors[left] @ unit_vectors[right].T >= settings.threshold
        )
        return [
            [
                query_counts[left] @ is_linked @ copies[right]
                + copies[left] @ is_linked @ query_counts[right]
            ]
        ]

    tiles = linking.replicate_to_tiles(members, settings.block_rows[1])
    input_cols = ["tile_blocks", "block", "node", "copies", "asked", "embedding"]
    cross_node_links = linking.map_tiles(tiles, count_links, input_cols, ["links"])
    exact_duplicate_links = members.select(col("asked") * (col("copies") - 1))
    true_links = (
        cross_node_links.union(exact_duplicate_links).agg(F.sum("links")).first()[0]
    )
    found_links = (
        results.filter(col("vec_id") % every == 0).agg(F.sum("n_links")).first()[0]
    )
    return (found_links or 0) / true_links if true_links else 1.0


def _group_exact_duplicates(
    vectors: DataFrame, within: Column | None
) -> tuple[DataFrame, DataFrame]:
    """Return all rows with a ``digest`` (null if invalid) and their exact-duplicate groups.

    Each group has a ``space`` key that identifies which vectors it can be compared with.
    """
    embedding = col("embedding")
    scope = lit(0) if within is None else within
    is_valid = (
        scope.isNotNull()
        & forall(embedding, lambda x: F.abs(x) < math.inf)
        & exists(embedding, lambda x: x != 0)
    )
    digest = struct(
        *(xxhash64(lit(salt), scope, embedding).alias(salt) for salt in "ab")
    )
    hashed_rows = vectors.select(
        col("vec_id").alias("id"),
        when(is_valid, digest).alias("digest"),
        xxhash64(scope, size(embedding)).alias("space"),
        embedding,
    )
    return hashed_rows, linking.group_by_digest(hashed_rows, "space", "embedding")


def _fit_pivots(distinct_vectors: DataFrame, settings: PivotSettings) -> np.ndarray:
    """Fit unit-length pivots from a bounded sample, averaging nearby vectors into one pivot.

    If a cluster of near duplicates contained several pivots, its members would rank them
    inconsistently.
    """
    sample_size = min(
        math.ceil(4 * math.sqrt(distinct_vectors.count())), settings.max_pivots
    )
    sample = (
        distinct_vectors.orderBy("digest")
        .limit(sample_size)
        .select("embedding")
        .toArrow()["embedding"]
    )
    sample = [vector.values.to_numpy() for vector in sample]
    if not sample:
        return np.ones((1, 1))
    unit_vectors = _project_to_pivot_space(
        sample, int(np.median([len(vector) for vector in sample]))
    )
    merge_threshold = (
        math.cos(min(3 * math.acos(settings.threshold), math.pi / 3)) - 1e-9
    )
    adjacency_rows = (
        row
        for chunk in np.array_split(unit_vectors, 32)
        for row in chunk @ unit_vectors.T >= merge_threshold
    )
    pivots = []
    is_unassigned = np.ones(len(unit_vectors), bool)
    for index, is_close in enumerate(adjacency_rows):
        if is_unassigned[index]:
            pivots.append(unit_vectors[is_close & is_unassigned].sum(axis=0))
            is_unassigned &= ~is_close
    return _normalize_rows(np.array(pivots))


def _assign_pivots(
    distinct_vectors: DataFrame, pivots: np.ndarray, settings: PivotSettings
) -> DataFrame:
    """Assign each distinct vector its ranked nearest ``pivots`` and its ``family``.

    Vectors in the same pivot's clique share a negative family id; all others use their node id.
    """
    broadcast_pivots = distinct_vectors.sparkSession.sparkContext.broadcast(pivots)
    n_nearest = min(settings.nearest, len(pivots))
    half_angle_cosine = math.cos(math.acos(settings.threshold) / 2) + 1e-9

    def index_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        vectors = [vector.values.to_numpy() for vector in batch["embedding"]]
        pivot_dim = broadcast_pivots.value.shape[1]
        cosines = _project_to_pivot_space(vectors, pivot_dim) @ broadcast_pivots.value.T
        nearest_pivots = np.argpartition(-cosines, n_nearest - 1)[:, :n_nearest]
        ranking = np.argsort(-np.take_along_axis(cosines, nearest_pivots, axis=1))
        ranked_pivots = np.take_along_axis(nearest_pivots, ranking, axis=1)
        fits_pivot_dim = np.array([len(vector) <= pivot_dim for vector in vectors])
        is_close = fits_pivot_dim & (cosines.max(axis=1) >= half_angle_cosine)
        new_columns = {
            "family": np.where(
                is_close, -1 - ranked_pivots[:, 0], batch["node"].to_numpy()
            ),
            "pivots": pa.array(ranked_pivots.tolist(), pa.list_(pa.int32())),
            "vector": [vector.astype(np.float64).tobytes() for vector in vectors],
        }
        return pa.record_batch(
            {name: batch[name] for name in ("node", "copies", "space")} | new_columns
        )

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_size = settings.block_rows[0]
        for batch in batches:
            yield from (
                index_batch(batch.slice(offset, chunk_size))
                for offset in range(0, batch.num_rows, chunk_size)
            )

    return distinct_vectors.select("node", "copies", "space", "embedding").mapInArrow(
        index_partition, _INDEXED_VECTOR_SCHEMA
    )


def _build_inverted_lists(
    indexed_vectors: DataFrame, settings: PivotSettings
) -> DataFrame:
    """Emit one row per vector and inverted list (``group``); ``heading`` is its 1 or 2 pivots."""
    postings = indexed_vectors.withColumn("pivot", explode("pivots"))
    list_lengths = postings.groupBy("space", "pivot").agg(count("*").alias("length"))
    oversized_lists = store(list_lengths.filter(col("length") > settings.split_rows))
    other_pivots = array_remove("pivots", col("pivot"))
    pivot_pairs = transform(other_pivots, lambda other: array("pivot", other))
    should_split = col("length").isNotNull() & (size("pivots") > 1)
    list_keys = when(should_split, pivot_pairs).otherwise(array(array("pivot")))
    postings = join_lookup(postings, oversized_lists, ["space", "pivot"], "left")
    postings = postings.withColumn("heading", explode(list_keys))
    return postings.withColumns({"group": struct("space", "heading"), "weight": lit(1)})


def _build_family_edges(indexed_vectors: DataFrame) -> DataFrame:
    """Derive the links within each pivot's clique from row counts, without comparing vectors."""
    members = indexed_vectors.filter(col("family") < 0).select(
        "space", "family", "node", "copies"
    )
    family_stats = members.groupBy("space", "family").agg(
        F.min("node").alias("root"), F.sum("copies").alias("rows")
    )
    members_with_stats = join_lookup(members, store(family_stats), ["space", "family"])
    return members_with_stats.select(
        "node", "root", (col("rows") - col("copies")).alias("links")
    )


def _compare_tile(
    tile_blocks, blocks, headings, nodes, copies, families, orders, vectors, *, settings
) -> np.ndarray:
    """Return each linked node in a tile with its local component root and linked row count."""
    nodes, copies, families, orders = map(np.array, (nodes, copies, families, orders))
    left, right, is_linked = _pairs_in_tile(tile_blocks[0], np.array(blocks), nodes)
    shared_counts, is_first_for_left = _shared_pivots(
        orders[left], orders[right], headings[0]
    )
    is_first_for_right = _shared_pivots(orders[right], orders[left], headings[0])[1].T
    is_linked &= shared_counts >= min(settings.min_shared, orders.shape[1])
    is_linked &= np.where(
        nodes[left, None] < nodes[right], is_first_for_left, is_first_for_right
    )
    is_linked &= families[left, None] != families[right]
    if is_linked.any():
        matrix = np.frombuffer(b"".join(vectors)).reshape(len(nodes), -1)
        unit_vectors = _normalize_rows(matrix.astype(np.float64))
        is_linked &= unit_vectors[left] @ unit_vectors[right].T >= settings.threshold
    left_indices, right_indices = np.nonzero(is_linked)
    src = np.concatenate([left[left_indices], right[right_indices]])
    dst = np.roll(src, len(left_indices))
    link_counts = np.zeros(len(nodes), np.int64)
    np.add.at(link_counts, src, copies[dst])
    roots = nodes[linking.find_component_roots(len(nodes), src, dst)]
    return np.array([nodes, roots, link_counts])[:, link_counts > 0]


def _pairs_in_tile(
    tile_blocks: int, blocks: np.ndarray, nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a tile's left and right row indices and a mask of the pairs it should compare."""
    if tile_blocks == 1:
        indices = np.arange(len(nodes))
        return indices, indices, nodes[:, None] < nodes
    left = np.flatnonzero(blocks == blocks[0])
    right = np.flatnonzero(blocks != blocks[0])
    return left, right, np.ones((len(left), len(right)), bool)


def _shared_pivots(
    left: np.ndarray, right: np.ndarray, list_key: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Count each pair's shared pivots and check if ``left`` ranks ``list_key`` first among them."""
    has_pivot = np.zeros(
        (max(left.max(initial=0), right.max(initial=0)) + 1, len(right)), np.uint8
    )
    has_pivot[right, np.arange(len(right))[:, None]] = 1
    hits = has_pivot[left]
    is_first = np.ones((len(left), len(right)), bool)
    for rank, pivot in enumerate(list_key):
        is_before = np.cumsum(left == pivot, axis=1) == 0
        is_first &= (hits * is_before[:, :, None]).sum(axis=1, dtype=np.uint8) == rank
    return hits.sum(axis=1, dtype=np.uint8), is_first


def _project_to_pivot_space(vectors: Sequence[np.ndarray], dim: int) -> np.ndarray:
    """Project vectors to unit vectors of dimension ``dim``.

    Shorter vectors are zero-padded; longer ones have their elements summed by index modulo ``dim``.
    """
    scaled = (vector.astype(np.float64) / np.abs(vector).max() for vector in vectors)
    return _normalize_rows(
        np.array([np.bincount(np.arange(len(v)) % dim, v, dim) for v in scaled])
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, scaling first to avoid overflow or underflow when squaring."""
    epsilon = np.finfo(np.float64).smallest_subnormal
    scaled = matrix / np.maximum(np.abs(matrix).max(axis=1, keepdims=True), epsilon)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), epsilon)
