"""Detect near-duplicate documents with MinHash LSH and exact Jaccard verification.

1. Collapse documents with identical shingle sets into one node.
2. Bucket nodes that match on a band of their fast similarity sketches.
3. Compare sketches within each bucket using a loose threshold. The resulting components are
   *candidate clusters*; only their members' texts are needed again.
4. Verify edges within each cluster on the full shingle sets and return the connected components.

Steps 3 and 4 return spanning forests rather than all pairs. Buckets skewed by shared boilerplate
are pruned with an exact prefix filter; those skewed by true duplicates are linked via anchor nodes.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    asc_nulls_first,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    length,
    lit,
    pmod,
    row_number,
    sequence,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from stockwright.functions.frames import union_by_name
from stockwright.llm import linking, sketches
from stockwright.llm.rows import document_key, unwrap_rows, encode_utf8, wrap_rows
from stockwright.llm.words import limit_arrow_batch_size, iter_text_chunks
from stockwright.operators.joins import join_lookup
from stockwright.operators.ranking import top_n_per_group
from stockwright.sources.storage import store

_NUM_ANCHORS = 16
_SMALL_BUCKET_SIZE = 64


@dataclass(frozen=True)
class MinHashSettings:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Attributes:
        width: words per shingle.
        percent: minimum Jaccard similarity, as a percentage, for two documents to match.
        bands, band_bins: number of bands and bins per band. A pair with similarity s shares no band
            with probability about (1 - s ** band_bins) ** bands: 2e-6 at 0.75, 5e-9 at 0.8.
        crowded: bucket size above which documents that only share boilerplate are pruned.
        block_bytes: minimum and maximum bytes of sketches or texts per block. A task holds two
            blocks at a time.
    """

    width: int = 5
    percent: int = 75
    bands: int = 48
    band_bins: int = 5
    crowded: int = 4096
    block_bytes: tuple[int, int] = (2**16, 2**22)

    def __post_init__(self) -> None:
        if (
            not 0 < self.percent <= 100
            or min(self.width, self.bands, self.band_bins) < 1
        ):
            raise ValueError("percent must be from 1 to 100, and the sizes positive")
        if (1 - (self.percent / 100) ** self.band_bins) ** self.bands > 0.001:
            raise ValueError(
                "these bands miss links at this similarity; take more, shorter bands"
            )

    @property
    def bins(self) -> int:
        return self.bands * self.band_bins

    @property
    def min_agreed(self) -> int:
        """Minimum matching bins: five standard deviations below the mean at the threshold."""
        threshold = self.percent / 100
        return math.floor(
            self.bins * threshold
            - 5 * math.sqrt(self.bins * threshold * (1 - threshold))
        )


def find_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Text is tokenized on ASCII whitespace with A-Z lowercased, and shingles are compared by 64-bit
    hash. Text shorter than the shingle width yields one shingle. Null or blank text yields none and
    never matches. ``component_id`` is the minimum ID in the row's connected component, and ``kept``
    is true when it equals the row's own ID. Rows with null IDs match normally, but non-null IDs
    take precedence as ``component_id``. Duplicate input rows are all returned.
    """
    labeled = _label_components(docs, settings).select(
        "document.doc_id", "n_shingles", "component_id"
    )
    return labeled.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return the ``kept`` rows of ``docs`` unchanged, deduplicated by ID and text."""
    is_kept = col("document.doc_id").eqNullSafe(col("component_id"))
    kept_counts = (
        _label_components(docs, settings)
        .groupBy("document")
        .agg(count_if(is_kept).alias("kept_rows"))
    )
    duplicate_keys = store(kept_counts.filter(col("kept_rows") != 1))
    keyed = wrap_rows(docs, document=document_key())
    result = join_lookup(
        keyed, duplicate_keys.select("document"), ["document"], "left_anti"
    )
    repeated_kept_keys = duplicate_keys.filter(col("kept_rows") > 1).select("document")
    if not repeated_kept_keys.isEmpty():
        deduplicated = join_lookup(
            keyed, repeated_kept_keys, ["document"], "left_semi"
        ).dropDuplicates(["document"])
        result = result.unionByName(deduplicated)
    return unwrap_rows(result)


def _label_components(docs: DataFrame, settings: MinHashSettings) -> DataFrame:
    texts = docs.select(
        document_key().alias("document"), encode_utf8("text").alias("text")
    )
    doc_sketches = store(_compute_sketches(texts, settings)).withColumn(
        "id", col("document.doc_id")
    )
    classes = linking.group_by_digest(doc_sketches, "document", "sketch")

    def with_texts(nodes: DataFrame) -> DataFrame:
        doc_keys = store(nodes.join(classes.select("node", "document"), "node"))
        return (
            join_lookup(texts, doc_keys, ["document"])
            .dropDuplicates(["node"])
            .drop("document")
        )

    buckets = _build_candidate_buckets(classes, with_texts, settings)
    bucket_sketches = buckets.join(
        classes.select("node", col("sketch").alias("payload")), "node"
    )
    compare_sketches = partial(sketches.roots_by_sketch, min_agreed=settings.min_agreed)
    candidate_clusters = linking.find_components(
        _link_groups(bucket_sketches, compare_sketches, settings)
    )

    members = with_texts(candidate_clusters).withColumnsRenamed(
        {"root": "group", "text": "payload"}
    )
    compare_texts = partial(
        sketches.roots_by_text, width=settings.width, percent=settings.percent
    )
    components = linking.assign_component_ids(
        classes, _link_groups(members, compare_texts, settings)
    )

    is_own_representative = (col("copies") == 1) & col("id").eqNullSafe(
        col("component_id")
    )
    component_lookup = store(
        components.filter(~is_own_representative).select("digest", "component_id")
    )
    labeled = join_lookup(
        doc_sketches.drop("sketch"), component_lookup, ["digest"], "left"
    )
    return labeled.withColumn("component_id", coalesce("component_id", "id"))


def _compute_sketches(texts: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Compute each document's ``n_shingles``, shingle set ``digest`` (null if empty) and ``sketch``."""

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, text_chunk in iter_text_chunks(batches):
            shingle_sets = sketches.compute_shingle_sets(text_chunk, settings.width)
            digests = [
                hashlib.sha1(hashes).digest()[:16] if len(hashes) else None
                for hashes in shingle_sets
            ]
            sketch_matrix = sketches.compute_similarity_sketches(
                shingle_sets, settings.bins
            )
            columns = {
                "document": batch["document"],
                "n_shingles": pa.array(
                    [len(hashes) for hashes in shingle_sets], pa.int64()
                ),
                "digest": pa.array(digests, pa.binary()),
                "sketch": pa.array(
                    [row.tobytes() for row in sketch_matrix], pa.binary()
                ),
            }
            yield pa.record_batch(columns)

    sketch_fields = StructType.fromDDL("n_shingles long, digest binary, sketch binary")
    schema = StructType([texts.schema["document"], *sketch_fields])
    return limit_arrow_batch_size(texts).mapInArrow(sketch_partition, schema)


def _build_candidate_buckets(
    classes: DataFrame,
    with_texts: Callable[[DataFrame], DataFrame],
    settings: MinHashSettings,
) -> DataFrame:
    """Return (``group``, ``node``) rows for each distinct bucket with at least two members."""
    band_bytes = 2 * settings.band_bins
    band_starts = sequence(lit(1), lit(2 * settings.bins), lit(band_bytes))
    bands = classes.select("node", "sketch", explode(band_starts).alias("start"))
    band_key = xxhash64("start", substring("sketch", col("start"), band_bytes))
    members = _find_shared_keys(bands.select("node", band_key.alias("key")), settings)

    skewed_members = members.filter("is_crowded")
    if not skewed_members.isEmpty():
        prefixes = _select_prefix_shingles(
            with_texts(skewed_members.select("node").distinct()), settings
        )
        is_common = col("size") > settings.crowded
        unpruned_members = skewed_members.join(
            prefixes.filter(is_common), "node", "left_semi"
        )
        by_rare_shingle = _find_shared_keys(
            prefixes.filter(~is_common).drop("size"), settings
        )
        members = union_by_name(
            [members.filter("NOT is_crowded"), unpruned_members, by_rare_shingle]
        )
    return members.select("group", "node")


def _find_shared_keys(node_keys: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Return ``node``, ``group`` and ``is_crowded`` for nodes that share a ``key``.

    Near duplicates share many keys. To avoid shuffling their sketches once per key, small buckets
    with the same minimum node are merged into one group, as are large buckets with identical members.
    """
    size = count("*")
    group = when(size <= _SMALL_BUCKET_SIZE, F.min("node")).otherwise(
        bit_xor(xxhash64("node"))
    )
    buckets = node_keys.groupBy("key").agg(size.alias("size"), group.alias("group"))
    members = join_lookup(node_keys, store(buckets.filter(col("size") > 1)), ["key"])
    is_crowded = (col("size") > settings.crowded).alias("is_crowded")
    return store(members.select("node", "group", is_crowded).distinct())


def _select_prefix_shingles(texts: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Return each ``node``'s rarest shingles (``key``) and their document frequency (``size``).

    A prefix has one more shingle than a matching document can be missing, so matching documents
    always share a prefix shingle (Bayardo et al., 2007). If that shingle is rare, it serves as their
    bucket key. Otherwise, both are mostly boilerplate and must remain in the skewed bucket.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, text_chunk in iter_text_chunks(batches):
            shingle_sets = sketches.compute_shingle_sets(text_chunk, settings.width)
            node_ids = np.repeat(
                batch["node"].to_numpy(), [len(hashes) for hashes in shingle_sets]
            )
            yield pa.record_batch(
                {"node": node_ids, "key": np.concatenate(shingle_sets).view(np.int64)}
            )

    shingles = store(
        texts.select("node", "text").mapInArrow(explode_shingles, "node long, key long")
    )
    doc_frequencies = (
        shingles.groupBy("key").agg(count("*").alias("size")).filter(col("size") > 1)
    )
    node_window = Window.partitionBy("node")
    ranked = join_lookup(shingles, store(doc_frequencies), ["key"], "left").withColumns(
        {
            "rank": row_number().over(
                node_window.orderBy(asc_nulls_first("size"), "key")
            ),
            "spare": floor(
                count("*").over(node_window) * (100 - settings.percent) / 100
            ),
        }
    )
    prefixes = ranked.filter(col("rank") <= col("spare") + 1)
    return store(prefixes.select("node", "key", "size").dropna())


def _link_groups(
    members: DataFrame, find_roots: Callable[..., np.ndarray], settings: MinHashSettings
) -> DataFrame:
    """Return edges with the same connectivity as an all-pairs comparison within each group.

    ``members`` has columns ``group``, ``node`` and ``payload``. Most groups fit in one block and
    need a single pass. For larger groups, a few anchor nodes are replicated to every block, and
    nodes connected to an anchor join its ``family``. A second pass then pairs the blocks into tiles
    to find the edges that the anchors missed.
    """
    members = store(members.withColumn("weight", length("payload").cast("long")))
    block_bytes = linking.compute_block_weight(members, *settings.block_bytes)

    def compare_tile(groups, nodes, families, payloads):
        nodes = np.array(nodes)
        roots = nodes[find_roots(payloads, np.array(families))]
        return np.array([groups, nodes, roots])[:, nodes != roots]

    def find_edges(tiled: DataFrame) -> DataFrame:
        input_cols = ["group", "node", "family", "payload"]
        return store(
            linking.map_tiles(
                tiled, compare_tile, input_cols, ["group", "node", "root"]
            )
        )

    block_counts = members.groupBy("group").agg(
        ceil(F.sum("weight") / block_bytes).alias("blocks")
    )
    large_groups = store(block_counts.filter(col("blocks") > 2))
    salted = join_lookup(members, large_groups, ["group"], "left")
    salted = salted.withColumn(
        "tile", pmod(xxhash64("node"), coalesce("blocks", lit(1)))
    )
    large_group_members = salted.filter(col("blocks").isNotNull())
    anchors = top_n_per_group(
        large_group_members, ["group"], ["node"], _NUM_ANCHORS
    ).drop("position")
    other_tiles = array_remove(sequence(lit(0), col("blocks") - 1), col("tile"))
    first_pass_tiles = salted.unionByName(
        anchors.withColumn("tile", explode(other_tiles))
    )
    edges = find_edges(first_pass_tiles.withColumn("family", col("node")))
    if not large_groups.isEmpty():
        clustered = join_lookup(large_group_members, edges, ["group", "node"], "left")
        clustered = clustered.select(
            *members.columns, coalesce("root", "node").alias("family")
        )
        edges = edges.union(
            find_edges(linking.replicate_to_tiles(clustered, block_bytes))
        )
    return edges
