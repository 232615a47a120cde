"""Build shingle sets and similarity sketches, and use either to cluster texts within one tile.

The sketch follows Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (FOCS 2017).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

from stockwright.llm.words import (
    WHITESPACE_TRANSLATION,
    TokenizedTexts,
    hash_ngrams,
    mix64,
)

# The high bits of a sketch value store its round, so earlier rounds always have smaller values.
_ROUND_SHIFT = 48
_EMPTY_BIN = np.iinfo(np.uint64).max


def compute_shingle_sets(texts: Sequence[bytes], width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    A non-empty text with fewer than ``width`` words is a single shingle.
    """
    tokens = TokenizedTexts.split(texts, WHITESPACE_TRANSLATION)
    token_hashes = tokens.hashes()
    ngram_hashes = hash_ngrams(token_hashes, width)
    return [
        (
            _deduplicate_hashes(ngram_hashes[start : end - width + 1])
            if end - start >= width
            else hash_ngrams(token_hashes[start:end], max(end - start, 1))
        )
        for start, end in zip(tokens.offsets[:-1].tolist(), tokens.offsets[1:].tolist())
    ]


def compute_similarity_sketches(
    shingle_sets: Sequence[np.ndarray], num_bins: int
) -> np.ndarray:
    """Return ``num_bins`` 16-bit values per set. The match rate estimates Jaccard similarity.

    In each of ``num_bins`` rounds, every element is hashed to a bin and a value, and a bin keeps
    the minimum from the first round that hits it. Another ``num_bins`` rounds assign all elements
    to each bin in turn, so every bin of a non-empty set is filled. A set is skipped once its sketch
    is full, which makes the cost O(size + bins log bins) instead of O(size * bins).
    """
    sketches = np.full((len(shingle_sets), num_bins), _EMPTY_BIN)
    elements = np.concatenate(shingle_sets)
    set_ids = np.repeat(
        np.arange(len(shingle_sets)), [len(shingles) for shingles in shingle_sets]
    )
    next_round = 0
    while len(elements):
        # Only a few small sets remain after the first rounds, so run rounds in growing batches.
        rounds = np.arange(
            next_round,
            min(next_round + 1 + next_round // 2, 2 * num_bins),
            dtype=np.uint64,
        )[:, None]
        hashes = mix64(elements ^ mix64(rounds + 1))
        bin_indices = np.where(
            rounds < num_bins, (hashes >> 32) * num_bins >> 32, rounds - num_bins
        )
        values = rounds << _ROUND_SHIFT | hashes & 0xFFFFFFFF
        flat_indices = set_ids * num_bins + bin_indices.astype(np.int64)
        np.minimum.at(sketches.reshape(-1), flat_indices.ravel(), values.ravel())
        has_empty_bins = (sketches == _EMPTY_BIN).any(axis=1)[set_ids]
        elements = elements[has_empty_bins]
        set_ids = set_ids[has_empty_bins]
        next_round = next_round + len(rounds)
    return sketches.astype("<u2")


def roots_by_sketch(
    sketches: Sequence[bytes], families: np.ndarray, min_agreed: int
) -> np.ndarray:
    """Run :func:`_find_roots`, linking sketches that match in at least ``min_agreed`` bins."""
    values = np.frombuffer(b"".join(sketches), "<u2").reshape(len(sketches), -1)

    def is_linked(node: int, candidates: np.ndarray) -> np.ndarray:
        return (values[candidates] == values[node]).sum(
            axis=1, dtype=np.uint16
        ) >= min_agreed

    return _find_roots(families, is_linked)


def roots_by_text(
    texts: Sequence[bytes], families: np.ndarray, width: int, percent: int
) -> np.ndarray:
    """Run :func:`_find_roots`, linking texts with exact Jaccard similarity of at least ``percent``."""
    shingle_sets = compute_shingle_sets(texts, width)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    _, shingle_ids, doc_freqs = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    # A shingle unique to one text is in no intersection, so shared counts bound every overlap.
    shared_ids = [
        ids[doc_freqs[ids] > 1] for ids in np.split(shingle_ids, np.cumsum(sizes)[:-1])
    ]
    shared_sizes = np.array([len(ids) for ids in shared_ids])
    shingle_mask = np.zeros(len(doc_freqs), bool)

    def is_linked(node: int, candidates: np.ndarray) -> np.ndarray:
        min_overlaps = -(
            -percent * (sizes[node] + sizes[candidates]) // (100 + percent)
        )
        linked = (
            np.minimum(shared_sizes[node], shared_sizes[candidates]) >= min_overlaps
        )
        if linked.any():
            shingle_mask[shared_ids[node]] = True
            in_intersection = shingle_mask[
                np.concatenate(
                    [shared_ids[candidate] for candidate in candidates[linked]]
                )
            ]
            shingle_mask[shared_ids[node]] = False
            lengths = shared_sizes[candidates[linked]]
            overlaps = np.add.reduceat(
                in_intersection, np.cumsum(lengths) - lengths, dtype=np.int64
            )
            linked[linked] = overlaps >= min_overlaps[linked]
        return linked

    return _find_roots(families, is_linked)


def _find_roots(
    families: np.ndarray, is_linked: Callable[[int, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return the lowest node index in each node's connected component.

    A node is compared only with unvisited nodes, so n near duplicates take n comparisons.
    Nodes with the same ``families`` value are linked elsewhere and are not compared.
    """
    roots = np.arange(len(families))
    unvisited = roots.copy()
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            node = frontier.pop()
            candidates = unvisited[families[unvisited] != families[node]]
            neighbors = candidates[is_linked(node, candidates)]
            if len(neighbors):
                roots[neighbors] = root
                frontier.extend(neighbors)
                unvisited = unvisited[roots[unvisited] != root]
    return roots


def _deduplicate_hashes(hashes: np.ndarray) -> np.ndarray:
    sorted_hashes = np.sort(hashes)
    return sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]
