"""Detect license texts and notices in documents.

Templates and documents are reduced to winnowed fingerprints of their word trigrams (Schleimer,
Wilkerson and Aiken, 2003). A hit in the templates' inverted index gives a candidate position in
the document, and a banded local alignment around that position measures template coverage.
The scan runs in a single pass without a shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from stockwright.llm.license_texts import TEMPLATES
from stockwright.llm.rows import unwrap_rows, encode_utf8, wrap_rows
from stockwright.llm.words import (
    PUNCTUATION_TRANSLATION,
    TokenizedTexts,
    hash_ngrams,
    limit_arrow_batch_size,
    iter_text_chunks,
)

MATCH_SCHEMA = (
    "license string, coverage double, matched_words int, start long, end long"
)
MAX_TEMPLATE_BYTES = 8 * 2**20

_NGRAM_SIZE = 3
# A run of _NGRAM_SIZE + _WINNOW_WINDOW - 1 words shared with a template guarantees a hit.
_WINNOW_WINDOW = 2
_BAND_MARGIN = 16
_MATCH_SCORE, _MISS_COST = 2, 1


class Alignment(NamedTuple):
    """An alignment of ``matched`` template words within the document word range ``[first, end)``."""

    score: int
    matched: int
    first: int
    end: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Scan for the (license, text) ``templates`` and add a ``matches`` column, sorted by position.

    Each match follows ``MATCH_SCHEMA``. ``coverage`` is the fraction of template words that align,
    ignoring case, punctuation and line breaks. ``start`` and ``end`` are zero-based character
    offsets into ``text``, with ``end`` exclusive. Overlapping matches are resolved by alignment
    score, then coverage, then template order. Null and empty texts have no matches. Every input
    row is returned once, and an existing ``matches`` column is replaced.
    """
    if sum(len(text.encode()) for _, text in templates) > MAX_TEMPLATE_BYTES:
        raise ValueError(
            f"every task holds the templates; give at most {MAX_TEMPLATE_BYTES} bytes"
        )
    index = TemplateIndex(templates, min_coverage)
    matches_type = ArrayType(StructType.fromDDL(MATCH_SCHEMA))
    arrow_type = to_arrow_type(matches_type)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_chunks(batches):
            yield batch.append_column(
                "matches", pa.array(index.scan(texts), arrow_type)
            )

    wrapped = limit_arrow_batch_size(wrap_rows(docs, text=encode_utf8("text")))
    scanned = wrapped.mapInArrow(
        scan_partition, StructType([wrapped.schema["row"]]).add("matches", matches_type)
    )
    return unwrap_rows(scanned, "matches")


class TemplateIndex:
    """Inverted index from fingerprints to (template index, word offset) postings."""

    def __init__(
        self, templates: Sequence[tuple[str, str]], min_coverage: float
    ) -> None:
        self._names = [name for name, _ in templates]
        self._min_coverage = min_coverage
        self._words = [
            TokenizedTexts.split([t.encode()], PUNCTUATION_TRANSLATION).hashes()
            for _, t in templates
        ]
        postings, unwinnowed = defaultdict(list), set()
        for template_idx, words in enumerate(self._words):
            ngrams = hash_ngrams(words, _NGRAM_SIZE)
            if not len(ngrams):
                raise ValueError(
                    f"a template of {self._names[template_idx]} has under three words"
                )
            # Winnowing a document can miss templates shorter than one window, so exempt them.
            if is_short := len(ngrams) < _WINNOW_WINDOW:
                unwinnowed.update(ngrams.tolist())
            for position in np.flatnonzero(winnow(ngrams) | is_short).tolist():
                postings[int(ngrams[position])].append((template_idx, position))
        self._fingerprints = pd.Index(np.array(list(postings), np.uint64))
        self._postings = list(postings.values())
        self._always = np.array([key in unwinnowed for key in postings], bool)

    def scan(self, texts: Sequence[bytes]) -> list[list[dict]]:
        words = TokenizedTexts.split(texts, PUNCTUATION_TRANSLATION)
        hashes = words.hashes()
        matches = [[] for _ in texts]
        for doc_idx, starts in self._candidates(hashes, words.offsets).items():
            doc_slice = slice(words.offsets[doc_idx], words.offsets[doc_idx + 1])
            is_lead_byte = np.frombuffer(texts[doc_idx], np.uint8) & 0xC0 != 0x80
            char_offsets = np.append(0, np.cumsum(is_lead_byte))
            for template_idx, alignment in self._best_alignments(
                hashes[doc_slice], starts
            ):
                span = np.array(
                    [
                        words.starts[doc_slice][alignment.first],
                        words.ends[doc_slice][alignment.end - 1],
                    ]
                )
                start, end = char_offsets[span - words.origins[doc_idx]].tolist()
                match = {
                    "license": self._names[template_idx],
                    "start": start,
                    "end": end,
                }
                coverage = alignment.matched / len(self._words[template_idx])
                matches[doc_idx].append(
                    match | {"coverage": coverage, "matched_words": alignment.matched}
                )
        return matches

    def _candidates(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> dict[int, dict[int, list]]:
        """Return the starting word offset implied by each hit, keyed by document and template."""
        ngrams = hash_ngrams(hashes, _NGRAM_SIZE)
        entries = self._fingerprints.get_indexer(ngrams)
        hits = np.flatnonzero(entries >= 0)
        hits = hits[winnow(ngrams)[hits] | self._always[entries[hits]]]
        doc_indices = np.searchsorted(offsets, hits, "right") - 1
        candidates = defaultdict(lambda: defaultdict(list))
        for doc_idx, doc_pos, entry in np.array(
            [doc_indices, hits - offsets[doc_indices], entries[hits]]
        ).T.tolist():
            for template_idx, template_pos in self._postings[entry]:
                candidates[doc_idx][template_idx].append(doc_pos - template_pos)
        return candidates

    def _best_alignments(
        self, words: np.ndarray, starts_by_template: dict[int, list[int]]
    ) -> list[tuple[int, Alignment]]:
        candidates = []
        for template_idx, starts in starts_by_template.items():
            pattern = self._words[template_idx]
            min_matched = self._min_coverage * len(pattern)
            for low, high in _group_hits_into_bands(starts, len(pattern)):
                band_words = words[max(low, 0) : max(high + len(pattern), 0)]
                if np.isin(pattern, band_words).sum() >= min_matched:
                    if (alignment := align(pattern, words, low, high)).matched >= max(
                        min_matched, 1
                    ):
                        candidates.append((template_idx, alignment))
        candidates.sort(
            key=lambda item: (-item[1].score, len(self._words[item[0]]), item[0])
        )
        covered, selected = np.zeros(len(words), bool), []
        for template_idx, alignment in candidates:
            if not covered[alignment.first : alignment.end].any():
                covered[alignment.first : alignment.end] = True
                selected.append((template_idx, alignment))
        return sorted(selected, key=lambda item: item[1].first)


def winnow(ngrams: np.ndarray, window: int = _WINNOW_WINDOW) -> np.ndarray:
    """Return a mask of the hashes that are the minimum of at least one sliding ``window``."""
    num_windows = max(len(ngrams) - window + 1, 0)
    shifted = [ngrams[offset : offset + num_windows] for offset in range(window)]
    window_min = np.minimum.reduce(shifted)
    mask = np.zeros(len(ngrams), bool)
    for offset, hashes in enumerate(shifted):
        mask[offset : offset + num_windows] |= hashes == window_min
    return mask


def align(pattern: np.ndarray, words: np.ndarray, low: int, high: int) -> Alignment:
    """Return the best banded Smith-Waterman alignment, where word i may match i+low..i+high."""
    positions = np.arange(len(pattern))[:, None] + np.arange(low, high + 1)
    is_match = (words.take(positions, mode="clip") == pattern[:, None]) & (
        0 <= positions
    )
    is_match &= positions < len(words)
    match_scores = np.where(is_match, _MATCH_SCORE, -_MISS_COST)
    gap_costs = _MISS_COST * np.arange(high - low + 1)
    scores = np.zeros((len(pattern) + 1, len(gap_costs) + 1), np.int64)
    for row, match_row in enumerate(match_scores):
        prev_row = scores[row]
        row_scores = np.maximum(
            np.maximum(prev_row[:-1] + match_row, prev_row[1:] - _MISS_COST), 0
        )
        scores[row + 1, :-1] = np.maximum.accumulate(row_scores + gap_costs) - gap_costs

    row, diag = np.unravel_index(scores.argmax(), scores.shape)
    matched = []
    while scores[row, diag] > 0:
        if scores[row, diag] == scores[row - 1, diag] + match_scores[row - 1, diag]:
            row -= 1
            matched += [int(positions[row, diag])] if is_match[row, diag] else []
        elif scores[row, diag] == scores[row - 1, diag + 1] - _MISS_COST:
            row, diag = row - 1, diag + 1
        else:
            diag -= 1
    first = min(matched, default=0)
    last = max(matched, default=-1)
    return Alignment(int(scores.max()), len(matched), first, last + 1)


def _group_hits_into_bands(
    starts: list[int], template_length: int
) -> list[tuple[int, int]]:
    """Cluster a template's candidate start offsets into one alignment band per occurrence."""
    max_drift = template_length // 4
    margin = min(max_drift + 1, _BAND_MARGIN)
    spans = []
    for start in sorted(starts):
        if spans and start - spans[-1][0] <= max_drift:
            spans[-1][1] = start
        else:
            spans.append([start, start])
    return [(low - margin, high + margin) for low, high in spans]
