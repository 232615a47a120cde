"""Vectorised word tokenization and hashing for batches of texts within a Spark task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Bytes of text processed per chunk. Intermediate arrays can use up to 50 times as much memory.
CHUNK_BYTES = 2**20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_SPACE_BYTE = 0x20
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * count) - 1 for count in range(9)], dtype=np.uint64
)


def _build_translation_table(separators: bytes) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps separators to spaces."""
    return bytes.maketrans(separators, b" " * len(separators)).lower()


WHITESPACE_TRANSLATION = _build_translation_table(b"\t\n\v\f\r")
PUNCTUATION_TRANSLATION = _build_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, as byte ranges ``starts``..``ends`` in a shared buffer.

    Text ``i`` begins at byte ``origins[i]`` and contains words ``offsets[i]``..``offsets[i + 1]``.
    """

    buffer: bytes
    starts: np.ndarray
    ends: np.ndarray
    origins: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: Sequence[bytes], translation_table: bytes) -> TokenizedTexts:
        buffer = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
        in_word = np.frombuffer(buffer, np.uint8) != _SPACE_BYTE
        starts, ends = (
            (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T.copy()
        )
        text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        return cls(
            buffer, starts, ends, text_starts, np.searchsorted(starts, text_starts)
        )

    def read(self, positions: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Read up to eight bytes at each position as a little-endian uint64."""
        uint64_view = np.ndarray(len(self.buffer) - 7, "<u8", self.buffer, strides=(1,))
        return uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        lengths = self.ends - self.starts
        hashes = mix64(self.read(self.starts, lengths)) + lengths.astype(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        group_ids, block_idx = spread((lengths[long_words] - 1) // 8)
        word_idx = long_words[group_ids]
        byte_offsets = 8 * (block_idx + 1)
        blocks = self.read(
            self.starts[word_idx] + byte_offsets, lengths[word_idx] - byte_offsets
        )
        np.add.at(
            hashes,
            word_idx,
            mix64(blocks + byte_offsets.astype(np.uint64) * _ODD_MULTIPLIER),
        )
        return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def hash_ngrams(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a hash of each n-gram of ``width`` words, indexed by its starting position."""
    num_ngrams = max(len(word_hashes) - width + 1, 0)
    ngram_hashes = np.full(num_ngrams, width, np.uint64)
    for offset in range(width):
        ngram_hashes *= _ODD_MULTIPLIER
        ngram_hashes += word_hashes[offset : offset + num_ngrams]
    return mix64(ngram_hashes)


def spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand the group sizes in ``counts`` into each item's group ID and index within its group."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        group_ids,
        np.arange(len(group_ids)) - (np.cumsum(counts) - counts)[group_ids],
    )


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap Arrow batches at a few megabytes unless a limit is already set, and return ``df``.

    By default a batch holds 10,000 documents, and both the JVM and the Python worker keep several
    batches off-heap. The config is read at execution time, so it is left set on the session.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_CONF, None) is None:
        conf.set(_BATCH_BYTES_CONF, 4 * CHUNK_BYTES)
    return df


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield (other columns, texts) in chunks of about ``CHUNK_BYTES``, never splitting a text."""
    for batch in batches:
        other_columns = batch.drop_columns(["text"])
        texts = []
        num_bytes = 0
        for rows_read, text in enumerate(batch["text"], 1):
            texts.append(text.as_py())
            num_bytes += len(texts[-1])
            if num_bytes >= CHUNK_BYTES or rows_read == batch.num_rows:
                yield other_columns.slice(rows_read - len(texts), len(texts)), texts
                texts, num_bytes = [], 0
