"""A text classifier that scores overlapping word windows and takes the maximum per text.

Each word is fed to the recurrent network as two concatenated embeddings: the word embedding and
the sum of its subword embeddings (every prefix and every byte 4-gram). Subwords let the model
generalise to inflections and misspellings.

Labels apply to whole texts, so training uses multiple-instance learning: each text is represented
by its current highest-scoring window, and texts with larger errors are sampled more often.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd

from stockwright.llm import recurrent
from stockwright.llm.words import PUNCTUATION_TRANSLATION, TokenizedTexts, mix64, spread

_WINDOW_BATCH_SIZE = 512
_TEXT_BATCH_SIZE = 128
# Random windows scored per text in each training step, in addition to its current best window.
_NUM_CANDIDATE_WINDOWS = 3
# Added to every sampling weight so that correctly classified texts can still be sampled.
_MIN_ERROR = 0.05
# An informative feature is assumed to raise the odds of label 1 by this factor.
_INFORMATIVE_ODDS = 50


@dataclass(frozen=True)
class NetworkSettings:
    """Network architecture and training hyperparameters.

    Attributes:
        window, stride: window length and distance between window starts, in words.
        telling_features, min_evidence: the maximum number of features selected for their
            association with label 1, and the minimum log-likelihood ratio to qualify.
        common_features: the number of frequent features also embedded, to provide context.
        steps, steps_per_sweep: total training steps, and steps between full scoring passes.
        shrinkage: the reduction in each embedding's norm per step, which prunes spurious features.
    """

    window: int = 32
    stride: int = 24
    embedding_size: int = 8
    units: int = 12
    telling_features: int = 4000
    min_evidence: float = 3.0
    common_features: int = 200
    steps: int = 400
    steps_per_sweep: int = 100
    batch: int = 32
    learning_rate: float = 0.01
    embedding_rate: float = 0.3
    shrinkage: float = 0.001
    dropout: float = 0.2
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.stride <= self.window:
            raise ValueError(
                "the stride must be from 1 to the window, or words would be skipped"
            )


@dataclass(frozen=True)
class WindowClassifier:
    """A model holding a hashed feature vocabulary, its ``embeddings`` and network ``weights``."""

    settings: NetworkSettings
    vocabulary: pd.Index
    embeddings: np.ndarray
    weights: recurrent.Weights

    def score(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the maximum window probability for each text, or 0 if it has no words."""
        encoded = self.encode(texts)
        max_logits = np.full(len(texts), -np.inf)
        np.maximum.at(max_logits, encoded.texts, self.logits(encoded))
        return _sigmoid(max_logits)

    def logits(self, encoded: _EncodedWindows) -> np.ndarray:
        vectors = encoded.vectors(self.embeddings)
        logits = np.empty(len(encoded.texts))
        for start in range(0, len(logits), _WINDOW_BATCH_SIZE):
            batch = slice(start, start + _WINDOW_BATCH_SIZE)
            windows = encoded.windows[:, batch]
            logits[batch] = recurrent.logits(
                self.weights, vectors.take(windows, 0), windows >= 0
            )
        return logits

    def encode(self, texts: Sequence[bytes]) -> _EncodedWindows:
        words = TokenizedTexts.split(texts, PUNCTUATION_TRANSLATION)
        token_ids, features, slots = _extract_features(words)
        rows = self.vocabulary.get_indexer(features)
        in_vocab = np.flatnonzero(rows >= 0)

        # Shift each text's last window back to align with the end of the text.
        size = self.settings.window
        stride = self.settings.stride
        lengths = np.diff(words.offsets)
        last_starts = np.maximum(lengths - size, 0)
        text_ids, window_idx = spread(
            np.where(lengths > 0, 1 + (last_starts + stride - 1) // stride, 0)
        )
        positions = (
            np.minimum(window_idx * stride, last_starts[text_ids])
            + np.arange(size)[:, None]
        )
        windows = token_ids.take(words.offsets[text_ids] + positions, mode="clip")
        windows[positions >= lengths[text_ids]] = -1
        return _EncodedWindows(
            windows,
            text_ids,
            token_ids.max(initial=-1) + 1,
            rows[in_vocab],
            slots[in_vocab],
        )


@dataclass(frozen=True)
class _EncodedWindows:
    """Token ID ``windows``, padded with -1, with each window's source text index in ``texts``.

    Embedding ``rows[i]`` is added to half ``slots[i] % 2`` (word or subword) of the input vector
    for token ``slots[i] // 2``.
    """

    windows: np.ndarray
    texts: np.ndarray
    word_count: int
    rows: np.ndarray
    slots: np.ndarray

    def vectors(self, embeddings: np.ndarray) -> np.ndarray:
        """Return one input vector per distinct word, followed by a zero vector for padding."""
        slot_vectors = np.zeros(
            (2 * self.word_count + 2, embeddings.shape[1]), embeddings.dtype
        )
        np.add.at(slot_vectors, self.slots, embeddings[self.rows])
        return slot_vectors.reshape(self.word_count + 1, -1)


def fit(
    texts: Sequence[bytes],
    labels: Sequence[int],
    prior: float,
    settings: NetworkSettings,
) -> WindowClassifier | None:
    """Train a binary classifier, calibrated to an expected positive rate of ``prior``.

    Return None unless each class has at least one text containing words.
    """
    has_words = [
        len(TokenizedTexts.split([text], PUNCTUATION_TRANSLATION).starts) > 0
        for text in texts
    ]
    texts_by_label = [
        [t for t, y, ok in zip(texts, labels, has_words) if ok and y == k]
        for k in (0, 1)
    ]
    if not all(texts_by_label):
        return None
    rng = np.random.default_rng(settings.seed)
    feature_scores = _build_vocabulary(*texts_by_label, settings)
    # Initialise one dimension from the feature scores so early window selection is not arbitrary.
    embeddings = np.zeros((len(feature_scores), settings.embedding_size), np.float32)
    embeddings[:, 0] = feature_scores.clip(lower=0) / max(feature_scores.max(), 1)
    weights = recurrent.init_weights(2 * settings.embedding_size, settings.units, rng)
    model = WindowClassifier(settings, feature_scores.index, embeddings, weights)
    _Trainer(model, texts_by_label, rng).run()
    # Training batches are class-balanced, so correct the bias for the prior.
    weights["bias"] += np.log(prior / (1 - prior))
    return model


class _Trainer:
    """Trains ``model`` in place, tracking each text's highest-scoring window and its error."""

    def __init__(
        self,
        model: WindowClassifier,
        texts_by_label: list[list[bytes]],
        rng: np.random.Generator,
    ) -> None:
        self._model = model
        self._settings = model.settings
        self._random = rng
        self._sample = _concat_encoded(
            [model.encode([text]) for texts in texts_by_label for text in texts]
        )
        self._labels = np.repeat([0, 1], [len(texts) for texts in texts_by_label])
        self._counts = np.bincount(self._sample.texts)
        self._firsts = np.cumsum(self._counts) - self._counts
        self._best, self._errors = self._firsts.copy(), np.ones(len(self._labels))
        self._optimizer = recurrent.Adam(model.weights)
        self._mean_square = 0.0

    def run(self) -> None:
        for step in range(self._settings.steps):
            if step and step % self._settings.steps_per_sweep == 0:
                logits = self._model.logits(self._sample)
                best_windows = np.lexsort((-logits, self._sample.texts))[self._firsts]
                self._note(slice(None), best_windows, logits[best_windows])
            text_ids = np.concatenate([self._draw(label) for label in (0, 1)])
            self._challenge_best_windows(text_ids)
            self._descend(text_ids, step)

    def _draw(self, label: int) -> np.ndarray:
        sampling_weights = (self._errors + _MIN_ERROR) * (self._labels == label)
        size = self._settings.batch // 2
        return self._random.choice(
            len(sampling_weights), size, p=sampling_weights / sampling_weights.sum()
        )

    def _challenge_best_windows(self, text_ids: np.ndarray) -> None:
        offsets = self._random.integers(
            self._counts[text_ids], size=(_NUM_CANDIDATE_WINDOWS, len(text_ids))
        )
        candidates = np.vstack([self._best[text_ids], self._firsts[text_ids] + offsets])
        logits = self._model.logits(
            _select_windows(self._sample, candidates.ravel())
        ).reshape(candidates.shape)
        self._note(
            text_ids, np.choose(logits.argmax(axis=0), candidates), logits.max(axis=0)
        )

    def _note(
        self, text_ids: np.ndarray | slice, best_windows: np.ndarray, logits: np.ndarray
    ) -> None:
        self._best[text_ids] = best_windows
        self._errors[text_ids] = np.abs(_sigmoid(logits) - self._labels[text_ids])

    def _descend(self, text_ids: np.ndarray, step: int) -> None:
        settings = self._settings
        weights = self._model.weights
        embeddings = self._model.embeddings
        batch = _select_windows(self._sample, self._best[text_ids])
        keep_mask = self._random.random(len(batch.rows)) >= settings.dropout
        batch = replace(batch, rows=batch.rows[keep_mask], slots=batch.slots[keep_mask])
        inputs = batch.vectors(embeddings)[batch.windows]
        token_mask = batch.windows >= 0
        weight_grads, input_grads = recurrent.compute_gradients(
            weights, inputs, token_mask, self._labels[text_ids]
        )
        lr_scale = min(1.0, 2 - 2 * step / settings.steps)
        self._optimizer.step(weight_grads, lr_scale * settings.learning_rate)

        # All embeddings share one step size; per-embedding rates would let rare features overfit.
        embedding_grads = np.zeros_like(embeddings)
        np.add.at(
            embedding_grads,
            batch.rows,
            input_grads.reshape(-1, settings.embedding_size)[batch.slots],
        )
        self._mean_square += (
            np.square(embedding_grads).sum() - self._mean_square
        ) / min(step + 1, 100)
        embeddings -= (
            lr_scale
            * settings.embedding_rate
            * embedding_grads
            / (np.sqrt(self._mean_square) + 1e-8)
        )
        norms = np.linalg.norm(embeddings, axis=1, keepdims=True)
        embeddings *= np.maximum(0, 1 - lr_scale * settings.shrinkage / (norms + 1e-12))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _extract_features(
    words: TokenizedTexts,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's token ID, plus the hashed features and slots of the distinct words."""
    token_ids, unique_hashes = pd.factorize(words.hashes())
    occurrence_idx = np.empty(len(unique_hashes), np.int64)
    occurrence_idx[token_ids] = np.arange(len(token_ids))
    lengths = words.ends[occurrence_idx] - words.starts[occurrence_idx]
    word_idx, byte_offsets = spread(lengths)
    # N-grams extend one byte past each end of the word to include the boundary spaces.
    ngram_starts = words.starts[occurrence_idx][word_idx] + byte_offsets - 1
    ngrams = words.read(
        ngram_starts, np.minimum(lengths[word_idx] - byte_offsets + 2, 4)
    )
    hash_sums = np.cumsum(mix64(ngrams & 0xFF00 | byte_offsets.astype(np.uint64) << 16))
    prefixes = (
        hash_sums
        - np.append(np.uint64(0), hash_sums)[np.arange(len(hash_sums)) - byte_offsets]
    )
    slots = np.concatenate([2 * np.arange(len(unique_hashes)), *[2 * word_idx + 1] * 2])
    return (
        token_ids.astype(np.int32),
        np.concatenate([unique_hashes, ngrams, prefixes]),
        slots,
    )


def _build_vocabulary(
    negatives: list[bytes], positives: list[bytes], settings: NetworkSettings
) -> pd.Series:
    """Select the features to embed and return their log-likelihood ratios for label 1."""
    pos_counts = _count_document_frequencies(positives)
    neg_counts = _count_document_frequencies(negatives)
    p_base = pos_counts.sum() / (pos_counts.sum() + neg_counts.sum())
    p_informative = (
        p_base * _INFORMATIVE_ODDS / (p_base * _INFORMATIVE_ODDS + 1 - p_base)
    )
    neg_counts = neg_counts.align(pos_counts, join="right", fill_value=0)[0]
    scores = pos_counts * np.log(p_informative / p_base) + neg_counts * np.log(
        (1 - p_informative) / (1 - p_base)
    )
    most_informative = scores[scores >= settings.min_evidence].nlargest(
        settings.telling_features
    )
    most_frequent = (pos_counts + neg_counts).nlargest(settings.common_features)
    return scores.loc[most_informative.index.union(most_frequent.index)]


def _count_document_frequencies(texts: list[bytes]) -> pd.Series:
    """Count the texts that contain each feature."""
    features = np.empty(0, np.uint64)
    counts = np.empty(0, np.int32)
    for start in range(0, len(texts), _TEXT_BATCH_SIZE):
        tokenized = (
            TokenizedTexts.split([t], PUNCTUATION_TRANSLATION)
            for t in texts[start : start + _TEXT_BATCH_SIZE]
        )
        batch_features = np.concatenate(
            [pd.unique(_extract_features(words)[1]) for words in tokenized]
        )
        batch_features, batch_counts = np.unique(batch_features, return_counts=True)
        positions = features.searchsorted(batch_features)
        is_new = positions == features.searchsorted(batch_features, "right")
        counts[positions[~is_new]] += batch_counts[~is_new]
        features = np.insert(features, positions[is_new], batch_features[is_new])
        counts = np.insert(counts, positions[is_new], batch_counts[is_new])
    return pd.Series(counts, features)


def _concat_encoded(encodings: list[_EncodedWindows]) -> _EncodedWindows:
    """Concatenate individually encoded texts into one sample, with features sorted by slot."""
    offsets = np.cumsum([0, *(enc.word_count for enc in encodings)], dtype=np.int32)
    windows = [
        np.where(enc.windows < 0, -1, enc.windows + offset)
        for enc, offset in zip(encodings, offsets)
    ]
    slots = np.concatenate(
        [enc.slots + 2 * offset for enc, offset in zip(encodings, offsets)]
    )
    rows = np.concatenate([enc.rows for enc in encodings])
    order = np.argsort(slots, kind="stable")
    text_ids = spread(np.array([len(enc.texts) for enc in encodings]))[0]
    return _EncodedWindows(
        np.hstack(windows), text_ids, offsets[-1], rows[order], slots[order]
    )


def _select_windows(sample: _EncodedWindows, window_idx: np.ndarray) -> _EncodedWindows:
    """Select windows from a concatenated sample, giving every position its own token ID."""
    token_ids = sample.windows[:, window_idx]
    starts, ends = (
        sample.slots.searchsorted(2 * token_ids.ravel() + np.int64(k)) for k in (0, 2)
    )
    positions, offsets = spread(ends - starts)
    feature_idx = starts[positions] + offsets
    windows = np.where(
        token_ids < 0, -1, np.arange(token_ids.size).reshape(token_ids.shape)
    )
    slots = 2 * positions + sample.slots[feature_idx] % 2
    return _EncodedWindows(
        windows,
        sample.texts[window_idx],
        token_ids.size,
        sample.rows[feature_idx],
        slots,
    )
