"""Whole-word and character n-gram features for text classification."""

from __future__ import annotations

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hoursift.llm.arrays import (
    GOLDEN_RATIO_64,
    EncodedWords,
    hash_strings,
    mix64,
    lengths_to_offsets,
    segment_ids,
    segment_positions,
    run_offsets,
    split_words,
    to_utf8,
)

# N-grams are taken over UTF-8 bytes, including word boundary markers. A key holds up to eight bytes.
_NGRAM_BYTE_LENGTHS = range(3, 9)
# Likelihood-ratio (G-test) threshold, reached by chance by about one in a million features.
_SIGNIFICANCE_THRESHOLD = 24.0


def normalised_words(texts: pa.Array) -> EncodedWords:
    """Lowercase texts and tokenise them on whitespace and ASCII punctuation."""
    return split_words(pc.utf8_lower(texts), string.punctuation.encode())


def _extract_features(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word ids and feature keys, first for whole words and then for each n-gram length."""
    yield np.arange(len(words)), hash_strings(words)
    data, offsets = to_utf8(
        pc.binary_join_element_wise("<", words.cast(pa.string()), ">", "")
    )
    word_ids = segment_ids(np.diff(offsets)).astype(np.int32)
    remaining_bytes = (offsets[1:][word_ids] - np.arange(len(data))).astype(np.int32)
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    byte_windows = np.ndarray(len(data), "<u8", padded, strides=(1,))
    for length in _NGRAM_BYTE_LENGTHS:
        in_bounds = remaining_bytes >= length
        yield word_ids[in_bounds], byte_windows[in_bounds] & np.uint64(
            (1 << 8 * length) - 1
        )


class WordFeatures(NamedTuple):
    """The vocabulary indices of each word's features, in compressed sparse row (CSR) layout."""

    features: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, vocabulary: np.ndarray) -> WordFeatures:
        """Look up each word's features in the vocabulary, and append an empty entry for padding."""
        matched_word_ids, features = [], []
        for word_ids, keys in _extract_features(words):
            vocab_indices = pc.index_in(keys, pa.array(vocabulary))
            matched_word_ids.append(
                word_ids[vocab_indices.is_valid().to_numpy(zero_copy_only=False)]
            )
            features.append(vocab_indices.drop_null().to_numpy())
        matched_word_ids = np.concatenate(matched_word_ids)
        offsets = lengths_to_offsets(
            np.bincount(matched_word_ids, minlength=len(words) + 1)
        )
        return cls(
            np.concatenate(features)[np.argsort(matched_word_ids, kind="stable")],
            offsets,
        )

    def take(self, word_ids: np.ndarray) -> WordFeatures:
        """Return the features of the selected words."""
        counts = self.offsets[word_ids + 1] - self.offsets[word_ids]
        indices = np.repeat(self.offsets[word_ids], counts) + segment_positions(counts)
        return WordFeatures(self.features[indices], lengths_to_offsets(counts))

    def embed(self, embeddings: np.ndarray) -> np.ndarray:
        """Compute each word's vector by summing its feature embeddings."""
        vectors = np.zeros(
            (len(self.offsets) - 1, embeddings.shape[1]), embeddings.dtype
        )
        nonempty_rows = np.flatnonzero(np.diff(self.offsets))
        vectors[nonempty_rows] = np.add.reduceat(
            embeddings[self.features], self.offsets[nonempty_rows]
        )
        return vectors


def select_vocabulary(
    words: EncodedWords, labels: np.ndarray, max_discriminative: int, max_common: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select the features to embed, returning their keys and log frequency ratios between classes.

    The vocabulary holds the most common words, for context, and features whose frequency differs
    significantly between classes. Each word is counted once per distinct pair of neighbours, so
    duplicate documents and repeated lines do not inflate the counts. Dropping all other features
    keeps the network from overfitting its few positive examples.
    """
    counts = _count_contexts_by_label(words, labels)
    totals = np.array([[class_counts.sum() + 1] for class_counts in counts])
    class_priors = totals / totals.sum()

    candidates = []
    for word_ids, keys in _extract_features(words.distinct):
        order = np.argsort(keys)
        word_ids, keys = word_ids[order], keys[order]
        starts = run_offsets(keys)[:-1]
        observed = np.array(
            [np.add.reduceat(class_counts[word_ids], starts) for class_counts in counts]
        )
        # Most n-grams are too rare to be significant even if they occur only in the minority class.
        has_min_support = observed.sum(axis=0) >= (
            _SIGNIFICANCE_THRESHOLD / -2 / np.log(class_priors.min())
            if candidates
            else 1
        )
        keys = keys[starts[has_min_support]]
        observed = observed[:, has_min_support]
        expected = class_priors * observed.sum(axis=0)
        g_statistic = 2 * (
            observed * np.log(np.maximum(observed, 1e-9) / expected)
        ).sum(axis=0)
        rates = (observed + 2 * class_priors) / class_priors
        log_ratio = np.log(rates[1] / rates[0]) * (
            g_statistic >= _SIGNIFICANCE_THRESHOLD
        )
        # Weight by effect size, since even tiny differences are significant for common features.
        scores = g_statistic * np.abs(log_ratio)
        if not candidates:
            scores[np.argsort(-observed.sum(axis=0), kind="stable")[:max_common]] = (
                np.inf
            )
        candidates.append((keys[scores > 0], log_ratio[scores > 0], scores[scores > 0]))
    keys, log_ratio, scores = map(np.concatenate, zip(*candidates))
    top_indices = np.argsort(-scores, kind="stable")[: max_common + max_discriminative]
    return keys[top_indices], log_ratio[top_indices]


def _count_contexts_by_label(
    words: EncodedWords, labels: np.ndarray
) -> list[np.ndarray]:
    """Count each word's distinct (previous word, next word) contexts, per label."""
    token_labels = np.repeat(labels, words.per_text)
    codes = words.codes.astype(np.uint64)
    context_hashes = (
        mix64(mix64(np.roll(codes, 1) * GOLDEN_RATIO_64 + np.roll(codes, -1)) + codes)
        + token_labels
    )
    order = np.argsort(context_hashes)
    unique_indices = order[run_offsets(context_hashes[order])[:-1]]
    return [
        np.bincount(
            words.codes[unique_indices][token_labels[unique_indices] == label],
            minlength=len(words.distinct),
        )
        for label in (False, True)
    ]
