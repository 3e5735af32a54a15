"""Toxicity scoring with a recurrent neural network over overlapping sliding windows.

A document's score is the maximum of its window scores. Labels are document-level (multiple-instance
learning), so training alternates between scoring all windows in the sample and fitting on the
likely positives from toxic documents and the hard negatives from non-toxic ones.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoursift.llm.arrays import (
    EncodedWords,
    lengths_to_offsets,
    segment_ids,
    segment_positions,
    split_batches,
)
from hoursift.llm.documents import text_or_empty
from hoursift.llm.recurrent import (
    Adam,
    Weights,
    init_weights,
    logits,
    logits_with_backward,
    sigmoid,
)
from hoursift.llm.word_features import WordFeatures, select_vocabulary, normalised_words
from hoursift.sources.scratch import stage_table

WINDOW, STRIDE = 128, 104

_SLICE_BYTES = 4 << 20
_WINDOWS_PER_BATCH = 512


class TrainingConfig(NamedTuple):
    """Per-label sample limits, model dimensions and training hyperparameters."""

    most_rows: int = 4000
    most_bytes: int = 8 << 20
    telling_features: int = 8192
    common_words: int = 256
    embedding: int = 8
    hidden: int = 12
    passes: int = 3
    steps_per_pass: int = 60
    batch: int = 48
    rate: float = 0.01
    seed: int = 0


class _Windows:
    """Sliding windows over texts. Each text's last window is end-aligned; only short texts are padded."""

    def __init__(self, words: EncodedWords) -> None:
        self._codes = words.codes
        self._padding = len(words.distinct)
        self._texts = len(words.per_text)
        last_starts = np.maximum(words.per_text - WINDOW, 0)
        window_counts = np.where(words.per_text > 0, 1 - -last_starts // STRIDE, 0)
        self.text = segment_ids(window_counts)
        relative_starts = np.minimum(
            segment_positions(window_counts) * STRIDE, last_starts[self.text]
        )
        self._starts = lengths_to_offsets(words.per_text)[self.text] + relative_starts
        self._lengths = np.minimum(words.per_text, WINDOW)[self.text]

    def codes(self, indices: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the selected windows' word codes, shaped (step, window), and a non-padding mask."""
        step = np.arange(WINDOW)[:, None]
        is_word = step < self._lengths[indices]
        codes = self._codes.take(self._starts[indices] + step, mode="clip")
        return np.where(is_word, codes, self._padding), is_word

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values over each window."""
        prefix_sums = np.append(0, np.cumsum(values[self._codes]))
        return prefix_sums[self._starts + self._lengths] - prefix_sums[self._starts]

    def logits(self, weights: Weights, vectors: np.ndarray) -> np.ndarray:
        """Compute the logit of each window."""
        result = np.empty(len(self.text))
        for start in range(0, len(result), _WINDOWS_PER_BATCH):
            batch = slice(start, start + _WINDOWS_PER_BATCH)
            codes, is_word = self.codes(batch)
            result[batch] = logits(weights, vectors.take(codes, axis=0), is_word)
        return result

    def worst(self, values: np.ndarray) -> np.ndarray:
        """Return the maximum window value per text, or ``-inf`` for a text with no windows."""
        result = np.full(self._texts, -np.inf)
        np.maximum.at(result, self.text, values)
        return result


class ToxicityModel(NamedTuple):
    """A trained toxicity classifier. Its size depends only on the ``TrainingConfig``."""

    vocabulary: np.ndarray
    weights: Weights

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return a toxicity score between 0 and 1 for each text."""
        if not self.weights:
            return np.zeros(len(texts))
        words = normalised_words(texts)
        vectors = WordFeatures.of(words.distinct, self.vocabulary).embed(
            self.weights["embeddings"]
        )
        windows = _Windows(words)
        # Round because float32 results vary slightly with a window's position in the batch.
        return sigmoid(windows.worst(windows.logits(self.weights, vectors))).round(5)

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each text independently, returning ``doc_id`` and ``score`` (0 if it has no words)."""
        return docs.select("doc_id", self._scores().alias("score"))

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Keep documents that score below ``threshold``, without a shuffle."""
        return docs.where(self._scores() < threshold)

    def _scores(self) -> Column:
        def score(texts: pa.Array) -> pa.Array:
            batches = split_batches([pa.record_batch({"text": texts})], _SLICE_BYTES)
            return pa.array(
                np.concatenate([self.probabilities(batch["text"]) for batch in batches])
            )

        return F.arrow_udf(score, "double")(text_or_empty())


def fit(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on a bounded sample of documents, using the ``toxic`` column (1 or 0) of ``labels``.

    Documents are sampled by a hash of their id and are never truncated. Null labels and ids are
    ignored, and an id with conflicting labels is treated as toxic. Both classes must include a text
    with words; otherwise the model cannot be trained and scores every text as 0.
    """
    labels_df = labels.select("doc_id", F.col("toxic").cast("boolean")).dropna()
    labels_df = labels_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    labels_df = stage_table(
        labels_df.join(docs.select("doc_id"), "doc_id", "left_semi"), "labels"
    ).rows
    label_counts = dict(labels_df.groupBy("toxic").count().collect())
    sample_hash = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(config.seed)), 1)

    def sample_class(toxic: bool) -> DataFrame:
        # Pre-filter by hash so that tasks do not each send a full sample to the final sort task.
        fraction = 2 * config.most_rows / label_counts.get(toxic, 1)
        candidates_df = labels_df.where(
            (F.col("toxic") == toxic) & (sample_hash < fraction * 2.0**63)
        )
        return (
            candidates_df.withColumn("draw", sample_hash)
            .orderBy("draw")
            .limit(config.most_rows)
        )

    text_bytes = F.octet_length("text")
    texts_df = docs.select("doc_id", "text").where(text_bytes <= config.most_bytes)
    texts_df = texts_df.join(
        F.broadcast(sample_class(False).union(sample_class(True))), "doc_id"
    )
    texts_df = stage_table(
        texts_df.groupBy("draw", "toxic").agg(F.min("text").alias("text")), "sample"
    ).rows

    total_bytes = Counter()
    hash_cutoffs = {False: -1, True: -1}
    for hash_value, toxic, length in sorted(
        texts_df.select("draw", "toxic", text_bytes).collect()
    ):
        total_bytes[toxic] += length
        if total_bytes[toxic] <= config.most_bytes:
            hash_cutoffs[toxic] = hash_value
    within_budget = F.col("draw") <= F.when(
        F.col("toxic"), hash_cutoffs[True]
    ).otherwise(hash_cutoffs[False])
    sample = texts_df.where(within_budget).toArrow().sort_by("draw")
    return fit_sample(
        sample["text"].combine_chunks(), sample["toxic"].to_numpy(), config
    )


def fit_sample(
    texts: pa.Array, labels: np.ndarray, config: TrainingConfig
) -> ToxicityModel:
    """Train on in-memory texts, each with a Boolean label."""
    words = normalised_words(texts)
    pa.default_memory_pool().release_unused()
    windows = _Windows(words)
    is_toxic = labels[windows.text]
    if is_toxic.all() or not is_toxic.any():
        return ToxicityModel(np.zeros(0, np.uint64), {})
    vocabulary, log_ratio = select_vocabulary(
        words, labels, config.telling_features, config.common_words
    )
    word_features = WordFeatures.of(words.distinct, vocabulary)

    rng = np.random.default_rng(config.seed)
    weights = init_weights(config.embedding, config.hidden, rng)
    # Initialise embeddings along one direction, scaled by each feature's association with toxicity.
    toxicity_prior = np.maximum(log_ratio - 1, 0)[:, None]
    noise = rng.normal(0, 0.005, (len(vocabulary), config.embedding))
    weights["embeddings"] = (0.02 * toxicity_prior + noise).astype(np.float32)
    window_scores = windows.sums(word_features.embed(toxicity_prior)[:, 0]) ** 2

    optimiser = Adam(weights)
    for epoch in range(config.passes):
        sampling_probs = _sampling_probabilities(
            windows.text, is_toxic, window_scores + 1e-9
        )
        shape = config.steps_per_pass, config.batch
        for batch in rng.choice(len(sampling_probs), shape, p=sampling_probs):
            grads = _compute_gradients(
                weights, word_features, *windows.codes(batch), is_toxic[batch]
            )
            optimiser.step(grads, config.rate / (1 + epoch))
        window_logits = windows.logits(
            weights, word_features.embed(weights["embeddings"])
        )
        window_scores = sigmoid(window_logits)
    weights["bias"] += _fit_calibration_offset(windows.worst(window_logits), labels)
    return ToxicityModel(vocabulary, weights)


def _sampling_probabilities(
    text_ids: np.ndarray, is_toxic: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    """Return the probability of sampling each window for training.

    Three distributions are mixed equally: uniform over toxic documents and score-weighted within
    each, uniform over non-toxic windows, and score-weighted over non-toxic windows.
    """
    normalised_scores = scores / np.bincount(text_ids, scores)[text_ids]
    components = normalised_scores * is_toxic, 1.0 * ~is_toxic, scores * ~is_toxic
    return sum(component / component.sum() for component in components) / len(
        components
    )


def _compute_gradients(
    weights: Weights,
    word_features: WordFeatures,
    codes: np.ndarray,
    is_word: np.ndarray,
    labels: np.ndarray,
) -> Weights:
    """Compute the gradients of the mean logistic loss over a batch of windows."""
    unique_codes, inverse = np.unique(codes, return_inverse=True)
    batch_features = word_features.take(unique_codes)
    vectors = batch_features.embed(weights["embeddings"])
    window_logits, backward = logits_with_backward(weights, vectors[inverse], is_word)
    grads, d_inputs = backward((sigmoid(window_logits) - labels) / len(labels))
    d_vectors = np.zeros_like(vectors)
    np.add.at(d_vectors, inverse, d_inputs)
    np.add.at(
        grads["embeddings"],
        batch_features.features,
        d_vectors[segment_ids(np.diff(batch_features.offsets))],
    )
    return grads


def _fit_calibration_offset(doc_logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the offset to the document logits that minimises logistic loss, using bisection."""
    has_words = np.isfinite(doc_logits)
    low, high = -20.0, 20.0
    while high - low > 1e-3:
        mid = (low + high) / 2
        overpredicts = (
            sigmoid(doc_logits[has_words] + mid).sum() > labels[has_words].sum()
        )
        low, high = (low, mid) if overpredicts else (mid, high)
    return low
