"""Trie shards of a smoothed trigram model, and the frequent-word vocabulary they share.

For a trigram ``u v w``, each order is a Dirichlet posterior with the next lower order as its prior
(MacKay and Peto, 1995)::

    P(w | v)   = (c(v w)   + m(v)   * P(w))     / (c(v)   + m(v))
    P(w | u v) = (c(u v w) + m(u v) * P(w | v)) / (c(u v) + m(u v))

The trie levels are ordered ``v``, ``w``, ``u``. A context's backoff weight ``m / (c + m)`` is
applied one token early, when that context is the current bigram (Heafield, Koehn and Lavie, 2012).
Scoring a token therefore needs only one path in one shard, and a frequent word can be partitioned
across shards by its successors without changing any probability.

Probabilities are stored as ratios to ``P(w)``, so a shard can score words that it does not contain.
``P(w)`` itself is computed from the word's exact count, which is 0 for an unseen word.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from hoursift.llm.arrays import hash_strings, mix64, run_offsets
from hoursift.llm.elias_fano import EliasFano, TrieLevel, QuantisedArray

# The same token marks both the start and the end of a text.
BOUNDARY = 0
# Additive smoothing, applied to every word and to one extra entry representing all unseen words.
UNSEEN_PSEUDOCOUNT = 0.1

# Prior strengths in pseudo-observations, scaled by a power of the context count to match the growth
# in distinct successors under Heaps' law.
_BIGRAM_PRIOR = 16.0
_TRIGRAM_PRIOR = 64.0
_HEAPS_POWER = 2 / 3
# To limit skew, a word is split across shards once it would fill this fraction of one shard.
_PIECE_SHARE = 0.125


def hash_words(words: pa.Array) -> np.ndarray:
    """Return 55-bit word hashes, which fit in eight bytes when packed."""
    return (hash_strings(words) >> 9).view(np.int64)


class Vocabulary:
    """A word-to-id mapping: frequent words use their 1-based rank, and rare words a hash-based id.

    The frequent-word table is only an optimisation. Rare-word counts are stored in the shards, and
    the model treats both kinds of word identically.
    """

    def __init__(self, parts: Mapping[str, np.ndarray]) -> None:
        self._hashes, self._ranks, self._counts, totals = (
            np.require(parts[name].view("<i8"), requirements="A")
            for name in ("hashes", "ranks", "counts", "totals")
        )
        self.tokens, self.distinct, self.shards = map(int, totals)
        self.unigram_total = self.tokens + UNSEEN_PSEUDOCOUNT * (self.distinct + 1)
        self.first_rare = len(self._hashes) + 1
        self.has_rare_words = self._counts.sum() < self.tokens

    @staticmethod
    def encode(
        hashes: np.ndarray,
        counts: np.ndarray,
        num_texts: int,
        num_tokens: int,
        num_distinct: int,
        num_shards: int,
    ) -> dict[str, bytes]:
        """Serialise the frequent words and corpus totals into named buffers."""
        by_rank = np.lexsort((hashes, -counts))
        by_hash = np.argsort(hashes[by_rank])
        parts = {
            "hashes": hashes[by_rank][by_hash],
            "ranks": by_hash + 1,
            "counts": np.concatenate(([num_texts], counts[by_rank], [0])),
            "totals": np.array([num_tokens, num_distinct, num_shards]),
        }
        return {name: values.astype("<i8").tobytes() for name, values in parts.items()}

    def ids(self, words: pa.Array) -> np.ndarray:
        """Return the id of each word."""
        hashes = hash_words(words)
        order = np.argsort(hashes)
        positions = np.searchsorted(self._hashes, hashes[order])
        in_bounds = positions < len(self._hashes)
        order = order[in_bounds]
        positions = positions[in_bounds]
        is_frequent = self._hashes[positions] == hashes[order]
        ids = hashes + self.first_rare
        ids[order[is_frequent]] = self._ranks[positions[is_frequent]]
        return ids

    def counts(self, ids: np.ndarray) -> np.ndarray:
        """Return the corpus count of each frequent word, or 0 for any other word."""
        return self._counts.take(ids, mode="clip")

    def prior(self, counts: np.ndarray) -> np.ndarray:
        """Return smoothed unigram probabilities for the given word counts."""
        return (counts + UNSEEN_PSEUDOCOUNT) / self.unigram_total

    def shard(self, v: np.ndarray, w: np.ndarray) -> np.ndarray:
        """Return the shard id of each bigram."""
        tokens_per_bucket = max(_PIECE_SHARE * self.tokens / self.shards, 1)
        salt_buckets = (self.counts(v) / tokens_per_bucket).astype(np.uint64) + 1
        salted_hash = (mix64(v.view(np.uint64)) >> 1) + mix64(
            w.view(np.uint64)
        ) % salt_buckets
        return (salted_hash % self.shards).astype(np.min_scalar_type(self.shards))


class Trigrams(NamedTuple):
    """Word id columns in trie level order, with a ``value`` per trigram such as its count."""

    v: np.ndarray
    w: np.ndarray
    u: np.ndarray
    value: np.ndarray

    @classmethod
    def concat(cls, parts: list[Trigrams]) -> Trigrams:
        """Concatenate one or more batches of trigrams."""
        return cls(*map(np.concatenate, zip(*parts)))

    def take(self, indices: np.ndarray | slice) -> Trigrams:
        """Return the selected rows."""
        return Trigrams(*(column[indices] for column in self))

    def relabelled(self, first_rare: int) -> tuple[Trigrams, np.ndarray]:
        """Remap rare word ids to a dense range in order; return the rows and the original rare ids."""
        labels = np.concatenate(self[:3])
        rare_indices = np.flatnonzero(labels >= first_rare)
        rare_ids, rank = np.unique(labels[rare_indices], return_inverse=True)
        labels[rare_indices] = first_rare + rank
        return Trigrams(*np.split(labels, 3), self.value), rare_ids

    def by_bigram(self, first_rare: int) -> Trigrams:
        """Return the rows sorted by ``v`` and ``w``."""
        dense, _ = self.relabelled(first_rare)
        return self.take(np.argsort(dense.v << 32 | dense.w))

    def summed(self, first_rare: int) -> Trigrams:
        """Group by trigram and sum the values, returning sorted rows."""
        dense, _ = self.relabelled(first_rare)
        keys = (
            np.unique(dense.v << 32 | dense.w, return_inverse=True)[1] << 32 | dense.u
        )
        order = np.argsort(keys)
        starts = run_offsets(keys[order])[:-1]
        return self.take(order[starts])._replace(
            value=np.add.reduceat(self.value[order], starts)
        )


class Trie:
    """A model shard, read in place from its serialised buffers."""

    def __init__(self, parts: Mapping[str, np.ndarray], vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._rare = EliasFano(parts["rare"])
        self._tokens_before = EliasFano(parts["v.counts"])
        self._levels = [TrieLevel(parts, name) for name in "vwu"]
        self._bigram, self._backoff, self._trigram = (
            QuantisedArray(parts[name])
            for name in ("w.probability", "w.backoff", "u.probability")
        )

    @staticmethod
    def encode(
        trigram_counts: Trigrams, vocabulary: Vocabulary, rare_counts: np.ndarray
    ) -> dict[str, bytes]:
        """Serialise a shard into named buffers, given its sorted, distinct trigrams and their counts.

        ``rare_counts`` holds the corpus count of each rare word in the shard, ordered by word id.
        """
        (v, w, u, count), rare_ids = trigram_counts.relabelled(vocabulary.first_rare)
        cumulative_counts = np.concatenate(([0], np.cumsum(count)))
        bigram_offsets = run_offsets(v, w)
        bigram_v = v[bigram_offsets[:-1]]
        bigram_w = w[bigram_offsets[:-1]]
        bigram_count = np.diff(cumulative_counts[bigram_offsets])
        root_offsets = run_offsets(bigram_v)

        word_count = np.append(
            vocabulary.counts(np.arange(vocabulary.first_rare)), rare_counts
        )
        prior = vocabulary.prior(word_count)
        bigram_ratio = _bigram_ratio(
            word_count[bigram_v], bigram_count / prior[bigram_w]
        )
        backoff = 1 / (
            1
            + bigram_count
            / _context_prior(vocabulary.tokens, prior, bigram_v, bigram_w)
        )
        trigram_ratio = (
            count / prior[w] / _context_prior(vocabulary.tokens, prior, u, v)
        )
        trigram_ratio += np.repeat(bigram_ratio, np.diff(bigram_offsets))
        return {
            "rare": EliasFano.encode(rare_ids),
            **TrieLevel.encode(
                "v", np.array([0, len(root_offsets) - 1]), bigram_v[root_offsets[:-1]]
            ),
            "v.counts": EliasFano.encode(
                cumulative_counts[bigram_offsets[root_offsets]]
            ),
            **TrieLevel.encode("w", root_offsets, bigram_w),
            "w.probability": QuantisedArray.encode(np.log10(bigram_ratio)),
            "w.backoff": QuantisedArray.encode(np.log10(backoff)),
            **TrieLevel.encode("u", bigram_offsets, u),
            "u.probability": QuantisedArray.encode(np.log10(trigram_ratio)),
        }

    def look_up(self, trigrams: Trigrams) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's log10 adjustment to the unigram score, and this shard's count of ``v``."""
        nodes = [np.zeros(len(trigrams.v), np.int64)]
        for level, ids in zip(self._levels, trigrams):
            nodes.append(level.children(nodes[-1], self._labels(ids)))
        _, root_nodes, bigram_nodes, trigram_nodes = nodes

        root_hits = np.flatnonzero(root_nodes >= 0)
        shard_counts = np.zeros(len(root_nodes), np.int64)
        shard_counts[root_hits] = (
            self._tokens_before[root_nodes[root_hits] + 1]
            - self._tokens_before[root_nodes[root_hits]]
        )
        # A frequent ``v`` has its count in the vocabulary; a rare one is never split across shards.
        log_ratios = np.log10(
            _bigram_ratio(
                np.maximum(self._vocabulary.counts(trigrams.v), shard_counts), 0
            )
        )
        bigram_hits = np.flatnonzero(bigram_nodes >= 0)
        trigram_hits = np.flatnonzero(trigram_nodes >= 0)
        log_ratios[bigram_hits] = self._bigram[bigram_nodes[bigram_hits]]
        log_ratios[trigram_hits] = self._trigram[trigram_nodes[trigram_hits]]
        log_ratios[bigram_hits] += self._backoff[bigram_nodes[bigram_hits]]
        return log_ratios, shard_counts

    def _labels(self, ids: np.ndarray) -> np.ndarray:
        labels = ids.copy()
        first_rare = self._vocabulary.first_rare
        rare_indices = np.flatnonzero(ids >= first_rare)
        rank, is_known = self._rare.successor(ids[rare_indices])
        labels[rare_indices] = np.where(is_known, first_rare + rank, -1)
        return labels


def _bigram_ratio(context_count: np.ndarray, scaled_count: np.ndarray) -> np.ndarray:
    """Compute ``P(w | v) / P(w)`` from ``c(v)`` and ``c(v w) / P(w)``."""
    prior_strength = _BIGRAM_PRIOR * np.maximum(context_count, 1) ** _HEAPS_POWER
    return (scaled_count + prior_strength) / (context_count + prior_strength)


def _context_prior(
    num_tokens: int, prior: np.ndarray, first_ids: np.ndarray, second_ids: np.ndarray
) -> np.ndarray:
    """Compute the prior strength of each two-word context.

    This uses the expected count under independence, which is available to every shard. Contexts
    never span a text boundary.
    """
    expected_count = num_tokens * prior[first_ids] * prior[second_ids]
    return np.where(
        second_ids == BOUNDARY,
        np.inf,
        _TRIGRAM_PRIOR * (1 + expected_count) ** _HEAPS_POWER,
    )
