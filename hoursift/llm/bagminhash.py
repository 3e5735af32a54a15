"""Word shingle multisets, BagMinHash signatures (Ertl, 2018) and exact Jaccard similarity."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hoursift.llm.arrays import (
    GOLDEN_RATIO_64,
    hash_strings,
    mix64,
    lengths_to_offsets,
    segment_ids,
    segment_positions,
    split_by_weight,
    run_offsets,
    split_words,
)

# The text index and shingle hash are packed into one 64-bit key so a single sort orders both.
_SHINGLE_BITS = 48
# Arrival times are fixed-point so their sums don't depend on how many samples are drawn at once.
_FIXED_POINT_SCALE = 2.0**40
_INT64_MAX = np.iinfo(np.int64).max
_MATRIX_CELLS = 1 << 21


class ShingleBags(NamedTuple):
    """The distinct ``shingles`` of each text, with their counts (``weights``) and ``bag`` IDs."""

    bag: np.ndarray
    shingles: np.ndarray
    weights: np.ndarray
    sizes: np.ndarray

    def occurrences(self) -> tuple[np.ndarray, np.ndarray]:
        """Expand bags into sets, returning a bag ID and hash per (shingle, occurrence index)."""
        shingle_idx = segment_ids(self.weights)
        occurrence_idx = segment_positions(self.weights).view(np.uint64)
        return self.bag[shingle_idx], mix64(
            self.shingles[shingle_idx] + occurrence_idx * GOLDEN_RATIO_64
        )


def build_shingle_bags(texts: pa.Array, width: int) -> ShingleBags:
    """Count shingles of ``width`` lowercased words. Shorter or empty texts yield one shingle."""
    if len(texts) > 1 << (64 - _SHINGLE_BITS):
        raise ValueError("too many texts for one batch")
    words = split_words(pc.utf8_lower(texts))
    padded_lengths = np.maximum(words.per_text, width)
    starts = lengths_to_offsets(padded_lengths)
    padded_hashes = np.zeros(starts[-1] + width, np.uint64)
    word_positions = np.repeat(starts[:-1], words.per_text) + segment_positions(
        words.per_text
    )
    padded_hashes[word_positions] = hash_strings(words.distinct)[words.codes]
    rolling_hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(width):
        rolling_hashes = (
            rolling_hashes * GOLDEN_RATIO_64
            + padded_hashes[offset : offset + starts[-1]]
        )

    sizes = padded_lengths - width + 1
    hashes = mix64(
        rolling_hashes[np.repeat(starts[:-1], sizes) + segment_positions(sizes)]
    )
    keys = np.sort(
        segment_ids(sizes).view(np.uint64) << _SHINGLE_BITS
        | hashes >> (64 - _SHINGLE_BITS)
    )
    key_offsets = run_offsets(keys)
    distinct_keys = keys[key_offsets[:-1]]
    bag_ids = (distinct_keys >> _SHINGLE_BITS).view(np.int64)
    return ShingleBags(
        bag_ids, distinct_keys & ((1 << _SHINGLE_BITS) - 1), np.diff(key_offsets), sizes
    )


def signatures(bags: ShingleBags, length: int) -> np.ndarray:
    """Return one signature per bag. Per-column collision probability is the bags' Jaccard index.

    Each unit level of a shingle's weight has a Poisson process whose points are assigned to random
    columns, and each column keeps its minimum arrival time. Levels are grouped as 1, 2, 3-4, 5-8
    and so on. Each group is sampled as one process at the combined rate; random bits then bisect
    the group to select each point's level, and the point is accepted if the weight covers it. A
    process stops once it passes the signature's maximum, usually at its first point.
    """
    group_counts = np.frexp(bags.weights - 1)[1] + 1
    shingle_idx = segment_ids(group_counts)
    group = segment_positions(group_counts)
    base_level = (1 << group) >> 1
    bag_ids = bags.bag[shingle_idx]
    rate = np.maximum(base_level, 1)
    level_limit = bags.weights[shingle_idx] - base_level
    rng_state = mix64(bags.shingles[shingle_idx] << 8 | group.view(np.uint64))
    last_time = np.zeros(len(rng_state), np.int64)

    min_times = np.full((len(bags.sizes), length), _INT64_MAX)
    num_incomplete = len(min_times)
    while len(rng_state):
        num_draws = max(1, num_incomplete * length // len(rng_state))
        counters = (
            rng_state
            + np.arange(1, num_draws + 1, dtype=np.uint64)[:, None] * GOLDEN_RATIO_64
        )
        random_bits = mix64(counters)
        uniform = ((random_bits >> 24).view(np.int64) + 0.5) / 2.0**40
        times = last_time + np.cumsum(
            (np.log(uniform) * (-_FIXED_POINT_SCALE / rate)).astype(np.int64), axis=0
        )
        column = (random_bits.view(np.int64) & 0xFFFFFF) * length >> 24
        level = mix64(random_bits).view(np.int64) & (rate - 1)
        points = np.where(level < level_limit, times, _INT64_MAX)
        np.minimum.at(
            min_times.ravel(), (bag_ids * length + column).ravel(), points.ravel()
        )

        row_max = min_times.max(axis=1)
        num_incomplete = np.count_nonzero(row_max == _INT64_MAX)
        active = np.flatnonzero(times[-1] < row_max[bag_ids])
        rng_state = counters[-1][active]
        last_time = times[-1][active]
        bag_ids = bag_ids[active]
        rate = rate[active]
        level_limit = level_limit[active]
    return min_times


def band_hashes(signature_matrix: np.ndarray, band_length: int) -> np.ndarray:
    """Hash each complete LSH band of each signature, using a different seed per band."""
    num_bands = signature_matrix.shape[1] // band_length
    hashes = np.arange(1, num_bands + 1, dtype=np.uint64) * GOLDEN_RATIO_64
    for i in range(band_length):
        hashes = mix64(
            hashes
            + signature_matrix[:, i * num_bands : (i + 1) * num_bands].view(np.uint64)
        )
    return hashes.view(np.int64)


def pairwise_weighted_jaccard(bags: ShingleBags) -> np.ndarray:
    """Return the exact weighted Jaccard index, sum(min) / sum(max), for every pair of bags."""
    bag_ids, hashes = bags.occurrences()
    order = np.argsort(hashes)
    doc_freqs = np.diff(run_offsets(hashes[order]))
    bag_ids = bag_ids[order][np.repeat(doc_freqs > 1, doc_freqs)]
    doc_freqs = doc_freqs[doc_freqs > 1]
    starts = lengths_to_offsets(doc_freqs)
    num_bags = len(bags.sizes)

    intersection = np.zeros((num_bags, num_bags))
    for chunk in split_by_weight(np.full(len(doc_freqs), num_bags), _MATRIX_CELLS):
        incidence = np.zeros((chunk.stop - chunk.start, num_bags), np.float32)
        incidence[
            segment_ids(doc_freqs[chunk]),
            bag_ids[starts[chunk.start] : starts[chunk.stop]],
        ] = 1
        intersection += incidence.T @ incidence
    np.fill_diagonal(intersection, bags.sizes)
    return intersection / (bags.sizes[:, None] + bags.sizes - intersection)
