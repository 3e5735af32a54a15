"""Pack sparse term profiles into blocks and compute dot products between blocks within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_SCHEMA = (
    "terms array<string>, contexts array<long>, holders array<long>, rows array<short>,"
    " weights array<double>"
)
PAIRS_SCHEMA = "term string, synonym string, similarity double, shared_contexts int"

_WEIGHTS_PER_BLOCK = 250_000
_PRODUCTS_PER_BATCH = 100_000
_CONTEXTS_PER_BATCH = 1024
# Dense matrix multiplication is cheaper for contexts shared by more than this fraction of pairs.
_COMMON_CONTEXT_FRACTION = 1 / 250


class PairCriteria(NamedTuple):
    """Pair filters. A term's top ``best`` pairs are ranked by similarity rounded to ``decimals``."""

    min_similarity: float
    min_shared: int
    best: int | None
    decimals: int


class _Block(NamedTuple):
    """A sparse term-by-context matrix in column-major order, with sorted terms.

    ``holders`` is the number of entries per context, and ``rows`` is the term index of each weight.
    """

    terms: pa.Array
    contexts: np.ndarray
    holders: np.ndarray
    rows: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, packed: pa.StructScalar) -> _Block:
        terms, *numeric_arrays = (packed[name].values for name in cls._fields)
        return cls(terms, *(values.to_numpy() for values in numeric_arrays))

    def columns(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.contexts)), self.holders)

    def lengths(self) -> np.ndarray:
        return np.sqrt(np.bincount(self.rows, self.weights**2, len(self.terms)))

    def matrix(self, values: np.ndarray | np.number) -> np.ndarray:
        dense = np.zeros((len(self.contexts), len(self.terms)), values.dtype)
        dense[self.columns(), self.rows] = values
        return dense

    def with_contexts(self, context_mask: np.ndarray) -> _Block:
        entry_mask = np.repeat(context_mask, self.holders)
        contexts = self.contexts[context_mask], self.holders[context_mask]
        return _Block(
            self.terms, *contexts, self.rows[entry_mask], self.weights[entry_mask]
        )

    def with_terms(self, term_mask: np.ndarray) -> _Block:
        entry_mask = term_mask[self.rows]
        entry_counts = np.bincount(
            self.columns()[entry_mask], minlength=len(self.contexts)
        )
        rows = (np.cumsum(term_mask, dtype=np.int16) - 1)[self.rows[entry_mask]]
        return _Block(
            self.terms.filter(term_mask),
            self.contexts,
            entry_counts,
            rows,
            self.weights[entry_mask],
        )


def pack(
    profiles: Iterable[pa.RecordBatch], most_terms: int
) -> Iterator[pa.RecordBatch]:
    """Pack rows of a ``term`` and its (context, weight) ``entries`` into ``BLOCK_SCHEMA`` rows."""
    for batch in profiles:
        for row_slice in _runs(
            pc.list_value_length(batch["entries"]).to_numpy(), _WEIGHTS_PER_BLOCK
        ):
            for start in range(row_slice.start, row_slice.stop, most_terms):
                chunk = batch[start : min(start + most_terms, row_slice.stop)].sort_by(
                    "term"
                )
                hashes, weights = (
                    field.to_numpy() for field in chunk["entries"].flatten().flatten()
                )
                rows = (
                    pc.list_parent_indices(chunk["entries"]).to_numpy().astype(np.int16)
                )
                order = np.argsort(hashes)
                contexts = np.unique(hashes, return_counts=True)
                block = _Block(chunk["term"], *contexts, rows[order], weights[order])
                list_arrays = [
                    pa.ListArray.from_arrays([0, len(values)], values)
                    for values in block
                ]
                yield pa.record_batch(list_arrays, names=block._fields)


def compare(
    meetings: Iterable[pa.RecordBatch], wanted: PairCriteria
) -> Iterator[pa.RecordBatch]:
    """Yield similar term pairs between each row's ``block`` and ``other``, in ``PAIRS_SCHEMA``.

    A block may be compared with itself.
    """
    for batch in meetings:
        for one, other in zip(
            map(_Block.of, batch["block"]), map(_Block.of, batch["other"])
        ):
            one = one.with_contexts(
                np.isin(one.contexts, other.contexts, assume_unique=True)
            )
            other = other.with_contexts(
                np.isin(other.contexts, one.contexts, assume_unique=True)
            )
            one, other = _prune_by_norm(one, other, wanted), _prune_by_norm(
                other, one, wanted
            )
            if len(one.terms) and len(other.terms):
                yield _find_similar_pairs(one, other, wanted)


def _prune_by_norm(one: _Block, other: _Block, wanted: PairCriteria) -> _Block:
    """Drop terms that cannot match: a dot product never exceeds the product of the norms."""
    meets_norm_bound = (
        one.lengths() * other.lengths().max() >= wanted.min_similarity - 1e-9
    )
    context_counts = np.bincount(one.rows, minlength=len(one.terms))
    return one.with_terms(meets_norm_bound & (context_counts >= wanted.min_shared))


def _find_similar_pairs(
    one: _Block, other: _Block, wanted: PairCriteria
) -> pa.RecordBatch:
    similarity, shared_counts = _compute_dot_products(one, other)
    is_similar = (similarity >= wanted.min_similarity) & (
        shared_counts >= wanted.min_shared
    )
    rows, cols = np.nonzero(
        np.triu(is_similar, 1) if one.terms[0] == other.terms[0] else is_similar
    )
    if wanted.best is not None:
        score = np.floor(similarity[rows, cols] * 10**wanted.decimals + 0.5)
        is_top_k = _top_k_mask(rows, score, wanted.best) | _top_k_mask(
            cols, score, wanted.best
        )
        rows, cols = rows[is_top_k], cols[is_top_k]
    terms = one.terms.take(rows), other.terms.take(cols)
    return pa.record_batch(
        {
            "term": pc.min_element_wise(*terms),
            "synonym": pc.max_element_wise(*terms),
            "similarity": similarity[rows, cols],
            "shared_contexts": shared_counts[rows, cols],
        }
    )


def _compute_dot_products(one: _Block, other: _Block) -> tuple[np.ndarray, np.ndarray]:
    """Return the dot product and shared context count for each pair of terms.

    Both blocks must list the same contexts.
    """
    num_rows = len(one.terms)
    num_cols = len(other.terms)
    dot_products = np.zeros((num_rows, num_cols))
    shared_counts = np.zeros((num_rows, num_cols), np.int32)
    is_common = (
        one.holders * other.holders > _COMMON_CONTEXT_FRACTION * num_rows * num_cols
    )
    batch_ids = (np.cumsum(is_common) - 1) // _CONTEXTS_PER_BATCH
    indicator = np.float32(1)
    for batch_id in np.unique(batch_ids[is_common]):
        left, right = (
            block.with_contexts(is_common & (batch_ids == batch_id))
            for block in (one, other)
        )
        dot_products += left.matrix(left.weights).T @ right.matrix(right.weights)
        shared_counts += (left.matrix(indicator).T @ right.matrix(indicator)).astype(
            np.int32
        )

    left = one.with_contexts(~is_common)
    right = other.with_contexts(~is_common)
    term_order = np.argsort(left.rows, kind="stable")
    columns = left.columns()[term_order]
    offsets = np.cumsum(right.holders) - right.holders
    for entry_slice in _runs(right.holders[columns], _PRODUCTS_PER_BATCH):
        left_indices = term_order[entry_slice]
        sizes = right.holders[columns[entry_slice]]
        right_indices = np.repeat(
            offsets[columns[entry_slice]] + sizes - np.cumsum(sizes), sizes
        )
        right_indices += np.arange(len(right_indices))
        flat_indices = (
            np.repeat(left.rows[left_indices].astype(np.intp) * num_cols, sizes)
            + right.rows[right_indices]
        )
        np.add.at(
            dot_products.ravel(),
            flat_indices,
            np.repeat(left.weights[left_indices], sizes) * right.weights[right_indices],
        )
        np.add.at(shared_counts.ravel(), flat_indices, np.int32(1))
    return dot_products, shared_counts


def _top_k_mask(rows: np.ndarray, score: np.ndarray, count: int) -> np.ndarray:
    """Return a mask of the top ``count`` scores in each row, breaking ties by input order."""
    order = np.argsort(rows.astype(np.int16), kind="stable")
    rows, score, mask = rows[order], score[order], np.zeros(len(rows), bool)
    offsets = np.flatnonzero(np.diff(rows, prepend=-1))
    sizes = np.diff(offsets, append=len(rows))
    for _ in range(min(count, sizes.max(initial=0))):
        max_indices = np.flatnonzero(
            score == np.repeat(np.maximum.reduceat(score, offsets), sizes)
        )
        row_argmax = max_indices[np.searchsorted(max_indices, offsets)]
        mask[order[row_argmax]], score[row_argmax] = True, -np.inf
    return mask


def _runs(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split into slices wherever the cumulative size reaches a new multiple of ``target_size``."""
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // target_size, prepend=-1)
    )
    return [slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)])]
