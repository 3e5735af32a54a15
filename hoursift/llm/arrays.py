"""Vectorised handling of batches of texts inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Working arrays take some tens of bytes for each byte of text.
SLICE_BYTES = 2 << 20
_BYTES_PER_ROW = 128

# The increment of the SplitMix64 generator; its two multipliers are in ``mix``.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers, one to one."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive runs starts, followed by where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of some consecutive runs, the number of its run."""
    return np.repeat(np.arange(len(lengths)), lengths)


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """For each element of some consecutive runs, its place in its run."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the runs of equal rows in some sorted columns."""
    edges = np.ones(len(columns[0]) + 1, bool)
    edges[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(edges)


def split_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that each weigh at most ``limit`` and one element more."""
    for start, end in pairwise(run_offsets(lengths_to_offsets(weights)[:-1] // limit)):
        yield slice(int(start), int(end))


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """The length of each text in UTF-8."""
    return pc.binary_length(texts).to_numpy()


def split_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches, between rows, into parts with about ``limit`` bytes in the column ``text``."""
    for batch in batches:
        for portion in split_by_weight(
            byte_lengths(batch["text"]) + _BYTES_PER_ROW, limit
        ):
            yield batch[portion]


def to_utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of some texts without nulls, end to end, and the offsets of the texts in them."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = texts.cast(pa.large_string())
    _, offsets, data = wide.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(wide) + 1, 8 * wide.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``utf8``."""
    buffers = pa.py_buffer(offsets), pa.py_buffer(data)
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string that is the same in every process."""
    data, offsets = to_utf8(strings)
    placed = (segment_positions(np.diff(offsets)) + 1).view(np.uint64) << np.uint64(
        8
    ) | data
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(mix64(placed * GOLDEN_RATIO_64), out=sums[1:])
    return mix64(np.diff(sums[offsets]))


class EncodedWords(NamedTuple):
    """The words of some texts, end to end, as ``codes`` into the ``distinct`` ones."""

    distinct: pa.Array
    codes: np.ndarray
    per_text: np.ndarray


def split_words(texts: pa.Array, separators: bytes = b"") -> EncodedWords:
    """Split texts at ASCII white space and at any further ASCII ``separators``."""
    if separators:
        data, offsets = to_utf8(texts)
        to_spaces = bytes.maketrans(separators, b" " * len(separators))
        texts = from_utf8(data.tobytes().translate(to_spaces), offsets)
    lists = pc.ascii_split_whitespace(texts)
    pieces = lists.flatten()
    # White space at either end of a text leaves an empty piece.
    is_word = byte_lengths(pieces) > 0
    coded = pieces.filter(is_word).dictionary_encode()
    per_text = np.diff(lengths_to_offsets(is_word)[lists.offsets.to_numpy()])
    return EncodedWords(coded.dictionary, coded.indices.to_numpy(), per_text)
