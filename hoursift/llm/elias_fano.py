"""Elias-Fano encoded sequences and trie levels (Pibiri and Venturini, 2017).

All structures are serialised as raw bytes and read in place, so they can be memory-mapped.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np

from hoursift.llm.arrays import lengths_to_offsets

_QUANTISATION_STEP = 2.0**-10


class EliasFano:
    """A non-decreasing integer sequence with low bits stored verbatim and high bits in unary.

    The constructor builds a select index of the positions of the ones and zeros in the unary part.
    """

    def __init__(self, data: np.ndarray) -> None:
        self._count, self._width, low_bytes = map(int, np.frombuffer(data, "<i8", 3))
        low = data[24 : 24 + low_bytes]
        high = data[24 + low_bytes :]
        self._low_words = np.ndarray(low_bytes - 7, "<i8", low, strides=(1,))
        bits = np.unpackbits(high).view(bool)
        self._ones = np.flatnonzero(bits)
        self._zeros = np.flatnonzero(~bits)

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        """Encode non-decreasing values below ``2 ** 57`` as bytes."""
        count = len(values)
        max_value = int(values.max(initial=0))
        width = max((max_value // max(count, 1)).bit_length() - 1, 0)
        value_bytes = values.astype("<i8").view(np.uint8).reshape(count, 8)
        low_bits = np.unpackbits(value_bytes, axis=1, count=width, bitorder="little")
        low = np.packbits(low_bits, bitorder="little").tobytes() + bytes(8)
        # A zero precedes each bucket of equal high bits, with an empty sentinel bucket at the end.
        high = np.zeros(count + (max_value >> width) + 3, bool)
        high[(values >> width) + np.arange(1, count + 1)] = True
        header = np.array([count, width, len(low)], "<i8")
        return header.tobytes() + low + np.packbits(high).tobytes()

    def __len__(self) -> int:
        return self._count

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return (self._ones[indices] - indices - 1) << self._width | self._low(indices)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        bucket = np.minimum(targets >> self._width, len(self._zeros) - 2)
        left = self._zeros[bucket] - bucket
        bucket_end = self._zeros[bucket + 1] - bucket - 1
        target_low_bits = targets & ((1 << self._width) - 1)
        right = bucket_end.copy()
        active = np.flatnonzero(left < right)
        while len(active):
            middle = (left[active] + right[active]) >> 1
            is_below = self._low(middle) < target_low_bits[active]
            left[active[is_below]] = middle[is_below] + 1
            right[active[~is_below]] = middle[~is_below]
            active = active[left[active] < right[active]]
        return left, (left < bucket_end) & (self._low(left) == target_low_bits)

    def _low(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self._width
        return self._low_words[bit_offsets >> 3] >> (bit_offsets & 7) & (
            (1 << self._width) - 1
        )


class TrieLevel:
    """The nodes at one depth of a trie, sorted by parent and label.

    ``pointers`` holds the start offset of each parent's children. Labels are offset by the last
    value of the previous sibling group, so the level is monotonic and a single successor search
    finds any child.
    """

    def __init__(self, parts: Mapping[str, np.ndarray], name: str) -> None:
        self._pointers = EliasFano(parts[f"{name}.pointers"])
        self._labels = EliasFano(parts[f"{name}.labels"])

    @staticmethod
    def encode(name: str, pointers: np.ndarray, labels: np.ndarray) -> dict[str, bytes]:
        """Encode a level where parent ``p`` has children ``labels[pointers[p]:pointers[p + 1]]``."""
        deltas = np.diff(labels, prepend=0)
        first_child_idx = pointers[pointers < len(labels)]
        deltas[first_child_idx] = labels[first_child_idx] + 1
        return {
            f"{name}.pointers": EliasFano.encode(pointers),
            f"{name}.labels": EliasFano.encode(lengths_to_offsets(deltas)),
        }

    def children(self, parents: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Look up the child for each (parent, label) pair. -1 means missing in inputs and output."""
        valid_idx = np.flatnonzero((parents >= 0) & (labels >= 0))
        start = self._pointers[parents[valid_idx]]
        end = self._pointers[parents[valid_idx] + 1]
        positions, is_equal = self._labels.successor(
            self._labels[start] + labels[valid_idx] + 1
        )
        child_ids = np.full(len(parents), -1)
        child_ids[valid_idx] = np.where(
            is_equal & (positions <= end), positions - 1, -1
        )
        return child_ids


class QuantisedArray:
    """A 16-bit fixed-point array. The step is constant, so values are quantised independently."""

    def __init__(self, data: np.ndarray) -> None:
        self._codes = np.frombuffer(data, "<i2")

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        """Quantise values between -31 and 31 and encode them as bytes."""
        return np.rint(values / _QUANTISATION_STEP).astype("<i2").tobytes()

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return self._codes[indices] * _QUANTISATION_STEP
