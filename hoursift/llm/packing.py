"""Serialize integer columns compactly for shuffles, and store named buffers in mappable files."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs

from hoursift.llm.arrays import run_offsets


def pack(columns: Sequence[np.ndarray]) -> bytes:
    """Encode columns of non-negative integers as varints and compress them with Zstandard.

    The 7-bit groups are stored in byte planes: the first group of every value, then the second
    group of each value that has one, and so on.
    """
    values = np.concatenate(
        [[len(columns), *map(len, columns)], *columns], dtype=np.int64
    )
    planes = [len(values).to_bytes(8, "little")]
    while len(values):
        has_continuation = values > 0x7F
        planes.append(
            (values.astype(np.uint8) | has_continuation.view(np.uint8) << 7).tobytes()
        )
        values = values.compress(has_continuation) >> 7
    return zstandard.compress(b"".join(planes), 1)


def unpack(packed: bytes) -> list[np.ndarray]:
    """Decode the output of ``pack`` back into integer columns."""
    data = zstandard.decompress(packed)
    offset = 8
    count = int.from_bytes(data[:8], "little")
    planes = []
    while count:
        plane = np.frombuffer(data, np.uint8, count, offset)
        planes.append((plane & 0x7F, np.flatnonzero(plane > 0x7F)))
        offset, count = offset + count, len(planes[-1][1])
    values = np.zeros(0, np.int64)
    for low_bits, continuation_indices in reversed(planes):
        high_bits = values
        values = low_bits.astype(np.int64)
        values[continuation_indices] |= high_bits << 7
    lengths = values[1 : 1 + values[0]]
    return np.split(values[1 + len(lengths) :], np.cumsum(lengths[:-1]))


def delta_encode(major: np.ndarray, minor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Delta-encode sorted pairs, restarting the ``minor`` deltas whenever ``major`` changes."""
    major_deltas = np.diff(major, prepend=0)
    return major_deltas, np.where(major_deltas, minor, np.diff(minor, prepend=0))


def delta_decode(
    major_deltas: np.ndarray, minor_deltas: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Invert ``delta_encode``. Cumulative sums may overflow, but their differences stay correct."""
    major = np.cumsum(major_deltas)
    cumulative_sums = np.cumsum(minor_deltas)
    offsets = run_offsets(major)
    return major, cumulative_sums - np.repeat(
        (cumulative_sums - minor_deltas)[offsets[:-1]], np.diff(offsets)
    )


def write_parts(uri: str, parts: Mapping[str, bytes]) -> None:
    """Write named buffers to a file atomically, so that task retries are safe."""
    filesystem, path = _resolve_filesystem(uri)
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    table = pa.table(
        {name: pa.array([data], pa.large_binary()) for name, data in parts.items()}
    )
    with filesystem.open_output_stream(temp_path) as file, pa.ipc.new_file(
        file, table.schema
    ) as writer:
        writer.write(table)
    filesystem.move(temp_path, path)


def load_parts(uri: str) -> dict[str, np.ndarray]:
    """Load named buffers by memory-mapping a local or mounted file, or fetching a remote one."""
    filesystem, path = _resolve_filesystem(uri)
    is_local = isinstance(filesystem, fs.LocalFileSystem)
    with pa.memory_map(path) if is_local else filesystem.open_input_file(path) as file:
        batch = pa.ipc.open_file(file).get_batch(0)
    return {
        name: np.frombuffer(batch[name][0].as_buffer(), np.uint8)
        for name in batch.schema.names
    }


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve an absolute Hadoop URI to an Arrow filesystem and path."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
