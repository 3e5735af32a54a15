"""Compute partial word co-occurrence counts within a task, for Spark to aggregate."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Token delimiter. It never occurs inside a token.
SEPARATOR = "\x1f"
COOCCURRENCE_SCHEMA = "one long, word string, others array<long>, counts array<int>"

_TOKENS_AT_ONCE = 2_000_000


def count(
    texts: Iterable[pa.RecordBatch], window: int, turn: int = 0, turns: int = 1
) -> Iterator[pa.RecordBatch]:
    """Yield partial counts in ``COOCCURRENCE_SCHEMA``, one chunk of texts at a time.

    Each input row has delimited tokens in ``words`` and their count in ``size``. Words are keyed by
    hash, and each pair is stored under the lower hash, which takes half the space of one row per
    pair. Each word is also paired with itself to record its frequency. The output is
    hash-partitioned by word into ``turns`` passes, and only pass ``turn`` is emitted.
    """
    return (
        _count_chunk_cooccurrences(chunk, window, turn, turns)
        for chunk in _iter_text_chunks(texts)
    )


def _iter_text_chunks(texts: Iterable[pa.RecordBatch]) -> Iterator[pa.Array]:
    buffer, remaining_capacity = [], _TOKENS_AT_ONCE
    for batch in texts:
        while len(batch):
            cumulative_sizes = np.cumsum(batch["size"].to_numpy())
            num_rows = min(
                int(np.searchsorted(cumulative_sizes, remaining_capacity)) + 1,
                len(batch),
            )
            buffer.append(batch["words"][:num_rows])
            batch = batch[num_rows:]
            remaining_capacity = remaining_capacity - cumulative_sizes[num_rows - 1]
            if remaining_capacity <= 0:
                yield pa.concat_arrays(buffer)
                buffer, remaining_capacity = [], _TOKENS_AT_ONCE
    if buffer:
        yield pa.concat_arrays(buffer)


def _count_chunk_cooccurrences(
    texts: pa.Array, window: int, turn: int, turns: int
) -> pa.RecordBatch:
    tokens = pc.split_pattern(texts, SEPARATOR)
    encoded = tokens.flatten().dictionary_encode()
    hashes = pd.util.hash_array(
        encoded.dictionary.to_numpy(zero_copy_only=False), categorize=False
    )
    hashes, dictionary_indices, hash_ranks = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    word_ids = hash_ranks[encoded.indices.to_numpy()]
    text_ids = pc.list_parent_indices(tokens).to_numpy()

    def encode_pairs_at(distance: int) -> np.ndarray:
        left = word_ids[:-distance]
        right = word_ids[distance:]
        is_valid_pair = (text_ids[:-distance] == text_ids[distance:]) & (left != right)
        return (np.minimum(left, right) << 32 | np.maximum(left, right))[is_valid_pair]

    pairs = np.concatenate(
        [word_ids << 32 | word_ids, *map(encode_pairs_at, range(1, window + 1))]
    )
    in_current_pass = hashes % turns == turn
    pairs, counts = np.unique(pairs[in_current_pass[pairs >> 32]], return_counts=True)
    offsets = pa.array(
        np.searchsorted(pairs, np.arange(len(hashes) + 1) << 32), pa.int32()
    )
    return pa.record_batch(
        {
            "one": hashes.view(np.int64),
            "word": encoded.dictionary.take(dictionary_indices),
            "others": pa.ListArray.from_arrays(
                offsets, hashes.view(np.int64)[pairs & 0xFFFFFFFF]
            ),
            "counts": pa.ListArray.from_arrays(offsets, counts.astype(np.int32)),
        }
    ).filter(in_current_pass)
