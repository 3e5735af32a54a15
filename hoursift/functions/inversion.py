"""Turning the token arrays of a batch of records into postings, within a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

POSTING_SCHEMA = "term string, tf int, positions array<int>"

_POSTINGS_AT_ONCE = 20_000


def invert(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace ``tokens`` by a ``POSTING`` per distinct one, each batch by ``date`` and ``term``."""
    for batch in batches:
        tokens = batch["tokens"].flatten()
        records = batch.drop_columns("tokens")
        record = pc.list_parent_indices(batch["tokens"]).to_numpy()
        position = (
            np.arange(len(record))
            - np.searchsorted(record, np.arange(len(batch)))[record]
        )
        held = pc.indices_nonzero(tokens.is_valid()).to_numpy()
        terms = tokens.drop_null().dictionary_encode()
        hour = pc.rank(batch["date"], tiebreaker="dense").to_numpy()[record[held]]
        key = hour << 32 | pc.rank(terms.dictionary).take(terms.indices).to_numpy()
        order = np.argsort(key, kind="stable")
        key, held = key[order], held[order]
        record = record[held]
        begins = np.ones(len(held) + 1, bool)
        begins[1:-1] = (key[1:] != key[:-1]) | (record[1:] != record[:-1])
        bounds = np.flatnonzero(begins).astype(np.int32)
        positions = pa.ListArray.from_arrays(bounds, position[held].astype(np.int32))
        for start in range(0, len(positions), _POSTINGS_AT_ONCE):
            some = positions[start : start + _POSTINGS_AT_ONCE]
            first = bounds[start : start + len(some)]
            yield (
                records.take(record[first])
                .append_column("term", tokens.take(held[first]))
                .append_column("tf", some.value_lengths())
                .append_column("positions", some)
            )
