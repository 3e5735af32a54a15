"""Streaming alerts for incoming records that match saved searches."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegralType

from hoursift.operators.collection import Collection
from hoursift.operators.saved_searches import SavedSearches
from hoursift.sources.scratch import stage_lookup_table, stage_table
from hoursift.sources.store import Batch, Store
from hoursift.streaming.sink import start_stream

_ALERTS_TABLE = "alerts"
_KEY_RANGE_COLUMN = "key_range"
# Key ranges wrap around at this limit, which bounds the number of partitions a batch can touch.
_MAX_KEY_RANGES = 4096


class AlertStore:
    """A deduplicated alerts table with one row per ``search_id`` and matching record ``key``.

    Records can be redelivered or updated at any time, so a watermark cannot bound the
    deduplication state. Hits are therefore checked against the table instead of executor state.
    The table is partitioned into ranges of ``range_size`` keys, fixed at creation, and a
    micro-batch reads only the partitions its hits belong to. A partition is compacted once it has
    ``fold_every`` part directories.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        range_size: int = 1 << 22,
        fold_every: int = 16,
    ) -> None:
        self.store = Store(spark, path)
        self.key = key
        self._fold_every = fold_every
        self._range_size = self.store.state().properties.get("range_size", range_size)

    def read(self) -> DataFrame:
        """Return all committed alerts."""
        return self.store.read(_ALERTS_TABLE).select("search_id", self.key)

    def follow(
        self, stream: Collection, searches: SavedSearches, interval: str | None = None
    ) -> StreamingQuery:
        """Match a streaming collection against the saved searches and append new alerts."""

        def write_batch(batch: Batch, batch_df: DataFrame) -> None:
            hits_df = searches.hits(stream.with_rows(batch_df))
            self._add(batch, hits_df.select("search_id", self.key).distinct())

        return start_stream(
            stream.rows, self.store, _ALERTS_TABLE, write_batch, interval
        )

    def _add(self, batch: Batch, hits_df: DataFrame) -> None:
        is_integral_key = isinstance(hits_df.schema[self.key].dataType, IntegralType)
        range_id = (
            F.expr(f"`{self.key}` DIV {self._range_size}")
            if is_integral_key
            else F.hash(self.key)
        )
        key_range = F.pmod(F.coalesce(range_id, F.lit(0)), _MAX_KEY_RANGES).cast(
            "string"
        )
        staged_hits = stage_table(
            hits_df.withColumn(_KEY_RANGE_COLUMN, key_range), "new-hits"
        )
        join_keys = ["search_id", self.key]
        affected_ranges = [
            label
            for (label,) in staged_hits.rows.select(_KEY_RANGE_COLUMN)
            .distinct()
            .collect()
        ]

        output_df = staged_hits.rows
        if parts := self.store.parts_in(_ALERTS_TABLE, affected_ranges, batch.basis):
            existing_df = self.store.read(_ALERTS_TABLE, parts).select(
                *output_df.columns
            )
            duplicates_df = stage_lookup_table(
                existing_df.join(staged_hits.for_lookup(), join_keys, "left_semi"),
                "seen-hits",
            )
            part_counts = Counter(part.label for part in parts)
            ranges_to_compact = [
                label
                for label, count in part_counts.items()
                if count >= self._fold_every
            ]
            output_df = output_df.join(duplicates_df, join_keys, "left_anti").union(
                existing_df.where(F.col(_KEY_RANGE_COLUMN).isin(ranges_to_compact))
            )
            batch.retire(_ALERTS_TABLE, ranges_to_compact)
        batch.set("range_size", self._range_size)
        batch.append_divided(
            _ALERTS_TABLE,
            output_df.hint("rebalance", _KEY_RANGE_COLUMN),
            _KEY_RANGE_COLUMN,
            sorted_by=[self.key],
        )
