"""Aggregate tables updated incrementally from a stream, without rereading old records."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hoursift.functions.hours import HOUR_MS, hour_number
from hoursift.operators.collection import Collection
from hoursift.operators.vocabulary import count_occurrences
from hoursift.plans.query import Query
from hoursift.sources.store import Batch, Store
from hoursift.streaming.sink import start_stream

_TOTALS_TABLE = "totals"


class RunningTotals:
    """A stored table of measures per key, each aggregated with ``sum``, ``min`` or ``max``.

    Each micro-batch appends its partial aggregates, which are merged on read. Every ``fold_every``
    batches the table is compacted to one row per key. As a result, a batch's cost scales with its
    own keys, arbitrarily late updates are accepted, and executors keep no per-key state in memory.
    """

    keys: Sequence[str]
    measures: Mapping[str, Callable[[str], Column]]

    def __init__(self, spark: SparkSession, path: str, fold_every: int = 32) -> None:
        self.store = Store(spark, path)
        self._fold_every = fold_every

    def read(self) -> DataFrame:
        """Return the current totals, one row per key."""
        return self._merged(self.store.read(_TOTALS_TABLE))

    def _follow(
        self,
        stream: Collection,
        aggregate_batch: Callable[[Collection], DataFrame],
        interval: str | None,
    ) -> StreamingQuery:
        def write_batch(batch: Batch, batch_df: DataFrame) -> None:
            self._add(batch, aggregate_batch(stream.with_rows(batch_df)))

        return start_stream(
            stream.rows, self.store, _TOTALS_TABLE, write_batch, interval
        )

    def _add(self, batch: Batch, subtotals_df: DataFrame) -> None:
        parts = self.store.parts_in(_TOTALS_TABLE, None, batch.basis)
        if len(parts) >= self._fold_every:
            existing_df = self.store.read(_TOTALS_TABLE, parts).select(
                *subtotals_df.columns
            )
            subtotals_df = self._merged(subtotals_df.union(existing_df))
            batch.retire(_TOTALS_TABLE)
        batch.append(_TOTALS_TABLE, subtotals_df)

    def _merged(self, subtotals_df: DataFrame) -> DataFrame:
        agg_exprs = [
            agg_func(name).alias(name) for name, agg_func in self.measures.items()
        ]
        return subtotals_df.groupBy(*self.keys).agg(*agg_exprs)


class HourlyHits(RunningTotals):
    """Running ``hits`` count and ``last_timestamp`` for a search query, per hour and ``group``.

    ``window_start`` is the record's timestamp truncated to the hour.
    """

    measures = {"hits": F.sum, "last_timestamp": F.max}

    def __init__(
        self, spark: SparkSession, path: str, group: str, fold_every: int = 32
    ) -> None:
        super().__init__(spark, path, fold_every)
        self.keys = ("window_start", group)

    def follow(
        self, stream: Collection, query: Query, interval: str | None = None
    ) -> StreamingQuery:
        """Count the records in a streaming collection that match ``query``."""
        window_start = F.try_multiply(hour_number(F.col("timestamp")), F.lit(HOUR_MS))

        def aggregate_batch(micro_batch: Collection) -> DataFrame:
            hits_df = micro_batch.search(query).withColumn("window_start", window_start)
            return hits_df.groupBy(*self.keys).agg(
                F.count("*").alias("hits"), F.max("timestamp").alias("last_timestamp")
            )

        return self._follow(stream, aggregate_batch, interval)


class TermDictionary(RunningTotals):
    """Running ``doc_freq``, ``total_freq`` and ``first_received_ms`` for each ``term``."""

    keys = ("term",)
    measures = {"doc_freq": F.sum, "total_freq": F.sum, "first_received_ms": F.min}

    def follow(
        self, stream: Collection, field: str, interval: str | None = None
    ) -> StreamingQuery:
        """Count the terms of a text field in a stream, which must have a ``received_ms`` column."""
        first_received = F.min("received_ms").alias("first_received_ms")

        def aggregate_batch(micro_batch: Collection) -> DataFrame:
            tokens_df = micro_batch.tokens(field, "received_ms")
            return count_occurrences(tokens_df, "tokens", "term", also=[first_received])

        return self._follow(stream, aggregate_batch, interval)
