"""Compact sketches for approximate queries over an archive without rescanning it."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoursift.functions.hours import Instant
from hoursift.operators.collection import Collection
from hoursift.operators.index import DOCS, Index, get_distinct_hours
from hoursift.sources.journal import Part, Snapshot, State
from hoursift.sources.layout import repartition_across_cores
from hoursift.sources.scratch import stage_lookup_table, scratch_scope, stage_table
from hoursift.sources.store import Batch, Store

# 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8 percent.
_HLL_REGISTER_BITS = 14

# Blocked Bloom filter with 64-bit blocks: at most 4 terms per block and 5 bits per term give a
# false positive rate of about 0.5 percent.
_TERMS_PER_BLOCK = 4
_BITS_PER_TERM = 5
_BLOCKS_PER_FILE = 1 << 22

_MERGE_GROUPS = 1024


class _HourlySummaries(ABC):
    """Base class for persisted hourly token summaries that are mergeable across batches."""

    table: str

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.store = Store(spark, path)

    def add(self, collection: Collection, field: str) -> list[str]:
        """Summarise a text field for records with a valid date and return the updated hours."""
        with self.store.batch() as batch:
            return self._add(batch, collection, field)

    @scratch_scope()
    def _add(self, batch: Batch, collection: Collection, field: str) -> list[str]:
        tokens = collection.in_hours().tokens(field, "date")
        terms = tokens.select("date", F.explode("tokens").alias("term"))
        return batch.append_divided(self.table, self._summarise(terms))

    @abstractmethod
    def _summarise(self, terms: DataFrame) -> DataFrame:
        """Aggregate (``date``, ``term``) occurrences into the summary rows to persist."""

    def _read(self, start: Instant | None, end: Instant | None) -> DataFrame:
        return self.store.read(self.table, self.store.parts(self.table, start, end))


class VocabularySketches(_HourlySummaries):
    """HyperLogLog sketches for estimating the distinct term count of any set of hours."""

    table = "vocabulary"

    def estimate(
        self, start: Instant | None = None, end: Instant | None = None
    ) -> DataFrame:
        """Return exact ``tokens`` and estimated ``distinct_terms`` per hour, day and overall."""
        periods = F.array("date", F.substring("date", 1, 10), F.lit("all"))
        distinct_terms = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
        by_period = self._read(start, end).withColumn("period", F.explode(periods))
        return by_period.groupBy("period").agg(
            F.sum("tokens").alias("tokens"), distinct_terms.alias("distinct_terms")
        )

    def _summarise(self, terms: DataFrame) -> DataFrame:
        sketch = F.hll_sketch_agg("term", _HLL_REGISTER_BITS).alias("sketch")
        return repartition_across_cores(
            terms.groupBy("date").agg(F.count("*").alias("tokens"), sketch), "date"
        )


class TermBloomFilters(_HourlySummaries):
    """Bloom filters for pruning hours that cannot contain a term.

    Each filter is sized to its hour's vocabulary and stored as one row per block, so no task has
    to hold an entire filter in memory.
    """

    table = "term_filters"

    def possible_hours(
        self, terms: DataFrame, start: Instant | None = None, end: Instant | None = None
    ) -> DataFrame:
        """Return the (``term``, ``date``) pairs that pass the filters, with no false negatives.

        Filter sizes are powers of two, so there are few distinct sizes. Each term gets one block
        index per size and probes the filters with an equi-join.
        """
        filters = self._read(start, end)
        sizes = F.lit(filters.agg(F.collect_set("blocks")).first()[0]).cast(
            "array<long>"
        )
        term_hash = F.xxhash64("term")
        probes = (
            terms.dropna(subset="term")
            .select(
                "term",
                _bit_mask(term_hash).alias("wanted"),
                F.explode(sizes).alias("blocks"),
            )
            .withColumn("block", _block_index(term_hash))
        )
        all_bits_set = F.col("bits").bitwiseAND(F.col("wanted")) == F.col("wanted")
        matches = filters.join(probes.distinct(), ["blocks", "block"]).where(
            all_bits_set
        )
        return matches.select("term", "date").distinct()

    def refresh(self, index: Index, field: str) -> list[str]:
        """Summarise a text field for newly indexed documents and return the updated hours."""
        state = index.store.state()
        with self.store.batch() as batch:
            new_docs = index.store.read(DOCS, self._unsummarised(index, field, state))
            batch.set(f"summarised:{state.store}:{field}", state.snapshot())
            return self._add(batch, index.collection(new_docs), field)

    def narrow(self, index: Index, field: str, terms: Sequence[str]) -> Collection:
        """Read only the hours of an index that may contain any of ``terms`` in a text field.

        Hours with documents added since the last ``refresh`` are never pruned.
        """
        hours = {
            part.label for part in self._unsummarised(index, field, index.store.state())
        }
        if self.store.has(self.table):
            term_col = F.explode(F.lit(list(terms)).cast("array<string>")).alias("term")
            hours.update(
                get_distinct_hours(
                    self.possible_hours(index.spark.range(1).select(term_col))
                )
            )
        return index.read_hours(hours)

    def _unsummarised(self, index: Index, field: str, state: State) -> list[Part]:
        checkpoint = self.store.state().properties.get(
            f"summarised:{state.store}:{field}", ()
        )
        parts = index.store.parts_in(DOCS, None, state)
        return [part for part in parts if not Snapshot(*checkpoint).includes(part)]

    def _summarise(self, terms: DataFrame) -> DataFrame:
        hashes = stage_table(
            terms.select("date", F.xxhash64("term").alias("hash")).distinct(), "hashes"
        )
        log2_blocks = F.greatest(
            F.ceil(F.log2(F.count("*") / _TERMS_PER_BLOCK)), F.lit(0)
        )
        sizes = hashes.rows.groupBy("date").agg(
            F.pow(2, log2_blocks).cast("long").alias("blocks")
        )
        filters = (
            hashes.rows.join(stage_lookup_table(sizes, "filter-sizes"), "date")
            .groupBy("date", "blocks", _block_index(F.col("hash")).alias("block"))
            .agg(F.bit_or(_bit_mask(F.col("hash"))).alias("bits"))
        )
        return repartition_across_cores(
            filters, "date", F.floor(F.col("block") / _BLOCKS_PER_FILE)
        )


def _block_index(term_hash: Column) -> Column:
    return F.shiftrightunsigned(term_hash, 6 * _BITS_PER_TERM) % F.col("blocks")


def _bit_mask(term_hash: Column) -> Column:
    one = F.lit(1).cast("long")
    positions = (
        F.shiftright(term_hash, 6 * i).bitwiseAND(63) for i in range(_BITS_PER_TERM)
    )
    bits = (
        F.call_function("shiftleft", one, position.cast("int"))
        for position in positions
    )
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)


def frequent_terms(
    collection: Collection, field: str, share: float = 0.001
) -> DataFrame:
    """Find heavy hitters, the terms making up at least ``share`` of all tokens, in bounded memory.

    Returns ``term``, estimated ``occurrences`` and exact ``total_tokens``. The estimation error is
    below ``share / 4`` of all tokens, so no term below ``share / 2`` is reported.
    """
    # The sketch's error is at most 3.5 / slots of all tokens, and its load factor is 0.75.
    max_tracked = math.ceil(3.5 * 0.75 * 4 / share)
    # Merge sketches in two stages so that no single task receives one from every partition.
    group = (F.spark_partition_id() % _MERGE_GROUPS).alias("group")
    sketches = (
        collection.tokens(field, group)
        .select("group", F.explode("tokens").alias("term"))
        .groupBy("group")
        .agg(
            F.expr(f"approx_top_k_accumulate(term, {max_tracked})").alias("sketch"),
            F.count("*").alias("tokens"),
        )
    )
    # Group by a constant so that Spark skips the merge on empty input, where it would fail.
    merged = sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
        F.sum("tokens").alias("total_tokens"),
    )
    top_terms = F.expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / share)})")
    estimates = merged.select(
        F.inline(top_terms).alias("term", "occurrences"), "total_tokens"
    )
    return estimates.where(F.col("occurrences") >= 0.75 * share * F.col("total_tokens"))


def percentiles(
    hits: DataFrame,
    value_col: str,
    group_col: str,
    fractions: Mapping[str, float],
    accuracy: int = 10_000,
) -> DataFrame:
    """Return the count (``hits``) and named percentiles of finite ``value_col`` values per group.

    Each percentile is a value from the group, with a rank error of at most ``hits / accuracy``.
    """
    finite_hits = hits.where(F.abs(value_col) < math.inf)
    summary = finite_hits.groupBy(group_col).agg(
        F.count("*").alias("hits"),
        F.percentile_approx(value_col, list(fractions.values()), accuracy).alias(
            "values"
        ),
    )
    percentile_cols = [
        F.col("values")[i].alias(name) for i, name in enumerate(fractions)
    ]
    return summary.select(group_col, "hits", *percentile_cols)
