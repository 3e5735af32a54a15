"""BM25 scoring for query objects and the corpus statistics it requires."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoursift.functions import bm25
from hoursift.plans.fields import Document
from hoursift.plans.terms import TermQuery

STATISTICS = "_statistics"


class Scorer:
    """Build BM25 score expressions and track the corpus statistics they depend on.

    The expressions read the ``STATISTICS`` array column. After a score has been built,
    ``measure`` computes that array in a single pass, for the query's terms only.
    """

    def __init__(self, doc: Document, k1: float = bm25.K1, b: float = bm25.B) -> None:
        self._doc, self._k1, self._b = doc, k1, b
        self._slots: dict[str, int] = {}
        self._tallies: list[Column] = []
        self.measured_fields: set[str] = set()

    def idf(self, query: TermQuery) -> Column:
        """Return the IDF of the matching term with the highest document frequency."""
        matched_terms = query.matched_terms(self._doc).cast("array<string>")
        doc_freq = self._statistic(repr(query), matched_terms, F.lit(1))
        return bm25.idf(doc_freq, self._docs(query.field))

    def saturation(self, field: str, frequency: Column) -> Column:
        """Return the BM25 term frequency saturation factor, normalised by field length."""
        length = F.size(self._doc.terms(field))
        total_length = self._statistic(f"length of {field}", F.lit([""]), length)
        relative_length = F.try_divide(
            length.cast("double") * self._docs(field), total_length
        )
        return bm25.saturation(frequency, relative_length, self._k1, self._b)

    def measure(self, df: DataFrame, per: Sequence[str] = ()) -> DataFrame:
        """Compute statistics over analysed rows, grouped by ``per`` or globally if it is empty."""
        key_totals_df = (
            df.select(*per, F.inline(F.array(*self._tallies)))
            .select(*per, "_slot", "_amount", F.explode("_keys").alias("_key"))
            .groupBy(*per, "_slot", "_key")
            .agg(F.sum("_amount").alias("_amount"))
        )
        max_per_slot_sql = ", ".join(
            f"coalesce(max(_amount) FILTER (WHERE _slot = {slot}), 0)"
            for slot in self._slots.values()
        )
        return key_totals_df.groupBy(*per).agg(
            F.expr(f"array({max_per_slot_sql})").alias(STATISTICS)
        )

    def _docs(self, field: str) -> Column:
        self.measured_fields.add(field)
        has_terms = F.least(F.size(self._doc.terms(field)), F.lit(1))
        return self._statistic(f"documents with {field}", F.lit([""]), has_terms)

    def _statistic(self, name: str, keys: Column, amount: Column) -> Column:
        """Register and return a statistic: the maximum per-key sum of ``amount`` over documents."""
        if name not in self._slots:
            slot = self._slots[name] = len(self._slots)
            self._tallies.append(
                F.struct(
                    F.lit(slot).alias("_slot"),
                    keys.alias("_keys"),
                    amount.alias("_amount"),
                )
            )
        return F.col(STATISTICS)[self._slots[name]]
