"""Positional matching and proximity scoring shared by phrase and span queries."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import Column
from pyspark.sql import functions as F

from hoursift.functions.logic import array_sum, evaluate_once, total
from hoursift.plans.fields import Document
from hoursift.plans.query import Query
from hoursift.plans.scorer import Scorer
from hoursift.plans.terms import TermQuery

# Well above any document's length, but small enough to avoid overflow in position arithmetic.
MAX_DISTANCE = 1 << 29


def check_distance(name: str, distance: int) -> None:
    """Raise ``ValueError`` if a token distance is negative or exceeds ``MAX_DISTANCE``."""
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"{name} must be from 0 to {MAX_DISTANCE}, not {distance}")


class PositionalQuery(Query):
    """Base class for queries that require at least one positional match in a text field.

    Term IDFs are summed, and each occurrence adds ``1 / (1 + gap)`` to the BM25 frequency, so both
    closer and more frequent matches score higher. The match details contain the number of
    ``occurrences``, the earliest start position (``first_pos``) and the minimum gap (``distance``).
    """

    @abstractmethod
    def occurrences(self, tokens: Column) -> Column:
        """Return an array of structs with the ``start`` and ``gap`` of each match."""

    @abstractmethod
    def needs(self) -> Query:
        """Return a cheaper, non-positional query that every hit matches. Its leaves are scored."""

    def leaves(self) -> list[TermQuery]:
        return self.needs().leaves()

    def matches(self, doc: Document) -> Column:
        return self.needs().matches(doc) & (F.size(self._found(doc)) > 0)

    def may_match(self, doc: Document) -> Column:
        return self.needs().may_match(doc)

    def score(self, doc: Document, scorer: Scorer) -> Column:
        frequency = array_sum(self._found(doc), lambda match: 1 / (1 + match["gap"]))
        idf_sum = total(map(scorer.idf, self.needs().leaves()))
        return idf_sum * scorer.saturation(self._only_field(), frequency)

    def details(self, doc: Document) -> Column:
        def build_details(occurrences: Column) -> Column:
            match_details = F.struct(
                F.size(occurrences).alias("occurrences"),
                F.array_min(occurrences["start"]).alias("first_pos"),
                F.array_min(occurrences["gap"]).alias("distance"),
            )
            return F.when(F.size(occurrences) > 0, match_details)

        return F.when(
            self.needs().matches(doc), evaluate_once(self._found(doc), build_details)
        )

    def _found(self, doc: Document) -> Column:
        return self.occurrences(doc.tokens(self._only_field()))

    def _only_field(self) -> str:
        field, *extra_fields = self.fields()
        if extra_fields:
            raise ValueError(
                f"a match lies in one field, not in {sorted(self.fields())}"
            )
        return field
