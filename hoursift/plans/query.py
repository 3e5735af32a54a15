"""The query base class and basic queries that do not depend on terms."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import TYPE_CHECKING

from pyspark.sql import Column
from pyspark.sql import functions as F

from hoursift.plans.fields import Document

if TYPE_CHECKING:
    from hoursift.plans.scorer import Scorer
    from hoursift.plans.terms import TermQuery


class Query(ABC):
    """Base class for search queries. Query terms are used verbatim and are never analysed."""

    def parts(self) -> list[Query]:
        """Return the recursively flattened subqueries, or ``[self]`` for a non-compound query."""
        return [self]

    def leaves(self) -> list[TermQuery]:
        """Return the leaf term queries. Tokens that match none of them cannot affect a match."""
        return []

    def fields(self) -> set[str]:
        """Return the names of the fields referenced by the leaf term queries."""
        return {leaf.field for leaf in self.leaves()}

    @abstractmethod
    def matches(self, doc: Document) -> Column:
        """Return a predicate that is true for matching documents. Null is treated as false."""

    def may_match(self, doc: Document) -> Column:
        """Return a cheap prefilter that has no false negatives and requires no tokenisation."""
        return F.lit(True)

    def score(self, doc: Document, scorer: Scorer) -> Column:
        """Return the relevance score of a hit. Non-scoring queries return 1."""
        return F.lit(1.0)

    def details(self, doc: Document) -> Column:
        """Return a struct of match details, or null if the document does not match."""
        return F.when(self.matches(doc), F.struct())


@dataclass(frozen=True)
class MatchAll(Query):
    """Match all documents, including those with no tokens."""

    def matches(self, doc: Document) -> Column:
        return F.lit(True)


@dataclass(frozen=True)
class MatchNone(Query):
    """Match no documents."""

    def matches(self, doc: Document) -> Column:
        return F.lit(False)

    def may_match(self, doc: Document) -> Column:
        return self.matches(doc)


@dataclass(frozen=True)
class Exists(Query):
    """Match documents with a non-null value in a field, including an empty string."""

    field: str

    def matches(self, doc: Document) -> Column:
        return doc.present(self.field)

    def may_match(self, doc: Document) -> Column:
        return self.matches(doc)
