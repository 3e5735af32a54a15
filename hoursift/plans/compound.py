"""Compound queries that combine or rescore other queries."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from hoursift.functions.logic import all_of, any_of, count_true, is_true, total
from hoursift.plans.fields import Document
from hoursift.plans.query import Query
from hoursift.plans.scorer import Scorer
from hoursift.plans.terms import TermQuery


def _score_or_zero(query: Query, doc: Document, scorer: Scorer) -> Column:
    return F.when(query.matches(doc), query.score(doc, scorer)).otherwise(0.0)


@dataclass(frozen=True, kw_only=True)
class Boolean(Query):
    """Match all ``must`` and ``filter`` clauses, no ``must_not``, and a minimum of ``should``.

    With a ``must`` or ``filter`` clause, ``should`` clauses are optional unless
    ``min_should_match`` is set. Otherwise at least one must match, so a query with no clauses, or
    only ``must_not`` clauses, matches nothing. A clause on a missing value evaluates to false.
    The score is the sum over matching ``must`` and ``should`` clauses. The match details report the
    number of matching ``should`` clauses as ``should_matches``.
    """

    must: Sequence[Query] = ()
    filter: Sequence[Query] = ()
    should: Sequence[Query] = ()
    must_not: Sequence[Query] = ()
    min_should_match: int = 0

    def _enough(self, should_conditions: list[Column]) -> Column:
        min_matches = max(self.min_should_match, 0 if self.must or self.filter else 1)
        if min_matches == 0:
            return F.lit(True)
        return (
            any_of(should_conditions)
            if min_matches == 1
            else count_true(should_conditions) >= min_matches
        )

    def parts(self) -> list[Query]:
        clauses = (*self.must, *self.filter, *self.should, *self.must_not)
        return [part for clause in clauses for part in clause.parts()]

    def leaves(self) -> list[TermQuery]:
        return [leaf for part in self.parts() for leaf in part.leaves()]

    def matches(self, doc: Document) -> Column:
        required_conditions = [
            clause.matches(doc) for clause in (*self.filter, *self.must)
        ]
        must_not_conditions = [
            ~is_true(clause.matches(doc)) for clause in self.must_not
        ]
        should_conditions = [clause.matches(doc) for clause in self.should]
        return all_of(
            [
                *required_conditions,
                self._enough(should_conditions),
                *must_not_conditions,
            ]
        )

    def may_match(self, doc: Document) -> Column:
        required_conditions = [
            clause.may_match(doc) for clause in (*self.filter, *self.must)
        ]
        return all_of(
            [
                *required_conditions,
                self._enough([clause.may_match(doc) for clause in self.should]),
            ]
        )

    def score(self, doc: Document, scorer: Scorer) -> Column:
        must_scores = [clause.score(doc, scorer) for clause in self.must]
        should_scores = [_score_or_zero(clause, doc, scorer) for clause in self.should]
        return total([*must_scores, *should_scores]).cast("double")

    def details(self, doc: Document) -> Column:
        should_matches = count_true(clause.matches(doc) for clause in self.should)
        return F.when(
            self.matches(doc), F.struct(should_matches.alias("should_matches"))
        )


class _RescoredQuery(Query):
    """Base class for queries that delegate matching to another query and override its score."""

    query: Query

    def leaves(self) -> list[TermQuery]:
        return self.query.leaves()

    def parts(self) -> list[Query]:
        return self.query.parts()

    def matches(self, doc: Document) -> Column:
        return self.query.matches(doc)

    def may_match(self, doc: Document) -> Column:
        return self.query.may_match(doc)

    def details(self, doc: Document) -> Column:
        return self.query.details(doc)


@dataclass(frozen=True)
class DisMax(_RescoredQuery):
    """Match any clause, using the highest score plus ``tie_breaker`` times the sum of the rest."""

    clauses: Sequence[Query]
    tie_breaker: float = 0.0

    @property
    def query(self) -> Query:
        return Boolean(should=self.clauses)

    def score(self, doc: Document, scorer: Scorer) -> Column:
        scores = [_score_or_zero(clause, doc, scorer) for clause in self.clauses]
        max_score = F.array_max(F.array(F.lit(0.0), *scores))
        return (
            max_score + self.tie_breaker * (total(scores) - max_score)
            if self.tie_breaker
            else max_score
        )


@dataclass(frozen=True)
class Boost(_RescoredQuery):
    """Multiply the wrapped query's score by ``factor``."""

    query: Query
    factor: float

    def __post_init__(self) -> None:
        if not self.factor >= 0:
            raise ValueError(f"a boost cannot be {self.factor}")

    def score(self, doc: Document, scorer: Scorer) -> Column:
        return self.query.score(doc, scorer) * float(self.factor)


@dataclass(frozen=True)
class Constant(_RescoredQuery):
    """Assign a constant score to every document matching the wrapped query."""

    query: Query
    value: float = 1.0

    def score(self, doc: Document, scorer: Scorer) -> Column:
        return F.lit(float(self.value))
