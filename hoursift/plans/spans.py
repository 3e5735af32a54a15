"""Span queries: match token ranges that can be nested, filtered by position and compared.

A span is a struct of ``start``, ``end`` (exclusive) and ``gap`` (the number of unmatched tokens it
covers, including those in nested spans). A query only evaluates its clauses for spans that start
in a narrow window, so the cost for a long document scales with its length and the slop rather
than with the number of combinations of occurrences.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from hoursift.functions.logic import any_of, evaluate_once
from hoursift.plans.compound import Boolean
from hoursift.plans.positional import MAX_DISTANCE, PositionalQuery, check_distance
from hoursift.plans.query import Query
from hoursift.plans.terms import TermQuery

_MAX_NEAR_CLAUSES = 63
# Deduplication key for partial matches: only the one with the smallest gap needs to be extended.
_PARTIAL_MATCH_KEY = ("start", "end", "slop_spent", "used")


def _span(start: Column, end: Column, gap: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"), gap.alias("gap"))


def _partial_match(*values: Column) -> Column:
    return F.struct(
        *(
            value.alias(name)
            for value, name in zip(values, (*_PARTIAL_MATCH_KEY, "gap"))
        )
    )


def _deduplicate_spans(spans: Column, *keys: str) -> Column:
    """Sort spans and deduplicate them on their leading fields ``keys``, keeping the first per key.

    Also used instead of ``array_distinct``, which takes quadratic time on structs.
    """

    def keep_first_per_key(sorted_spans: Column) -> Column:
        def is_new_key(span: Column, index: Column) -> Column:
            previous = F.get(sorted_spans, index - 1)
            return (index == 0) | any_of(previous[key] != span[key] for key in keys)

        return F.filter(sorted_spans, is_new_key)

    return evaluate_once(F.sort_array(spans), keep_first_per_key)


class SpanQuery(PositionalQuery):
    """Base class for queries that match documents containing at least one span.

    Any term query, such as ``Term``, ``Prefix`` or ``Fuzzy``, can be a clause of a span query.
    """

    @abstractmethod
    def starting_in(self, tokens: Column, offset: Column, length: Column) -> Column:
        """Return the spans that start in the window ``[offset, offset + length)``."""

    def with_every_end(self, tokens: Column, offset: Column, length: Column) -> Column:
        """Like ``starting_in``, but include longer matches, which a subsequent clause may need."""
        return self.starting_in(tokens, offset, length)

    @abstractmethod
    def longest(self) -> int:
        """Return the maximum span length in tokens."""

    def occurrences(self, tokens: Column) -> Column:
        return self.starting_in(tokens, F.lit(0), F.size(tokens))


Clause = SpanQuery | TermQuery


@dataclass(frozen=True)
class _SpanTerm(SpanQuery):
    """Adapter that produces one span for each token matched by a term query."""

    query: TermQuery

    def starting_in(self, tokens: Column, offset: Column, length: Column) -> Column:
        def to_span(token: Column, index: Column) -> Column:
            start = offset + index
            return F.when(self.query.accepts(token), _span(start, start + 1, F.lit(0)))

        return F.array_compact(
            F.transform(F.slice(tokens, offset + 1, length), to_span)
        )

    def longest(self) -> int:
        return 1

    def needs(self) -> Query:
        return self.query


def _to_span_query(clause: Clause) -> SpanQuery:
    if isinstance(clause, TermQuery):
        return _SpanTerm(clause)
    if isinstance(clause, SpanQuery):
        return clause
    raise TypeError(f"{type(clause).__name__} has no spans")


@dataclass(frozen=True)
class SpanNear(SpanQuery):
    """Match one span per clause, without overlap, with at most ``slop`` tokens between them in all.

    Only the shortest match at each start position is returned as a span, but an enclosing
    ``SpanNear`` may use any of them. Gaps inside clauses lower the score but do not consume slop.
    """

    clauses: Sequence[Clause]
    slop: int = 0
    in_order: bool = True

    def __post_init__(self) -> None:
        if not 1 <= len(self.clauses) <= _MAX_NEAR_CLAUSES:
            raise ValueError(f"SpanNear takes from 1 to {_MAX_NEAR_CLAUSES} clauses")
        check_distance("slop", self.slop)

    def starting_in(self, tokens: Column, offset: Column, length: Column) -> Column:
        if self.in_order and all(
            isinstance(clause, TermQuery) for clause in self.clauses
        ):
            return self._words_in_order(tokens, offset, length)
        return _deduplicate_spans(self._arrangements(tokens, offset, length), "start")

    def with_every_end(self, tokens: Column, offset: Column, length: Column) -> Column:
        if self.longest() == len(self.clauses):
            return self.starting_in(tokens, offset, length)
        return _deduplicate_spans(
            self._arrangements(tokens, offset, length), "start", "end"
        )

    def _words_in_order(self, tokens: Column, offset: Column, length: Column) -> Column:
        """Match ordered term clauses greedily, since the nearest next match is always optimal."""

        def append_term(spans: Column, term_query: TermQuery) -> Column:
            def extend_span(span: Column) -> Column:
                window = F.slice(tokens, span["end"] + 1, self.slop + 1 - span["gap"])
                pos = F.array_position(
                    F.transform(window, term_query.accepts), True
                ).cast("int")
                extended_span = _span(
                    span["start"], span["end"] + pos, span["gap"] + pos - 1
                )
                return F.when(pos > 0, extended_span)

            return F.array_compact(F.transform(spans, extend_span))

        first, *rest = self.clauses
        return reduce(
            append_term, rest, _SpanTerm(first).starting_in(tokens, offset, length)
        )

    def _arrangements(self, tokens: Column, offset: Column, length: Column) -> Column:
        """Extend partial matches from left to right; ``used`` is a bitmask of matched clauses."""

        def extend(partial: Column) -> Column:
            start, end, slop_spent, used = (
                partial[name] for name in _PARTIAL_MATCH_KEY
            )
            has_started = used != 0
            window_size = F.when(has_started, self.slop + 1 - slop_spent).otherwise(
                length
            )

            def match_clause(bit: int, clause: Clause) -> Column:
                def append_span(span: Column) -> Column:
                    skipped = F.when(has_started, span["start"] - end).otherwise(0)
                    return _partial_match(
                        F.when(has_started, start).otherwise(span["start"]),
                        span["end"],
                        slop_spent + skipped,
                        used + bit,
                        partial["gap"] + skipped + span["gap"],
                    )

                is_eligible = (
                    used == bit - 1 if self.in_order else used.bitwiseAND(bit) == 0
                )
                candidates = _to_span_query(clause).with_every_end(
                    tokens, end, window_size
                )
                return F.when(
                    is_eligible, F.transform(candidates, append_span)
                ).otherwise(F.array())

            return F.concat(
                *[match_clause(1 << i, clause) for i, clause in enumerate(self.clauses)]
            )

        def extend_all(partials: Column, _: Column) -> Column:
            return _deduplicate_spans(
                F.flatten(F.transform(partials, extend)), *_PARTIAL_MATCH_KEY
            )

        empty_match = _partial_match(
            offset, offset, F.lit(0), F.lit(0).cast("long"), F.lit(0)
        )
        steps = F.array_repeat(F.lit(0), len(self.clauses))
        complete_matches = F.aggregate(steps, F.array(empty_match), extend_all)
        return F.transform(
            complete_matches, lambda match: match.dropFields("slop_spent", "used")
        )

    def longest(self) -> int:
        return min(
            self.slop + sum(_to_span_query(c).longest() for c in self.clauses),
            MAX_DISTANCE,
        )

    def needs(self) -> Query:
        return Boolean(must=[_to_span_query(clause).needs() for clause in self.clauses])

    def leaves(self) -> list[TermQuery]:
        return [leaf for clause in self.clauses for leaf in clause.leaves()]


@dataclass(frozen=True)
class SpanOr(SpanQuery):
    """Match the union of the spans of all clauses."""

    clauses: Sequence[Clause]

    def __post_init__(self) -> None:
        if not self.clauses:
            raise ValueError("SpanOr takes at least one clause")

    def starting_in(self, tokens: Column, offset: Column, length: Column) -> Column:
        spans = [
            _to_span_query(clause).starting_in(tokens, offset, length)
            for clause in self.clauses
        ]
        return _deduplicate_spans(F.concat(*spans), "start", "end")

    def with_every_end(self, tokens: Column, offset: Column, length: Column) -> Column:
        spans = [
            _to_span_query(clause).with_every_end(tokens, offset, length)
            for clause in self.clauses
        ]
        return _deduplicate_spans(F.concat(*spans), "start", "end")

    def longest(self) -> int:
        return max(_to_span_query(clause).longest() for clause in self.clauses)

    def needs(self) -> Query:
        return Boolean(
            should=[_to_span_query(clause).needs() for clause in self.clauses]
        )

    def leaves(self) -> list[TermQuery]:
        return [leaf for clause in self.clauses for leaf in clause.leaves()]


@dataclass(frozen=True)
class _SpanFilter(SpanQuery):
    """Base class for queries that filter a clause's spans with a predicate."""

    clause: Clause

    @abstractmethod
    def keeps(self, tokens: Column, span: Column) -> Column:
        """Return whether a span of the clause passes the filter."""

    def starting_in(self, tokens: Column, offset: Column, length: Column) -> Column:
        spans = _to_span_query(self.clause).starting_in(tokens, offset, length)
        return F.filter(spans, lambda span: self.keeps(tokens, span))

    def with_every_end(self, tokens: Column, offset: Column, length: Column) -> Column:
        spans = _to_span_query(self.clause).with_every_end(tokens, offset, length)
        return F.filter(spans, lambda span: self.keeps(tokens, span))

    def longest(self) -> int:
        return _to_span_query(self.clause).longest()

    def needs(self) -> Query:
        return _to_span_query(self.clause).needs()

    def leaves(self) -> list[TermQuery]:
        return self.clause.leaves()


@dataclass(frozen=True)
class SpanPosition(_SpanFilter):
    """Match spans that lie entirely within the position range ``[start, end)``."""

    start: int
    end: int

    def keeps(self, tokens: Column, span: Column) -> Column:
        return (span["start"] >= self.start) & (span["end"] <= self.end)


@dataclass(frozen=True)
class SpanFirst(_SpanFilter):
    """Match spans that lie entirely within the first ``end`` positions."""

    end: int

    def keeps(self, tokens: Column, span: Column) -> Column:
        return span["end"] <= self.end


@dataclass(frozen=True)
class _SpanComparison(_SpanFilter):
    """Base class for filters that compare a clause's spans with those of another clause."""

    other: Clause

    def leaves(self) -> list[TermQuery]:
        return self.clause.leaves() + self.other.leaves()

    def _overlapping(self, tokens: Column, start: Column, end: Column) -> Column:
        """Return the spans of ``other`` that overlap the range ``[start, end)``."""
        other = _to_span_query(self.other)
        offset = F.greatest(start - (other.longest() - 1), F.lit(0))
        candidates = other.starting_in(tokens, offset, end - offset)
        return F.filter(candidates, lambda span: span["end"] > start)


@dataclass(frozen=True)
class SpanNot(_SpanComparison):
    """Match spans that, padded by ``before`` and ``after`` tokens, overlap no span of ``other``."""

    before: int = 0
    after: int = 0

    def __post_init__(self) -> None:
        check_distance("before", self.before)
        check_distance("after", self.after)

    def keeps(self, tokens: Column, span: Column) -> Column:
        start = span["start"] - self.before
        end = span["end"] + self.after
        return F.size(self._overlapping(tokens, start, end)) == 0


@dataclass(frozen=True)
class _SpanNesting(_SpanComparison):
    """Base class for containment queries, which require both clauses to match."""

    def needs(self) -> Query:
        return Boolean(must=[super().needs(), _to_span_query(self.other).needs()])


def _encloses(outer: Column, inner: Column) -> Column:
    return (outer["start"] <= inner["start"]) & (inner["end"] <= outer["end"])


@dataclass(frozen=True)
class SpanContaining(_SpanNesting):
    """Match spans that contain a span of ``other``."""

    def keeps(self, tokens: Column, span: Column) -> Column:
        other_spans = self._overlapping(tokens, span["start"], span["end"])
        return F.exists(other_spans, lambda other: _encloses(span, other))


@dataclass(frozen=True)
class SpanWithin(_SpanNesting):
    """Match spans that are contained in a span of ``other``."""

    def keeps(self, tokens: Column, span: Column) -> Column:
        other_spans = self._overlapping(tokens, span["start"], span["end"])
        return F.exists(other_spans, lambda other: _encloses(other, span))
