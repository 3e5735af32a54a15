"""Term-level queries that match a single term in a field, regardless of position."""

from __future__ import annotations

import math
import re
from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import TYPE_CHECKING

from pyspark.sql import Column
from pyspark.sql import functions as F

from hoursift.functions.edits import MAX_EDITS, edit_distance
from hoursift.functions.logic import all_of, array_sum, evaluate_once
from hoursift.functions.text import (
    escape_regex,
    contains_any_fragment,
    sql_string,
    term_frequency,
)
from hoursift.plans.fields import NUMBER, TEXT, Document, tokens_column
from hoursift.plans.query import Query

if TYPE_CHECKING:
    from hoursift.plans.scorer import Scorer

Value = str | int | float

# Scanning raw text for more fragments than this costs as much as tokenising it.
_MAX_FRAGMENTS = 8


@dataclass(frozen=True)
class TermQuery(Query):
    """Base class for queries that match documents where any term in a field passes a predicate.

    Match details hold the sorted, distinct ``matched_terms`` and their number of ``occurrences``.
    """

    field: str

    @abstractmethod
    def accepts(self, term: Column) -> Column:
        """Return whether a term matches the query."""

    def fragments(self) -> Sequence[str]:
        """Return substrings for prefiltering raw text, or an empty sequence if none are known.

        Every matching token must contain at least one of them.
        """
        return ()

    def occurrences(self, doc: Document) -> Column:
        """Return the matching terms in a document, including duplicates."""
        return F.filter(doc.terms(self.field), self.accepts)

    def matched_terms(self, doc: Document) -> Column:
        """Return the distinct matching terms in a document."""
        return F.array_distinct(self.occurrences(doc))

    def leaves(self) -> list[TermQuery]:
        return [self]

    def matches(self, doc: Document) -> Column:
        return doc.any_term(self.field, self.accepts)

    def may_match(self, doc: Document) -> Column:
        if not doc.needs_analysis(self.field):
            return self.matches(doc)
        fragments = self.fragments()
        if 0 < len(fragments) <= _MAX_FRAGMENTS:
            return contains_any_fragment(doc.raw_text(self.field), fragments)
        return F.lit(True)

    def details(self, doc: Document) -> Column:
        return evaluate_once(
            self.occurrences(doc),
            lambda terms: F.when(F.size(terms) > 0, F.struct(*self._facts(terms))),
        )

    def _facts(self, terms: Column) -> list[Column]:
        distinct_terms = F.sort_array(F.array_distinct(terms))
        return [
            distinct_terms.alias("matched_terms"),
            F.size(terms).alias("occurrences"),
        ]


@dataclass(frozen=True)
class Term(TermQuery):
    """Match an exact token, keyword or number. Scored with BM25."""

    value: Value

    def accepts(self, term: Column) -> Column:
        return term == self.value

    def fragments(self) -> Sequence[str]:
        return [str(self.value)]

    def matches(self, doc: Document) -> Column:
        if doc.is_single_term(self.field):
            return super().matches(doc)
        return F.array_contains(doc.terms(self.field), self.value)

    def matched_terms(self, doc: Document) -> Column:
        return F.when(self.matches(doc), F.array(F.lit(self.value))).otherwise(
            F.array()
        )

    def score(self, doc: Document, scorer: Scorer) -> Column:
        if doc.kind(self.field) == NUMBER:
            return super().score(doc, scorer)
        frequency = term_frequency(doc.terms(self.field), F.lit(self.value))
        return scorer.idf(self) * scorer.saturation(self.field, frequency)


@dataclass(frozen=True)
class Terms(TermQuery):
    """Match any of the given tokens, keywords or numbers."""

    values: Sequence[Value]

    def __post_init__(self) -> None:
        if isinstance(self.values, str):
            raise TypeError("values must be a list of terms, not one string")

    def accepts(self, term: Column) -> Column:
        return term.isin(list(self.values))

    def fragments(self) -> Sequence[str]:
        return [str(value) for value in self.values]

    def occurrences(self, doc: Document) -> Column:
        if doc.kind(self.field) != TEXT or not self.values:
            return super().occurrences(doc)
        # A SQL expression sends thousands of terms to the JVM in one call instead of one per term.
        in_list = ", ".join(map(sql_string, self.fragments()))
        return F.expr(
            f"filter(`{tokens_column(self.field)}`, token -> token IN ({in_list}))"
        )

    def matches(self, doc: Document) -> Column:
        if doc.is_single_term(self.field):
            return super().matches(doc)
        return F.size(self.occurrences(doc)) > 0


@dataclass(frozen=True)
class Synonyms(Terms):
    """Match any of several terms and score them as a single term.

    Term frequencies are summed and the IDF of the most common term is used, so a rare synonym
    scores no higher than a common one.
    """

    def score(self, doc: Document, scorer: Scorer) -> Column:
        return scorer.idf(self) * scorer.saturation(
            self.field, F.size(self.occurrences(doc))
        )


@dataclass(frozen=True)
class Prefix(TermQuery):
    """Match terms that start with a literal prefix."""

    prefix: str

    def accepts(self, term: Column) -> Column:
        return term.startswith(self.prefix)

    def fragments(self) -> Sequence[str]:
        return [self.prefix]


@dataclass(frozen=True)
class Regexp(TermQuery):
    """Match entire terms against a Java regular expression."""

    pattern: str

    def accepts(self, term: Column) -> Column:
        return term.rlike(rf"\A(?s:{self.pattern})\z")


@dataclass(frozen=True)
class Wildcard(TermQuery):
    """Match entire terms against a wildcard pattern.

    ``*`` matches zero or more characters, ``?`` matches exactly one, and a backslash escapes the
    next character.
    """

    pattern: str

    def _parts(self) -> list[tuple[str, str]]:
        """Split the pattern into pairs of literal text and the wildcard after it, if any."""
        parts = re.findall(r"((?:\\.|[^*?])*)([*?]?)", self.pattern, re.DOTALL)
        return [
            (re.sub(r"(?s)\\(.)", r"\1", literal), wildcard)
            for literal, wildcard in parts
        ]

    def accepts(self, term: Column) -> Column:
        regex_by_wildcard = {"*": ".*", "?": ".", "": ""}
        regex = "".join(
            escape_regex(text) + regex_by_wildcard[char] for text, char in self._parts()
        )
        return Regexp(self.field, regex).accepts(term)

    def fragments(self) -> Sequence[str]:
        return [max((literal for literal, _ in self._parts()), key=len)]


@dataclass(frozen=True)
class Range(TermQuery):
    """Match terms between two bounds, where ``None`` means unbounded.

    Numbers compare by value, and NaN never matches. Text compares by code point.
    """

    lower: Value | None = None
    upper: Value | None = None
    include_lower: bool = True
    include_upper: bool = True

    def accepts(self, term: Column) -> Column:
        conditions = [term.isNotNull()]
        if self.lower is not None:
            conditions.append(
                term >= self.lower if self.include_lower else term > self.lower
            )
        if self.upper is not None:
            conditions.append(
                term <= self.upper if self.include_upper else term < self.upper
            )
        return all_of(conditions)

    def matches(self, doc: Document) -> Column:
        if doc.kind(self.field) == NUMBER and self.upper is None:
            # Spark sorts NaN above infinity, so it would match a range with no upper bound.
            return Range(self.field, self.lower, math.inf, self.include_lower).matches(
                doc
            )
        return super().matches(doc)


@dataclass(frozen=True)
class Fuzzy(TermQuery):
    """Match terms within ``max_edits`` of a word that share its first ``prefix_length`` characters.

    An edit is an insertion, deletion, substitution or transposition of adjacent characters. All
    matching variants contribute to the score, and closer ones score higher. They share the IDF of
    the most common variant, so a rare misspelling does not outrank an exact match. Match details
    include the minimum edit distance as ``edits``.
    """

    word: str
    max_edits: int = MAX_EDITS
    prefix_length: int = 0

    def _edits(self, term: Column) -> Column:
        return edit_distance(term, self.word, self.max_edits)

    def accepts(self, term: Column) -> Column:
        return (
            term.startswith(self.word[: self.prefix_length])
            & self._edits(term).isNotNull()
        )

    def fragments(self) -> Sequence[str]:
        """Return ``max_edits + 1`` non-adjacent substrings, so no edit can affect two of them."""
        num_fragments = self.max_edits + 1
        bounds = [
            (len(self.word) + 1) * i // num_fragments for i in range(num_fragments + 1)
        ]
        return [
            self.word[start : max(start, end - 1)]
            for start, end in zip(bounds, bounds[1:])
        ]

    def score(self, doc: Document, scorer: Scorer) -> Column:
        def score_variant(term: Column) -> Column:
            min_length = F.least(F.length(term), F.lit(len(self.word)))
            similarity = F.greatest(
                1 - F.try_divide(self._edits(term), min_length), F.lit(0.0)
            )
            frequency = term_frequency(doc.terms(self.field), term)
            return similarity * scorer.saturation(self.field, frequency)

        return scorer.idf(self) * array_sum(self.matched_terms(doc), score_variant)

    def _facts(self, terms: Column) -> list[Column]:
        return [
            *super()._facts(terms),
            F.array_min(F.transform(terms, self._edits)).alias("edits"),
        ]
