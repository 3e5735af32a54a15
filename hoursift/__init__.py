"""Exhaustive text search over hourly partitioned records, as plain Spark jobs."""

from hoursift.operators.collection import Collection, union_hits
from hoursift.operators.index import UNCAPPED, Index
from hoursift.plans.compound import Boolean, Boost, Constant, DisMax
from hoursift.plans.fields import Field, keyword, number, text
from hoursift.plans.phrases import Phrase
from hoursift.plans.query import Exists, MatchAll, MatchNone, Query
from hoursift.plans.spans import (
    SpanContaining,
    SpanFirst,
    SpanNear,
    SpanNot,
    SpanOr,
    SpanPosition,
    SpanWithin,
)
from hoursift.plans.terms import (
    Fuzzy,
    Prefix,
    Range,
    Regexp,
    Synonyms,
    Term,
    Terms,
    Wildcard,
)
from hoursift.session import local_session

__all__ = [
    "UNCAPPED",
    "Boolean",
    "Boost",
    "Collection",
    "Constant",
    "DisMax",
    "Exists",
    "Field",
    "Fuzzy",
    "Index",
    "MatchAll",
    "MatchNone",
    "Phrase",
    "Prefix",
    "Query",
    "Range",
    "Regexp",
    "SpanContaining",
    "SpanFirst",
    "SpanNear",
    "SpanNot",
    "SpanOr",
    "SpanPosition",
    "SpanWithin",
    "Synonyms",
    "Term",
    "Terms",
    "Wildcard",
    "keyword",
    "local_session",
    "number",
    "text",
    "union_hits",
]
