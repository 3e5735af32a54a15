"""Tests for the matching behavior of each query type on raw and indexed records."""

import math

import pytest

from hoursift import (
    Boolean,
    Boost,
    Collection,
    DisMax,
    Exists,
    Fuzzy,
    Index,
    MatchAll,
    MatchNone,
    Phrase,
    Prefix,
    Range,
    Regexp,
    SpanFirst,
    SpanNear,
    SpanNot,
    Term,
    Terms,
    Wildcard,
    keyword,
    number,
    text,
    union_hits,
)
from tests.building import at, label, table, make_text_collection
from tests.comparing import bag, collect_sorted_column

SCHEMA = "id int, text string, notes array<string>, lang string, tags array<string>, size double"
FIELDS = [
    text("text"),
    text("notes", stored=False),
    keyword("lang"),
    keyword("tags"),
    number("size"),
    number("id"),
]
ROWS = [
    (1, "banana", ["ripe", None, "Fruit bowl"], "en", ["Fresh Fruit", None], 1.0),
    (2, "mango", [None], "EN", [None], 2.5),
    (3, "coconut", [], None, [], math.nan),
    (4, "coconut oil", None, "", None, math.inf),
    (5, "oil coconut", [""], "de", ["oil", "oil"], None),
    (6, "coconut palm oil", None, None, None, -1.0),
    (7, "The Coconut-Oil!", None, "en-GB", None, None),
    (8, "cocnout", None, "e*", None, None),
    (9, "coconuts", None, None, None, None),
    (10, "", None, None, None, None),
    (11, None, None, None, None, None),
]
COCONUT, OIL, PALM, THE = (
    Term("text", word) for word in ("coconut", "oil", "palm", "the")
)
CASES = [
    (MatchAll(), list(range(1, 12))),
    (MatchNone(), []),
    (COCONUT, [3, 4, 5, 6, 7]),
    (Term("text", "Coconut"), []),
    (Term("text", ""), []),
    (THE, [7]),
    (Term("lang", "EN"), [2]),
    (Term("lang", ""), [4]),
    (Term("tags", "Fresh Fruit"), [1]),
    (Term("tags", "fruit"), []),
    (Term("notes", "fruit"), [1]),
    (Term("size", 2.5), [2]),
    (Terms("text", ["mango", "palm", "it's"]), [2, 6]),
    (Terms("text", [f"word{n}" for n in range(2000)] + ["banana"]), [1]),
    (Terms("text", []), []),
    (Terms("tags", ["oil", "x"]), [5]),
    (Terms("id", [2, 99]), [2]),
    (Boolean(), []),
    (Boolean(must_not=[COCONUT]), []),
    (Boolean(must=[COCONUT], must_not=[OIL]), [3]),
    (Boolean(must=[MatchAll()], must_not=[COCONUT]), [1, 2, 8, 9, 10, 11]),
    (
        Boolean(filter=[Range("id", upper=5)], must_not=[Term("tags", "oil")]),
        [1, 2, 3, 4],
    ),
    (Boolean(filter=[OIL], must_not=[Term("lang", "de")], should=[PALM]), [4, 6, 7]),
    (Boolean(should=[PALM, OIL, THE], min_should_match=2), [6, 7]),
    (Boolean(must=[OIL], should=[PALM], min_should_match=2), []),
    (Boolean(should=[Boolean(must=[OIL, THE]), Term("lang", "en")]), [1, 7]),
    (Boolean(should=[Term("id", n) for n in range(11, 600)]), [11]),
    (DisMax([PALM, Boost(THE, 2)]), [6, 7]),
    (Prefix("text", "coco"), [3, 4, 5, 6, 7, 9]),
    (Prefix("text", ""), list(range(1, 10))),
    (Prefix("lang", "en"), [1, 7]),
    (Wildcard("text", "coc??ut"), [3, 4, 5, 6, 7, 8]),
    (Wildcard("text", "*an*"), [1, 2]),
    (Wildcard("text", "m.ngo"), []),
    (Wildcard("lang", r"e\*"), [8]),
    (Regexp("text", ".an.*"), [1, 2]),
    (Regexp("text", "man|palm"), [6]),
    (Fuzzy("text", "coconut", 1), [3, 4, 5, 6, 7, 8, 9]),
    (Fuzzy("text", "coconut", 1, prefix_length=4), [3, 4, 5, 6, 7, 9]),
    (Fuzzy("text", "ocnout", 0), []),
    (Fuzzy("text", "amnog"), [2]),
    (Range("text", "m", "oil", include_upper=False), [2]),
    (Range("text", "palm", include_lower=False), [7]),
    (Range("size", 1, 2.5), [1, 2]),
    (Range("size", lower=2), [2, 4]),
    (Range("size", upper=1, include_upper=False), [6]),
    (Range("id", lower=10), [10, 11]),
    (Exists("text"), list(range(1, 11))),
    (Exists("notes"), [1, 5]),
    (Exists("tags"), [1, 5]),
    (Phrase("text", ["coconut", "oil"]), [4, 7]),
    (Phrase("text", ["coconut", "oil"], slop=1), [4, 6, 7]),
    (Phrase("text", ["coconut", "oil"], slop=2), [4, 5, 6, 7]),
    (Phrase("text", ["coconut", None, "oil"]), [6]),
    (Phrase("text", [["the", "oil"], "coconut"]), [5, 7]),
    (Phrase("notes", ["ripe", "fruit"]), [1]),
    (SpanNear([COCONUT, OIL], in_order=False), [4, 5, 7]),
    (SpanNear([Fuzzy("text", "cocnut", 1), Prefix("text", "p")]), [6]),
    (SpanFirst(COCONUT, 1), [3, 4, 6]),
]


@pytest.fixture(scope="module", params=["raw", "indexed"])
def collection(request, spark, tmp_path_factory):
    rows = [(*row, at(1), label(1)) for row in ROWS]
    records_df = table(spark, f"{SCHEMA}, timestamp long, date string", rows)
    if request.param == "raw":
        return Collection(records_df, FIELDS)
    index = Index(spark, str(tmp_path_factory.mktemp("index")), FIELDS)
    index.append(records_df)
    return index.read()


@pytest.mark.parametrize(
    ("query", "ids"), CASES, ids=[repr(query)[:70] for query, _ in CASES]
)
def test_query_matches_expected_ids(collection, query, ids):
    assert collect_sorted_column(collection.search(query), "id") == ids


def test_hits_are_full_records_without_unstored_fields(collection):
    hits = collection.search(Term("notes", "bowl")).collect()
    assert bag(hits) == bag(
        [(1, "banana", "en", ["Fresh Fruit", None], 1.0, at(1), label(1))]
    )


def test_search_returns_match_details(collection):
    hits = collection.search(Fuzzy("text", "pail"), details=True).where("id = 6")
    assert bag(hits.select("matched_terms", "occurrences", "edits")) == bag(
        [(["oil", "palm"], 2, 2)]
    )
    assert collect_sorted_column(
        collection.search(Exists("tags"), details=True), "id"
    ) == [1, 5]


def test_multi_query_search_returns_hits_and_counts_per_query(collection):
    queries = {"palm": PALM, "oil": OIL, "none": MatchNone()}
    hits = collection.search_each(queries).select("query_name", "id")
    assert bag(hits) == bag(
        [("palm", 6), ("oil", 4), ("oil", 5), ("oil", 6), ("oil", 7)]
    )
    assert dict(collection.count_each(queries).collect()) == {
        "palm": 1,
        "oil": 4,
        "none": 0,
    }


def test_union_preserves_duplicates(collection):
    union_df = union_hits(
        [collection.search(PALM), collection.search(OIL).select("text", "id")]
    )
    assert collect_sorted_column(union_df, "id") == [4, 5, 6, 6, 7]


def test_large_integers_compare_exactly(spark):
    df = table(spark, "size long", [(2**53,), (2**53 + 1,), (2**63 - 1,)])
    sizes = Collection(df, [number("size")])
    assert collect_sorted_column(
        sizes.search(Range("size", lower=2**53 + 1)), "size"
    ) == [2**53 + 1, 2**63 - 1]
    assert collect_sorted_column(
        sizes.search(Terms("size", [0, 2**53 + 1])), "size"
    ) == [2**53 + 1]


@pytest.mark.parametrize(
    "build",
    [
        lambda: Term("absent", "x"),
        lambda: Exists("absent"),
        lambda: Phrase("timestamp", ["1"]),
        lambda: Phrase("text", "coconut oil"),
        lambda: Phrase("text", [None, "oil"]),
        lambda: Phrase("text", ["a", []]),
        lambda: Phrase("text", ["a", ["a", "b"]], slop=1),
        lambda: Terms("text", "oil"),
        lambda: Fuzzy("text", "oil", max_edits=3),
        lambda: Boost(OIL, -1),
        lambda: SpanNear([OIL, PALM], slop=-1),
        lambda: SpanNear([OIL, MatchAll()]),
        lambda: SpanNear([OIL, Term("timestamp", 1)]),
        lambda: SpanNot(OIL, Term("timestamp", 1)),
    ],
)
def test_invalid_queries_are_rejected(spark, build):
    with pytest.raises((TypeError, ValueError)):
        make_text_collection(spark, ["oil"]).search(build())
