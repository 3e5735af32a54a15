"""Validate phrase and span queries against a brute-force search of token positions."""

from itertools import pairwise, product

import pytest

from hoursift import (
    Phrase,
    SpanContaining,
    SpanFirst,
    SpanNear,
    SpanNot,
    SpanOr,
    SpanPosition,
    SpanWithin,
    Term,
)
from hoursift.jobs import scoring
from hoursift.jobs.tables import ARTICLES
from tests import brute_force
from tests.building import generate_random_texts, make_text_collection
from tests.comparing import assert_same_rows

CORPUS = generate_random_texts(2, "aabbcd", 400, 12)
A, B, C, D = (Term("text", word) for word in "abcd")


def phrase_matches(phrase, words):
    """Return (start, gap) of the smallest-gap match per origin, deduplicating by position set."""
    slots = [
        (word, offset) for offset, word in enumerate(phrase.words) if word is not None
    ]
    slot_positions = [
        [pos for pos, token in enumerate(words) if token in word] for word, _ in slots
    ]
    matches = {}
    for candidate in product(*slot_positions):
        shifts = [pos - offset for pos, (_, offset) in zip(candidate, slots)]
        gap, positions = max(shifts) - min(shifts), frozenset(candidate)
        if len(positions) == len(candidate) and gap <= phrase.slop:
            matches.setdefault(positions, []).append((gap, candidate, min(shifts)))
    best_matches = {}
    for gap, candidate, origin in map(min, matches.values()):
        match = (gap, min(candidate))
        best_matches[origin] = min(match, best_matches.get(origin, match))
    return [(start, gap) for gap, start in best_matches.values()]


def find_near_spans(query, words, every_end):
    best_spans = {}
    for candidate in product(*(spans(clause, words, True) for clause in query.clauses)):
        subspans = candidate if query.in_order else sorted(candidate)
        gaps = [right[0] - left[1] for left, right in pairwise(subspans)]
        span = (
            subspans[0][0],
            subspans[-1][1],
            sum(gaps) + sum(subspan[2] for subspan in subspans),
        )
        if min(gaps, default=0) >= 0 and sum(gaps) <= query.slop:
            key = span[: 1 + every_end]
            best_spans[key] = min(span, best_spans.get(key, span))
    return list(best_spans.values())


def passes_span_filter(query, start, end, words):
    match query:
        case SpanFirst():
            return end <= query.end
        case SpanPosition():
            return query.start <= start and end <= query.end
        case SpanNot():
            start, end = start - query.before, end + query.after
            return not any(
                s < end and start < e for s, e, _ in spans(query.other, words)
            )
        case SpanContaining():
            return any(start <= s and e <= end for s, e, _ in spans(query.other, words))
    return any(s <= start and end <= e for s, e, _ in spans(query.other, words))


def spans(query, words, every_end=False):
    """Return (start, end, gap) for each matching span."""
    match query:
        case Term():
            return [
                (pos, pos + 1, 0)
                for pos, word in enumerate(words)
                if word == query.value
            ]
        case SpanNear():
            return find_near_spans(query, words, every_end)
        case SpanOr():
            candidates = sorted(
                span
                for clause in query.clauses
                for span in spans(clause, words, every_end)
            )
            return list({span[:2]: span for span in reversed(candidates)}.values())
    candidates = spans(query.clause, words, every_end)
    return [span for span in candidates if passes_span_filter(query, *span[:2], words)]


def assert_match_details(spark, query, find_matches):
    expected = {}
    for doc_id, text in enumerate(CORPUS):
        if matches := find_matches(query, text.split()):
            expected[doc_id] = (
                len(matches),
                min(m[0] for m in matches),
                min(m[-1] for m in matches),
            )
    hits = make_text_collection(spark, CORPUS).search(query, details=True).collect()
    assert expected
    assert {
        hit.id: (hit.occurrences, hit.first_pos, hit.distance) for hit in hits
    } == expected


@pytest.mark.parametrize("slop", [0, 1, 3])
@pytest.mark.parametrize(
    "words",
    [
        ["a"],
        ["a", "b"],
        ["a", "a"],
        ["b", "a", "b"],
        ["a", None, "c", "a"],
        [["a", "c"], "b", ["c", "a"]],
    ],
    ids=str,
)
def test_phrase_queries_match_brute_force(spark, words, slop):
    assert_match_details(spark, Phrase("text", words, slop), phrase_matches)


@pytest.mark.parametrize(
    "query",
    [
        SpanNear([A]),
        SpanNear([A, B, A], slop=2),
        SpanNear([A, A], slop=1, in_order=False),
        SpanNear([A, B, C], slop=2, in_order=False),
        SpanNear([SpanNear([A, B], slop=1), C, A], slop=2),
        SpanNear([SpanOr([SpanNear([A, B]), A]), SpanNear([B, C], 1, False)], 2, False),
        SpanOr([A, A, SpanNear([A, B], slop=2), SpanNear([A, C, B], slop=1)]),
        SpanFirst(SpanNear([A, B], slop=1), end=4),
        SpanPosition(SpanOr([C, SpanNear([B, B])]), start=2, end=6),
        SpanNot(A, SpanNear([B, C], slop=2)),
        SpanNot(SpanNear([A, B]), D, before=2, after=1),
        SpanContaining(SpanNear([A, B], slop=3), SpanNear([C, D], in_order=False)),
        SpanWithin(C, SpanNear([A, B], slop=3, in_order=False)),
        SpanNear(
            [SpanWithin(C, SpanNear([A, B], slop=2)), SpanNot(A, D, after=1)], slop=3
        ),
    ],
)
def test_span_queries_match_brute_force(spark, query):
    assert_match_details(spark, query, spans)


def test_outer_query_can_match_longer_inner_span(spark):
    corpus = make_text_collection(spark, ["a x b c", "a b b c", "a b x c"])
    hits_df = corpus.search(SpanNear([SpanNear([A, B], slop=1), C]))
    assert sorted(hit.id for hit in hits_df.collect()) == [0, 1]


def test_proximity_ranking_matches_brute_force(spark, medium_tables):
    tokens_by_id = dict(
        ARTICLES.collection(spark, medium_tables).tokens("body", "article_id").collect()
    )
    corpus = list(tokens_by_id.values())
    storm, warning, coast = (
        Term("body", word) for word in ("storm", "warning", "coast")
    )
    searches = {
        "loose_phrase": (
            Phrase("body", [["storm"], ["warning"]], slop=3),
            phrase_matches,
        ),
        "nested_span": (
            SpanNear([SpanNear([storm, warning], 1), coast], 6, False),
            spans,
        ),
    }
    expected = []
    for name, (query, find_matches) in searches.items():
        idf_sum, hits = (
            sum(brute_force.idf(leaf.value, corpus) for leaf in query.leaves()),
            [],
        )
        for article_id, words in tokens_by_id.items():
            if gaps := [match[-1] for match in find_matches(query, words)]:
                saturated_tf = brute_force.saturation(
                    sum(1 / (1 + gap) for gap in gaps), words, corpus
                )
                hits.append(
                    (name, article_id, len(gaps), min(gaps), idf_sum * saturated_tf)
                )
        hits.sort(key=lambda hit: (-round(hit[-1], 6), hit[1]))
        expected += [(*hit, rank) for rank, hit in enumerate(hits, start=1)]
    assert_same_rows(scoring.score_proximity(spark, medium_tables), expected)


def test_long_text_of_repeated_query_terms_matches_in_linear_time(spark):
    queries = {
        "phrase": Phrase("text", ["b", "a", "b"], slop=3),
        "near": SpanNear([SpanNear([A, B]), A], slop=4, in_order=False),
        "within": SpanWithin(B, SpanNear([A, A], slop=3)),
    }
    hits_df = make_text_collection(spark, ["a b " * 30_000]).search_each(
        queries, details=True
    )
    counts = dict(hits_df.select("query_name", "occurrences").collect())
    assert counts["near"] == counts["within"] == 29_999 and counts["phrase"] >= 29_999
