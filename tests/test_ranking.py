"""Tests for scoring, ranking, pagination and exports."""

import pickle

import pytest
from pyspark.sql import functions as F

from hoursift import (
    Boolean,
    Boost,
    Collection,
    Constant,
    DisMax,
    Exists,
    Fuzzy,
    MatchAll,
    Phrase,
    Prefix,
    SpanNear,
    Synonyms,
    Term,
    keyword,
)
from hoursift.operators import ranking
from hoursift.operators.ordering import number_rows
from tests.brute_force import bm25, idf, count_phrase_occurrences, saturation
from tests.building import (
    FIELDS,
    make_read_counting_collection,
    list_data_files,
    indexed,
    label,
    generate_random_texts,
    record,
    records,
    table,
    make_text_collection,
)
from tests.comparing import assert_same_rows, bag, collect_sorted_column

TEXTS = generate_random_texts(3, ["a", "a", "b", "c", "dd", "e"], 60, 8)
CORPUS = [value.split() for value in TEXTS]
A, B, C = (Term("text", word) for word in "abc")


def collect_scores(collection, query, **options):
    return dict(
        ranking.score(collection, query, **options).select("id", "score").collect()
    )


def test_known_scores(spark):
    collection = make_text_collection(
        spark, ["banana", "mango", "coconut", "coconut oil", "", None, "!"]
    )
    expected = {2: 0.343142, 3: 0.252973}
    assert collect_scores(collection, Term("text", "coconut")) == pytest.approx(
        expected, abs=1e-6
    )
    assert (
        len(set(collect_scores(collection, Term("text", "coconut"), b=0.0).values()))
        == 1
    )


def best_and_a_share(words):
    term_scores = [bm25(term, words, CORPUS) for term in "abc"]
    return max(term_scores) + 0.3 * (sum(term_scores) - max(term_scores))


def as_one_word(words):
    min_idf = min(idf("b", CORPUS), idf("c", CORPUS))
    return min_idf * saturation(words.count("b") + words.count("c"), words, CORPUS)


def as_a_phrase(words):
    phrase_idf = idf("a", CORPUS) + idf("b", CORPUS)
    return phrase_idf * saturation(count_phrase_occurrences(words, "ab"), words, CORPUS)


@pytest.mark.parametrize(
    ("query", "formula"),
    [
        (
            Boolean(should=[A, Boost(B, 2.5)]),
            lambda words: bm25("a", words, CORPUS) + 2.5 * bm25("b", words, CORPUS),
        ),
        (
            Boolean(
                must=[MatchAll()],
                filter=[A],
                should=[Constant(B, 4), Prefix("text", "d")],
            ),
            lambda words: ("a" in words) * (1 + 4 * ("b" in words) + ("dd" in words)),
        ),
        (DisMax([A, B, C], 0.3), best_and_a_share),
        (Synonyms("text", ["b", "c", "absent"]), as_one_word),
        (Phrase("text", ["a", "b"]), as_a_phrase),
        (SpanNear([A, B]), as_a_phrase),
    ],
)
def test_scores_match_reference_formula(spark, query, formula):
    expected = {
        key: formula(words) for key, words in enumerate(CORPUS) if formula(words)
    }
    assert collect_scores(make_text_collection(spark, TEXTS), query) == pytest.approx(
        expected
    )


def test_rare_keyword_scores_higher(spark):
    df = table(spark, "id long, lang string", enumerate(["en", "en", "de", None]))
    query = Boolean(should=[Term("lang", "en"), Term("lang", "de")])
    scores = collect_scores(Collection(df, [keyword("lang")]), query)
    assert scores[2] > scores[0] == scores[1] and 3 not in scores


def test_rare_misspelling_does_not_outrank_exact_match(spark):
    scores = collect_scores(
        make_text_collection(spark, ["hrbr", "habror", *["harbor"] * 8, "x"]),
        Fuzzy("text", "harbor"),
    )
    assert [scores[0], scores[1]] == pytest.approx([scores[2] / 2, scores[2] * 5 / 6])


def test_closer_and_more_frequent_matches_rank_first(spark):
    ranked_texts = [
        "a b x x x a b x",
        "a b x x x x x x",
        "a x b x x x x x",
        "a x x b x x x x",
    ]
    queries = {
        "phrase": Phrase("text", ["a", "b"], 2),
        "span": SpanNear([A, B], 2, False),
    }
    scored_df = ranking.score_queries(
        make_text_collection(spark, [*ranked_texts, "a x x x b"]), queries
    )
    for name in queries:
        hits = scored_df.where(F.col("query_name") == name).orderBy(
            F.desc("score"), F.desc("id")
        )
        assert [hit.id for hit in hits.collect()] == [0, 1, 2, 3]


def test_gaps_inside_nested_spans_lower_the_score(spark):
    nested_query = SpanNear(
        [SpanNear([A, B], slop=1), Term("text", "c")], slop=6, in_order=False
    )
    scored_df = ranking.score_queries(
        make_text_collection(spark, ["a x b c", "a b c x"]), {"nested": nested_query}
    )
    gapped_hit, adjacent_hit = scored_df.orderBy("id").collect()
    assert (gapped_hit.distance, adjacent_hit.distance) == (
        1,
        0,
    ) and gapped_hit.score < adjacent_hit.score


def test_rank_by_hour_scans_source_once(spark, list_size):
    df = records(
        spark, [record(key, value, key % 2) for key, value in enumerate(TEXTS)]
    )
    should_clauses = [
        A,
        Phrase("text", ["a", None, "b"]),
        Fuzzy("text", "harbor"),
        Exists("timestamp"),
    ]
    query = Boolean(
        should=should_clauses, must_not=[Term("text", "c")], min_should_match=2
    )
    source, read_counter = make_read_counting_collection(df)
    ranked_df = ranking.rank_by_hour(source, query, "id")
    scored_df = ranking.score(Collection(df, FIELDS), query, per_hour=True)
    assert_same_rows(
        ranked_df, ranking.rank(scored_df, "id", ["date"]).select(*ranked_df.columns)
    )
    assert read_counter.value == len(TEXTS) and not ranked_df.isEmpty()


def test_scores_are_shard_independent_and_support_per_hour_statistics(spark, tmp_path):
    rows = [record(key, value, key % 2) for key, value in enumerate(TEXTS)]
    index = indexed(spark, tmp_path, rows, max_docs=7)
    assert collect_scores(index.read(), A) == pytest.approx(
        collect_scores(make_text_collection(spark, TEXTS), A)
    )
    hourly_scores = {
        **collect_scores(index.read(label(0), label(0)), A),
        **collect_scores(index.read(label(1)), A),
    }
    assert collect_scores(index.read(), A, per_hour=True) == pytest.approx(
        hourly_scores
    )


def test_ranking_without_hits_returns_no_rows(spark):
    scored_df = ranking.score(make_text_collection(spark, [None, "..."]), A)
    assert (
        ranking.top_k(scored_df, "id", 3).isEmpty()
        and ranking.rank(scored_df, "id").isEmpty()
    )


@pytest.mark.parametrize("by", [[], ["team"]])
def test_row_numbering_handles_skewed_groups_and_ties(spark, by):
    rows = [("hot", 5)] * 300 + [
        (team, n % 7) for n in range(50) for team in ("hot", "cold", None)
    ]
    numbered_df = number_rows(
        table(spark, "team string, points int", rows), by, [F.desc("points")], "n"
    )
    groups = {}
    for row in numbered_df.orderBy("n").collect():
        groups.setdefault(row.team if by else None, []).append(row)
    assert bag(numbered_df.drop("n")) == bag(rows)
    for group in groups.values():
        assert [row.n for row in group] == list(range(1, len(group) + 1))
        assert [row.points for row in group] == sorted(
            (row.points for row in group), reverse=True
        )


@pytest.fixture
def tied_hits(spark):
    """Return duplicates and distinct records that tie on key and score across page boundaries."""
    rows = [record(1, "a x")] * 7 + [
        record(1, "x a"),
        record(1, "a y"),
        record(None, "a z"),
    ]
    return Collection(records(spark, [*rows, record(2, "a"), record(3, "b")]), FIELDS)


def test_pagination_returns_each_hit_exactly_once(tied_hits):
    hits, cursor = [], None
    for expected_size in (3, 3, 3, 2, 0, 0):
        page = ranking.search_after(tied_hits, A, "id", 3, cursor)
        rows = page.hits.orderBy("hit_rank").collect()
        assert len(rows) == expected_size
        hits, cursor = hits + rows, pickle.loads(pickle.dumps(page.cursor))
    assert [(hit.hit_rank, hit.id) for hit in hits] == list(
        enumerate([2, None, *[1] * 9], start=1)
    )
    assert bag(hit[:4] for hit in hits) == bag(tied_hits.search(A))


def test_pagination_scans_source_twice_regardless_of_page_count(spark, tied_hits):
    source, read_counter = make_read_counting_collection(tied_hits.rows)
    pages = list(ranking.pages(source, A, "id", 4))
    assert [page.cursor.fetched for page in pages] == [4, 8, 11]
    assert read_counter.value == 2 * tied_hits.rows.count()
    resumed_page = ranking.search_after(tied_hits, A, "id", 4, pages[0].cursor)
    assert (bag(resumed_page.hits), resumed_page.cursor) == (
        bag(pages[1].hits),
        pages[1].cursor,
    )
    assert [
        page.hits.count()
        for page in ranking.pages(make_text_collection(spark, ["b"]), A, "id", 4)
    ] == [0]


def test_export_resumes_after_failure_and_is_idempotent(
    spark, tied_hits, tmp_path, monkeypatch
):
    def simulate_failure(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(ranking, "with_numbers", simulate_failure)
        ranking.export_hits(tied_hits, A, "id", str(tmp_path), page_size=4)
    with pytest.raises(FileNotFoundError):
        ranking.read_export(spark, str(tmp_path))

    # The ranking was persisted before the failure, so the retry does not need the source.
    export_df = ranking.export_hits(
        make_text_collection(spark, []), A, "id", str(tmp_path), page_size=4
    )
    assert list_data_files(tmp_path) == list_data_files(tmp_path / "pages")
    assert bag(export_df.select("hit_rank", "page")) == bag(
        (n + 1, n // 4 + 1) for n in range(11)
    )
    assert bag(export_df.drop("score", "hit_rank", "page")) == bag(tied_hits.search(A))

    files = list_data_files(tmp_path)
    rerun_df = ranking.export_hits(tied_hits, A, "id", str(tmp_path), page_size=4)
    assert (
        collect_sorted_column(rerun_df, "hit_rank") == list(range(1, 12))
        and list_data_files(tmp_path) == files
    )
    with pytest.raises(FileExistsError):
        ranking.export_hits(tied_hits, B, "id", str(tmp_path), page_size=4)
