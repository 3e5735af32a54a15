"""Tests for the persisted inverted index."""

import pyarrow.parquet as pq
import pytest

from hoursift import (
    Boolean,
    Fuzzy,
    MatchAll,
    Phrase,
    Prefix,
    SpanFirst,
    SpanNot,
    Term,
    Terms,
)
from hoursift.operators import postings, upkeep
from tests.building import (
    at,
    list_data_files,
    indexed,
    label,
    generate_random_texts,
    record,
    records,
    make_text_collection,
)
from tests.comparing import bag

TEXTS = generate_random_texts(4, ["ab", "ac", "b", "c", "harbor", "habror"], 90, 5)
ROWS = [record(key % 20, value, key % 3) for key, value in enumerate(TEXTS)]
B, C = Term("text", "b"), Term("text", "c")
QUERIES = {
    "any": Terms("text", ["b", "c"]),
    "all": Boolean(must=[B, C]),
    "nested": Boolean(
        must=[Prefix("text", "a")], must_not=[Boolean(must=[B], must_not=[C])]
    ),
    "fuzzy": Fuzzy("text", "harbor", 1),
    "gap": Phrase("text", ["b", None, "c"]),
    "early": SpanFirst(SpanNot(Prefix("text", "a"), B, before=1), end=3),
    "none": Term("text", "absent"),
}


def test_postings_contain_each_position_once(spark):
    texts = [*TEXTS, None]
    expected = [
        (
            key,
            term,
            words.count(term),
            [position for position, word in enumerate(words) if word == term],
        )
        for key, words in enumerate(value.split() for value in TEXTS)
        for term in set(words)
    ]
    postings_df = postings.build_postings(make_text_collection(spark, texts), "id")
    assert bag(postings_df.select("id", "term", "tf", "positions")) == bag(expected)


def test_postings_are_sorted_by_hour_and_term_within_partition(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(postings.inversion, "_POSTINGS_AT_ONCE", 7)
    collection = indexed(spark, tmp_path, [*ROWS, record(1, "🌊 ｚ é ｚ", 1)]).read()
    posting_rows = postings.build_postings(
        collection.with_rows(collection.rows.coalesce(1))
    ).collect()
    assert posting_rows == sorted(posting_rows, key=lambda row: (row.date, row.term))
    expected_df = postings.explode_terms(
        postings.explode_field_tokens(collection, ["text"], "date")
    )
    assert bag(posting_rows) == bag(expected_df)


def test_postings_search_matches_scan_even_when_stale(spark, tmp_path, list_size):
    index = indexed(spark, tmp_path, ROWS + ROWS[:9])

    def assert_same_hits(**time_range):
        hits = postings.search_postings(index, QUERIES, **time_range)
        assert bag(hits) == bag(index.read(**time_range).search_each(QUERIES))

    assert_same_hits()
    postings.refresh_postings(index)
    assert_same_hits(start=at(1), end=at(1))
    index.append(records(spark, [record(1, "b c", 2), record(1, "c", 5)]))
    assert_same_hits()


def test_rare_term_search_reads_only_matching_shards(spark, tmp_path, list_size):
    index = indexed(spark, tmp_path, [*ROWS, record(77, "rare", 1)], max_docs=5)
    postings.refresh_postings(index)
    for shard in list_data_files(tmp_path / "docs"):
        if 77 not in pq.read_table(shard)["id"].to_pylist():
            shard.write_text("spoilt on purpose, so that reading it would fail")
    hits = postings.search_postings(index, {"rare": Term("text", "rare")})
    assert bag(hits) == bag([(*record(77, "rare", 1), "rare")])


def test_refresh_updates_only_changed_hours(spark, tmp_path):
    index = indexed(spark, tmp_path, ROWS)
    assert postings.refresh_postings(index) == [label(0), label(1), label(2)]
    unchanged_files = list_data_files(tmp_path / "postings" / f"date={label(0)}")

    index.append(records(spark, [record(1, "new", 1), record(2, "...", 4)]))
    upkeep.replace_hours(index, records(spark, []), start=at(2), end=at(3))
    assert postings.refresh_postings(index) == [label(1), label(2), label(4)]
    files = list_data_files(tmp_path)
    assert unchanged_files <= files
    assert postings.refresh_postings(index) == [] and list_data_files(tmp_path) == files

    columns = ("date", "term", "tf", "positions")
    stored_df = postings.read_postings(index).select(*columns)
    assert bag(stored_df) == bag(postings.build_postings(index.read()).select(*columns))


def assert_postings_are_complete(index):
    columns = ("date", "term", "tf", "positions")
    stored_df = postings.read_postings(index).select(*columns)
    assert bag(stored_df) == bag(postings.build_postings(index.read()).select(*columns))


def test_refresh_is_incremental_unless_hour_was_replaced(spark, tmp_path):
    index = indexed(spark, tmp_path, ROWS)
    postings.refresh_postings(index)
    initial_files = list_data_files(tmp_path / "postings")

    index.append(records(spark, [record(1, "late b b", 1)]))
    assert postings.refresh_postings(index) == [label(1)]
    changed_files = list_data_files(tmp_path / "postings") ^ initial_files
    assert (
        not changed_files & initial_files
        and sum(len(pq.read_table(file)) for file in changed_files) == 2
    )
    assert_postings_are_complete(index)

    upkeep.replace_hours(
        index, records(spark, [record(2, "c", 1)]), start=at(1), end=at(2)
    )
    index.append(records(spark, [record(3, "b", 1), record(4, "b", 2)]))
    assert postings.refresh_postings(index) == [label(1), label(2)]
    assert_postings_are_complete(index)


def test_append_during_refresh_is_indexed_exactly_once(spark, tmp_path, monkeypatch):
    index = indexed(spark, tmp_path, ROWS)
    original_stale_hours = postings.stale_hours

    def append_then_get_stale_hours(index):
        index.append(records(spark, [record(1, "meanwhile", 1)]))
        return original_stale_hours(index)

    with monkeypatch.context() as patch:
        patch.setattr(postings, "stale_hours", append_then_get_stale_hours)
        postings.refresh_postings(index)
    assert postings.refresh_postings(index) == [label(1)]
    assert_postings_are_complete(index)


@pytest.mark.parametrize("copies", [400, 1600])
def test_postings_per_task_stay_bounded_as_hour_grows(
    spark, tmp_path, monkeypatch, copies
):
    monkeypatch.setattr(postings, "_TEXT_BYTES_PER_TASK", 2000, raising=False)
    rows = [record(1, "a b c d e f g h i j", 1)] * copies + [
        record(2, None, 2),
        record(3, "b", 3),
    ]
    index = indexed(spark, tmp_path, rows, max_docs=len(rows))
    postings.refresh_postings(index)
    assert (
        max(len(pq.read_table(file)) for file in list_data_files(tmp_path / "postings"))
        < 1500
    )
    assert_postings_are_complete(index)


def test_files_are_sorted_by_term(spark, tmp_path):
    postings.refresh_postings(indexed(spark, tmp_path, ROWS))
    for file in list_data_files(tmp_path / "postings"):
        terms = pq.read_table(file)["term"].to_pylist()
        assert terms == sorted(terms)


@pytest.mark.parametrize(
    "query", [Boolean(must=[MatchAll()], must_not=[B]), Term("timestamp", 1)]
)
def test_postings_search_rejects_unsupported_queries(spark, tmp_path, query):
    with pytest.raises(ValueError):
        postings.search_postings(indexed(spark, tmp_path, []), {"refused": query})
