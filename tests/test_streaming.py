"""Tests for streaming and batch parity with late data, restarts and replayed micro-batches."""

import shutil

import pytest
from pyspark.errors import StreamingQueryException

from hoursift import Collection, Index, MatchAll, Term
from hoursift.jobs.streams_sql import STREAM_TERM_STATS
from hoursift.jobs.tables import POSTS
from hoursift.operators.ingest import rejected_lines
from hoursift.operators.saved_searches import SavedSearches
from hoursift.sources.lines import parse_json, read_lines
from hoursift.streaming.alerts import AlertStore
from hoursift.streaming.indexing import index_line_stream, index_record_stream
from hoursift.streaming.sink import MAX_BYTES_PER_TRIGGER, start_stream
from hoursift.streaming.totals import HourlyHits, TermDictionary
from tests.building import (
    FIELDS,
    RECORD_SCHEMA,
    SEARCH_SCHEMA,
    at,
    label,
    record,
    records,
    table,
)
from tests.comparing import assert_matches_sql, bag, collect_sorted_column
from tests.conftest import settings


class LandingZone:
    """A streaming source directory that receives batches of records as Parquet files."""

    def __init__(self, spark, path):
        path.mkdir()
        self.spark, self.path = spark, str(path)
        self.stream = Collection(
            spark.readStream.schema(RECORD_SCHEMA).parquet(self.path), FIELDS
        )

    def drop(self, *rows):
        records(self.spark, rows).write.mode("append").parquet(self.path)


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(spark, tmp_path / "landing")


def delete_last_commit(store_path):
    """Delete the latest checkpoint commit to simulate a crash right after the last write."""
    last_commit = max(
        store_path.glob("streams/*/commits/[0-9]*"), key=lambda path: int(path.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def test_stream_indexes_each_record_exactly_once(spark, landing, tmp_path):
    index = Index(spark, str(tmp_path / "index"), FIELDS)
    landing.drop(record(1, "a", 3), record(1, "a", 3), (2, "b", 0, "?"))
    index_record_stream(landing.stream.rows, index).awaitTermination()
    delete_last_commit(tmp_path / "index")
    index.append(records(spark, [record(3, "from a batch job", 3)]))
    landing.drop(record(4, "late", 1))

    def add_then_fail(batch, batch_df):
        index.add(batch, batch_df)
        raise OSError("stopped before the commit")

    with pytest.raises(StreamingQueryException):
        start_stream(
            landing.stream.rows, index.store, "records", add_then_fail
        ).awaitTermination()
    index_record_stream(landing.stream.rows, index).awaitTermination()
    assert collect_sorted_column(index.search(MatchAll()), "id") == [1, 1, 3, 4]
    assert collect_sorted_column(
        index.search_hour(Term("text", "late"), label(1)), "id"
    ) == [4]
    assert collect_sorted_column(index.quarantined(), "id") == [2]


def test_restart_fails_when_checkpoint_is_missing(spark, landing, tmp_path):
    index = Index(spark, str(tmp_path / "index"), FIELDS)
    landing.drop(record(1, "a"))
    index_record_stream(landing.stream.rows, index).awaitTermination()
    shutil.rmtree(tmp_path / "index" / "streams")
    with pytest.raises(StreamingQueryException, match="checkpoint"):
        index_record_stream(landing.stream.rows, index).awaitTermination()


def test_each_line_is_indexed_or_rejected_exactly_once(spark, tmp_path):
    index = Index(spark, str(tmp_path / "index"), FIELDS)
    input_dir = tmp_path / "lines"
    input_dir.mkdir()
    for file_name in ("a.jsonl", "b.jsonl"):
        # The second line is intentionally truncated.
        (input_dir / file_name).write_text(
            f'{{"timestamp": 5, "date": "{label(1)}"}}\n{{"text": \n'
        )
        lines_df = read_lines(spark.readStream, str(input_dir), ".jsonl")
        index_line_stream(parse_json(lines_df), index).awaitTermination()
        delete_last_commit(tmp_path / "index")
    assert collect_sorted_column(index.search(MatchAll()), "file_name") == [
        "a.jsonl",
        "b.jsonl",
    ]
    assert collect_sorted_column(rejected_lines(index), "file_name") == [
        "a.jsonl",
        "b.jsonl",
    ]


def test_alerts_are_deduplicated_by_search_and_record(spark, landing, tmp_path):
    rows = [
        (1, ["a"], None, None, None, None, None),
        (2, ["a", "b"], None, None, None, None, None),
    ]
    searches = SavedSearches(table(spark, SEARCH_SCHEMA, rows), "text")
    alerts = AlertStore(spark, str(tmp_path / "alerts"), "id")
    batches = [
        [record(7, "a"), record(7, "a"), record(8, "a"), record(9, "a")],
        [record(7, "a b"), record(8, "b"), record(9, "a")],
        [record(10, "nothing")],
    ]
    for batch in batches:
        landing.drop(*batch)
        alerts.follow(landing.stream, searches).awaitTermination()
        delete_last_commit(tmp_path / "alerts")
    assert bag(alerts.read()) == bag([(1, 7), (1, 8), (1, 9), (2, 7)])


def test_alerts_are_compacted_and_late_update_reads_only_its_key_range(
    spark, landing, tmp_path
):
    searches = SavedSearches(
        table(spark, SEARCH_SCHEMA, [(1, ["a"], *[None] * 5)]), "text"
    )
    alerts = AlertStore(
        spark, str(tmp_path / "alerts"), "id", range_size=10, fold_every=2
    )

    def process_batch(*keys):
        landing.drop(*(record(key, "a") for key in keys))
        alerts.follow(landing.stream, searches).awaitTermination()

    process_batch(1, 11, 21)
    (middle_range_file,) = tmp_path.glob("alerts/alerts/key_range=1/*/*.parquet")
    original_bytes = middle_range_file.read_bytes()
    middle_range_file.write_text("spoilt on purpose, so that reading it would fail")
    process_batch(1, 22)
    process_batch(21, 23)
    middle_range_file.write_bytes(original_bytes)
    assert collect_sorted_column(alerts.read(), "id") == [1, 11, 21, 22, 23]
    assert len(alerts.store.parts("alerts")) == 3


def test_backlog_is_split_into_multiple_micro_batches(spark, small_tables, tmp_path):
    POSTS.read(spark, small_tables).repartition(3).write.parquet(
        str(tmp_path / "posts.parquet")
    )
    dictionary = TermDictionary(spark, str(tmp_path / "terms"))
    with settings(spark, {MAX_BYTES_PER_TRIGGER: "1"}):
        stream = POSTS.collection(spark, str(tmp_path), streaming=True)
    dictionary.follow(stream, "text").awaitTermination()
    assert len(dictionary.store.parts("totals")) == 3
    assert_matches_sql(dictionary.read(), STREAM_TERM_STATS, small_tables)


def test_late_hits_are_counted_by_event_hour(spark, landing, tmp_path):
    counts = HourlyHits(spark, str(tmp_path / "counts"), "id")
    batches = [
        [record(1, "a", 1.5), record(1, "a", 500), record(1, "b", 1.9)],
        [record(1, "a", 1.2), (None, "a", -1, None)],
    ]
    for batch in batches:
        landing.drop(*batch)
        counts.follow(landing.stream, Term("text", "a")).awaitTermination()
        delete_last_commit(tmp_path / "counts")
    expected = [
        (at(1), 1, 2, at(1.5)),
        (at(500), 1, 1, at(500)),
        (-3_600_000, None, 1, -1),
    ]
    assert bag(counts.read()) == bag(expected)


def test_term_dictionary_compaction_preserves_totals(spark, landing, tmp_path):
    dictionary = TermDictionary(spark, str(tmp_path / "terms"), fold_every=2)
    stream = landing.stream.with_rows(
        landing.stream.rows.withColumnRenamed("id", "received_ms")
    )
    for received_ms, text in [(5, "a a b"), (9, "a"), (3, "b c"), (4, None)]:
        landing.drop(record(received_ms, text))
        dictionary.follow(stream, "text").awaitTermination()
        delete_last_commit(tmp_path / "terms")
    assert bag(dictionary.read()) == bag(
        [("a", 2, 3, 5), ("b", 2, 2, 3), ("c", 1, 1, 3)]
    )
    assert dictionary.store.read("totals").count() == 3
