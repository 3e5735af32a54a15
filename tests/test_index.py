"""Tests for building, appending to and searching an index."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hoursift import UNCAPPED, Boolean, Index, MatchAll, Term, keyword, text
from hoursift.operators.documents import from_stored_fields
from hoursift.operators.upkeep import compact, hour_stats, shard_stats
from tests.building import (
    FIELDS,
    at,
    list_data_files,
    indexed,
    label,
    record,
    records,
    table,
)
from tests.comparing import bag, collect_sorted_column
from tests.conftest import settings


def test_index_is_partitioned_by_hour(spark, tmp_path):
    indexed(spark, tmp_path, [record(hour, "abc", hour) for hour in range(4)])
    partitions = sorted(path for path in (tmp_path / "docs").iterdir() if path.is_dir())
    assert [partition.name for partition in partitions] == [
        f"date=2021-03-12-0{hour}" for hour in range(4)
    ]
    partition_ids = [
        pq.read_table(list(list_data_files(partition)))["id"].to_pylist()
        for partition in partitions
    ]
    assert partition_ids == [[0], [1], [2], [3]]


def test_records_round_trip_unchanged(spark, tmp_path):
    rows = [
        record(0, content)
        for content in ("banana", "mango", "coconut", "coconut oil", "", None)
    ]
    indexed(spark, tmp_path, rows, max_docs=100)
    reopened = Index(spark, str(tmp_path))
    assert (reopened.fields, reopened.max_docs) == (FIELDS, 100)
    assert bag(reopened.search_hour(MatchAll(), label(1))) == bag(rows)
    assert bag(reopened.search_hour(Term("text", "coconut"), label(1))) == bag(
        rows[2:4]
    )


def test_nested_and_binary_columns_pass_through(spark, tmp_path):
    payload_schema = "origin struct<x: int>, raw binary, counts map<int, int>"
    schema = f"timestamp long, date string, tag string, {payload_schema}"
    df = table(spark, schema, [(at(1), label(1), "A b", {"x": 1}, b"\0", [(1, 2)])])
    df = df.union(table(spark, schema, [(at(1), label(1), "A b", None, b"", None)]))
    index = Index(spark, str(tmp_path), [keyword("tag"), text("timestamp")])
    index.append(df)
    for query in (Term("tag", "A b"), Term("timestamp", str(at(1)))):
        assert (
            index.search(query).orderBy("raw").collect() == df.orderBy("raw").collect()
        )


def test_time_range_is_inclusive_and_prunes_other_partitions(spark, tmp_path):
    index = indexed(
        spark, tmp_path, [record(hour, "abc", hour) for hour in (0, 1, 3, 4)]
    )
    for hour in (0, 4):
        (shard,) = list_data_files(tmp_path / "docs" / f"date={label(hour)}")
        shard.write_text("spoilt on purpose, so that reading it would fail")
    assert collect_sorted_column(
        index.search(MatchAll(), start=at(1.5), end=at(3.5)), "id"
    ) == [1, 3]
    for start, end in ((2, 2), (10, 20), (3, 1)):
        empty_df = index.search(MatchAll(), start=at(start), end=at(end))
        assert empty_df.isEmpty() and empty_df.dtypes == records(spark, []).dtypes


def test_partition_listing_ignores_non_partition_paths(spark, tmp_path):
    index = indexed(spark, tmp_path, [record(hour, "abc", hour) for hour in (1, 3, 5)])
    for name in ("date=2021-02-30-01", "date=latest", "notes"):
        (tmp_path / "docs" / name).mkdir()
    for name in (
        f"date={label(2)}",
        f"date={label(1)}_$folder$",
        f"date={label(1)}/README",
    ):
        (tmp_path / "docs" / name).write_text("a marker")
    expected = [(label(hour), f"date={label(hour)}", at(hour)) for hour in (1, 3)]
    assert bag(index.hours(end=label(4))) == bag(expected)


def test_append_keeps_duplicates_and_quarantines_invalid_dates(spark, tmp_path):
    mislabelled_row = (3, "c", at(1), label(7))
    invalid_rows = [(4, "d", 0, None), (5, "e", 0, "2021-03-12-24")]
    index = indexed(spark, tmp_path, [])
    assert index.search(MatchAll()).isEmpty() and hour_stats(index).isEmpty()
    input_df = records(spark, [record(1, "a"), mislabelled_row, *invalid_rows])
    for _ in range(2):
        assert index.append(input_df) == [label(1), label(7)]
    files = list_data_files(tmp_path / "docs")
    assert (
        index.append(records(spark, [])) == []
        and list_data_files(tmp_path / "docs") == files
    )
    assert bag(index.search(MatchAll())) == bag([record(1, "a"), mislabelled_row] * 2)
    assert bag(index.quarantined()) == bag(invalid_rows * 2)


def test_shards_do_not_exceed_max_docs(spark, tmp_path):
    index = indexed(
        spark, tmp_path, [record(1, "a b")] * 24 + [record(2, None)], max_docs=10
    )
    assert collect_sorted_column(shard_stats(index), "docs") == [5, 10, 10]
    stats = hour_stats(index, "text").first()
    assert stats == (label(1), 25, 1, 48, at(1), at(1), 3, 10)


def test_skewed_partition_is_written_by_multiple_tasks(spark, tmp_path):
    skewed_df = spark.range(0, 20_000, 1, 8).select(
        "id",
        F.md5(F.col("id").cast("string")).alias("text"),
        F.lit(at(1)).alias("timestamp"),
        F.lit(label(1)).alias("date"),
    )
    index = Index(spark, str(tmp_path), FIELDS, max_docs=UNCAPPED)
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k"}):
        index.append(skewed_df)
    shard_sizes = collect_sorted_column(shard_stats(index), "docs")
    assert sum(shard_sizes) == 20_000 and max(shard_sizes) <= 7_500


def test_failed_write_commits_nothing_and_can_be_retried(spark, tmp_path):
    index = indexed(spark, tmp_path, [record(1, "old")])
    input_df = records(
        spark, [record(2, "new"), record(3, "new", 2), (4, "bad", 0, None)]
    )
    with pytest.raises(OSError), index.store.batch() as batch:
        index.add(batch, input_df)
        raise OSError("stopped after the files were in place")
    with pytest.raises(PySparkException):
        index.append(input_df.withColumn("id", F.expr("12 div (id - 3)")))
    assert collect_sorted_column(index.search(MatchAll()), "id") == [1]
    assert (
        collect_sorted_column(index.hours(), "date") == [label(1)]
        and index.quarantined().isEmpty()
    )

    Index(spark, str(tmp_path)).append(input_df)
    assert collect_sorted_column(index.search(MatchAll()), "id") == [1, 2, 3]
    assert collect_sorted_column(index.quarantined(), "id") == [4]


def test_append_reads_full_records_once(spark, tmp_path):
    read_count = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def count_reads(value):
        read_count.add(1)
        return value

    input_df = records(spark, [record(1, "a"), record(2, "b", 2), (3, "c", 0, "?")])
    index = Index(spark, str(tmp_path), [text("text", stored=False)])
    index.append(input_df.withColumn("text", count_reads("text")))
    assert read_count.value == 3 and bag(index.quarantined()) == bag([(3, "c", 0, "?")])


def test_schema_evolution_adds_fields_without_rewriting_existing_files(spark, tmp_path):
    old_writer = indexed(spark, tmp_path, [record(1, "a"), (9, "bad", 0, None)])
    original_files = list_data_files(tmp_path)
    input_df = records(spark, [record(2, "a"), (8, "bad", 0, None)])
    evolved_df = input_df.withColumns({"lang": F.lit("en"), "title": F.lit("A title")})
    Index(spark, str(tmp_path)).append(
        evolved_df, new_fields=[keyword("lang"), text("title")]
    )
    old_writer.append(records(spark, [record(3, "a")]))

    index = Index(spark, str(tmp_path), FIELDS)
    title_query = Term("title", "title")
    assert original_files <= list_data_files(tmp_path)
    for query in (title_query, Term("lang", "en")):
        assert collect_sorted_column(index.search(query), "id") == [2]
    untitled_df = index.search(
        Boolean(must=[Term("text", "a")], must_not=[title_query])
    )
    assert bag(untitled_df) == bag(
        (*record(doc_id, "a"), None, None) for doc_id in (1, 3)
    )
    assert bag(index.quarantined().select("id", "lang")) == bag([(9, None), (8, "en")])
    assert (
        compact(index) == [label(1)]
        and hour_stats(index, "title").first().empty_docs == 2
    )


def test_index_creation_rejects_non_empty_directory(spark, tmp_path):
    (tmp_path / "docs").mkdir()
    with pytest.raises(FileExistsError):
        indexed(spark, tmp_path, [record(1, "a")])
    assert list(tmp_path.rglob("*")) == [tmp_path / "docs"]


def test_missing_index_and_schema_mismatches_raise(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Index(spark, str(tmp_path))
    index = indexed(spark, tmp_path, [])
    df = records(spark, [record(1, "a")])
    with pytest.raises(ValueError, match="other fields"):
        Index(spark, str(tmp_path), [keyword("text")])
    with pytest.raises(ValueError, match="columns"):
        index.append(df.withColumn("id", F.lit("one")))
    with pytest.raises(ValueError, match="columns"):
        index.append(df.withColumn("more", F.lit(1)))
    with pytest.raises(ValueError, match="timestamp"):
        index.append(df.drop("timestamp"))


def test_records_are_rebuilt_from_stored_fields(spark):
    def make_stored_fields(*pairs):
        return [pair and {"name": pair[0], "value": pair[1]} for pair in pairs]

    rows = [
        (
            1,
            make_stored_fields(
                ("tag", "x"),
                ("timestamp", None),
                None,
                ("timestamp", "+5"),
                ("tag", "x"),
            ),
        ),
        (2, make_stored_fields(("timestamp", " 5"), ("timestamp", "6"), ("Tag", "x"))),
        (3, make_stored_fields(("timestamp", "9223372036854775808"))),
        (4, make_stored_fields(("timestamp", "-9223372036854775808"))),
        (5, None),
    ]
    documents_df = table(
        spark, "id int, fields array<struct<name: string, value: string>>", rows
    )
    schema = StructType.fromDDL("timestamp long, tag array<string>")
    assert bag(from_stored_fields(documents_df, schema, "id")) == bag(
        [
            (1, 5, ["x", "x"], "1970-01-01-00"),
            (2, None, [], None),
            (3, None, [], None),
            (4, -(2**63), [], None),
            (5, None, [], None),
        ]
    )
