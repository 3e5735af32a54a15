"""Tests for erasure, retention, leftover files and reading hourly partition folders directly."""

import shutil
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hoursift import Index, MatchAll, Term
from hoursift.operators import ingest, removal, upkeep
from hoursift.operators.detached import search_folders
from hoursift.operators.postings import refresh_postings
from hoursift.sources.hourly import load_hours
from hoursift.sources.lines import parse_csv
from tests.building import (
    FIELDS,
    at,
    list_data_files,
    read_all_records,
    simulate_append_failure,
    list_hour_files,
    indexed,
    label,
    record,
    records,
    table,
)
from tests.comparing import bag, collect_sorted_column

PRIVATE_QUERY = Term("text", "private")


def contains_private_text(path):
    contents = (
        pq.ParquetFile(file).read().to_pylist() for file in list_data_files(path)
    )
    return any("private" in str(rows) for rows in contents)


def copy_index(index, path):
    """Copy the index to `path`. The library does not treat the copied files as its own."""
    return Index(index.spark, str(shutil.copytree(index.store.path, path)))


def test_erase_purges_records_from_all_files_of_current_run(spark, tmp_path):
    retained_rows = [record(2, "public"), record(3, None), record(5, "public", 3)]
    private_rows = [
        record(1, "private"),
        record(1, "private"),
        record(4, "a private note", 2),
    ]
    invalid_date_rows = [(7, "private", 0, "?"), (8, "public", 0, None)]
    original_index = indexed(
        spark, tmp_path, retained_rows + private_rows + invalid_date_rows
    )
    refresh_postings(original_index)
    simulate_append_failure(original_index, [record(6, "private", 4)])
    index = Index(spark, str(tmp_path))
    unchanged_files = list_hour_files(tmp_path, 3)

    expected_counts = {label(1): 2, label(2): 1, label(3): 0, None: 1}
    assert bag(removal.erase(index, PRIVATE_QUERY)) == bag(
        (*item, [], True) for item in expected_counts.items()
    )
    assert (
        read_all_records(index) == bag(retained_rows)
        and list_hour_files(tmp_path, 3) == unchanged_files
    )
    assert collect_sorted_column(index.quarantined(), "id") == [
        8
    ] and not contains_private_text(tmp_path)

    files = list_data_files(tmp_path)
    assert collect_sorted_column(removal.erase(index, PRIVATE_QUERY), "erased") == [
        0,
        0,
        0,
    ]
    assert list_data_files(tmp_path) == files


def test_erase_purges_matching_rejected_lines(spark, tmp_path):
    index = Index(spark, str(tmp_path), FIELDS)
    lines = ["private,cut", "public,cut"]
    lines_df = table(spark, "file_name string, line string", zip("ab", lines))
    ingest.index_lines(index, parse_csv(lines_df))
    assert bag(removal.erase(index, PRIVATE_QUERY)) == bag([(None, 1, [], True)])
    assert collect_sorted_column(ingest.rejected_lines(index), "line") == lines[1:]
    assert not contains_private_text(tmp_path)


def test_files_from_previous_runs_are_reported_but_not_deleted(spark, tmp_path):
    rows = [record(1, "private"), record(2, "b"), record(3, "c", 2)]
    original_index = indexed(spark, tmp_path / "a", rows)
    simulate_append_failure(original_index, [record(4, "private", 3)])
    index = copy_index(original_index, tmp_path / "b")
    path = tmp_path / "b"
    files = list_data_files(path)

    incomplete_hours = (
        removal.erase(index, PRIVATE_QUERY).where("NOT complete").collect()
    )
    assert sorted(row.date for row in incomplete_hours) == [label(1), label(3)]
    assert collect_sorted_column(index.search(MatchAll()), "id") == [
        2,
        3,
    ] and files <= list_data_files(path)
    for row in incomplete_hours:
        shutil.rmtree(*row.pending_folders)
    assert not contains_private_text(path)

    index.append(records(spark, [record(5, "e")]))
    assert collect_sorted_column(index.search(MatchAll()), "id") == [2, 3, 5]
    assert not any(index.store.state().retired.values())


def test_retention_is_measured_from_end_of_hour(spark, tmp_path):
    index = indexed(
        spark, tmp_path, [record(hour, "a", hour) for hour in (0, 1, 1, 2, 99)]
    )
    refresh_postings(index)
    unchanged_files = list_hour_files(tmp_path, 2) | list_hour_files(tmp_path, 99)

    def expire(current_hour):
        return bag(
            removal.expire(index, clock=at(current_hour), retention=timedelta(hours=3))
        )

    assert expire(4.9) == bag([(label(0), 1, [], True)])
    assert expire(5) == bag([(label(1), 2, [], True)]) and not expire(5.9)
    assert list_data_files(tmp_path / "docs") == unchanged_files
    folders = {path.name for path in tmp_path.glob("*/date=*")}
    assert folders == {f"date={label(hour)}" for hour in (2, 99)}


@pytest.fixture
def littered(spark, tmp_path):
    """Return an index with files left by a replaced hour, an emptied hour and a failed write."""
    initial_rows = [
        record(1, "old"),
        record(1, "old"),
        record(2, "old", 2),
        record(3, "kept", 3),
    ]
    index = indexed(spark, tmp_path / "index", initial_rows, keep_dead=True)
    upkeep.replace_hours(
        index, records(spark, [record(4, "new")]), start=at(1), end=at(3)
    )
    simulate_append_failure(index, [record(5, "lost", 3), record(6, "lost", 4)])
    return index


def test_leftover_folder_stats_match_files_on_disk(spark, littered):
    leftover_folders = removal.list_leftover_folders(
        Index(spark, littered.store.path)
    ).collect()
    expected = [
        (1, "replaced", 2),
        (2, "replaced", 1),
        (3, "failed", 1),
        (4, "failed", 1),
    ]
    assert bag((row.date, row.cause, row.docs) for row in leftover_folders) == bag(
        (label(hour), *rest) for hour, *rest in expected
    )
    for row in leftover_folders:
        assert row.size_bytes == sum(
            file.stat().st_size for file in list_data_files(Path(row.path))
        )


def test_hour_folders_are_readable_without_index(spark, littered, tmp_path):
    copy_path = shutil.copytree(tmp_path / "index" / "docs", tmp_path / "copy")
    hour_paths = sorted(map(str, copy_path.iterdir()))
    schema = records(spark, []).schema
    expected = bag([record(4, "new"), record(3, "kept", 3)])
    assert bag(search_folders(spark, MatchAll(), hour_paths)) == expected
    assert (
        bag(load_hours(spark, str(copy_path), schema, start=at(0), end=at(9)))
        == expected
    )
    for empty_hour_path, read_schema in (
        (hour_paths[1], None),
        (hour_paths[3], schema),
    ):
        empty_df = search_folders(spark, MatchAll(), [empty_hour_path], read_schema)
        assert empty_df.isEmpty() and empty_df.dtypes == records(spark, []).dtypes
