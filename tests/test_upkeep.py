"""Tests for compaction, partition overwrite, upsert, rebuild, reconciliation and crash recovery."""

from itertools import permutations

import pyarrow.parquet as pq
import pytest

from hoursift import UNCAPPED, Index, Term, keyword
from hoursift.operators import upkeep
from tests.building import (
    FIELDS,
    RECORD_SCHEMA,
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


@pytest.mark.parametrize("task_bytes", [1, 1 << 30])
def test_compaction_minimizes_shard_count_and_preserves_rows(
    spark, tmp_path, task_bytes
):
    index = indexed(spark, tmp_path, [record(0, "quiet", 2)], max_docs=5)
    for _ in range(3):
        index.append(records(spark, [record(key % 4, "busy") for key in range(7)]))
    simulate_append_failure(index, [record(9, "lost"), record(9, "lost", 3)])
    rows_before = read_all_records(index)
    unchanged_files = list_hour_files(tmp_path, 2)

    assert upkeep.compact(index, task_bytes=task_bytes) == [label(1)]
    assert not list_hour_files(tmp_path, 3)
    row_counts = sorted(
        pq.read_metadata(file).num_rows for file in list_hour_files(tmp_path, 1)
    )
    assert row_counts == [1, 5, 5, 5, 5]
    assert (
        read_all_records(index) == rows_before
        and list_hour_files(tmp_path, 2) == unchanged_files
    )
    assert upkeep.compact(index) == [] and index.store.retired_folders() == []


def test_uncapped_compaction_sizes_shards_by_bytes(spark, tmp_path):
    index = indexed(spark, tmp_path, [], max_docs=UNCAPPED)
    assert upkeep.compact(index) == []
    for key in range(2):
        index.append(records(spark, [record(key, "a")]))
    upkeep.compact(index)
    assert collect_sorted_column(upkeep.shard_stats(index), "docs") == [2]


@pytest.mark.parametrize(("owner", "step", "shards"), [(Index, "write", [1, 1, 1])])
def test_interrupted_compaction_loses_no_data(
    spark, tmp_path, monkeypatch, owner, step, shards
):
    index = indexed(spark, tmp_path, [record(1, "a"), record(2, "b", 2)])
    index.append(records(spark, [record(3, "c")]))
    rows_before = read_all_records(index)
    original_method = getattr(owner, step)

    def fail_after_write(*args, **kwargs):
        result = original_method(*args, **kwargs)
        if len(list_hour_files(tmp_path, 1)) == 3:
            raise OSError("stopped")
        return result

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(owner, step, fail_after_write)
        upkeep.compact(index)
    reopened = Index(spark, str(tmp_path))
    assert (
        read_all_records(reopened) == rows_before
        and collect_sorted_column(upkeep.shard_stats(reopened), "docs") == shards
    )
    upkeep.compact(reopened)
    assert read_all_records(reopened) == rows_before and collect_sorted_column(
        upkeep.shard_stats(reopened), "docs"
    ) == [1, 2]


def test_replace_hours_is_idempotent(spark, tmp_path):
    index = indexed(
        spark, tmp_path, [record(hour, "old", hour) for hour in (0, 1, 2, 4)]
    )
    unchanged_files = list_hour_files(tmp_path, 0) | list_hour_files(tmp_path, 4)
    new_rows = [record(7, "new", 1), record(7, "new", 1), record(8, "new", 3)]
    excluded_rows = [record(9, "new", 4), (9, "new", at(1), label(1) + "?")]
    for _ in range(2):
        upkeep.replace_hours(
            index, records(spark, new_rows + excluded_rows), start=at(1), end=at(4)
        )
        assert read_all_records(index) == bag(
            [record(0, "old", 0), record(4, "old", 4), *new_rows]
        )
    assert unchanged_files <= list_data_files(tmp_path)
    assert collect_sorted_column(index.hours(), "date") == [
        label(hour) for hour in (0, 1, 3, 4)
    ]


@pytest.mark.parametrize(("start", "end"), [(1.5, 3), (1, 2.5), (2, 2), (3, 1)])
def test_replace_hours_rejects_unaligned_or_empty_ranges(spark, tmp_path, start, end):
    index = Index(spark, str(tmp_path), FIELDS)
    with pytest.raises(ValueError):
        upkeep.replace_hours(index, records(spark, []), start=at(start), end=at(end))
    assert not list(tmp_path.iterdir())


FIRST_BATCH = [
    (*record(1, "draft", 1), 10),
    (*record(2, "kept", 2), 10),
    (*record(2, "kept", 2), 10),
    (*record(3, None, 3), 10),
    (*record(4, "newest", 2), 30),
]
SECOND_BATCH = [
    (*record(1, "moved", 5), 20),
    (*record(3, "wins the tie", 3), 10),
    (*record(4, "stale", 6), 20),
    (2, "unlabelled", 0, None, 99),
]


@pytest.mark.parametrize("deliveries", list(permutations([FIRST_BATCH, SECOND_BATCH])))
def test_upsert_keeps_latest_version_regardless_of_batch_order(
    spark, tmp_path, deliveries
):
    index = Index(spark, str(tmp_path), FIELDS)

    def upsert_batch(rows):
        batch_df = table(spark, f"{RECORD_SCHEMA}, received long", rows)
        return upkeep.upsert(index, batch_df, "id", ["received", "text"])

    upsert_batch(deliveries[0])
    unchanged_files = list_hour_files(tmp_path, 2)
    upsert_batch(deliveries[1])
    assert read_all_records(index) == bag(
        [*SECOND_BATCH[:2], FIRST_BATCH[1], FIRST_BATCH[4]]
    )
    files = list_data_files(tmp_path)
    assert unchanged_files <= files
    assert upsert_batch(deliveries[0]) == [] and list_data_files(tmp_path) == files


def test_rebuild_repartitions_by_timestamp(spark, tmp_path):
    rows = [
        record(1, "a B"),
        (2, "b", at(1), label(9)),
        (3, None, -1, label(9)),
        (4, "d", 2**62, label(9)),
    ]
    source_index = indexed(spark, tmp_path / "old", rows)
    target_index = Index(spark, str(tmp_path / "new"), [keyword("text")])
    assert bag(upkeep.rebuild(source_index, target_index)) == bag(
        [(label(1), 2, 1), ("1969-12-31-23", 1, 1)]
    )
    assert collect_sorted_column(target_index.quarantined(), "id") == [
        4
    ] and read_all_records(source_index) == bag(rows)
    assert collect_sorted_column(target_index.search(Term("text", "a B")), "id") == [1]
    with pytest.raises(FileExistsError):
        upkeep.rebuild(source_index, target_index)


def test_reconcile_counts_missing_and_extra_rows(spark, tmp_path):
    indexed_rows = [
        record(1, None),
        record(2, "b"),
        record(2, "b"),
        record(3, ""),
        record(7, "stray", 3),
    ]
    index = indexed(spark, tmp_path, indexed_rows)
    source_rows = [
        *[record(1, None)] * 3,
        record(2, "b"),
        record(3, None),
        record(4, "d", 2),
        (5, "e", 0, "?"),
    ]
    files = list_data_files(tmp_path)
    report_df = upkeep.reconcile(index, records(spark, source_rows))
    assert bag(report_df) == bag(
        [(label(1), 5, 4, 3, 2), (label(2), 1, 0, 1, 0), (label(3), 0, 1, 0, 1)]
    )
    assert list_data_files(tmp_path) == files
