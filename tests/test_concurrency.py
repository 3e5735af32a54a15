"""Tests for concurrent writers and write failures."""

import time
from concurrent.futures import ThreadPoolExecutor
from threading import Barrier

import pytest
from pyspark.sql import functions as F

from hoursift import Index
from hoursift.operators import ingest, upkeep
from hoursift.sources.files import Folder
from hoursift.sources.hourly import window_reader
from tests.building import FIELDS, at, read_all_records, indexed, label, record, records
from tests.comparing import bag


def test_concurrent_appends_all_commit(spark, tmp_path):
    index_path = str(tmp_path / "index")
    barrier_dir = tmp_path / "meeting"
    barrier_dir.mkdir()

    @F.udf("long")
    def wait_for_both_writers(key):
        (barrier_dir / str(key)).touch()
        deadline = time.time() + 60
        while len(list(barrier_dir.iterdir())) < 2:
            if time.time() > deadline:
                raise TimeoutError("the writes did not overlap")
            time.sleep(0.05)
        return key

    def append(key):
        df = records(
            spark, [record(key, "own hour", key), record(key, "shared hour", 5)]
        )
        synchronized_df = df.coalesce(1).withColumn("id", wait_for_both_writers("id"))
        Index(spark, index_path, FIELDS).append(synchronized_df)

    with ThreadPoolExecutor(2) as pool:
        list(pool.map(append, (1, 2)))
    expected = [(key, label(hour)) for key in (1, 2) for hour in (key, 5)]
    assert bag(Index(spark, index_path).read().rows.select("id", "date")) == bag(
        expected
    )


def test_only_one_concurrent_file_create_succeeds(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    barrier = Barrier(8)

    def create(content):
        barrier.wait()
        folder.create_text("entry", content)
        return content

    with ThreadPoolExecutor(8) as pool:
        futures = [pool.submit(create, str(writer_id)) for writer_id in range(8)]
    created = [future.result() for future in futures if not future.exception()]
    assert created == [folder.read_text("entry")]


def test_overwrite_preserves_in_flight_append(spark, tmp_path):
    index = indexed(spark, tmp_path, [record(1, "old")])
    with index.store.batch() as batch:
        index.add(batch, records(spark, [record(2, "slow")]))
        upkeep.replace_hours(
            index, records(spark, [record(3, "new")]), start=at(1), end=at(2)
        )
        assert index.store.leftovers() == []
    assert read_all_records(index) == bag([record(2, "slow"), record(3, "new")])


def test_overlapping_scheduled_runs_skip_in_progress_hours(spark, tmp_path):
    rows = [record(hour, "a", hour) for hour in range(3)]
    read_window = window_reader(records(spark, rows))

    def run_ingest(clock, reader=read_window):
        index = Index(spark, str(tmp_path), FIELDS)
        return ingest.index_closed_hours(index, reader, start=at(0), clock=at(clock))

    def read_with_overlapping_runs(start, end):
        files_before = set(tmp_path.rglob("*"))
        assert run_ingest(2.5) == 0 and set(tmp_path.rglob("*")) == files_before
        assert run_ingest(3) == 1
        return read_window(start, end)

    assert run_ingest(2, read_with_overlapping_runs) == 2 and read_all_records(
        Index(spark, str(tmp_path))
    ) == bag(rows)
