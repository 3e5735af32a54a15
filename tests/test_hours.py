"""Tests for hour labels, time bounds, window filters and unindexed hourly partitions."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from hoursift.functions.hours import (
    epoch_ms,
    hour_label,
    is_label,
    instant_to_label,
    label_to_epoch_ms,
)
from hoursift.sources.files import Folder
from hoursift.sources.hourly import filter_window, load_hours, write_hours
from tests.building import at, label, record, records, table
from tests.comparing import bag, collect_sorted_column

LABELS = {
    0: "1970-01-01-00",
    -1: "1969-12-31-23",
    1615687200000: "2021-03-14-02",
    -12219724800000: "1582-10-10-00",
    -62135596800000: "0001-01-01-00",
    -62135596800001: None,
    253402300799999: "9999-12-31-23",
    253402300800000: None,
    2**63 - 1: None,
    -(2**63): None,
    None: None,
}
INVALID_LABELS = [
    "",
    "2024-02-30-07",
    "2023-02-29-00",
    "2024-03-10-24",
    "2024-3-10-5",
    "0000-01-01-00",
    " 2024-03-10-14",
    "2024-03-10-14\n",
    "2024-03-10-14:00",
    "２０２４-03-10-14",
]


def test_converts_timestamps_to_utc_hour_labels(spark):
    timestamps_df = table(spark, "ms long", zip(LABELS))
    assert dict(timestamps_df.select("ms", hour_label(F.col("ms"))).collect()) == LABELS
    assert all(instant_to_label(ms) == text for ms, text in LABELS.items() if text)


def test_only_valid_labels_parse_to_epoch_ms(spark):
    start_ms_by_label = {
        text: ms - ms % 3_600_000 for ms, text in LABELS.items() if text
    }
    expected = {**start_ms_by_label, **dict.fromkeys([*INVALID_LABELS, None])}
    labels_df = table(spark, "date string", zip(expected))
    assert (
        dict(labels_df.select("date", label_to_epoch_ms(F.col("date"))).collect())
        == expected
    )
    assert all(map(is_label, start_ms_by_label)) and not any(
        map(is_label, INVALID_LABELS)
    )


def test_accepts_multiple_time_bound_formats():
    paris_time = datetime(2021, 3, 12, 2, tzinfo=timezone(timedelta(hours=1)))
    bounds = ["1615510800000", "2021-03-12-01", "2021-03-12 01:00"]
    bounds += [datetime(2021, 3, 12, 1), paris_time]
    assert {epoch_ms(bound) for bound in bounds} == {1615510800000}


@pytest.mark.parametrize("bound", [None, "", "noon", True, 1.5])
def test_rejects_invalid_time_bounds(bound):
    with pytest.raises(ValueError):
        epoch_ms(bound)


def test_adjacent_windows_do_not_overlap(spark):
    df = records(
        spark, [(1, "a", at(2) - 1, None), (2, "b", at(2), "?"), (3, "c", at(3), None)]
    )
    assert collect_sorted_column(filter_window(df, at(1), at(2)), "id") == [1]
    assert collect_sorted_column(filter_window(df, at(2), at(3)), "id") == [2]


def test_load_hours_excludes_start_hour_and_prunes_partitions(spark, tmp_path):
    df = records(
        spark, [*(record(hour, "abc", hour) for hour in range(1, 5)), (9, "x", 0, "?")]
    )
    assert write_hours(df, str(tmp_path)) == [label(hour) for hour in range(1, 5)]
    for hour in (1, 4):
        (tmp_path / f"date={label(hour)}" / "unreadable.parquet").write_text(
            "not Parquet"
        )

    def load(start, end):
        return load_hours(spark, str(tmp_path), df.schema, start=at(start), end=at(end))

    assert bag(load(1.3, 3.7)) == bag([record(2, "abc", 2), record(3, "abc", 3)])
    assert (
        load(10, 20).dtypes == df.dtypes
        and load(10, 20).isEmpty()
        and load(3, 2).isEmpty()
    )
    with pytest.raises(FileNotFoundError):
        load_hours(spark, str(tmp_path / "absent"), df.schema, start=0, end=1)


def test_lists_many_partitions_in_parallel(spark, tmp_path):
    expected = [f"date={label(hour)}/part" for hour in range(0, 900, 2)]
    for name in expected:
        (tmp_path / "a b" / name).mkdir(parents=True)
    patterns = [f"date={label(hour)}/*" for hour in range(900)]
    assert Folder(spark, f"file://{tmp_path}/a b").find(*patterns) == expected
