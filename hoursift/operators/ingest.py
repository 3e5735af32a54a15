"""Ingest records into an index by time window, incrementally by hour, or from raw lines.

This module has no scheduler. Call ``index_closed_hours`` from cron or any orchestrator, at any
frequency: it determines the pending hours from the state recorded in the index.
"""

from __future__ import annotations

from functools import cache, reduce
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hoursift.functions.hours import HOUR_MS, Instant, epoch_ms, hour_number
from hoursift.operators.index import Index
from hoursift.operators.late import succeeded
from hoursift.sources.hourly import WindowReader, filter_window, empty_dataframe
from hoursift.sources.journal import BATCH, Part, State
from hoursift.sources.lines import RECORD_COLUMNS
from hoursift.sources.scratch import scratch_scope, stage_table
from hoursift.sources.store import Batch

WINDOWS = "windows"
REJECTED_LINES = "rejected_lines"

_INVOCATIONS = "invocations"
_MAX_READS = 4
# In hours. Limits the list of pending hours, which is held in memory and broadcast.
_MAX_SCHEDULE_LENGTH = 1_000_000


def index_window(
    index: Index, read_window: WindowReader, *, start: Instant, end: Instant
) -> list[str]:
    """Append the records of one time window and return the affected hours.

    Bounds are validated before writing. Not idempotent: rerunning a window appends duplicates.
    """
    start_ms, end_ms = epoch_ms(start), epoch_ms(end)
    if start_ms > end_ms:
        raise ValueError(f"the window ends at {end!r}, before its start at {start!r}")
    return index.append(read_window(start_ms, end_ms))


def index_closed_hours(
    index: Index,
    read_window: WindowReader,
    *,
    start: Instant,
    clock: Instant,
    runs: DataFrame | None = None,
) -> int:
    """Index, exactly once, each hour from ``start`` that has ended by ``clock``; return the count.

    Hours already marked complete are skipped. To backfill after another indexer, pass its run log
    to also skip hours fully covered by one of its successful runs. Records and completion markers
    are committed atomically, so an interrupted call cannot create duplicates.

    Concurrent calls are safe: each claims its own hours and skips those claimed by others. A failed
    process's claim expires with its lease. Nothing is written if no hours are pending.
    """
    first, remainder = divmod(epoch_ms(start), HOUR_MS)
    if remainder:
        raise ValueError(f"a schedule starts on the hour, not at {start!r}")
    stop = epoch_ms(clock) // HOUR_MS
    if stop - first > _MAX_SCHEDULE_LENGTH:
        raise ValueError(f"{start!r} is over a century before {clock!r}")
    externally_indexed = (
        set() if runs is None else set(_covered_hours(succeeded(runs), first, stop))
    )

    @cache
    def get_completed_hours(*parts: Part) -> list[int]:
        return (
            _covered_hours(index.store.read(WINDOWS, parts), first, stop)
            if parts
            else []
        )

    def get_unclaimed_windows(state: State) -> list[tuple[int, int]]:
        completed_hours = get_completed_hours(
            *index.store.parts_in(WINDOWS, None, state)
        )
        excluded_hours = externally_indexed.union(
            completed_hours, _windows_to_hours(state.claims())
        )
        unclaimed_hours = [
            hour for hour in range(first, stop) if hour not in excluded_hours
        ]
        return _group_hours_into_windows(unclaimed_hours, len(unclaimed_hours))

    if not get_unclaimed_windows(index.store.state()):
        return 0
    with index.store.batch(claim=get_unclaimed_windows) as batch:
        if pending_hours := _windows_to_hours(batch.claims):
            invocation = batch.basis.properties.get(_INVOCATIONS, 0) + 1
            batch.update(_INVOCATIONS, lambda count: (count or 0) + 1)
            hours_df = index.spark.createDataFrame(
                pa.table({"_hour": pa.array(pending_hours, pa.int64())})
            )
            window_dfs = [
                filter_window(read_window(*window), *window)
                for window in _group_hours_into_windows(pending_hours, _MAX_READS)
            ]
            records = reduce(DataFrame.unionByName, window_dfs)
            is_pending = hour_number(F.col("timestamp")) == F.col("_hour")
            index.add(
                batch, records.join(F.broadcast(hours_df), is_pending, "left_semi")
            )
            batch.append(WINDOWS, _as_windows(hours_df, invocation, epoch_ms(clock)))
    return len(pending_hours)


def read_completed_windows(index: Index) -> DataFrame:
    """Return ``calc_start``, ``calc_end``, ``invocation`` and ``docs`` for each completed hour.

    ``docs`` counts the indexed documents whose timestamp falls in the hour, regardless of label.
    ``invocation`` is 1 plus the number of calls that had completed at least one hour before the
    call that indexed this hour began.
    """
    if not index.store.has(WINDOWS):
        schema = "calc_start long, calc_end long, invocation int, docs long"
        return empty_dataframe(index.spark, StructType.fromDDL(schema))
    hour = hour_number(F.col("timestamp")).alias("_hour")
    hourly_counts = index.read().rows.groupBy(hour).count()
    windows = index.store.read(WINDOWS).withColumn(
        "_hour", hour_number(F.col("calc_start"))
    )
    doc_count = F.coalesce("count", F.lit(0)).alias("docs")
    return windows.join(hourly_counts, "_hour", "left").select(
        "calc_start", "calc_end", "invocation", doc_count
    )


def read_run_log(index: Index) -> DataFrame:
    """Return the completed hours as a run log for backfilling late-arriving records."""
    windows = index.store.read(WINDOWS).select("calc_start", "calc_end", "started_ms")
    return windows.withColumn("status", F.lit("succeeded"))


def _as_windows(hours: DataFrame, invocation: int, started_ms: int) -> DataFrame:
    start = F.col("_hour") * HOUR_MS
    return hours.coalesce(1).select(
        start.alias("calc_start"),
        (start + HOUR_MS).alias("calc_end"),
        F.lit(invocation).alias("invocation"),
        F.lit(started_ms).cast("long").alias("started_ms"),
    )


def _covered_hours(windows: DataFrame, first: int, stop: int) -> list[int]:
    """Return each hour in ``[first, stop)`` that is fully covered by a single window."""
    start = F.col("calc_start")
    min_hour = F.greatest(
        hour_number(start) + (start % HOUR_MS != 0).cast("long"), F.lit(first)
    )
    max_hour = F.least(hour_number(F.col("calc_end")), F.lit(stop)) - 1
    hours_df = windows.where(min_hour <= max_hour).select(
        F.explode(F.sequence(min_hour, max_hour))
    )
    return [hour for (hour,) in hours_df.distinct().collect()]


def _windows_to_hours(windows: list[tuple[int, int]]) -> list[int]:
    return [
        hour
        for start, end in windows
        for hour in range(start // HOUR_MS, end // HOUR_MS)
    ]


def _group_hours_into_windows(
    hours: list[int], max_windows: int
) -> list[tuple[int, int]]:
    """Group sorted hours into at most ``max_windows`` windows, splitting at the longest gaps."""
    gaps = [(before, after) for before, after in pairwise(hours) if after - before > 1]
    longest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: max_windows - 1]
    bounds = [
        *hours[:1],
        *(hour for gap in sorted(longest_gaps) for hour in gap),
        *hours[-1:],
    ]
    return [
        (first * HOUR_MS, (last + 1) * HOUR_MS)
        for first, last in zip(bounds[::2], bounds[1::2])
    ]


@scratch_scope()
def add_lines(index: Index, batch: Batch, parsed: DataFrame) -> None:
    """Like ``index_lines``, within an existing batch."""
    parsed = stage_table(parsed, "parsed-lines").rows
    is_valid = F.col("reason").isNull()
    index.add(batch, parsed.where(is_valid).drop("line", "reason"))
    batch.append(
        REJECTED_LINES, parsed.where(~is_valid).drop(*RECORD_COLUMNS).hint("rebalance")
    )


def index_lines(index: Index, parsed: DataFrame) -> None:
    """Index valid lines from ``parse_csv`` or ``parse_json`` and store rejected lines separately."""
    with index.store.batch() as batch:
        add_lines(index, batch, parsed)


def rejected_lines(index: Index) -> DataFrame:
    """Return the rejected lines with their ``file_name``, raw ``line`` and ``reason``."""
    return index.store.read(REJECTED_LINES).drop(BATCH)
