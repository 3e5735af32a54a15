"""Repartitioning helpers that balance rows across tasks before expensive operations or writes."""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An hour gets one split for each sixteenth of the total rows that it holds.
_MAX_SPLITS = 16
_MIN_SPLIT_ROWS = 2_000
_SMALL_TABLE_ROWS = 200_000

_SMALL_BYTES_PER_CORE = 4 << 20
_LARGE_BYTES_PER_CORE = 256 << 20


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_across_cores(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition to use every core when the data is small but expensive to process per row."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(cores, _shuffle_partitions(df)), *keys)


def task_count(df: DataFrame, total_work: int, per_task: int) -> int:
    """Return the number of tasks needed to use every core with at most ``per_task`` work each."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_work / per_task),
    )


def repartition_small_scan(df: DataFrame, size_bytes: int) -> DataFrame:
    """Repartition a table across all cores if it has too few row groups to keep them busy.

    Large tables are never shuffled. For medium-sized tables, the decision depends on the row groups
    in the file footers.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    needs_repartition = size_bytes < cores * _SMALL_BYTES_PER_CORE
    if (
        not needs_repartition
        and size_bytes < cores * _LARGE_BYTES_PER_CORE
        and not df.isStreaming
    ):
        needs_repartition = (
            2 * df.select(F.spark_partition_id()).distinct().count() < cores
        )
    return df.repartition(cores) if needs_repartition else df


def count_rows_by_hour(
    df: DataFrame, hour_col: Column | str = "date"
) -> dict[str | None, int]:
    """Collect row counts per hour. The result is bounded by the number of hours, not rows."""
    return dict(df.groupBy(hour_col).count().collect())


def rebalance_by_hour(
    df: DataFrame, counts: Mapping[str | None, int] | None = None
) -> DataFrame:
    """Repartition by ``date`` to reduce the number of output files, splitting skewed hours.

    Adaptive query execution splits an hour by its compressed size, which hides skew caused by
    duplicates, so hours with a large share of the rows are also salted. The salt is stable across
    task retries and includes the input partition ID, so even identical rows are spread out.
    """
    counts = count_rows_by_hour(df) if counts is None else counts
    total_rows = sum(counts.values())
    rows_per_split = max(total_rows / _MAX_SPLITS, _MIN_SPLIT_ROWS)
    num_splits = F.lit(1)
    for hour, count in counts.items():
        if count > rows_per_split:
            in_hour = F.col("date").eqNullSafe(hour)
            num_splits = F.when(in_hour, math.ceil(count / rows_per_split)).otherwise(
                num_splits
            )
    integer_cols = [
        name for name, data_type in df.dtypes if data_type in ("int", "bigint")
    ]
    salt = F.hash("date", *integer_cols).cast("long") + F.spark_partition_id()
    salted_df = df.withColumn("_piece", F.pmod(salt, num_splits))
    # With fewer partitions, splits of a skewed hour would often hash to the same partition.
    num_partitions = max(
        2 * df.sparkSession.sparkContext.defaultParallelism, _MAX_SPLITS
    )
    if total_rows <= _SMALL_TABLE_ROWS:
        # Opening files dominates the cost for small tables, so avoid coalescing into a single task.
        return salted_df.repartition(num_partitions, "date", "_piece").drop("_piece")
    num_partitions = max(2 * num_partitions, _shuffle_partitions(df))
    return salted_df.hint("rebalance", num_partitions, "date", "_piece").drop("_piece")


def repartition_evenly(
    df: DataFrame, counts: Mapping[str | None, int], per_task: int
) -> DataFrame:
    """Repartition into evenly sized tasks of at most about ``per_task`` rows.

    ``counts`` maps each ``date`` to its row count, which must be positive. Hours are assigned
    consecutive offset ranges and the total range is split evenly, so small hours share a task and
    large hours span several. A row's offset within its hour is stable across task retries.
    """
    if not counts:
        return df
    *start_offsets, total_rows = accumulate(counts.values(), initial=0)
    labels = pa.array(list(counts), pa.string())
    ranges = pa.table(
        {"_hour": labels, "_start": start_offsets, "_size": list(counts.values())}
    )
    ranges_df = F.broadcast(df.sparkSession.createDataFrame(ranges))
    row_offset = F.col("_start") + F.pmod(F.xxhash64(*df.columns), F.col("_size"))
    num_tasks = task_count(df, total_rows, per_task)
    return (
        df.join(ranges_df, F.col("date").eqNullSafe(F.col("_hour")), "left")
        .withColumn(
            "_task", (row_offset / math.ceil(total_rows / num_tasks)).cast("int")
        )
        .repartitionById(num_tasks, "_task")
        .select(*df.columns)
    )
