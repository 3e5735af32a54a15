"""Assign row numbers without sorting an entire group in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoursift.sources.scratch import stage_lookup_table, stage_table

# Unique row ID column of a materialized table, used to break ties when sorting.
TIEBREAKER = "_tie"


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    limit: int,
    output_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``output_col``.

    Spark applies the window group limit in each task before the shuffle, so a skewed group costs
    no more than a small one.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return df.withColumn(output_col, row_number).where(F.col(output_col) <= limit)


def number_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Compute ``row_number`` over groups of any size, or globally if ``group_cols`` is empty.

    Rows are sorted into balanced range partitions, which may split a group or even tied rows. A
    row's number is its position within its group and partition plus the group's row count in
    earlier partitions. The input is staged first so that a task retry cannot move a row to another
    partition, unless it comes from a materialized table and already has a ``TIEBREAKER`` column.
    """
    if TIEBREAKER not in df.columns:
        df = stage_table(
            df.withColumn(TIEBREAKER, F.monotonically_increasing_id()), "unsorted"
        ).rows
    return with_numbers(
        stage_table(range_partition(df, group_cols, order_cols), "sorted").rows,
        output_col,
    )


def range_partition(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str]
) -> DataFrame:
    """Range-partition and sort rows with a ``TIEBREAKER`` for staging (step 1 of ``number_rows``)."""
    sort_keys = [*group_cols, *order_cols, TIEBREAKER]
    position_cols = {
        "_group": F.struct(F.lit(True).alias("_any"), *group_cols),
        "_range": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    return (
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(position_cols)
        .drop(TIEBREAKER)
    )


def with_numbers(sorted_df: DataFrame, output_col: str) -> DataFrame:
    """Number the materialized output of ``range_partition`` (step 2 of ``number_rows``)."""
    # With one row per group and range, each window is bounded by the number of range partitions.
    cumulative_count = F.sum("_rows").over(
        Window.partitionBy("_group").orderBy("_range")
    )
    offsets = (
        sorted_df.groupBy("_group", "_range")
        .agg(F.count("*").alias("_rows"), F.max("_place").alias("_last"))
        .select("_group", "_range", (cumulative_count - F.col("_last")).alias("_shift"))
    )
    joined = sorted_df.join(stage_lookup_table(offsets, "shifts"), ["_group", "_range"])
    data_cols = sorted_df.drop("_group", "_range", "_place").columns
    return joined.select(
        *data_cols, (F.col("_place") + F.col("_shift")).alias(output_col)
    )
