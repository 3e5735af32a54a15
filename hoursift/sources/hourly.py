"""Time window readers and I/O for Parquet tables partitioned by hour as ``date=<label>``."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hoursift.functions.hours import (
    HOUR_MS,
    Instant,
    epoch_ms,
    is_hour_label,
    labels_between,
)
from hoursift.sources.files import Folder, parallel_map
from hoursift.sources.journal import BATCH
from hoursift.sources.layout import rebalance_by_hour

# Spark's placeholder for a null partition value in directory names.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_MANIFEST_FILE_TEMPLATE = "_hour-{}.json"

WindowReader = Callable[[int, int], DataFrame]
"""A callable that returns the source records in the time window ``[start, end)``."""


def filter_window(df: DataFrame, start: Instant, end: Instant) -> DataFrame:
    """Return the records with ``start <= timestamp < end``, so adjacent windows never overlap."""
    timestamp = F.col("timestamp")
    return df.where((timestamp >= epoch_ms(start)) & (timestamp < epoch_ms(end)))


def window_reader(df: DataFrame) -> WindowReader:
    """Return a reader that filters ``df`` by time window, with the bounds pushed down to the scan."""
    return lambda start, end: filter_window(df, start, end)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimiser recognises as an empty relation."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(*null_columns).limit(0)


def list_hours(
    spark: SparkSession,
    path: str,
    start: Instant | None = None,
    end: Instant | None = None,
) -> list[str]:
    """List a table's partition labels from the hour of ``start`` through the hour of ``end``."""
    partition_dirs = Folder(spark, path).find("date=*")
    return labels_between(
        (name.removeprefix("date=") for name in partition_dirs), start, end
    )


def read_folders(
    spark: SparkSession, path: str, schema: StructType, subdirs: Sequence[str]
) -> DataFrame:
    """Read the given existing subdirectories of a table without listing any others."""
    if not subdirs:
        return empty_dataframe(spark, schema)
    reader = spark.read.schema(schema).option("basePath", path)
    return reader.parquet(*[f"{path}/{subdir}" for subdir in subdirs]).select(
        *schema.names
    )


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    max_rows: int = 0,
    sort_by: Sequence[str] = (),
) -> dict[str | None, str]:
    """Append ``df`` to a Parquet table partitioned by the ``partition_by`` columns.

    Returns all top-level partition directory names, keyed by partition value. ``max_rows`` limits
    the number of rows per file; 0 means no limit.
    """
    writer = df.sortWithinPartitions(*partition_by, *sort_by).write.mode("append")
    writer.option("maxRecordsPerFile", max_rows).partitionBy(*partition_by).parquet(
        path
    )
    names = Folder(df.sparkSession, path).find(f"{partition_by[0]}=*")
    values = (name.partition("=")[2] for name in names)
    return {
        None if value == _NULL_PARTITION else value: name
        for value, name in zip(values, names)
    }


def write_hours(df: DataFrame, path: str) -> list[str]:
    """Append records with a valid ``date`` to plain hourly partitions; return all table hours."""
    valid_df = rebalance_by_hour(df.where(is_hour_label(F.col("date"))))
    return sorted(write_partitioned(valid_df, path, ["date"]))


def write_hour_manifest(
    root: Folder, hour_folder: str, version: int, manifest: dict
) -> str | None:
    """Write a partition manifest and return its path, or ``None`` if that version already exists.

    The manifest lists the partition's active ``folders``, since other subdirectories may hold
    superseded data or failed writes.
    """
    manifest_path = f"{hour_folder}/{_MANIFEST_FILE_TEMPLATE.format(f'{version:012d}')}"
    try:
        root.create_text(manifest_path, json.dumps(manifest))
    except FileExistsError:
        return None
    return manifest_path


def hour_description(hour_folder: Folder) -> dict | None:
    """Return the latest manifest of an hourly partition, or ``None`` if it has none."""
    manifest_files = hour_folder.find(_MANIFEST_FILE_TEMPLATE.format("*"))
    return (
        json.loads(hour_folder.read_text(manifest_files[-1]))
        if manifest_files
        else None
    )


def load_hours(
    spark: SparkSession, path: str, schema: StructType, *, start: Instant, end: Instant
) -> DataFrame:
    """Load partitions from the hour of ``start`` (exclusive) to the hour of ``end`` (inclusive).

    The start hour is excluded so that loads of adjacent ranges neither overlap nor leave a gap. For
    an index, only documents in the directories listed by each hour's latest manifest are loaded.
    """
    table_dir = Folder(spark, path)
    if not table_dir.exists():
        raise FileNotFoundError(path)
    hours = [
        f"date={hour}"
        for hour in list_hours(spark, path, epoch_ms(start) + HOUR_MS, end)
    ]
    batch_dirs = table_dir.find(*(f"{hour}/{BATCH}=*" for hour in hours))
    journalled_hours = {batch_dir.partition("/")[0] for batch_dir in batch_dirs}

    def list_active_dirs(hour: str) -> list[str]:
        manifest = hour_description(Folder(spark, f"{path}/{hour}")) or {"folders": []}
        return [f"{hour}/{name}" for name in manifest["folders"]]

    active_dirs = [
        d for dirs in parallel_map(list_active_dirs, journalled_hours) for d in dirs
    ]
    return read_folders(
        spark, path, schema, sorted({*hours} - journalled_hours | {*active_dirs})
    )
