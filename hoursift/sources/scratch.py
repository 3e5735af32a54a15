"""Staging tables in the cluster's shared checkpoint directory, and size checks for small tables.

Materialising a table truncates its lineage in a way that survives executor loss, makes generated
IDs stable, and provides the table's actual size.
"""

from __future__ import annotations

import gc
import tempfile
import time
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from hoursift.sources.files import OwnedFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Session config keys and defaults that limit how much data is sent to every executor.
MAX_BROADCAST_ROWS = "spark.hoursift.maxBroadcastRows"
MAX_BROADCAST_BYTES = "spark.hoursift.maxBroadcastBytes"
MAX_INLINE_ROWS = "spark.hoursift.maxInlineRows"
_DEFAULT_LIMITS = {
    MAX_BROADCAST_ROWS: 2_000_000,
    MAX_BROADCAST_BYTES: 16 << 20,
    MAX_INLINE_ROWS: 10_000,
}

_active_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def _get_limit(spark: SparkSession, config_key: str) -> int:
    return int(spark.conf.get(config_key, str(_DEFAULT_LIMITS[config_key])))


def _get_scratch_root(spark: SparkSession) -> str:
    root = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    master = spark.sparkContext.master
    if master == "local" or master.startswith("local["):
        return tempfile.gettempdir()
    raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder that all executors share")


def create_scratch_dir(spark: SparkSession, name: str) -> OwnedFolder:
    """Create an empty shared directory, deleted when its ``scratch_scope`` or Spark exits."""
    scratch_dir = OwnedFolder.create(
        spark, _get_scratch_root(spark), f"hoursift-{name}"
    )
    scratch_dir.remove_at_exit()
    if scope := _active_scope.get():
        scope.callback(scratch_dir.remove)
    return scratch_dir


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created inside the ``with`` block when it exits.

    DataFrames may read from these directories, so write or collect them inside the block.
    """
    with ExitStack() as scope:
        scope.callback(_active_scope.reset, _active_scope.set(scope))
        yield


@dataclass(frozen=True)
class StagedTable:
    """A materialised intermediate table with its measured row count and size in bytes."""

    rows: DataFrame
    count: int
    size: int

    def for_lookup(self) -> DataFrame:
        """Return the table with a join hint for use as the lookup side of a join.

        It is broadcast if its measured size is small enough. Otherwise it feeds a sort-merge join
        as a plain scan, which lets adaptive query execution split skewed keys on the other side.
        """
        return (
            F.broadcast(self.rows) if self.fits_broadcast() else self.rows.hint("merge")
        )

    def prefilter(self, df: DataFrame, join_key: str) -> DataFrame:
        """Drop unmatched rows with a broadcast semi join if possible. Only an optimisation."""
        return (
            df.join(self.for_lookup(), join_key, "left_semi")
            if self.fits_broadcast()
            else df
        )

    def fits_broadcast(self) -> bool:
        """Return whether the table is within the session's broadcast limits."""
        spark = self.rows.sparkSession
        within_row_limit = self.count <= _get_limit(spark, MAX_BROADCAST_ROWS)
        return within_row_limit and self.size <= _get_limit(spark, MAX_BROADCAST_BYTES)


def stage_table(df: DataFrame, name: str, weight: Column | None = None) -> StagedTable:
    """Eagerly materialise a DataFrame in a scratch directory.

    If ``weight`` is given, each row counts as that many rows, which is useful for rows with arrays.
    """
    spark = df.sparkSession
    scratch_dir = create_scratch_dir(spark, name)
    observation = Observation()
    row_count = F.count("*") if weight is None else F.sum(weight)
    df.observe(observation, row_count.alias("count")).write.mode("append").parquet(
        scratch_dir.path
    )
    staged_df = spark.read.schema(df.schema).parquet(scratch_dir.path)
    return StagedTable(staged_df, observation.get["count"] or 0, scratch_dir.size())


def stage_lookup_table(df: DataFrame, name: str) -> DataFrame:
    """Stage a DataFrame for use as the lookup side of a join."""
    return stage_table(df, name).for_lookup()


def cleanup_shuffle_files(spark: SparkSession) -> None:
    """Trigger cleanup of shuffle files from completed stages before a large stage writes more.

    Spark only deletes them once their plans are garbage collected, which can otherwise take half an
    hour.
    """
    gc.collect()
    # Py4J releases JVM object references from a background thread that wakes once a second.
    time.sleep(1.1)
    spark._jvm.System.gc()


def collect_if_small(df: DataFrame) -> list[Row] | None:
    """Collect all rows if there are few enough to inline in an expression, else return ``None``."""
    max_rows = _get_limit(df.sparkSession, MAX_INLINE_ROWS)
    rows = df.take(max_rows + 1)
    return rows if len(rows) <= max_rows else None
