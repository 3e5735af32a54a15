"""Delete records from an index and report leftover files.

Deleted records are immediately excluded from all reads. Their files are also deleted if the current
run wrote them. Files from earlier runs are listed in the reports for their owner to delete.
"""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoursift.functions.hours import HOUR_MS, Instant, epoch_ms
from hoursift.functions.logic import is_true
from hoursift.operators.collection import Collection
from hoursift.operators.index import (
    DOCS,
    QUARANTINE,
    QUARANTINE_PARTITION,
    Index,
    get_distinct_hours,
)
from hoursift.operators.ingest import REJECTED_LINES
from hoursift.operators.postings import POSTINGS, refresh_postings
from hoursift.plans.fields import TEXT
from hoursift.plans.query import Query
from hoursift.sources.files import Folder, parallel_map
from hoursift.sources.journal import BATCH
from hoursift.sources.scratch import stage_table

_ORIGINAL = "_original"


def erase(index: Index, query: Query) -> DataFrame:
    """Delete matching records by rewriting the affected hourly partitions, postings and side tables.

    Returns one row per hour in the index before the deletion, one with a null ``date`` covering the
    quarantine and rejected lines, and one per other hour with leftover folders. Each row has the
    ``erased`` count and the ``pending_folders`` that may still contain matches, and is ``complete``
    only if there are none. A rejected line is matched as the value of every text field.
    """
    base_state = index.store.state()
    collection = index.read()
    is_match = is_true(query.matches(collection.doc))
    counts = collection.rows.groupBy("date").agg(F.count_if(is_match).alias("erased"))
    report = stage_table(counts, "erasure").rows
    if hours := get_distinct_hours(report.where(F.col("erased") > 0)):
        with index.store.batch(base_state) as batch:
            index.write(
                batch, index.read_hours(hours).rows.where(~is_match), replacing=hours
            )
    side_tables = filter(index.store.has, (QUARANTINE, REJECTED_LINES))
    undated_count = sum(
        _erase_from_side_table(index, table, query) for table in side_tables
    )
    if index.store.has(POSTINGS):
        refresh_postings(index)
    index.store.settle()
    report = report.union(
        index.spark.range(1).select(F.lit(None), F.lit(undated_count))
    )
    return _with_pending_folders(index, report, "erased")


def expire(index: Index, *, clock: Instant, retention: timedelta) -> DataFrame:
    """Drop the partitions whose labelled hour ended at least ``retention`` before ``clock``.

    Returns the ``date`` and ``docs`` count of each dropped hour, with its ``pending_folders`` and
    whether its removal is ``complete``. Previously dropped hours are listed with zero documents
    while they have leftover folders. No data is rewritten, and an interrupted call is safe to retry.
    """
    if retention < timedelta(0):
        raise ValueError(f"a retention cannot be {retention}")
    cutoff_ms = epoch_ms(clock) - retention // timedelta(milliseconds=1) - HOUR_MS
    base_state = index.store.state()
    hours = index.labels(end=cutoff_ms)
    counts = (
        index.read_hours(hours).rows.groupBy("date").agg(F.count("*").alias("docs"))
    )
    if hours:
        counts = stage_table(counts, "expiry").rows
        with index.store.batch(base_state) as batch:
            index.clear(batch, hours)
            batch.retire(POSTINGS, hours)
    elif base_state.undescribed:
        index.store.settle()
    return (
        Collection(_with_pending_folders(index, counts, "docs"), ())
        .in_hours(end=cutoff_ms)
        .rows
    )


def list_leftover_folders(index: Index) -> DataFrame:
    """List the folders left by overwrites or failed writes, with their current size in storage.

    Returns ``path``, ``cause``, ``table``, ``date``, ``size_bytes``, and ``docs`` for document
    folders. Folders with searchable rows or in-progress writes are excluded. Nothing is modified.
    """
    leftovers = index.store.leftovers()
    sizes = parallel_map(
        lambda leftover: Folder(index.spark, leftover.path).size(), leftovers
    )
    folders = pa.table(
        {
            "path": pa.array([leftover.path for leftover in leftovers], pa.string()),
            "cause": pa.array([leftover.cause for leftover in leftovers], pa.string()),
            "table": pa.array(
                [leftover.part.table for leftover in leftovers], pa.string()
            ),
            "date": pa.array(
                [leftover.part.label or None for leftover in leftovers], pa.string()
            ),
            BATCH: pa.array(
                [leftover.part.batch for leftover in leftovers], pa.int64()
            ),
            "size_bytes": pa.array(sizes, pa.int64()),
        }
    )
    docs = index.store.read(
        DOCS, [leftover.part for leftover in leftovers if leftover.part.table == DOCS]
    )
    counts = docs.groupBy(F.lit(DOCS).alias("table"), "date", BATCH).agg(
        F.count("*").alias("docs")
    )
    report = index.spark.createDataFrame(folders).join(
        counts, ["table", "date", BATCH], "left"
    )
    return report.select("path", "cause", "table", "date", "size_bytes", "docs")


def _erase_from_side_table(index: Index, table: str, query: Query) -> int:
    """Delete any matches by rewriting the quarantine or rejected lines table; return their count."""
    base_state = index.store.state()
    stored_rows = index.store.read(table).drop(BATCH)
    original = F.struct("*").alias(_ORIGINAL)
    if table == QUARANTINE:
        rows = stored_rows.select(f"{QUARANTINE_PARTITION}.*", original)
    else:
        text_columns = {
            field.name: F.col("line") for field in index.fields if field.kind == TEXT
        }
        rows = stored_rows.select("*", original).withColumns(text_columns)
    dtypes = dict(index.read_hours([]).rows.dtypes)
    missing_fields = [
        field.name for field in index.fields if field.name not in rows.columns
    ]
    nulls = [
        F.lit(None).cast(dtypes.get(name, "string")).alias(name)
        for name in missing_fields
    ]
    records = Collection(rows.select("*", *nulls), index.fields).analyzed(
        *query.fields()
    )

    is_match = is_true(query.matches(records.doc))
    if erased_count := records.rows.where(is_match).count():
        with index.store.batch(base_state) as batch:
            batch.retire(table)
            batch.append(table, records.rows.where(~is_match).select(f"{_ORIGINAL}.*"))
    return erased_count


def _with_pending_folders(
    index: Index, report: DataFrame, count_column: str
) -> DataFrame:
    paths_by_date = defaultdict(list)
    for leftover in index.store.leftovers():
        paths_by_date[leftover.part.label or None].append(leftover.path)
    pending = pa.table(
        {
            "date": pa.array(list(paths_by_date), pa.string()),
            "paths": pa.array(list(paths_by_date.values()), pa.list_(pa.string())),
        }
    )
    combined = report.unionByName(
        index.spark.createDataFrame(pending), allowMissingColumns=True
    )
    merged = combined.groupBy("date").agg(
        F.coalesce(F.sum(count_column), F.lit(0)).alias(count_column),
        F.flatten(F.collect_list("paths")).alias("pending_folders"),
    )
    return merged.withColumn("complete", F.size("pending_folders") == 0)
