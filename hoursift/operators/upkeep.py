"""Index maintenance: statistics, compaction, upserts, rebuilds and reconciliation.

Operations that modify documents rewrite only the affected hourly partitions, in one atomic batch.
If interrupted, the index remains complete and searchable in either its old or its new state, and
the call can be retried. A concurrent write to the same partitions raises ``ConcurrentWriteError``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoursift.functions.hours import (
    HOUR_MS,
    Instant,
    epoch_ms,
    hour_label,
    is_hour_label,
)
from hoursift.functions.logic import fingerprint
from hoursift.operators.collection import DOC_KEY, Collection
from hoursift.operators.index import (
    DOCS,
    QUARANTINE,
    UNCAPPED,
    Index,
    get_distinct_hours,
)
from hoursift.operators.ingest import REJECTED_LINES, WINDOWS
from hoursift.operators.ordering import top_per_group
from hoursift.sources.journal import BATCH
from hoursift.sources.layout import (
    rebalance_by_hour,
    count_rows_by_hour,
    repartition_across_cores,
)
from hoursift.sources.scratch import scratch_scope, stage_table

# Per-task compaction limits: target input size in bytes and maximum number of output shards.
COMPACTION_TASK_BYTES = 64 << 20
_COMPACTION_TASK_SHARDS = 64


def shard_stats(index: Index, field: str | None = None) -> DataFrame:
    """Return ``date``, ``shard``, ``docs`` and the timestamp range for each non-empty shard.

    If a text ``field`` is given, also return its token count (``tokens``) and the number of
    documents with no tokens (``empty_docs``).
    """
    documents = index.read()
    agg_exprs = [
        F.count("*").alias("docs"),
        F.min("timestamp").alias("min_timestamp"),
        F.max("timestamp").alias("max_timestamp"),
    ]
    if field is not None:
        length = F.size(documents.doc.tokens(field))
        agg_exprs += [
            F.count_if(length == 0).alias("empty_docs"),
            F.sum(length).alias("tokens"),
        ]
    with_shard_df = documents.rows.withColumn("_shard", F.input_file_name())
    return with_shard_df.groupBy("date", F.col("_shard").alias("shard")).agg(*agg_exprs)


def hour_stats(index: Index, field: str | None = None) -> DataFrame:
    """Aggregate ``shard_stats`` by hour, adding ``shards`` and ``largest_shard`` columns."""
    sum_cols = ["docs"] if field is None else ["docs", "empty_docs", "tokens"]
    return (
        shard_stats(index, field)
        .groupBy("date")
        .agg(
            *[F.sum(name).alias(name) for name in sum_cols],
            F.min("min_timestamp").alias("min_timestamp"),
            F.max("max_timestamp").alias("max_timestamp"),
            F.count("*").alias("shards"),
            F.max("docs").alias("largest_shard"),
        )
    )


@scratch_scope()
def compact(
    index: Index,
    start: Instant | None = None,
    end: Instant | None = None,
    task_bytes: int = COMPACTION_TASK_BYTES,
) -> list[str]:
    """Merge shards into as few as ``index.max_docs`` allows and return the rewritten hours.

    Hours that are already compact are skipped. A large hour is split into chunks of whole shards,
    one per task, so that only its last shard is partially filled.
    """
    snapshot = index.store.state()
    if not index.labels(start, end):
        return []
    df = index.read(start, end).rows
    with_metadata_df = df.select(
        "*",
        F.col("_metadata.file_name").alias("_shard"),
        F.col("_metadata.file_size").alias("_bytes"),
        F.col("_metadata.row_index").alias("_line"),
    )
    shards_df = with_metadata_df.groupBy("date", "_shard", "_bytes").agg(
        F.count("*").alias("_docs")
    )
    plan = stage_table(
        _plan_compaction(shards_df, index.max_docs, task_bytes), "compaction"
    )
    hours = get_distinct_hours(plan.rows)
    if hours:
        rewrite_df = with_metadata_df.where(F.col("date").isin(hours)).join(
            plan.for_lookup(), ["date", "_shard"]
        )
        chunk_id = F.floor(
            (F.col("_docs_before") + F.col("_line")) / F.col("_chunk_docs")
        )
        with index.store.batch(snapshot) as batch:
            index.write(
                batch,
                repartition_across_cores(rewrite_df, "date", chunk_id).select(
                    *df.columns
                ),
                replacing=hours,
            )
    return hours


def _plan_compaction(shards_df: DataFrame, max_docs: int, task_bytes: int) -> DataFrame:
    """Return the document offset and chunk size for each shard in hours that need compaction."""
    hour_window = Window.partitionBy("date")
    hour_docs = F.sum("_docs").over(hour_window)
    docs_per_task = F.greatest(
        F.floor(hour_docs * (task_bytes / F.sum("_bytes").over(hour_window))), F.lit(1)
    )
    docs_per_shard = docs_per_task if max_docs == UNCAPPED else F.lit(max_docs)
    shards_per_task = F.least(
        F.ceil(docs_per_task / docs_per_shard), F.lit(_COMPACTION_TASK_SHARDS)
    )
    plan_df = shards_df.select(
        "date",
        "_shard",
        (F.sum("_docs").over(hour_window.orderBy("_shard")) - F.col("_docs")).alias(
            "_docs_before"
        ),
        (shards_per_task * docs_per_shard).alias("_chunk_docs"),
        (F.count("*").over(hour_window) > F.ceil(hour_docs / docs_per_shard)).alias(
            "_too_many"
        ),
    )
    return plan_df.where("_too_many").drop("_too_many")


def compact_side_tables(index: Index) -> list[str]:
    """Merge the per-batch directories of the quarantine, rejected-line and completed-hour tables.

    Returns the tables that were rewritten. Appends and streams can run concurrently; any data they
    add is compacted by the next call.
    """
    store, compacted_tables = index.store, []
    for table in filter(store.has, (QUARANTINE, REJECTED_LINES, WINDOWS)):
        if len(parts := store.parts(table)) > 1:
            with store.batch() as batch:
                batch.retire_parts(table, parts)
                batch.append(
                    table, store.read(table, parts).drop(BATCH).hint("rebalance")
                )
            compacted_tables.append(table)
    return compacted_tables


def replace_hours(
    index: Index, records_df: DataFrame, *, start: Instant, end: Instant
) -> list[str]:
    """Overwrite each hourly partition in ``[start, end)`` with the records labelled with its hour.

    Hours with no matching records are emptied, and records with other labels are ignored. Unlike an
    append, this is idempotent. Returns the hours that changed.
    """
    start_ms, end_ms = epoch_ms(start), epoch_ms(end)
    if start_ms % HOUR_MS or end_ms % HOUR_MS or start_ms >= end_ms:
        raise ValueError(f"from {start!r} to {end!r} is not a run of whole hours")
    in_range_df = (
        Collection(records_df, index.fields).in_hours(start_ms, end_ms - 1).rows
    )
    with index.store.batch() as batch:
        existing_hours = index.labels(start_ms, end_ms - 1) if index.exists() else []
        index.clear(batch, existing_hours)
        written_hours = index.add(batch, in_range_df)
        batch.guard(DOCS, written_hours)
    return sorted({*existing_hours, *written_hours})


@scratch_scope()
def upsert(
    index: Index, delivery: DataFrame, key: str, newest_by: Sequence[str]
) -> list[str]:
    """Upsert ``delivery`` into the index, keeping only the latest version of each ``key``.

    Versions are ordered by the stored columns in ``newest_by``, with nulls lowest. A newer version
    may belong to a different hour than the one it replaces. Upserts are idempotent and can be
    applied in any order. Records with a null key or an invalid hour label are ignored.
    Returns the hours that changed.
    """
    valid_df = delivery.where(F.col(key).isNotNull() & is_hour_label(F.col("date")))
    latest_df = top_per_group(
        valid_df, [key], list(map(F.desc, newest_by)), 1, "_age"
    ).drop("_age")
    incoming = stage_table(latest_df, "delivery")
    snapshot = index.store.state()
    if not index.exists():
        with index.store.batch(snapshot) as batch:
            batch.guard(DOCS)
            return index.add(batch, incoming.rows)

    version = F.struct(*newest_by)
    incoming_versions_df = incoming.for_lookup().select(key, version.alias("_offered"))
    # The full index scan reads only the key column; versions are compared in hours with a match.
    matched_df = index.read().rows.join(
        incoming_versions_df.select(key), key, "left_semi"
    )
    version_pairs_df = index.read_hours(get_distinct_hours(matched_df)).rows.join(
        incoming_versions_df, key
    )
    is_outdated = (version < F.col("_offered")).alias("_outdated")
    comparisons = stage_table(
        version_pairs_df.select(key, *DOC_KEY, is_outdated), "versions"
    )

    outdated_hours = get_distinct_hours(comparisons.rows.where("_outdated"))
    outdated_df = comparisons.for_lookup().where("_outdated")
    upserts_df = incoming.rows.join(
        comparisons.for_lookup().where("NOT _outdated"), key, "left_anti"
    )
    new_docs_df = index.documents(
        rebalance_by_hour(upserts_df, count_rows_by_hour(incoming.rows))
    )
    unchanged_df = index.read_hours(outdated_hours).rows.join(
        outdated_df, list(DOC_KEY), "left_anti"
    )
    with index.store.batch(snapshot) as batch:
        batch.guard(DOCS)
        written_hours = index.write(
            batch, new_docs_df.unionByName(unchanged_df, True), replacing=outdated_hours
        )
    return sorted({*outdated_hours, *written_hours})


def rebuild(source: Index, target: Index) -> DataFrame:
    """Reindex stored records into a new index, partitioned by the hour of their timestamps.

    Records are reanalysed, so the target index may have different fields. Returns one row per
    target hour: ``date``, ``docs``, and ``moved_in``, the number of documents whose label changed.
    """
    if target.exists():
        raise FileExistsError(f"there is already an index at {target.store.path}")
    records_df = source.read().records()
    event_hour = hour_label(F.col("timestamp"))
    target.append(records_df.withColumn("date", event_hour))

    moved_counts_df = (
        records_df.where(event_hour != F.col("date"))
        .groupBy(event_hour.alias("date"))
        .count()
    )
    doc_counts_df = target.read().rows.groupBy("date").agg(F.count("*").alias("docs"))
    moved_in = F.coalesce("count", F.lit(0)).alias("moved_in")
    return doc_counts_df.join(moved_counts_df, "date", "left").select(
        "date", "docs", moved_in
    )


def reconcile(
    index: Index,
    source_df: DataFrame,
    start: Instant | None = None,
    end: Instant | None = None,
) -> DataFrame:
    """Reconcile an index against its source data without modifying it.

    Records are compared on all stored columns. For each valid ``date``, returns ``source_rows``,
    ``indexed_rows``, and the index's ``missing`` and ``surplus`` row counts, including duplicates.
    """
    indexed_df = index.read(start, end).records()
    expected_df = Collection(source_df, ()).in_hours(start, end).rows
    row_fingerprint = fingerprint(*indexed_df.columns).alias("record")
    combined_df = expected_df.select(
        "date", row_fingerprint, F.lit(True).alias("in_source")
    ).union(indexed_df.select("date", row_fingerprint, F.lit(False)))
    counts_df = combined_df.groupBy("date", "record").agg(
        F.count_if("in_source").alias("due"),
        F.count_if(~F.col("in_source")).alias("held"),
    )
    count_diff = F.col("due") - F.col("held")
    return counts_df.groupBy("date").agg(
        F.sum("due").alias("source_rows"),
        F.sum("held").alias("indexed_rows"),
        F.sum(F.greatest(count_diff, F.lit(0))).alias("missing"),
        F.sum(F.greatest(-count_diff, F.lit(0))).alias("surplus"),
    )
