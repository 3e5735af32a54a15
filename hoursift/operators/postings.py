"""An inverted index stored as a table, for highly selective searches.

Postings are stored in ``<index>/postings/date=<label>``, sorted by term within each file, so that
lookups can skip most data using Parquet statistics. Postings are derived from the documents: an
hour is stale from the moment its documents change until the next refresh.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hoursift.functions import inversion
from hoursift.functions.hours import Instant
from hoursift.functions.logic import any_of, evaluate_once, total
from hoursift.functions.text import tokenize
from hoursift.operators.collection import DOC_KEY, QUERY_NAME, ROW, Collection
from hoursift.operators.index import DOCS, Index
from hoursift.plans.compound import Boolean
from hoursift.plans.fields import TEXT, text, tokens_column
from hoursift.plans.positional import PositionalQuery
from hoursift.plans.query import Query
from hoursift.plans.terms import TermQuery
from hoursift.sources.journal import BATCH, Part, Snapshot
from hoursift.sources.layout import repartition_evenly
from hoursift.sources.scratch import (
    collect_if_small,
    cleanup_shuffle_files,
    stage_table,
)
from hoursift.sources.store import Batch

POSTINGS = "postings"

_SNAPSHOT_PROPERTY = "postings_snapshot"
# Columns that locate a posting's document: its hour, its key within that hour, and its file name.
_DOC_ADDRESS_COLUMNS = ("date", "doc_batch", "doc_row", "doc_shard")
# Each task sorts its postings, which are roughly 30 times the size of the source text.
_TEXT_BYTES_PER_TASK = 12 << 20
_LARGE_TEXT_BYTES = 256 << 20

# Serialize the module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(inversion)


def explode_terms(rows: DataFrame, positions: bool = True) -> DataFrame:
    """Explode ``tokens`` into one row per distinct ``term``, with ``tf`` and optional ``positions``.

    Tokens are sorted and split into runs of equal terms within each row, so no shuffle is needed.
    """
    tokens = F.col("tokens")
    sorted_tokens = F.col("_ordered")
    tokens_with_pos = F.arrays_zip(
        tokens, F.sequence(F.lit(0), F.size(tokens) - 1).alias("pos")
    )

    def get_term(index: Column) -> Column:
        return (
            F.get(sorted_tokens, index)["tokens"]
            if positions
            else F.get(sorted_tokens, index)
        )

    def build_posting(start: Column, next_start: Column) -> Column:
        run_length = F.coalesce(next_start, F.size(sorted_tokens)) - start
        posting_cols = [get_term(start).alias("term"), run_length.alias("tf")]
        if positions:
            posting_cols.append(
                F.slice(sorted_tokens, start + 1, run_length)["pos"].alias("positions")
            )
        return F.struct(*posting_cols)

    indices = F.sequence(F.lit(0), F.size(sorted_tokens) - 1)
    postings = evaluate_once(
        F.filter(
            indices, lambda index: ~get_term(index).eqNullSafe(get_term(index - 1))
        ),
        lambda starts: F.zip_with(
            starts, F.slice(starts, 2, F.size(starts)), build_posting
        ),
    )
    return (
        rows.where(F.size(tokens) > 0)
        .withColumn("_ordered", F.sort_array(tokens_with_pos if positions else tokens))
        .select(*rows.drop("tokens").columns, F.inline(postings))
    )


def explode_field_tokens(
    collection: Collection, fields: Sequence[str], *keep_cols: str
) -> DataFrame:
    """Return one row per record and text field, with ``keep_cols``, ``field`` and ``tokens``."""
    field_structs = [
        F.struct(
            F.lit(name).alias("field"), collection.doc.tokens(name).alias("tokens")
        )
        for name in fields
    ]
    return collection.analyzed(*fields).rows.select(
        *keep_cols, F.inline(F.array(*field_structs))
    )


def build_postings(collection: Collection, *keep_cols: str) -> DataFrame:
    """Build postings for all text fields.

    Returns one row per record, field and distinct token, with ``date``, ``keep_cols``, ``field``,
    ``term``, ``tf`` and ``positions``. Rows are emitted in long runs sorted by hour and term, so a
    sorted write only has to merge them.
    """
    fields = [field.name for field in collection.fields if field.kind == TEXT]
    tokens_df = explode_field_tokens(collection, fields, "date", *keep_cols)
    schema_fields = [
        *tokens_df.drop("tokens").schema,
        *StructType.fromDDL(inversion.POSTING_SCHEMA),
    ]
    return tokens_df.mapInArrow(inversion.invert, StructType(schema_fields))


def stale_hours(
    index: Index, start: Instant | None = None, end: Instant | None = None
) -> list[str]:
    """Return the hours whose documents changed or were all deleted since the last postings refresh."""
    last_refresh = Snapshot(*index.store.state().properties.get(_SNAPSHOT_PROPERTY, ()))
    doc_parts = index.store.parts(DOCS, start, end)
    posting_parts = (
        index.store.parts(POSTINGS, start, end) if last_refresh.version else []
    )
    deleted_hours = {part.label for part in posting_parts} - {
        part.label for part in doc_parts
    }
    return sorted(
        deleted_hours
        | {part.label for part in doc_parts if not last_refresh.includes(part)}
    )


def write_postings(batch: Batch, collection: Collection, *keep_cols: str) -> None:
    """Append postings for records with valid hour labels to a store, including ``keep_cols``.

    Each task inverts and sorts a bounded amount of text, regardless of partition or file size.
    """
    batch.append_divided(
        POSTINGS,
        build_postings(_repartition_by_text_size(collection, keep_cols), *keep_cols),
        sorted_by=["term"],
    )


def _repartition_by_text_size(
    collection: Collection, keep_cols: Sequence[str]
) -> Collection:
    """Select ``date``, ``keep_cols`` and the text fields, and repartition evenly by text size."""
    doc = collection.doc
    pack_exprs = {}
    unpack_exprs = {}
    fields = [field for field in collection.fields if field.kind == TEXT]
    for field in fields:
        column = tokens_column(field.name)
        if doc.needs_analysis(field.name):
            pack_exprs[column], unpack_exprs[column] = doc.raw_text(
                field.name
            ), tokenize(F.col(column))
        else:
            # Tokens contain no spaces, and joining them into one string halves their shuffle size.
            pack_exprs[column] = F.array_join(column, " ")
            unpack_exprs[column] = F.array_remove(F.split(column, " "), "")
    packed_df = collection.rows.withColumns(pack_exprs).select(
        "date", *keep_cols, *pack_exprs
    )
    text_bytes = total(
        F.coalesce(F.octet_length(column), F.lit(0)) + 1 for column in pack_exprs
    )
    bytes_by_hour = dict(packed_df.groupBy("date").agg(F.sum(text_bytes)).collect())
    if sum(bytes_by_hour.values()) > _LARGE_TEXT_BYTES:
        cleanup_shuffle_files(packed_df.sparkSession)
    repartitioned = repartition_evenly(packed_df, bytes_by_hour, _TEXT_BYTES_PER_TASK)
    return Collection(repartitioned.withColumns(unpack_exprs), fields)


def refresh_postings(index: Index) -> list[str]:
    """Refresh postings for stale hours only and return those hours.

    Hours with only appends are updated incrementally, keeping their existing postings.
    """
    base_state = index.store.state()
    hours = stale_hours(index)
    if hours or POSTINGS not in base_state.schemas:
        last_refresh = Snapshot(*base_state.properties.get(_SNAPSHOT_PROPERTY, ()))
        parts = index.store.parts_in(DOCS, hours, base_state)
        new_parts = [part for part in parts if not last_refresh.includes(part)]
        # An hour is always overwritten in full, so if one old part remains, all of them do.
        appended_hours = {part.label for part in parts if last_refresh.includes(part)}
        documents = index.collection(index.store.read(DOCS, new_parts))
        shard = (
            F.col("_metadata.file_name") if documents.rows.inputFiles() else F.lit("")
        )
        docs_with_address = documents.rows.withColumns(
            dict(zip(_DOC_ADDRESS_COLUMNS, [*map(F.col, DOC_KEY), shard]))
        )
        with index.store.batch(base_state) as batch:
            batch.guard(POSTINGS, sorted(appended_hours))
            batch.retire(POSTINGS, sorted(set(hours) - appended_hours))
            write_postings(
                batch, documents.with_rows(docs_with_address), *_DOC_ADDRESS_COLUMNS[1:]
            )
            batch.set(_SNAPSHOT_PROPERTY, base_state.snapshot())
    return hours


def read_postings(
    index: Index, start: Instant | None = None, end: Instant | None = None
) -> DataFrame:
    """Read the stored postings for a range of hours, excluding stale hours."""
    stale_labels = set(stale_hours(index, start, end))
    parts = index.store.parts(POSTINGS, start, end)
    current_parts = [part for part in parts if part.label not in stale_labels]
    return index.store.read(POSTINGS, current_parts).drop(BATCH)


def search_postings(
    index: Index,
    queries: Mapping[str, Query],
    *,
    start: Instant | None = None,
    end: Instant | None = None,
) -> DataFrame:
    """Evaluate named queries against the postings, then fetch the matching records.

    Supports any query that uses only terms of text fields. The result is the same as that of
    ``Collection.search_each``. Stale hours fall back to a full scan; for all other hours, only
    shards containing a hit are read.
    """
    stale_docs = index.read_hours(stale_hours(index, start, end))
    combined_query = Boolean(should=list(queries.values()))
    fields = sorted(combined_query.fields())
    subqueries = combined_query.parts()
    uses_only_terms = all(
        isinstance(subquery, TermQuery | PositionalQuery) for subquery in subqueries
    )
    if not uses_only_terms or any(stale_docs.doc.kind(name) != TEXT for name in fields):
        raise ValueError("postings only know the terms of text fields")
    scan_results = stale_docs.search_each(queries)
    if not fields or not index.store.has(POSTINGS):
        return scan_results

    field, term = F.col("field"), F.col("term")
    term_filter = any_of(
        (field == leaf.field) & leaf.accepts(term) for leaf in combined_query.leaves()
    )
    needs_positions = any(
        isinstance(subquery, PositionalQuery) for subquery in subqueries
    )
    partial_docs = _outlines(
        read_postings(index, start, end).where(term_filter), fields, needs_positions
    )
    hits = Collection(partial_docs, map(text, fields)).search_each(queries)
    lookup_results = _fetch_documents(index, hits.toDF(*DOC_KEY, "_shard", QUERY_NAME))
    return lookup_results.select(*scan_results.columns).union(scan_results)


def _fetch_documents(index: Index, hits: DataFrame) -> DataFrame:
    """Join hits to their documents, pushing a row ID filter down to the scan for small hit sets."""
    staged_hits = stage_table(hits, "postings-hits")
    collected_hits = (
        collect_if_small(staged_hits.rows.coalesce(1)) if staged_hits.count else []
    )
    # Safe to collect: at most one row per file, and a scan would have to list those files anyway.
    shards = staged_hits.rows.select("date", BATCH, "_shard").distinct()
    files = {
        f"{Part(DOCS, f'date={row.date}', row[BATCH]).location()}/{row['_shard']}"
        for row in (shards.collect() if collected_hits is None else collected_hits)
    }
    documents = index.store.read_files(DOCS, sorted(files))
    if collected_hits:
        documents = documents.where(
            f"{ROW} IN ({', '.join(f'{hit[ROW]}L' for hit in collected_hits)})"
        )
    return documents.join(staged_hits.for_lookup(), list(DOC_KEY))


def _outlines(postings: DataFrame, fields: Sequence[str], positions: bool) -> DataFrame:
    """Reconstruct partial documents whose token arrays contain only the terms in ``postings``.

    Given every posting accepted by a query's leaves, a partial document matches the query if and
    only if the full document does.
    """

    def collect_tokens(field_name: str) -> Column:
        entry = F.struct("pos", "term") if positions else F.col("term")
        field_entries = F.collect_list(F.when(F.col("field") == field_name, entry))
        tokens = (
            evaluate_once(F.sort_array(field_entries), _to_positional_tokens)
            if positions
            else field_entries
        )
        return tokens.alias(tokens_column(field_name))

    entries = (
        postings.withColumn("pos", F.explode("positions")) if positions else postings
    )
    return entries.groupBy(*_DOC_ADDRESS_COLUMNS).agg(*map(collect_tokens, fields))


def _to_positional_tokens(known: Column) -> Column:
    """Convert sorted ``(pos, term)`` structs to a token array with nulls at missing positions."""

    def pad_with_nulls(entry: Column, index: Column) -> Column:
        gap_size = entry["pos"] - F.coalesce(
            F.get(known, index - 1)["pos"] + 1, F.lit(0)
        )
        return F.concat(
            F.array_repeat(F.lit(None).cast("string"), gap_size), F.array(entry["term"])
        )

    return F.flatten(F.transform(known, pad_with_nulls))
