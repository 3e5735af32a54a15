"""BM25 scoring and ranking of hits: top-k, pagination and full export.

Scores use exact lengths and the statistics of the searched collection, so they do not depend on
how documents are distributed across shards.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from hoursift.functions import bm25
from hoursift.functions.logic import any_of, evaluate_once, is_true
from hoursift.operators.collection import Collection
from hoursift.operators.ordering import (
    TIEBREAKER,
    range_partition,
    number_rows,
    with_numbers,
)
from hoursift.plans.fields import TEXT, presence_column, tokens_column
from hoursift.plans.query import Exists, Query
from hoursift.plans.scorer import STATISTICS, Scorer
from hoursift.sources.journal import BATCH
from hoursift.sources.scratch import StagedTable, scratch_scope, stage_table
from hoursift.sources.store import Store

# Floating-point sums vary in their last bits with the order of addition. Rounding to this many
# decimals before comparing keeps rankings deterministic across runs.
SCORE_DECIMALS = 6

# Capped because each page is collected to the driver.
MAX_PAGE_SIZE = 10_000

_RANKING, _PAGES = "ranking", "pages"
_HIT = "_hit"


def ranking_order(score_column: str, *keys: str) -> list[Column]:
    """Return the sort order for a ranking: rounded score descending, then keys ascending."""
    return [F.round(score_column, SCORE_DECIMALS).desc(), *map(F.asc, keys)]


def _collect_statistics(collection: Collection, scorer: Scorer) -> list[int]:
    """Collect the collection-level statistics that a scorer needs."""
    if not scorer.measured_fields:
        return []
    return scorer.measure(collection.analyzed(*scorer.measured_fields).rows).first()[
        STATISTICS
    ]


def _with_statistics(rows: DataFrame, statistics: Sequence[int]) -> DataFrame:
    return rows.withColumn(STATISTICS, F.lit(list(statistics)).cast("array<long>"))


def _attach_collection_statistics(
    hits: DataFrame, analyzed: DataFrame, scorer: Scorer, per_hour: bool
) -> DataFrame:
    if not scorer.measured_fields:
        return hits
    if per_hour:
        # Safe to broadcast: there is one row per hour, regardless of data volume.
        return hits.join(F.broadcast(scorer.measure(analyzed, per=["date"])), "date")
    return _with_statistics(hits, scorer.measure(analyzed).first()[STATISTICS])


def score(
    collection: Collection,
    query: Query,
    *,
    per_hour: bool = False,
    details: bool = False,
    also: Mapping[str, Query] | None = None,
    k1: float = bm25.K1,
    b: float = bm25.B,
) -> DataFrame:
    """Return every matching record with its ``score``.

    With ``per_hour``, each record is scored using the statistics for its ``date``, and records
    without a valid date are dropped. ``also`` maps additional score column names to queries that
    every hit matches; statistics for all queries are computed in a single pass.
    """
    collection = collection.in_hours() if per_hour else collection
    doc = collection.doc
    scorer = Scorer(doc, k1, b)
    queries_by_column = {"score": query, **(also or {})}
    columns = [
        q.score(doc, scorer).alias(name) for name, q in queries_by_column.items()
    ]
    if details:
        columns.append(F.inline(F.array(query.details(doc))))
    analyzed = collection.analyzed(*scorer.measured_fields).rows
    hits = _attach_collection_statistics(
        collection.matching(query).rows, analyzed, scorer, per_hour
    )
    return hits.select(*doc.record_columns(), *columns)


def _score_in_one_pass(
    collection: Collection, query: Query, columns: Sequence[str], per_hour: bool = False
) -> StagedTable:
    """Return the given ``columns`` of every hit, with its ``score`` and a ``TIEBREAKER``.

    The collection is read and tokenised once. That pass stages the ``columns`` of the hits and a
    compact projection of every document, in which tokens the query does not use are masked with
    null and take almost no space. Statistics and scores are then computed from the staged table.
    """
    collection = collection.in_hours() if per_hour else collection
    doc, tokenised = collection.doc, query.fields()
    field_names = tokenised | {
        part.field for part in query.parts() if isinstance(part, Exists)
    }

    def mask_tokens(name: str) -> Column:
        def keep_if_matched(token: Column) -> Column:
            leaves = (leaf for leaf in query.leaves() if leaf.field == name)
            return F.when(any_of(leaf.accepts(token) for leaf in leaves), token)

        empty_tokens = F.array().cast("array<string>")
        return (
            F.transform(doc.tokens(name), keep_if_matched)
            if name in tokenised
            else empty_tokens
        )

    projection = {"date": F.col("date")} if per_hour else {}
    for name in sorted(field_names):
        if doc.kind(name) == TEXT:
            projection |= {
                tokens_column(name): mask_tokens(name),
                presence_column(name): doc.present(name),
            }
        else:
            projection[name] = F.col(name)
    hit = F.struct(*columns, F.monotonically_increasing_id().alias(TIEBREAKER))
    projection[_HIT] = F.when(is_true(query.matches(doc)), hit)
    analyzed = collection.analyzed(*tokenised).rows
    is_hit = F.col(_HIT).isNotNull()
    staged = stage_table(
        analyzed.select(*projection.values()).toDF(*projection),
        "outlines",
        is_hit.cast("int"),
    )

    staged_doc = Collection(staged.rows, (doc.fields[name] for name in field_names)).doc
    scorer = Scorer(staged_doc)
    hit_score = query.score(staged_doc, scorer).alias("score")
    hits = _attach_collection_statistics(
        staged.rows.where(is_hit), staged.rows, scorer, per_hour
    )
    return replace(staged, rows=hits.select(f"{_HIT}.*", hit_score))


def score_queries(collection: Collection, queries: Mapping[str, Query]) -> DataFrame:
    """Score named queries together, returning ``query_name``, ``score`` and details per hit."""
    doc = collection.doc
    scorer = Scorer(doc)

    def build_scored_details(query: Query) -> Column:
        hit_score = query.score(doc, scorer)
        return evaluate_once(
            query.details(doc), lambda details: details.withField("score", hit_score)
        )

    detail_columns = [build_scored_details(query) for query in queries.values()]
    with_stats = collection.with_rows(
        _with_statistics(collection.rows, _collect_statistics(collection, scorer))
    )
    return with_stats.describe_hits(queries, detail_columns)


def top_k(scored_hits: DataFrame, key: str, k: int) -> DataFrame:
    """Return the top ``k`` scored hits with ``hit_rank``. Each task emits only its local top k."""
    # The limit produces a single sorted partition, so the row ids are consecutive from 0.
    top_hits = scored_hits.orderBy(*ranking_order("score", key)).limit(k)
    return top_hits.withColumn(
        "hit_rank", (F.monotonically_increasing_id() + 1).cast("int")
    )


def rank(scored_hits: DataFrame, key: str, within: Sequence[str] = ()) -> DataFrame:
    """Add ``hit_rank`` to all scored hits, starting at 1 with no ties or gaps."""
    return number_rows(scored_hits, within, ranking_order("score", key), "hit_rank")


def rank_by_hour(collection: Collection, query: Query, key: str) -> DataFrame:
    """Return each hit's ``date`` and ``key``, with ``score`` and ``hit_rank`` computed per hour.

    Unless the full set of hits is small enough to broadcast, each hour is sorted by multiple tasks.
    """
    scored_hits = _score_in_one_pass(collection, query, ["date", key], per_hour=True)
    if not scored_hits.fits_broadcast():
        return rank(scored_hits.rows, key, ["date"])
    hit_rank = F.row_number().over(
        Window.partitionBy("date").orderBy(*ranking_order("score", key))
    )
    return scored_hits.rows.drop(TIEBREAKER).withColumn(
        "hit_rank", hit_rank.cast("long")
    )


@dataclass(frozen=True)
class Cursor:
    """A pagination cursor. It holds plain values, so it can be saved and used by another process.

    ``place`` is the last hit's sort key, and ``copies`` is the number of duplicate records already
    fetched with that sort key. The statistics are included so that all pages score consistently.
    """

    statistics: tuple[int, ...]
    fetched: int = 0
    place: tuple[Any, ...] | None = None
    copies: int = 0


@dataclass(frozen=True)
class Page:
    """A page of consecutive hits, with ``score`` and ``hit_rank``, and the next page's cursor."""

    hits: DataFrame
    cursor: Cursor


def search_after(
    collection: Collection,
    query: Query,
    key: str,
    size: int,
    cursor: Cursor | None = None,
) -> Page:
    """Return ``size`` hits after a cursor, or from the start. Cost does not grow with page depth."""
    if not 0 < size <= MAX_PAGE_SIZE:
        raise ValueError(
            f"a page holds 1 to {MAX_PAGE_SIZE} hits; export more than that"
        )
    doc = collection.doc
    hit_score = query.score(doc, Scorer(doc)).alias("score")
    cursor = cursor or _initial_cursor(collection, query)
    record_columns = doc.record_columns()
    sort_key = F.struct(
        (-F.round("score", SCORE_DECIMALS)).alias("score"),
        F.col(key).alias("key"),
        _content_hash(collection.records().schema).alias("content"),
    )
    hits = _with_statistics(collection.matching(query).rows, cursor.statistics)
    hits = hits.select(*record_columns, hit_score).withColumn(
        "_place", F.explode(F.array(sort_key))
    )
    if cursor.place is not None:
        sort_key_type = hits.schema["_place"].dataType.toNullable()
        hits = hits.where(
            F.col("_place") >= F.struct(*map(F.lit, cursor.place)).cast(sort_key_type)
        )
    page_table = hits.orderBy("_place").offset(cursor.copies).limit(size).toArrow()

    sort_keys = [tuple(value.values()) for value in page_table["_place"].to_pylist()]
    next_cursor = _advance_cursor(cursor, sort_keys)
    ranks = pa.array(range(cursor.fetched + 1, next_cursor.fetched + 1), pa.int64())
    schema = StructType([*hits.schema, StructField("hit_rank", LongType())])
    page = hits.sparkSession.createDataFrame(
        page_table.append_column("hit_rank", ranks), schema
    )
    return Page(page.drop("_place"), next_cursor)


def pages(
    collection: Collection,
    query: Query,
    key: str,
    size: int,
    cursor: Cursor | None = None,
) -> Iterator[Page]:
    """Yield pages from a cursor or from the top hit, ending with the first page that is not full.

    The hits are staged once with their tokens, so pages do not rescan the collection. Every cursor
    is also valid for ``search_after`` on the whole collection.
    """
    cursor = cursor or _initial_cursor(collection, query)
    hits = collection.with_rows(
        stage_table(collection.matching(query).rows, "paged-hits").rows
    )
    is_full = True
    while is_full:
        page = search_after(hits, query, key, size, cursor)
        yield page
        is_full = page.cursor.fetched == cursor.fetched + size
        cursor = page.cursor


def _initial_cursor(collection: Collection, query: Query) -> Cursor:
    scorer = Scorer(collection.doc)
    # Building the score expression registers the required statistics with the scorer.
    query.score(collection.doc, scorer)
    return Cursor(tuple(_collect_statistics(collection, scorer)))


def _content_hash(schema: StructType) -> Column:
    """Hash a record to break score and key ties. Spark cannot hash maps, so they become JSON."""
    values = [
        (
            F.to_json(column.name)
            if "map<" in column.simpleString()
            else F.col(column.name)
        )
        for column in schema
    ]
    return F.xxhash64(*values, *map(F.isnull, schema.names))


def _advance_cursor(cursor: Cursor, sort_keys: list[tuple[Any, ...]]) -> Cursor:
    if not sort_keys:
        return cursor
    previous_count = cursor.copies if sort_keys[-1] == cursor.place else 0
    last_key_count = previous_count + sort_keys.count(sort_keys[-1])
    return Cursor(
        cursor.statistics,
        cursor.fetched + len(sort_keys),
        sort_keys[-1],
        last_key_count,
    )


@scratch_scope()
def export_hits(
    collection: Collection, query: Query, key: str, path: str, page_size: int = 1000
) -> DataFrame:
    """Write every hit's record with ``score``, ``hit_rank`` and ``page``, and read them back.

    The export is a ``Store`` written in two batches: the first checkpoints the sorted hits, and
    the second paginates them and completes the export. A retry after an interruption resumes from
    the checkpoint without rerunning the search, and neither loses nor duplicates rows. Calling
    again after success only reads the existing export.
    """
    store = Store(collection.rows.sparkSession, path)
    request = {"query": repr(query), "key": key, "page_size": page_size}
    if (state := store.state()).properties.get("request", request) != request:
        raise FileExistsError(f"{path} holds the export of another search")
    if _RANKING not in state.schemas:
        scored_hits = _score_in_one_pass(
            collection, query, collection.doc.record_columns()
        ).rows
        with store.batch(state) as batch:
            batch.set("request", request)
            batch.append(
                _RANKING, range_partition(scored_hits, [], ranking_order("score", key))
            )
    if _PAGES not in (state := store.state()).schemas:
        ranked = with_numbers(store.read(_RANKING).drop(BATCH), "hit_rank")
        with store.batch(state) as batch:
            batch.retire(_RANKING)
            batch.append(
                _PAGES, ranked.withColumn("page", F.ceil(F.col("hit_rank") / page_size))
            )
    return read_export(store.spark, path)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a completed export. The files are sorted, so a filter on ``page`` skips most of them."""
    return Store(spark, path).read(_PAGES).drop(BATCH)
