"""Search a DataFrame in a single filtered scan, with no shuffle and no limit on hits."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoursift.functions.hours import Instant, is_hour_label, instant_to_label
from hoursift.functions.logic import any_of, fingerprint
from hoursift.functions.text import tokenize
from hoursift.plans.fields import Document, Field, tokens_column
from hoursift.plans.query import Query
from hoursift.sources.journal import BATCH

DOC_ID = "_doc"
QUERY_NAME = "query_name"

ROW = "_row"
# Composite key that uniquely identifies a stored document, even among exact duplicates.
DOC_KEY = ("date", BATCH, ROW)


class Collection:
    """A DataFrame of records and the definitions of their searchable fields.

    Rows can be raw records, which are tokenised on read, or indexed records with precomputed
    tokens. Every operator accepts both and returns the same results.
    """

    def __init__(self, rows: DataFrame, fields: Iterable[Field]) -> None:
        self.rows = rows
        self.fields = tuple(fields)

    @cached_property
    def doc(self) -> Document:
        """The document view that queries use to access a row's fields."""
        return Document(self.fields, self.rows.schema)

    def with_rows(self, rows: DataFrame) -> Collection:
        """Return a collection over ``rows`` with the same field definitions."""
        return Collection(rows, self.fields)

    def where(self, condition: Column) -> Collection:
        """Filter records by a Spark column predicate."""
        return self.with_rows(self.rows.where(condition))

    def in_hours(
        self, start: Instant | None = None, end: Instant | None = None
    ) -> Collection:
        """Keep records with a valid ``date`` between the hours of ``start`` and ``end``, inclusive."""
        date = F.col("date")
        condition = is_hour_label(date)
        if start is not None:
            condition = (date >= instant_to_label(start)) & condition
        if end is not None:
            condition = (date <= instant_to_label(end)) & condition
        return self.where(condition)

    def analyzed(self, *fields: str) -> Collection:
        """Add a token column for each of the given text fields that lacks one."""
        token_columns = [
            tokenize(self.doc.raw_text(name)).alias(tokens_column(name))
            for name in sorted(set(fields))
            if self.doc.needs_analysis(name)
        ]
        if not token_columns:
            return self
        # Catalyst would inline a plain projection into every downstream filter and tokenise each
        # text repeatedly. A generator's output is evaluated only once.
        return self.with_rows(
            self.rows.select("*", F.inline(F.array(F.struct(*token_columns))))
        )

    def tokens(self, field: str, *keep_columns: Column | str) -> DataFrame:
        """Return one row per record, with ``keep_columns`` and the ``tokens`` of a text field."""
        return self.analyzed(field).rows.select(
            *keep_columns, self.doc.tokens(field).alias("tokens")
        )

    def identity(self, field: str, *extra_columns: str) -> Column:
        """Return a key for shuffling values derived from a text field and joining them back.

        The key does not require materialising the rows. Indexed rows use their existing document
        key. Other rows use a hash, shared by rows with equal ``field`` and ``extra_columns`` values.
        """
        if set(DOC_KEY) <= set(self.rows.columns):
            return F.struct(*DOC_KEY)
        content_column = field if field in self.rows.columns else tokens_column(field)
        return F.substring(fingerprint(content_column, *extra_columns), 1, 16)

    def candidates(self, queries: Iterable[Query]) -> Collection:
        """Return the records that may match any of the queries, with the required token columns.

        Keyword and numeric predicates are pushed down to the scan, and raw text is pre-filtered,
        so a selective search skips most tokenisation.
        """
        queries = list(queries)
        fields = {name for query in queries for name in query.fields()}
        return self.where(
            any_of(query.may_match(self.doc) for query in queries)
        ).analyzed(*fields)

    def matching(self, query: Query) -> Collection:
        """Return the query's hits as a collection that can be searched further."""
        needs_analysis = any(map(self.doc.needs_analysis, query.fields()))
        return (self.candidates([query]) if needs_analysis else self).where(
            query.matches(self.doc)
        )

    def records(self) -> DataFrame:
        """Return the stored columns of every record."""
        return self.rows.select(*self.doc.record_columns())

    def search(self, query: Query, details: bool = False) -> DataFrame:
        """Return each matching record once, adding match detail columns if ``details`` is set."""
        if details:
            return self.search_each({"only": query}, details=True).drop(QUERY_NAME)
        return self.matching(query).records()

    def search_each(
        self, queries: Mapping[str, Query], details: bool = False
    ) -> DataFrame:
        """Run named queries in one scan, returning a row per query and hit with ``query_name``.

        If ``details`` is set, all queries must have the same match detail schema.
        """
        if details:
            return self.describe_hits(
                queries, [q.details(self.doc) for q in queries.values()]
            )
        matched_names = [
            F.when(query.matches(self.doc), name) for name, query in queries.items()
        ]
        rows = self.candidates(queries.values()).rows
        hits_df = rows.withColumn(
            QUERY_NAME, F.explode(F.array(*matched_names))
        ).dropna(subset=QUERY_NAME)
        return hits_df.select(*self.doc.record_columns(), QUERY_NAME)

    def describe_hits(
        self, queries: Mapping[str, Query], detail_structs: Iterable[Column]
    ) -> DataFrame:
        """Like ``search_each``, but flatten one detail struct per query. A null struct means no hit."""
        entries = [
            F.struct(F.lit(name).alias(QUERY_NAME), struct.alias("_facts"))
            for name, struct in zip(queries, detail_structs, strict=True)
        ]
        rows = self.candidates(queries.values()).rows.select(
            "*", F.inline(F.array(*entries))
        )
        hits_df = rows.where(F.col("_facts").isNotNull())
        return hits_df.select(*self.doc.record_columns(), QUERY_NAME, "_facts.*")

    def count_each(self, queries: Mapping[str, Query]) -> DataFrame:
        """Count ``hits`` per ``query_name`` in one scan, including queries with no hits."""
        counts = [
            F.struct(F.lit(name), F.count_if(query.matches(self.doc)))
            for name, query in queries.items()
        ]
        totals_df = self.candidates(queries.values()).rows.agg(
            F.array(*counts).alias("counts")
        )
        return totals_df.select(F.inline("counts").alias(QUERY_NAME, "hits"))


def union_hits(results: Iterable[DataFrame]) -> DataFrame:
    """Union results by column name, keeping duplicates and filling missing columns with nulls."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), results
    )
