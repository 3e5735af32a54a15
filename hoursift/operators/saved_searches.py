"""Batch evaluation of a table of saved searches in a single pass over a collection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoursift.functions import bm25
from hoursift.functions.hours import MIN_HOUR, MAX_HOUR, hour_number, label_to_hour
from hoursift.functions.logic import array_sum
from hoursift.functions.text import term_frequency, term_set
from hoursift.operators.collection import DOC_ID, Collection
from hoursift.operators.ordering import top_per_group
from hoursift.operators.ranking import ranking_order
from hoursift.operators.term_lists import FOUND, with_found_terms
from hoursift.operators.timelines import sum_over_ranges
from hoursift.plans.fields import text, tokens_column
from hoursift.sources.scratch import stage_table

# Sentinel terms for corpus totals. Tokens never contain spaces, so these cannot collide with one.
_ALL_DOCS, _ALL_TOKENS = "all docs", "all tokens"


class SavedSearches:
    """Boolean searches on one text field, each with its own hour range.

    The input table has ``search_id``, the arrays ``must_terms``, ``should_terms`` and
    ``must_not_terms``, ``min_should_match``, and the instants ``calc_start`` and ``calc_end``.
    Both boundary hours are inclusive, and null means unbounded. Arrays are treated as sets. A
    search without must terms requires at least one should term to match. Documents without a valid
    ``date`` never match.

    Each search is indexed by anchor terms: a single must term if it has any, otherwise all of its
    should terms. Every hit contains an anchor, so a document is evaluated only against searches
    with an anchor in that document.
    """

    def __init__(self, searches: DataFrame, field: str) -> None:
        self.field = field
        must = term_set(F.col("must_terms"))
        should = term_set(F.col("should_terms"))
        has_must = F.size(must) > 0
        # Long terms tend to be rare, so the longest must term is likely the most selective anchor.
        longest = F.array_max(
            F.transform(must, lambda t: F.struct(F.length(t), t.alias("term")))
        )
        prepared = searches.select(
            "search_id",
            must.alias("_must"),
            should.alias("_should"),
            term_set(F.col("must_not_terms")).alias("_must_not"),
            F.greatest("min_should_match", (~has_must).cast("int")).alias("_needed"),
            F.when(has_must, F.array(longest["term"]))
            .otherwise(should)
            .alias("_anchors"),
            F.coalesce(hour_number(F.col("calc_start")), F.lit(MIN_HOUR)).alias(
                "_first_hour"
            ),
            F.coalesce(hour_number(F.col("calc_end")), F.lit(MAX_HOUR)).alias(
                "_last_hour"
            ),
        )
        row_weight = 1 + F.size("_must") + F.size("_should") + F.size("_must_not")
        self._searches = stage_table(prepared, "saved-searches", row_weight)

    def hits(self, collection: Collection) -> DataFrame:
        """Return one row per search and hit, with ``search_id`` and the record columns."""
        return self._matches(collection).select(
            "search_id", *collection.doc.record_columns()
        )

    def estimate_hits(
        self, collection: Collection, one_in: int = 10, seed: int = 0
    ) -> DataFrame:
        """Return ``sample_hits`` and ``estimated_hits`` per search from a shared random sample."""
        sample = collection.with_rows(collection.rows.sample(1 / one_in, seed))
        counts = (
            self.hits(sample)
            .groupBy("search_id")
            .agg(F.count("*").alias("sample_hits"))
        )
        all_counts = self._searches.rows.select("search_id").join(
            counts, "search_id", "left"
        )
        return all_counts.fillna(0).withColumn(
            "estimated_hits", F.col("sample_hits") * one_in
        )

    def top_k(self, collection: Collection, key: str, k: int = 10) -> DataFrame:
        """Return the top ``k`` hits per search: ``search_id``, ``hit_rank``, ``key`` and ``score``.

        The score is the sum of BM25 over the must and should terms, using statistics from the
        search's hour range. The collection is tokenised once for both statistics and matching.
        """
        collection = self._outlines(collection, key)
        tokens = collection.doc.tokens(self.field)
        relative_length = F.col("_length") / F.col("_mean_length")

        def term_score(term: Column) -> Column:
            frequency = term_frequency(tokens, term)
            return F.col("_weights")[term] * bm25.saturation(frequency, relative_length)

        weights = stage_table(
            self._weights(collection), "search-weights", F.size("_weights")
        )
        score = array_sum(
            F.array_intersect(F.map_keys("_weights"), "_terms"), term_score
        )
        hits = self._matches(collection).join(weights.for_lookup(), "search_id")
        scored = hits.select("search_id", key, score.alias("score"))
        top = top_per_group(
            scored, ["search_id"], ranking_order("score", key), k, "hit_rank"
        )
        return top.select("search_id", "hit_rank", key, "score")

    def _outlines(self, collection: Collection, key: str) -> Collection:
        """Stage each document's key, hour, ``_length`` and only the tokens used by a search."""
        search_term = F.explode(F.concat("_must", "_should", "_must_not")).alias("term")
        terms = self._searches.rows.select(search_term)
        annotated = with_found_terms(collection.in_hours(), self.field, terms)
        length = F.size(collection.doc.tokens(self.field)).alias("_length")
        matched_tokens = F.col(FOUND).alias(tokens_column(self.field))
        projected = annotated.analyzed(self.field).rows.select(
            key, "date", length, matched_tokens
        )
        return Collection(stage_table(projected, "outlines").rows, [text(self.field)])

    def _with_terms(self, collection: Collection) -> DataFrame:
        terms = F.array_distinct(collection.doc.tokens(self.field))
        analyzed = collection.analyzed(self.field).rows
        return analyzed.withColumns(
            {"_hour": label_to_hour(F.col("date")), "_terms": terms}
        )

    def _matches(self, collection: Collection) -> DataFrame:
        """Join each analysed document to every search it matches."""
        join_fn = (
            self._pair_in_place if self._searches.fits_broadcast() else self._pair_by_id
        )
        min_match = F.col("_needed")
        has_all_must = (F.size("_must") <= 1) | (
            F.size(F.array_except("_must", "_terms")) == 0
        )
        has_min_should = (min_match == 0) | (
            F.size(F.array_intersect("_should", "_terms")) >= min_match
        )
        not_excluded = ~F.arrays_overlap("_must_not", "_terms")
        return join_fn(collection.in_hours()).where(
            has_all_must & has_min_should & not_excluded
        )

    def _anchored(self, documents: DataFrame) -> DataFrame:
        """Join documents to each ``search_id`` covering their hour, one row per ``_anchor``."""
        anchors = self._searches.for_lookup().select(
            "search_id",
            "_first_hour",
            "_last_hour",
            F.explode("_anchors").alias("_anchor"),
        )
        return (
            documents.withColumn("_anchor", F.explode_outer("_terms"))
            .join(anchors, "_anchor")
            .where(F.col("_hour").between(F.col("_first_hour"), F.col("_last_hour")))
            .drop("_first_hour", "_last_hour")
        )

    def _pair_in_place(self, collection: Collection) -> DataFrame:
        """Broadcast-join searches without a shuffle, deduplicating on the first matching anchor."""
        anchored = self._anchored(self._with_terms(collection))
        pairs = anchored.join(self._searches.for_lookup(), "search_id")
        first_match = F.get(F.array_intersect("_anchors", "_terms"), 0)
        return pairs.where(
            (F.size("_anchors") == 1) | (F.col("_anchor") == first_match)
        )

    def _pair_by_id(self, collection: Collection) -> DataFrame:
        """Join a search table that is too large to broadcast. Only IDs are shuffled by term."""
        docs = collection.rows.withColumn(
            DOC_ID, collection.identity(self.field, "date")
        )
        terms = self._with_terms(collection.with_rows(docs)).select(
            DOC_ID, "_hour", "_terms"
        )
        search_ids = (
            self._anchored(terms)
            .groupBy(DOC_ID)
            .agg(F.collect_set("search_id").alias("_ids"))
        )
        joined = docs.join(
            stage_table(search_ids, "candidates", F.size("_ids")).for_lookup(), DOC_ID
        )
        candidates = self._with_terms(collection.with_rows(joined))
        pairs = candidates.withColumn("search_id", F.explode("_ids")).drop("_ids")
        return pairs.join(self._searches.rows, "search_id")

    def _weights(self, collection: Collection) -> DataFrame:
        """Compute ``_weights`` (IDF times query term frequency) and ``_mean_length`` per search."""
        scored_terms = F.array_union(
            F.concat("_must", "_should"), F.lit([_ALL_DOCS, _ALL_TOKENS])
        )
        term, total = F.col("term"), F.col("total")
        ranges = self._searches.rows.withColumn("term", F.explode(scored_terms)).select(
            "search_id",
            "term",
            term_frequency(F.concat("_must", "_should"), term).alias("listings"),
            F.col("_first_hour").alias("first_hour"),
            F.col("_last_hour").alias("last_hour"),
        )
        distinct_terms = stage_table(ranges.select("term").distinct(), "scored-terms")
        hourly = distinct_terms.prefilter(self._hourly_amounts(collection), "term")
        search_stats = (
            sum_over_ranges(hourly, ranges)
            .where(total > 0)
            .groupBy("search_id")
            .agg(
                F.max(F.when(term == _ALL_DOCS, total)).alias("docs"),
                F.max(F.when(term == _ALL_TOKENS, total)).alias("tokens"),
                F.collect_list(F.struct("term", "listings", "total")).alias(
                    "own_terms"
                ),
            )
        )

        def to_weight_entry(stats: Column) -> Column:
            return F.struct(
                stats["term"],
                stats["listings"] * bm25.idf(stats["total"], F.col("docs")),
            )

        return search_stats.select(
            "search_id",
            F.map_from_entries(F.transform("own_terms", to_weight_entry)).alias(
                "_weights"
            ),
            (F.col("tokens") / F.col("docs")).alias("_mean_length"),
        )

    def _hourly_amounts(self, collection: Collection) -> DataFrame:
        """Return each document's contribution to hourly document frequencies and corpus totals."""
        hour = label_to_hour(F.col("date")).alias("hour")
        docs = collection.tokens(self.field, hour, F.col("_length").alias("size"))
        terms = F.concat(F.array_distinct("tokens"), F.lit([_ALL_DOCS, _ALL_TOKENS]))
        amount = F.when(F.col("term") == _ALL_TOKENS, F.col("size")).otherwise(1)
        exploded = docs.where(F.col("size") > 0).withColumn("term", F.explode(terms))
        return exploded.select("term", "hour", amount.alias("amount"))
