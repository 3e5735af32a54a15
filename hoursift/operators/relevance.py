"""Evaluate and improve rankings using relevance judgments and pseudo-relevance feedback.

A search has a ``search_id``, ``must_terms`` and ``should_terms``, and is ``held_out`` if its
judgments are for testing only. A judgment has a ``search_id``, a document key, and a ``grade``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoursift.functions import bm25
from hoursift.functions.logic import is_true
from hoursift.functions.text import term_set
from hoursift.operators.collection import Collection
from hoursift.operators.ordering import top_per_group
from hoursift.operators.postings import explode_terms, explode_field_tokens
from hoursift.operators.ranking import SCORE_DECIMALS, ranking_order
from hoursift.operators.vocabulary import ANY_TERM, with_any_term
from hoursift.sources.scratch import stage_lookup_table, stage_table

LOWEST_GRADE, HIGHEST_GRADE = 0, 3


def search_terms(searches: DataFrame) -> DataFrame:
    """Return each search's distinct must and should terms: ``search_id``, ``term``, ``required``."""
    must = term_set(F.col("must_terms"))
    should = term_set(F.col("should_terms"))
    exploded = searches.select(
        "search_id",
        F.size(must).alias("musts"),
        F.posexplode(F.array_union(must, should)),
    )
    is_required = F.col("pos") < F.col("musts")
    return exploded.select(
        "search_id", F.col("col").alias("term"), is_required.alias("required")
    )


def weighted_postings(
    collection: Collection,
    fields: Sequence[str],
    key: str,
    terms: DataFrame | None = None,
) -> DataFrame:
    """Return BM25 inputs per document and term: ``field``, ``tf``, ``idf`` and ``relative_length``.

    ``key`` must be unique. If ``terms`` is given, only postings for those terms are kept. The
    collection is read once, regardless of how often the result is used.
    """
    term = F.col("term")
    field_tokens = explode_field_tokens(collection, fields, key).withColumn(
        "length", F.size("tokens")
    )
    with_sentinel = field_tokens.withColumn("tokens", with_any_term(F.col("tokens")))
    postings = explode_terms(with_sentinel, positions=False)
    if terms is not None:
        filter_terms = terms.select(
            F.explode(F.array(term, F.lit(ANY_TERM))).alias("term")
        ).distinct()
        postings = stage_table(filter_terms, "wanted-terms").prefilter(postings, "term")
    postings = stage_table(postings, "postings").rows

    field_stats = (
        postings.where(term == ANY_TERM)
        .groupBy("field")
        .agg(F.count("*").alias("docs"), F.avg("length").alias("mean_length"))
    )
    term_postings = postings.where(term != ANY_TERM)
    term_stats = (
        term_postings.groupBy("field", "term")
        .count()
        .join(F.broadcast(field_stats), "field")
        .withColumn("idf", bm25.idf(F.col("count"), F.col("docs")))
    )
    relative_length = (F.col("length") / F.col("mean_length")).alias("relative_length")
    weighted = term_postings.join(
        stage_lookup_table(term_stats, "term-statistics"), ["field", "term"]
    )
    return weighted.select(key, "field", "term", "tf", "idf", relative_length)


def term_score(k1: Column | float = bm25.K1, b: Column | float = bm25.B) -> Column:
    """Return the BM25 score for a row of ``weighted_postings``."""
    return F.col("idf") * bm25.saturation(F.col("tf"), F.col("relative_length"), k1, b)


def judged_pairs(
    collection: Collection, key: str, searches: DataFrame, judgments: DataFrame
) -> DataFrame:
    """Return ``mean_grade`` and ``held_out`` per judged pair of a known search and document."""
    search_splits = searches.select(
        "search_id", is_true(F.col("held_out")).alias("held_out")
    )
    pairs = (
        judgments.where(F.col("grade").between(LOWEST_GRADE, HIGHEST_GRADE))
        .groupBy("search_id", key)
        .agg(F.avg("grade").alias("mean_grade"))
        .join(collection.rows.select(key), key, "left_semi")
        .join(search_splits, "search_id")
    )
    return stage_table(pairs, "judged-pairs").rows


def matched_postings(
    pairs: DataFrame, terms: DataFrame, postings: DataFrame, key: str
) -> DataFrame:
    """Join (search, document) pairs to their matching postings, plus a null-posting row per pair."""
    staged_terms = stage_table(terms, "search-terms")
    if staged_terms.fits_broadcast():
        # Join on the document key first to avoid skew from searches with many judgments.
        matched = pairs.join(postings, key).join(
            staged_terms.for_lookup(), ["search_id", "term"]
        )
    else:
        matched = pairs.join(staged_terms.for_lookup(), "search_id").join(
            postings, [key, "term"]
        )
    return matched.unionByName(pairs, allowMissingColumns=True)


def evaluate_ranking(
    collection: Collection,
    field: str,
    key: str,
    searches: DataFrame,
    judgments: DataFrame,
    *,
    settings: Sequence[tuple[float, float]] = ((bm25.K1, bm25.B),),
    depth: int = 10,
) -> DataFrame:
    """Evaluate the BM25 ranking of each search's judged documents, per (``k1``, ``b``) setting.

    Returns ``search_id``, ``held_out``, the ``judged`` pair count, ``k1``, ``b`` and ``ndcg``: the
    discounted cumulative gain (DCG) of the first ``depth`` ranks, divided by the ideal DCG.
    """
    pairs = judged_pairs(collection, key, searches, judgments)
    terms = search_terms(searches)
    scored = (
        matched_postings(
            pairs, terms, weighted_postings(collection, [field], key, terms), key
        )
        .select("*", F.inline(_settings_to_array(settings)))
        .groupBy("search_id", key, "mean_grade", "k1", "b")
        .agg(
            F.coalesce(F.sum(term_score(F.col("k1"), F.col("b"))), F.lit(0.0)).alias(
                "score"
            )
        )
    )

    def compute_dcg(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
        dcg = F.sum(F.col("mean_grade") / F.log2(F.col("rank") + 1))
        return (
            top_per_group(df, keys, order, depth, "rank")
            .groupBy(*keys)
            .agg(dcg.alias("gain"))
        )

    actual_dcg = compute_dcg(
        scored, ["search_id", "k1", "b"], ranking_order("score", key)
    )
    ideal_dcg = compute_dcg(pairs, ["search_id"], [F.desc("mean_grade")]).toDF(
        "search_id", "ideal"
    )
    judged_counts = pairs.groupBy("search_id", "held_out").agg(
        F.count("*").alias("judged")
    )
    ndcg = F.coalesce(F.try_divide("gain", "ideal"), F.lit(0.0)).alias("ndcg")
    joined = actual_dcg.join(ideal_dcg, "search_id").join(judged_counts, "search_id")
    return joined.select("search_id", "held_out", "judged", "k1", "b", ndcg)


def _settings_to_array(settings: Sequence[tuple[float, float]]) -> Column:
    return F.array(
        *[
            F.struct(F.lit(float(k1)).alias("k1"), F.lit(float(b)).alias("b"))
            for k1, b in settings
        ]
    )


def tune_bm25(
    collection: Collection,
    field: str,
    key: str,
    searches: DataFrame,
    judgments: DataFrame,
    settings: Sequence[tuple[float, float]],
) -> DataFrame:
    """Return one row per setting: ``k1``, ``b``, ``train_ndcg``, ``test_ndcg`` and ``chosen``.

    Selection uses only searches that are not held out; ties go to the lowest ``k1``, then ``b``.
    """
    metrics = evaluate_ranking(
        collection, field, key, searches, judgments, settings=settings
    )
    param_grid = searches.sparkSession.range(1).select(
        F.inline(_settings_to_array(settings))
    )

    def mean_ndcg(held_out: bool) -> Column:
        return F.coalesce(
            F.avg(F.when(F.col("held_out") == held_out, F.col("ndcg"))), F.lit(0.0)
        )

    mean_metrics = (
        metrics.unionByName(param_grid, allowMissingColumns=True)
        .groupBy("k1", "b")
        .agg(mean_ndcg(False).alias("train_ndcg"), mean_ndcg(True).alias("test_ndcg"))
    )
    setting = F.struct("k1", "b")
    sort_key = F.struct(-F.round("train_ndcg", SCORE_DECIMALS), "k1", "b")
    all_rows = F.collect_list(F.struct("*")).alias("one_per_setting")
    summary = mean_metrics.agg(all_rows, F.min_by(setting, sort_key).alias("best"))
    results = summary.select(F.inline("one_per_setting"), "best")
    return results.withColumn("chosen", setting == F.col("best")).drop("best")


def expand_searches(
    collection: Collection,
    field: str,
    key: str,
    searches: DataFrame,
    *,
    additions: int = 3,
    feedback_docs: int = 10,
) -> DataFrame:
    """Expand each search by iteratively adding the highest-weighted new term from its top hits.

    Returns ``search_id``, the 1-based ``step``, the ``added_term`` and its ``weight``: the sum of
    its scores in those hits. Expansion stops when a search has no hits or they have no new terms.
    """
    weighted = weighted_postings(collection, [field], key)
    postings = stage_table(
        weighted.select(key, "term", term_score().alias("score")), "term-scores"
    ).rows
    terms = stage_table(search_terms(searches).drop("required"), "search-terms")
    expansions = []
    for step in range(1, additions + 1):
        current_terms = terms.for_lookup().select("search_id", "term")
        matches = postings.join(current_terms, "term").groupBy("search_id", key)
        hits = matches.agg(F.sum("score").alias("sum"))
        order = ranking_order("sum", key)
        top_hits = top_per_group(hits, ["search_id"], order, feedback_docs, "rank")
        candidates = (
            postings.join(stage_lookup_table(top_hits, "best-hits"), key)
            .groupBy("search_id", "term")
            .agg(F.sum("score").alias("weight"))
            .join(current_terms, ["search_id", "term"], "left_anti")
        )
        top_terms = top_per_group(
            candidates, ["search_id"], ranking_order("weight", "term"), 1, "rank"
        )
        prior_terms = terms.rows.select("search_id", "term")
        terms = stage_table(
            top_terms.unionByName(prior_terms, allowMissingColumns=True), "search-terms"
        )
        expansions.append(
            terms.rows.where("weight IS NOT NULL").withColumn("step", F.lit(step))
        )
    added_term = F.col("term").alias("added_term")
    return reduce(DataFrame.union, expansions).select(
        "search_id", "step", added_term, "weight"
    )
