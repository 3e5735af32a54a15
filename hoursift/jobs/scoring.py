"""Jobs that score and rank search hits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoursift import (
    Boolean,
    Boost,
    Constant,
    DisMax,
    Fuzzy,
    Phrase,
    Prefix,
    SpanNear,
    Term,
    union_hits,
)
from hoursift.jobs.tables import ARTICLES, DOCUMENTS, POSTS, SYNONYM_PAIRS
from hoursift.operators import ranking
from hoursift.operators.synonyms import direct_synonyms
from hoursift.operators.term_lists import score_listed_synonyms
from hoursift.sources.scratch import create_scratch_dir


def _build_any_term_query(field: str, *terms: str) -> Boolean:
    return Boolean(should=[Term(field, term) for term in terms])


def score_bm25(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute BM25 scores for articles matching ``storm``, ``ferry`` or ``bridge``."""
    query = _build_any_term_query("body", "storm", "ferry", "bridge")
    return ranking.score(ARTICLES.collection(spark, data_dir), query).select(
        "article_id", "score"
    )


def score_phrase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score articles in a two-day window for ``storm warning``, using that window's statistics."""
    articles = ARTICLES.collection(spark, data_dir).in_hours(
        "2024-03-09-12", "2024-03-11-11"
    )
    hits = ranking.score(articles, Phrase("body", ["storm", "warning"]), details=True)
    return hits.select("article_id", F.col("occurrences").alias("tf"), "score")


def score_boost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score articles, boosting ``storm`` in the title and down-weighting ``flood`` in the body."""
    clauses = [
        Boost(Term("title", "storm"), 3),
        Term("body", "storm"),
        Boost(Term("body", "flood"), 0.5),
    ]
    hits = ranking.score(ARTICLES.collection(spark, data_dir), Boolean(should=clauses))
    return hits.select("article_id", "score")


def score_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score articles matching ``storm`` with constant-score clauses on body, section and title."""
    query = Boolean(
        filter=[Term("body", "storm")],
        should=[
            Constant(Prefix("body", "flood"), 1),
            Constant(Term("section", "Weather"), 2),
            Constant(Term("title", "warning"), 0.5),
        ],
    )
    return ranking.score(ARTICLES.collection(spark, data_dir), query).select(
        "article_id", "score"
    )


def score_dis_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score articles for ``ferry`` as the best field score plus 0.3 times the other scores."""
    clauses = [Term(field, "ferry") for field in ("title", "body", "captions")]
    articles = ARTICLES.collection(spark, data_dir)
    hits = ranking.score(
        articles, DisMax(clauses, 0.3), also={"best_score": DisMax(clauses)}
    )
    return hits.select("article_id", "best_score", "score")


def score_synonym(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score articles for ``storm`` and its direct synonyms, treated as a single term."""
    synonyms = direct_synonyms(SYNONYM_PAIRS.read(spark, data_dir), "storm")
    hits = score_listed_synonyms(ARTICLES.collection(spark, data_dir), "body", synonyms)
    return hits.select("article_id", F.col("occurrences").alias("tf"), "score")


def score_fuzzy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score articles for fuzzy matches of ``harbor``, weighting smaller edit distances higher."""
    articles = ARTICLES.collection(spark, data_dir)
    hits = ranking.score(articles, Fuzzy("body", "harbor"), details=True)
    return hits.select("article_id", F.size("matched_terms").alias("variants"), "score")


def score_proximity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank articles for a sloppy phrase and a nested span, favoring close and frequent matches.

    ``occurrences`` is an article's match count, and ``distance`` is its minimum match distance.
    """
    storm_warning = SpanNear([Term("body", "storm"), Term("body", "warning")], slop=1)
    queries = {
        "loose_phrase": Phrase("body", ["storm", "warning"], slop=3),
        "nested_span": SpanNear(
            [storm_warning, Term("body", "coast")], slop=6, in_order=False
        ),
    }
    scored = ranking.score_queries(ARTICLES.collection(spark, data_dir), queries)
    hits = scored.select("query_name", "article_id", "occurrences", "distance", "score")
    return ranking.rank(hits, "article_id", within=["query_name"])


def search_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 long documents for ``thing``."""
    scored = ranking.score(DOCUMENTS.collection(spark, data_dir), Term("text", "thing"))
    return ranking.top_k(scored, "doc_id", 10).select("doc_id", "hit_rank", "score")


def search_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the first three pages of 10 posts matching ``ferry`` using cursor pagination."""
    pages = ranking.pages(
        POSTS.collection(spark, data_dir), Term("text", "ferry"), "post_id", 10
    )
    hits = (
        page.hits.withColumn("page", F.lit(number))
        for number, page in zip((1, 2, 3), pages)
    )
    return union_hits(hits).select(
        F.col("hit_rank").cast("int"), "page", "post_id", "score"
    )


def search_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank posts matching ``storm`` or ``warning`` within each hour, using per-hour statistics."""
    query = _build_any_term_query("text", "storm", "warning")
    ranked = ranking.rank_by_hour(POSTS.collection(spark, data_dir), query, "post_id")
    return ranked.select("date", "hit_rank", "post_id", "score")


def search_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export posts matching ``storm``, ``flood`` or ``harbor`` in rank order, 1,000 per page."""
    posts = POSTS.collection(spark, data_dir)
    path = create_scratch_dir(spark, "export").path
    query = _build_any_term_query("text", "storm", "flood", "harbor")
    exported_hits = ranking.export_hits(posts, query, "post_id", path)
    return exported_hits.select("hit_rank", "page", "post_id", "score")
