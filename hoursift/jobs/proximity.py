"""Jobs that run positional queries: phrases and spans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoursift import (
    Phrase,
    SpanContaining,
    SpanFirst,
    SpanNear,
    SpanNot,
    SpanOr,
    SpanPosition,
    SpanWithin,
    Term,
)
from hoursift.jobs.tables import ARTICLES, POSTS


def _words(*terms: str) -> list[Term]:
    return [Term("text", term) for term in terms]


def query_phrase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return articles matching an exact phrase, with the occurrence count and first position."""
    queries = {
        "body": Phrase("body", ["storm", "warning"]),
        "repeated": Phrase("body", ["storm", "after", "storm"]),
        "captions": Phrase("captions", ["storm", "warning"]),
    }
    hits = ARTICLES.collection(spark, data_dir).search_each(queries, details=True)
    return hits.select("query_name", "article_id", "occurrences", "first_pos")


def query_phrase_slop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posts matching a phrase with a slop of up to three positions."""
    phrases = ("storm warning", "north harbor bridge", "very very")
    queries = {phrase: Phrase("text", phrase.split(), slop=3) for phrase in phrases}
    hits = POSTS.collection(spark, data_dir).search_each(queries, details=True)
    return hits.select("query_name", "post_id", "distance").toDF(
        "phrase", "post_id", "slop"
    )


def query_multi_phrase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posts matching a phrase with alternative terms or a single-token gap."""
    queries = {
        "alternatives": Phrase("text", [["storm", "flood"], ["warning", "alert"]]),
        "gap": Phrase("text", ["north", None, "bridge"]),
    }
    hits = POSTS.collection(spark, data_dir).search_each(queries, details=True)
    return hits.select("query_name", "post_id", "occurrences")


def query_span_near(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posts matching term or phrase proximity queries, with the minimum gap."""
    storm_warning = SpanNear(_words("storm", "warning"))
    queries = {
        "ordered": SpanNear(_words("north", "harbor", "bridge"), slop=2),
        "unordered": SpanNear(_words("ferry", "delayed"), slop=1, in_order=False),
        "nested": SpanNear([storm_warning, *_words("coast")], slop=4, in_order=False),
    }
    hits = POSTS.collection(spark, data_dir).search_each(queries, details=True)
    return hits.select("query_name", "post_id", F.col("distance").alias("gap"))


def query_span_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find posts with ``storm`` in tokens 1-3, or ``storm warning`` in tokens 3-10 (1-based)."""
    queries = {
        "first": SpanFirst(Term("text", "storm"), end=3),
        "range": SpanPosition(SpanNear(_words("storm", "warning")), start=2, end=10),
    }
    hits = POSTS.collection(spark, data_dir).search_each(queries, details=True)
    return hits.select("query_name", "post_id", "first_pos")


def query_span_combine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count spans per post for or/not/containing/within queries on ``storm warning`` with slop."""
    storm, warning, gale, surge, flood = _words(
        "storm", "warning", "gale", "surge", "flood"
    )
    storm_warning_span = SpanNear([storm, warning], slop=3)
    queries = {
        "or": SpanOr([storm_warning_span, gale]),
        "not": SpanNot(storm, storm_warning_span),
        "containing": SpanContaining(storm_warning_span, surge),
        "within": SpanWithin(flood, storm_warning_span),
    }
    hits = POSTS.collection(spark, data_dir).search_each(queries, details=True)
    return hits.select("query_name", "post_id", F.col("occurrences").alias("spans"))
