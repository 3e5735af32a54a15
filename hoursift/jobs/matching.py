"""Jobs that run term-level, numeric and Boolean queries over full tables."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoursift import (
    Boolean,
    Collection,
    Exists,
    Fuzzy,
    MatchAll,
    MatchNone,
    Prefix,
    Range,
    Regexp,
    Term,
    Terms,
    Wildcard,
    text,
    union_hits,
)
from hoursift.functions.hours import epoch_ms
from hoursift.jobs.tables import ARTICLES, LOG_RECORDS, POSTS, WATCH_PHRASES
from hoursift.operators.term_lists import search_listed_terms, single_terms

# The smallest positive integer that a double cannot represent exactly.
_BEYOND_DOUBLE_PRECISION = 2**53 + 1


def query_match_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all posts, including those with no tokens."""
    posts = Collection(POSTS.read(spark, data_dir), POSTS.fields)
    return posts.search(MatchAll()).select("post_id", "text", "timestamp")


def query_match_none(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits for queries that match nothing, both standalone and as Boolean clauses."""
    storm = Term("text", "storm")
    queries = {
        "none": MatchNone(),
        "empty_boolean": Boolean(),
        "only_must_not": Boolean(must_not=[storm]),
        "must_none": Boolean(must=[MatchNone()], should=[storm]),
        "should_none": Boolean(should=[MatchNone(), storm]),
        "all_but_none": Boolean(must=[MatchAll()], must_not=[MatchNone()]),
        "all_but_storm": Boolean(must=[MatchAll()], must_not=[storm]),
    }
    return POSTS.collection(spark, data_dir).count_each(queries)


def query_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find posts by token or keyword. Terms are not analyzed, so uppercase matches no token."""
    queries = {
        "text": Term("text", "harbor"),
        "text_capital": Term("text", "Harbor"),
        "keyword": Term("lang", "EN"),
        "multi_keyword": Term("tags", "Storm Watch"),
    }
    return (
        POSTS.collection(spark, data_dir)
        .search_each(queries)
        .select("query_name", "post_id")
    )


def query_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posts matching any single-term watchlist entry, with the matched terms."""
    watchlist_terms = single_terms(WATCH_PHRASES.read(spark, data_dir))
    hits = search_listed_terms(
        POSTS.collection(spark, data_dir), "text", watchlist_terms
    )
    return hits.select("post_id", "matched_terms")


def query_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recent storm or ferry delay posts, excluding drill, German and ``Storm Watch`` posts."""
    delayed_ferry = Boolean(must=[Term("text", "ferry"), Term("text", "delayed")])
    query = Boolean(
        must=[Boolean(should=[Term("text", "storm"), delayed_ferry])],
        filter=[Range("timestamp", lower=epoch_ms("2024-03-09 12:00"))],
        must_not=[
            Term("text", "drill"),
            Term("lang", "de"),
            Term("tags", "Storm Watch"),
        ],
        should=[Term("text", "warning")],
    )
    hits = POSTS.collection(spark, data_dir).search(query, details=True)
    return hits.select(
        "post_id", "lang", (F.col("should_matches") > 0).alias("should_matched")
    )


def query_min_should_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posts matching at least three of five ``should`` clauses, with the number matched."""
    term_queries = [
        Term("text", term) for term in ("storm", "flood", "ferry", "bridge")
    ]
    query = Boolean(should=[*term_queries, Term("lang", "en")], min_should_match=3)
    hits = POSTS.collection(spark, data_dir).search(query, details=True)
    return hits.select("post_id", F.col("should_matches").alias("clauses_matched"))


def query_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posts matching the prefix ``flood``, with the matched terms."""
    hits = POSTS.collection(spark, data_dir).search(
        Prefix("text", "flood"), details=True
    )
    return hits.select("post_id", "matched_terms")


def query_wildcard(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each of four wildcard patterns, return the log records with a matching token."""
    patterns = ("cache_*", "*error", "re?used", "192.0.2.??")
    queries = {pattern: Wildcard("message", pattern) for pattern in patterns}
    hits = LOG_RECORDS.collection(spark, data_dir).search_each(queries)
    return hits.select(F.col("query_name").alias("pattern"), "log_id")


def query_regexp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return log records matching an error code or IP address regex, with the matched terms."""
    queries = {
        "error_code": Regexp("message", "e[0-9]{4}"),
        "address": Regexp("message", "(192|198)([.][0-9]+){3}"),
    }
    hits = LOG_RECORDS.collection(spark, data_dir).search_each(queries, details=True)
    return hits.select("query_name", "log_id", "matched_terms")


def query_fuzzy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posts that fuzzy-match ``harbor``, with the minimum edit distance."""
    queries = {
        "two_edits": Fuzzy("text", "harbor", max_edits=2),
        "one_edit_prefix": Fuzzy("text", "harbor", max_edits=1, prefix_length=2),
    }
    hits = POSTS.collection(spark, data_dir).search_each(queries, details=True)
    return hits.select("query_name", "post_id", "edits")


def query_term_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find posts by term range in code point order, including on a timestamp indexed as text."""
    posts = Collection(
        POSTS.collection(spark, data_dir).rows, [text("text"), text("timestamp")]
    )
    queries = {
        "words": Range("text", "harbor", "harbr", include_upper=False),
        "open_end": Range("text", "ｚ", include_lower=False),
        "timestamp_text": Range("timestamp", "171005", "17101", include_lower=False),
    }
    return posts.search_each(queries).select("query_name", "post_id")


def query_numeric_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find log records with a server error, an implausibly large response or high latency."""
    queries = {
        "status": Range("status", 500, 503),
        "bytes": Range("bytes_out", _BEYOND_DOUBLE_PRECISION, 2**63 - 1),
        "latency": Range("latency_ms", 1000.5, math.inf),
    }
    logs = Collection(LOG_RECORDS.read(spark, data_dir), LOG_RECORDS.fields)
    return logs.search_each(queries).select("query_name", "log_id")


def query_numeric_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find log records whose status, response size or latency is in a set of exact values."""
    queries = {
        "status": Terms("status", [404, 429, 503]),
        "bytes": Terms("bytes_out", [0, _BEYOND_DOUBLE_PRECISION]),
        "latency": Term("latency_ms", 30000),
    }
    logs = Collection(LOG_RECORDS.read(spark, data_dir), LOG_RECORDS.fields)
    return logs.search_each(queries).select("query_name", "log_id")


def query_field_exists(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each of four fields, return the posts with a non-null value."""
    queries = {field: Exists(field) for field in ("text", "lang", "tags", "reply_to")}
    hits = Collection(POSTS.read(spark, data_dir), POSTS.fields).search_each(queries)
    return hits.select(F.col("query_name").alias("field"), "post_id")


def union_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the ``warning`` hits from posts, articles and logs with ``storm`` hits from posts."""
    searches = [
        (POSTS, "post_id", "text", ["warning", "storm"]),
        (ARTICLES, "article_id", "body", ["warning"]),
        (LOG_RECORDS, "log_id", "message", ["warning"]),
    ]
    return union_hits(
        table.collection(spark, data_dir)
        .search_each({term: Term(field, term) for term in terms})
        .select(F.lit(table.name), id_col, "timestamp", "date")
        .toDF("collection", "record_id", "timestamp", "date")
        for table, id_col, field, terms in searches
    )
