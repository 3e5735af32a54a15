"""Jobs for exploring an archive and its hits: terms, trends, timelines, traces and threads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoursift import Phrase, Term
from hoursift.jobs.tables import ARTICLES, LOG_RECORDS, POSTS
from hoursift.operators import follow, timelines, vocabulary
from hoursift.operators.postings import explode_field_tokens
from hoursift.operators.similar_terms import propose_synonyms


def term_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute term frequencies and per-field statistics for article titles and bodies."""
    return vocabulary.term_stats(
        ARTICLES.collection(spark, data_dir), ["title", "body"]
    )


def hit_related_terms(
    spark: SparkSession, data_dir: str, term: str = "ferry"
) -> DataFrame:
    """Return the terms that co-occur with ``term`` in posts, with their lift."""
    posts = POSTS.collection(spark, data_dir)
    related = vocabulary.related_terms(posts, "text", Term("text", term))
    return related.where(F.col("term") != term)


def trending_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten terms in each hour's posts by hour-over-hour document frequency growth."""
    return vocabulary.trending_terms(POSTS.collection(spark, data_dir), "text")


def hits_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly hits, distinct authors and hit rate for ``storm warning`` over three days."""
    posts = POSTS.collection(spark, data_dir)
    query = Phrase("text", ["storm", "warning"])
    return timelines.hits_per_hour(
        posts, query, "author_id", start="2024-03-09-00", end="2024-03-11-23"
    )


def search_follow_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return log records matching ``connection refused`` and all records in the same traces."""
    query = Phrase("message", ["connection", "refused"])
    records = follow.expand_to_groups(
        LOG_RECORDS.collection(spark, data_dir), query, "trace_id"
    )
    return records.select("log_id", "trace_id", "timestamp", "service", "is_hit")


def search_hit_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unhandled error with the three log records before and after it on its host."""
    logs = LOG_RECORDS.collection(spark, data_dir)
    host = F.col("origin.host")
    context = follow.with_neighbours(logs, Term("message", "unhandled"), "log_id", host)
    return context.select("hit_id", "distance", "log_id", host, "timestamp", "message")


def search_reply_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posts matching ``power cut`` and all their direct and indirect replies."""
    posts = POSTS.collection(spark, data_dir)
    return follow.follow_replies(
        posts, Phrase("text", ["power", "cut"]), "post_id", "reply_to"
    )


def learn_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to five synonyms per term in posts and articles, based on context similarity."""
    posts = POSTS.collection(spark, data_dir).tokens("text")
    articles = explode_field_tokens(
        ARTICLES.collection(spark, data_dir), ["title", "body", "captions"]
    )
    return propose_synonyms(posts.union(articles.select("tokens")))
