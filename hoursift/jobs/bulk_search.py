"""Batch jobs that evaluate a table of searches in a single pass over the posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoursift.jobs.tables import (
    POSTS,
    QUERY_NODES,
    SAVED_SEARCHES,
    SEARCH_REQUESTS,
    SYNONYM_PAIRS,
    WATCH_PHRASES,
)
from hoursift.operators.query_trees import search_query_trees
from hoursift.operators.saved_searches import SavedSearches
from hoursift.operators.spelling import suggest
from hoursift.operators.synonyms import group_hits
from hoursift.operators.term_lists import screen_watch_list
from hoursift.operators.timelines import count_requests


def saved_post_searches(spark: SparkSession, data_dir: str) -> SavedSearches:
    """Load the saved searches, targeting the ``text`` field of posts."""
    return SavedSearches(SAVED_SEARCHES.read(spark, data_dir), "text")


def saved_search_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all hits for each saved search within its time window."""
    hits = saved_post_searches(spark, data_dir).hits(POSTS.collection(spark, data_dir))
    return hits.select("search_id", "post_id", "date")


def saved_search_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten hits per saved search, scored with statistics from its time window."""
    return saved_post_searches(spark, data_dir).top_k(
        POSTS.collection(spark, data_dir), "post_id"
    )


def request_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hit count and first and last matching hour for each queued single-term request."""
    requests = SEARCH_REQUESTS.read(spark, data_dir)
    return count_requests(POSTS.collection(spark, data_dir), "text", requests)


def suggest_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the three closest terms in the posts for each out-of-vocabulary request term."""
    return suggest(
        POSTS.collection(spark, data_dir), "text", SEARCH_REQUESTS.read(spark, data_dir)
    )


def watch_phrase_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matching posts, occurrences and distinct authors for each watch list entry."""
    phrases = WATCH_PHRASES.read(spark, data_dir)
    return screen_watch_list(
        POSTS.collection(spark, data_dir), "text", phrases, "author_id"
    )


def query_tree_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all hits for each stored query tree."""
    hits = search_query_trees(
        POSTS.collection(spark, data_dir), "text", QUERY_NODES.read(spark, data_dir)
    )
    return hits.select("root_id", "post_id")


def synonym_group_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each synonym's group, with hit counts for the term alone and for the whole group."""
    pairs = SYNONYM_PAIRS.read(spark, data_dir)
    return group_hits(POSTS.collection(spark, data_dir), "text", pairs)
