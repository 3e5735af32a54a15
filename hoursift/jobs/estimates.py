"""Approximate jobs that trade accuracy for speed, within stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoursift import Collection, Terms
from hoursift.jobs.bulk_search import saved_post_searches
from hoursift.jobs.tables import LOG_RECORDS, POSTS, WATCH_PHRASES
from hoursift.operators import sketches
from hoursift.operators.term_lists import single_terms
from hoursift.sources.scratch import create_scratch_dir


def approx_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly, daily and overall distinct term counts from persisted hourly sketches."""
    hourly_sketches = sketches.VocabularySketches(
        spark, create_scratch_dir(spark, "sketches").path
    )
    hourly_sketches.add(POSTS.collection(spark, data_dir), "text")
    return hourly_sketches.estimate()


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which terms account for at least 0.1% of all tokens in posts."""
    return sketches.frequent_terms(
        POSTS.collection(spark, data_dir), "text", share=0.001
    )


def approx_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the hit count of each saved search from a 10% sample of posts."""
    posts = Collection(POSTS.read(spark, data_dir), POSTS.fields)
    return saved_post_searches(spark, data_dir).estimate_hits(posts)


def approx_hour_pruning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate partitions for each watchlist term using persisted hourly Bloom filters."""
    bloom_filters = sketches.TermBloomFilters(
        spark, create_scratch_dir(spark, "filters").path
    )
    bloom_filters.add(POSTS.collection(spark, data_dir), "text")
    return bloom_filters.possible_hours(
        single_terms(WATCH_PHRASES.read(spark, data_dir))
    )


def approx_hit_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency percentiles per service for log records matching ``api`` or ``timeout``."""
    hits = LOG_RECORDS.collection(spark, data_dir).search(
        Terms("message", ["api", "timeout"])
    )
    quantiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    return sketches.percentiles(hits, "latency_ms", "service", quantiles)
