"""Streaming jobs that process all available rows of a table and return the persisted output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoursift import Terms
from hoursift.jobs.bulk_search import saved_post_searches
from hoursift.jobs.tables import LANDING_LINES, LOG_RECORDS, POSTS, create_temp_index
from hoursift.operators.ingest import rejected_lines
from hoursift.sources.lines import RECORD_COLUMNS, parse_json
from hoursift.sources.scratch import create_scratch_dir
from hoursift.streaming.alerts import AlertStore
from hoursift.streaming.indexing import index_line_stream
from hoursift.streaming.totals import HourlyHits, TermDictionary


def index_json_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index a stream of JSON lines and report whether each line was ``accepted``."""
    index = create_temp_index(spark)
    lines = LANDING_LINES.read_stream(spark, data_dir).where(
        F.col("file_name").endswith(".jsonl")
    )
    index_line_stream(parse_json(lines), index).awaitTermination()
    valid = (
        index.read()
        .records()
        .select("line_id", F.lit(True).alias("accepted"), *RECORD_COLUMNS)
    )
    rejected = rejected_lines(index).select("line_id", F.lit(False).alias("accepted"))
    return valid.unionByName(rejected, allowMissingColumns=True)


def stream_search_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match streaming posts against saved searches, deduplicating alerts by search and post."""
    alerts = AlertStore(spark, create_scratch_dir(spark, "alerts").path, "post_id")
    posts = POSTS.collection(spark, data_dir, streaming=True)
    alerts.follow(posts, saved_post_searches(spark, data_dir)).awaitTermination()
    return alerts.read()


def stream_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streaming log records matching ``timeout`` or ``refused`` per hour and service."""
    counts = HourlyHits(spark, create_scratch_dir(spark, "hit-counts").path, "service")
    logs = LOG_RECORDS.collection(spark, data_dir, streaming=True)
    counts.follow(logs, Terms("message", ["timeout", "refused"])).awaitTermination()
    return counts.read()


def stream_term_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a term dictionary from streaming posts, with frequencies and first arrival times."""
    dictionary = TermDictionary(spark, create_scratch_dir(spark, "dictionary").path)
    dictionary.follow(
        POSTS.collection(spark, data_dir, streaming=True), "text"
    ).awaitTermination()
    return dictionary.read()
