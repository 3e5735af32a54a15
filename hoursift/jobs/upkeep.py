"""Index maintenance jobs: statistics, compaction, updates, deletion and rebuilds."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoursift import Index, Phrase, union_hits
from hoursift.functions.hours import HOUR_MS
from hoursift.jobs.indexing import build_post_index, split_by_arrival
from hoursift.jobs.tables import LOG_RECORDS, create_temp_index, load_post_records
from hoursift.operators import removal, upkeep
from hoursift.operators.index import DEFAULT_MAX_DOCS
from hoursift.sources.scratch import stage_table


def index_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a post index's document, token and shard counts and timestamp range per hour."""
    return upkeep.hour_stats(build_post_index(spark, data_dir), "text").drop(
        "largest_shard"
    )


def index_rollover(
    spark: SparkSession, data_dir: str, max_docs: int = DEFAULT_MAX_DOCS
) -> DataFrame:
    """Index posts with at most ``max_docs`` per shard and report shard statistics per hour."""
    hourly_stats = upkeep.hour_stats(build_post_index(spark, data_dir, max_docs))
    return hourly_stats.select("date", "docs", "shards", "largest_shard")


def index_compact(
    spark: SparkSession, data_dir: str, max_docs: int = DEFAULT_MAX_DOCS
) -> DataFrame:
    """Append posts in four batches by quarter-hour of arrival, then compact the shards."""
    index = create_temp_index(spark, max_docs=max_docs)
    posts = load_post_records(spark, data_dir, "received_ms")
    quarter_hour = F.floor(F.pmod("received_ms", HOUR_MS) / (HOUR_MS // 4))
    for batch_number in range(4):
        index.append(posts.where(quarter_hour == batch_number))
    before = upkeep.hour_stats(index).select(
        "date", F.col("shards").alias("shards_before")
    )
    before = stage_table(before, "shards-before").rows
    upkeep.compact(index)

    after = upkeep.hour_stats(index).select(
        "date", "docs", F.col("shards").alias("shards_after")
    )
    distinct_posts = F.count_distinct("post_id").alias("distinct_posts")
    report = after.join(index.read().rows.groupBy("date").agg(distinct_posts), "date")
    return report.join(before, "date").select(
        "date", "docs", "distinct_posts", "shards_before", "shards_after"
    )


def index_window_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index posts received before the cutoff, then overwrite three hourly partitions twice."""
    index = create_temp_index(spark)
    posts = load_post_records(spark, data_dir, "received_ms")
    index.append(split_by_arrival(posts)[0])
    for _ in range(2):
        upkeep.replace_hours(
            index, posts, start="2024-03-10 12:00", end="2024-03-10 15:00"
        )
    return index.read().records().drop("text")


def index_upsert_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert two batches into an index, keeping only the latest version of each post."""
    index = create_temp_index(spark)
    for batch in split_by_arrival(load_post_records(spark, data_dir, "received_ms")):
        upkeep.upsert(
            index, batch, "post_id", ["received_ms", "timestamp", "date", "text"]
        )
    return index.read().records()


def index_erase_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete logs matching ``payload rejected`` and count deleted and remaining rows per hour."""
    index = create_temp_index(spark, LOG_RECORDS.fields)
    index.append(LOG_RECORDS.read(spark, data_dir))
    report = removal.erase(index, Phrase("message", ["payload", "rejected"]))
    deleted_counts = report.select("date", "erased").dropna()
    return deleted_counts.join(
        _count_docs_per_hour(index, "kept"), "date", "left"
    ).fillna(0)


def index_expire_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply one-day retention to posts in three runs and report which run expired each hour."""
    index = build_post_index(spark, data_dir)
    before = stage_table(_count_docs_per_hour(index, "docs"), "sizes-before").rows
    run_times = ("2024-03-10 14:30", "2024-03-11 15:00", "2024-03-11 15:59")
    reports = [
        removal.expire(index, clock=now, retention=timedelta(days=1))
        for now in run_times
    ]
    expired = union_hits(
        report.where("docs > 0").select("date", F.lit(run_number).alias("expired_by"))
        for run_number, report in enumerate(reports, start=1)
    )
    after = _count_docs_per_hour(index, "docs_left")
    return (
        before.join(expired, "date", "left")
        .join(after, "date", "left")
        .fillna(0, "docs_left")
    )


def _count_docs_per_hour(index: Index, count_column: str) -> DataFrame:
    return index.read().rows.groupBy("date").agg(F.count("*").alias(count_column))


def index_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild a post index from its stored records, moving each to its correct hourly partition."""
    return upkeep.rebuild(build_post_index(spark, data_dir), create_temp_index(spark))
