"""Jobs that build and query an index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoursift import Boolean, Index, Range, Term, Terms, keyword
from hoursift.functions.hours import epoch_ms, hour_label
from hoursift.jobs.tables import (
    INDEX_RUNS,
    LANDING_LINES,
    LOG_RECORDS,
    POST_COLUMNS,
    create_temp_index,
    load_post_records,
)
from hoursift.operators import ingest, late
from hoursift.operators.index import DEFAULT_MAX_DOCS, UNCAPPED
from hoursift.operators.sketches import TermBloomFilters
from hoursift.sources.hourly import window_reader
from hoursift.sources.lines import RECORD_COLUMNS, parse_csv
from hoursift.sources.scratch import create_scratch_dir

ARCHIVE_START = "2024-03-09 00:00"
ARCHIVE_END = "2024-03-12 00:00"
SECOND_BATCH_START = "2024-03-10 14:30"


def build_post_index(
    spark: SparkSession, data_dir: str, max_docs: int = UNCAPPED
) -> Index:
    """Build a temporary index of all posts."""
    index = create_temp_index(spark, max_docs=max_docs)
    index.append(load_post_records(spark, data_dir))
    return index


def split_by_arrival(
    posts: DataFrame, cutoff: str = SECOND_BATCH_START
) -> list[DataFrame]:
    """Split posts into those received before ``cutoff`` and those received at or after it."""
    is_before_cutoff = F.col("received_ms") < epoch_ms(cutoff)
    return [posts.where(is_before_cutoff), posts.where(~is_before_cutoff)]


def with_token_counts(index: Index) -> DataFrame:
    """Return the posts in an index with the number of indexed tokens in each."""
    documents = index.read()
    token_count = F.size(documents.doc.tokens("text")).alias("token_count")
    return documents.rows.select(*POST_COLUMNS, token_count)


def _with_hour_label(posts: DataFrame) -> DataFrame:
    return posts.withColumn("hour_label", hour_label(F.col("timestamp")))


def index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all posts by hour label, quarantining those without a valid label."""
    return with_token_counts(build_post_index(spark, data_dir))


def index_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an index from one batch and append a second; ``delivery`` is the batch number."""
    index = create_temp_index(spark)
    batches = split_by_arrival(load_post_records(spark, data_dir, "received_ms"))
    for batch_number, batch in enumerate(batches, start=1):
        index.append(batch.select(*POST_COLUMNS, F.lit(batch_number).alias("delivery")))
    return index.read().records()


def index_add_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ``lang`` and ``tags`` fields with the second batch, then query them across batches."""
    index = create_temp_index(spark)
    first_batch, second_batch = split_by_arrival(
        load_post_records(spark, data_dir, "received_ms", "lang", "tags")
    )
    index.append(first_batch.select(*POST_COLUMNS))
    index.append(
        second_batch.drop("received_ms"), new_fields=[keyword("lang"), keyword("tags")]
    )
    storm = Term("text", "storm")
    queries = {
        "required": Boolean(must=[storm, Term("lang", "en")]),
        "forbidden": Boolean(must=[storm], must_not=[Term("tags", "Storm Watch")]),
    }
    return (
        index.read()
        .search_each(queries)
        .select("query_name", "post_id", "date", "lang", "tags")
    )


def index_window_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index two consecutive one-hour windows of posts and return the indexed records."""
    index = create_temp_index(spark, max_docs=DEFAULT_MAX_DOCS)
    reader = window_reader(load_post_records(spark, data_dir))
    ingest.index_window(index, reader, start="2024-03-10 13:00", end="2024-03-10 14:00")
    ingest.index_window(index, reader, start="2024-03-10 14:00", end="2024-03-10 15:00")
    return index.read().records()


def index_hourly_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run hourly indexing at three trigger times and report which invocation indexed each hour."""
    index = create_temp_index(spark)
    reader = window_reader(load_post_records(spark, data_dir))
    for trigger_time in ("2024-03-10 14:30", "2024-03-12 00:00", "2024-03-12 00:59"):
        ingest.index_closed_hours(
            index, reader, start=ARCHIVE_START, clock=trigger_time
        )
    return ingest.read_completed_windows(index)


def index_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill hours not covered by a successful logged run and return their post counts."""
    index = create_temp_index(spark)
    reader = window_reader(load_post_records(spark, data_dir))
    runs = INDEX_RUNS.read(spark, data_dir)
    ingest.index_closed_hours(
        index, reader, start=ARCHIVE_START, clock=ARCHIVE_END, runs=runs
    )
    label = hour_label(F.col("calc_start")).alias("hour_label")
    return ingest.read_completed_windows(index).select(label, "calc_start", "docs")


def index_late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index late-arriving posts, received after the last successful run for their hour started."""
    index = create_temp_index(spark)
    posts = load_post_records(spark, data_dir, "received_ms")
    late.catch_up(index, posts, INDEX_RUNS.read(spark, data_dir))
    return index.read().records().drop("text")


def index_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index raw CSV lines and return each line's ``status``: indexed, or the rejection reason."""
    index = create_temp_index(spark)
    lines = LANDING_LINES.read(spark, data_dir).where(
        F.col("file_name").endswith(".csv")
    )
    ingest.index_lines(index, parse_csv(lines))
    indexed = index.read().rows.select(
        "line_id", F.lit("indexed").alias("status"), *RECORD_COLUMNS
    )
    rejected = ingest.rejected_lines(index).select(
        "line_id", F.col("reason").alias("status")
    )
    return indexed.unionByName(rejected, allowMissingColumns=True)


def index_any_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index log records with nested and binary columns, then search for failed requests."""
    index = create_temp_index(spark, LOG_RECORDS.fields)
    index.append(LOG_RECORDS.read(spark, data_dir))
    failure_query = Boolean(
        filter=[Terms("level", ["ERROR", "WARN"]), Range("status", lower=400)],
        must_not=[Term("message", "route")],
    )
    return index.search(failure_query).select(
        "log_id",
        "date",
        "service",
        "message",
        "bytes_out",
        "origin.host",
        F.col("attrs.value").alias("attr_values"),
        F.hex("payload").alias("payload_hex"),
    )


def list_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the posts, then list the hourly partitions within a time range."""
    return build_post_index(spark, data_dir).hours("2024-03-09-18", "2024-03-10-18")


def search_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the posts, then search the busiest hour's partition for ``storm``."""
    hits = build_post_index(spark, data_dir).search_hour(
        Term("text", "storm"), "2024-03-10-14"
    )
    return hits.transform(_with_hour_label).drop("date")


def search_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the posts, then search a 36-hour range of partitions for ``ferry``."""
    index = build_post_index(spark, data_dir)
    hits = index.search(
        Term("text", "ferry"), start="2024-03-10 06:20", end="2024-03-11 17:40"
    )
    return hits.transform(_with_hour_label)


def search_rare_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search log records for any of three error codes, pruning partitions with Bloom filters."""
    index = create_temp_index(spark, LOG_RECORDS.fields)
    index.append(LOG_RECORDS.read(spark, data_dir))
    filters = TermBloomFilters(spark, create_scratch_dir(spark, "filters").path)
    filters.refresh(index, "message")
    codes = ["e1037", "e1148", "e2480"]
    hits = filters.narrow(index, "message", codes).search(
        Terms("message", codes), details=True
    )
    return hits.select("log_id", "date", "message", "matched_terms")
