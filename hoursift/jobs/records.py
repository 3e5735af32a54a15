"""Record preparation jobs: time windows, hour labels, tokenization and document conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hoursift.functions.hours import hour_label, label_to_epoch_ms
from hoursift.functions.logic import is_true
from hoursift.jobs.tables import ARTICLES, LOG_RECORDS, POSTS, STORED_DOCUMENTS
from hoursift.operators.collection import Collection
from hoursift.operators.documents import from_stored_fields, explode_fields
from hoursift.plans.fields import keyword, text
from hoursift.sources.hourly import filter_window, load_hours, write_hours
from hoursift.sources.scratch import create_scratch_dir

_LOG_COLUMNS = ("log_id", "message", "timestamp", "date")


def source_window(
    spark: SparkSession,
    data_dir: str,
    start: str = "2024-03-10 02:00",
    end: str = "2024-03-10 14:00",
) -> DataFrame:
    """Return log records with a timestamp in ``[start, end)``, regardless of their hour label."""
    return filter_window(LOG_RECORDS.read(spark, data_dir), start, end).select(
        *_LOG_COLUMNS
    )


def load_partitions(
    spark: SparkSession,
    data_dir: str,
    start: str = "2024-03-10 06:20",
    end: str = "2024-03-10 17:40",
) -> DataFrame:
    """Write logs to hourly partitions, then load the partitions in ``(start hour, end hour]``."""
    logs = LOG_RECORDS.read(spark, data_dir)
    path = create_scratch_dir(spark, "hourly-logs").path
    write_hours(logs, path)
    return load_hours(spark, path, logs.schema, start=start, end=end).select(
        *_LOG_COLUMNS
    )


def hour_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each post's UTC hour from its timestamp and flag whether it matches ``date``."""
    label = hour_label(F.col("timestamp"))
    posts = POSTS.read(spark, data_dir).select("post_id", "timestamp", "date")
    return posts.withColumns(
        {"hour_label": label, "agrees": is_true(F.col("date") == label)}
    )


def parse_hour_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts per hour label and parse each label to its start time (null if malformed)."""
    labels = (
        POSTS.read(spark, data_dir)
        .where(F.col("date").isNotNull())
        .groupBy("date")
        .count()
    )
    start_ms = label_to_epoch_ms(F.col("date")).alias("start_ms")
    return labels.select("date", start_ms, F.col("count").alias("row_count"))


def analyze_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize posts and return one row per token with its position."""
    tokens = POSTS.collection(spark, data_dir).tokens("text", "post_id")
    return tokens.select("post_id", F.posexplode("tokens").alias("pos", "token"))


def to_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode articles into one row per index field, with its tokens and stored value."""
    fields = (
        text("title"),
        text("body", stored=False),
        text("captions", stored=False),
        keyword("section"),
        text("timestamp"),
    )
    return explode_fields(
        Collection(ARTICLES.collection(spark, data_dir).rows, fields), "article_id"
    )


def from_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild typed records from the stored fields exported by a legacy index."""
    schema = StructType.fromDDL("text string, timestamp bigint, tag array<string>")
    records = from_stored_fields(
        STORED_DOCUMENTS.read(spark, data_dir), schema, "document_id"
    )
    return records.select(
        "document_id", "text", "timestamp", "date", F.col("tag").alias("tags")
    )
