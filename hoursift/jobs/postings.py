"""Jobs that write, refresh and search the inverted index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoursift import Boolean, Collection, Phrase, Prefix, SpanNear, Term, Terms
from hoursift.jobs.indexing import build_post_index, split_by_arrival
from hoursift.jobs.tables import ARTICLES, create_temp_index, load_post_records
from hoursift.operators import postings
from hoursift.sources.scratch import create_scratch_dir
from hoursift.sources.store import Store


def index_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write positional postings for article titles, bodies and captions, partitioned by hour."""
    articles = Collection(ARTICLES.read(spark, data_dir), ARTICLES.fields).in_hours()
    store = Store(spark, create_scratch_dir(spark, "postings").path)
    with store.batch() as batch:
        postings.write_postings(batch, articles, "article_id")
    stored_postings = store.read(postings.POSTINGS)
    return stored_postings.select(
        "article_id", "field", "term", "date", "tf", "positions"
    )


def postings_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh postings for changed hours after each append, then return counts for all hours."""
    index = create_temp_index(spark)
    refreshed_hours = []
    posts = load_post_records(spark, data_dir, "received_ms")
    for batch in split_by_arrival(posts, "2024-03-11 18:00"):
        index.append(batch)
        refreshed_hours = postings.refresh_postings(index)
    counts = (
        postings.read_postings(index)
        .groupBy("date")
        .agg(
            F.count("*").alias("postings"),
            F.count_distinct("term").alias("terms"),
            F.sum("tf").alias("occurrences"),
        )
    )
    hours = index.hours().select(
        "date", F.col("date").isin(refreshed_hours).alias("refreshed")
    )
    return hours.join(counts, "date", "left").fillna(0)


def search_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three-term OR and AND queries on posts using the inverted index."""
    index = build_post_index(spark, data_dir)
    postings.refresh_postings(index)
    queries = {
        "any": Terms("text", ["gale", "tempest", "squall"]),
        "all": Boolean(
            must=[Term("text", term) for term in ("ferry", "storm", "delayed")]
        ),
    }
    return postings.search_postings(index, queries).select(
        "query_name", "post_id", "text", "date"
    )


def search_postings_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run phrase and proximity queries on articles using only the stored term positions."""
    index = create_temp_index(spark, ARTICLES.fields)
    index.append(ARTICLES.read(spark, data_dir))
    postings.refresh_postings(index)
    queries = {
        "phrase": Phrase("body", ["north", "harbor", "bridge"]),
        "near": SpanNear(
            [Prefix("body", "flood"), Term("body", "coast")], slop=2, in_order=False
        ),
    }
    hits = postings.search_postings(index, queries)
    return hits.select("query_name", "article_id", "title", "date")
