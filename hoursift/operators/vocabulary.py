"""Term statistics for ranking, query expansion and hourly trend detection.

Counts are partially aggregated before the shuffle, so high-frequency terms do not cause skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoursift.functions.hours import label_to_hour, hour_to_label
from hoursift.functions.logic import is_true
from hoursift.operators.collection import Collection
from hoursift.operators.ordering import top_per_group
from hoursift.operators.postings import explode_field_tokens
from hoursift.plans.query import Query
from hoursift.sources.scratch import stage_table

# Sentinel for "any token". Real tokens are never empty, so its document frequency gives the
# corpus size in the same pass that counts the terms.
ANY_TERM = ""


def with_any_term(tokens: Column) -> Column:
    """Append ``ANY_TERM`` to a token array, or return null if the array is empty."""
    return F.when(F.size(tokens) > 0, F.array_append(tokens, ANY_TERM))


def count_occurrences(
    df: DataFrame,
    array_col: str,
    element_col: str,
    *group_cols: str,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Count the rows (``doc_freq``) and total occurrences (``total_freq``) per array element.

    Each row is exploded into its distinct elements followed by all of its elements, so a single
    aggregation computes both counts without document IDs. ``also`` lists additional aggregates.
    """
    with_distinct_df = df.withColumn("_distinct", F.array_distinct(array_col))
    exploded_df = with_distinct_df.withColumn(
        "_distinct_count", F.size("_distinct")
    ).select(
        "*", F.posexplode(F.concat("_distinct", array_col)).alias("_place", element_col)
    )
    is_distinct = F.col("_place") < F.col("_distinct_count")
    return exploded_df.groupBy(*group_cols, element_col).agg(
        F.count_if(is_distinct).alias("doc_freq"),
        F.count_if(~is_distinct).alias("total_freq"),
        *also,
    )


def term_stats(collection: Collection, fields: Sequence[str]) -> DataFrame:
    """Return ``doc_freq``, ``total_freq``, ``field_docs`` and ``avg_length`` per field and term.

    ``field_docs`` and ``avg_length`` cover only documents with at least one token in the field.
    """
    tokens_df = explode_field_tokens(collection, fields).withColumn(
        "tokens", with_any_term(F.col("tokens"))
    )
    counts_df = stage_table(
        count_occurrences(tokens_df, "tokens", "term", "field"), "term-counts"
    ).rows
    is_term = F.col("term") != ANY_TERM
    doc_count = F.max("doc_freq")
    field_stats_df = counts_df.groupBy("field").agg(
        doc_count.alias("field_docs"),
        (F.sum(F.when(is_term, F.col("total_freq"))) / doc_count).alias("avg_length"),
    )
    return counts_df.where(is_term).join(F.broadcast(field_stats_df), "field")


def related_terms(
    collection: Collection, field: str, query: Query, min_hits: int = 3
) -> DataFrame:
    """Return the terms that occur in at least ``min_hits`` documents matching the query.

    The columns are ``term``, ``hit_freq``, ``doc_freq`` and ``lift``: the ratio of the term's
    relative frequency among hits to that among all documents with at least one token.
    """
    doc = collection.doc
    doc_terms_df = collection.analyzed(field, *query.fields()).rows.select(
        is_true(query.matches(doc)).alias("is_hit"),
        F.explode(with_any_term(F.array_distinct(doc.tokens(field)))).alias("term"),
    )
    frequencies_df = doc_terms_df.groupBy("term").agg(
        F.count_if("is_hit").alias("hit_freq"), F.count("*").alias("doc_freq")
    )
    counts_df = stage_table(
        frequencies_df.where(F.col("hit_freq") >= max(min_hits, 1)), "related-terms"
    ).rows
    # Both maxima come from the ANY_TERM row, which counts all hits and documents with a token.
    baseline_hit_rate = counts_df.select(F.max("hit_freq") / F.max("doc_freq")).scalar()
    lift = F.col("hit_freq") / F.col("doc_freq") / baseline_hit_rate
    return counts_df.where(F.col("term") != ANY_TERM).withColumn("lift", lift)


def hourly_terms(collection: Collection, field: str) -> DataFrame:
    """Return the ``hour`` number and each distinct ``term`` of every document with a valid date."""
    tokens_df = collection.in_hours().tokens(
        field, label_to_hour(F.col("date")).alias("hour")
    )
    return tokens_df.select("hour", F.explode(F.array_distinct("tokens")).alias("term"))


def trending_terms(collection: Collection, field: str, top_n: int = 10) -> DataFrame:
    """Return the top terms for each ``date`` by hour-over-hour growth in document frequency.

    Includes ``term_rank``, ``term``, ``doc_freq``, ``previous_freq`` and ``rise``, the ratio of the
    two frequencies with add-one smoothing.
    """
    by_term_hour = hourly_terms(collection, field).groupBy("term", "hour")
    # Each term has at most one row per hour, so the number of hours bounds each window partition.
    term_window = Window.partitionBy("term").orderBy("hour")
    is_consecutive = F.lag("hour").over(term_window) == F.col("hour") - 1
    previous_freq = F.when(
        is_consecutive, F.lag("doc_freq").over(term_window)
    ).otherwise(0)
    trending_df = (
        by_term_hour.agg(F.count("*").alias("doc_freq"))
        .withColumn("previous_freq", previous_freq)
        .where(F.col("doc_freq") > F.col("previous_freq"))
        .withColumn("rise", (F.col("doc_freq") + 1) / (F.col("previous_freq") + 1))
    )
    sort_cols = [F.desc("rise"), F.desc("doc_freq"), "term"]
    top_terms_df = top_per_group(trending_df, ["hour"], sort_cols, top_n, "term_rank")
    date = hour_to_label(F.col("hour")).alias("date")
    return top_terms_df.select(
        date, "term_rank", "term", "doc_freq", "previous_freq", "rise"
    )
