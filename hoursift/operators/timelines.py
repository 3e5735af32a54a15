"""Hit counts over time: hourly for a single search, or range totals for a batch of searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoursift.functions.hours import (
    HOUR_MS,
    Instant,
    epoch_ms,
    hour_number,
    hour_to_label,
)
from hoursift.operators.collection import Collection
from hoursift.operators.vocabulary import hourly_terms
from hoursift.plans.query import Query
from hoursift.sources.scratch import stage_lookup_table, stage_table


def hits_per_hour(
    collection: Collection,
    query: Query,
    author_col: str,
    *,
    start: Instant,
    end: Instant,
) -> DataFrame:
    """Return ``docs``, ``hits``, ``authors`` and ``share`` per hour, including empty hours."""
    in_range = collection.in_hours(start, end)
    doc_counts = in_range.rows.groupBy("date").agg(F.count("*").alias("docs"))
    matches = in_range.matching(query).rows.groupBy("date")
    hits = matches.agg(
        F.count("*").alias("hits"), F.count_distinct(author_col).alias("authors")
    )
    hours = collection.rows.sparkSession.range(
        epoch_ms(start) // HOUR_MS, epoch_ms(end) // HOUR_MS + 1
    )
    return (
        hours.select(hour_to_label(F.col("id")).alias("date"))
        .join(doc_counts.join(hits, "date", "left"), "date", "left")
        .fillna(0)
        .withColumn("share", F.try_divide("hits", "docs"))
    )


def sum_over_ranges(hourly: DataFrame, ranges: DataFrame) -> DataFrame:
    """Sum hourly amounts over many hour ranges at once.

    ``hourly`` has ``term``, ``hour`` and a positive ``amount``. ``ranges`` has ``term``,
    ``first_hour``, ``last_hour`` and additional columns that uniquely identify each row. Returns
    each range with its ``total`` and its ``earliest`` and ``latest`` contributing hour.

    Each total is the difference of two prefix sums. This avoids a range join, so the cost of a
    range is independent of its length.
    """
    bounds = F.array(F.col("first_hour"), F.col("last_hour") + 1)
    endpoints = ranges.select("*", F.posexplode(bounds).alias("_is_stop", "hour"))

    # Duplicate endpoints combine before the shuffle, so the hour count bounds even a hot term's rows.
    probes = endpoints.select(
        "term", "hour", F.lit(0).alias("amount"), F.lit(True).alias("_asked")
    )
    points = (
        probes.unionByName(hourly.withColumn("_asked", F.lit(False)))
        .groupBy("term", "hour")
        .agg(F.sum("amount").alias("amount"), F.max("_asked").alias("_asked"))
    )
    term_window = Window.partitionBy("term")
    active_hour = F.when(F.col("amount") > 0, F.col("hour"))
    lookback = term_window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    lookahead = term_window.orderBy(F.desc("hour")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    prefix_sums = points.select(
        "term",
        "hour",
        "_asked",
        F.sum("amount").over(lookback).alias("_sum_before"),
        F.max(active_hour).over(lookback).alias("_last_before"),
        F.min(active_hour).over(lookahead).alias("_next"),
    )
    prefix_sums = stage_lookup_table(
        prefix_sums.where("_asked").drop("_asked"), "running-sums"
    )

    is_stop = F.col("_is_stop") == 1
    prefix_sum = F.col("_sum_before")
    total = F.greatest(
        F.sum(F.when(is_stop, prefix_sum).otherwise(-prefix_sum)), F.lit(0)
    )
    return (
        endpoints.join(prefix_sums, ["term", "hour"], "left")
        .groupBy(*ranges.columns)
        .agg(
            total.alias("total"),
            F.when(total > 0, F.max(F.when(~is_stop, F.col("_next")))).alias(
                "earliest"
            ),
            F.when(total > 0, F.max(F.when(is_stop, F.col("_last_before")))).alias(
                "latest"
            ),
        )
    )


def count_requests(
    collection: Collection, field: str, requests: DataFrame
) -> DataFrame:
    """Count hits for a batch of single-term searches in one pass over the collection.

    Each request has a ``request_id``, a ``term``, and the instants ``calc_start`` and ``calc_end``,
    with both boundary hours inclusive. Returns its ``hits``, ``first_date`` and ``last_date``.
    """
    query_terms = stage_table(requests.select("term").distinct(), "requested-terms")
    hourly = query_terms.prefilter(hourly_terms(collection, field), "term").withColumn(
        "amount", F.lit(1)
    )
    ranges = requests.select(
        "request_id",
        "term",
        hour_number(F.col("calc_start")).alias("first_hour"),
        hour_number(F.col("calc_end")).alias("last_hour"),
    )
    return sum_over_ranges(hourly, ranges).select(
        "request_id",
        F.col("total").alias("hits"),
        hour_to_label(F.col("earliest")).alias("first_date"),
        hour_to_label(F.col("latest")).alias("last_date"),
    )
