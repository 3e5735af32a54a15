"""Synonym expansion from a curated table of unordered (``term``, ``equivalent``) pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoursift.functions.logic import fingerprint
from hoursift.operators.collection import Collection
from hoursift.operators.components import connected_components
from hoursift.operators.term_lists import FOUND, with_found_terms
from hoursift.sources.scratch import stage_lookup_table, stage_table


def direct_synonyms(pairs: DataFrame, word: str) -> DataFrame:
    """Return ``word`` and its direct synonyms in a ``term`` column."""
    matching_pairs = pairs.where(
        (F.col("term") == word) | (F.col("equivalent") == word)
    )
    terms = matching_pairs.select(
        F.explode(F.array("term", "equivalent")).alias("term")
    )
    return (
        terms.union(pairs.sparkSession.range(1).select(F.lit(word))).dropna().distinct()
    )


def synonym_groups(pairs: DataFrame) -> DataFrame:
    """Map each ``term`` to ``group_term``, the smallest term in its connected component.

    Pairs containing a null are ignored.
    """
    edges = pairs.select("term", "equivalent").dropna()
    terms = edges.select(
        F.explode(F.array("term", "equivalent")).alias("term")
    ).distinct()
    grouped = terms.join(
        connected_components(edges).toDF("term", "group_term"), "term", "left"
    )
    return grouped.select("term", F.coalesce("group_term", "term").alias("group_term"))


def group_hits(collection: Collection, field: str, pairs: DataFrame) -> DataFrame:
    """Count each term's hits with and without synonym expansion.

    Returns ``term``, ``group_term``, ``group_size``, ``own_hits`` (documents containing the term)
    and ``group_hits`` (documents containing any term in its group).
    """
    staged = stage_table(synonym_groups(pairs), "synonym-groups")
    groups = staged.rows
    matched_docs = with_found_terms(collection, field, groups).rows.where(
        F.size(FOUND) > 0
    )
    # Pre-aggregate documents with the same set of matched terms; most match only one or two.
    term_sets = matched_docs.groupBy(
        F.sort_array(F.array_distinct(FOUND)).alias("held")
    ).count()
    grouping_keys = F.array(
        F.struct(F.col("term").alias("name"), F.lit(True).alias("own")),
        F.struct(F.col("group_term").alias("name"), F.lit(False).alias("own")),
    )
    hits = (
        term_sets.select(fingerprint("held").alias("kind"), "count", "held")
        .withColumn("term", F.explode("held"))
        .join(staged.for_lookup(), "term")
        .select("kind", "count", F.inline(grouping_keys))
        .distinct()
    )
    members = groups.select(F.inline(grouping_keys), F.lit(1).alias("member"))
    totals = stage_lookup_table(
        hits.unionByName(members, allowMissingColumns=True)
        .groupBy("name", "own")
        .agg(
            F.coalesce(F.sum("count"), F.lit(0)).alias("hits"),
            F.count("member").alias("size"),
        ),
        "synonym-hits",
    )
    term_totals = totals.where("own").select("name", "hits").toDF("term", "own_hits")
    group_totals = totals.where("NOT own").select("name", "size", "hits")
    return (
        groups.join(term_totals, "term")
        .join(group_totals.toDF("group_term", "group_size", "group_hits"), "group_term")
        .select("term", "group_term", "group_size", "own_hits", "group_hits")
    )
