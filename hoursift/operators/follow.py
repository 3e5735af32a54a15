"""Expand search hits to related records: traces, neighbours and reply chains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoursift.functions.logic import is_true
from hoursift.operators.collection import Collection
from hoursift.operators.ordering import number_rows
from hoursift.plans.query import Query
from hoursift.sources.scratch import StagedTable, stage_lookup_table, stage_table


def expand_to_groups(collection: Collection, query: Query, group_col: str) -> DataFrame:
    """Return the query hits and all records that share a ``group_col`` value with a hit.

    Each record appears once, with an ``is_hit`` flag. A null group matches no other record, so
    those rows bypass the join, where they would all be shuffled to a single task.
    """
    grouped = collection.where(F.col(group_col).isNotNull())
    hit_groups = stage_lookup_table(
        grouped.matching(query).rows.select(group_col).distinct(), "hit-groups"
    )
    members = collection.with_rows(
        grouped.rows.join(hit_groups, group_col, "left_semi")
    )
    is_hit = is_true(query.matches(collection.doc)).alias("is_hit")
    record_cols = collection.doc.record_columns()
    grouped_records = members.analyzed(*query.fields()).rows.select(
        *record_cols, is_hit
    )
    ungrouped_hits = collection.where(F.col(group_col).isNull()).search(query)
    return grouped_records.union(ungrouped_hits.withColumn("is_hit", F.lit(True)))


def with_neighbours(
    collection: Collection,
    query: Query,
    key_col: str,
    group_expr: Column,
    max_distance: int = 3,
) -> DataFrame:
    """Return the records within ``max_distance`` rows of each hit, with ``hit_id`` and ``distance``.

    Records in each group are ordered by timestamp, then by key, and rows with the same key are
    treated as duplicates. A hit with a null group is paired only with itself. Only keys are sorted,
    using range partitioning to split large groups, and only the records around hits are fetched.
    """
    group_key = group_expr.alias("_owner")
    distinct_keys = collection.rows.select(key_col, group_key, "timestamp").distinct()
    numbered = number_rows(distinct_keys, ["_owner"], ["timestamp", key_col], "_number")
    hits = stage_lookup_table(
        collection.matching(query).rows.select(key_col).distinct(), "hits"
    )

    max_offset = F.when(F.col("_owner").isNull(), 0).otherwise(max_distance)
    hit_offsets = numbered.join(hits, key_col).select(
        F.col(key_col).alias("hit_id"),
        "_owner",
        "_number",
        F.explode(F.sequence(-max_offset, max_offset)).alias("distance"),
    )
    join_key = F.struct(
        "_owner", (F.col("_number") + F.col("distance")).alias("_number")
    )
    targets = stage_lookup_table(
        hit_offsets.select("hit_id", "distance", join_key.alias("_spot")), "spots"
    )
    positions = numbered.select(key_col, F.struct("_owner", "_number").alias("_spot"))
    pairs = stage_table(positions.join(targets, "_spot").drop("_spot"), "neighbours")
    records = pairs.prefilter(collection.records(), key_col).dropDuplicates([key_col])
    return records.join(pairs.for_lookup(), key_col).select(
        "hit_id", "distance", *records.columns
    )


def follow_replies(
    collection: Collection, query: Query, key_col: str, parent_col: str
) -> DataFrame:
    """Return the query hits and all their direct and indirect replies.

    Each key appears once, with its ``depth`` below the nearest hit and that hit's ``hit_id``. Ties
    go to the lowest ``hit_id``. A key may have multiple rows and parents, and the graph may contain
    cycles.

    This is a breadth-first search with pointer doubling: once all depths below ``n`` are known,
    links spanning exactly ``n`` replies yield all depths below ``2n``, so a chain of a million
    replies takes twenty iterations. The stride is not doubled if that would increase the link count.
    """
    # Each state row holds either a link from a node to an ancestor, or a node's nearest hit.
    node = F.col(key_col).alias("node")
    self_hit = F.struct(F.lit(0).alias("depth"), F.col(key_col).alias("hit_id")).alias(
        "nearest"
    )
    hits = collection.matching(query).rows.select(node, self_hit).dropna()
    links = collection.rows.select(node, F.col(parent_col).alias("ancestor")).dropna()
    state = _stage_traversal_state(links.unionByName(hits, allowMissingColumns=True))
    has_multiple_parents = (
        not _links(state).groupBy("node").count().where("count > 1").isEmpty()
    )

    visited, stride = _found(state), 1
    while state.count:
        links = _links(state)
        if has_multiple_parents or stride == 1:
            links = links.join(_found(state), "node", "left_anti")
        if has_multiple_parents and _doubling_increases_links(links):
            state = _stage_traversal_state(
                _propagate_hits(links, visited, stride).unionByName(links)
            )
        else:
            state = _stage_traversal_state(
                _propagate_hits(links, visited.unionByName(links), stride)
            )
            stride *= 2
        visited = visited.union(_found(state))
    return visited.select(
        F.col("node").alias(key_col), "nearest.hit_id", "nearest.depth"
    )


def _stage_traversal_state(df: DataFrame) -> StagedTable:
    """Stage the distinct links and each node's nearest hit, counting only the nearest-hit rows."""
    merged = df.groupBy("node", "ancestor").agg(F.min("nearest").alias("nearest"))
    return stage_table(
        merged, "reply-step", weight=F.col("nearest").isNotNull().cast("int")
    )


def _links(state: StagedTable) -> DataFrame:
    return state.rows.where(F.col("ancestor").isNotNull())


def _found(state: StagedTable) -> DataFrame:
    return state.rows.where(F.col("ancestor").isNull())


def _propagate_hits(links: DataFrame, node_state: DataFrame, stride: int) -> DataFrame:
    """Propagate each ancestor's state (nearest hit or further links) to the nodes linked to it.

    Both join sides are plain shuffles, so adaptive query execution can split skewed partitions
    caused by an ancestor with many replies.
    """
    ancestor_state = node_state.withColumnRenamed("node", "via")
    joined = links.select("node", F.col("ancestor").alias("via")).join(
        ancestor_state, "via"
    )
    propagated_hit = F.col("nearest").withField(
        "depth", F.col("nearest.depth") + stride
    )
    return joined.select("node", "ancestor", propagated_hit.alias("nearest"))


def _doubling_increases_links(links: DataFrame) -> bool:
    """Return whether two-hop paths outnumber links, using only node degrees."""
    endpoints = links.select(
        F.posexplode(F.array("node", "ancestor")).alias("arrives", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.sum("arrives").cast("double").alias("arriving"),
        F.sum(1 - F.col("arrives")).alias("leaving"),
    )
    path_count = F.sum(F.col("arriving") * F.col("leaving"))
    return bool(degrees.agg(path_count > F.sum("leaving")).first()[0])
