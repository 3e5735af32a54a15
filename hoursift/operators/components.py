"""Connected components of a graph, using star contraction (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoursift.sources.scratch import stage_lookup_table, stage_table


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` to the minimum node in its connected component (``least``).

    ``edge_list`` holds undirected edges as two non-null columns of the same type. The minimum node
    of a component has no output row. The number of iterations is logarithmic in the longest path.
    High-degree nodes are only aggregated or looked up, so their edges are never collected in one task.
    """
    high, low = F.col("high"), F.col("low")
    oriented_df = edge_list.select(
        F.greatest(*edge_list.columns), F.least(*edge_list.columns)
    ).toDF("high", "low")
    edges = stage_table(oriented_df.where(high != low).distinct(), "links").rows
    while not _is_star_forest(edges):
        # Large-star: replace each edge's low endpoint with its smallest lower neighbour, if any.
        large_star_df = edges.join(_min_neighbours(edges, "low"), "low", "left")
        edges = stage_table(
            large_star_df.select("high", F.coalesce("lowest", "low").alias("low")),
            "links",
        ).rows
        # Small-star: connect each node and all its lower neighbours to the smallest of them.
        neighbours_df = edges.join(_min_neighbours(edges, "high"), "high")
        small_star_df = neighbours_df.select(
            F.when(low == F.col("lowest"), high).otherwise(low), "lowest"
        )
        edges = stage_table(small_star_df.toDF("high", "low").distinct(), "links").rows
    return edges.toDF("node", "least")


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return stage_lookup_table(
        edges.groupBy("high").agg(F.min("low")).toDF(join_key, "lowest"),
        "lowest-neighbours",
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    endpoints_df = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("points"), F.count("*").alias("edges")
    )
    return degrees_df.where("points = 1 AND edges > 1").isEmpty()
