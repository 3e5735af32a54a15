"""Cluster near-duplicate documents using BagMinHash LSH banding and exact multiset overlap.

Each distinct text is a node, and nodes that share a bucket in any band are candidates. Bucket size
is not capped, and candidate pairs are never materialized as rows. Instead, they are compared in
tiles of bounded size, each of which emits at most one edge per node:

1. Each node is compared within one tile (its home tile), which includes its anchor: the node with
   the smallest ID that shares a bucket with it. This takes linear work and resolves nearly all
   candidates, including most of any large group of near-duplicates.
2. Buckets that still span multiple clusters are compared exhaustively, except within their largest
   cluster. When that would need many tiles, e.g. for a widely quoted passage, nodes with too many
   unique shingles to match anything are pruned first.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoursift.llm.arrays import mix64, run_offsets, split_batches
from hoursift.llm.bagminhash import (
    band_hashes,
    build_shingle_bags,
    signatures,
    pairwise_weighted_jaccard,
)
from hoursift.llm.documents import (
    KEY,
    key_columns,
    only,
    document_join_condition,
    text_or_empty,
    without,
)
from hoursift.operators.components import connected_components
from hoursift.sources.scratch import stage_table

_FALSE_NEGATIVE_RATE = 1e-5
_ROUNDING_TOLERANCE = 1e-12
# A text occupies one node slot in a block per this many shingles, rounded up.
_SHINGLES_PER_NODE = 1024
_FEW_BLOCKS = 3


@dataclass(frozen=True)
class NearDuplicates:
    """Match texts whose bags of ``width``-word shingles reach a Jaccard similarity ``threshold``.

    Words are split on whitespace and lowercased. A text shorter than one shingle matches only texts
    with the same words, so all null, empty and blank texts form one cluster. Bands are as long as
    possible while keeping the false negative rate at the threshold to at most 1 in 100,000.
    ``block_nodes`` bounds the work per task and does not affect the result.
    """

    threshold: float = 0.8
    width: int = 5
    signature_length: int = 160
    block_nodes: int = 256

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or min(self.width, self.block_nodes) < 1:
            raise ValueError(
                "threshold must be in (0, 1], and width and block_nodes positive"
            )
        if not self.band_length:
            raise ValueError("so low a threshold needs a longer signature")

    @property
    def band_length(self) -> int:
        """The number of signature values in a band."""
        signature_length = self.signature_length
        valid_lengths = (
            length
            for length in range(1, signature_length + 1)
            if (1 - self.threshold**length) ** (signature_length // length)
            <= _FALSE_NEGATIVE_RATE
        )
        return max(valid_lengths, default=0)

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return each document's key with its ``class_id``, ``class_size`` and ``is_first`` flag.

        A cluster (class) is a connected component of the match graph. Its first document is the one
        with the smallest ID, with nulls first, and that ID becomes the ``class_id``.
        """
        hashed_docs = stage_table(self._signed(docs), "signatures").rows
        distinct_nodes = stage_table(
            hashed_docs.groupBy("content").agg(F.min("node").alias("node")), "nodes"
        ).rows
        bucket_members = _find_shared_buckets(
            hashed_docs.join(distinct_nodes, "node", "left_semi")
        )

        anchors = bucket_members.groupBy("node").agg(F.min("anchor").alias("anchor"))
        nodes = _stage_large_table(
            anchors.join(hashed_docs.select("node", "room", *KEY), "node"), "candidates"
        )
        candidate_docs = docs.join(nodes, document_join_condition(docs, nodes))
        candidate_docs = candidate_docs.select(
            nodes["node"], text_or_empty().alias("text")
        )
        texts = _stage_large_table(
            candidate_docs.dropDuplicates(["node"]), "candidate-texts"
        )

        nodes, tiles = self._home_tiles(nodes)
        components = connected_components(self._links(tiles, texts))
        groups = self._without_loners(
            _find_unresolved_nodes(bucket_members, _with_component(nodes, components)),
            texts,
        )
        components = connected_components(
            self._links(self._all_tiles(groups), texts).union(components)
        )

        text_clusters = stage_table(
            _with_component(distinct_nodes, components).drop("node"), "text-classes"
        ).rows
        doc_clusters = stage_table(
            hashed_docs.join(text_clusters, "content").select(*KEY, "class"), "classes"
        ).rows
        representatives = doc_clusters.groupBy("class").agg(
            F.min(F.struct(*KEY)).alias("first"), F.count("*").alias("class_size")
        )
        is_first = (F.struct(*KEY) == F.col("first")).alias("is_first")
        joined = doc_clusters.join(
            stage_table(representatives, "first-documents").rows, "class"
        )
        return joined.select(
            *KEY, F.col("first.doc_id").alias("class_id"), "class_size", is_first
        )

    def drop(self, docs: DataFrame) -> DataFrame:
        """Keep one copy of each cluster's first document, even if that row is duplicated."""
        key_counts = (
            self.classes(docs).where("class_size > 1").groupBy(*KEY, "is_first").count()
        )
        duplicate_keys = _stage_large_table(
            key_counts.where("NOT is_first OR count > 1"), "surplus"
        )
        unique_docs = without(docs, duplicate_keys)
        repeated_first_keys = duplicate_keys.where("is_first")
        if repeated_first_keys.isEmpty():
            return unique_docs
        deduplicated = (
            only(docs, repeated_first_keys)
            .groupBy(*key_columns())
            .agg(F.first(F.struct("*")).alias("row"))
        )
        return unique_docs.union(deduplicated.select("row.*"))

    def _signed(self, docs: DataFrame) -> DataFrame:
        """Return each row's key, content digest, block slots (``room``), buckets and node ID."""
        width = self.width
        signature_length = self.signature_length
        band_length = self.band_length

        def compute_buckets(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                bags = build_shingle_bags(batch["text"], width)
                bands = band_hashes(signatures(bags, signature_length), band_length)
                offsets = np.arange(0, bands.size + 1, bands.shape[1])
                yield (
                    batch.drop_columns("text")
                    .append_column(
                        "room", pa.array(-(-bags.sizes // _SHINGLES_PER_NODE))
                    )
                    .append_column(
                        "buckets", pa.ListArray.from_arrays(offsets, bands.ravel())
                    )
                )

        content_digest = F.unhex(
            F.substring(F.sha2(text_or_empty(), 256), 1, 32)
        ).alias("content")
        texts = docs.select(
            *key_columns(), content_digest, text_or_empty().alias("text")
        )
        new_columns = {
            "room": F.lit(None).cast("long"),
            "buckets": F.lit(None).cast("array<long>"),
        }
        hashed_docs = texts.mapInArrow(
            compute_buckets, texts.drop("text").withColumns(new_columns).schema
        )
        return hashed_docs.withColumn("node", F.monotonically_increasing_id())

    def _blocks(self, n_slots: Column) -> Column:
        return F.ceil(n_slots / self.block_nodes).cast("int")

    def _home_tiles(self, nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the nodes with their ``home`` tile, and each tile's members, anchor included."""
        block_counts = nodes.groupBy("anchor").agg(
            self._blocks(F.sum("room")).alias("blocks")
        )
        home_tile = F.struct(
            "anchor", F.pmod(F.hash("node"), "blocks").alias("block")
        ).alias("home")
        assignments = nodes.join(
            stage_table(block_counts, "blocks").rows, "anchor"
        ).select("node", "room", home_tile)
        assignments = stage_table(assignments, "homes").rows
        tile_member = F.explode(F.array("node", "home.anchor")).alias("node")
        tiles = assignments.select(F.col("home").alias("tile"), tile_member).distinct()
        return assignments, tiles.withColumn("class", F.col("node"))

    def _shapes(self, groups: DataFrame) -> DataFrame:
        """Return each group's ``largest`` cluster and block counts.

        ``core`` is the number of blocks for the largest cluster, and ``rest`` for all the others.
        """
        cluster_sizes = groups.groupBy("anchor", "class").agg(
            F.sum("room").alias("room")
        )
        return cluster_sizes.groupBy("anchor").agg(
            F.max_by("class", "room").alias("largest"),
            self._blocks(F.max("room")).alias("core"),
            self._blocks(F.sum("room") - F.max("room")).alias("rest"),
        )

    def _all_tiles(self, groups: DataFrame) -> DataFrame:
        """Build tiles covering every node pair in a group, except pairs within its largest cluster.

        The other clusters fill the first ``rest`` blocks. Each tile pairs one of those blocks with
        a later block.
        """
        shapes = stage_table(
            self._shapes(groups).where("rest > 0"), "group-shapes"
        ).rows
        in_largest = F.col("class") == F.col("largest")
        n_rest_blocks = F.col("rest")
        node_hash = F.hash("node")
        block_id = F.when(
            in_largest, n_rest_blocks + F.pmod(node_hash, "core")
        ).otherwise(F.pmod(node_hash, n_rest_blocks))
        n_candidate_blocks = F.when(in_largest, n_rest_blocks).otherwise(
            n_rest_blocks + F.col("core")
        )
        tile = F.struct(
            "anchor", F.least(block_id, "other"), F.greatest(block_id, "other")
        ).alias("tile")
        return (
            groups.join(shapes, "anchor")
            .withColumn(
                "other", F.explode(F.sequence(F.lit(0), n_candidate_blocks - 1))
            )
            .where(F.col("other") != block_id)
            .select(tile, "node", "class")
        )

    def _links(self, tiles: DataFrame, texts: DataFrame) -> DataFrame:
        """Return edges from each cluster to the smallest cluster ID it connects to in a tile."""
        width, threshold = self.width, self.threshold

        def verify_candidates(tile: pa.Table) -> pa.Table:
            cluster_ids = tile["class"].to_numpy()
            similarity = pairwise_weighted_jaccard(
                build_shingle_bags(tile["text"].combine_chunks(), width)
            )
            adjacency = (similarity >= threshold - _ROUNDING_TOLERANCE) | (
                cluster_ids[:, None] == cluster_ids
            )
            labels, prev_labels = cluster_ids, None
            while not np.array_equal(labels, prev_labels):
                prev_labels = labels
                labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
            is_merged = labels != cluster_ids
            return pa.table(
                {"node": cluster_ids[is_merged], "least": labels[is_merged]}
            )

        tile_texts = tiles.join(texts, "node").select("tile", "class", "text")
        return tile_texts.groupBy("tile").applyInArrow(
            verify_candidates, "node long, least long"
        )

    def _without_loners(self, groups: DataFrame, texts: DataFrame) -> DataFrame:
        """Prune nodes in large groups that share too few shingles with the rest of their group.

        Shingles unique to one bag cannot contribute to an overlap, so no matches are lost.
        """
        large_groups = self._shapes(groups).where(F.col("rest") > _FEW_BLOCKS)
        large_groups = stage_table(
            large_groups, "crowded-groups", weight=F.col("core") + F.col("rest")
        )
        if not large_groups.count:
            return groups
        member_texts = groups.join(large_groups.rows, "anchor", "left_semi").join(
            texts, "node"
        )
        unique_fractions = _unique_shingle_fractions(
            member_texts, self.width, parts=large_groups.count
        )
        unmatchable_members = unique_fractions.where(
            F.col("share") > 1 - self.threshold + 1e-6
        )
        return stage_table(
            groups.join(unmatchable_members, "member", "left_anti"), "groups"
        ).rows


def _stage_large_table(df: DataFrame, purpose: str) -> DataFrame:
    """Stage a table that grows with the corpus, hinting a sort-merge join regardless of size."""
    return stage_table(df, purpose).rows.hint("merge")


def _find_shared_buckets(hashed_docs: DataFrame) -> DataFrame:
    """Return each ``node`` of every multi-node ``bucket``, with the smallest ID as ``anchor``."""
    node_buckets = hashed_docs.select("node", F.explode("buckets").alias("bucket"))
    bucket_stats = node_buckets.groupBy("bucket").agg(
        F.min("node").alias("anchor"), F.count("*").alias("nodes")
    )
    shared_buckets = _stage_large_table(
        bucket_stats.where("nodes > 1").drop("nodes"), "shared-buckets"
    )
    return stage_table(
        node_buckets.join(shared_buckets, "bucket"), "bucket-members"
    ).rows


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    joined = nodes.join(components, "node", "left")
    return joined.withColumn("class", F.coalesce("least", "node")).drop("least")


def _find_unresolved_nodes(bucket_members: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the nodes of buckets that span both multiple clusters and multiple home tiles.

    Buckets from any band with the same minimum cluster ID are merged into one group under that
    ``anchor``, since they contain mostly the same nodes. Each row gets a unique ``member`` ID.
    """
    bucket_nodes = bucket_members.drop("anchor").join(nodes, "node")
    bucket_stats = bucket_nodes.groupBy("bucket").agg(
        F.min("class").alias("anchor"),
        (F.min("class") != F.max("class")).alias("spans_classes"),
        (F.min("home") != F.max("home")).alias("spans_tiles"),
    )
    unresolved_buckets = stage_table(
        bucket_stats.where("spans_classes AND spans_tiles"), "unsettled-buckets"
    ).rows
    groups = (
        bucket_nodes.join(unresolved_buckets, "bucket")
        .select("anchor", "node", "class", "room")
        .distinct()
    )
    return stage_table(
        groups.withColumn("member", F.monotonically_increasing_id()), "groups"
    ).rows


def _unique_shingle_fractions(
    member_texts: DataFrame, width: int, parts: int
) -> DataFrame:
    """Return the fraction (``share``) of each ``member``'s shingles unique to it in its group."""

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            bags = build_shingle_bags(batch["text"], width)
            bag_ids, occurrence_hashes = bags.occurrences()
            salted_hashes = (
                occurrence_hashes
                + mix64(batch["anchor"].to_numpy().view(np.uint64))[bag_ids]
            )
            keys, first_indices, counts = np.unique(
                salted_hashes, return_index=True, return_counts=True
            )
            bag_ids = bag_ids[first_indices]
            partition_ids = ((keys >> 32) * parts >> 32).view(np.int64)
            offsets = run_offsets(partition_ids)
            # A shingle shared within the batch is shuffled only once, with a weight of zero.
            columns = {
                "keys": keys.view(np.int64),
                "member": batch["member"].to_numpy()[bag_ids],
                "share": (counts == 1) / bags.sizes[bag_ids],
            }
            columns = {
                name: pa.ListArray.from_arrays(offsets, values)
                for name, values in columns.items()
            }
            yield pa.record_batch({"part": partition_ids[offsets[:-1]], **columns})

    def sum_unique_fractions(partition: pa.Table) -> pa.Table:
        keys, member_ids, fractions = (
            partition[name].combine_chunks().flatten().to_numpy()
            for name in ("keys", "member", "share")
        )
        _, first_indices, counts = np.unique(
            keys, return_index=True, return_counts=True
        )
        unique_indices = first_indices[counts == 1]
        members, inverse = np.unique(member_ids[unique_indices], return_inverse=True)
        return pa.table(
            {
                "member": members,
                "share": np.bincount(inverse, fractions[unique_indices]).astype(float),
            }
        )

    schema = "part long, keys array<long>, member array<long>, share array<double>"
    partitioned_shingles = member_texts.select("anchor", "member", "text").mapInArrow(
        partition_shingles, schema
    )
    partial_fractions = partitioned_shingles.groupBy("part").applyInArrow(
        sum_unique_fractions, "member long, share double"
    )
    return partial_fractions.groupBy("member").agg(F.sum("share").alias("share"))
