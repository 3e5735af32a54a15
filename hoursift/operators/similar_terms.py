"""Distributional similarity between the terms of a corpus.

A term's profile is a sparse vector of the context words that co-occur with it far more often than
expected by chance, weighted by pointwise mutual information (PMI; Levy and Goldberg, 2014). Terms
are compared by the cosine similarity of their profiles. This finds synonyms and spelling variants,
but also topically related words, so the proposals need manual review.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial, reduce

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoursift.functions import neighbours, profile_blocks
from hoursift.operators.ordering import top_per_group
from hoursift.operators.ranking import SCORE_DECIMALS, ranking_order
from hoursift.sources.layout import task_count
from hoursift.sources.scratch import (
    stage_lookup_table,
    cleanup_shuffle_files,
    stage_table,
)

# Maximum number of profiles per block. A task compares two blocks at a time.
_TERMS_PER_BLOCK = 2000
_WEIGHTS_PER_TASK = 500_000
_NEIGHBOURS_PER_TASK = 6_000_000
_NEIGHBOURS_PER_TURN = 100_000_000

# Pickle these modules by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(neighbours)
cloudpickle.register_pickle_by_value(profile_blocks)


@dataclass(frozen=True)
class CooccurrenceConfig:
    """Co-occurrence thresholds and smoothing for term profiles.

    A term must occur at least ``min_count`` times. A context must occur within ``window`` tokens of
    the term at least ``min_together`` times, and two terms must share at least ``min_shared``
    contexts. Profiles are normalised as if they had ``unseen_contexts`` additional contexts, so
    that two terms with only the same three contexts do not score as identical.
    """

    window: int = 3
    min_count: int = 10
    min_together: int = 3
    min_shared: int = 3
    unseen_contexts: float = 5


def propose_synonyms(
    texts: DataFrame,
    evidence: CooccurrenceConfig = CooccurrenceConfig(),
    min_similarity: float = 0.2,
    count: int = 5,
) -> DataFrame:
    """Return the ``count`` most similar terms for each term in the ``tokens`` column.

    The result has ``term``, ``synonym_rank``, ``synonym``, ``similarity`` and ``shared_contexts``,
    and is identical to a brute-force pairwise comparison of the full profiles.
    """
    profiles = usage_profiles(texts, evidence)
    pairs = _symmetrise_pairs(
        find_similar_pairs(profiles, min_similarity, evidence.min_shared, count)
    )
    order = ranking_order("similarity", "synonym")
    top_synonyms = top_per_group(pairs, ["term"], order, count, "synonym_rank")
    return top_synonyms.select(
        "term", "synonym_rank", "synonym", "similarity", "shared_contexts"
    )


def usage_profiles(
    texts: DataFrame, evidence: CooccurrenceConfig = CooccurrenceConfig()
) -> DataFrame:
    """Return the normalised PMI ``weight`` for each ``term`` and significant ``context``."""
    counts = _count_cooccurrences(texts, evidence)
    is_unigram = F.col("term").isNotNull()
    total_tokens = counts.where(is_unigram).select(F.sum("count")).scalar()
    frequencies = stage_lookup_table(
        counts.where(is_unigram).select("one", "term", "count"), "term-frequencies"
    )
    pair_counts = counts.where(~is_unigram).select("one", "other", "count")
    observed, weight = F.col("count"), F.col("weight")
    expected = (
        2.0
        * evidence.window
        * F.col("term_count")
        * F.col("context_count")
        / total_tokens
    )
    term_window = Window.partitionBy("term")
    num_contexts = F.count("*").over(term_window) + evidence.unseen_contexts
    return (
        pair_counts.union(pair_counts.select("other", "one", "count"))
        .join(frequencies.toDF("one", "term", "term_count"), "one")
        .join(frequencies.toDF("other", "context", "context_count"), "other")
        # PMI overrates chance pairs of rare words, so discount each count by its sampling noise.
        .select(
            "term",
            "context",
            F.log((observed - 1.5 * F.sqrt(observed)) / expected).alias("weight"),
        )
        .where(weight > 0)
        .withColumn(
            "weight", weight / F.sqrt(F.avg(weight**2).over(term_window) * num_contexts)
        )
    )


def find_similar_pairs(
    profiles: DataFrame,
    min_similarity: float,
    min_shared: int = 1,
    top_k: int | None = None,
) -> DataFrame:
    """Return the term pairs that meet the shared-context and dot-product thresholds.

    In each pair, ``term`` precedes ``synonym``. If ``top_k`` is set, a pair may be pruned when both
    of its terms have that many better matches.

    Profiles are staged in blocks, and tasks read and multiply each pair of blocks. All term pairs
    are compared, but a task holds the products of only two blocks, and these are never shuffled.
    """
    blocks = _blocks(profiles, min_shared)
    other_blocks = blocks.toDF("other").hint("shuffle_replicate_nl")
    join_condition = F.col("block.terms")[0] <= F.col("other.terms")[0]
    criteria = profile_blocks.PairCriteria(
        min_similarity, max(min_shared, 1), top_k, SCORE_DECIMALS
    )
    compare = partial(profile_blocks.compare, wanted=criteria)
    return blocks.join(other_blocks, join_condition).mapInArrow(
        compare, profile_blocks.PAIRS_SCHEMA
    )


def _blocks(profiles: DataFrame, min_contexts: int) -> DataFrame:
    """Pack complete profiles into one ``block`` per row.

    Terms are clustered by their most frequent context, so that most blocks have little overlap.
    """
    weights = stage_table(profiles, "profiles")
    context_counts = stage_lookup_table(
        weights.rows.groupBy("context").agg(F.count("*").alias("holders")), "contexts"
    )
    entry = F.struct(
        F.xxhash64("context").alias("context"), F.col("weight").cast("double")
    )
    sort_keys = "commonest", F.size("entries"), "term"
    packed = (
        weights.rows.join(context_counts, "context")
        .groupBy("term")
        .agg(
            F.collect_list(entry).alias("entries"),
            F.max(F.struct("holders", "context")).alias("commonest"),
        )
        .where(F.col("term").isNotNull() & (F.size("entries") >= min_contexts))
        .repartitionByRange(
            task_count(profiles, weights.count, _WEIGHTS_PER_TASK), *sort_keys
        )
        .sortWithinPartitions(*sort_keys)
        .select("term", "entries")
        .mapInArrow(
            partial(profile_blocks.pack, most_terms=_TERMS_PER_BLOCK),
            profile_blocks.BLOCK_SCHEMA,
        )
    )
    return stage_table(
        packed.select(F.struct("*").alias("block")), "profile-blocks"
    ).rows


def _symmetrise_pairs(pairs: DataFrame) -> DataFrame:
    swapped = F.struct(F.col("synonym").alias("term"), F.col("term").alias("synonym"))
    other_cols = pairs.drop("term", "synonym").columns
    return pairs.select(
        F.inline(F.array(F.struct("term", "synonym"), swapped)), *other_cols
    )


def _count_cooccurrences(texts: DataFrame, evidence: CooccurrenceConfig) -> DataFrame:
    """Count co-occurrences for each pair of term hashes, ``one`` and ``other``.

    Each term is also paired with itself once per occurrence. Only that row has a non-null ``term``.
    """
    words = F.array_join("tokens", neighbours.SEPARATOR).alias("words")
    joined = texts.select(words, F.size("tokens").alias("size")).where(
        F.col("size") > 0
    )
    # Deduplicate texts so that copies do not inflate the counts.
    distinct_texts = stage_table(joined.distinct(), "distinct-texts", F.col("size"))
    num_pairs = distinct_texts.count * evidence.window
    # Count a large corpus in multiple passes, each shuffling roughly the size of the texts.
    num_passes = max(
        min(math.ceil(num_pairs / _NEIGHBOURS_PER_TURN), evidence.window), 1
    )
    exploded_counts = F.inline(F.arrays_zip("others", "counts")).alias("other", "count")
    term = F.when(F.col("one") == F.col("other"), F.col("word")).alias("term")
    threshold = F.nvl2("term", F.lit(evidence.min_count), F.lit(evidence.min_together))

    def run_pass(pass_index: int) -> DataFrame:
        if num_passes > 1:
            cleanup_shuffle_files(texts.sparkSession)
        count_fn = partial(
            neighbours.count, window=evidence.window, turn=pass_index, turns=num_passes
        )
        counts = (
            distinct_texts.rows.mapInArrow(count_fn, neighbours.COOCCURRENCE_SCHEMA)
            .repartition(
                task_count(texts, num_pairs // num_passes, _NEIGHBOURS_PER_TASK), "one"
            )
            .select("one", "word", exploded_counts)
            .groupBy("one", "other", term)
            .agg(F.sum("count").alias("count"))
        )
        return stage_table(counts.where(F.col("count") >= threshold), "neighbours").rows

    return reduce(DataFrame.union, map(run_pass, range(num_passes)))
