"""Resample sources to target word counts using entropy balancing (Hainmueller, 2012).

Among the sampling rates that meet every source's target, those closest in relative entropy to a
uniform rate of 1 are exponential tilts, with one multiplier per source. The multipliers minimise a
convex dual that is separable by source, so Spark aggregates the corpus into one document-size
histogram per source and runs the Newton iterations in parallel on the executors. A histogram's
length is bounded by the longest document, regardless of the source's row count.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoursift.llm.documents import (
    KEY,
    key_columns,
    document_join_condition,
    text_or_empty,
)
from hoursift.operators.ordering import number_rows
from hoursift.sources.scratch import stage_table

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_TOLERANCE = 1e-10
_MAX_ITERATIONS = 200


def document_sizes(docs: DataFrame) -> DataFrame:
    """Return each document's key, ``source`` and ``size`` in words, scanning the text once."""
    size = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    )
    return stage_table(
        docs.select(*key_columns(), "source", size), "document-sizes"
    ).rows


def assign_cyclic_weights(sizes: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign weights to sources round-robin, in code point order with nulls last."""
    sources = sizes.select("source").distinct()
    ranked = number_rows(sources, [], [F.asc_nulls_last("source")], "rank")
    weight = F.lit(list(map(float, weight_cycle)))[
        ((F.col("rank") - 1) % len(weight_cycle)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, fraction: float = 1.0, max_copies: int = 2
) -> DataFrame:
    """Return each ``source`` with its ``source_size`` and ``target`` word count.

    The given ``fraction`` of all words is allocated across sources by weight. ``weights`` has one
    row per source, with ``source`` and ``weight`` columns. Null is a valid source, and a source
    without a weight gets a target of zero. Targets are capped at ``max_copies`` times the source
    size, and the excess is redistributed by weight to sources with remaining capacity.
    """
    weight = F.coalesce(F.col("weight").cast("double"), F.lit(0.0))
    totals = sizes.groupBy(_source_join_key()).agg(F.sum("size").alias("source_size"))
    joined = totals.join(weights.select(_source_join_key(), "weight"), "of", "left")
    sources = stage_table(joined.withColumn("weight", weight), "source-sizes").rows
    capacity = F.col("source_size") * float(max_copies)

    # Water-filling: raise the words per unit of weight until no more sources reach capacity.
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = capacity <= F.col("weight") * words_per_weight
        remaining_words = F.sum(
            F.col("source_size") * fraction - F.when(is_capped, capacity).otherwise(0)
        )
        uncapped_weight = F.sum(F.when(~is_capped, F.col("weight")))
        n_capped, next_words_per_weight = sources.agg(
            F.count_if(is_capped), F.try_divide(remaining_words, uncapped_weight)
        ).first()
        if n_capped == prev_n_capped or next_words_per_weight is None:
            break
        words_per_weight = max(words_per_weight, next_words_per_weight)
        prev_n_capped = n_capped
    target = F.least(F.col("weight") * words_per_weight, capacity).alias("target")
    return sources.select("of.source", "source_size", target)


def plan_mix(
    sizes: DataFrame,
    targets: DataFrame,
    max_copies: int = 2,
    tilt: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Join ``sizes`` to ``targets`` and add a sampling ``rate`` and integer number of ``copies``.

    The rate is ``exp(multiplier * size ** tilt)``, capped at ``max_copies``. A tilt of 1 weights
    documents equally in the entropy, so long documents absorb most of the adjustment and few
    documents change. A tilt of 0 weights words equally and preserves each source's length
    distribution.

    Documents with no words get one copy. Among documents with the same source and size, a hash of
    ``seed`` and the document key determines which are rounded up, so the plan is reproducible.
    """
    keyed_sizes = sizes.withColumn("of", _source_join_key())
    keyed_targets = targets.select(_source_join_key(), "source_size", "target")
    histogram = (
        keyed_sizes.groupBy("of", "size")
        .agg(F.count("*").alias("documents"))
        .join(keyed_targets, "of")
    )

    def balance_source(source_histogram: pd.DataFrame) -> pd.DataFrame:
        source_histogram = source_histogram.sort_values("size", ascending=False)
        doc_sizes = source_histogram["size"].to_numpy(float)
        doc_counts = source_histogram["documents"].to_numpy(float)
        rates = solve_sampling_rates(
            doc_sizes, doc_counts, source_histogram["target"].iloc[0], max_copies, tilt
        )
        return source_histogram.assign(
            rate=rates, quota=_round_to_copies(rates, doc_sizes, doc_counts, max_copies)
        )

    flat_histogram = histogram.select(
        "of.source", "size", "documents", "source_size", "target"
    )
    schema = flat_histogram.withColumns(
        {"rate": F.lit(0.0), "quota": F.lit(0).cast("long")}
    ).schema
    quotas = stage_table(
        flat_histogram.groupBy("source").applyInPandas(balance_source, schema),
        "mix-quotas",
    ).rows

    sampling_order = [F.xxhash64(F.lit(seed), *KEY), *KEY]
    ranked = number_rows(sizes, ["source", "size"], sampling_order, "draw").withColumn(
        "of", _source_join_key()
    )
    copies = F.expr("quota DIV documents + int(draw <= quota % documents)").alias(
        "copies"
    )
    plan = ranked.join(
        quotas.withColumn("of", _source_join_key()).drop("source"), ["of", "size"]
    )
    return plan.select(*sizes.columns, "source_size", "target", "rate", copies)


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate documents as planned. Duplicate rows each get their rounded mean copy count."""
    copies = F.round(F.avg("copies")).cast("int").alias("copies")
    copy_counts = stage_table(
        plan.groupBy(*KEY, "source").agg(copies).where("copies > 0"), "mix-plan"
    ).rows
    join_condition = document_join_condition(docs, copy_counts) & docs[
        "source"
    ].eqNullSafe(copy_counts["source"])
    repeated_rows = F.array_repeat(F.struct(docs["*"]), copy_counts["copies"])
    return docs.join(copy_counts, join_condition).select(F.inline(repeated_rows))


def solve_sampling_rates(
    doc_sizes: np.ndarray,
    doc_counts: np.ndarray,
    target: float,
    max_copies: int,
    tilt: float,
) -> np.ndarray:
    """Solve for one source's sampling rate per document size, using Newton's method on the dual.

    The dual's gradient is the sampled word count minus the target. The solver falls back to
    bisection when a step leaves the interval bracketing the root, which can happen when rates
    reach their cap.
    """
    word_counts = doc_sizes * doc_counts
    if target <= 0 or target >= max_copies * word_counts.sum() * (1 - _TOLERANCE):
        return np.where(doc_sizes > 0, max_copies * float(target > 0), 1.0)
    feature = np.where(doc_sizes > 0, (doc_sizes / doc_sizes.max()) ** tilt, 0.0)
    # Bracket the root with the multipliers that give the source's mean rate to the longest and
    # to the shortest document.
    multiplier = np.log(target / word_counts.sum())
    low, high = sorted((multiplier, multiplier / feature[doc_sizes > 0].min()))
    for _ in range(_MAX_ITERATIONS):
        is_uncapped = multiplier * feature < np.log(max_copies)
        rates = np.where(
            is_uncapped, np.exp(multiplier * feature * is_uncapped), max_copies
        )
        gradient = word_counts @ rates - target
        curvature = (word_counts * feature * is_uncapped) @ rates
        if abs(gradient) <= _TOLERANCE * target:
            break
        low, high = (low, multiplier) if gradient > 0 else (multiplier, high)
        newton_estimate = multiplier - gradient / curvature if curvature else low
        multiplier = (
            newton_estimate if low < newton_estimate < high else (low + high) / 2
        )
    return rates


def _round_to_copies(
    rates: np.ndarray, doc_sizes: np.ndarray, doc_counts: np.ndarray, max_copies: int
) -> np.ndarray:
    """Return the total copy count for each document size. Sizes must be in descending order.

    The rounding error, in words, carries over from longer documents to shorter ones. The first pass
    offsets it only by rounding rates up or down; the second may use any allowed number of copies.
    """
    quotas, residual_words = rates * doc_counts, 0.0
    for min_rate, max_rate in ((np.floor(rates), np.ceil(rates)), (0, max_copies)):
        for i, (low, high) in enumerate(
            zip(min_rate * doc_counts, max_rate * doc_counts)
        ):
            if doc_sizes[i]:
                rounded = min(
                    max(round(quotas[i] + residual_words / doc_sizes[i]), low), high
                )
                residual_words += (quotas[i] - rounded) * doc_sizes[i]
                quotas[i] = rounded
    return quotas.astype(np.int64)


def _source_join_key() -> Column:
    """Wrap ``source`` in a struct for use as a null-safe join key."""
    return F.struct("source").alias("of")
