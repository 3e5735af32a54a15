"""Batch spelling suggestions for unknown terms, drawn from the archive's vocabulary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoursift.functions.edits import MAX_EDITS
from hoursift.operators.collection import Collection
from hoursift.operators.ordering import top_per_group
from hoursift.sources.layout import repartition_across_cores
from hoursift.sources.scratch import stage_table

# Matches any single character in a pattern. Tokens never contain this character or a space.
_WILDCARD = "?"


def suggest(
    collection: Collection, field: str, terms: DataFrame, limit: int = 3
) -> DataFrame:
    """Suggest the closest tokens within two edits for each distinct out-of-vocabulary ``term``.

    Returns ``term``, ``suggestion_rank``, ``suggestion``, ``edits`` and ``doc_freq``, ranked by
    edit distance, then descending document frequency, then code point.

    Candidates come from a join on wildcard patterns rather than pairwise comparison. Each token is
    indexed by the patterns that mask up to two of its characters, and each term is expanded into
    the patterns of its possible corrections. Keeping only the ``limit`` most frequent tokens per
    pattern is lossless, because they outrank every other token matching that pattern.
    """
    doc_terms = collection.tokens(field).select(
        F.explode(F.array_distinct("tokens")).alias("term")
    )
    vocabulary = stage_table(
        doc_terms.groupBy("term").agg(F.count("*").alias("doc_freq")), "vocabulary"
    ).rows
    query_terms = terms.select("term").where(F.col("term") != "").distinct()
    unknown = query_terms.join(vocabulary.hint("merge"), "term", "left_anti")
    unknown = repartition_across_cores(
        stage_table(unknown.where(_has_similar_length(vocabulary)), "unknown").rows,
        "term",
    )

    # A pattern can match only if its unmasked characters are an unknown term's, minus at most two.
    checksums = stage_table(
        _explode_wildcard_positions(unknown).select("characters").distinct(),
        "characters",
    )
    masks = _explode_wildcard_positions(
        repartition_across_cores(vocabulary.where(_has_similar_length(unknown)), "term")
    )
    masks = checksums.prefilter(masks, "characters")
    pattern = _mask_position(
        _mask_position(F.col("term"), F.col("later")), F.col("earlier")
    )
    tokens = masks.select(pattern, "term", "doc_freq").toDF(
        "pattern", "suggestion", "doc_freq"
    )
    freq_order = [F.desc("doc_freq"), "suggestion"]
    pattern_index = top_per_group(tokens, ["pattern"], freq_order, limit, "_place")
    # Force a sort-merge join. Spark estimates the patterns at the size of their terms and would
    # broadcast them, although each term expands to hundreds.
    candidates = (
        _generate_edit_patterns(unknown)
        .join(pattern_index.hint("merge"), "pattern")
        .groupBy("term", "suggestion", "doc_freq")
        .agg(F.min("edits").alias("edits"))
    )
    ranked = top_per_group(
        candidates, ["term"], ["edits", *freq_order], limit, "suggestion_rank"
    )
    return ranked.select("term", "suggestion_rank", "suggestion", "edits", "doc_freq")


def _has_similar_length(other_terms: DataFrame) -> Column:
    """Check whether a term's length is within ``MAX_EDITS`` of any length in ``other_terms``.

    Tokens have at most 255 distinct lengths, so these are safe to collect.
    """
    lengths = other_terms.agg(F.collect_set(F.length("term"))).first()[0]
    deltas = range(-MAX_EDITS, MAX_EDITS + 1)
    return F.length("term").isin(
        sorted({length + delta for length in lengths for delta in deltas})
    )


def _explode_wildcard_positions(terms: DataFrame) -> DataFrame:
    """Explode each term into every combination of up to two positions to mask; 0 means no mask.

    ``characters`` is an order-independent checksum of the unmasked characters.
    """
    later = F.col("later")
    earlier = F.col("earlier")
    codes = F.col("codes")
    char_hashes = F.transform(
        F.split("term", ""), lambda char: F.shiftright(F.xxhash64(char), 16)
    )
    checksum = F.aggregate(char_hashes, F.lit(0).cast("long"), lambda acc, x: acc + x)
    hashed = F.struct(
        F.array_prepend(char_hashes, 0).alias("codes"), checksum.alias("checksum")
    )
    return (
        terms.select("*", F.inline(F.array(hashed)))
        .withColumn("later", F.explode(F.sequence(F.lit(0), F.length("term"))))
        .withColumn(
            "earlier", F.explode(F.sequence(F.lit(0), F.greatest(later - 1, F.lit(0))))
        )
        .withColumn("characters", F.col("checksum") - codes[later] - codes[earlier])
    )


def _mask_position(term: Column, position: Column) -> Column:
    return F.when(position == 0, term).otherwise(
        F.overlay(term, F.lit(_WILDCARD), position)
    )


def _generate_edit_patterns(terms: DataFrame) -> DataFrame:
    """Generate every ``pattern`` within two edits of each term, with its number of ``edits``."""
    suffix = F.replace("term", F.lit(_WILDCARD), F.lit(" ")).alias("rest")
    states = terms.select(
        "term", F.lit("").alias("done"), suffix, F.lit(0).alias("edits")
    )
    for _ in range(MAX_EDITS):
        states = _apply_edit_step(states)
    return states.select("term", F.concat("done", "rest").alias("pattern"), "edits")


def _apply_edit_step(states: DataFrame) -> DataFrame:
    """Expand each state by at most one edit to the suffix ``rest``, leaving ``done`` unedited."""
    suffix, offset = F.col("rest"), F.col("kept")
    chars_left = F.length(suffix) - offset
    prefix = F.concat("done", F.left(suffix, offset))

    def build_edit(
        condition: Column, replacement: Column, consumed: int, cost: int = 1
    ) -> Column:
        new_prefix = F.concat(prefix, replacement)
        new_suffix = F.substr(suffix, offset + consumed + 1)
        edits = F.col("edits") + cost
        state = F.struct(
            new_prefix.alias("done"), new_suffix.alias("rest"), edits.alias("edits")
        )
        return F.when(condition, state)

    finish = build_edit(chars_left == 0, F.lit(""), 0, cost=0)
    insert = build_edit(F.lit(True), F.lit(_WILDCARD), 0)
    delete = build_edit(chars_left >= 1, F.lit(""), 1)
    replace = build_edit(chars_left >= 1, F.lit(_WILDCARD), 1)
    transpose = build_edit(
        chars_left >= 2, F.reverse(F.substr(suffix, offset + 1, F.lit(2))), 2
    )
    return (
        states.withColumn("kept", F.explode(F.sequence(F.lit(0), F.length(suffix))))
        .select("term", F.inline(F.array(finish, insert, delete, replace, transpose)))
        .where(F.col("done").isNotNull())
    )
