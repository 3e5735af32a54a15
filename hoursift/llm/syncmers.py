"""Document fingerprinting with closed syncmers (Edgar, 2021), using built-in Spark SQL functions.

A k-mer is a sequence of ``k`` consecutive units. It is an anchor if its first or last s-mer
(substring of ``s`` units) has the minimum hash. Selection depends only on the k-mer, so a passage
has the same anchors in any context, and any ``k - s`` consecutive k-mers include an anchor.

Fingerprints use bytes as units, so they do not rely on spaces and an edit only affects nearby
anchors. Shared-passage detection uses words as units.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoursift.functions.logic import all_of, any_of, evaluate_once
from hoursift.sources.scratch import stage_table

# Thai, Lao, kana and Han are written without spaces, so each character is treated as a word.
_UNSPACED_SCRIPT_RANGES = r"฀-໿⺀-鿿"
WORD_PATTERN = rf"[^\s{_UNSPACED_SCRIPT_RANGES}]+|[{_UNSPACED_SCRIPT_RANGES}]"

# Each anchor is encoded as hex digits: 9 for its hash, then 1 for the gap from the previous anchor.
_DIGITS, _GAP_BITS = 10, 4


@dataclass(frozen=True)
class Syncmers:
    """Closed syncmer selector. About ``2 / (k - s + 1)`` of all k-mers are selected as anchors.

    ``k`` and ``s`` are measured in words; ``k_bytes`` and ``s_bytes`` in UTF-8 bytes.
    """

    k: int = 8
    s: int = 2
    k_bytes: int = 19
    s_bytes: int = 4

    def __post_init__(self) -> None:
        for k, s in ((self.k, self.s), (self.k_bytes, self.s_bytes)):
            if not 0 < s < k < s + (1 << _GAP_BITS):
                raise ValueError(
                    f"s must be positive, and k larger by 1 to {(1 << _GAP_BITS) - 1}"
                )

    def anchors(self, text: Column) -> Column:
        """Return an array of anchors, each with the ``position`` of its first word and a ``hash``.

        The text is padded with ``k - 1`` empty words at both ends, so positions can be negative and
        even a single word has anchors. Null text or text without words gives an empty array.
        """
        k, s = self.k, self.s
        padding = F.array_repeat(F.lit(""), k - 1)
        words = F.regexp_extract_all(
            F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0
        )

        def extract_anchors(padded: Column) -> Column:
            def ngram_starts(width: int) -> Column:
                return F.sequence(F.lit(0), F.size(padded) - width)

            def hash_ngram(start: Column, width: int) -> Column:
                return F.xxhash64(*_consecutive_elements(padded, start, width))

            def build_anchor(start: Column) -> Column:
                return F.struct(
                    (start - (k - 1)).alias("position"),
                    hash_ngram(start, k).alias("hash"),
                )

            def select_syncmers(smer_hashes: Column) -> Column:
                starts = F.filter(
                    ngram_starts(k),
                    lambda start: _is_closed_syncmer(smer_hashes, start, k - s + 1),
                )
                return F.transform(starts, build_anchor)

            syncmers = evaluate_once(
                F.transform(ngram_starts(s), lambda start: hash_ngram(start, s)),
                select_syncmers,
            )
            return F.when(F.size(padded) > 2 * (k - 1), syncmers).otherwise(F.array())

        return evaluate_once(F.concat(padding, words, padding), extract_anchors)

    def fingerprint(self, text: Column) -> Column:
        """Encode a text's byte-level anchors and the gaps between them as a hex string.

        Whitespace is removed first; null or blank text gives an empty string. The remaining text is
        padded so that the outermost k-mers contain ``s_bytes`` bytes of it, since fewer would often
        match by chance.
        """
        k, s = self.k_bytes, self.s_bytes
        padding = F.lit(" " * (k - s))
        stripped = F.regexp_replace(text, r"\s+", "")

        def fingerprint_bytes(padded: Column) -> Column:
            def hash_ngram(offset: Column, width: int) -> Column:
                return F.xxhash64(F.substring(padded, offset, width))

            def find_syncmer_starts(smer_hashes: Column) -> Column:
                starts = F.sequence(F.lit(0), F.size(smer_hashes) - (k - s + 1))
                return F.filter(
                    starts,
                    lambda start: _is_closed_syncmer(smer_hashes, start, k - s + 1),
                )

            def encode_anchors(starts: Column) -> Column:
                def encode_anchor(start: Column, index: Column) -> Column:
                    gap = F.coalesce(start - F.get(starts, index - 1), F.lit(0))
                    packed = F.shiftleft(hash_ngram(start + 1, k), _GAP_BITS).bitwiseOR(
                        gap
                    )
                    return F.lpad(
                        F.hex(packed.bitwiseAND(16**_DIGITS - 1)), _DIGITS, "0"
                    )

                return F.concat_ws("", F.transform(starts, encode_anchor))

            offsets = F.sequence(F.lit(1), F.length(padded) - s + 1)
            smer_hashes = F.transform(offsets, lambda offset: hash_ngram(offset, s))
            return evaluate_once(
                evaluate_once(smer_hashes, find_syncmer_starts), encode_anchors
            )

        def fingerprint_text(characters: Column) -> Column:
            extra_padding = F.repeat(F.lit(" "), s - F.octet_length(characters))
            encoded = F.concat(padding, characters, extra_padding, padding).cast(
                "binary"
            )
            return F.when(
                characters != "", evaluate_once(encoded, fingerprint_bytes)
            ).otherwise("")

        return evaluate_once(stripped, fingerprint_text)

    def shared_passages(self, docs: DataFrame, pairs: DataFrame) -> DataFrame:
        """Find the passages shared by each (``doc_id``, ``other_id``) pair of documents.

        Returns the word positions ``start`` and ``other_start`` and the length in ``words`` of each
        run of overlapping anchors found in both documents at a constant offset. Repeated anchors are
        joined on occurrence number, so repetitive texts do not inflate the join. Runs at either end
        of a text extend into the padding. Pairs with an unknown or null id produce no rows.
        """
        occurrence = F.row_number().over(
            Window.partitionBy("doc_id", "hash").orderBy("position")
        )
        exploded_df = docs.select(
            "doc_id", F.inline(self.anchors(F.col("text")))
        ).distinct()
        anchors_df = stage_table(
            exploded_df.withColumn("occurrence", occurrence), "anchors"
        ).rows
        other_anchors_df = anchors_df.withColumnsRenamed(
            {"doc_id": "other_id", "position": "other_position"}
        )

        alignment_keys = ["doc_id", "other_id", "shift"]
        alignment_window = Window.partitionBy(*alignment_keys).orderBy("position")
        is_break = F.col("position") - F.lag("position").over(alignment_window) > self.k
        return (
            pairs.select("doc_id", "other_id")
            .distinct()
            .join(anchors_df, "doc_id")
            .join(other_anchors_df, ["other_id", "hash", "occurrence"])
            .withColumn("shift", F.col("other_position") - F.col("position"))
            .withColumn("is_break", is_break)
            .withColumn("run", F.count_if("is_break").over(alignment_window))
            .groupBy(*alignment_keys, "run")
            .agg(
                F.min("position").alias("start"),
                F.min("other_position").alias("other_start"),
                (F.max("position") - F.min("position") + self.k).alias("words"),
            )
            .drop("shift", "run")
        )


def _is_closed_syncmer(hashes: Column, start: Column, length: int) -> Column:
    """Check whether the first or last of the ``length`` hashes from ``start`` is their minimum."""
    first, *middle, last = _consecutive_elements(hashes, start, length)
    return any_of(all_of(edge <= inner for inner in middle) for edge in (first, last))


def _consecutive_elements(values: Column, start: Column, length: int) -> list[Column]:
    """Return ``length`` elements from ``start``. Inside a lambda, this is cheaper than slicing."""
    return [
        F.get(values, start + offset if offset else start) for offset in range(length)
    ]


def fingerprint_similarity(fingerprint: Column, other: Column) -> Column:
    """Return the Jaccard similarity (0 to 1) of two fingerprints' anchors, or 1 if both are empty.

    Anchors match if they have the same hash and the same gap from the previous anchor. A moved
    passage therefore still matches, while a phrase that recurs by chance rarely does.
    """

    def parse_anchors(encoded: Column) -> Column:
        return F.array_distinct(
            F.regexp_extract_all(encoded, F.lit(f".{{{_DIGITS}}}"), 0)
        )

    def jaccard(anchor_sets: Column) -> Column:
        def divide_by_union(intersection_size: Column) -> Column:
            union_size = (
                F.size(anchor_sets[0]) + F.size(anchor_sets[1]) - intersection_size
            )
            return F.when(union_size == 0, 1.0).otherwise(
                intersection_size / union_size
            )

        return evaluate_once(
            F.size(F.array_intersect(anchor_sets[0], anchor_sets[1])), divide_by_union
        )

    return evaluate_once(
        F.array(parse_anchors(fingerprint), parse_anchors(other)), jaccard
    )
