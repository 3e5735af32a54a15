"""Benchmark contamination detection using a prefix-filtered set similarity join.

Each window of a benchmark item is a set of shingles with their offsets. A document span containing
``needed`` of those ``n`` shingles must contain one of any ``n - needed + 1``, so only that many of
the rarest are joined (Chaudhuri, Ganti and Kaushik, 2006). Uses only built-in Spark SQL functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoursift.llm.documents import key_columns, stage_keys, text_or_empty, without
from hoursift.sources.scratch import StagedTable, stage_lookup_table, stage_table

# Matches runs of anything except ASCII control characters, spaces, punctuation and uppercase.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def detect_contamination(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    shingle: int = 5,
    containment: float = 1.0,
) -> DataFrame:
    """Return each document's ``n_words``, matched positions (``hit_words``) and matched ``items``.

    The input ``items`` has columns ``item_id`` and ``text``. A window is any ``window`` consecutive
    words of an item, or the whole item if shorter. It matches where a document contains at least
    the fraction ``containment`` of its shingles at the same relative offsets, so the default
    requires an exact word match. Only A to Z are lowercased.

    Positions are zero-based. Item IDs are returned as sorted strings; items with a null ID count
    towards ``hit_words`` but are not listed. Texts without words never match, and duplicate input
    rows are preserved. The corpus is scanned once. Its shingles are shuffled only if the measured
    size of the benchmark shingles is too large to broadcast.
    """
    if min(window, shingle) < 1 or not 0 < containment <= 1:
        raise ValueError(
            "window and shingle must be positive, and containment in (0, 1]"
        )
    windows = _build_benchmark_windows(items, window, shingle)
    # Collects at most ``shingle`` values, and only one unless an item is shorter than a shingle.
    widths = [
        row.width for row in windows.rows.select("width").distinct().collect()
    ] or [shingle]
    window_shingles = (
        _explode_shingles(windows.rows, widths, "window", "width")
        .where("wording IS NOT NULL AND shingle_width = width")
        .select("window", "n_words", "position", "wording")
        .toDF("window", "length", "offset", "wording")
    )
    distinct_shingles = window_shingles.select("wording").distinct()
    shingle_lookup = stage_lookup_table(
        distinct_shingles.withColumn("shingle", F.monotonically_increasing_id()),
        "shingles",
    )

    scanned = stage_table(
        _find_shingle_matches(docs, shingle_lookup, widths), "shingle-occurrences"
    ).rows
    matches = scanned.where("shingle IS NOT NULL").select(
        "row", "n_words", "position", "shingle"
    )
    prefixes = _select_prefix_shingles(
        window_shingles.join(shingle_lookup, "wording"), matches, containment
    )
    occurrences = _verify_candidates(_generate_candidates(matches, prefixes), matches)

    hit_positions = F.sequence("start", F.col("start") + F.col("length") - 1)
    hits = (
        occurrences.join(windows.for_lookup().select("window", "items"), "window")
        .groupBy("row")
        .agg(
            _collect_array_union(hit_positions).alias("hit_words"),
            _collect_array_union(F.col("items")).alias("items"),
        )
    )
    array_columns = [
        F.coalesce(name, F.array()).alias(name) for name in ("hit_words", "items")
    ]
    return (
        scanned.where("is_first")
        .join(hits, "row", "left")
        .select("row.*", "n_words", *array_columns)
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Drop documents matching a benchmark window, passing ``options`` to ``detect_contamination``."""
    contaminated = detect_contamination(docs, items, **options).where(
        F.size("hit_words") > 0
    )
    return without(docs, stage_keys(contaminated))


def _words() -> Column:
    lowercased = F.translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0).alias("words")


def _explode_shingles(
    df: DataFrame, widths: list[int], *keep_columns: str
) -> DataFrame:
    """Explode ``words`` into one shingle (``wording``) per ``position`` and width.

    ``wording`` is null where too few words remain, and a row without words yields one null position.
    Zipping shifted arrays supports codegen, whereas a lambda over positions would be interpreted.
    """
    shifted = [
        F.slice("words", shift + 1, F.size("words")).alias(f"word{shift}")
        for shift in range(max(widths))
    ]
    exploded = F.posexplode_outer(F.arrays_zip(*shifted)).alias("position", "ahead")

    def build_shingle(width: int) -> Column:
        words = [F.col(f"ahead.word{shift}") for shift in range(width)]
        is_valid = (F.col("shingle_width") == width) & words[-1].isNotNull()
        return F.when(is_valid, F.concat_ws(" ", *words))

    return (
        df.withColumn("n_words", F.size("words"))
        .select(*keep_columns, "n_words", exploded)
        .withColumn("shingle_width", F.explode(F.lit(widths)))
        .withColumn("wording", F.coalesce(*map(build_shingle, widths)))
        .drop("ahead")
    )


def _collect_array_union(arrays: Column) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(F.collect_set(arrays))))


def _build_benchmark_windows(
    items: DataFrame, window: int, shingle: int
) -> StagedTable:
    """Stage each distinct window with its ID, shingle width and the ``items`` that contain it."""
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    sliding_windows = F.transform(starts, lambda start: F.slice("words", start, window))
    distinct_windows = (
        items.select("item_id", _words())
        .select("item_id", F.explode(sliding_windows).alias("words"))
        .where(F.size("words") > 0)
        .groupBy("words")
        .agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))
        .withColumn("width", F.least(F.size("words"), F.lit(shingle)))
        .withColumn("window", F.monotonically_increasing_id())
    )
    return stage_table(distinct_windows, "item-windows", weight=1 + F.size("items"))


def _find_shingle_matches(
    docs: DataFrame, shingle_lookup: DataFrame, widths: list[int]
) -> DataFrame:
    """Find benchmark shingles in documents, always keeping one ``is_first`` row per document.

    ``row`` holds the document key. A generated ID could change on task retry, after some of the
    document's shingles have already been shuffled under the old ID.
    """
    tokenised = docs.select(F.struct(*key_columns()).alias("row"), _words())
    is_first = (F.coalesce("position", F.lit(0)) == 0) & (
        F.col("shingle_width") == widths[0]
    )
    return (
        _explode_shingles(tokenised, widths, "row")
        .join(shingle_lookup, "wording", "left")
        .select("row", "n_words", "position", "shingle", is_first.alias("is_first"))
        .where("is_first OR shingle IS NOT NULL")
    )


def _select_prefix_shingles(
    window_shingles: DataFrame, matches: DataFrame, containment: float
) -> DataFrame:
    """Select each window's prefix: the shingles with the lowest corpus frequency."""
    window_spec = Window.partitionBy("window")
    ordered_shingles = F.sort_array(
        F.collect_list(F.struct("offset", "shingle")).over(window_spec)
    )
    rarity_rank = F.row_number().over(
        window_spec.orderBy(F.asc_nulls_first("count"), "offset")
    )
    prefixes = (
        window_shingles.join(matches.groupBy("shingle").count(), "shingle", "left")
        .withColumns({"shingles": ordered_shingles["shingle"], "rarity": rarity_rank})
        .withColumn("needed", F.ceil(F.round(F.size("shingles") * containment, 9)))
        .where("rarity <= size(shingles) - needed + 1 AND count > 0")
        .select("shingle", "offset", "window", "length", "needed", "shingles")
    )
    return stage_table(
        prefixes, "window-prefixes", weight=F.size("shingles")
    ).for_lookup()


def _generate_candidates(matches: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Derive candidate window starts from prefix matches, keeping those that fit the document."""
    return (
        matches.join(prefixes, "shingle")
        .withColumn("start", F.col("position") - F.col("offset"))
        .where("length <= n_words AND start BETWEEN 0 AND n_words - length")
        .select("row", "start", "window", "length", "needed", "shingles")
        .distinct()
    )


def _verify_candidates(candidates: DataFrame, matches: DataFrame) -> DataFrame:
    """Keep candidates whose document span contains at least ``needed`` of the window's shingles."""
    candidate_key = ["row", "start", "window", "length", "needed"]
    distinct_matches = matches.select("row", "position", "shingle").distinct()
    return (
        candidates.select(
            *candidate_key, F.posexplode("shingles").alias("offset", "shingle")
        )
        .withColumn("position", F.col("start") + F.col("offset"))
        .join(distinct_matches, distinct_matches.columns, "left_semi")
        .groupBy(*candidate_key)
        .count()
        .where("count >= needed")
    )
