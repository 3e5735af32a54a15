"""Tests for sketches with multiple batches, heavily duplicated terms and texts without tokens."""

import math

from pyspark.sql import functions as F

from hoursift import Collection, text
from hoursift.operators.sketches import (
    TermBloomFilters,
    VocabularySketches,
    frequent_terms,
    percentiles,
)
from tests.building import (
    FIELDS,
    indexed,
    label,
    record,
    records,
    table,
    make_text_collection,
)
from tests.comparing import bag, collect_sorted_column

BATCHES = [
    [
        record(1, "a b a"),
        record(2, "b c", 25),
        record(3, None, 2),
        (4, "unlabelled", 0, None),
    ],
    [record(5, "a late")],
]


def summarised(summary_cls, spark, path):
    summaries = summary_cls(spark, str(path))
    for batch in BATCHES:
        summaries.add(Collection(records(spark, batch), FIELDS), "text")
    return summaries


def test_vocabulary_sketches_merge_across_batches(spark, tmp_path):
    sketches = summarised(VocabularySketches, spark, tmp_path)
    hourly_counts = [(label(1), 5, 3), (label(25), 2, 2)]
    daily_counts = [("2021-03-12", 5, 3), ("2021-03-13", 2, 2)]
    assert bag(sketches.estimate()) == bag(
        [*hourly_counts, *daily_counts, ("all", 7, 4)]
    )
    assert bag(sketches.estimate(start=label(2))) == bag(
        [hourly_counts[1], daily_counts[1], ("all", 2, 2)]
    )


def test_bloom_filters_merge_across_batches(spark, tmp_path):
    filters = summarised(TermBloomFilters, spark, tmp_path / "filters")
    terms_df = table(
        spark, "term string", zip(["a", "a", "late", "c", "unlabelled", None])
    )
    expected = [("a", label(1)), ("late", label(1)), ("c", label(25))]
    assert bag(filters.possible_hours(terms_df)) == bag(expected)


def test_only_hours_with_up_to_date_bloom_filters_are_pruned(spark, tmp_path):
    index = indexed(spark, tmp_path / "index", BATCHES[0])
    filters = TermBloomFilters(spark, str(tmp_path / "filters"))

    def get_scanned_ids():
        return collect_sorted_column(
            filters.narrow(index, "text", ["c", "absent"]).rows, "id"
        )

    assert get_scanned_ids() == [1, 2, 3]
    filters.refresh(index, "text")
    assert get_scanned_ids() == [2]
    index.append(records(spark, [record(6, "c", 2), record(7, "d", 3)]))
    assert get_scanned_ids() == [2, 3, 6, 7]
    assert filters.refresh(index, "text") == [
        label(2),
        label(3),
    ] and get_scanned_ids() == [2, 3, 6]


def test_frequent_terms_are_detected_in_high_cardinality_vocabulary(spark):
    id_col = F.col("id")
    term_col = (
        F.when(id_col % 3 == 0, "copy")
        .when(id_col % 600 == 1, "steady")
        .otherwise(F.hex(id_col))
    )
    corpus = Collection(
        spark.range(300_000).select(term_col.alias("text")), [text("text")]
    )
    term_counts = {
        row.term: row.occurrences for row in frequent_terms(corpus, "text").collect()
    }
    assert term_counts.keys() == {"copy", "steady"}
    assert (
        abs(term_counts["copy"] - 100_000) <= 75
        and abs(term_counts["steady"] - 500) <= 75
    )
    assert frequent_terms(make_text_collection(spark, [None, "..."]), "text").isEmpty()


def test_percentiles_ignore_non_finite_values(spark):
    rows = [
        (None, value) for value in (3.0, 1.0, 2.0, None, math.nan, math.inf, -math.inf)
    ]
    hits = table(spark, "service string, ms double", [*rows, ("idle", math.nan)])
    assert bag(percentiles(hits, "ms", "service", {"median": 0.5})) == bag(
        [(None, 3, 2.0)]
    )
