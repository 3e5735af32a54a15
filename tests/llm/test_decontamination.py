"""Tests for the prefix-filtered join against a brute-force sliding-window search."""

import math
import re

import pytest

from hoursift.llm import jobs, jobs_sql
from hoursift.llm.decontamination import detect_contamination, drop_contaminated
from tests.building import generate_random_texts, table
from tests.comparing import assert_matches_sql, bag
from tests.llm.building import EDGE_CASE_ROWS, documents

WORDS = ["a", "A,", "b", "É", "é", "c-d"]
ROWS = [
    *EDGE_CASE_ROWS,
    *enumerate([*generate_random_texts(2, WORDS, 60, 25), "b a " * 1500]),
]
BENCHMARK_ITEMS = [
    *enumerate(generate_random_texts(3, WORDS, 12, 9), start=5),
    (20, "ROW twice"),
    (20, "ROW twice"),
    (21, None),
    (22, "?!"),
    (None, "without any id"),
]


def tokenize_words(text):
    return re.findall(
        r"[a-z0-9\x80-\U0010ffff]+", (text or "").encode().lower().decode()
    )


def brute_force_contamination(text, window, shingle_size, min_containment):
    words = tokenize_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (key, tokenize_words(item_text))
        for key, item_text in BENCHMARK_ITEMS
        if tokenize_words(item_text)
    ):
        for item_window in {
            tuple(item_words[i : i + window])
            for i in range(max(len(item_words) - window + 1, 1))
        }:
            width = min(shingle_size, len(item_window))
            offsets = range(len(item_window) - width + 1)
            for start in range(len(words) - len(item_window) + 1):
                doc_window = tuple(words[start : start + len(item_window)])
                match_count = sum(
                    doc_window[i : i + width] == item_window[i : i + width]
                    for i in offsets
                )
                if match_count >= math.ceil(min_containment * len(offsets)):
                    matched_positions.update(range(start, start + len(item_window)))
                    matched_ids.add(item_id)
    return len(words), sorted(matched_positions), sorted(map(str, matched_ids - {None}))


def items(spark, rows):
    return table(spark, "item_id long, text string", rows)


@pytest.mark.parametrize(
    "options", [(5, 3, 1.0), (6, 2, 0.75)], ids=["exact", "partial"]
)
def test_detected_contamination_matches_brute_force(spark, list_size, options):
    result_df = detect_contamination(
        documents(spark, ROWS), items(spark, BENCHMARK_ITEMS), *options
    ).drop("text_hash")
    assert bag(result_df) == bag(
        (doc_id, *brute_force_contamination(text, *options)) for doc_id, text in ROWS
    )


def test_only_contaminated_rows_are_dropped(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    clean_df = drop_contaminated(docs_df, items(spark, BENCHMARK_ITEMS[-5:]))
    assert bag(clean_df) == bag(
        documents(spark, [*EDGE_CASE_ROWS[:3], EDGE_CASE_ROWS[-1]])
    )
    assert bag(drop_contaminated(docs_df, items(spark, []))) == bag(docs_df)
    assert drop_contaminated(docs_df.limit(0), items(spark, BENCHMARK_ITEMS)).isEmpty()


def test_benchmark_overlap_job_matches_sql(spark, medium_tables):
    result_df = jobs.benchmark_overlap(spark, medium_tables)
    assert_matches_sql(result_df, jobs_sql.BENCHMARK_OVERLAP, medium_tables)
