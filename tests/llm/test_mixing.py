"""Tests that source targets match a reference allocation and that sampling rates are optimal."""

import random
from collections import Counter
from itertools import cycle

import numpy as np
import pytest

from hoursift.llm import jobs, mixing
from tests.building import table
from tests.comparing import bag
from tests.llm.building import EDGE_CASE_ROWS, documents

RNG = random.Random(4)
SOURCES = ["hot"] * 5 + ["B", "a", "é", "🌊", "￿", None]
ROWS = [
    *(
        (doc_id, "x " * RNG.randint(1, 60), RNG.choice(SOURCES))
        for doc_id in range(400)
    ),
    *((doc_id, "a tie of one size", "hot") for doc_id in range(400, 600)),
    *((doc_id, text, "odd") for doc_id, text in EDGE_CASE_ROWS),
    (700, "x " * 3000, "hot"),
    (701, None, "wordless"),
]


def make_corpus(spark, rows):
    return documents(spark, rows, ", source string")


def compute_expected_allocations(source_sizes):
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            cycle((3, 1, 2)),
        )
    )
    targets = {}
    remaining_budget = 1.5 * sum(source_sizes.values())
    while True:
        budget_per_weight = remaining_budget / sum(weights.values())
        capped_sources = [
            source
            for source in weights
            if weights[source] * budget_per_weight > 2 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * budget_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source], remaining_budget = (
                2 * source_sizes[source],
                remaining_budget - 2 * source_sizes[source],
            )
            del weights[source]


def test_mix_meets_source_targets_deterministically(spark):
    source_sizes, sampled_sizes = Counter(), Counter()
    for _, text, source in ROWS:
        source_sizes[source] += len((text or "").encode().split())
    plan_df = jobs.mix_plan(make_corpus(spark, ROWS))
    targets = compute_expected_allocations(source_sizes)
    plan_rows = plan_df.collect()
    for row in plan_rows:
        assert row.source_size == source_sizes[row.source] and 0 <= row.copies <= 2
        assert row.target == pytest.approx(targets[row.source])
        sampled_sizes[row.source] += row.copies * row["size"]
    assert len(plan_rows) == len(ROWS) and dict(sampled_sizes) == pytest.approx(
        targets, abs=5
    )
    assert bag(jobs.mix_plan(make_corpus(spark, ROWS[::-1]).repartition(3))) == bag(
        plan_rows
    )

    mixed_df = mixing.apply_mix(make_corpus(spark, ROWS), plan_df)
    assert mixed_df.dtypes == make_corpus(spark, []).dtypes
    expected_ids = [(row.doc_id,) for row in plan_rows for _ in range(row.copies)]
    assert bag(mixed_df.select("doc_id")) == bag(expected_ids)


@pytest.mark.parametrize("tilt", [0, 0.5, 1])
@pytest.mark.parametrize("share", [0.001, 0.4, 1, 1.5, 1.9999])
def test_sampling_rates_follow_exponential_tilt_and_meet_target(tilt, share):
    doc_sizes = np.array([20_000.0, 900, 30, 2, 1])
    doc_counts = np.array([1.0, 40, 500, 3, 7])
    rates = mixing.solve_sampling_rates(
        doc_sizes, doc_counts, share * doc_sizes @ doc_counts, 2, tilt
    )
    assert (doc_sizes * doc_counts) @ rates == pytest.approx(
        share * doc_sizes @ doc_counts
    )
    is_unclipped = (rates > 0) & (rates < 2)
    multipliers = np.log(rates[is_unclipped]) / doc_sizes[is_unclipped] ** tilt
    assert rates.max() <= 2 and np.ptp(multipliers) < 1e-9


def test_handles_sources_with_no_weight_or_no_documents(spark):
    sizes_df = mixing.document_sizes(
        make_corpus(spark, [(1, "a b", "kept"), (2, "a b c d e", "unlisted")])
    )
    weights_df = table(spark, "source string, weight int", [("kept", 1), ("absent", 9)])
    targets_df = mixing.compute_source_targets(sizes_df, weights_df)
    assert bag(targets_df) == bag([("kept", 2, 4), ("unlisted", 5, 0)])
    assert bag(mixing.plan_mix(sizes_df, targets_df).select("doc_id", "copies")) == bag(
        [(1, 2), (2, 0)]
    )


def test_source_mix_job_meets_targets_within_tolerance(spark, medium_tables):
    mix_df = jobs.source_mix(spark, medium_tables)
    assert mix_df.where("taken > 2 * size").isEmpty()
    for _, target, sampled_size in (
        mix_df.groupBy("source_size", "target").sum("taken").collect()
    ):
        assert sampled_size == pytest.approx(target, rel=0.01)
