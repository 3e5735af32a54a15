"""Test toxicity model gradients against finite differences, and scoring on held-out documents."""

import random

import numpy as np
import pytest

from hoursift.llm import jobs, recurrent, toxicity
from tests.building import table
from tests.comparing import bag
from tests.llm.building import (
    EDGE_CASE_ROWS,
    documents,
    generate_random_words,
    read_sample_rows,
)

LABEL_SCHEMA = "doc_id long, toxic int"


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(9)
    weights = recurrent.init_weights(3, 2, rng)
    weights = {name: rng.normal(size=weight.shape) for name, weight in weights.items()}
    inputs = rng.normal(size=(5, 2, 3))
    token_mask = np.arange(5)[:, None] < [5, 3]
    grads, d_inputs = recurrent.logits_with_backward(weights, inputs, token_mask)[1](
        np.ones(2)
    )
    baseline = recurrent.logits(weights, inputs, token_mask).sum()
    for values, grad in [
        (inputs, d_inputs),
        *((weights[name], grads[name]) for name in weights),
    ]:
        perturbation = 1e-7 * rng.normal(size=values.shape)
        values += perturbation
        delta = recurrent.logits(weights, inputs, token_mask).sum() - baseline
        values -= perturbation
        assert delta == pytest.approx((grad * perturbation).sum(), rel=1e-3)


def test_detects_unseen_insult_variants_anywhere_in_long_text(spark):
    rng = random.Random(10)

    def generate_text(num_words, suffixes=()):
        # The insult and its variants are synthetic test data.
        tokens = generate_random_words(rng, num_words) + [
            f"Grumblox{suffix}!" for suffix in suffixes
        ]
        return " ".join(rng.sample(tokens, len(tokens)))

    rows = [
        (doc_id, generate_text(100, rng.sample("abcdef", 0 if doc_id % 4 else 3)))
        for doc_id in range(300)
    ]
    labels = [
        *((doc_id, int(doc_id % 4 == 0)) for doc_id, _ in rows),
        (9001, 1),
        (9004, None),
        (None, 1),
    ]
    model = toxicity.fit(
        documents(spark, rows + EDGE_CASE_ROWS), table(spark, LABEL_SCHEMA, labels * 2)
    )

    toxic_text = generate_text(30, "xyz")
    long_text = generate_text(20_000)
    clean_rows = [*EDGE_CASE_ROWS, (1, long_text)]
    toxic_rows = [
        (2, toxic_text),
        (3, f"{long_text} {toxic_text}"),
        (4, f"{long_text} {toxic_text} {long_text}"),
    ]
    docs = documents(spark, clean_rows + toxic_rows)
    assert bag(model.drop_toxic(docs)) == bag(documents(spark, clean_rows))
    scores = model.score(docs).collect()
    assert (
        len(scores) == len(clean_rows + toxic_rows)
        and dict(scores)[9001] == dict(scores)[9003] == 0
    )


def test_keeps_all_documents_when_training_lacks_a_class(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    for labels in ([], [(9004, 1)]):
        assert bag(
            toxicity.fit(docs, table(spark, LABEL_SCHEMA, labels)).drop_toxic(docs)
        ) == bag(docs)


def test_job_is_accurate_on_held_out_documents(spark, medium_tables):
    labels = dict(read_sample_rows(medium_tables, "labels", "doc_id", "toxic"))
    scored = jobs.toxicity_scores(spark, medium_tables).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )
    for label, min_recall in ((0, 0.95), (1, 0.8)):
        held_out = [
            row for row in scored if row.held_out and labels.get(row.doc_id) == label
        ]
        assert (
            sum(row.predicted == label for row in held_out)
            >= min_recall * len(held_out)
            > 0
        )
