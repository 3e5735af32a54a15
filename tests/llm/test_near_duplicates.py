"""Tests for MinHash signatures and clusters against exact all-pairs Jaccard similarity."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from hoursift.llm import jobs
from hoursift.llm.bagminhash import (
    build_shingle_bags,
    signatures,
    pairwise_weighted_jaccard,
)
from hoursift.llm.near_duplicates import NearDuplicates
from tests.comparing import bag
from tests.llm.building import (
    EDGE_CASE_ROWS,
    documents,
    generate_random_words,
    read_sample_rows,
)


def shingles(text, width=5):
    words = (text or "").lower().encode().split()
    return Counter(
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    )


def jaccard(left, right):
    intersection_size = sum(
        min(left[shingle], right[shingle]) for shingle in left.keys() & right.keys()
    )
    return intersection_size / (left.total() + right.total() - intersection_size)


def brute_force_clusters(rows):
    shingle_bags = {doc_id: shingles(text) for doc_id, text in rows}
    clusters = {doc_id: {doc_id} for doc_id, _ in rows}
    for left_id, right_id in combinations(shingle_bags, 2):
        if jaccard(shingle_bags[left_id], shingle_bags[right_id]) >= 0.8:
            merged = clusters[left_id] | clusters[right_id]
            clusters.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, min(members), len(members)) for doc_id, members in clusters.items()
    ]


def replace_random_words(rng, words, num_edits):
    positions = rng.sample(range(len(words)), num_edits)
    return [
        f"new{rng.random()}" if i in positions else word for i, word in enumerate(words)
    ]


@pytest.mark.parametrize(
    "pair",
    [
        ("a " * 10, "a " * 7),
        ("a " * 300 + "b c", "a " * 90 + "b b d"),
        ("a b", "c"),
        ("a", "A"),
    ],
)
def test_signatures_estimate_weighted_jaccard_without_bias(pair):
    shingle_bags = build_shingle_bags(pa.array(pair), 1)
    exact_jaccard = jaccard(*(shingles(text, 1) for text in pair))
    assert np.equal(*signatures(shingle_bags, 8192)).mean() == pytest.approx(
        exact_jaccard, abs=0.02
    )
    assert pairwise_weighted_jaccard(shingle_bags)[0, 1] == pytest.approx(exact_jaccard)


def test_signatures_are_independent_of_batching():
    rng = random.Random(7)
    texts = [
        " ".join(generate_random_words(rng, num_words, 20))
        for num_words in (0, 3, 40, 5000)
    ]
    unbatched_signatures = [
        signatures(build_shingle_bags(pa.array([text]), 2), 160)[0] for text in texts
    ]
    assert np.array_equal(
        signatures(build_shingle_bags(pa.array(texts), 2), 160), unbatched_signatures
    )


@pytest.mark.parametrize(
    "block_nodes", [256, 6], ids=["whole buckets", "split buckets"]
)
def test_clusters_match_brute_force_for_borderline_pairs_chains_and_shared_passages(
    spark, block_nodes
):
    rng = random.Random(8)
    base_words = generate_random_words(rng, 120)
    shared_passage = generate_random_words(rng, 90)
    edit_chain = [generate_random_words(rng, 100)]
    for _ in range(25):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 1))
    texts = [
        *edit_chain,
        *(replace_random_words(rng, base_words, rng.randint(0, 4)) for _ in range(120)),
        *(
            shared_passage + generate_random_words(rng, rng.randint(5, 60))
            for _ in range(90)
        ),
        *(base_words[:10] * repeats for repeats in (1, 8, 9, 30)),
        *(edit_chain[0][::-1][:num_words] for num_words in (44, 54)),
        *([f"long{i}" for i in range(num_words)] for num_words in (30_000, 31_000)),
    ]
    rng.shuffle(texts)
    rows = [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    clusters_df = NearDuplicates(block_nodes=block_nodes).classes(
        documents(spark, rows)
    )
    assert bag(clusters_df.select("doc_id", "class_id", "class_size")) == bag(
        brute_force_clusters(rows)
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    docs_df = documents(spark, [*EDGE_CASE_ROWS, (5, "A text  without any id at all")])
    expected_df = documents(
        spark, [EDGE_CASE_ROWS[0], EDGE_CASE_ROWS[3], *EDGE_CASE_ROWS[-2:]]
    )
    assert bag(NearDuplicates().drop(docs_df)) == bag(expected_df)


def test_near_duplicate_job_finds_all_clusters(spark, small_tables):
    expected = brute_force_clusters(
        read_sample_rows(small_tables, "documents", "doc_id", "text")
    )
    assert bag(jobs.near_duplicate_classes(spark, small_tables)) == bag(
        row[:2] for row in expected
    )
