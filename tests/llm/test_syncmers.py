"""Tests for syncmer anchor selection and fingerprint similarity under text edits."""

import random
import string
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from hoursift.llm.syncmers import Syncmers, fingerprint_similarity
from tests.building import table
from tests.llm.building import (
    EDGE_CASE_ROWS,
    documents,
    generate_random_words,
    uses_python_workers,
)

RNG = random.Random(12)
FIRST, SECOND, THIRD = (" ".join(generate_random_words(RNG, 600)) for _ in range(3))


@pytest.mark.parametrize(("k", "s"), [(8, 2), (3, 1)])
def test_anchors_are_closed_syncmers(spark, k, s):
    words = generate_random_words(random.Random(k), 200, 6)
    padded = [""] * (k - 1) + words + [""] * (k - 1)
    smers_df = table(
        spark, "part array<string>", [(padded[i : i + s],) for i in range(len(padded))]
    )
    hashes = [value for (value,) in smers_df.select(F.xxhash64("part")).collect()]
    windows = [hashes[i : i + k - s + 1] for i in range(len(padded) - k + 1)]
    expected = [
        i - k + 1
        for i, window in enumerate(windows)
        if min(window) in (window[0], window[-1])
    ]
    anchors = (
        spark.range(1).select(Syncmers(k, s).anchors(F.lit(" ".join(words)))).first()[0]
    )
    assert [anchor.position for anchor in anchors] == expected
    assert max(current - previous for previous, current in pairwise(expected)) <= k - s


def test_similarity_approximates_text_overlap(spark):
    cjk_text = "".join(chr(0x4E00 + RNG.randrange(3000)) for _ in range(900))
    expected_by_pair = {
        (FIRST, FIRST.replace(" ", "\n ")): 1,
        (FIRST, SECOND): 0,
        (f"{FIRST} {SECOND}", f"{SECOND} {FIRST}"): 0.97,
        (f"{FIRST} {SECOND}", f"{THIRD} {FIRST}"): 0.33,
        (cjk_text[:600], cjk_text[300:]): 0.33,
        (None, " "): 1,
        ("", "word"): 0,
        ("one", "other"): 0,
        ("a " * 100_000, "a " * 100_000): 1,
    }
    pairs_df = table(spark, "one string, other string", expected_by_pair)
    similarity_df = pairs_df.select(
        fingerprint_similarity(
            *(Syncmers().fingerprint(F.col(name)) for name in pairs_df.columns)
        )
    )
    assert not uses_python_workers(similarity_df)
    assert [value for (value,) in similarity_df.collect()] == pytest.approx(
        list(expected_by_pair.values()), abs=0.04
    )


def test_similarity_tolerates_edits_within_words(spark):
    rng = random.Random(14)
    # The unspaced text and misspellings are synthetic test data.
    unspaced_text = "".join(rng.choices(string.ascii_letters + "+/é🌊", k=6000))
    words = ["".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(800)]
    misspelled = [word if i % 8 else f"X{word[1:]}" for i, word in enumerate(words)]
    pairs = [
        (unspaced_text[:3000], unspaced_text[:2000] + unspaced_text[5000:]),
        (unspaced_text[:3000], unspaced_text[3000:]),
        (unspaced_text[:24], unspaced_text[:16] + unspaced_text[-8:]),
        (" ".join(words), " ".join(misspelled)),
    ]
    pairs_df = table(spark, "one string, other string", pairs)
    similarity_df = pairs_df.select(
        fingerprint_similarity(
            *(Syncmers().fingerprint(F.col(name)) for name in pairs_df.columns)
        )
    )
    edited_score, unrelated_score, single_word_score, typo_score = (
        value for (value,) in similarity_df.collect()
    )
    assert edited_score == pytest.approx(0.5, abs=0.04) and unrelated_score == 0
    assert single_word_score > 0 and typo_score > 0.3


def test_locates_moved_passage_in_both_documents(spark):
    docs = documents(
        spark, [*EDGE_CASE_ROWS, (1, f"{FIRST} {SECOND}"), (2, f"x {SECOND} {THIRD}")]
    )
    candidate_pairs = [(1, 2), (1, 2), (1, 9001), (None, 1), (2, 7)]
    pairs_df = table(spark, "doc_id long, other_id long", candidate_pairs)
    (passage,) = Syncmers().shared_passages(docs, pairs_df).collect()
    assert passage[:2] == (1, 2) and passage.start - passage.other_start == 599
    assert 600 <= passage.start < 606 and 590 <= passage.words <= 600
