"""Tests for the compact data structures and model scores against reference implementations."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hoursift.llm import jobs, packing
from hoursift.llm.elias_fano import EliasFano, TrieLevel
from hoursift.llm.language_model import LanguageModel
from tests.llm.building import (
    EDGE_CASE_ROWS,
    documents,
    generate_random_words,
    read_sample_rows,
)

INT_ARRAY_STRATEGY = st.lists(st.integers(0, 40) | st.integers(0, 2**56)).map(
    lambda x: np.array(x, np.int64)
)
END_TOKEN = b""


@settings(deadline=None, database=None)
@given(INT_ARRAY_STRATEGY, INT_ARRAY_STRATEGY)
def test_encoding_round_trip_and_successor_lookup(values, other_values):
    values, targets = np.sort(values), np.concatenate((values, other_values))
    sequence = EliasFano(np.frombuffer(EliasFano.encode(values), np.uint8))
    assert np.array_equal(sequence[np.arange(len(sequence))], values)
    indices, is_equal = sequence.successor(targets)
    assert np.array_equal(indices, np.searchsorted(values, targets))
    assert np.array_equal(is_equal, np.isin(targets, values))
    columns = [values, other_values]
    assert all(map(np.array_equal, packing.unpack(packing.pack(columns)), columns))


def test_trie_child_lookup_is_scoped_to_parent():
    children = [[], [0, 3], [], [0], [1, 2, 4], []]
    nodes = [
        (parent, label) for parent, labels in enumerate(children) for label in labels
    ]
    buffers = TrieLevel.encode(
        "x", np.cumsum([0, *map(len, children)]), np.array(nodes)[:, 1]
    )
    level = TrieLevel(
        {name: np.frombuffer(data, np.uint8) for name, data in buffers.items()}, "x"
    )
    queries = [(parent, label) for parent in range(-1, 6) for label in range(-1, 9)]
    child_indices = level.children(*np.array(queries).T)
    assert child_indices.tolist() == [
        nodes.index(pair) if pair in nodes else -1 for pair in queries
    ]


def tokens(text):
    return [*(text or "").encode().lower().split(), END_TOKEN]


class ReferenceTrigramModel:
    """Dictionary-based reference implementation of the smoothed trigram model."""

    def __init__(self, texts):
        self.grams = Counter()
        for padded in ([END_TOKEN, END_TOKEN, *tokens(text)] for text in texts):
            for end in range(3, len(padded) + 1):
                self.grams.update(tuple(padded[end - n : end]) for n in (1, 2, 3))
        unigram_counts = {
            ngram[0]: count for ngram, count in self.grams.items() if len(ngram) == 1
        }
        self.tokens = sum(unigram_counts.values())
        self.total = self.tokens + 0.1 * (len(unigram_counts) + 1)

    def prior(self, word):
        return (self.grams[word,] + 0.1) / self.total

    def probability(self, u, v, w):
        weight = 16 * max(self.grams[v,], 1) ** (2 / 3)
        bigram_prob = (self.grams[v, w] + weight * self.prior(w)) / (
            self.grams[v,] + weight
        )
        weight = 64 * (1 + self.tokens * self.prior(u) * self.prior(v)) ** (2 / 3)
        trigram_prob = (self.grams[u, v, w] + weight * bigram_prob) / (
            self.grams[u, v] + weight
        )
        return bigram_prob if v == END_TOKEN else trigram_prob

    def assert_scores(self, text, n_tokens, n_known, unigram_score, score):
        padded = [END_TOKEN, END_TOKEN, *tokens(text)]
        unigram_counts = [self.grams[word,] for word in tokens(text)]
        assert (n_tokens, n_known) == (
            len(unigram_counts),
            np.count_nonzero(unigram_counts),
        )
        assert unigram_score == pytest.approx(
            np.log10(np.add(unigram_counts, 0.1) / self.total).sum()
        )
        expected_score = sum(
            map(math.log10, map(self.probability, padded, padded[1:], padded[2:]))
        )
        assert score == pytest.approx(
            expected_score, abs=0.02 * n_tokens**0.5 + 0.002 * n_tokens
        )


@pytest.mark.parametrize(
    "options",
    [{}, {"shard_tokens": 2000}, {"shard_tokens": 5000, "frequent_words": 0}],
    ids=["few shards", "split words", "rare words"],
)
def test_scores_match_reference_regardless_of_sharding(spark, tmp_path, options):
    rng = random.Random(11)
    rows = [
        (doc_id, " ".join(generate_random_words(rng, rng.randrange(60), 300)))
        for doc_id in range(300)
    ]
    rows += [
        *EDGE_CASE_ROWS[:-1],
        (300, " Hot pair ".join(generate_random_words(rng, 10_000))),
    ]
    reference = ReferenceTrigramModel(text for _, text in rows[50:])
    words = [b"unseen", *(ngram[0] for ngram in reference.grams if len(ngram) == 1)]
    assert sum(
        reference.probability(b"hot", b"pair", word) for word in words
    ) == pytest.approx(1)

    LanguageModel.train(documents(spark, rows[50:]), str(tmp_path), **options)
    scored_rows = (
        LanguageModel(spark, str(tmp_path)).score(documents(spark, rows)).collect()
    )
    assert len(scored_rows) == len(rows)
    for doc_id, *scores in scored_rows:
        reference.assert_scores(dict(rows)[doc_id], *scores)


def test_frequent_words_setting_does_not_affect_scores(spark, tmp_path):
    rng = random.Random(13)
    rows = [
        (doc_id, " ".join(generate_random_words(rng, 30, 2000)))
        for doc_id in range(200)
    ]
    train_df = documents(spark, rows[40:])
    eval_df = documents(spark, [*rows, (-1, "never met " * 9)])

    def train_and_score(model_name, **options):
        model = LanguageModel.train(train_df, str(tmp_path / model_name), **options)
        return {row.doc_id: row.score for row in model.score(eval_df).collect()}

    expected = pytest.approx(train_and_score("all"), abs=1e-9)
    assert train_and_score("none", frequent_words=0) == expected
    assert train_and_score("some", frequent_words=100) == expected


def test_model_trained_on_empty_corpus_has_no_known_tokens(spark, tmp_path):
    model = LanguageModel.train(documents(spark, []), str(tmp_path))
    assert model.score(documents(spark, [(1, "a b")])).collect() == [
        (1, 3, 0, 0.0, 0.0)
    ]
    assert model.score(documents(spark, [])).isEmpty()
    with pytest.raises(FileExistsError):
        LanguageModel.train(documents(spark, []), str(tmp_path))


def test_language_scores_job_beats_unigram_baseline_on_held_out_documents(
    spark, small_tables
):
    texts = dict(read_sample_rows(small_tables, "documents", "doc_id", "text"))
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    reference = ReferenceTrigramModel(
        texts[doc_id] for doc_id in texts.keys() - held_out_ids
    )
    scored_rows = jobs.language_scores(spark, small_tables).collect()
    for row in scored_rows:
        assert (row.held_out, row.train_tokens) == (
            row.doc_id in held_out_ids,
            reference.tokens,
        )
        reference.assert_scores(
            texts[row.doc_id], row.n_tokens, row.n_known, row.base_score, row.score
        )
    assert sum(
        row.score > row.base_score for row in scored_rows if row.held_out
    ) > 0.8 * len(held_out_ids)
