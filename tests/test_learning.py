"""Tests for learning from relevance judgments and the corpus, with held-out evaluation."""

import math
import random
import statistics
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hoursift.functions import neighbours
from hoursift.jobs import exploration, relevance, relevance_sql
from hoursift.jobs.tables import ARTICLES, POSTS
from hoursift.operators import similar_terms
from hoursift.operators.learned_ranking import RankingModel
from hoursift.operators.relevance import expand_searches, evaluate_ranking, tune_bm25
from hoursift.operators.similar_terms import (
    CooccurrenceConfig,
    propose_synonyms,
    find_similar_pairs,
)
from tests.building import table, make_text_collection
from tests.comparing import assert_same_rows, bag, connect

SEARCH_SCHEMA = "search_id long, must_terms array<string>, should_terms array<string>, held_out boolean"


def test_learned_ranking_beats_mean_baseline_without_label_leakage(
    spark, medium_tables, tmp_path
):
    with connect(medium_tables) as conn:
        pairs = conn.sql(relevance_sql.JUDGED_PAIRS).fetchall()
        flipped_grades_sql = """
            SELECT judgments.* REPLACE (if(held_out, 3 - grade, grade) AS grade)
            FROM judgments JOIN saved_searches USING (search_id)
        """
        conn.sql(flipped_grades_sql).write_parquet(str(tmp_path / "judgments.parquet"))
        for name in ("articles", "saved_searches"):
            conn.sql(f"FROM {name}").write_parquet(str(tmp_path / f"{name}.parquet"))

    predictions = relevance.learn_ranking(spark, medium_tables).collect()
    held_out = [
        (search_id, article_id, grade)
        for search_id, article_id, is_test, grade in pairs
        if is_test
    ]
    assert_same_rows([row[:3] for row in predictions], held_out)
    assert all(0 <= row.predicted <= 3 for row in predictions)
    train_mean = statistics.mean(grade for _, _, is_test, grade in pairs if not is_test)
    error = math.hypot(*(row.predicted - row.mean_grade for row in predictions))
    assert error <= 0.9 * math.hypot(
        *(train_mean - row.mean_grade for row in predictions)
    )

    retrained_df = relevance.learn_ranking(spark, str(tmp_path)).drop("mean_grade")
    assert_same_rows(retrained_df, [(*row[:2], row.predicted) for row in predictions])


@pytest.mark.parametrize(("grades", "expected"), [([], 0.0), ([2.0, 2.0], 2.0)])
def test_model_predicts_constant_for_empty_or_identical_labels(spark, grades, expected):
    model = RankingModel.fit(table(spark, "mean_grade double", zip(grades)), ["text"])
    assert spark.range(1).select(model.prediction()).first()[0] == expected


def test_ndcg_matches_hand_computed_value(spark, list_size):
    searches_df = table(
        spark, SEARCH_SCHEMA, [(1, ["a"], ["a", None], True), (2, None, None, None)]
    )
    grades = [(1, 0, 1), (1, 1, 3), (1, 1, 2), (1, 1, None), (1, 2, 2), (2, 0, 0)]
    judgments_df = table(spark, "search_id long, id long, grade int", grades)
    metrics_df = evaluate_ranking(
        make_text_collection(spark, ["a", "a b", None]),
        "text",
        "id",
        searches_df,
        judgments_df,
    )
    ndcg = (1 + 2.5 / math.log2(3) + 2 / 2) / (2.5 + 2 / math.log2(3) + 1 / 2)
    assert_same_rows(
        metrics_df.drop("k1", "b"), [(1, True, 3, ndcg), (2, False, 1, 0.0)]
    )


def test_bm25_tuning_selects_lowest_params_without_usable_judgments(spark):
    searches_df = table(spark, SEARCH_SCHEMA, [(1, ["a"], None, None)])
    judgments_df = table(
        spark, "search_id long, id long, grade int", [(1, 0, -1), (1, 9, 3), (9, 0, 3)]
    )
    tuning_df = tune_bm25(
        make_text_collection(spark, ["a"]),
        "text",
        "id",
        searches_df,
        judgments_df,
        [(2, 1), (1, 1), (1, 0)],
    )
    assert bag(tuning_df) == bag(
        [(2, 1, 0, 0, False), (1, 1, 0, 0, False), (1, 0, 0, 0, True)]
    )


def test_query_expansion_stops_without_hits_or_new_terms(spark):
    searches_df = table(
        spark, SEARCH_SCHEMA, [(1, ["a", None], ["a"], None), (2, None, ["z"], None)]
    )
    expansions_df = expand_searches(
        make_text_collection(spark, ["a b", "b c", "d", None]),
        "text",
        "id",
        searches_df,
    )
    assert bag(expansions_df.drop("weight")) == bag([(1, 1, "b"), (1, 2, "c")])


def test_finds_synthetic_synonyms(spark):
    """Use 40 synthetic synonym pairs whose terms share context words but never co-occur."""
    rng = random.Random(13)
    vocabulary = [f"w{i}" for i in range(300)]
    contexts = [rng.sample(vocabulary, 8) for _ in range(40)]
    corpus = ["", None, *["spam0 w1 w2 spam1"] * 2000]
    for _ in range(12_000):
        pair_id = rng.randrange(40)
        before, after = rng.sample(contexts[pair_id], 2)
        noise = " ".join(rng.choices(vocabulary, k=4))
        corpus.append(f"{noise} {before} {rng.choice('ab')}{pair_id} {after}")

    synonyms_df = propose_synonyms(
        make_text_collection(spark, corpus).tokens("text"), CooccurrenceConfig(window=1)
    )
    top_synonyms = dict(
        synonyms_df.where(F.col("synonym_rank") == 1)
        .select("term", "synonym")
        .collect()
    )
    assert (
        sum(top_synonyms.get(f"a{pair_id}") == f"b{pair_id}" for pair_id in range(40))
        >= 38
    )
    assert "spam0" not in top_synonyms


def brute_force_similar_pairs(weights, min_similarity):
    profiles = {}
    for term, context, weight in weights:
        profiles.setdefault(term, {})[context] = weight
    for left, right in combinations(sorted(profiles), 2):
        shared_contexts = profiles[left].keys() & profiles[right].keys()
        cosine = sum(
            profiles[left][context] * profiles[right][context]
            for context in shared_contexts
        )
        if cosine >= min_similarity:
            yield left, right, cosine, len(shared_contexts)


@pytest.mark.parametrize("least", [0.2, 0.45])
def test_similar_pairs_match_brute_force_for_long_profiles(spark, monkeypatch, least):
    rng, weights = random.Random(14), []
    for term_id in range(60):
        vector = {f"c{int(400 ** rng.random())}": rng.random() for _ in range(300)}
        weights += [
            (f"t{term_id}", context, vector[context] / math.hypot(*vector.values()))
            for context in vector
        ]
        assert len(vector) > 64
    monkeypatch.setattr(similar_terms, "_TERMS_PER_BLOCK", 8)
    profiles_df = table(spark, "term string, context string, weight double", weights)
    assert_same_rows(
        find_similar_pairs(profiles_df, least),
        brute_force_similar_pairs(weights, least),
    )


def get_shuffle_write_bytes(spark):
    sc = spark.sparkContext._jsc.sc()
    sc.listenerBus().waitUntilEmpty()
    return sc.statusStore().executorList(True).head().totalShuffleWrite()


def test_identical_profiles_do_not_cause_quadratic_shuffle(spark, monkeypatch):
    monkeypatch.setattr(similar_terms, "usage_profiles", lambda df, _: df)
    terms = [f"t{i:04d}" for i in range(1500)]
    weights = [(term, context, 0.5) for term in terms for context in "abc"]
    expected = [
        (term, rank, synonym, 0.75, 3)
        for term in terms
        for rank, synonym in enumerate(
            [other for other in terms[:6] if other != term][:5], start=1
        )
    ]
    bytes_before = get_shuffle_write_bytes(spark)
    profiles_df = table(spark, "term string, context string, weight double", weights)
    assert_same_rows(propose_synonyms(profiles_df), expected)
    assert 0 < get_shuffle_write_bytes(spark) - bytes_before < 1000 * len(terms)


def test_cooccurrence_counts_sum_correctly_across_chunks(monkeypatch):
    monkeypatch.setattr(neighbours, "_TOKENS_AT_ONCE", 20)
    rng = random.Random(15)
    expected = Counter()
    actual = Counter()
    corpus = [rng.choices("abcdé🌊", k=rng.randint(1, 9)) for _ in range(40)]
    for words in corpus:
        for pos, word in enumerate(words):
            context_words = [
                other for other in words[pos + 1 : pos + 4] if other != word
            ]
            expected.update(
                frozenset((word, other)) for other in (word, *context_words)
            )
    batches = (
        pa.record_batch(
            {"words": [neighbours.SEPARATOR.join(words)], "size": [len(words)]}
        )
        for words in corpus
    )
    rows = pa.Table.from_batches(neighbours.count(batches, window=3)).to_pylist()
    words_by_id = {row["one"]: row["word"] for row in rows}
    for row in rows:
        for neighbour_id, count in zip(row["others"], row["counts"], strict=True):
            actual[frozenset((row["word"], words_by_id[neighbour_id]))] += count
    assert len(rows) > len(words_by_id) and actual == expected


def test_multi_pass_profiles_match_single_pass(spark, monkeypatch):
    corpus = [f"a{i % 20} b{i % 20} c{i % 10} n{i}" for i in range(400)]
    tokens_df = make_text_collection(spark, corpus).tokens("text")
    single_pass_rows = similar_terms.usage_profiles(tokens_df).collect()
    monkeypatch.setattr(similar_terms, "_NEIGHBOURS_PER_TURN", 1)
    assert len(single_pass_rows) == 120
    assert_same_rows(similar_terms.usage_profiles(tokens_df), single_pass_rows)


def test_texts_without_tokens_produce_no_synonyms(spark):
    assert propose_synonyms(
        make_text_collection(spark, ["...", None]).tokens("text")
    ).isEmpty()


def test_learned_synonyms_match_brute_force_top_k(spark, medium_tables):
    tokens_df = POSTS.collection(spark, medium_tables).tokens("text")
    for field in ("title", "body", "captions"):
        tokens_df = tokens_df.union(
            ARTICLES.collection(spark, medium_tables).tokens(field)
        )
    candidates_by_term = {}
    weights = similar_terms.usage_profiles(tokens_df).collect()
    for left, right, cosine, shared_count in brute_force_similar_pairs(weights, 0.2):
        for term, synonym in (
            ((left, right), (right, left)) if shared_count >= 3 else ()
        ):
            candidates_by_term.setdefault(term, []).append(
                (-round(cosine, 6), synonym, cosine, shared_count)
            )
    expected = [
        (term, rank, *candidate[1:])
        for term, candidates in candidates_by_term.items()
        for rank, candidate in enumerate(sorted(candidates)[:5], start=1)
    ]
    assert len(candidates_by_term) > 100
    assert_same_rows(exploration.learn_synonyms(spark, medium_tables), expected)
