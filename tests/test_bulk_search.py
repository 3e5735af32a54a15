"""Test bulk searches, phrases, query trees and synonyms against per-query reference results."""

import random
from collections import Counter
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from hoursift import Collection, Synonyms
from hoursift.functions.hours import HOUR_MS
from hoursift.jobs import bulk_search
from hoursift.jobs.tables import POSTS, QUERY_NODES, SEARCH_REQUESTS
from hoursift.operators import ranking, term_lists
from hoursift.operators.query_trees import search_query_trees
from hoursift.operators.saved_searches import SavedSearches
from hoursift.operators.spelling import suggest
from hoursift.operators.synonyms import direct_synonyms, group_hits, synonym_groups
from hoursift.operators.timelines import count_requests
from hoursift.sources.scratch import CHECKPOINT_DIR
from tests import brute_force
from tests.building import (
    FIELDS,
    SEARCH_SCHEMA,
    at,
    make_read_counting_collection,
    list_data_files,
    indexed,
    label,
    generate_random_texts,
    record,
    records,
    table,
    make_text_collection,
)
from tests.comparing import assert_same_rows, bag

WORDS = ["a", "b", "c", "ab", "abc", "it's", "🌊"]
EDGE_CASE_TERMS = [None, "", "A", "a b", "a%", "absent"]
NODE_SCHEMA = (
    "node_id long, parent_id long, occur string, kind string, terms array<string>,"
    " min_should_match int"
)

TEXTS = generate_random_texts(5, WORDS, 80, 6)
# Include duplicate keys with different texts, plus exact duplicates of the first rows.
DATED_ROWS = [record(key % 30, text, key % 4) for key, text in enumerate(TEXTS)]
DATED_ROWS += [*DATED_ROWS[:10], record(40, None)]
ROWS = [*DATED_ROWS, (41, "a b c", at(1), None), (42, "a b c", at(1), label(1) + "?")]


@pytest.fixture
def posts(spark):
    return Collection(records(spark, ROWS), FIELDS)


def tokenize_row(row):
    return (row[1] or "").split()


def generate_random_terms(rng, max_terms):
    if rng.random() < 0.1:
        return None
    return rng.choices(WORDS * 5 + EDGE_CASE_TERMS, k=rng.randint(0, max_terms))


def filter_rows_by_time_range(start, end):
    rows = [
        row
        for row in DATED_ROWS
        if start is None or row[2] // HOUR_MS >= start // HOUR_MS
    ]
    return [row for row in rows if end is None or row[2] // HOUR_MS <= end // HOUR_MS]


def generate_random_searches():
    rng = random.Random(6)
    return [
        (
            search_id,
            *(generate_random_terms(rng, max_terms) for max_terms in (2, 4, 1)),
            rng.choice([None, -1, 0, 1, 2, 9]),
            rng.choice([None, -(2**63), at(0), at(1.5), at(3)]),
            rng.choice([None, 2**63 - 1, at(1), at(2.9)]),
        )
        for search_id in range(120)
    ]


def compute_expected_hits(must, should, must_not, min_should_match, start, end):
    must, should, must_not = (
        set(terms or ()) - {None} for terms in (must, should, must_not)
    )
    rows = filter_rows_by_time_range(start, end)
    corpus = [tokenize_row(row) for row in rows]
    for row, tokens in zip(rows, corpus):
        meets_minimum = len(should & set(tokens)) >= max(
            min_should_match or 0, not must
        )
        if must <= set(tokens) and meets_minimum and not must_not & set(tokens):
            yield row, sum(
                brute_force.bm25(term, tokens, corpus) for term in [*must, *should]
            )


def test_saved_searches(spark, posts, list_size):
    searches = generate_random_searches()
    saved_searches = SavedSearches(table(spark, SEARCH_SCHEMA, searches), "text")
    expected_hits, expected_top_k = [], []
    for search_id, *search in searches:
        ranked = sorted(
            compute_expected_hits(*search),
            key=lambda hit: (-round(hit[1], 6), hit[0][0]),
        )
        expected_hits += [(search_id, *row) for row, _ in ranked]
        expected_top_k += [
            (search_id, rank, row[0], score)
            for rank, (row, score) in enumerate(ranked[:3], start=1)
        ]
    assert bag(saved_searches.hits(posts)) == bag(expected_hits)
    assert_same_rows(saved_searches.top_k(posts, "id", k=3), expected_top_k)


def test_saved_searches_top_k_scans_source_once(spark):
    source, rows_read = make_read_counting_collection(records(spark, ROWS))
    searches = SavedSearches(
        table(spark, SEARCH_SCHEMA, [(1, ["a"], *[None] * 5)]), "text"
    )
    assert searches.top_k(source, "id").count() == 10 and rows_read.value == len(ROWS)


def test_request_counts(spark, posts, list_size):
    bounds = [-(2**63), at(0), at(1) - 1, at(1), at(2.5), at(99), 2**63 - 1]
    requests = list(product(WORDS + EDGE_CASE_TERMS, bounds, bounds))
    expected = []
    for request_id, (term, start, end) in enumerate(requests):
        dates = [
            row[3]
            for row in filter_rows_by_time_range(start, end)
            if term in tokenize_row(row)
        ]
        expected.append(
            (request_id, len(dates), min(dates, default=None), max(dates, default=None))
        )
    schema = "request_id long, term string, calc_start long, calc_end long"
    requests_df = table(
        spark,
        schema,
        [(request_id, *request) for request_id, request in enumerate(requests)],
    )
    assert bag(count_requests(posts, "text", requests_df)) == bag(expected)


def test_watch_list(spark, posts, list_size):
    rng = random.Random(7)
    phrases = list(enumerate(generate_random_terms(rng, 3) for _ in range(150)))
    expected = []
    for watch_id, phrase in phrases:
        counts = [
            (row[0], brute_force.count_phrase_occurrences(tokenize_row(row), phrase))
            for row in ROWS
        ]
        authors = [author for author, count in counts if count]
        expected.append(
            (watch_id, len(authors), sum(n for _, n in counts), len(set(authors)))
        )
    watch_list_df = table(spark, "watch_id long, terms array<string>", phrases)
    assert bag(term_lists.screen_watch_list(posts, "text", watch_list_df, "id")) == bag(
        expected
    )


@pytest.mark.parametrize(
    "terms", [[], ["it's", "🌊", "b", "b", *EDGE_CASE_TERMS]], ids=["empty", "odd"]
)
def test_listed_terms(spark, posts, list_size, terms):
    result_df = term_lists.search_listed_terms(
        posts, "text", table(spark, "term string", zip(terms))
    )
    matched = [(*row, sorted(set(terms) & set(tokenize_row(row)))) for row in ROWS]
    assert bag(result_df) == bag(row for row in matched if row[-1])


def test_synonym_table_scores_match_literal_query(spark, posts, list_size):
    pairs_df = table(
        spark, "term string, equivalent string", [("b", "a"), ("a", None), ("b", "c")]
    )
    scores_df = term_lists.score_listed_synonyms(
        posts, "text", direct_synonyms(pairs_df, "a")
    )
    assert_same_rows(
        scores_df, ranking.score(posts, Synonyms("text", ["a", "b"]), details=True)
    )


def node_matches(node, nodes, tokens):
    node_id, _, _, kind, terms, min_should_match = node
    first_term = terms[0] if terms else None
    if kind != "boolean":
        return {
            "all": True,
            "term": first_term in tokens,
            "prefix": first_term is not None
            and any(token.startswith(first_term) for token in tokens),
            "phrase": brute_force.count_phrase_occurrences(tokens, terms) > 0,
        }.get(kind, False)

    def evaluate_children(*occur_types):
        return [
            node_matches(n, nodes, tokens)
            for n in nodes
            if n[1] == node_id and n[2] in occur_types
        ]

    required = evaluate_children("must", "filter")
    meets_minimum = sum(evaluate_children("should")) >= max(
        min_should_match or 0, not required
    )
    return all(required) and meets_minimum and not any(evaluate_children("must_not"))


def assert_tree_hits(spark, posts, nodes):
    roots = [node for node in nodes if node[1] is None]
    expected = [
        (root[0], *row)
        for root in roots
        for row in ROWS
        if node_matches(root, nodes, tokenize_row(row))
    ]
    assert bag(
        search_query_trees(posts, "text", table(spark, NODE_SCHEMA, nodes))
    ) == bag(expected)


def test_random_query_trees(spark, posts, list_size):
    rng, nodes = random.Random(8), []
    leaf_kinds = ["term", "term", "prefix", "phrase", "all", "all", "none", "Term"]
    occur_types = [
        "must",
        "filter",
        "should",
        "should",
        "should",
        "must_not",
        "MUST",
        None,
    ]

    def add_subtree(parent_id, depth):
        node_id = len(nodes)
        kind = (
            "boolean"
            if rng.random() < (0.9, 0.6, 0.5, 0.1)[depth]
            else rng.choice(leaf_kinds)
        )
        min_should_match = rng.choice([None, None, -1, 0, 1, 2])
        nodes.append(
            (
                node_id,
                parent_id,
                rng.choice(occur_types),
                kind,
                generate_random_terms(rng, 2),
                min_should_match,
            )
        )
        for _ in range(
            rng.randint(0, 4 if kind == "boolean" else 1) if depth < 3 else 0
        ):
            add_subtree(node_id, depth + 1)

    for _ in range(80):
        add_subtree(None, 0)
    rootless_cycle = [
        (-1, -2, "must", "boolean", None, 0),
        (-2, -1, "must", "boolean", None, 0),
    ]
    assert_tree_hits(
        spark, posts, [*nodes, *rootless_cycle, (-3, -9, "must", "all", None, None)]
    )


def test_empty_query_tree_table(spark, posts):
    assert_tree_hits(spark, posts, [])


def test_query_tree_exceeding_expression_depth_limit(spark, posts):
    nodes = [
        (0, None, None, "boolean", None, None),
        (99, 25, "must", "term", ["a"], None),
    ]
    for depth in range(1, 26):
        nodes.append((depth, depth - 1, "must_not", "boolean", None, None))
        nodes.append((-depth, depth - 1, "filter", "all", None, None))
    assert_tree_hits(spark, posts, nodes)


@pytest.mark.parametrize("from_index", [False, True], ids=["raw", "indexed"])
def test_long_lists_and_deep_trees_do_not_checkpoint_full_corpus(
    spark, tmp_path, from_index
):
    rows = [
        record(key, "a b" if key % 100 == 0 else f"unrelated {key}")
        for key in range(300)
    ]
    corpus = Collection(records(spark, rows), FIELDS)
    corpus = indexed(spark, tmp_path, rows).read() if from_index else corpus
    phrases = [(0, ["a", "b"]), *((key, ["a", f"w{key}"]) for key in range(1, 10_001))]
    nodes = [
        (depth, depth - 1 or None, "must", "boolean", None, None)
        for depth in range(1, 17)
    ]
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR))
    files_before = list_data_files(checkpoint_dir)

    watch_list_df = table(spark, "watch_id long, terms array<string>", phrases)
    screened_df = term_lists.screen_watch_list(corpus, "text", watch_list_df, "id")
    assert bag(screened_df.where("hits > 0")) == bag([(0, 3, 3, 3)])
    deep_tree_df = table(
        spark, NODE_SCHEMA, [*nodes, (17, 16, "must", "prefix", ["b"], None)]
    )
    assert bag(search_query_trees(corpus, "text", deep_tree_df)) == bag(
        (1, *row) for row in rows[::100]
    )
    checkpoints = (
        pq.read_table(file).to_pylist()
        for file in list_data_files(checkpoint_dir) - files_before
    )
    assert not any("unrelated" in str(content) for content in checkpoints)


def test_query_tree_job_on_sample_tables(spark, small_tables):
    nodes = QUERY_NODES.read(spark, small_tables).collect()
    children = {}
    for node in nodes:
        children.setdefault(node.parent_id, []).append(node)

    def flatten_subtree(node):
        return [
            node,
            *(
                descendant
                for child in children.get(node.node_id, ())
                for descendant in flatten_subtree(child)
            ),
        ]

    posts = POSTS.collection(spark, small_tables).tokens("text", "post_id").collect()
    expected = [
        (tree[0].node_id, post_id)
        for tree in map(flatten_subtree, children[None])
        for post_id, tokens in posts
        if node_matches(tree[0], list(map(tuple, tree)), tokens)
    ]
    assert bag(bulk_search.query_tree_hits(spark, small_tables)) == bag(expected)


def test_long_synonym_chains_form_connected_components(spark, list_size):
    rng, pairs, expected = random.Random(9), [], {}
    for prefix, size in (("p", 300), ("q", 40), ("🌊", 3), ("ｚ", 1)):
        chain = [f"{prefix}{number}" for number in rng.sample(range(size), size)]
        pairs += [rng.sample(edge, 2) for edge in zip(chain, chain[1:] + chain[-1:])]
        expected.update(dict.fromkeys(chain, min(chain)))
    pairs += [("ｚ0", "🌊1"), ("p1", None), ("q1", "q2"), ("q1", "q2")]
    expected.update({term: "ｚ0" for term in expected if term.startswith("🌊")})
    groups_df = synonym_groups(table(spark, "term string, equivalent string", pairs))
    assert bag(groups_df) == bag(expected.items())


def test_group_hits_count_each_document_once(spark, posts, list_size):
    pairs = [
        ("b", "a"),
        ("a", "c"),
        ("c", "b"),
        ("ab", "ab"),
        ("🌊", "A"),
        ("abc", None),
    ]

    def count_matching_docs(terms):
        return sum(bool(set(terms) & set(tokenize_row(row))) for row in ROWS)

    expected = [
        (
            term,
            min(group),
            len(group),
            count_matching_docs([term]),
            count_matching_docs(group),
        )
        for group in (["a", "b", "c"], ["ab"], ["🌊", "A"])
        for term in group
    ]
    result_df = group_hits(
        posts, "text", table(spark, "term string, equivalent string", pairs)
    )
    assert bag(result_df) == bag(expected)


def find_closest_terms(query_terms, doc_freq):
    for term in set(query_terms) - set(doc_freq):
        candidates = [word for word in doc_freq if abs(len(word) - len(term)) <= 2]
        ranked = sorted(
            (brute_force.edits(term, word), -doc_freq[word], word)
            for word in candidates
        )
        top_k = enumerate(ranked[:3], start=1)
        yield from (
            (term, rank, word, distance, -neg_freq)
            for rank, (distance, neg_freq, word) in top_k
            if distance <= 2
        )


def test_spelling_suggestions(spark, list_size):
    rng = random.Random(10)

    def generate_words(alphabet, count):
        return [
            "".join(rng.choices(alphabet, k=rng.randint(1, 7))) for _ in range(count)
        ]

    long_word = "abcdefghijklmnopqrstuvwxyz"
    corpus = [
        *generate_random_texts(11, generate_words("abcé𝐚", 300), 200, 6),
        long_word,
    ]
    doc_freq = Counter(word for text in corpus for word in set(text.split()))
    query_terms = [
        *generate_words("aabbcé𝐚A? ", 300),
        "ba" + long_word[2:-2] + "zy",
        "x" * 400,
    ]
    terms_df = table(spark, "term string", zip([*query_terms, "", None]))
    assert bag(suggest(make_text_collection(spark, corpus), "text", terms_df)) == bag(
        find_closest_terms(query_terms, doc_freq)
    )


def test_spelling_job_on_sample_tables(spark, small_tables):
    posts = POSTS.collection(spark, small_tables).tokens("text").collect()
    doc_freq = Counter(word for post in posts for word in set(post.tokens))
    query_terms = [
        row.term
        for row in SEARCH_REQUESTS.read(spark, small_tables).collect()
        if row.term
    ]
    assert bag(bulk_search.suggest_spelling(spark, small_tables)) == bag(
        find_closest_terms(query_terms, doc_freq)
    )
