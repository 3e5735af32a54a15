"""Tests for tokenization, raw text prefiltering and edit distance."""

import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from hoursift.functions.edits import edit_distance
from hoursift.functions.text import contains_any_fragment, sql_string, tokenize
from tests import brute_force
from tests.building import table

EXAMPLES = {
    "The Coconut-Oil!": ["the", "coconut", "oil"],
    "Don't re-run #V2.1, a@b.test": ["don't", "re", "run", "v2.1", "a", "b.test"],
    "it’s U.S.A. re:ferry a..b": ["it’s", "u.s.a", "re:ferry", "a", "b"],
    "3.14 1,000 a,b 1:2 a.1 1;2": [
        "3.14",
        "1,000",
        "a",
        "b",
        "1",
        "2",
        "a",
        "1",
        "1;2",
    ],
    "foo_bar ___ __x__ a_.b": ["foo_bar", "__x__", "a_", "b"],
    "Éé Straße café's ́x": ["éé", "straße", "café's", "x"],
    "İstanbul ΟΔΟΣ οδος ＳＴＯＲＭ": ["istanbul", "οδοσ", "οδος", "ｓｔｏｒｍ"],
    "a雨水。b ひらカナ": ["a", "雨", "水", "b", "ひ", "ら", "カナ"],
    "go👍🏽🌊x 👩‍🚒 ☂️": ["go", "👍🏽", "🌊", "x", "👩‍🚒", "☂️"],
    "🇫🇷🇩🇪 1️⃣ → €": ["🇫🇷", "🇩🇪", "1️⃣"],
    "a\tb c\r\nd": ["a", "b", "c", "d"],
    "x " + "A" * 300 + " y": ["x", "a" * 255, "a" * 45, "y"],
    "𝐚" * 256: ["𝐚" * 255, "𝐚"],
    "Ⓜ️ aⓂb ⓜ ℹ️info xℹ️": ["ⓜ️", "a", "ⓜ", "b", "ℹ️", "info", "x", "ℹ️"],
    "...": [],
    "": [],
    None: [],
}


def tokenize_texts(spark, texts):
    df = table(spark, "text string", [(text,) for text in texts]).repartition(2)
    return dict(df.select("text", tokenize(F.col("text"))).collect())


def test_tokenize_returns_expected_tokens(spark):
    assert tokenize_texts(spark, EXAMPLES) == EXAMPLES


def test_tokenize_matches_reference_on_random_texts(spark):
    rng = random.Random(1)
    alphabet = "aaBzéİΣß𝐚я019٣__..::''’,;  \n-!…雨のカ́"
    texts = [
        "".join(rng.choices(alphabet, k=rng.randint(1, 12))) for _ in range(20_000)
    ]
    assert tokenize_texts(spark, texts) == {
        text: brute_force.tokens(text) for text in texts
    }


def test_tokenize_handles_long_inputs_without_overflow_or_hang(spark):
    texts = ["a1" * 100_000, "a.b" * 50_000, "a" * 200_000]
    texts += ["_" * 200_000 + " a", " " * 200_000 + "-"]
    assert tokenize_texts(spark, texts) == {
        text: brute_force.tokens(text) for text in texts
    }


def test_prefilter_has_no_false_negatives(spark):
    unicode_case_examples = {"Kelvin ẞ ǅ": ["kelvin", "ß", "ǆ"]}
    predicates = [
        contains_any_fragment(F.lit(text), [token])
        for text, tokens in {**EXAMPLES, **unicode_case_examples}.items()
        for token in tokens
    ]
    assert all(spark.range(1).select(*predicates).first())
    assert (
        not spark.range(1)
        .select(contains_any_fragment(F.lit("Stor m axb"), ["storm", "a.b"]))
        .first()[0]
    )


def test_sql_string_escapes_quotes_and_variable_references(spark):
    values = ["it's", "\\", '"', "${env:HOME}", "🌊", "a\nb", "%_", ""]
    assert list(spark.range(1).selectExpr(*map(sql_string, values)).first()) == values


@pytest.mark.parametrize("term", ["", "a", "ab", "aba", "ab🌊é", "aab🌊b"])
def test_edit_distance_matches_reference(spark, term):
    words = [
        "".join(letters)
        for length in range(7)
        for letters in product("ab🌊é", repeat=length)
    ]
    distance_cols = [
        edit_distance(F.col("word"), term, max_edits) for max_edits in range(3)
    ]
    for word, *actual in (
        table(spark, "word string", zip(words)).select("word", *distance_cols).collect()
    ):
        distance = brute_force.edits(word, term)
        assert actual == [
            distance if distance <= max_edits else None for max_edits in range(3)
        ], word
