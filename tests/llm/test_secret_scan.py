"""Test secret scanning rules against reference regexes and learned formats on held-out data."""

import hashlib
import random
import re
import string
from itertools import product

import pyarrow as pa
import pytest

from hoursift.llm import jobs
from hoursift.llm.automata import infer_automaton
from hoursift.llm.secret_scan import label_with_rules, learn_formats, scan_secrets
from tests.comparing import bag
from tests.llm.building import EDGE_CASE_ROWS, documents, read_sample_rows

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 6),
    ("access", "AKIA[A-Z0-9]+", 20),
    ("hex", "[0-9a-f]+", 24),
]

# All credentials in this file are synthetic test data.
EDGE_CASE_TEXTS = [
    f"🌊é API_KEY' :  \"{'0a' * 12}\" and {'f' * 23}",
    f"token=short secret=token=abcdef AKIA{'X' * 15} xAKIA{'7' * 30}",
    "toKen=kelvinsign ſecret=longletters PASSWD:\nnextline",
    "a1" * 100_000,
]


def find_expected_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[match.lastindex or 0]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def generate_fake_key(rng):
    return "mk_test_" + "".join(
        rng.choices(string.ascii_uppercase + string.digits * 3, k=20)
    )


def test_state_merging_recovers_source_grammar():
    rng = random.Random(5)
    automaton = infer_automaton(
        "x" + "ab" * int(rng.expovariate(0.7)) for _ in range(3000)
    )
    assert len(automaton.targets) == 4
    assert 2 ** -automaton.bits("xab") == pytest.approx(0.25, abs=0.03)
    assert automaton.bits("x" + "ab" * 30) < 35 < automaton.bits("x" + "ba" * 30)
    strings = (
        "".join(chars) for length in range(9) for chars in product("xab", repeat=length)
    )
    assert 0.9 < sum(2 ** -automaton.bits(value) for value in strings) <= 1


@pytest.mark.parametrize("count", [0, 5, 200])
def test_batch_bit_costs_match_scalar_costs(count):
    rng = random.Random(7)
    automaton = infer_automaton(generate_fake_key(rng) for _ in range(50))
    values = [generate_fake_key(rng)[: rng.randrange(29)] for _ in range(count)]
    batch_costs = automaton.bits_of_each(pa.array(values, pa.string()))
    assert batch_costs.tolist() == list(map(automaton.bits, values))


def test_rules_match_reference_regexes(spark):
    rows = [*EDGE_CASE_ROWS, *enumerate(EDGE_CASE_TEXTS)]
    docs = documents(spark, rows)
    for train_df in (docs, docs.limit(0)):
        results = scan_secrets(
            docs, learn_formats(label_with_rules(train_df))
        ).collect()
        spans = [(doc_id, [span[:3] for span in spans]) for doc_id, spans in results]
        assert bag(spans) == bag(
            (doc_id, find_expected_spans(text)) for doc_id, text in rows
        )


def test_detects_unlabeled_credentials_by_learned_format(spark):
    rng = random.Random(6)
    names = ["configuration", "international", "release_notes", "understanding"]
    labeled_texts = [f"api_key = {generate_fake_key(rng)}" for _ in range(100)]
    clean_texts = [
        f"{rng.choice(names)}-v{version} {rng.choice(names)}" for version in range(600)
    ]
    unlabeled_texts = [f"use {generate_fake_key(rng)} here" for _ in range(10)]
    train_df = documents(spark, enumerate(labeled_texts + clean_texts[::2]))
    test_df = documents(spark, enumerate(unlabeled_texts + clean_texts[1::2]))

    spans_by_doc = dict(
        scan_secrets(test_df, learn_formats(label_with_rules(train_df))).collect()
    )
    assert {
        doc_id: [span[:4] for span in spans]
        for doc_id, spans in spans_by_doc.items()
        if spans
    } == {doc_id: [("learned", 4, 32, "assign")] for doc_id in range(10)}


@pytest.mark.parametrize(
    ("prefix", "alphabet", "length"),
    [("", string.ascii_letters, 24), ("", string.digits, 20), ("ZQ", "XYZ789", 5)],
    ids=["letters only", "digits only", "short"],
)
def test_detects_unlabeled_credentials_of_any_length_and_alphabet(
    spark, prefix, alphabet, length
):
    rng = random.Random(8)
    # These credentials are synthetic test data.
    test_key, *train_keys = (
        prefix + "".join(rng.choices(alphabet, k=length)) for _ in range(101)
    )
    words = [
        "".join(rng.choices("aeioulnrst", k=rng.randint(1, 9))) for _ in range(4000)
    ]
    texts = [*(f"token={key}" for key in train_keys), " ".join(words[::2])]
    formats = learn_formats(label_with_rules(documents(spark, enumerate(texts))))

    test_df = documents(spark, [(0, f"an é{test_key}."), (1, " ".join(words[1::2]))])
    spans_by_doc = dict(scan_secrets(test_df, formats).collect())
    assert [span[:3] for span in spans_by_doc[0]] == [("learned", 4, 4 + len(test_key))]
    assert spans_by_doc[1] == []


def test_rare_numeric_tokens_are_not_flagged(spark):
    rng = random.Random(9)
    # The credentials and numbers are synthetic test data.
    labeled_texts = [f"token={rng.randbytes(20).hex()}" for _ in range(100)]
    numbers = [str(rng.randrange(10**15, 10**16)) for _ in range(20)]
    words = ["".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(100_000)]
    docs = documents(spark, enumerate([*labeled_texts, *numbers, " ".join(words)]))
    results = scan_secrets(docs, learn_formats(label_with_rules(docs))).collect()
    assert {span.kind for row in results for span in row.spans} == {"assign", "hex"}


def test_job_reports_rule_matches(spark, medium_tables):
    texts = dict(read_sample_rows(medium_tables, "documents", "doc_id", "text"))
    report = jobs.document_secrets(spark, medium_tables).collect()
    assert len(report) == len(texts)
    for doc_id, *counts, digest, spans in report:
        expected_spans = find_expected_spans(texts[doc_id])
        serialized_spans = [":".join(map(str, span)) for span in expected_spans]
        assert counts == [
            sum(span[0] == kind for span in expected_spans)
            for kind, *_ in REFERENCE_RULES
        ]
        assert digest == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        assert set(serialized_spans) <= set(spans.split(","))
