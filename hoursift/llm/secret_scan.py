"""Credential detection using regex rules and learned token formats.

One automaton is trained per kind of labelled credential, and baseline automata are trained on
non-secret tokens. In addition to rule matches, the scan reports any token that is far more likely
under a credential automaton than under the baselines.
"""

from __future__ import annotations

import heapq
import re
import zlib
from collections.abc import Iterator, Mapping
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from hoursift.llm.arrays import EncodedWords, segment_ids, split_batches, split_words
from hoursift.llm.automata import Automaton, infer_automaton, build_repetition_automaton
from hoursift.llm.documents import text_or_empty
from hoursift.sources.scratch import stage_table


class Rule(NamedTuple):
    """Regex rule for credentials of at least ``shortest`` characters.

    The credential is the last capture group, or the whole match if there are no groups.
    """

    kind: str
    pattern: str
    shortest: int


RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        6,
    ),
    Rule("access", "AKIA[A-Z0-9]{16,}", 20),
    Rule("hex", "[0-9a-f]{24,}", 24),
)
LEARNED, ORDINARY = "learned", "ordinary"

_TOKEN_CHAR = "[A-Za-z0-9+/_-]"
_TOKEN_PATTERN = f"{_TOKEN_CHAR}+"
_SEPARATORS = re.sub(_TOKEN_CHAR.encode(), b"", bytes(range(256)))
# Numbers and long tokens get separate automata. Words would dominate a shared sample, causing every
# number to be misclassified as a credential.
_ORDINARY_KINDS = {
    ORDINARY: ".",
    "ordinary_number": "^[0-9+/_-]+$",
    "ordinary_long": ".{12}",
}
_REPETITION_KIND = "ordinary_repetition"
_NON_SECRET_KINDS = (*_ORDINARY_KINDS, _REPETITION_KIND)
# Slightly above the per-character entropy of random base64. Values that cost more match no format.
_MAX_BITS_PER_CHARACTER = 6.5

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "format": pa.string(),
            "evidence": pa.float64(),
        }
    )
)


def label_with_rules(docs: DataFrame, max_per_kind: int = 1000) -> DataFrame:
    """Build (``kind``, ``value``) training examples from rule matches and tokens of unmatched texts.

    Scans every text. Each task keeps the ``max_per_kind`` values with the smallest hashes per kind.
    """

    def sample_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        samples = {
            kind: set() for kind in (*(rule.kind for rule in RULES), *_ORDINARY_KINDS)
        }
        for batch in split_batches(batches):
            is_unmatched = np.ones(len(batch), bool)
            for row, rule, _, credential in _iter_rule_matches(batch["text"]):
                samples[rule.kind].add(credential)
                is_unmatched[row] = False
            tokens = _tokenise(batch["text"].filter(is_unmatched)).distinct
            for kind, pattern in _ORDINARY_KINDS.items():
                matching_tokens = tokens.filter(
                    pc.match_substring_regex(tokens, pattern)
                )
                samples[kind].update(matching_tokens.to_pylist())
            for kind, values in samples.items():
                samples[kind] = set(
                    heapq.nsmallest(max_per_kind, values, key=_sample_key)
                )
        for kind, values in samples.items():
            if values:
                yield pa.record_batch(
                    {"kind": [kind] * len(values), "value": list(values)}
                )

    return docs.select(text_or_empty().alias("text")).mapInArrow(
        sample_examples, "kind string, value string"
    )


def learn_formats(
    examples: DataFrame,
    max_per_kind: int = 1000,
    max_length: int = 256,
    max_kinds: int = 100,
) -> dict[str, Automaton]:
    """Fit one automaton per ``kind`` on the labelled examples in the ``value`` column.

    Each is fitted on a sample of at most ``max_per_kind`` distinct values of up to ``max_length``
    visible ASCII characters. Rows with nulls are ignored, and more than ``max_kinds`` kinds raise
    ``ValueError``. The kinds ``ordinary``, ``ordinary_number`` and ``ordinary_long`` are non-secrets.
    """
    valid_df = examples.select("kind", "value").dropna()
    valid_df = valid_df.where(
        F.col("value").rlike(rf"\A[!-~]{{1,{max_length}}}\z")
    ).distinct()
    value_hash = F.crc32("value")
    valid_df = stage_table(
        valid_df.withColumn("bits", F.length(F.bin(value_hash))), "examples"
    ).rows
    # A histogram of hash bit lengths gives a cutoff that limits how many values must be sorted.
    histogram_agg = F.sort_array(F.collect_list(F.struct("bits", "count")))
    histograms = (
        valid_df.groupBy("kind", "bits").count().groupBy("kind").agg(histogram_agg)
    )
    if len(histograms := histograms.take(max_kinds + 1)) > max_kinds:
        raise ValueError(f"the examples have more than {max_kinds} kinds")

    formats = {
        ORDINARY: infer_automaton([]),
        _REPETITION_KIND: build_repetition_automaton(),
    }
    for kind, histogram in sorted(histograms):
        offsets = accumulate((count for _, count in histogram), initial=0)
        max_hash_bits = max(
            bits
            for (bits, _), offset in zip(histogram, offsets)
            if offset < max_per_kind
        )
        candidates_df = valid_df.where(
            (F.col("kind") == kind) & (F.col("bits") <= max_hash_bits)
        )
        formats[kind] = infer_automaton(
            row.value
            for row in candidates_df.orderBy(value_hash, "value").take(max_per_kind)
        )
    return formats


def scan_secrets(
    docs: DataFrame, formats: Mapping[str, Automaton], min_evidence: float = 20.0
) -> DataFrame:
    """Return each ``doc_id`` with its secret ``spans``, sorted by start, then by ``RULES`` order.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, the best-fitting
    ``format``, and ``evidence``: the log-likelihood ratio, in bits, of that format to ordinary text.
    Each rule's leftmost non-overlapping matches are all kept. Tokens outside them become ``learned``
    spans if their evidence is at least ``min_evidence``. Empty and null texts have no spans.
    """

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            spans = pa.array(
                _find_secret_spans(batch["text"], formats, min_evidence), _SPANS_TYPE
            )
            yield batch.drop_columns("text").append_column("spans", spans)

    schema = docs.select(
        "doc_id", F.lit(None).cast(from_arrow_type(_SPANS_TYPE)).alias("spans")
    ).schema
    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(
        scan_partition, schema
    )


def _sample_key(value: str) -> tuple[int, str]:
    return zlib.crc32(value.encode()), value


def _tokenise(texts: pa.Array) -> EncodedWords:
    return split_words(texts, _SEPARATORS)


def _iter_matching_texts(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    """Yield (row, text) for matching texts. Arrow filters out non-matches far faster than ``re``."""
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist():
        yield row, texts[row].as_py()


def _iter_rule_matches(
    texts: pa.Array,
) -> Iterator[tuple[int, Rule, tuple[int, int], str]]:
    for rule in RULES:
        pattern = re.compile(rule.pattern, re.ASCII)
        for row, text in _iter_matching_texts(texts, rule.pattern):
            for match in pattern.finditer(text):
                if len(match[pattern.groups]) >= rule.shortest:
                    yield row, rule, match.span(), match[pattern.groups]


def _best_format(
    value: str, formats: Mapping[str, Automaton]
) -> tuple[str | None, float]:
    costs = {kind: automaton.bits(value) for kind, automaton in formats.items()}
    baseline_cost = min(costs.pop(kind) for kind in _NON_SECRET_KINDS if kind in costs)
    best_cost, kind = min(zip(costs.values(), costs), default=(np.inf, None))
    if best_cost > _MAX_BITS_PER_CHARACTER * (len(value) + 1):
        return None, 0.0
    return kind, baseline_cost - best_cost


def _find_candidate_secrets(
    texts: pa.Array, formats: Mapping[str, Automaton], min_evidence: float
) -> tuple[dict[str, tuple[str | None, float]], list[int]]:
    """Return the format and evidence of each candidate secret, and the rows that contain any."""
    tokens = _tokenise(texts)
    costs = {
        kind: automaton.bits_of_each(tokens.distinct)
        for kind, automaton in formats.items()
    }
    baseline_costs = np.min(
        [costs.pop(kind) for kind in _NON_SECRET_KINDS if kind in costs], axis=0
    )
    is_candidate = (
        baseline_costs - np.min(list(costs.values()), axis=0, initial=np.inf)
        >= min_evidence
    )
    candidates = tokens.distinct.filter(is_candidate).to_pylist()
    rows = np.unique(segment_ids(tokens.per_text)[is_candidate[tokens.codes]])
    return {value: _best_format(value, formats) for value in candidates}, rows.tolist()


def _find_secret_spans(
    texts: pa.Array, formats: Mapping[str, Automaton], min_evidence: float
) -> list[list]:
    spans = [[] for _ in range(len(texts))]
    for row, rule, span, credential in _iter_rule_matches(texts):
        spans[row].append((rule.kind, *span, *_best_format(credential, formats)))
    candidates, rows = _find_candidate_secrets(texts, formats, min_evidence)
    for row in rows:
        text = texts[row].as_py()
        is_rule_match = np.zeros(len(text), bool)
        for _, start, end, *_ in spans[row]:
            is_rule_match[start:end] = True
        for token in re.finditer(_TOKEN_PATTERN, text):
            kind, evidence = candidates.get(token[0], (None, 0.0))
            if kind and not is_rule_match[token.start() : token.end()].any():
                spans[row].append((LEARNED, *token.span(), kind, evidence))
    return [sorted(row_spans, key=lambda span: span[1]) for row_spans in spans]
