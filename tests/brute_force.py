"""Plain Python reference implementations of tokenization, edit distance and scoring."""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Sequence
from functools import cache
from itertools import groupby


def _classify_char(character: str) -> str:
    category = unicodedata.category(character)
    if unicodedata.name(character, "").startswith(("CJK UNIFIED", "HIRAGANA")):
        return "solitary"
    if category == "Nd":
        return "digit"
    return {"L": "letter", "M": "mark"}.get(category[0], "other")


def tokens(text: str) -> list[str]:
    """Tokenize text one character at a time. Emoji are not supported."""
    lowered = [character.lower()[0] for character in text]
    char_types = [*map(_classify_char, lowered), "other"]
    token_ids, prev_type, current_id = [], "other", 0
    for position, character in enumerate(lowered):
        char_type = char_types[position]
        next_type = char_types[position + 1]
        if char_type == "mark" and prev_type in ("letter", "solitary"):
            token_ids.append(current_id)
            continue
        joiners = (
            {"letter": ".:'’", "digit": ".,;'’"}.get(prev_type, "")
            if prev_type == next_type
            else ""
        )
        is_word_char = char_type in ("letter", "digit") or character in "_" + joiners
        current_id += not is_word_char or prev_type == "solitary"
        token_ids.append(
            current_id if is_word_char or char_type == "solitary" else None
        )
        prev_type = char_type
    runs = groupby(zip(token_ids, lowered), key=lambda pair: pair[0])
    words = [
        "".join(character for _, character in run)
        for token_id, run in runs
        if token_id is not None
    ]
    words = [word for word in words if word.strip("_")]
    return [word[i : i + 255] for word in words for i in range(0, len(word), 255)]


@cache
def edits(one: str, other: str) -> int:
    """Return the optimal string alignment distance between two strings."""
    if not one or not other:
        return len(one) + len(other)
    costs = [
        edits(one[1:], other) + 1,
        edits(one, other[1:]) + 1,
        edits(one[1:], other[1:]) + (one[0] != other[0]),
    ]
    if len(one) > 1 and one[1] + one[0] == other[:2]:
        costs.append(edits(one[2:], other[2:]) + 1)
    return min(costs)


def count_phrase_occurrences(
    words: Sequence[str], phrase: Sequence[str | None] | None
) -> int:
    """Count the occurrences of a phrase, including overlapping ones."""
    if not phrase:
        return 0
    return sum(
        list(words[i : i + len(phrase)]) == list(phrase) for i in range(len(words))
    )


def idf(term: str, corpus: Sequence[Sequence[str]]) -> float:
    """Return a term's inverse document frequency over the non-empty documents."""
    doc_count = sum(map(bool, corpus))
    doc_freq = sum(term in words for words in corpus)
    return math.log(1 + (doc_count - doc_freq + 0.5) / (doc_freq + 0.5))


def saturation(
    term_freq: float, words: Sequence[str], corpus: Sequence[Sequence[str]]
) -> float:
    """Return the length-normalized BM25 term frequency factor that scales the IDF."""
    mean_length = sum(map(len, corpus)) / sum(map(bool, corpus))
    return term_freq / (term_freq + 1.2 * (0.25 + 0.75 * len(words) / mean_length))


def bm25(term: str, words: Sequence[str], corpus: Sequence[Sequence[str]]) -> float:
    """Return a term's BM25 score for one document."""
    return idf(term, corpus) * saturation(words.count(term), words, corpus)
