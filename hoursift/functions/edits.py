"""Edit distance that counts a transposition of adjacent characters as a single edit."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hoursift.functions.text import escape_regex

MAX_EDITS = 2


def edit_distance(token: Column, term: str, max_edits: int = MAX_EDITS) -> Column:
    """Return the optimal string alignment distance, or null if it exceeds ``max_edits``.

    Spark's ``levenshtein`` counts a transposition as two edits, so it is correct only when no
    transposition reduces the distance. The remaining cases are handled by comparing the token with
    every single-transposition variant of the term.
    """
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"max_edits must be from 0 to {MAX_EDITS}, not {max_edits}")
    levenshtein = F.levenshtein(token, F.lit(term))
    distance = F.when(~_may_be_within_distance(token, term, max_edits), None).when(
        token == term, 0
    )
    variants = [
        term[:i] + term[i + 1] + term[i] + term[i + 2 :] for i in range(len(term) - 1)
    ]
    if max_edits >= 1 and variants:
        distance = distance.when(token.isin(variants), 1)
    distance = distance.when(levenshtein <= max_edits, levenshtein)
    if max_edits == 2 and variants:
        distance = distance.when(
            _is_transposition_plus_one_edit(token, F.lit(variants), len(variants)), 2
        )
    return distance


def _may_be_within_distance(token: Column, term: str, max_edits: int) -> Column:
    """Prefilter cheaply on length difference and on characters absent from the term.

    Each edit changes the length by at most one and introduces at most one new character.
    """
    term_chars = f"[{escape_regex(term)}]*+" if term else ""
    within_new_char_limit = token.rlike(
        rf"\A(?s:{term_chars}.){{0,{max_edits}}}+{term_chars}\z"
    )
    return (F.abs(F.length(token) - len(term)) <= max_edits) & within_new_char_limit


def _is_transposition_plus_one_edit(
    token: Column, variants: Column, num_variants: int
) -> Column:
    """Check whether the token is a transposed variant plus one edit outside the transposed pair."""
    positions = F.sequence(F.lit(1), F.lit(num_variants))

    def prefix_matches(pos: Column) -> Column:
        return token.startswith(F.left(F.element_at(variants, pos), pos + 1))

    def suffix_matches(pos: Column) -> Column:
        return token.endswith(F.substr(F.element_at(variants, pos), pos))

    def has_one_levenshtein_edit(pos: Column) -> Column:
        pair_intact = prefix_matches(pos) | suffix_matches(pos)
        return pair_intact & (F.levenshtein(token, F.element_at(variants, pos)) == 1)

    def has_second_transposition(pos: Column) -> Column:
        suffix_start = pos + 2
        suffixes = F.transform(
            F.slice(variants, suffix_start, num_variants),
            lambda variant: F.substr(variant, suffix_start),
        )
        return prefix_matches(pos) & F.array_contains(
            suffixes, F.substr(token, suffix_start)
        )

    return F.exists(
        positions,
        lambda pos: has_one_levenshtein_edit(pos) | has_second_transposition(pos),
    )
