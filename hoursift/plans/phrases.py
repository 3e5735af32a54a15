"""Exact and sloppy phrase queries, with support for alternative tokens and wildcard positions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hoursift.functions.logic import all_of
from hoursift.plans.compound import Boolean
from hoursift.plans.positional import PositionalQuery, check_distance
from hoursift.plans.query import Query
from hoursift.plans.terms import Term


@dataclass(frozen=True)
class Phrase(PositionalQuery):
    """Match a sequence of words in a text field.

    Each entry of ``words`` is a token, a list of alternative tokens, or ``None`` to match any
    single token between two others.

    ``slop`` is the maximum gap allowed in a match. Each word is assigned a distinct position in the
    text, and the gap is the maximum minus the minimum of ``position - phrase offset`` over all
    words. One intervening word gives a gap of 1, and transposing two adjacent words gives a gap of
    2. Permutations of identical words count as the same match.
    """

    field: str
    words: Sequence[str | Sequence[str] | None]
    slop: int = 0

    def __post_init__(self) -> None:
        if isinstance(self.words, str):
            raise TypeError("words must be a list of tokens, not one string")
        if not self.words or self.words[0] is None or self.words[-1] is None:
            raise ValueError("a phrase starts and ends with a word")
        if not all(choices for choices, _ in self._slots()):
            raise ValueError("a list of alternatives cannot be empty")
        check_distance("slop", self.slop)
        choice_sets = {frozenset(choices) for choices, _ in self._slots()}
        if self.slop and any(
            left & right for left, right in combinations(choice_sets, 2)
        ):
            raise ValueError(
                "with slop, two lists of alternatives must be equal or disjoint"
            )

    def _slots(self) -> list[tuple[list[str], int]]:
        """Return the allowed tokens and phrase offset for each non-wildcard word."""
        return [
            ([word] if isinstance(word, str) else sorted(set(word)), offset)
            for offset, word in enumerate(self.words)
            if word is not None
        ]

    def needs(self) -> Query:
        terms_by_slot = [
            [Term(self.field, word) for word in choices] for choices, _ in self._slots()
        ]
        return Boolean(
            must=[Boolean(should=alternatives) for alternatives in terms_by_slot]
        )

    def occurrences(self, tokens: Column) -> Column:
        return (
            self._loose_occurrences(tokens)
            if self.slop
            else self._exact_occurrences(tokens)
        )

    def _exact_occurrences(self, tokens: Column) -> Column:
        def match_at(token: Column, start: Column) -> Column:
            is_match = all_of(
                (F.get(tokens, start + offset) if offset else token).isin(choices)
                for choices, offset in self._slots()
            )
            return F.when(
                is_match, F.struct(start.alias("start"), F.lit(0).alias("gap"))
            )

        return F.array_compact(F.transform(tokens, match_at))

    def _loose_occurrences(self, tokens: Column) -> Column:
        """Find the smallest-gap match at each origin (a match's minimum ``position - offset``).

        Each word is greedily assigned the first unused matching position at or after
        ``origin + offset``. Repeated words are processed consecutively, so each only needs to come
        after the previous one. The cost scales with the number of word occurrences times the slop,
        rather than with the number of position combinations.
        """
        sorted_slots = sorted(self._slots())
        slots = F.array(
            *[
                F.struct(
                    F.lit(choices).alias("choices"),
                    F.lit(offset).alias("offset"),
                    F.lit(index > 0 and choices == sorted_slots[index - 1][0]).alias(
                        "repeat"
                    ),
                )
                for index, (choices, offset) in enumerate(sorted_slots)
            ]
        )

        def find_origins(slot: Column) -> Column:
            def get_origin(token: Column, position: Column) -> Column:
                return F.when(
                    F.array_contains(slot["choices"], token), position - slot["offset"]
                )

            return F.array_compact(F.transform(tokens, get_origin))

        def match_from(origin: Column) -> Column:
            def assign_position(positions: Column, slot: Column) -> Column:
                expected_pos = origin + slot["offset"]
                min_repeat_pos = F.when(
                    slot["repeat"], F.try_element_at(positions, F.lit(-1)) + 1
                )
                search_start = F.greatest(expected_pos, min_repeat_pos, F.lit(0))
                search_length = F.greatest(
                    expected_pos + self.slop - search_start + 1, F.lit(0)
                )
                candidates = F.transform(
                    F.slice(tokens, search_start + 1, search_length),
                    lambda token, i: F.when(
                        F.array_contains(slot["choices"], token), search_start + i
                    ),
                )
                return F.concat(positions, F.array(F.array_min(candidates)))

            def build_match(positions: Column) -> Column:
                shifts = F.zip_with(
                    positions, slots, lambda pos, slot: pos - slot["offset"] - origin
                )
                is_match = F.forall(positions, lambda pos: pos.isNotNull()) & (
                    F.array_min(shifts) == 0
                )
                start = F.array_min(positions)
                gap = F.array_max(shifts)
                return F.when(
                    is_match, F.struct(start.alias("start"), gap.alias("gap"))
                )

            return F.aggregate(
                slots, F.array().cast("array<int>"), assign_position, build_match
            )

        origins = F.array_distinct(F.flatten(F.transform(slots, find_origins)))
        return F.array_compact(F.transform(origins, match_from))
