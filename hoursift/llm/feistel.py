"""A keyed permutation of short mixed-radix digit sequences, as a Spark SQL expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hoursift.functions.logic import evaluate_once

_ROUNDS = 10


def permute(
    digits: Column, bases: Column, key: Column, inverse: bool = False
) -> Column:
    """Apply a keyed bijection to a digit array, keeping each digit below its position's base.

    Uses an alternating Feistel network whose halves are the even and odd positions. Each round
    shifts every digit in one half, modulo its base, by a value derived from the SHA-256 of the key,
    round number and other half. The network covers the domain exactly, so needs no cycle walking.
    """
    rounds = range(_ROUNDS)

    def apply_round(state: Column, round_idx: Column, bases: Column) -> Column:
        def is_active(position: Column) -> Column:
            return position % 2 == round_idx % 2

        def shift_active_half(digest: Column) -> Column:
            def shift_digit(digit: Column, position: Column) -> Column:
                shift = F.pmod(F.xxhash64(digest, position), bases[position])
                shifted = digit - shift if inverse else digit + shift
                return F.when(
                    is_active(position), F.pmod(shifted, bases[position])
                ).otherwise(digit)

            return F.transform(state, shift_digit)

        inactive_half = F.filter(state, lambda _, position: ~is_active(position)).cast(
            "array<string>"
        )
        message = F.concat_ws(
            ",", key, round_idx, bases.cast("array<string>"), inactive_half
        )
        return evaluate_once(F.sha2(message, 256), shift_active_half)

    def apply_all_rounds(bases: Column) -> Column:
        round_order = F.lit(list(rounds[::-1] if inverse else rounds))
        initial_state = digits.cast("array<long>")
        return F.aggregate(
            round_order,
            initial_state,
            lambda state, round_idx: apply_round(state, round_idx, bases),
        )

    return evaluate_once(bases, apply_all_rounds)
