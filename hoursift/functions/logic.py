"""Helpers for combining column expressions."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_FULL_PRECISION_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def _tree_reduce(
    combine: Callable[[Column, Column], Column], exprs: Sequence[Column]
) -> Column:
    """Reduce as a balanced tree; chaining 1,000 expressions would overflow Catalyst's stack."""
    if len(exprs) == 1:
        return exprs[0]
    middle = len(exprs) // 2
    return combine(
        _tree_reduce(combine, exprs[:middle]), _tree_reduce(combine, exprs[middle:])
    )


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; true for empty input."""
    return _tree_reduce(operator.and_, list(conditions) or [F.lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; false for empty input."""
    return _tree_reduce(operator.or_, list(conditions) or [F.lit(False)])


def total(values: Iterable[Column]) -> Column:
    """Sum columns row-wise; 0 for empty input."""
    return _tree_reduce(operator.add, list(values) or [F.lit(0)])


def is_true(condition: Column) -> Column:
    """Evaluate a condition, treating null as false."""
    return condition.eqNullSafe(True)


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true for each row."""
    return total(is_true(condition).cast("int") for condition in conditions)


def array_sum(values: Column, weight_fn: Callable[[Column], Column]) -> Column:
    """Sum ``weight_fn`` over the elements of an array, returning a double."""
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + weight_fn(value))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)`` without recomputing an expensive value per element in a lambda."""
    return F.get(F.transform(F.array(value), func), 0)


def fingerprint(*columns: Column | str) -> Column:
    """Return a SHA-256 digest of columns of any type, to shuffle instead of the full values."""
    return F.unhex(F.sha2(F.to_json(F.struct(*columns), _FULL_PRECISION_OPTIONS), 256))
