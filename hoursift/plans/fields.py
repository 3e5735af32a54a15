"""Searchable field definitions and the column expressions used to query them."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

TEXT = "text"
KEYWORD = "keyword"
NUMBER = "number"


@dataclass(frozen=True)
class Field:
    """A searchable column. Array columns are treated as multi-valued fields.

    A field that is not ``stored`` is searchable but excluded from returned records.
    """

    name: str
    kind: str
    stored: bool = True

    def __post_init__(self) -> None:
        if self.kind not in (TEXT, KEYWORD, NUMBER):
            raise ValueError(f"unknown kind of field: {self.kind!r}")
        if not re.fullmatch(r"[^\W_]\w*", self.name):
            raise ValueError(
                f"a field name is a word without a leading underscore: {self.name!r}"
            )


def text(name: str, stored: bool = True) -> Field:
    """Create a tokenised text field. Non-string values are cast to strings first."""
    return Field(name, TEXT, stored)


def keyword(name: str, stored: bool = True) -> Field:
    """Create a field that treats each value as a single term, preserving case and whitespace."""
    return Field(name, KEYWORD, stored)


def number(name: str, stored: bool = True) -> Field:
    """Create a field whose values are compared numerically."""
    return Field(name, NUMBER, stored)


def tokens_column(name: str) -> str:
    """Return the name of a text field's token column."""
    return f"_tokens_{name}"


def presence_column(name: str) -> str:
    """Return the name of the column that flags whether a non-stored text field had a value."""
    return f"_has_{name}"


class Document:
    """Expose a row's fields as column expressions for use in queries.

    Column names that start with an underscore are reserved for internal use.
    """

    def __init__(self, fields: Iterable[Field], schema: StructType) -> None:
        self.fields = {field.name: field for field in fields}
        self._types = {column.name: column.dataType for column in schema}
        for name in self.fields:
            if name not in self._types and tokens_column(name) not in self._types:
                raise ValueError(
                    f"field {name!r} is not among the columns {list(self._types)}"
                )

    def kind(self, name: str) -> str:
        """Return the field's kind, or raise ``ValueError`` if it is not a searchable field."""
        if name not in self.fields:
            raise ValueError(
                f"unknown field {name!r}; the fields are {list(self.fields)}"
            )
        return self.fields[name].kind

    def record_columns(self) -> list[str]:
        """Return the names of the columns included in output records."""
        unstored_fields = {
            name for name, field in self.fields.items() if not field.stored
        }
        return [
            name
            for name in self._types
            if not name.startswith("_") and name not in unstored_fields
        ]

    def is_single_term(self, name: str) -> bool:
        """Check whether a field is a non-text scalar, which allows Parquet predicate pushdown."""
        return self.kind(name) != TEXT and not self._is_array(name)

    def needs_analysis(self, name: str) -> bool:
        """Check whether a field is a text field that has not been tokenised yet."""
        return self.kind(name) == TEXT and tokens_column(name) not in self._types

    def raw_text(self, name: str) -> Column:
        """Return a field as a string, joining array values with spaces and skipping nulls."""
        if self._is_array(name):
            return F.array_join(F.col(name).cast("array<string>"), " ")
        return F.col(name).cast("string")

    def tokens(self, name: str) -> Column:
        """Return a text field's tokens as an array indexed by token position."""
        if self.kind(name) != TEXT:
            raise ValueError(f"field {name!r} has no positions, because it is not text")
        return F.col(tokens_column(name))

    def terms(self, name: str) -> Column:
        """Return an array of a field's non-null terms: tokens for text fields, values otherwise."""
        if self.kind(name) == TEXT:
            return self.tokens(name)
        values = F.coalesce(name, F.array()) if self._is_array(name) else F.array(name)
        return F.array_compact(values)

    def any_term(self, name: str, predicate: Callable[[Column], Column]) -> Column:
        """Check whether any term in a field satisfies ``predicate``."""
        return (
            predicate(F.col(name))
            if self.is_single_term(name)
            else F.exists(self.terms(name), predicate)
        )

    def present(self, name: str) -> Column:
        """Check whether a field has a non-null value. Empty strings count as present."""
        if self.kind(name) == TEXT and name not in self._types:
            return F.col(presence_column(name))
        if self._is_array(name):
            return F.exists(name, lambda value: value.isNotNull())
        return F.col(name).isNotNull()

    def _is_array(self, name: str) -> bool:
        return isinstance(self._types.get(name), ArrayType)
