"""Format-preserving pseudonymisation of PII.

Each value that passes validation is mapped to a valid value of the same format by a keyed
permutation. Equal values get the same pseudonym in every document regardless of punctuation,
distinct values never collide, and text length is preserved. No lookup table or shuffle is needed:
the whole operator is a single built-in Spark SQL expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoursift.functions.logic import evaluate_once
from hoursift.llm.feistel import permute
from hoursift.llm.personal_formats import (
    CANDIDATE_PATTERN,
    FORMATS,
    PiiFormat,
    matches,
    replace_matches,
)


def pseudonymise_text(text: Column, key: str, inverse: bool = False) -> Column:
    """Return a struct of the pseudonymised ``text`` and the ``kinds`` of PII replaced, in order.

    The kinds are ``email``, ``card``, ``iban``, ``ipv4``, ``social_security``, ``date`` and
    ``phone``. Matches that fail validation, such as a card number with a wrong check digit or
    30 February, are left unchanged, as is null text. With ``inverse``, the same key restores the
    original values. The key appears in the query plan, so treat plans and event logs as equally
    sensitive.
    """
    if not key:
        raise ValueError("pseudonyms need a key")

    def build_replacement(value: Column) -> Column:
        def try_encode(format_index: int, fmt: PiiFormat) -> Column:
            encoded = fmt.number(value).withField("format", F.lit(format_index))
            return F.when(value.rlike(f"^(?:{fmt.pattern})$"), encoded)

        def permute_and_decode(encoded: Column) -> Column:
            def decode(digits: Column) -> Column:
                decoded_by_format = (fmt.write(value, digits) for fmt in FORMATS)
                return F.elt(encoded["format"] + 1, *decoded_by_format)

            kind = F.lit([fmt.kind for fmt in FORMATS])[encoded["format"]]
            kind_key = F.concat_ws(":", kind, F.lit(key))
            digits = permute(encoded["digits"], encoded["bases"], kind_key, inverse)
            replaced = F.struct(
                kind.alias("kind"), evaluate_once(digits, decode).alias("new")
            )
            unchanged = F.struct(
                F.lit(None).cast("string").alias("kind"), value.alias("new")
            )
            return F.when(encoded.isNull(), unchanged).otherwise(replaced)

        return evaluate_once(
            F.coalesce(*map(try_encode, range(len(FORMATS)), FORMATS)),
            permute_and_decode,
        )

    def apply_replacements(edits: Column) -> Column:
        new_text = F.when(
            F.size(edits) > 0, replace_matches(text, CANDIDATE_PATTERN, edits["new"])
        ).otherwise(text)
        return F.struct(
            new_text.alias("text"), F.array_compact(edits["kind"]).alias("kinds")
        )

    candidates = F.when(
        text.rlike("[0-9@]"), matches(text, CANDIDATE_PATTERN)
    ).otherwise(F.array())
    return evaluate_once(F.transform(candidates, build_replacement), apply_replacements)


def pseudonymise(docs: DataFrame, key: str, inverse: bool = False) -> DataFrame:
    """Apply ``pseudonymise_text`` to the ``text`` column of each document."""
    return docs.withColumn(
        "text", pseudonymise_text(F.col("text"), key, inverse)["text"]
    )
