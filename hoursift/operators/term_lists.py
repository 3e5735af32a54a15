"""Document matching against an arbitrarily large table of terms and phrases.

A list that passes a size check is inlined into the scan as a hash set, avoiding a shuffle. A larger
list is joined with the document tokens, and only the matches are staged and joined back. Both
strategies give the same result.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoursift.functions.text import sql_string
from hoursift.operators.collection import DOC_ID, Collection
from hoursift.operators.ranking import score
from hoursift.operators.vocabulary import count_occurrences
from hoursift.plans.fields import Document, tokens_column
from hoursift.plans.terms import Synonyms
from hoursift.sources.scratch import collect_if_small, stage_table

FOUND = "_found"

# Terminates a prefix key. Tokens never contain this marker or a space, the phrase separator.
_PREFIX_MARK = "%"


def phrase_key(terms: Column) -> Column:
    """Build the lookup key for a term or phrase, or null if it cannot match consecutive tokens."""
    all_valid = F.forall(terms, lambda term: term.rlike(rf"\A[^ {_PREFIX_MARK}]+\z"))
    return F.when((F.size(terms) > 0) & all_valid, F.array_join(terms, " "))


def prefix_key(prefix: Column) -> Column:
    """Build the lookup key for a token prefix, or null if it cannot match any token."""
    return F.when(~prefix.contains(" "), F.concat(prefix, F.lit(_PREFIX_MARK)))


def single_terms(phrases: DataFrame) -> DataFrame:
    """Return each distinct ``term`` from watch list entries whose ``terms`` has one element."""
    unigrams = phrases.select(
        F.when(F.size("terms") == 1, F.get("terms", 0)).alias("term")
    )
    return unigrams.dropna().distinct()


def with_found(collection: Collection, field: str, keys: DataFrame) -> Collection:
    """Add ``FOUND``: the field's matches from a one-column table of keys, one per occurrence."""
    keys = keys.toDF("_key").dropna().distinct()
    key_rows = collect_if_small(keys)
    if key_rows is None:
        matches = stage_table(
            find_keys_by_doc_id(collection, field, keys), "found", weight=F.size(FOUND)
        )
        docs = collection.rows.withColumn(DOC_ID, collection.identity(field))
        docs = docs.join(matches.for_lookup(), DOC_ID, "left").drop(DOC_ID)
        return collection.with_rows(
            docs.withColumn(FOUND, F.coalesce(FOUND, F.array()))
        )
    matches = F.expr(
        _found_keys_sql(f"`{tokens_column(field)}`", [row["_key"] for row in key_rows])
    )
    docs = collection.analyzed(field).rows
    return collection.with_rows(docs.withColumn(FOUND, F.explode(F.array(matches))))


def _phrase_keys_sql(tokens: str, lengths: Iterable[int]) -> str:
    """Build SQL for the n-gram keys of the given lengths starting at position ``place``."""
    valid_lengths = f"filter(array({', '.join(map(str, lengths))}), n -> place + n <= size({tokens}))"
    return f"transform({valid_lengths}, n -> array_join(slice({tokens}, place + 1, n), ' '))"


def _prefix_keys_sql(lengths: Iterable[int]) -> str:
    """Build SQL for the prefix keys of ``token`` with the given lengths."""
    valid_lengths = (
        f"filter(array({', '.join(map(str, lengths))}), n -> n <= length(token))"
    )
    return f"transform({valid_lengths}, n -> left(token, n) || '{_PREFIX_MARK}')"


def _found_keys_sql(tokens: str, keys: list[str]) -> str:
    """Build SQL for the term, prefix and phrase keys that match a token array.

    SQL is used because the Column API makes one JVM call for every literal in a list.
    """

    def to_sql_list(values: Iterable[str]) -> str:
        return f"({', '.join(map(sql_string, sorted(set(values))))})"

    prefixes = {key for key in keys if key.endswith(_PREFIX_MARK)}
    words = [key for key in keys if " " not in key and key not in prefixes]
    phrases = [key.split(" ") for key in keys if " " in key]
    parts = ["cast(array() AS array<string>)"]
    if words:
        parts.append(f"filter({tokens}, token -> token IN {to_sql_list(words)})")
    if prefixes:
        token_prefixes = _prefix_keys_sql(
            sorted({len(prefix) - 1 for prefix in prefixes})
        )
        all_prefixes = f"flatten(transform({tokens}, token -> {token_prefixes}))"
        parts.append(f"filter({all_prefixes}, key -> key IN {to_sql_list(prefixes)})")
    if phrases:
        starts_phrase = (
            f"token IN {to_sql_list(phrase[0] for phrase in phrases)} AND token || ' ' ||"
            f" get({tokens}, place + 1) IN {to_sql_list(' '.join(phrase[:2]) for phrase in phrases)}"
        )
        candidates = _phrase_keys_sql(tokens, sorted(set(map(len, phrases))))
        matches = (
            f"filter({candidates}, key -> key IN {to_sql_list(map(' '.join, phrases))})"
        )
        matches_per_token = f"transform({tokens}, (token, place) -> if({starts_phrase}, {matches}, NULL))"
        parts.append(f"flatten(array_compact({matches_per_token}))")
    return f"concat({', '.join(parts)})"


def find_keys_by_doc_id(
    collection: Collection, field: str, keys: DataFrame
) -> DataFrame:
    """Return ``FOUND`` for each ``DOC_ID`` (the collection's ``identity``) that matches any key."""
    tokens = f"`{tokens_column(field)}`"
    key = F.col("_key")
    staged_keys = stage_table(keys.toDF("_key").dropna().distinct(), "term-list")
    is_prefix = key.endswith(_PREFIX_MARK)
    phrase_lengths, prefix_lengths = staged_keys.rows.agg(
        F.collect_set(F.when(~is_prefix, F.size(F.split(key, " ")))),
        F.collect_set(F.when(is_prefix, F.length(key) - 1)),
    ).first()
    key_exprs = [_prefix_keys_sql(prefix_lengths)] if prefix_lengths else []
    if multiword_lengths := [length for length in phrase_lengths if length > 1]:
        key_exprs.append(_phrase_keys_sql(tokens, multiword_lengths))
    derived_keys = [
        f"flatten(transform({tokens}, (token, place) -> {sql}))" for sql in key_exprs
    ]
    candidates = f"concat({', '.join([tokens, *derived_keys])})"

    return (
        collection.with_rows(
            collection.rows.withColumn(DOC_ID, collection.identity(field))
        )
        .analyzed(field)
        .rows.select(DOC_ID, F.posexplode(F.expr(candidates)).alias("_place", "_key"))
        .join(staged_keys.for_lookup(), "_key", "left_semi")
        .distinct()
        .groupBy(DOC_ID)
        .agg(F.collect_list("_key").alias(FOUND))
    )


def with_found_terms(
    collection: Collection, field: str, terms: DataFrame
) -> Collection:
    """Apply ``with_found`` using the single tokens in the ``term`` column as keys."""
    return with_found(collection, field, terms.select(phrase_key(F.array("term"))))


def search_listed_terms(
    collection: Collection, field: str, terms: DataFrame
) -> DataFrame:
    """Return the records containing any ``term`` in a table, with sorted ``matched_terms``."""
    hits = with_found_terms(collection, field, terms).rows.where(F.size(FOUND) > 0)
    matched_terms = F.sort_array(F.array_distinct(FOUND)).alias("matched_terms")
    return hits.select(*collection.doc.record_columns(), matched_terms)


@dataclass(frozen=True)
class _FoundSynonyms(Synonyms):
    """A synonym query that reads precomputed occurrences from ``FOUND``."""

    def occurrences(self, doc: Document) -> Column:
        return F.col(FOUND)


def score_listed_synonyms(
    collection: Collection, field: str, terms: DataFrame
) -> DataFrame:
    """Score all ``term`` values as one term, returning records with ``score`` and ``occurrences``."""
    annotated = with_found_terms(collection, field, terms)
    return score(annotated, _FoundSynonyms(field, ()), details=True)


def screen_watch_list(
    collection: Collection, field: str, phrases: DataFrame, author_col: str
) -> DataFrame:
    """Count ``hits``, ``occurrences`` and ``authors`` for each ``watch_id`` in a watch list.

    An entry matches where its ``terms`` equal consecutive tokens; occurrences may overlap.
    """
    entries = phrases.select("watch_id", phrase_key(F.col("terms")).alias("_key"))
    annotated = with_found(collection, field, entries.select("_key")).rows
    by_author = count_occurrences(annotated, FOUND, "_key", author_col)
    totals = by_author.groupBy("_key").agg(
        F.sum("doc_freq").alias("hits"),
        F.sum("total_freq").alias("occurrences"),
        F.count(author_col).alias("authors"),
    )
    return (
        entries.join(totals, "_key", "left").drop("_key").fillna(0, totals.columns[1:])
    )
