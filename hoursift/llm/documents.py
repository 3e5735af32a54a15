"""Helpers for joining results computed on narrow tables back to their source documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoursift.sources.scratch import stage_table

# The hash distinguishes different texts with duplicate or null IDs.
KEY = ("doc_id", "text_hash")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def key_columns() -> list[Column]:
    """Return the column expressions for ``KEY``."""
    return [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]


def stage_keys(df: DataFrame) -> DataFrame:
    """Materialise keys so Spark can detect and broadcast a small set instead of shuffling text."""
    return stage_table(df.select(*KEY), "document-keys").rows


def document_join_condition(docs: DataFrame, keys: DataFrame) -> Column:
    """Build the null-safe condition for joining documents to a staged table on ``KEY``."""
    hash_matches = F.xxhash64(docs["text"]) == keys["text_hash"]
    return docs["doc_id"].eqNullSafe(keys["doc_id"]) & hash_matches


def only(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose key is in the staged ``keys`` table."""
    return docs.join(keys, document_join_condition(docs, keys), "left_semi")


def without(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose key is not in the staged ``keys`` table."""
    return docs.join(keys, document_join_condition(docs, keys), "left_anti")
