"""Helpers for building small test corpora. All data is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.building import table

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "text_hash row node class count size copies score words content spans window".split()

# ``(doc_id, text)`` rows covering nulls, blank text, a duplicate row and a duplicate ID.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t"),
    (None, "a text without any id at all"),
    (9004, "the very same row twice over"),
    (9004, "the very same row twice over"),
    (9004, "Ünïcödé 🌊 under a taken id 雨水"),
]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text``, ``extra_schema`` and conflicting columns."""
    base_df = table(spark, f"doc_id long, text string{extra_schema}", rows).repartition(
        2
    )
    return base_df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def generate_random_words(
    rng: random.Random, num_words: int, vocab_size: int = 5000
) -> list[str]:
    """Generate random words with a heavily skewed frequency distribution."""
    return [f"w{int(vocab_size ** rng.random())}" for _ in range(num_words)]


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as tuples."""
    rows = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def uses_python_workers(df: DataFrame) -> bool:
    """Return whether the physical plan sends rows to Python workers."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(marker in plan for marker in ("Python", "InArrow", "InPandas"))
