"""Helpers for building small test tables. All data is synthetic."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hoursift import Collection, Index, MatchAll, number, text
from hoursift.functions.hours import HOUR_MS, epoch_ms, instant_to_label
from tests.comparing import bag

RECORD_SCHEMA = "id long, text string, timestamp long, date string"
FIELDS = (text("text"), number("timestamp"))
SEARCH_SCHEMA = (
    "search_id long, must_terms array<string>, should_terms array<string>,"
    " must_not_terms array<string>, min_should_match int, calc_start long, calc_end long"
)


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from literal rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    row_dicts = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct_type)), struct_type
    )


def at(hour: float) -> int:
    """Return the time ``hour`` hours after the start of 2021-03-12, in epoch milliseconds."""
    return epoch_ms("2021-03-12") + round(hour * HOUR_MS)


def label(hour: float) -> str:
    """Return the label of the hourly partition containing ``at(hour)``."""
    return instant_to_label(at(hour))


def record(key: int, words: str | None, hour: float = 1) -> tuple:
    """Build a ``RECORD_SCHEMA`` row whose hour label matches its timestamp."""
    return key, words, at(hour), label(hour)


def records(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from ``RECORD_SCHEMA`` rows."""
    return table(spark, RECORD_SCHEMA, rows)


def make_text_collection(
    spark: SparkSession, texts: Iterable[str | None]
) -> Collection:
    """Create a collection with one record per text, using its position as the ``id``."""
    return Collection(records(spark, map(record, range(10**9), texts)), FIELDS)


def make_read_counting_collection(df: DataFrame) -> tuple[Collection, Accumulator]:
    """Return a collection over ``df`` and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return Collection(df.mapInArrow(count_rows, df.schema), FIELDS), rows_read


def indexed(
    spark: SparkSession, path: Path, rows: Iterable[Sequence], **options
) -> Index:
    """Create an index containing the given rows."""
    index = Index(spark, str(path), FIELDS, **options)
    index.append(records(spark, rows))
    return index


def list_data_files(path: Path) -> set[Path]:
    """List the Parquet files under a directory. Rewritten files always get new names."""
    return set(path.rglob("*.parquet"))


def list_hour_files(path: Path, hour: float) -> set[Path]:
    """List the shard files in one hourly partition of the index at ``path``."""
    return list_data_files(path / "docs" / f"date={label(hour)}")


def read_all_records(index: Index) -> Counter:
    """Return all searchable records as a multiset."""
    return bag(index.search(MatchAll()))


def simulate_append_failure(index: Index, rows: Iterable[Sequence]) -> None:
    """Fail an append after its files are written but before it commits."""
    with pytest.raises(OSError), index.store.batch() as batch:
        index.add(batch, records(index.spark, rows))
        raise OSError("stopped")


def generate_random_texts(
    seed: int, words: Sequence[str], count: int, max_words: int
) -> list[str]:
    """Generate random texts from a small vocabulary to cover repeats and overlaps."""
    rng = random.Random(seed)
    return [
        " ".join(rng.choices(words, k=rng.randint(0, max_words))) for _ in range(count)
    ]
