"""An index of records and their tokens, stored as Parquet and partitioned by hour.

::

    <path>/docs/date=<label>/...    the documents; each Parquet file is a shard
    <path>/quarantine/...           records without a valid hour label
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from hoursift.functions.hours import Instant, is_hour_label, label_to_epoch_ms
from hoursift.operators.collection import ROW, Collection
from hoursift.operators.documents import to_documents
from hoursift.plans.fields import TEXT, Field, tokens_column
from hoursift.plans.query import Query
from hoursift.sources.layout import rebalance_by_hour
from hoursift.sources.store import Batch, Store

DOCS = "docs"
QUARANTINE = "quarantine"
QUARANTINE_PARTITION = f"_{QUARANTINE}"

DEFAULT_MAX_DOCS = 1000
UNCAPPED = 0


class Index:
    """A searchable archive of records that have a ``timestamp`` and an hour label ``date``.

    ``fields`` is required to create an index. ``max_docs`` limits the documents per shard and
    defaults to 1000. Both are persisted with the index. For large hourly partitions, pass
    ``UNCAPPED`` to size shards by ``spark.sql.adaptive.advisoryPartitionSizeInBytes`` instead. With
    ``keep_dead``, replaced directories are never deleted, so in-flight searches can finish.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fields: Iterable[Field] | None = None,
        max_docs: int | None = None,
        keep_dead: bool = False,
    ) -> None:
        if max_docs is not None and max_docs < 0:
            raise ValueError(f"max_docs cannot be {max_docs}")
        self.spark = spark
        self.store = Store(spark, path, keep_dead)
        properties = self.store.state().properties
        default_max_docs = properties.get("max_docs", DEFAULT_MAX_DOCS)
        stored_fields = properties.get("fields")
        self.max_docs = default_max_docs if max_docs is None else max_docs
        if stored_fields is None and fields is None:
            raise FileNotFoundError(
                f"there is no index at {path}; pass fields to create one"
            )
        self.fields = (
            tuple(fields)
            if stored_fields is None
            else tuple(Field(**field) for field in stored_fields)
        )
        if stored_fields is not None and fields is not None:
            added_fields = properties.get("added_fields", ())
            if {
                *fields,
                *(field for field in self.fields if field.name in added_fields),
            } != set(self.fields):
                raise ValueError(f"the index at {path} has other fields: {self.fields}")

    def exists(self) -> bool:
        """Return whether the index has been written to, even with an empty batch."""
        return self.store.has(DOCS)

    def append(self, records: DataFrame, new_fields: Sequence[Field] = ()) -> list[str]:
        """Append records, partitioned by their supplied ``date``, and return the affected hours.

        Creates the index if it does not exist. Records are not deduplicated, and those without a
        valid label are quarantined. A failed write adds nothing, so it is safe to retry. Any number
        of threads or applications may append concurrently.

        Pass ``new_fields`` to evolve the schema: the records may contain new columns, and the
        fields are added to the index. Existing documents are not rewritten and read as null in the
        new columns.
        """
        with self.store.batch() as batch:
            hours = self.add(batch, records, new_fields)
        self.fields = tuple(dict.fromkeys((*self.fields, *new_fields)))
        return hours

    def add(
        self, batch: Batch, records: DataFrame, new_fields: Sequence[Field] = ()
    ) -> list[str]:
        """Like ``append``, within an existing batch. Scans ``date`` once and full records once."""
        _require_time_columns(records)
        merged_fields = _merge_fields(
            batch.basis.properties.get("fields"), (*self.fields, *new_fields)
        )
        fields = [Field(**field) for field in merged_fields]
        batch.update(
            "fields", lambda stored_fields: _merge_fields(stored_fields, fields)
        )
        batch.update("max_docs", lambda _: self.max_docs)
        if new_fields:
            new_names = {field.name for field in new_fields}
            batch.update(
                "added_fields",
                lambda stored_names: sorted(new_names.union(stored_names or ())),
            )
        # Producers may omit fields that were added after the index was created.
        missing_fields = set(batch.basis.properties.get("added_fields", ())) - set(
            records.columns
        )

        is_valid = is_hour_label(F.col("date"))
        label = F.when(is_valid, F.col("date"))
        invalid_record = F.when(~is_valid, F.struct(*records.columns))
        routed = records.withColumns(
            {"date": label, QUARANTINE_PARTITION: invalid_record}
        )
        # Tokenize after the shuffle so that only the raw records cross the network.
        rebalanced = Collection(
            rebalance_by_hour(routed),
            (field for field in fields if field.name not in missing_fields),
        )
        return self.write(batch, to_documents(rebalanced), may_widen=bool(new_fields))

    def documents(self, records: DataFrame) -> DataFrame:
        """Convert records to this index's stored document format."""
        return to_documents(Collection(records, self.fields))

    def write(
        self,
        batch: Batch,
        documents: DataFrame,
        replacing: Sequence[str] = (),
        may_widen: bool = False,
    ) -> list[str]:
        """Write documents without repartitioning and return their hours. Call once per batch.

        The hourly partitions listed in ``replacing`` are overwritten.
        """
        self.clear(batch, replacing)
        hours = batch.append_divided(
            DOCS,
            documents.withColumn(ROW, F.monotonically_increasing_id()),
            max_rows=self.max_docs,
            otherwise=QUARANTINE,
            may_widen=may_widen,
        )
        batch.describe(DOCS, hours)
        return hours

    def clear(self, batch: Batch, hours: Sequence[str]) -> None:
        """Drop data in ``hours`` that predates the batch. Concurrent changes to them fail the commit."""
        batch.retire(DOCS, hours)
        batch.describe(DOCS, hours)

    def labels(
        self, start: Instant | None = None, end: Instant | None = None
    ) -> list[str]:
        """Return the labels of non-empty hours, from the hour of ``start`` through that of ``end``."""
        return sorted({part.label for part in self.store.parts(DOCS, start, end)})

    def collection(self, documents: DataFrame) -> Collection:
        """Wrap rows of the documents table in a searchable collection."""
        return to_collection(documents, self.store.state().properties)

    def read_hours(self, hours: Iterable[str]) -> Collection:
        """Read the documents for the given hours, skipping hours that are not in the index."""
        parts = self.store.parts_in(DOCS, sorted(set(hours)), self.store.state())
        return self.collection(self.store.read(DOCS, parts))

    def read(
        self, start: Instant | None = None, end: Instant | None = None
    ) -> Collection:
        """Read documents from the hour of ``start`` through that of ``end`` (all by default)."""
        return self.collection(
            self.store.read(DOCS, self.store.parts(DOCS, start, end))
        )

    def search(
        self, query: Query, *, start: Instant | None = None, end: Instant | None = None
    ) -> DataFrame:
        """Return all matching records from the hour of ``start`` through that of ``end``.

        Only those partitions are read. The result has the stored columns, even when empty; use its
        ``transform`` method to recompute any other columns.
        """
        return self.read(start, end).search(query)

    def search_hour(self, query: Query, hour: Instant) -> DataFrame:
        """Return the matching records from all shards of one hour."""
        return self.search(query, start=hour, end=hour)

    def quarantined(self) -> DataFrame:
        """Return the records quarantined for a missing or invalid hour label."""
        if not self.store.has(QUARANTINE):
            return self.read_hours([]).records()
        return self.store.read(QUARANTINE).select(f"{QUARANTINE_PARTITION}.*")

    def hours(
        self, start: Instant | None = None, end: Instant | None = None
    ) -> DataFrame:
        """Return ``date``, ``folder`` and ``start_ms`` for each non-empty hour in the range."""
        date = F.col("date")
        folder = F.concat(F.lit("date="), date)
        labels = pa.array(self.labels(start, end), pa.string())
        hours_df = self.spark.createDataFrame(pa.table({"date": labels}))
        return hours_df.withColumns(
            {"folder": folder, "start_ms": label_to_epoch_ms(date)}
        )


def to_collection(df: DataFrame, properties: Mapping[str, Any]) -> Collection:
    """Wrap stored documents in a collection, with empty token arrays for text fields they predate."""
    fields = [Field(**field) for field in properties["fields"]]
    added_fields = properties.get("added_fields", ())
    added_token_cols = [
        tokens_column(field.name)
        for field in fields
        if field.kind == TEXT and field.name in added_fields
    ]
    fill_exprs = {name: F.coalesce(name, F.array()) for name in added_token_cols}
    return Collection(df.withColumns(fill_exprs) if fill_exprs else df, fields)


def get_distinct_hours(df: DataFrame) -> list[str]:
    """Collect the distinct hour labels. The result is bounded by time span, not data volume."""
    return sorted(row["date"] for row in df.select("date").distinct().collect())


def _merge_fields(
    stored_fields: list[dict] | None, fields: Iterable[Field]
) -> list[dict]:
    merged = {field["name"]: field for field in stored_fields or ()}
    for field in map(asdict, fields):
        if merged.setdefault(field["name"], field) != field:
            raise ValueError(
                f"the index already has another field named {field['name']!r}"
            )
    return list(merged.values())


def _require_time_columns(records: DataFrame) -> None:
    types = {column.name: column.dataType for column in records.schema}
    if types.get("timestamp") != LongType() or types.get("date") != StringType():
        raise ValueError(
            "records need the columns `timestamp bigint` and `date string`"
        )
