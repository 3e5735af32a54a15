"""Convert between typed records and documents, which are lists of named fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegralType, StructType

from hoursift.functions.hours import hour_label
from hoursift.operators.collection import Collection
from hoursift.plans.fields import TEXT, presence_column


def to_documents(records: Collection) -> DataFrame:
    """Prepare records for indexing: add tokens and replace unstored text with presence flags."""
    unstored_fields = [
        field.name
        for field in records.fields
        if field.kind == TEXT and not field.stored
    ]
    presence_flags = {
        presence_column(name): records.doc.present(name) for name in unstored_fields
    }
    return (
        records.analyzed(*records.doc.fields)
        .rows.withColumns(presence_flags)
        .drop(*unstored_fields)
    )


def explode_fields(records: Collection, *keep_columns: str) -> DataFrame:
    """Explode records into one row per present field, with ``field``, ``stored_value`` and ``tokens``."""
    doc = records.doc
    entries = [
        F.when(
            doc.present(field.name),
            F.struct(
                F.lit(field.name).alias("field"),
                (doc.raw_text(field.name) if field.stored else F.lit(None)).alias(
                    "stored_value"
                ),
                doc.terms(field.name).cast("array<string>").alias("tokens"),
            ),
        )
        for field in records.fields
    ]
    exploded_df = records.analyzed(*doc.fields).rows.select(
        *keep_columns, F.inline(F.array(*entries))
    )
    return exploded_df.where(F.col("field").isNotNull())


def _parse_value(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, IntegralType):
        # A cast alone would also accept surrounding spaces.
        value = F.when(value.rlike(r"\A[+-]?[0-9]+\z"), value)
    return value.try_cast(data_type)


def _stored_value(fields: Column, name: str, data_type: DataType) -> Column:
    matches = F.filter(
        fields, lambda entry: (entry["name"] == name) & entry["value"].isNotNull()
    )
    if isinstance(data_type, ArrayType):
        values = F.transform(
            matches, lambda entry: _parse_value(entry["value"], data_type.elementType)
        )
        return F.coalesce(values, F.array())
    return _parse_value(F.get(matches, 0)["value"], data_type)


def from_stored_fields(
    documents: DataFrame, schema: StructType, *keep_columns: str
) -> DataFrame:
    """Rebuild typed records from a ``fields`` column of name-value pairs.

    Array columns in ``schema`` get all non-null values with a matching name; other columns get the
    first. Values that cannot be cast become null. ``date`` is derived from ``timestamp``.
    """
    columns = [
        _stored_value(F.col("fields"), column.name, column.dataType).alias(column.name)
        for column in schema
    ]
    return documents.select(*keep_columns, *columns).withColumn(
        "date", hour_label(F.col("timestamp"))
    )
