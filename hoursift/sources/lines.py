"""Strict validation of raw CSV and JSON lines with ``text``, ``timestamp`` and ``date`` fields.

Spark's built-in CSV and JSON readers repair or coerce invalid input such as stray quotes, quoted
numbers and duplicate keys. An archive should reject such lines with a reason, so each line is
validated individually here. Both parsers keep the input columns and add ``text``, ``timestamp``,
``date`` and ``reason``, which is null for valid lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from hoursift.functions.hours import is_hour_label
from hoursift.functions.logic import is_true

RECORD_COLUMNS = ("text", "timestamp", "date")
CSV_HEADER = ",".join(RECORD_COLUMNS)

# A single RFC 4180 field, quoted or unquoted.
_CSV_FIELD = r'("(?:[^"]++|"")*+"|[^",\r\n]*+)'
_CSV_RECORD = rf"\A{_CSV_FIELD},{_CSV_FIELD},{_CSV_FIELD}\z"


def read_lines(
    reader: DataFrameReader | DataStreamReader, path: str, suffix: str
) -> DataFrame:
    """Read text files into ``file_name`` and ``line``, using ``spark.read`` or ``readStream``."""
    lines = reader.option("pathGlobFilter", f"*{suffix}").text(path)
    return lines.select("_metadata.file_name", F.col("value").alias("line"))


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def parse_csv(lines: DataFrame) -> DataFrame:
    """Parse ``line`` as a single CSV record, without trimming whitespace.

    The rejection reasons are ``header``, ``malformed``, ``bad_timestamp`` and ``bad_date``.
    """
    line = F.col("line")
    text, timestamp, date = (_unquote(F.col("_fields")[index]) for index in range(3))
    is_valid_timestamp = timestamp.rlike(r"\A-?[0-9]{1,18}\z")
    reason = (
        F.when(line == CSV_HEADER, "header")
        .when(F.col("_fields").isNull(), "malformed")
        .when(~is_valid_timestamp, "bad_timestamp")
        .when(~is_hour_label(date), "bad_date")
    )
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"{_CSV_FIELD},"), 1
    )
    parsed_df = lines.withColumn(
        "_fields", F.explode(F.array(F.when(line.rlike(_CSV_RECORD), fields)))
    )
    columns = {"text": text, "timestamp": timestamp.try_cast("long"), "date": date}
    return parsed_df.withColumns({**columns, "reason": reason}).drop("_fields")


def _parse_json_variant(line: Column) -> Column:
    """Parse a line as a variant; null unless it is exactly one JSON value with no duplicate keys.

    The variant parser ignores trailing content after the first value. To detect it, the line is
    wrapped in an array that ends with a sentinel: the line's own hash, which it cannot contain.
    """
    sentinel = F.sha2(line, 256)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), line, F.lit(',"'), sentinel, F.lit('"]'))
    )
    elements = wrapped.try_cast("array<variant>")
    return F.when(F.get(elements, 1).try_cast("string") == sentinel, F.get(elements, 0))


def parse_json(lines: DataFrame) -> DataFrame:
    """Parse ``line`` as a single JSON object. Extra fields are ignored, and ``text`` is optional.

    The rejection reasons are ``malformed``, ``bad_timestamp``, ``bad_date`` and ``bad_text``.
    """
    record = F.col("_record")
    fields = (
        F.try_variant_get(record, f"$.{name}", "variant") for name in RECORD_COLUMNS
    )
    text, timestamp, date = fields

    def has_type(value: Column, *types: str) -> Column:
        return is_true(F.schema_of_variant(value).isin(*types))

    reason = (
        F.when(record.isNull() | ~F.col("line").rlike(r"\A\s*+\{"), "malformed")
        .when(~has_type(timestamp, "BIGINT"), "bad_timestamp")
        .when(~is_hour_label(date.try_cast("string")), "bad_date")
        .when(text.isNotNull() & ~has_type(text, "STRING", "VOID"), "bad_text")
    )
    parsed_df = lines.withColumn(
        "_record", F.explode(F.array(_parse_json_variant(F.col("line"))))
    )
    columns = {
        "text": text.try_cast("string"),
        "timestamp": timestamp.try_cast("long"),
        "date": date.try_cast("string"),
    }
    return parsed_df.withColumns({**columns, "reason": reason}).drop("_record")
