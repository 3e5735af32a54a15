"""Read and write WARC files (ISO 28500) as DataFrames.

Each record has two binary columns. ``head`` holds the raw bytes of the WARC header, plus the HTTP
header if the content block is an HTTP message. ``payload`` holds the rest of the block.
"""

from __future__ import annotations

import gzip
import io
import re
import string
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoursift.functions.logic import evaluate_once
from hoursift.sources.files import Folder, parallel_map

RECORD_SCHEMA = "head binary, payload binary"

_LINE_END, _BLANK_LINE = "\r\n", "\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Base32 alphabets used by Spark's ``conv`` and by RFC 4648.
_SPARK_DIGITS = string.digits + string.ascii_uppercase[:22]
_BASE32_DIGITS = string.ascii_uppercase + "234567"

_BATCH_BYTES = 4 << 20
_CONTENT_LENGTH = re.compile(rb"(?im)^content-length:[ \t]*(\d+)[ \t]*\r?$")
_HTTP_CONTENT_TYPE = re.compile(rb"(?im)^content-type:[ \t]*application/http")
_HEADER_END = re.compile(rb"\r?\n\r?\n")


def payload_digest(payload: Column) -> Column:
    """Return the payload's Base32-encoded SHA-1 digest, as used in web archives."""

    def hex_to_base32(digest: Column) -> Column:
        groups = (
            F.conv(F.substring(digest, start, 10), 16, 32) for start in range(1, 41, 10)
        )
        padded = F.concat(*(F.lpad(group, 8, "0") for group in groups))
        return F.translate(padded, _SPARK_DIGITS, _BASE32_DIGITS)

    return evaluate_once(F.sha1(payload), hex_to_base32)


def header(name: str) -> Column:
    """Extract a WARC header field from the ``head`` column, or null if it is missing or empty."""
    warc_header = F.substring_index(F.col("head").cast("string"), _BLANK_LINE, 1)
    value = F.regexp_extract(warc_header, rf"(?i)\n\Q{name}\E:[ \t]*([^\r\n]*)", 1)
    return F.nullif(value, F.lit(""))


def build_capture_header(
    record_id: Column,
    url: Column,
    date: Column,
    digest: Column,
    length: Column,
    refers_to: Column,
) -> Column:
    """Build the headers for an HTML response record, or a revisit record if ``refers_to`` is set.

    ``digest`` and ``length`` describe the full payload in both cases. A null URL is written as
    ``about:blank``, and whitespace in URLs is percent-encoded to prevent header injection.
    """

    def format_header(start_line: str, fields: dict[str, Column]) -> Column:
        field_lines = (
            F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()
        )
        return F.concat(
            F.concat_ws(_LINE_END, F.lit(start_line), *field_lines), F.lit(_BLANK_LINE)
        )

    for character in string.whitespace:
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    is_revisit = refers_to.isNotNull()
    http_header = format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": F.lit("text/html; charset=utf-8"), "Content-Length": length},
    )
    warc_header = format_header(
        "WARC/1.1",
        {
            "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
            "WARC-Target-URI": F.coalesce(url, F.lit("about:blank")),
            "WARC-Payload-Digest": F.concat(F.lit("sha1:"), digest),
            "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
            "WARC-Refers-To": refers_to,
            "Content-Type": F.lit("application/http; msgtype=response"),
            "Content-Length": F.octet_length(http_header)
            + F.when(is_revisit, 0).otherwise(length),
        },
    )
    return F.concat(warc_header, http_header).cast("binary")


def write_warc(records: DataFrame, path: str, records_per_file: int = 10_000) -> None:
    """Write records to a new folder as ``.warc.gz`` files, using file-level gzip compression."""
    # The line separator terminates each record, and casting to string preserves the raw bytes.
    text_df = records.select(F.concat("head", "payload").cast("string"))
    writer = text_df.write.option("maxRecordsPerFile", records_per_file)
    writer = writer.option("zlib.compress.level", "BEST_SPEED")
    writer.text(path, compression="gzip", lineSep=_BLANK_LINE)
    folder = Folder(records.sparkSession, path)
    part_files = folder.find("part-*.txt.gz")
    parallel_map(
        lambda name: folder.move(name, name.replace(".txt", ".warc")), part_files
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read records from WARC files that are uncompressed, gzipped per file or gzipped per record.

    Each task holds one file in memory as stored and decompresses it incrementally. A truncated or
    malformed file raises an error that includes its path.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["path"], batch["content"]):
                stream = io.BufferedReader(pa.BufferReader(content.as_buffer()))
                if stream.peek(2).startswith(b"\x1f\x8b"):
                    stream = gzip.GzipFile(fileobj=stream)
                try:
                    yield from _batch_records(_parse_records(stream))
                except (ValueError, EOFError) as error:
                    raise ValueError(
                        f"{name} is no whole WARC file: {error}"
                    ) from error

    files_df = spark.read.format("binaryFile").load(path)
    return files_df.select("path", "content").mapInArrow(parse, RECORD_SCHEMA)


def _parse_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    for first_line in stream:
        if not first_line.strip():
            continue
        lines = [first_line]
        while lines[-1].strip(b"\r\n"):
            lines.append(stream.readline())
        warc_header = b"".join(lines)
        length_match = _CONTENT_LENGTH.search(warc_header)
        if not warc_header.startswith(b"WARC/") or not length_match:
            raise ValueError(f"a record starts with {warc_header[:40]!r}")
        block = stream.read(int(length_match[1]))
        if len(block) < int(length_match[1]):
            raise ValueError("the last record is cut off")
        http_header_end = _HTTP_CONTENT_TYPE.search(warc_header) and _HEADER_END.search(
            block
        )
        payload_start = http_header_end.end() if http_header_end else 0
        yield warc_header + block[:payload_start], block[payload_start:]


def _batch_records(records: Iterator[tuple[bytes, bytes]]) -> Iterator[pa.RecordBatch]:
    while True:
        headers, payloads, batch_bytes = [], [], 0
        for record_header, payload in records:
            headers.append(record_header)
            payloads.append(payload)
            batch_bytes += len(record_header) + len(payload)
            if batch_bytes >= _BATCH_BYTES:
                break
        if not headers:
            return
        yield pa.record_batch({"head": headers, "payload": payloads})
