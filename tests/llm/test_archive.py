"""Round-trip tests for the content-addressed archive and WARC files."""

import base64
import gzip
import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from hoursift.llm import jobs, jobs_sql
from hoursift.llm.archive import Archive
from hoursift.llm.warc import header, read_warc, write_warc
from tests.building import table
from tests.comparing import assert_matches_sql, bag
from tests.conftest import settings

HTTP_HEADERS = b"HTTP/1.1 200 OK\r\nServer: \xff\r\n\r\n"
BINARY_PAYLOAD = bytes(range(256)) + b"\r\n\r\nWARC/1.0\r\n"


def record(record_number, block, content_type=b"application/http"):
    header_template = (
        b"WARC/1.0\r\nx-odd:  %d \r\ncontent-type: %s\r\ncontent-length: %d\r\n\r\n"
    )
    return (
        header_template % (record_number, content_type, len(block))
        + block
        + b"\r\n\r\n"
    )


RECORDS = [
    *(
        record(record_number, HTTP_HEADERS + BINARY_PAYLOAD)
        for record_number in (1, 2, 3, 3, 4)
    ),
    record(5, HTTP_HEADERS),
    record(6, b"a\r\n\r\nb", b"text/plain"),
    record(7, b"", b"text/plain"),
]


@pytest.fixture
def archive(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(b"".join(RECORDS[:2]))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, RECORDS[2:])))
    for filename, num_buckets in (("a.warc", 3), ("b.warc.gz", None)):
        warc_archive = Archive(spark, str(tmp_path / "it's here"), num_buckets)
        warc_archive.add_records(read_warc(spark, str(tmp_path / filename)))
    return warc_archive


def list_payload_files(tmp_path):
    files = (tmp_path / "it's here" / "payloads").glob("*.parquet")
    return [file for file in files if pq.read_metadata(file).num_rows]


def test_records_round_trip_exactly_with_deduplicated_payloads(archive, tmp_path):
    assert (
        sum(pq.read_metadata(file).num_rows for file in list_payload_files(tmp_path))
        == 2
    )
    write_warc(
        archive.records(records_per_task=2), str(tmp_path / "out"), records_per_file=1
    )
    written_records = [
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("out/*.warc.gz")
    ]
    assert sorted(filter(None, written_records)) == sorted(RECORDS)


def test_payload_join_is_bucketed_and_detects_corruption(spark, archive, tmp_path):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert (
            "Bucketed: true"
            in archive.records()._jdf.queryExecution().executedPlan().toString()
        )
    # Deliberately corrupt the payloads.
    for file in list_payload_files(tmp_path):
        payload_table = pq.read_table(file)
        pq.write_table(
            payload_table.set_column(
                1, "payload", pa.array([b"?"] * len(payload_table))
            ),
            file,
        )
    with pytest.raises(PySparkException, match="damaged"):
        archive.records().collect()
    assert not [
        catalog_table
        for catalog_table in spark.catalog.listTables()
        if "hoursift" in catalog_table.name
    ]


def test_rejects_truncated_warc_file(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(RECORDS[0][:-20])
    with pytest.raises(PySparkException, match="cut.warc"):
        read_warc(spark, str(tmp_path)).collect()


def test_duplicate_pages_become_revisit_records_of_first_page(spark, tmp_path):
    large_html = "é" * 500_000
    refers_to_by_page = {
        (7, "http://a.test/\r\nWARC-Type: forged", large_html): "<urn:page:3>",
        (3, None, large_html): None,
        (None, "b", large_html): "<urn:page:3>",
        (4, "c", None): None,
        (5, "d", ""): None,
    }
    archive = Archive(spark, str(tmp_path / "store"))
    schema = "page_id long, url string, html string"
    archive.add_pages(table(spark, schema, []), jobs.CAPTURE_DATE)
    assert archive.records().isEmpty()
    pages_df = table(spark, schema, [*refers_to_by_page] * 2).selectExpr(
        "*", "1 AS payload", "2 AS address"
    )
    archive.add_pages(pages_df, jobs.CAPTURE_DATE, revisit_from=1)
    write_warc(archive.records(), str(tmp_path / "out"))

    def build_expected_row(html, refers_to):
        payload = (html or "").encode()
        digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        warc_type, record_payload = (
            ("revisit", b"") if refers_to else ("response", payload)
        )
        return warc_type, refers_to, digest, record_payload

    header_columns = map(header, ("WARC-Type", "WARC-Refers-To", "WARC-Payload-Digest"))
    result_df = read_warc(spark, str(tmp_path / "out")).select(
        *header_columns, "payload"
    )
    assert bag(result_df) == bag(
        [
            build_expected_row(page[2], refers_to)
            for page, refers_to in refers_to_by_page.items()
        ]
        * 2
    )


def test_archived_pages_job_matches_sql(spark, medium_tables):
    result_df = jobs.archived_pages(spark, medium_tables)
    assert_matches_sql(result_df, jobs_sql.ARCHIVED_PAGES, medium_tables)
