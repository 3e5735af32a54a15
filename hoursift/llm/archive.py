"""A content-addressed web archive that deduplicates payloads by SHA-256.

payloads/        address, payload; bucketed by address to avoid shuffling payloads in joins
heads/           head, address; one row per record, with a null address for empty payloads
archive.json     manifest containing the bucket count
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoursift.llm.warc import build_capture_header, payload_digest
from hoursift.sources.files import Folder
from hoursift.sources.scratch import stage_table

PAGE_RECORD_ID = "<urn:page:%s>"

_MANIFEST = "archive.json"


class Archive:
    """A directory-backed archive, created if missing. Concurrent writers are not supported.

    ``buckets`` is fixed at creation and defaults to the session's shuffle partition count. Allow
    one bucket per few hundred megabytes of expected payload data.
    """

    def __init__(
        self, spark: SparkSession, path: str, buckets: int | None = None
    ) -> None:
        folder = Folder(spark, path)
        if not folder.exists(_MANIFEST):
            buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
            folder.create_text(_MANIFEST, json.dumps({"buckets": buckets}))
        self._spark = spark
        self._buckets = json.loads(folder.read_text(_MANIFEST))["buckets"]
        self._heads = Folder(spark, f"{folder.path}/heads").make()
        self._payloads = Folder(spark, f"{folder.path}/payloads").make()

    def add_records(self, records: DataFrame) -> None:
        """Append WARC records of any type, keeping duplicates. Null payloads count as empty."""
        payload = F.col("payload")
        address = F.when(F.length(payload) > 0, _content_address(payload)).alias(
            "address"
        )
        self._add(records.select("head", address), records.select("payload"))

    def add_pages(self, pages: DataFrame, date: str, revisit_from: int = 0) -> None:
        """Append one record per row of ``page_id``, ``url`` and ``html``, captured at ``date``.

        The payload is the UTF-8 encoded HTML, or empty if null. Among pages with identical payloads
        of at least ``revisit_from`` bytes, those with the smallest ID become response records and
        the rest become revisit records that refer to them. Null IDs sort last.
        """
        payloads = pages.select(
            "page_id",
            "url",
            F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
        )
        metadata_columns = {
            "address": _content_address(F.col("payload")),
            "digest": payload_digest(F.col("payload")),
            "length": F.length("payload"),
        }
        captures = stage_table(
            payloads.withColumns(metadata_columns).drop("payload"), "captures"
        ).rows
        first_captures = captures.groupBy("address").agg(
            F.min("page_id").alias("first_id")
        )

        is_duplicate = ~F.col("page_id").eqNullSafe(F.col("first_id"))
        is_revisit = is_duplicate & (F.col("length") >= revisit_from)
        head = build_capture_header(
            record_id=F.format_string(PAGE_RECORD_ID, "page_id"),
            url=F.col("url"),
            date=F.lit(date),
            digest=F.col("digest"),
            length=F.col("length"),
            refers_to=F.when(is_revisit, F.format_string(PAGE_RECORD_ID, "first_id")),
        )
        address = F.when(~is_revisit & (F.col("length") > 0), F.col("address"))
        heads = captures.join(
            stage_table(first_captures, "first-captures").rows, "address"
        )
        self._add(
            heads.select(head, address).toDF("head", "address"),
            payloads.select("payload"),
        )

    def records(self, records_per_task: int = 10_000) -> DataFrame:
        """Return all records byte for byte. Reading a corrupt or missing payload raises an error.

        Payloads shared by more than ``records_per_task`` records are replicated to reduce skew.
        """
        heads = self._spark.read.schema("head binary, address binary").parquet(
            self._heads
        )
        with self._payload_table() as table_name:
            payloads = self._spark.table(table_name)
        payload_heads = heads.where("address IS NOT NULL")
        num_salts = F.ceil(F.count("*") / records_per_task).alias("pieces")
        hot_keys = stage_table(
            payload_heads.groupBy("address").agg(num_salts).where("pieces > 1"),
            "popular",
        )

        unskewed_heads = payload_heads.join(
            hot_keys.for_lookup(), "address", "left_anti"
        )
        joined = unskewed_heads.repartition(self._buckets, "address").join(
            payloads, "address", "left"
        )
        if hot_keys.count:
            joined = joined.unionByName(
                _salted_join(payload_heads, payloads, hot_keys.for_lookup())
            )

        error_message = F.concat(F.lit("payload damaged or lost: "), F.hex("address"))
        checksum_matches = _content_address(F.col("payload")) == F.col("address")
        verified_payload = F.when(checksum_matches, F.col("payload")).otherwise(
            F.raise_error(error_message)
        )
        header_only_records = heads.where("address IS NULL").select("head", F.lit(b""))
        return joined.select("head", verified_payload.alias("payload")).union(
            header_only_records
        )

    def _add(self, heads: DataFrame, payloads: DataFrame) -> None:
        """Write new payloads, then headers. If the header write fails, a retry adds only headers."""
        # Map-side aggregation deduplicates within each task, so duplicates don't inflate the shuffle.
        distinct_payloads = (
            payloads.where(F.length("payload") > 0)
            .groupBy(_content_address(F.col("payload")).alias("address"))
            .agg(F.first("payload").alias("payload"))
        )
        with self._payload_table() as table_name:
            existing_addresses = (
                self._spark.table(table_name).select("address").hint("merge")
            )
            distinct_payloads.join(
                existing_addresses, "address", "left_anti"
            ).write.insertInto(table_name)
        heads.write.parquet(self._heads, mode="append", compression="zstd")

    @contextmanager
    def _payload_table(self) -> Iterator[str]:
        """Temporarily register the payload table, as Spark reads bucketing only from the catalog."""
        table_name = f"hoursift_payloads_{uuid.uuid4().hex}"
        escaped_path = self._payloads.replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"CREATE TABLE {table_name} (address binary, payload binary) USING parquet"
            f" OPTIONS (compression 'zstd') CLUSTERED BY (address) INTO {self._buckets} BUCKETS"
            f" LOCATION '{escaped_path}'"
        )
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE {table_name}")


def _content_address(payload: Column) -> Column:
    return F.unhex(F.sha2(payload, 256))


def _salted_join(
    heads: DataFrame, payloads: DataFrame, hot_keys: DataFrame
) -> DataFrame:
    salt = F.pmod(F.xxhash64("head", F.spark_partition_id()), "pieces")
    all_salts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1))
    salted = heads.join(hot_keys, "address").withColumn("piece", salt)
    replicated = payloads.join(hot_keys, "address").withColumn("piece", all_salts)
    return salted.join(replicated, ["address", "piece"], "left").select(
        "address", "head", "payload"
    )
