"""Input tables for the jobs, with their declared schemas and searchable fields."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hoursift.operators.collection import Collection
from hoursift.operators.index import UNCAPPED, Index
from hoursift.plans.fields import Field, keyword, number, text
from hoursift.sources.files import Folder
from hoursift.sources.layout import repartition_small_scan
from hoursift.sources.scratch import create_scratch_dir
from hoursift.streaming.sink import get_max_bytes_per_trigger


@dataclass(frozen=True)
class Table:
    """A Parquet file or directory named ``<name>.parquet``."""

    name: str
    schema: str
    fields: tuple[Field, ...] = ()

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table as a batch DataFrame."""
        return spark.read.schema(self.schema).parquet(self._path(data_dir))

    def read_stream(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table as a stream. The glob lets the file source also accept a single file."""
        reader = spark.readStream.option(
            "maxBytesPerTrigger", get_max_bytes_per_trigger(spark)
        )
        return reader.schema(self.schema).parquet(f"{data_dir}/{{{self.name}.parquet}}")

    def collection(
        self, spark: SparkSession, data_dir: str, streaming: bool = False
    ) -> Collection:
        """Read the table as a searchable collection."""
        df = (
            self.read_stream(spark, data_dir)
            if streaming
            else self.read(spark, data_dir)
        )
        size_bytes = Folder(spark, self._path(data_dir)).size()
        return Collection(repartition_small_scan(df, size_bytes), self.fields)

    def _path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"


POSTS = Table(
    "posts",
    "post_id bigint, text string, timestamp bigint, date string, received_ms bigint,"
    " author_id bigint, lang string, tags array<string>, reply_to bigint",
    (
        text("text"),
        number("timestamp"),
        keyword("lang"),
        keyword("tags"),
        number("reply_to"),
    ),
)
LOG_RECORDS = Table(
    "log_records",
    "log_id bigint, message string, timestamp bigint, date string, service string, level string,"
    " status int, bytes_out bigint, latency_ms double, trace_id bigint,"
    " origin struct<host: string, pid: int>, attrs array<struct<name: string, value: string>>,"
    " payload binary",
    (
        text("message"),
        keyword("service"),
        keyword("level"),
        number("status"),
        number("bytes_out"),
        number("latency_ms"),
    ),
)
ARTICLES = Table(
    "articles",
    "article_id bigint, title string, body string, captions array<string>, section string,"
    " timestamp bigint, date string",
    (text("title"), text("body"), text("captions"), keyword("section")),
)
DOCUMENTS = Table("documents", "doc_id bigint, text string", (text("text"),))
STORED_DOCUMENTS = Table(
    "stored_documents",
    "document_id bigint, shard string, fields array<struct<name: string, value: string>>",
)
LANDING_LINES = Table("landing_lines", "line_id bigint, file_name string, line string")
JUDGMENTS = Table(
    "judgments", "judgment_id bigint, search_id bigint, article_id bigint, grade int"
)
SEARCH_REQUESTS = Table(
    "search_requests",
    "request_id bigint, term string, calc_start bigint, calc_end bigint",
)
SAVED_SEARCHES = Table(
    "saved_searches",
    "search_id bigint, must_terms array<string>, should_terms array<string>,"
    " must_not_terms array<string>, min_should_match int, calc_start bigint, calc_end bigint,"
    " held_out boolean",
)
QUERY_NODES = Table(
    "query_nodes",
    "node_id bigint, parent_id bigint, occur string, kind string, terms array<string>,"
    " min_should_match int",
)
WATCH_PHRASES = Table("watch_phrases", "watch_id bigint, terms array<string>")
SYNONYM_PAIRS = Table("synonym_pairs", "term string, equivalent string")
INDEX_RUNS = Table(
    "index_runs",
    "run_id bigint, calc_start bigint, calc_end bigint, started_ms bigint, status string",
)

# Stored columns and searchable fields of a post index.
POST_COLUMNS = ("post_id", "text", "timestamp", "date")
POST_FIELDS = (text("text"), number("timestamp"))


def load_post_records(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Read posts, selecting the index's stored columns and any ``extra_columns``."""
    return POSTS.read(spark, data_dir).select(*POST_COLUMNS, *extra_columns)


def create_temp_index(
    spark: SparkSession,
    fields: tuple[Field, ...] = POST_FIELDS,
    max_docs: int = UNCAPPED,
) -> Index:
    """Create an empty index in a scratch directory.

    By default, the index uses the post fields and sizes shards in bytes.
    """
    return Index(spark, create_scratch_dir(spark, "index").path, fields, max_docs)
