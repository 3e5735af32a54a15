"""Streaming ingestion into an index.

No watermark is used: a record is written to its event-hour partition however late it arrives. The
result is a regular index, which batch jobs can search, append to and compact while the stream runs.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hoursift.operators.index import Index
from hoursift.operators.ingest import add_lines
from hoursift.streaming.sink import start_stream


def index_record_stream(
    records_df: DataFrame,
    index: Index,
    name: str = "records",
    interval: str | None = None,
) -> StreamingQuery:
    """Append a stream of records to an index, quarantining those without a valid hour label."""
    return start_stream(records_df, index.store, name, index.add, interval)


def index_line_stream(
    parsed_df: DataFrame, index: Index, name: str = "lines", interval: str | None = None
) -> StreamingQuery:
    """Index a stream of parsed lines. Each line is either indexed or rejected, exactly once."""
    return start_stream(
        parsed_df, index.store, name, partial(add_lines, index), interval
    )
