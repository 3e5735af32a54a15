"""Exactly-once streaming sink for a store."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from hoursift.sources.files import Folder
from hoursift.sources.scratch import scratch_scope
from hoursift.sources.store import Batch, Store

MAX_BYTES_PER_TRIGGER = "spark.hoursift.maxBytesPerTrigger"
_BYTES_PER_CORE = 256 << 20


def get_max_bytes_per_trigger(spark: SparkSession) -> int:
    """Return the limit on input bytes per micro-batch. Any backlog is left for later batches."""
    default_bytes = spark.sparkContext.defaultParallelism * _BYTES_PER_CORE
    return int(spark.conf.get(MAX_BYTES_PER_TRIGGER, str(default_bytes)))


def start_stream(
    stream_df: DataFrame,
    store: Store,
    name: str,
    write_batch: Callable[[Batch, DataFrame], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that writes each micro-batch as one store batch using ``write_batch``.

    The query triggers every ``interval``, or by default processes the available data and stops.
    Restarting with the same ``name`` resumes from its checkpoint in the store's directory.

    After a crash, Spark replays the last micro-batch. The batch ID is committed atomically with
    the rows, so a replay of an already committed batch is detected and skipped.
    """
    progress_key = f"stream:{name}"
    checkpoint_dir = Folder(store.spark, f"{store.path}/streams/{name}")

    def write_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        query_id = json.loads(checkpoint_dir.read_text("metadata"))["id"]
        snapshot = store.state()
        stored_query_id, last_batch_id = snapshot.properties.get(
            progress_key, (query_id, -1)
        )
        if stored_query_id != query_id or batch_id < last_batch_id:
            raise RuntimeError(
                f"the checkpoint of stream {name!r} does not belong to {store.path}"
            )
        if batch_id > last_batch_id:
            with scratch_scope(), store.batch(snapshot) as batch:
                write_batch(batch, batch_df)
                batch.set(progress_key, [query_id, batch_id])

    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    return (
        stream_df.writeStream.foreachBatch(write_idempotently)
        .option("checkpointLocation", checkpoint_dir.path)
        .trigger(**trigger)
        .start()
    )
