"""Detect and backfill records that arrived after their hour was indexed.

A run log is a table of ``calc_start``, ``calc_end`` (exclusive), ``started_ms`` and ``status``,
maintained by the job that indexed the source. Only runs with status ``succeeded`` are considered.
Each record's arrival time is stored in ``received_ms``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoursift.functions.hours import hour_number, is_hour_label
from hoursift.functions.logic import fingerprint
from hoursift.operators.index import DOCS, Index, get_distinct_hours
from hoursift.sources.scratch import stage_lookup_table, scratch_scope, stage_table

# Runs are binned into blocks of 1, 64, 4096, ... hours, using the largest size that fits in the run.
_BLOCK_BITS = 6


def succeeded(runs: DataFrame) -> DataFrame:
    """Filter a run log to successful runs with a non-empty time window."""
    return runs.where(
        (F.col("status") == "succeeded") & (F.col("calc_start") < F.col("calc_end"))
    )


def find_late_records(records: DataFrame, runs: DataFrame) -> DataFrame:
    """Return records covered by at least one run but received after all such runs had started.

    Adds ``last_run_ms``, the start time of the latest covering run, to the input columns. Runs are
    looked up by time block, which allows an equi-join with no row fan-out.
    """
    runs_by_window = succeeded(runs).groupBy("calc_start", "calc_end")
    latest_runs = runs_by_window.agg(F.max("started_ms").alias("started_ms"))
    overlapping_runs = F.collect_list(F.struct(*latest_runs.columns)).alias("_runs")
    blocks = (
        explode_run_blocks(latest_runs).groupBy("_bits", "_block").agg(overlapping_runs)
    )
    staged_blocks = stage_table(blocks, "runs", weight=F.size("_runs"))
    timestamp = F.col("timestamp")

    def get_covering_run_start(run: Column) -> Column:
        in_window = (run["calc_start"] <= timestamp) & (timestamp < run["calc_end"])
        return F.when(in_window, run["started_ms"])

    latest_start = F.greatest(
        "last_run_ms", F.array_max(F.transform("_runs", get_covering_run_start))
    )
    enriched = records.withColumn("last_run_ms", F.lit(None).cast("long"))
    for (bits,) in staged_blocks.rows.select("_bits").distinct().collect():
        block_lookup = staged_blocks.for_lookup().where(F.col("_bits") == bits)
        join_condition = F.shiftright(hour_number(timestamp), bits) == F.col("_block")
        joined = enriched.join(block_lookup, join_condition, "left")
        enriched = joined.withColumn("last_run_ms", latest_start).drop(*blocks.columns)
    return enriched.where(F.col("received_ms") > F.col("last_run_ms"))


def explode_run_blocks(runs: DataFrame) -> DataFrame:
    """Return one row per run and overlapping ``_block`` (an hour number shifted right by ``_bits``).

    Longer runs use larger blocks, of at most eight sizes, so no run yields more than 65 rows.
    """
    first = hour_number(F.col("calc_start"))
    last = hour_number(F.col("calc_end") - 1)
    bits = (F.floor(F.log2(last - first + 1) / _BLOCK_BITS) * _BLOCK_BITS).cast("int")
    blocks = F.sequence(
        *(F.call_function("shiftright", hour, bits) for hour in (first, last))
    )
    return runs.select("*", bits.alias("_bits"), F.explode(blocks).alias("_block"))


@scratch_scope()
def catch_up(index: Index, records: DataFrame, runs: DataFrame) -> list[str]:
    """Append missing late records to their hourly partitions and return the affected hours.

    Exact duplicates arrive together, so either all of them are indexed or none are, and the
    backfill is idempotent. ``last_run_ms`` is stored only if the index already has that column or
    is created by this call.
    """
    staged_late = stage_table(
        find_late_records(records.where(is_hour_label(F.col("date"))), runs), "late"
    )
    late_records = staged_late.rows
    hours = get_distinct_hours(staged_late.rows)
    with index.store.batch() as batch:
        batch.guard(DOCS, hours)
        if index.exists():
            existing = index.read_hours(hours).records()
            record_fingerprint = fingerprint(*existing.drop("last_run_ms").columns)
            candidates = staged_late.prefilter(existing, "timestamp")
            existing_fingerprints = stage_lookup_table(
                candidates.select(record_fingerprint.alias("_record")).distinct(),
                "held-records",
            )
            late_records = late_records.join(
                existing_fingerprints,
                record_fingerprint == F.col("_record"),
                "left_anti",
            )
            late_records = (
                late_records
                if "last_run_ms" in existing.columns
                else late_records.drop("last_run_ms")
            )
        return index.add(batch, late_records)
