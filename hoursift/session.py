"""Local SparkSession setup. On a cluster, use your own session; its config is never modified."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


def local_session(
    cores: int | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a local session sized to the machine; ``settings`` override the defaults."""
    cores = cores or os.cpu_count() or 1
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:NewSize=1g -XX:MetaspaceSize=256m",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.session.timeZone": "UTC",
        # On a local disk, listing hourly partitions on the driver is faster than running a job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
        # Per-session JAR isolation slows down every compilation of generated code.
        "spark.sql.artifact.isolation.enabled": "false",
        # Recording the Python call site of every column operation triples the time to build a plan.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("hoursift")
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()
