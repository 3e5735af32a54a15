"""Input table readers for the jobs in this package."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hoursift.sources.files import Folder
from hoursift.sources.layout import repartition_small_scan


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_texts(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a table of texts, repartitioning it if the scan is too small to use all cores."""
    size_bytes = Folder(spark, f"{data_dir}/{name}.parquet").size()
    return repartition_small_scan(read_table(spark, data_dir, name), size_bytes)
