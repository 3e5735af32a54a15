"""Shared pytest fixtures."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from hoursift import local_session
from hoursift.sources.scratch import CHECKPOINT_DIR, MAX_BROADCAST_ROWS, MAX_INLINE_ROWS


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session in a time zone with daylight saving, which must not affect any result."""
    spark_conf = {
        "spark.sql.session.timeZone": "America/New_York",
        # Disable checksum files, which would double the time taken to write many small files.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        CHECKPOINT_DIR: str(tmp_path_factory.mktemp("checkpoints")),
    }
    session = local_session(4, spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def small_tables() -> str:
    """Return the directory of the smallest sample tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    """Return the directory of sample tables large enough for estimation and model training."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Set Spark config values within a ``with`` block and unset them on exit."""
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


@pytest.fixture(params=["small lists", "large lists"])
def list_size(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test with the default config, then with broadcasting and inlining disabled."""
    large_list_conf = {
        MAX_BROADCAST_ROWS: "0",
        MAX_INLINE_ROWS: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, large_list_conf if request.param == "large lists" else {}):
        yield
