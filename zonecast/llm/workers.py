"""Makes this package importable in Spark's Python workers."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

PACKAGE = Path(__file__).resolve().parents[1]
BATCH_BYTES = 4 * 1024 * 1024


@cache
def _send(application: str) -> None:
    folder = tempfile.mkdtemp(prefix=f"{PACKAGE.name}-")
    archive = shutil.make_archive(f"{folder}/{PACKAGE.name}", "zip", PACKAGE.parent, PACKAGE.name)
    SparkSession.active().sparkContext.addPyFile(archive)


def with_package(df: DataFrame) -> DataFrame:
    """``df``, after its executors have been given this package (once for each application)."""
    _send(df.sparkSession.sparkContext.applicationId)
    return df


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs inside the block hand rows to Python about ``BATCH_BYTES`` at a time, so that workers stay small."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.set(name, before)
