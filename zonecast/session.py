"""Session settings and shared working folders."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

WORKSPACE_PREFIX = "zonecast"


def pin_utc(spark: SparkSession) -> SparkSession:
    """Read and render timestamps in UTC.

    Pickup times are UTC instants and every report speaks of UTC hours, days and
    months, so the session time zone is pinned before any plan is built.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_root(spark: SparkSession) -> str:
    """Root of the shared folder for checkpoints, stream sinks and staged tables.

    Taken from ``spark.checkpoint.dir``, else from the context's checkpoint folder, else
    the session's warehouse, which all executors can reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (root or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def workspace(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/{WORKSPACE_PREFIX}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def shuffle_partitions(spark: SparkSession, n: int | None):
    """Use ``n`` shuffle partitions inside the block (no change when ``n`` is None).

    A streaming query copies the session settings when it starts, and its first
    run fixes the partitioning of its state, so starting a stateful query inside
    this block sets its state partitions without changing the session for others.
    """
    if n is None:
        yield
        return
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
