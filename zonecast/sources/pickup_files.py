"""A clean pickup table loaded from export files, which can be loaded again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.functions.clean import with_clean_pickup
from zonecast.schemas import PICKUP_DDL
from zonecast.sources.versions import Versions

PICKUP = ["dt", "lat", "lon", "base"]


def _files(spark: SparkSession, root: str) -> Versions:
    return Versions(spark, root, "file STRING")


def load_files(lines: DataFrame, root: str) -> None:
    """Load ``lines`` (``file, line_no, value``), all lines of one or more files, into the tables below ``root``.

    What an earlier load of the same files gave is replaced. Rejected lines are kept beside the
    pickups with their text and reason. Repeated rows of the same file and line count once.
    """
    parsed = with_clean_pickup(lines.select("file", "line_no", "value"))
    accepted = parsed.where("reason IS NULL").groupBy("file", *PICKUP).agg(F.count_distinct("line_no").alias("lines"))
    rejected = parsed.where("reason IS NOT NULL").select("file", "line_no", "value", "reason").distinct()
    _files(lines.sparkSession, root).write(lines, pickups=accepted, rejected=rejected)


def clean_pickups(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct pickup of all loaded files, with ``lines``, the number of lines that gave it."""
    return _files(spark, root).read("pickups", f"{PICKUP_DDL}, lines BIGINT").groupBy(*PICKUP).agg(F.sum("lines").alias("lines"))


def rejected_lines(spark: SparkSession, root: str) -> DataFrame:
    """``file, line_no, value, reason`` of the lines of all loaded files that hold no pickup."""
    return _files(spark, root).read("rejected", "line_no BIGINT, value STRING, reason STRING")
