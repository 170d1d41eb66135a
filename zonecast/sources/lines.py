"""Pickup export files: scanning, strict ingestion and replay into a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast import schemas
from zonecast.functions import lines as L


def read_pickup_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headerless CSV export files with the fixed pickup schema; nothing is inferred."""
    return spark.read.schema(schemas.PICKUP).options(**L.CSV_OPTIONS).csv(path)


def csv_scan(lines: DataFrame) -> DataFrame:
    """The CSV reading of a table of export lines, as ``read_pickup_csv`` reads the files.

    Blank lines give no row; unreadable fields become null.
    """
    return L.csv_fields(lines.where(~L.is_blank(F.col("value"))))


def parse_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Strict ingestion: every line with its parse, ``reason`` null when accepted.

    Keeps ``file, line_no`` and the parsed ``dt, lat, lon, base`` (text kept as
    written). With ``strict`` the first rejected line fails the job.
    """
    out = L.with_strict_parse(lines.select("file", "line_no", "value"))
    if strict:
        where = F.concat(F.col("file"), F.lit(":"), F.col("line_no").cast("string"))
        out = out.where(L.fail_on_reject(F.col("reason"), where).isNull())
    return out


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select("file", "line_no", "dt", "lat", "lon", "base")


def rejected(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("file", "line_no", "value", "reason")


def line_messages(lines: DataFrame) -> DataFrame:
    """Each line as one unkeyed message: the text with one trailing carriage return removed."""
    return lines.select("file", "line_no", F.regexp_replace("value", r"\r\z", "").alias("value"))
