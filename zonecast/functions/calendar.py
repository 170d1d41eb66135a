"""Calendar parts of a pickup time, in the session time zone (pinned to UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_parts(dt: Column) -> list[Column]:
    """month (1-12), day of month (1-31) and hour (0-23)."""
    return [F.month(dt).alias("month"), F.dayofmonth(dt).alias("day"), F.hour(dt).alias("hour")]


def as_text(dt: Column) -> Column:
    """A timestamp written as ``yyyy-MM-dd HH:mm:ss``."""
    return F.date_format(dt, "yyyy-MM-dd HH:mm:ss")
