"""Small tables built in the driver: from rows with a schema, or from typed records."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from zonecast import schemas


def table_from_rows(spark: SparkSession, rows: list[tuple], schema: T.StructType | str) -> DataFrame:
    """A table from a few rows and an explicit schema."""
    return spark.createDataFrame(rows, schema)


@dataclass(frozen=True)
class Rating:
    """One movie rating record; ``timestamp`` is text, normally epoch seconds."""

    name: str | None
    rating: float | None
    timestamp: str | None


def table_from_records(spark: SparkSession, records: list[Rating]) -> DataFrame:
    """A table whose columns follow the record type's fields, in declaration order."""
    return spark.createDataFrame([tuple(asdict(r).values()) for r in records], schemas.RATING)
