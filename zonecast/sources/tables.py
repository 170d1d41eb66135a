"""Readers for the typed tables of a data folder (one Parquet table per name)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonecast.operators.zones import Centres

PICKUPS = "ride_pickups"
LINES = "pickup_lines"
MESSAGES = "pickup_messages"
ENRICHED = "enriched_messages"
CENTRES = "zone_centres"
RATINGS = "movie_ratings"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def read_centres(spark: SparkSession, folder: str) -> Centres:
    """The saved zone model's centres, loaded once into the driver (k rows, size-checked)."""
    return Centres.from_frame(read_table(spark, folder, CENTRES))
