"""Whole flows: train and save a model, load it, enrich the intake stream with it, keep live state."""

import os
import tempfile
from zonecast.sources.records import Rating, table_from_records, table_from_rows
from zonecast.streaming import live

ONCE = {"availableNow": True}


def test_tables_from_rows_and_records(spark):
    words = table_from_rows(spark, [("one",), ("two",), ("three",), ("four",)], "test STRING")
    assert [r.test for r in words.collect()] == ["one", "two", "three", "four"]
    # Made-up rating records.
    films = table_from_records(spark, [Rating(f"movie{i}", 2323.0, "1212") for i in range(1, 5)])
    assert films.columns == ["name", "rating", "timestamp"]
    films.createOrReplaceTempView("films")
    assert [r.name for r in spark.sql("SELECT name FROM films").collect()] == ["movie1", "movie2", "movie3", "movie4"]
