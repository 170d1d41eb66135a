"""Tables that are loaded again, fed late, or corrected stay right; splits and fits keep their promises."""

import datetime
import itertools
import json
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from zonecast import schemas
from zonecast.operators import quality, zones
from zonecast.plans import jobs
from zonecast.sources import pickup_files
from zonecast.sources.tables import read_centres, read_table

LINE = "file STRING, line_no BIGINT, value STRING"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_loading_a_file_again_replaces_only_what_came_from_it(spark, sf0001, tmp_path):
    root, lines = str(tmp_path / "all"), read_table(spark, sf0001, "pickup_lines")
    pickup_files.load_files(lines, root)
    first = _rows(pickup_files.clean_pickups(spark, root)), _rows(pickup_files.rejected_lines(spark, root))
    one = lines.agg(F.min("file")).first()[0]
    pickup_files.load_files(lines.where(F.col("file") == one), root)
    assert (_rows(pickup_files.clean_pickups(spark, root)), _rows(pickup_files.rejected_lines(spark, root))) == first
    pickup_files.load_files(spark.createDataFrame([(one, 1, "no pickup")], LINE), root)
    apart = str(tmp_path / "apart")
    pickup_files.load_files(lines.where(F.col("file") != one), apart)
    assert _rows(pickup_files.clean_pickups(spark, root)) == _rows(pickup_files.clean_pickups(spark, apart))
    assert (one, 1, "no pickup", "bad_time") in _rows(pickup_files.rejected_lines(spark, root))


def test_a_load_that_failed_counts_for_nothing(spark, tmp_path):
    # Made-up lines; the second load has written its rows but not yet the list of its files.
    root = str(tmp_path)
    pickup_files.load_files(spark.createDataFrame([("a", 1, ' "3/1/2026 9:05:00" ,41.5,-87.5,"b07"')], LINE), root)
    before = _rows(pickup_files.clean_pickups(spark, root))
    half = spark.read.parquet(f"{root}/pickups").drop("version").withColumn("base", F.lit("B99"))
    half.write.parquet(f"{root}/pickups/version=9999999999999999")
    assert _rows(pickup_files.clean_pickups(spark, root)) == before and before[0][3:] == ("B07", 1)


def test_evaluated_fit_adds_up(spark, sf001):
    rows = jobs.fit_and_evaluate_zones(spark, sf001).collect()
    pickups = read_table(spark, sf001, "ride_pickups")
    whole = {r.cid: r for r in zones.zone_cost(pickups, zones.Centres.of((r.cid, r.clat, r.clon) for r in rows)).collect()}
    assert [r.cid for r in sorted(rows)] == list(range(20))
    for r in rows:
        assert r.train_n + r.test_n == whole[r.cid].n and r.train_cost + r.test_cost == pytest.approx(whole[r.cid].cost)
    n = sum(r.n for r in whole.values())
    assert abs(sum(r.train_n for r in rows) / n - 0.7) <= max(0.005, 4 / n**0.5)


def test_rolled_model_keeps_ids(spark, sf0001):
    rows = jobs.roll_zone_model(spark, sf0001).collect()
    pickups, saved = read_table(spark, sf0001, "ride_pickups"), read_centres(spark, sf0001)
    near = zones.assign_zones(pickups, saved, out="old", distance=True).where("sqrt(d2) <= 0.25")
    again = zones.assign_zones(near.drop("d2"), zones.Centres.of((r.cid, r.clat, r.clon) for r in rows), out="new")
    counts = {r.new: (r.n, r.kept) for r in again.groupBy("new").agg(F.count(F.lit(1)).alias("n"), F.sum((F.col("new") == F.col("old")).cast("int")).alias("kept")).collect()}
    assert len(rows) == 20 and {r.cid: (r.n, r.kept) for r in rows if r.n} == counts
    assert sum(r.kept for r in rows) > 0.5 * sum(r.n for r in rows)


def test_rescoring_corrected_messages_changes_nothing(spark, sf0001, tmp_path):
    centres = read_centres(spark, sf0001)
    messages = read_table(spark, sf0001, "enriched_messages")
    jobs.rescore_feed(messages, centres, str(tmp_path))
    corrected, quarantine = (spark.read.parquet(str(tmp_path / name)) for name in ("corrected", "quarantine"))
    assert corrected.count() + quarantine.count() == messages.select(*quality.MESSAGE_ID).distinct().count() and quarantine.count() > 0
    assert {r.changed for r in quality.rescored(corrected, centres).collect()} == {False}
    assert set(json.loads(corrected.first().value)) <= set(schemas.ENRICHED.fieldNames())
