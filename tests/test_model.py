"""Splits, fitting, refinement, persistence and approximate reports."""

import math
import os
import tempfile

import numpy as np
import pandas as pd
import pytest

from compare import duck
from zonecast.operators import zones
from zonecast.plans import batch, jobs
from zonecast.sources.tables import read_centres, read_table


def _valid_points(spark, folder):
    pdf = read_table(spark, folder, "ride_pickups").select("lat", "lon").toPandas()
    return pdf[np.isfinite(pdf.lat) & np.isfinite(pdf.lon)]


def test_split_is_disjoint_complete_and_near_weights(spark, sf001):
    split = jobs.train_test_split(spark, sf001)
    rows = split.groupBy("part").count().collect()
    counts = {r.part: r["count"] for r in rows}
    n = read_table(spark, sf001, "ride_pickups").count()
    assert sum(counts.values()) == n and set(counts) <= {"train", "test"}
    assert abs(counts["train"] / n - 0.7) <= max(0.005, 4 / math.sqrt(n))
    original = read_table(spark, sf001, "ride_pickups")
    assert split.drop("part").exceptAll(original).count() == 0
    assert original.exceptAll(split.drop("part")).count() == 0


def test_split_is_repeatable(spark, sf001):
    a = jobs.train_test_split(spark, sf001).where("part = 'train'")
    b = jobs.train_test_split(spark, sf001).where("part = 'train'")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _lloyd_brute_force(points, centres, steps=5, tol=1e-4):
    cids = np.array(centres.cids)
    c = np.column_stack([centres.lats, centres.lons])
    x = points[["lat", "lon"]].to_numpy()
    done = 0
    for _ in range(steps):
        done += 1
        d = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        nearest = d.argmin(axis=1)
        new = c.copy()
        n = np.bincount(nearest, minlength=len(c))
        for i in range(len(c)):
            if n[i]:
                new[i] = x[nearest == i].mean(axis=0)
        moved = np.sqrt(((new - c) ** 2).sum(axis=1)).max()
        c = new
        if moved < tol:
            break
    return cids, c, n, done


def test_lloyd_refine_matches_brute_force(spark, sf0001):
    got = jobs.lloyd_refine(spark, sf0001).orderBy("cid").collect()
    cids, c, n, steps = _lloyd_brute_force(_valid_points(spark, sf0001), read_centres(spark, sf0001))
    assert [r.cid for r in got] == list(cids)
    assert all(r.steps == steps for r in got)
    for r, (a, b), k in zip(got, c, n):
        assert r.clat == pytest.approx(a, abs=1e-9) and r.clon == pytest.approx(b, abs=1e-9)
        assert r.n == k


def test_saved_model_round_trips_bit_for_bit(spark, sf001):
    loaded = jobs.save_and_load_model(spark, sf001).orderBy("cid").collect()
    saved = read_table(spark, sf001, "zone_centres").orderBy("cid").collect()
    assert [(r.cid, r.clat, r.clon) for r in loaded] == [(r.cid, r.clat, r.clon) for r in saved]
    a = zones.assign_zones(read_table(spark, sf001, "ride_pickups"), zones.Centres.of([tuple(r) for r in loaded]))
    b = batch.assign_zones(spark, sf001)
    assert a.exceptAll(b).count() == 0


def test_fit_zones_gives_finite_distinct_centres(spark, sf0001):
    centres = jobs.fit_zones(spark, sf0001).collect()
    assert 1 <= len(centres) <= 20
    assert len({(r.clat, r.clon) for r in centres}) == len(centres)
    assert all(math.isfinite(r.clat) and math.isfinite(r.clon) for r in centres)


def test_choose_k_cost_falls(spark, sf0001):
    rows = jobs.choose_k(spark, sf0001).orderBy("k").collect()
    assert [r.k for r in rows] == list(jobs.CHOOSE_K)
    assert rows[-1].cost < rows[0].cost


def test_training_assignments_are_the_training_part(spark, sf0001):
    got = jobs.training_assignments(spark, sf0001)
    train = jobs.train_test_split(spark, sf0001).where("part = 'train'")
    valid = train.where(zones.valid_coordinates(train.lat, train.lon)).drop("part")
    assert got.drop("prediction").exceptAll(valid).count() == 0 and valid.count() == got.count()


def test_distance_quantiles_within_rank_tolerance(spark, sf001):
    got = {r.cid: r for r in batch.distance_quantiles(spark, sf001).collect()}
    assigned = batch._assigned(spark, sf001, out="cid", distance=True).select("cid", "d2").toPandas()
    assigned["d"] = np.sqrt(assigned.d2)
    for cid, group in assigned.groupby("cid"):
        d = np.sort(group.d.to_numpy())
        n = len(d)
        assert got[cid].n == n
        for q, value in ((0.5, got[cid].p50), (0.9, got[cid].p90)):
            target = math.ceil(q * n)
            ranks = np.nonzero(d == value)[0] + 1
            assert len(ranks) and min(abs(ranks - target)) <= 0.01 * n + 1e-9


def test_approx_zone_reach_within_ten_percent(spark, sf001):
    got = {r.cid: r.cells for r in batch.approx_zone_reach(spark, sf001).collect()}
    from zonecast.plans.expected_sql import _ASSIGNED, _cell

    exact = duck(sf001).execute(
        f"WITH {_ASSIGNED} SELECT prediction, count(DISTINCT ({_cell('lat', 100000)}, {_cell('lon', 100000)})) "
        "FROM assigned GROUP BY 1"
    ).fetchall()
    assert set(got) == {c for c, _ in exact}
    for cid, cells in exact:
        assert abs(got[cid] - cells) <= 0.1 * cells


def test_pickup_schema(spark, sf001):
    rows = [tuple(r) for r in batch.pickup_schema(spark, sf001).orderBy("position").collect()]
    assert rows == [(1, "dt", "timestamp", True), (2, "lat", "double", True), (3, "lon", "double", True), (4, "base", "string", True)]


def test_enrichment_audit_on_small_feed(spark):
    # Made-up feed: one current message, one with an old centre, one from the wrong zone, one renamed field.
    centres = zones.Centres.of([(0, 0.0, 0.0), (1, 10.0, 10.0)])
    values = [
        '{"cid":0,"lat":0.1,"lon":0.1,"clat":0.0,"clon":0.0}',
        '{"cid":0,"lat":0.1,"lon":0.1,"clat":0.5,"clon":0.0}',
        '{"cid":1,"lat":0.1,"lon":0.1,"clat":10.0,"clon":10.0}',
        '{"cluster":1,"lat":9.9,"lon":9.9}',
    ]
    df = spark.createDataFrame([(v,) for v in values], "value STRING")
    from zonecast.operators.quality import enrichment_audit

    got = {r.cid: (r.messages, r.agree, r.stale_centre) for r in enrichment_audit(df, centres).collect()}
    assert got == {0: (2, 2, 1), 1: (1, 0, 0)}


def test_decode_enriched_keeps_every_object(spark, sf001):
    got = batch.decode_enriched(spark, sf001)
    total = read_table(spark, sf001, "enriched_messages").count()
    objects = duck(sf001).execute(
        "SELECT count(*) FROM enriched_messages WHERE json_valid(value) AND json_type(value) = 'OBJECT'"
    ).fetchone()[0]
    assert got.count() == objects and objects < total
    assert pd.Series([r.cid for r in got.collect()]).notna().sum() > 0


def test_zone_refit_gain(spark, sf001):
    row = jobs.zone_refit_gain(spark, sf001).first()
    latest = duck(sf001).execute(
        "SELECT year(timezone('UTC', max(dt))), month(timezone('UTC', max(dt))) FROM ride_pickups"
    ).fetchone()
    assert (row.year, row.month) == latest
    from zonecast.plans.expected_sql import _ASSIGNED

    n, cost = duck(sf001).execute(
        f"WITH {_ASSIGNED} SELECT count(*), sum(d2) FROM assigned "
        f"WHERE year(timezone('UTC', dt)) = {row.year} AND month(timezone('UTC', dt)) = {row.month}"
    ).fetchone()
    assert row.n == n and row.cost_saved == pytest.approx(cost, rel=1e-9)
    assert 0.0 <= row.gain < 1.0 and row.cost_refit <= row.cost_saved
    assert 1 <= row.steps <= 5
