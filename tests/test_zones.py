"""Zone assignment, enrichment and centre updates on small hand-built tables."""

import datetime as dt
import json
import math

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from zonecast import schemas
from zonecast.functions.messages import to_messages
from zonecast.operators import zones

# Ten centres of a k=10 fit over pickups of one August day, and twenty of those
# pickups with the zone each was given by that fit.
TEN_CENTRES = [
    (0, 40.88417407407408, -73.9232),
    (1, 40.70453768115944, -73.94504637681158),
    (2, 40.689415151515156, -73.7886696969697),
    (3, 40.70640528455286, -73.99712479674798),
    (4, 40.81916666666666, -74.45809999999999),
    (5, 40.6948, -73.3774),
    (6, 40.783225563909745, -73.94906766917293),
    (7, 40.73635295566501, -74.00096625615767),
    (8, 40.66479, -74.16287000000001),
    (9, 40.757139274924484, -73.98063957703933),
]
T0 = dt.datetime(2014, 8, 1, 0, 0)
T1 = dt.datetime(2014, 8, 1, 0, 1)
KNOWN = [
    (T0, 40.3495, -74.0667, "B02682", 8),
    (T0, 40.6754, -74.017, "B02682", 3),
    (T0, 40.6917, -73.9398, "B02617", 1),
    (T0, 40.6969, -73.9064, "B02617", 1),
    (T0, 40.6994, -73.9591, "B02617", 1),
    (T0, 40.7063, -73.9223, "B02617", 1),
    (T0, 40.7194, -73.9964, "B02682", 3),
    (T0, 40.7218, -73.9973, "B02682", 7),
    (T0, 40.729, -73.9422, "B02598", 1),
    (T0, 40.7303, -74.0029, "B02682", 7),
    (T0, 40.7325, -73.9876, "B02682", 7),
    (T0, 40.7406, -73.9902, "B02598", 7),
    (T0, 40.7424, -74.0044, "B02598", 7),
    (T0, 40.7476, -73.9871, "B02598", 9),
    (T0, 40.751, -73.9869, "B02598", 9),
    (T0, 40.7553, -73.9253, "B02617", 6),
    (T0, 40.7617, -73.9847, "B02617", 9),
    (T0, 40.762, -73.983, "B02682", 9),
    (T0, 40.7623, -73.9751, "B02617", 9),
    (T1, 40.6447, -73.782, "B02617", 2),
]


@pytest.fixture(scope="module")
def known(spark):
    return spark.createDataFrame([r[:4] for r in KNOWN], schemas.PICKUP)


def test_known_assignments(spark, known):
    got = zones.assign_zones(known, zones.Centres.of(TEN_CENTRES)).collect()
    assert sorted((r.lat, r.lon, r.prediction) for r in got) == sorted((r[1], r[2], r[4]) for r in KNOWN)


def test_known_zone_counts(spark, known):
    from zonecast.operators import reports

    counts = reports.zone_counts(zones.assign_zones(known, zones.Centres.of(TEN_CENTRES))).collect()
    assert {r.prediction: r["count"] for r in counts} == {1: 5, 2: 1, 3: 2, 6: 1, 7: 5, 8: 1, 9: 5}


def test_enriched_message_text(spark, known):
    enriched = zones.with_centres(known.withColumn("dt", F.date_format("dt", "yyyy-MM-dd HH:mm:ss")), zones.Centres.of(TEN_CENTRES))
    values = {r.value for r in to_messages(enriched).collect()}
    assert (
        '{"cid":1,"dt":"2014-08-01 00:00:00","lat":40.729,"lon":-73.9422,"base":"B02598",'
        '"clat":40.70453768115944,"clon":-73.94504637681158}'
    ) in values


def test_ties_go_to_lowest_id(spark):
    df = spark.createDataFrame([(None, 0.0, 0.0, "B")], schemas.PICKUP)
    centres = zones.Centres.of([(0, 0.0, 1.0), (1, 0.0, -1.0)])
    assert zones.assign_zones(df, centres).first().prediction == 0


def test_distance_is_planar_not_great_circle(spark):
    df = spark.createDataFrame([(None, 60.0, 0.0, "B")], schemas.PICKUP)
    centres = zones.Centres.of([(0, 61.0, 0.0), (1, 60.0, 1.5)])
    assert zones.assign_zones(df, centres).first().prediction == 0


def test_bad_coordinates_never_get_a_zone_and_are_counted(spark):
    # Made-up pickups with missing, NaN and infinite coordinates.
    rows = [
        (None, None, 1.0, "a"),
        (None, 1.0, None, "b"),
        (None, float("nan"), 1.0, "c"),
        (None, 1.0, float("inf"), "d"),
        (None, 0.0, 0.0, "e"),
    ]
    df = spark.createDataFrame(rows, schemas.PICKUP)
    obs = Observation("bad")
    got = zones.assign_zones(df, zones.Centres.of([(0, 0.0, 0.0), (1, 5.0, 5.0)]), rejected=obs).collect()
    assert [r.base for r in got] == ["e"]
    assert obs.get["rejected"] == 4 and obs.get["rows"] == 5
    reasons = {r.base: r.reason for r in zones.invalid_pickups(df).collect()}
    assert reasons == {"a": "null", "b": "null", "c": "not_finite", "d": "not_finite"}


def test_assignment_matches_brute_force(spark, sf0001):
    from zonecast.sources.tables import read_centres, read_table

    pickups = read_table(spark, sf0001, "ride_pickups")
    centres = read_centres(spark, sf0001)
    got = zones.assign_zones(pickups, centres, distance=True).collect()
    pts = [(r.lat, r.lon) for r in pickups.collect() if r.lat is not None and r.lon is not None and math.isfinite(r.lat) and math.isfinite(r.lon)]
    assert len(got) == len(pts)
    for r in got:
        d = [((r.lat - a) * (r.lat - a) + (r.lon - b) * (r.lon - b), c) for c, a, b in zip(centres.cids, centres.lats, centres.lons)]
        assert min(d) == (r.d2, r.prediction)


def test_a_model_of_many_centres_scores_rows(spark):
    centres = zones.Centres.of([(i, float(i // 100), float(i % 100)) for i in range(5000)])
    rows = spark.createDataFrame([(12.2, 34.4), (49.9, 98.6), (0.0, 0.0)], "lat DOUBLE, lon DOUBLE")
    got = {(r.lat, r.lon): r.prediction for r in zones.assign_zones(rows, centres).collect()}
    assert got == {(12.2, 34.4): 1234, (49.9, 98.6): 4999, (0.0, 0.0): 0}


def test_centres_are_checked():
    with pytest.raises(ValueError):
        zones.Centres.of([(0, float("nan"), 0.0)])


def test_recentre_never_raises_cost(spark, sf001):
    from zonecast.plans import batch
    from zonecast.sources.tables import read_centres, read_table

    pickups = read_table(spark, sf001, "ride_pickups")
    old = read_centres(spark, sf001)
    new = zones.Centres.of([(r.cid, r.clat, r.clon) for r in batch.recentre(spark, sf001).collect()])
    def cost(c):
        return sum(r.cost for r in zones.zone_cost(pickups, c).collect())

    assert cost(new) <= cost(old) + 1e-9


def test_features_are_lat_then_lon(spark, known):
    row = zones.with_features(known).first()
    assert row.features == [row.lat, row.lon]


def test_far_pickups_radius(spark):
    df = spark.createDataFrame([(None, 0.0, 0.0, "far"), (None, 1.1, 1.0, "near")], schemas.PICKUP)
    got = zones.far_pickups(df, zones.Centres.of([(0, 1.0, 1.0)]), radius=0.25).collect()
    assert [(r.base, r.cid) for r in got] == [("far", 0)]
    assert got[0].distance == pytest.approx(math.sqrt(2))


def test_centre_json_encoding_omits_nulls(spark):
    df = spark.createDataFrame([(1, None, 2.0)], "cid INT, dt STRING, lat DOUBLE")
    assert json.loads(to_messages(df).first().value) == {"cid": 1, "lat": 2.0}


def test_zone_counts_sum_to_rows_kept(spark, sf001):
    from zonecast.plans import batch
    from zonecast.sources.tables import read_table

    total = sum(r["count"] for r in batch.zone_counts(spark, sf001).collect())
    pickups = read_table(spark, sf001, "ride_pickups")
    assert total == pickups.where(zones.valid_coordinates(pickups.lat, pickups.lon)).count()


def test_calendar_order_puts_day_before_month(spark):
    import datetime as _dt

    from zonecast.operators import reports

    # Made-up pickups on 2 August and 1 September.
    rows = [(_dt.datetime(2014, 8, 2, 5), 0.0, 0.0, "B"), (_dt.datetime(2014, 9, 1, 5), 0.0, 0.0, "B")]
    df = spark.createDataFrame(rows, schemas.PICKUP)
    got = reports.calendar_counts(zones.assign_zones(df, zones.Centres.of([(0, 0.0, 0.0)]))).collect()
    assert [(r.month, r.day) for r in got] == [(9, 1), (8, 2)]
