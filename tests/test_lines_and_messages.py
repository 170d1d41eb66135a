"""Line ingestion, CSV reading, JSON decoding and file outputs."""

import glob
import json
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from zonecast.functions import lines as L
from zonecast.functions.messages import decode_enriched
from zonecast.sources import lines as line_io
from zonecast.sources.tables import read_table

T = "2014-08-01 00:00:00"

# Made-up lines covering each acceptance rule of the strict ingestion.
STRICT_CASES = [
    (f"{T},40.729,-73.9422,B02598,x", None, 40.729, -73.9422, "B02598"),
    (f"{T},40.729,-73.9422,", "short", None, None, None),
    (f"{T},40.729", "short", None, None, None),
    (f"{T},abc,-73.9422,B02598", "bad_number", None, None, None),
    (f'{T}, 40.729 ,-73.9422,"B02598"', None, 40.729, -73.9422, '"B02598"'),
    ("yesterday,40.729,-73.9422,B02598", None, 40.729, -73.9422, "B02598"),
    ("Date/Time,Lat,Lon,Base", "bad_number", None, None, None),
    ("", "short", None, None, None),
    (f"{T},NaN,1,B", "bad_number", None, None, None),
    (f"{T},1e999,1,B", "bad_number", None, None, None),
    (f"{T},\t1.5\r,2,B\r", None, 1.5, 2.0, "B\r"),
    (f"{T},1,2,,x", None, 1.0, 2.0, ""),
    (f"{T},+.5,-3.,b ", None, 0.5, -3.0, "b "),
    (f"{T},1,2,\r", None, 1.0, 2.0, "\r"),
    (f"{T},1,2,,,", "short", None, None, None),
    (f"{T},N/A,2,B", "bad_number", None, None, None),
    (f"{T},0x1p3,2,B", "bad_number", None, None, None),
]


def test_strict_parse_rules(spark):
    df = spark.createDataFrame([(c[0],) for c in STRICT_CASES], "value STRING")
    got = {r.value: r for r in L.with_strict_parse(df).collect()}
    for value, reason, lat, lon, base in STRICT_CASES:
        r = got[value]
        assert r.reason == reason, value
        if reason is None:
            assert (r.lat, r.lon, r.base) == (lat, lon, base), value
            assert r.dt == value.split(",")[0]


def test_strict_mode_fails_on_first_bad_line(spark):
    # Made-up lines: one good, one malformed.
    df = spark.createDataFrame([("f", 1, f"{T},1,2,B"), ("f", 2, "oops")], "file STRING, line_no BIGINT, value STRING")
    with pytest.raises(Exception, match="malformed pickup line"):
        line_io.accepted(line_io.parse_lines(df, strict=True)).collect()
    assert line_io.rejected(line_io.parse_lines(df)).select("line_no", "reason").collect()[0].asDict() == {
        "line_no": 2,
        "reason": "short",
    }


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_csv_scan_equals_csv_file_reader(spark, folder_name):
    from conftest import DATA_ROOT

    folder = os.path.join(DATA_ROOT, folder_name)
    lines = read_table(spark, folder, "pickup_lines")
    out = tempfile.mkdtemp(prefix="zonecast-csv-")
    by_file = {}
    for r in lines.orderBy("file", "line_no").collect():
        by_file.setdefault(r.file, []).append(r.value)
    for i, (name, values) in enumerate(sorted(by_file.items())):
        with open(os.path.join(out, f"part{i}.csv"), "w", newline="", encoding="utf-8") as fh:
            fh.write("".join(v + "\n" for v in values))
    from_files = line_io.read_pickup_csv(spark, out).collect()
    from_lines = line_io.csv_scan(lines).collect()

    def key(r):
        return tuple((v is None, str(v)) for v in r)

    assert sorted(map(key, from_lines)) == sorted(map(key, from_files))


# Made-up payloads: a good object, a renamed zone field, wrong types, cut-off text and non-objects.
DECODE_CASES = [
    ('{"cid":3,"dt":"x","lat":1.5,"lon":2,"base":"B","clat":1.0,"clon":2.0}', True, 3, 1.5, 2.0),
    ('{"cluster":3,"lat":1.5,"lon":2}', True, None, 1.5, 2.0),
    ('{"cid":"3","lat":"1.5","lon":2}', True, None, None, 2.0),
    ('{"cid":3.0,"lat":1,"lon":2}', True, None, 1.0, 2.0),
    ('{"cid":3,"lat":1.5', False, None, None, None),
    ("[1,2]", False, None, None, None),
    ("null", False, None, None, None),
    ("", False, None, None, None),
    ('{"cid":3,"lat":NaN,"lon":2}', False, None, None, None),
    # Made-up payloads that hold more than one object, or single quotes.
    ('{"cid":7} trailing', False, None, None, None),
    ('{"cid":7}{"cid":8}', False, None, None, None),
    ('{"cid":7},{"cid":8}', False, None, None, None),
    ('{"cid":7}] x', False, None, None, None),
    ("{'cid':7}", False, None, None, None),
]


def test_decode_enriched_rules(spark):
    df = spark.createDataFrame([(c[0],) for c in DECODE_CASES], "value STRING")
    got = {r.value: r.m for r in df.select("value", decode_enriched(F.col("value")).alias("m")).collect()}
    for value, is_object, cid, lat, lon in DECODE_CASES:
        m = got[value]
        assert m.is_object == is_object, value
        if is_object:
            assert (m.cid, m.lat, m.lon) == (cid, lat, lon), value


def test_decode_enriched_text_fields(spark):
    # Made-up payloads whose text fields hold other types.
    df = spark.createDataFrame([('{"dt":5,"base":true}',), ('{"dt":{"a":1},"base":"B"}',)], "value STRING")
    got = [(r.m.dt, r.m.base) for r in df.select(decode_enriched(F.col("value")).alias("m")).collect()]
    assert got == [(None, None), (None, "B")]


def test_line_quality_counts(spark):
    # Made-up export lines: a blank one, a good one and junk in file a; one good line in file b.
    rows = [("a", 1, ""), ("a", 2, f"{T},1,2,B"), ("a", 3, "junk"), ("b", 1, f"{T},1,2,B")]
    df = spark.createDataFrame(rows, "file STRING, line_no BIGINT, value STRING")
    from zonecast.operators.quality import line_quality

    got = {r.file: (r.lines, r.accepted, r.rejected, r.blank) for r in line_quality(df).collect()}
    assert got == {"a": (3, 1, 2, 1), "b": (1, 1, 0, 0)}


def test_export_is_ordered_json_and_refuses_existing_folder(spark, sf0001):
    from zonecast.operators.zones import assign_zones
    from zonecast.plans.jobs import export_assignments_to
    from zonecast.sources.tables import read_centres

    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assigned = assign_zones(read_table(spark, sf0001, "ride_pickups"), read_centres(spark, sf0001))
    path = os.path.join(tempfile.mkdtemp(prefix="zonecast-export-"), "out")
    export_assignments_to(assigned, path)
    records = []
    for part in sorted(glob.glob(os.path.join(path, "part-*.json"))):
        with open(part, encoding="utf-8") as fh:
            records.extend(json.loads(x) for x in fh)
    assert len(records) == assigned.count()
    times = [r.get("dt") for r in records]
    nulls = [t for t in times if t is None]
    assert times[: len(nulls)] == nulls
    assert times[len(nulls):] == sorted(times[len(nulls):])
    assert all(t.endswith(".000Z") for t in times[len(nulls):])
    assert all(list(r)[-1] == "cid" for r in records)
    with pytest.raises(Exception):
        export_assignments_to(assigned, path)
