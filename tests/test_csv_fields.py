"""The CSV reading of single lines, for texts that readers tend to disagree on."""

import datetime

import pytest
from pyspark.sql import functions as F

from zonecast.sources.lines import csv_scan

NOON = datetime.datetime(2026, 3, 1, 12, 0, 0)
# Made-up lines with the pickup that each holds.
LINES = {
    '2026-03-01 12:00:00,41.5, -87.5 ,B01234': (NOON, 41.5, -87.5, "B01234"),
    '"2026-03-01 12:00:00","41.5","-87.5","B0,1"\r': (NOON, 41.5, -87.5, "B0,1"),
    '2026-03-01 12:00:00,0x1p3,2.0d,"B0': (NOON, None, None, '"B0'),
    '2026-02-30 12:00:00,1e2,.5,"B0" ': (None, 100.0, 0.5, '"B0" '),
    '3/1/2026 12:00:00,Infinity,1f,"a ""b"" c",x,y': (None, None, None, 'a "b" c'),
    'Date/Time,Lat,Lon,Base': (None, None, None, "Base"),
    '2026-03-01 12:00:00,,': (NOON, None, None, None),
    ',"","",""': (None, None, None, None),
    '"': (None, None, None, None),
    ',,,"a"b,c': (None, None, None, '"a"b'),
    '"2026-03-01 12:00:00\n",1\n,\t2,b\r\r': (None, 1.0, 2.0, "b\r"),
}


@pytest.mark.parametrize("line", LINES)
def test_line(spark, line):
    got = csv_scan(spark.createDataFrame([(line,)], "value STRING")).collect()
    assert [tuple(r) for r in got] == [LINES[line]]


def test_nan_and_long_lines(spark):
    rows = [("2026-03-01 12:00:00,NaN,1,b" + "x" * 200_000,), ('"' + '""' * 50_000 + '",1,2,b',)]
    got = csv_scan(spark.createDataFrame(rows, "value STRING")).select(F.isnan("lat").alias("nan"), F.length("base").alias("n")).collect()
    assert sorted(map(tuple, got)) == [(False, 1), (True, 200_001)]


def test_blank_lines_give_no_row(spark):
    rows = [("",), (" \t\r",), (None,), ("\u00a0",), (",",)]
    got = csv_scan(spark.createDataFrame(rows, "value STRING")).collect()
    assert sorted(map(tuple, got), key=str) == [(None,) * 4] * 2
