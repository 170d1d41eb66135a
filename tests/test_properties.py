"""Column expressions against brute-force Python statements of the same rules, on generated inputs."""

import math
import re
from decimal import ROUND_FLOOR, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from zonecast.functions import grid
from zonecast.functions import lines as L

NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def java_split(value):
    """Split at every comma, then drop trailing empty fields."""
    parts = value.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def trim_control(text):
    return text.strip("".join(chr(c) for c in range(0x21)))


def brute_force_parse(value):
    fields = java_split(value)
    if len(fields) < 4:
        return ("short", None, None, None, None)
    nums = []
    for text in (fields[1], fields[2]):
        t = trim_control(text)
        v = float(t) if NUMBER.fullmatch(t) else None
        nums.append(v if v is not None and math.isfinite(v) else None)
    if None in nums:
        return ("bad_number", None, None, None, None)
    return (None, fields[0], nums[0], nums[1], fields[3])


piece = st.sampled_from(["", "1", "41.88", "-87.6", " 2 ", "\t3\r", "1e5", ".5", "5.", "+1", "abc", "NaN", "N/A", "1e999", '"7"', "B01", "b ", "\r", "x,y"])
line = st.lists(piece, min_size=0, max_size=7).map(",".join)


@settings(max_examples=60, deadline=None)
@given(st.lists(line, min_size=1, max_size=40))
def test_strict_parse_matches_brute_force(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "value STRING")
    got = {}
    for r in L.with_strict_parse(df).collect():
        got[r.value] = (r.reason, r.dt, r.lat, r.lon, r.base) if r.reason is None else (r.reason, None, None, None, None)
    for v in values:
        assert got[v] == brute_force_parse(v), repr(v)


coordinate = st.integers(min_value=-1_800_000, max_value=1_800_000).map(lambda u: u / 10_000)


@settings(max_examples=40, deadline=None)
@given(st.lists(coordinate, min_size=1, max_size=50), st.sampled_from([0.01, 0.001, 0.05, 0.25]))
def test_cells_are_floor_of_written_decimal(spark, values, cell):
    df = spark.createDataFrame([(v,) for v in values], "x DOUBLE")
    got = [r.c for r in df.select(grid.cell_index(F.col("x"), cell).alias("c")).collect()]
    want = [int((Decimal(repr(v)) / Decimal(repr(cell))).to_integral_value(rounding=ROUND_FLOOR)) for v in values]
    assert got == want
