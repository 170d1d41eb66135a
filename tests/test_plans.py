"""Physical plans: scoring stays in generated code, scans read only needed columns, small sides broadcast."""

import contextlib
import io
import re

import pytest
from zonecast.plans import batch


def plan(df, mode="formatted"):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


# The JVM never compiles a longer method, so that each row would be interpreted.
COMPILED_BYTES = 8000


def longest_method(df):
    return max(int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", plan(df, "codegen")))


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize(
    "name",
    ["assign_zones", "busiest_hours", "calendar_counts", "density_grid", "hot_cells", "zone_cost", "parse_lines",
     "first_pickups", "monthly_zone_means", "distance_quantiles", "enrichment_audit", "csv_scan", "line_quality"],
)
def test_no_python_in_plan(spark, sf001, name):
    text = plan(getattr(batch, name)(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES), name


def test_scoring_needs_no_shuffle_or_join(spark, sf001):
    text = plan(batch.assign_zones(spark, sf001))
    assert "Exchange" not in text and "Join" not in text
    assert "* Project" in text


def test_csv_scan_runs_compiled_and_splits_each_line_once(spark, sf001):
    scan = batch.csv_scan(spark, sf001)
    assert longest_method(scan) < COMPILED_BYTES
    assert plan(scan, "simple").count("regexp_extract_all(") == 1


def test_zone_counts_scan_reads_only_coordinates(spark, sf001):
    text = plan(batch.zone_counts(spark, sf001))
    assert "ReadSchema: struct<lat:double,lon:double>" in text


def test_hour_report_reads_time_and_coordinates(spark, sf001):
    text = plan(batch.busiest_hours(spark, sf001))
    assert "ReadSchema: struct<dt:timestamp,lat:double,lon:double>" in text
    assert "partial_count" in text


def test_top_hours_is_a_top_k(spark, sf001):
    assert "TakeOrderedAndProject" in plan(batch.top_hours(spark, sf001))


def test_recentre_broadcasts_the_k_row_side(spark, sf001):
    assert "BroadcastHashJoin" in plan(batch.recentre(spark, sf001))


def _batch_queries():
    from zonecast.cli import catalogue

    return sorted(n for n, f in catalogue().items() if f.__module__ == batch.__name__)


@pytest.mark.parametrize("name", _batch_queries())
def test_no_pairwise_joins(spark, sf0001, name):
    text = plan(getattr(batch, name)(spark, sf0001))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text, name
