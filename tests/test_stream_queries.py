"""Streaming queries, run to the end of their input, equal their batch statement in DuckDB."""

import os

import pytest

from compare import duck, same_rows
from conftest import DATA_ROOT
from zonecast.plans import expected_sql as X
from zonecast.plans import streams

CASES = {
    "intake_to_pickup_table": (streams.intake_to_pickup_table, X.INTAKE_PICKUPS),
    "live_zone_demand": (streams.live_zone_demand, X.LIVE_ZONE_DEMAND),
    "intake_to_live_map": (streams.intake_to_live_map, X.LIVE_MAP),
    "stream_zone_counts": (streams.stream_zone_counts, X.STREAM_ZONE_COUNTS),
    "stream_markers": (streams.stream_markers, X.STREAM_MARKERS),
    "stream_density": (streams.stream_density, X.STREAM_DENSITY),
    "live_dashboard": (streams.live_dashboard, X.LIVE_DASHBOARD),
    "enrich_stream": (streams.enrich_stream, X.ENRICHED_STREAM),
    "stream_hourly_zone_counts": (streams.stream_hourly_zone_counts, X.STREAM_HOURLY_ZONE_COUNTS),
    "stream_rejects": (streams.stream_rejects, X.STREAM_REJECTS),
    "stream_first_seen_bases": (streams.stream_first_seen_bases, X.STREAM_FIRST_SEEN_BASES),
    "stream_total": (streams.stream_total, X.STREAM_TOTAL),
    "land_enriched_messages": (streams.land_enriched_messages, X.LANDED_ENRICHED),
    "stream_late_arrivals": (streams.stream_late_arrivals, X.STREAM_LATE_ARRIVALS),
}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_matches_batch_statement(spark, name, folder_name):
    folder = os.path.join(DATA_ROOT, folder_name)
    fn, sql = CASES[name]
    got = fn(spark, folder).collect()
    want = duck(folder).execute(sql).fetchall()
    problem = same_rows(got, want)
    assert problem is None, f"{name} on {folder_name}: {problem}"


@pytest.fixture(scope="module")
def folder_of_parts(spark, tmp_path_factory):
    """The smallest tables with every message table as a folder of three files."""
    folder = str(tmp_path_factory.mktemp("parts"))
    source = os.path.join(DATA_ROOT, "sf0.001")
    for name, parts in (("pickup_messages", 3), ("enriched_messages", 3), ("zone_centres", 1), ("ride_pickups", 1)):
        spark.read.parquet(f"{source}/{name}.parquet").repartition(parts).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", sorted(CASES))
def test_streams_read_tables_of_several_files(spark, name, folder_of_parts):
    fn, sql = CASES[name]
    want = duck(os.path.join(DATA_ROOT, "sf0.001")).execute(sql).fetchall()
    assert want
    assert same_rows(fn(spark, folder_of_parts).collect(), want) is None


def test_strict_stream_stops_on_first_bad_message(spark, sf001):
    row = streams.enrich_stream_strict(spark, sf001).collect()[0]
    assert row.status == "failed"
    assert "malformed pickup line" in row.error


def test_streams_share_a_long_topic(spark, sf0001, monkeypatch):
    monkeypatch.setattr(streams, "MAX_PER_TRIGGER", 100)
    monkeypatch.setattr(streams, "READERS", 3)
    start, started = streams.live.start_batch_counts, []
    monkeypatch.setattr(streams.live, "start_batch_counts", lambda *args: started.append(start(*args)) or started[-1])
    rows = streams.stream_batch_counts(spark, sf0001).collect()
    assert len(started) == 3
    assert sum(r["count"] for r in rows) == duck(sf0001).execute("SELECT count(*) FROM pickup_messages").fetchone()[0]
    assert all(1 <= r["count"] <= 100 for r in rows)
    assert len({r["batch_id"] for r in rows}) == len(rows) and {r["batch_id"] % 3 for r in rows} == {0, 1, 2}
