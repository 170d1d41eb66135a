"""JSON-decoding queries equal their expected-result SQL, written with DuckDB's strict JSON functions."""

import os

import pytest

from compare import duck, same_rows
from conftest import DATA_ROOT
from zonecast.plans import batch, streams
from zonecast.plans import expected_sql as X

CASES = {
    "decode_enriched": (batch.decode_enriched, X.DECODED_ENRICHED),
    "enrichment_audit": (batch.enrichment_audit, X.ENRICHMENT_AUDIT),
    "stream_zone_counts": (streams.stream_zone_counts, X.STREAM_ZONE_COUNTS),
    "stream_markers": (streams.stream_markers, X.STREAM_MARKERS),
    "stream_density": (streams.stream_density, X.STREAM_DENSITY),
    "live_dashboard": (streams.live_dashboard, X.LIVE_DASHBOARD),
}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_json_queries_match_sql(spark, name, folder_name):
    folder = os.path.join(DATA_ROOT, folder_name)
    fn, sql = CASES[name]
    problem = same_rows(fn(spark, folder).collect(), duck(folder).execute(sql).fetchall())
    assert problem is None, f"{name} on {folder_name}: {problem}"
