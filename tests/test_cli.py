"""The command line runs a named query and writes its result."""

import os
import tempfile

from zonecast.cli import catalogue, main


def test_catalogue_names_every_query():
    names = set(catalogue())
    assert {"busiest_hours", "enrich_stream", "train_and_report", "decode_enriched"} <= names
    assert len(names) >= 60


def test_runs_a_query_to_parquet(spark, sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="zonecast-cli-"), "busiest")
    main(["busiest_hours", sf0001, out])
    assert spark.read.parquet(out).columns == ["hour", "prediction", "count"]
