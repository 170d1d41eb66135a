"""Command line: run one query over a data folder and write its result.

    python -m zonecast busiest_hours /data/pickups /out/busiest_hours

The result is written as Parquet (``--format`` chooses another writer format).
``--list`` prints the query names. The session takes its master and settings
from ``spark-defaults.conf`` or ``PYSPARK_SUBMIT_ARGS``.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from zonecast.plans import batch, jobs, streams

Query = Callable[[SparkSession, str], DataFrame]


def catalogue() -> dict[str, Query]:
    """Every query of the package by name."""
    out: dict[str, Query] = {}
    for module in (batch, jobs, streams):
        for name in dir(module):
            fn = getattr(module, name)
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", None) != module.__name__:
                continue
            if list(getattr(fn, "__annotations__", {}))[:2] == ["spark", "folder"]:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="zonecast", description="Run one zonecast query over a data folder.")
    parser.add_argument("query", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    queries = catalogue()
    if args.list or not args.query:
        print("\n".join(sorted(queries)))
        return
    if not (args.folder and args.output):
        parser.error("query, folder and output are required")
    spark = SparkSession.builder.appName(f"zonecast-{args.query}").getOrCreate()
    queries[args.query](spark, args.folder).write.format(args.format).mode("errorifexists").save(args.output)
