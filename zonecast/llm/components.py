"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.llm.rows import staged


def _stars(links: DataFrame) -> DataFrame:
    """One round: every neighbourhood's larger members, then its smaller ones, link to its smallest."""
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.least(F.col("high"), F.min("low")).alias("least"))
    large = both.where("low > high").join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    large = large.where("high > low").distinct()
    least = large.groupBy("high").agg(F.min("low").alias("least"))
    small = large.join(least, "high")
    return (
        small.select(F.col("low").alias("high"), F.col("least").alias("low")).where("high > low")
        .unionByName(least.select("high", F.col("least").alias("low"))).distinct()
    )


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for each node that has links.

    Neighbourhoods turn into stars around their smallest nodes, in a number of rounds
    that grows with the logarithm of the longest path; nothing gathers at the driver.
    """
    pairs = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    now, before = staged(pairs, "links"), None
    while True:
        size = now.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(20)"))).first()
        if size == before:
            break
        now, before = staged(_stars(now), "links"), size
    roots = now.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return now.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots)
