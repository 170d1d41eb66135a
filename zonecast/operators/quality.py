"""Data-quality checks on pickups, export lines and topic messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.functions import lines as L
from zonecast.functions.messages import decode_enriched
from zonecast.operators.zones import Centres, valid_coordinates, nearest

MESSAGE_ID = ["topic", "partition", "offset"]


def repeated_rows(pickups: DataFrame) -> DataFrame:
    """Distinct rows that occur more than once, with their number of copies.

    Grouping treats nulls as equal and NaN as equal to NaN.
    """
    return (
        pickups.groupBy("dt", "lat", "lon", "base")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def dedupe_messages(messages: DataFrame) -> DataFrame:
    """One row per broker message: landing repeats agree in all columns."""
    return messages.distinct()


def resent_payloads(messages: DataFrame) -> DataFrame:
    """Payloads carried by two or more distinct messages, with first and last broker time.

    Landing repeats collapse first (partial aggregation on the message id), then
    messages group by payload; both aggregations combine map-side.
    """
    distinct = messages.groupBy(*MESSAGE_ID, "value").agg(F.min("timestamp").alias("timestamp"))
    return (
        distinct.groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
        .where(F.col("copies") > 1)
    )


def line_quality(lines: DataFrame) -> DataFrame:
    """Per file: lines, accepted and rejected by the strict ingestion, and blank lines."""
    parsed = L.with_strict_parse(lines.select("file", "value"))
    return parsed.groupBy("file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("accepted"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("rejected"),
        F.count(F.when(F.col("value") == F.lit(""), 1)).alias("blank"),
    )


def arrival_lag(messages: DataFrame, late_after: float = 3600.0) -> DataFrame:
    """Per UTC arrival day: messages, those with a readable pickup time, late ones and the largest lag."""
    lag = L.arrival_lag(F.col("value"), F.col("timestamp"))
    return (
        messages.select(F.to_date("timestamp").alias("day"), lag.alias("lag"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count("lag").alias("timed"),
            F.count(F.when(F.col("lag") > F.lit(late_after), 1)).alias("late"),
            F.max("lag").alias("max_lag"),
        )
    )


def enrichment_audit(messages: DataFrame, centres: Centres) -> DataFrame:
    """Per published zone id: messages, those whose zone the current centres confirm,
    and those whose centre is absent, unknown or differs from the current one."""
    m = messages.select(decode_enriched(F.col("value")).alias("m")).select("m.*")
    usable = m.where(F.col("is_object") & F.col("cid").isNotNull() & valid_coordinates(F.col("lat"), F.col("lon")))
    scored = nearest(usable, centres).withColumn("expected", centres.cid_at("_pos"))
    want_lat, want_lon = centres.centre_of(F.col("cid"))
    fresh = (
        F.col("clat").isNotNull()
        & F.col("clon").isNotNull()
        & want_lat.isNotNull()
        & (F.col("clat") == want_lat)
        & (F.col("clon") == want_lon)
    )
    return scored.groupBy("cid").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("cid") == F.col("expected"), 1)).alias("agree"),
        F.count(F.when(~F.coalesce(fresh, F.lit(False)), 1)).alias("stale_centre"),
    )


def rescored(messages: DataFrame, centres: Centres) -> DataFrame:
    """Enriched messages, each once, with their zone and centre by the current ``centres``.

    Adds the payload's own ``dt, lat, lon, base``, the zone id it came with in ``old_cid``, and
    ``changed``: whether that zone or the centre it came with differs from the current one.
    Messages whose payload is not a JSON object with finite coordinates have null ``changed``.
    """
    once = messages.dropDuplicates(MESSAGE_ID).select(*MESSAGE_ID, "timestamp", "value", decode_enriched(F.col("value")).alias("m"))
    usable = F.col("m.is_object") & valid_coordinates(F.col("m.lat"), F.col("m.lon"))
    flat = once.select(
        *MESSAGE_ID, "timestamp", "value", F.coalesce(usable, F.lit(False)).alias("usable"), "m.dt", "m.lat", "m.lon", "m.base",
        F.col("m.cid").alias("old_cid"), F.col("m.clat").alias("old_clat"), F.col("m.clon").alias("old_clon"),
    )
    scored = nearest(flat, centres).withColumns({"cid": centres.cid_at("_pos"), "clat": centres.lat_at("_pos"), "clon": centres.lon_at("_pos")})
    same = (F.col("old_cid") == F.col("cid")) & (F.abs(F.col("old_clat") - F.col("clat")) <= 1e-9) & (F.abs(F.col("old_clon") - F.col("clon")) <= 1e-9)
    return scored.withColumn("changed", F.when(F.col("usable"), ~F.coalesce(same, F.lit(False)))).drop("_pos", "_d2", "old_clat", "old_clon", "usable")
