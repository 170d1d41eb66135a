"""Running state behind the live map, kept by Structured Streaming.

Counts and grids are streaming aggregations whose state lives in the query's
checkpoint. ``running_state`` reads it there, at any time and at a cost that follows
the number of keys, however many micro-batches ran. Nothing expires: late and repeated
messages count like any other. First-seen feeds emit a key once: a batch's new
keys are those not emitted by an earlier batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from zonecast.functions import grid
from zonecast.functions import lines as L
from zonecast.functions.messages import decode_enriched
from zonecast.operators.zones import Centres, assign_zones
from zonecast.session import shuffle_partitions
from zonecast.streaming.sinks import BatchTable


def decoded(messages: DataFrame) -> DataFrame:
    """Enriched messages with their decoded payload columns and ``is_object``."""
    return messages.select("topic", "partition", "offset", "timestamp", decode_enriched(F.col("value")).alias("m")).select(
        "topic", "partition", "offset", "timestamp", "m.*"
    )


def zone_counts(messages: DataFrame) -> DataFrame:
    """Running count per zone id; only JSON objects with an integer ``cid`` count."""
    d = decoded(messages)
    return d.where(F.col("is_object") & F.col("cid").isNotNull()).groupBy("cid").count()


def density(messages: DataFrame, cell: float = 0.01) -> DataFrame:
    """Running count per grid cell of every JSON object with numeric ``lat`` and ``lon``."""
    d = decoded(messages)
    ok = F.col("is_object") & (F.abs("lat") < F.lit(float("inf"))) & (F.abs("lon") < F.lit(float("inf")))
    return d.where(ok).select(*grid.cells(F.col("lat"), F.col("lon"), cell)).groupBy("cell_y", "cell_x").count()


def total(messages: DataFrame) -> DataFrame:
    """Running number of messages read, malformed ones included."""
    return messages.groupBy().count()


def rejects(messages: DataFrame) -> DataFrame:
    """Running count of rejected intake messages per UTC arrival day and reason."""
    parsed = L.with_strict_parse(messages.select(F.to_date("timestamp").alias("day"), "value"))
    return parsed.where(F.col("reason").isNotNull()).groupBy("day", "reason").count()


def hourly_zone_counts(messages: DataFrame, centres: Centres) -> DataFrame:
    """Running pickups per hour of day (from the pickup text) and zone, from raw intake."""
    p = L.with_strict_parse(messages.select("value")).where(F.col("reason").isNull()).select("dt", "lat", "lon")
    hour = F.when(L.plain_datetime(F.col("dt")).isNotNull(), F.substring("dt", 12, 2).cast("int"))
    scored = assign_zones(p, centres, out="cid")
    return scored.groupBy(hour.alias("hour"), "cid").count()


def clock_hour_counts(messages: DataFrame, centres: Centres) -> DataFrame:
    """Running pickups per clock hour (its start, from the pickup text) and zone, from raw intake.

    A late message counts in the hour it belongs to, so hours are corrected as long as messages come.
    """
    p = L.with_strict_parse(messages.select("value")).where(F.col("reason").isNull())
    timed = p.select(F.date_trunc("hour", L.plain_datetime(F.col("dt"))).alias("hour"), "lat", "lon").where(F.col("hour").isNotNull())
    return assign_zones(timed, centres, out="cid").groupBy("hour", "cid").count()


def late_arrivals(messages: DataFrame, late_after: float = 3600.0) -> DataFrame:
    """Running messages and late messages (pickup time more than ``late_after`` seconds
    before arrival) per UTC arrival day."""
    lag = L.arrival_lag(F.col("value"), F.col("timestamp"))
    return messages.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("messages"), F.count(F.when(lag > F.lit(late_after), 1)).alias("late")
    )


def base_field(value: Column) -> Column:
    """The fourth comma-separated field, as written; null when fewer than four remain."""
    return F.get(L.split_fields(value), 3)


def base_activity(messages: DataFrame) -> DataFrame:
    """Per base code: first broker time and running number of messages."""
    return (
        messages.select(base_field(F.col("value")).alias("base"), "timestamp")
        .where(F.col("base").isNotNull())
        .groupBy("base")
        .agg(F.min("timestamp").alias("first_seen"), F.count(F.lit(1)).alias("messages"))
    )


BASE_ALERT = T.StructType([T.StructField("base", T.StringType()), T.StructField("first_seen", T.TimestampType())])


def new_keys_batch(emitted: BatchTable, key: str):
    """``on_batch`` hook recording the keys of an update batch not emitted by an earlier batch."""

    def process(batch: DataFrame, batch_id: int) -> None:
        earlier = emitted.read(batch.sparkSession, before=batch_id).select(key)
        emitted.write_nonempty(batch.join(earlier, key, "left_anti"), batch_id)

    return process


def start_running(agg: DataFrame, checkpoint: str, trigger: dict, on_batch=None, partitions: int | None = None) -> StreamingQuery:
    """Keep a streaming aggregation up to date; ``running_state`` reads it from ``checkpoint``.

    ``on_batch`` is given each micro-batch's updated rows and its id. ``partitions``
    sets the state partitioning on a checkpoint's first run.
    """
    writer = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint).trigger(**trigger)
    with shuffle_partitions(agg.sparkSession, partitions):
        return (writer.foreachBatch(on_batch) if on_batch else writer.format("noop")).start()


# Spark's words for a checkpoint without a finished micro-batch.
NO_STATE_YET = ("STDS_COMMITTED_BATCH_UNAVAILABLE", "STDS_OFFSET_LOG_UNAVAILABLE", "STDS_NO_PARTITION_DISCOVERED_IN_STATE_STORE")


def running_state(spark: SparkSession, checkpoint: str, keys: str, values: str) -> DataFrame:
    """The state of a ``start_running`` query after its last finished micro-batch.

    ``keys`` and ``values`` name and type the grouping columns and the aggregates, in order,
    such as ``"cid INT"`` and ``"count BIGINT"``. Before the first micro-batch there are no rows.
    """
    try:
        state = spark.read.format("statestore").load(checkpoint)
    except PySparkException as error:
        if error.getCondition() not in NO_STATE_YET:
            raise
        return spark.createDataFrame([], ", ".join(filter(None, [keys, values])))
    parts = [F.col("key").cast(f"STRUCT<{keys}>")] if keys else []
    return state.select(*[p.alias("k") for p in parts], F.col("value").cast(f"STRUCT<{values}>").alias("v")).select(*(["k.*"] if keys else []), "v.*")


def first_seen_batch(emitted: BatchTable, key: str, order: list[str], carry: list[str]):
    """``foreachBatch`` function emitting each ``key`` once, from its first row by ``order``.

    Keys emitted by an earlier batch are left out before anything is grouped; among
    the others the first row is the minimum by ``order``.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        earlier = emitted.read(batch.sparkSession, before=batch_id).select(key)
        new = batch.join(earlier, key, "left_anti").groupBy(key).agg(F.min(F.struct(*order, *carry)).alias("_first"))
        emitted.write_nonempty(new.select(key, *[F.col(f"_first.{c}").alias(c) for c in order + carry]), batch_id)

    return process


MARKER = T.StructType(
    [
        T.StructField("cid", T.IntegerType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("clat", T.DoubleType()),
        T.StructField("clon", T.DoubleType()),
    ]
)


def marker_candidates(messages: DataFrame) -> DataFrame:
    """Decoded JSON objects with an integer ``cid``: the rows that can place a marker."""
    return decoded(messages).where(F.col("is_object") & F.col("cid").isNotNull())


def start_markers(
    messages: DataFrame, emitted: BatchTable, checkpoint: str, trigger: dict, partitions: int | None = None
) -> StreamingQuery:
    """Emit one marker per zone, at the centre its first message carries."""
    process = first_seen_batch(emitted, "cid", ["timestamp", "partition", "offset"], ["clat", "clon"])
    with shuffle_partitions(messages.sparkSession, partitions):
        return (
            marker_candidates(messages)
            .writeStream.foreachBatch(process)
            .option("checkpointLocation", checkpoint)
            .trigger(**trigger)
            .start()
        )


def markers(emitted: DataFrame) -> DataFrame:
    """Marker rows with their text label."""
    return emitted.select("cid", "clat", "clon", F.col("cid").cast("string").alias("label"))


def start_live_map(messages: Callable[[], DataFrame], markers_to: BatchTable, root: str, trigger: dict) -> list[StreamingQuery]:
    """The live map's three feeds over enriched messages: zone counts, grid counts and first-seen markers.

    Each feed reads a stream of its own from ``messages`` and keeps its place below ``root``;
    ``live_map`` and ``running_state`` read the results.
    """
    return [
        start_running(zone_counts(messages()), f"{root}/zone_counts", trigger),
        start_running(density(messages()), f"{root}/density", trigger),
        start_markers(messages(), markers_to, f"{root}/markers", trigger),
    ]


def live_map(spark: SparkSession, emitted: BatchTable, root: str) -> DataFrame:
    """``cid, clat, clon, label, count`` for each zone seen by the feeds of ``start_live_map``."""
    counts = running_state(spark, f"{root}/zone_counts", "cid INT", "count BIGINT")
    return counts.join(markers(emitted.read(spark)), "cid", "left").select("cid", "clat", "clon", "label", "count")


BATCH_SIZE = T.StructType([T.StructField("count", T.LongType())])


def start_batch_counts(
    messages: DataFrame, counts: BatchTable, checkpoint: str, trigger: dict, reader: int = 0, readers: int = 1
) -> StreamingQuery:
    """Record how many messages each non-empty micro-batch read (once per batch id).

    When several streams share a topic, ``reader`` of ``readers`` tells them apart: their
    batches take turns in the numbering, so that all can record in the same table.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        read = batch.agg(F.count(F.lit(1)).alias("count")).where("count > 0")
        counts.write(read, batch_id * readers + reader)

    return (
        messages.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )
