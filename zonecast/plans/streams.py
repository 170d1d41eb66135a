"""Streaming queries over a data folder, each run to the end of the available input.

Every function takes ``(spark, folder)``, streams the landed topic table with
``availableNow`` (a production deployment uses a processing-time trigger and a
topic source instead), and returns the final state its sink holds. Checkpoints
and sinks go to a fresh folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import StreamingQueryException

from zonecast import schemas
from zonecast.operators.reports import demand_lift
from zonecast.operators.zones import Centres, assign_zones
from zonecast.session import pin_utc, workspace
from zonecast.sources.tables import ENRICHED, MESSAGES, PICKUPS, read_centres, read_table
from zonecast.streaming import enrich as E
from zonecast.streaming import live
from zonecast.streaming.landing import start_landing
from zonecast.streaming.pickup_table import PickupTable
from zonecast.streaming.sinks import BatchTable, publish_to_folder
from zonecast.streaming.sources import read_published_folder, read_table_stream, read_topic_folder

AVAILABLE_NOW = {"availableNow": True}
MAX_PER_TRIGGER = 10_000
# Streams that share a long topic when its micro-batches are small.
READERS = 12
# Files that one micro-batch of the enrichment stream reads, which bounds the batch it sorts.
ENRICH_FILES = 32


def _messages(spark: SparkSession, folder: str, name: str = MESSAGES, max_files: int | None = None) -> DataFrame:
    pin_utc(spark)
    return read_table_stream(spark, folder, name, schemas.MESSAGE, max_files)


def _finish(query) -> None:
    query.awaitTermination()


def _running(spark: SparkSession, tag: str, agg: DataFrame, keys: str, values: str = "count BIGINT") -> DataFrame:
    """Run an aggregation to the end of its input and read its state."""
    checkpoint = f"{workspace(spark, tag)}/checkpoint"
    _finish(live.start_running(agg, checkpoint, AVAILABLE_NOW))
    return live.running_state(spark, checkpoint, keys, values)


def stream_zone_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running pickup count per zone from the enriched feed."""
    return _running(spark, "stream_zone_counts", live.zone_counts(_messages(spark, folder, ENRICHED)), "cid INT")


def stream_density(spark: SparkSession, folder: str) -> DataFrame:
    """Running pickups per 0.01-degree cell from the enriched feed."""
    return _running(spark, "stream_density", live.density(_messages(spark, folder, ENRICHED)), "cell_y BIGINT, cell_x BIGINT")


def stream_total(spark: SparkSession, folder: str) -> DataFrame:
    """Running total of messages read from the enriched topic."""
    state = _running(spark, "stream_total", live.total(_messages(spark, folder, ENRICHED)), "")
    return state.agg(F.coalesce(F.max("count"), F.lit(0)).cast("long").alias("count"))


def stream_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Running count of rejected intake messages per arrival day and reason."""
    return _running(spark, "stream_rejects", live.rejects(_messages(spark, folder)), "day DATE, reason STRING")


def stream_late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Running count of intake messages, and of those over an hour late, per arrival day."""
    return _running(spark, "stream_late_arrivals", live.late_arrivals(_messages(spark, folder)), "day DATE", "messages BIGINT, late BIGINT")


def stream_hourly_zone_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running pickups per hour of day and zone from the raw intake stream."""
    agg = live.hourly_zone_counts(_messages(spark, folder), read_centres(spark, folder))
    return _running(spark, "stream_hourly", agg, "hour INT, cid INT")


def stream_first_seen_bases(spark: SparkSession, folder: str) -> DataFrame:
    """Base codes with the time they first appeared and their running message count.

    Alongside the state, each base is emitted once to an alert table in the batch it first appears.
    """
    root = workspace(spark, "stream_first_seen_bases")
    alerts = BatchTable(spark, f"{root}/alerts", live.BASE_ALERT)
    activity = live.base_activity(_messages(spark, folder))
    _finish(live.start_running(activity, f"{root}/checkpoint", AVAILABLE_NOW, on_batch=live.new_keys_batch(alerts, "base")))
    return live.running_state(spark, f"{root}/checkpoint", "base STRING", "first_seen TIMESTAMP, messages BIGINT")


def stream_markers(spark: SparkSession, folder: str) -> DataFrame:
    """One marker per zone at the centre carried by the zone's first message."""
    root = workspace(spark, "stream_markers")
    emitted = BatchTable(spark, f"{root}/markers", live.MARKER)
    stream = _messages(spark, folder, ENRICHED)
    _finish(live.start_markers(stream, emitted, f"{root}/checkpoint", AVAILABLE_NOW))
    return live.markers(emitted.read(spark))


def live_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """The live map's state per zone: running count and first-seen marker.

    Runs the three map feeds (zone counts, markers, density grid) as separate
    checkpointed queries over the enriched topic; returns counts with markers.
    """
    root = workspace(spark, "live_dashboard")
    emitted = BatchTable(spark, f"{root}/markers", live.MARKER)
    for query in live.start_live_map(lambda: _messages(spark, folder, ENRICHED), emitted, f"{root}/feeds", AVAILABLE_NOW):
        _finish(query)
    return live.live_map(spark, emitted, f"{root}/feeds").select("cid", "count", "clat", "clon", "label")


def intake_to_live_map(spark: SparkSession, folder: str) -> DataFrame:
    """The whole live flow: raw messages are enriched and published, and the map follows what was published.

    Returns each zone seen with its marker and the number of its published messages. Bad
    messages go to a quarantine folder, and the map also keeps pickups per 0.01-degree cell.
    """
    root = workspace(spark, "intake_to_live_map")
    emitted = BatchTable(spark, f"{root}/markers", live.MARKER)
    for query in run_live_flow(spark, _messages(spark, folder), read_centres(spark, folder), emitted, root):
        _finish(query)
    return live.live_map(spark, emitted, f"{root}/map")


def run_live_flow(spark: SparkSession, messages: DataFrame, centres: Centres, emitted: BatchTable, root: str) -> list:
    """Publish what ``messages`` holds by now, then start the map's feeds over the published folder.

    Everything lives below ``root``; a further call goes on where the last one stopped.
    """
    published = f"{root}/published"
    first = E.start_publishing(messages, centres, published, f"{root}/publishing", AVAILABLE_NOW)
    second = E.start_quarantine(messages, f"{root}/quarantine", f"{root}/quarantining", AVAILABLE_NOW)
    _finish(first)
    return [second, *live.start_live_map(lambda: read_published_folder(spark, published), emitted, f"{root}/map", AVAILABLE_NOW)]


def intake_to_pickup_table(spark: SparkSession, folder: str) -> DataFrame:
    """Keep a clean pickup table from the intake stream: each pickup once, under its own UTC day."""
    table = PickupTable(spark, workspace(spark, "intake_to_pickup_table"))
    _finish(table.start(_messages(spark, folder), AVAILABLE_NOW))
    table.refresh()
    return table.read().drop("day")


def live_zone_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Each zone's share of every clock hour's intake against its usual share at that hour of day."""
    centres = read_centres(spark, folder)
    live_counts = _running(spark, "live_zone_demand", live.clock_hour_counts(_messages(spark, folder), centres), "hour TIMESTAMP, cid INT")
    return demand_lift(live_counts, assign_zones(read_table(spark, folder, PICKUPS), centres, out="cid"))


def _run_enrichment(spark, folder, tag, strict=False):
    root = workspace(spark, tag)
    outputs = E.outputs_in(spark, root)
    query = E.start_enrichment(
        _messages(spark, folder, max_files=ENRICH_FILES),
        read_centres(spark, folder),
        outputs,
        f"{root}/checkpoint",
        strict,
        AVAILABLE_NOW,
    )
    return root, outputs, query


def read_published(spark: SparkSession, sink: str) -> DataFrame:
    """Decode the JSON messages an enrichment sink folder holds."""
    text = spark.read.schema("value STRING, batch_id BIGINT").text(sink).where(F.col("batch_id") >= 0)
    return text.select(F.from_json("value", schemas.ENRICHED_DDL).alias("m")).select("m.*")


def enrich_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The enrichment stream over the intake topic; returns what it published."""
    root, outputs, query = _run_enrichment(spark, folder, "enrich_stream")
    _finish(query)
    return read_published(spark, outputs.sink)


def enrich_stream_strict(spark: SparkSession, folder: str) -> DataFrame:
    """The enrichment stream in strict mode: the first malformed message stops it with an error.

    Returns one row: ``status`` ('failed' or 'completed'), the ``error`` text and
    the number of messages ``published`` before the stop.
    """
    root, outputs, query = _run_enrichment(spark, folder, "enrich_stream_strict", strict=True)
    status, error = "completed", None
    try:
        query.awaitTermination()
    except StreamingQueryException as exc:
        text = str(exc)
        found = re.search(r"malformed pickup line[^\n]*", text)
        status, error = "failed", found.group(0) if found else text
    published = spark.read.schema("value STRING, batch_id BIGINT").text(outputs.sink).where(F.col("batch_id") >= 0)
    return published.agg(F.count(F.lit(1)).alias("published")).select(
        F.lit(status).alias("status"), F.lit(error).cast("string").alias("error"), "published"
    )


def land_enriched_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Land the enriched topic into a Parquet table, every payload unchanged."""
    root = workspace(spark, "land_enriched_messages")
    _finish(start_landing(_messages(spark, folder, ENRICHED), f"{root}/landed", f"{root}/checkpoint", AVAILABLE_NOW))
    return spark.read.schema(schemas.MESSAGE).parquet(f"{root}/landed")


def stream_batch_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Messages read by each micro-batch of the intake topic, capped at ``MAX_PER_TRIGGER``.

    A file stream caps batches by files, so the landed table is first published as a topic
    folder whose files hold at most that many messages, and one file is read per trigger.
    Such small batches cost little but their start, so several streams share a long topic.
    """
    pin_utc(spark)
    root = workspace(spark, "stream_batch_counts")
    messages = read_table(spark, folder, MESSAGES)
    readers = max(1, min(READERS, messages.count() // (READERS * MAX_PER_TRIGGER)))
    # Each reader has runs of successive messages. A message without an offset is the first one's.
    turn = F.coalesce(F.pmod(F.floor(F.col("offset") / MAX_PER_TRIGGER), F.lit(readers)), F.lit(0)).cast("int")
    publish_to_folder(messages.withColumn("reader", turn), f"{root}/topic", ["partition", "offset"], MAX_PER_TRIGGER, by="reader")
    counts = BatchTable(spark, f"{root}/counts", live.BATCH_SIZE)
    running = []
    for reader in range(readers):
        # A pattern may match nothing: a reader without messages has no folder.
        stream = read_topic_folder(spark, f"{root}/topic/reade[r]={reader}", schemas.MESSAGE, max_files_per_trigger=1)
        running.append(live.start_batch_counts(stream, counts, f"{root}/checkpoint-{reader}", AVAILABLE_NOW, reader, readers))
    for query in running:
        _finish(query)
    return counts.read(spark).select("batch_id", "count")
