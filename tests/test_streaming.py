"""Streams resume from their checkpoints, replays do not repeat output, first-seen feeds emit once."""

import os
import tempfile

from pyspark.sql import functions as F

from compare import duck
from zonecast import schemas
from zonecast.sources.tables import read_table
from zonecast.streaming import live
from zonecast.streaming.sources import read_topic_folder

ONCE = {"availableNow": True}


def _halves(spark, folder, name, topic):
    """Land a table as a topic folder in two files, returning a function that adds the second."""
    rows = read_table(spark, folder, name).orderBy("partition", "offset")
    first = rows.where(F.col("offset") % 2 == 0)
    second = rows.where(F.col("offset") % 2 == 1)
    first.coalesce(1).write.parquet(os.path.join(topic, "a"))

    def add_second():
        second.coalesce(1).write.parquet(os.path.join(topic, "b"))

    return add_second


def test_running_counts_continue_after_restart(spark, sf001):
    root = tempfile.mkdtemp(prefix="zonecast-counts-")
    topic = os.path.join(root, "topic")
    add_second = _halves(spark, sf001, "enriched_messages", topic)
    checkpoint = os.path.join(root, "checkpoint")

    def run():
        stream = read_topic_folder(spark, topic + "/*", schemas.MESSAGE)
        live.start_running(live.zone_counts(stream), checkpoint, ONCE).awaitTermination()

    run()
    add_second()
    run()
    got = {r.cid: r["count"] for r in live.running_state(spark, checkpoint, "cid INT", "count BIGINT").collect()}
    want = dict(
        duck(sf001)
        .execute(
            "SELECT TRY_CAST(json_extract(value, '$.cid') AS INTEGER) AS cid, count(*) FROM enriched_messages "
            "WHERE json_valid(value) AND json_type(json_extract(value, '$.cid')) IN ('UBIGINT', 'BIGINT') GROUP BY 1"
        )
        .fetchall()
    )
    assert got == want


def test_state_is_empty_before_the_first_batch(spark):
    checkpoint = tempfile.mkdtemp(prefix="zonecast-none-")
    assert live.running_state(spark, checkpoint, "cid INT", "count BIGINT").collect() == []
