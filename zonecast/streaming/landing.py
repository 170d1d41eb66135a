"""Landing a topic into a Parquet table, every payload unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

MESSAGE_COLUMNS = ["topic", "partition", "offset", "timestamp", "value"]


def start_landing(
    messages: DataFrame, path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append every message to the Parquet folder ``path`` and keep reading.

    The file sink commits each micro-batch to its log together with the source
    offsets in ``checkpoint``, so a restart continues without gaps or repeats.
    By default the query polls every 2 seconds until stopped.
    """
    trigger = trigger or {"processingTime": "2 seconds"}
    return (
        messages.select(*MESSAGE_COLUMNS)
        .writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )
