"""Streaming sources: a topic, or a landed table read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_table_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet table ``name`` of ``folder``, one file or a folder of them, and files added later.

    The path is a pattern because a stream refuses the plain path of a single file.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parque[t]")


def read_topic_folder(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream a topic landed as a folder of Parquet files, oldest files first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def read_published_folder(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the messages that another stream publishes to a folder of text files.

    Spark's file sink lists the files of finished micro-batches in the folder, and this
    source follows that list, so it never reads the files of a batch that failed or ran twice.
    A message's timestamp is that of its file; topic, partition and offset are null.
    """
    reader = spark.readStream.schema("value STRING")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(path).selectExpr(
        "CAST(NULL AS STRING) AS topic", "CAST(NULL AS INT) AS partition", "CAST(NULL AS BIGINT) AS offset",
        "_metadata.file_modification_time AS timestamp", "value",
    )


def read_kafka(
    spark: SparkSession,
    bootstrap: str,
    topics: str,
    max_offsets_per_trigger: int | None = None,
    starting_offsets: str = "earliest",
    **options,
) -> DataFrame:
    """Subscribe to a comma-separated topic list.

    Without a stored position (a fresh checkpoint) reading starts at
    ``starting_offsets``: ``"earliest"`` replays the topic, ``"latest"`` takes only
    new messages. Returns ``topic, partition, offset, timestamp`` and the payload
    ``value`` as text. Needs the Kafka connector on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap)
        .option("subscribe", topics)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    for k, v in options.items():
        reader = reader.option(k, v)
    df = reader.load()
    return df.selectExpr("topic", "partition", "offset", "timestamp", "CAST(value AS STRING) AS value")
