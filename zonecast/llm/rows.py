"""Row keys, staged tables and text helpers shared by the document operators."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.session import workspace

SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
BROADCAST_ROWS = 2_000_000


def _from_files(docs: DataFrame) -> bool:
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:
        return False
    return True


def row_key(docs: DataFrame) -> Column:
    """A key for each row that later jobs and repeated tasks compute alike.

    Rows read from Parquet are named by their file and position in it, whatever the
    partitioning of the job that reads them. Other frames fall back on their partition and
    position, which hold for one job only: put them ``in_files`` before using keys in several.
    """
    return F.xxhash64("_metadata.file_path", "_metadata.row_index") if _from_files(docs) else F.monotonically_increasing_id()


def in_files(docs: DataFrame) -> DataFrame:
    """``docs`` as it is if it was read from files, else written once and read back.

    A shuffled frame may deal its rows otherwise in each job, which would change their keys.
    """
    return docs if _from_files(docs) else staged(docs, "rows")


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once below the shared folder and read back.

    The files outlive lost executors, so nothing before them runs again.
    """
    path = workspace(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_or_empty(text: str) -> Column:
    return F.coalesce(F.col(text), F.lit(""))


def word_count(text: str) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.regexp_count(text_or_empty(text), F.lit(WORD)).cast("long")


def lookup(df: DataFrame, name: str) -> DataFrame:
    """``df``, a few numbers per row, staged for a join: sent whole to each executor if it has few enough rows."""
    written = staged(df, name)
    return F.broadcast(written) if written.count() <= BROADCAST_ROWS else written


def drop_rows(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose row key is in the column ``row`` of ``dropped``, columns unchanged."""
    keys = lookup(dropped.select(F.col("row").alias("__row_key")), "dropped-rows")
    return docs.withColumn("__row_key", row_key(docs)).join(keys, "__row_key", "left_anti").drop("__row_key")
