"""Shards of bounded size by extendible hashing.

A shard is a prefix of the bits of a document's hash. All documents start in one bucket; a
bucket over the byte limit splits on the next bit, and only that bucket, until every bucket
fits. The directory maps prefixes to shards and is derived from byte totals per prefix, so
documents themselves move only once, when the shards are written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from zonecast.llm.rows import in_files, lookup, row_key, staged, text_or_empty

SHARD_BYTES = 64 * 1024 * 1024
BITS_PER_ROUND = 12
HASH_BITS = 60
FOLDER = "__shard"


def _prefix(bits: Column, depth: Column | int) -> Column:
    """The first ``depth`` of the hash's bits, as a number."""
    return F.floor(bits / F.pow(F.lit(2.0), F.lit(HASH_BITS) - depth)).cast("long")


def _split(rows: DataFrame, start: int, limit: int) -> DataFrame:
    """Shards (depth, prefix, shard_bytes) found on the next bits after ``start``; those still too large have ``fits`` false."""
    deepest = min(start + BITS_PER_ROUND, HASH_BITS)
    cells = rows.groupBy(_prefix(F.col("bits"), deepest).alias("cell")).agg(F.sum("n_bytes").alias("n_bytes"))
    depths = F.explode(F.sequence(F.lit(start), F.lit(deepest))).alias("depth")
    levels = cells.select("n_bytes", depths, "cell").withColumn(
        "prefix", F.floor(F.col("cell") / F.pow(F.lit(2.0), F.lit(deepest) - F.col("depth"))).cast("long")
    )
    sizes = levels.groupBy("depth", "prefix").agg(F.sum("n_bytes").alias("shard_bytes"))
    parents = sizes.select((F.col("depth") + 1).alias("depth"), F.col("prefix").alias("parent"), F.col("shard_bytes").alias("above"))
    joined = sizes.withColumn("parent", F.expr("prefix div 2")).join(parents, ["depth", "parent"], "left")
    split = (F.col("depth") == start) | (F.col("above") > limit)
    fits = F.col("shard_bytes") <= limit
    return joined.where(split & (fits | (F.col("depth") == deepest))).select("depth", "prefix", "shard_bytes", fits.alias("fits"))


def shards(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", limit: int = SHARD_BYTES) -> DataFrame:
    """Each row's shard: row, doc_id, n_bytes, shard (its bits as text), volume and shard_bytes.

    Bytes are those of the text in UTF-8; null texts have none. Rows that agree on id and text
    share all bits; should they alone exceed the limit, they are numbered into volumes of
    at most ``limit`` bytes. A single text over the limit is a volume of its own.
    """
    hashed = F.shiftrightunsigned(F.xxhash64(doc_id, text), 64 - HASH_BITS)
    n_bytes = F.octet_length(text_or_empty(text)).cast("long")
    rows = staged(docs.select(row_key(docs).alias("row"), F.col(doc_id).alias("doc_id"), n_bytes.alias("n_bytes"), hashed.alias("bits")), "shard-rows")
    found, left, depth = None, rows, 0
    while True:
        directory = staged(_split(left, depth, limit), "shard-directory")
        depth = min(depth + BITS_PER_ROUND, HASH_BITS)
        last = depth == HASH_BITS
        ready = directory if last else directory.where("fits")
        depths = [r["depth"] for r in ready.select("depth").distinct().collect()]  # at most one for each bit
        prefixes = F.explode(F.array(*[F.struct(F.lit(d).alias("depth"), _prefix(F.col("bits"), d).alias("prefix")) for d in depths]))
        if depths:
            placed = left.select("*", prefixes.alias("at")).select("row", "doc_id", "n_bytes", "bits", "at.*").join(ready, ["depth", "prefix"])
            found = placed if found is None else found.unionByName(placed)
        large = directory.where("not fits")
        if last or large.isEmpty():
            break
        large = large.select(F.col("prefix").alias("cell"))
        left = staged(left.withColumn("cell", _prefix(F.col("bits"), depth)).join(large, "cell", "left_semi").drop("cell"), "shard-rows")
    if found is None:
        found = rows.select("*", F.lit(0).alias("depth"), F.lit(0).cast("long").alias("prefix"), F.lit(0).cast("long").alias("shard_bytes"), F.lit(True).alias("fits"))
    name = F.when(F.col("depth") == 0, F.lit("")).otherwise(F.lpad(F.bin("prefix"), F.col("depth"), F.lit("0")))
    whole = found.where("fits").withColumn("volume", F.lit(0).cast("long"))
    return whole.unionByName(_volumes(found.where("not fits"), limit)).select("row", "doc_id", "n_bytes", name.alias("shard"), "volume", "shard_bytes")


def _volumes(rows: DataFrame, limit: int) -> DataFrame:
    """Rows of indivisible buckets dealt into volumes: as many equal texts as fit, each bucket having texts of one size."""
    order = Window.partitionBy("depth", "prefix").orderBy("row")
    each = F.greatest(F.lit(1), F.floor(F.lit(limit) / F.greatest("n_bytes", F.lit(1))))
    numbered = rows.withColumn("volume", F.floor((F.row_number().over(order) - 1) / each).cast("long"))
    size = F.sum("n_bytes").over(Window.partitionBy("depth", "prefix", "volume"))
    return numbered.withColumn("shard_bytes", size)


def write_shards(docs: DataFrame, path: str, text: str = "text", doc_id: str = "doc_id", limit: int = SHARD_BYTES) -> None:
    """Write ``docs`` under ``path``, one folder for each shard and volume, such as ``__shard=0110-0``.

    All columns and repeated rows are kept. An empty table gives no shards.
    """
    docs, name = in_files(docs), F.concat_ws("-", "shard", "volume")
    placed = lookup(shards(docs, text, doc_id, limit).select(F.col("row").alias("__row_key"), name.alias(FOLDER)), "placed-rows")
    both = docs.withColumn("__row_key", row_key(docs)).join(placed, "__row_key").drop("__row_key")
    both.repartition(FOLDER).write.partitionBy(FOLDER).parquet(path)


def read_shards(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The documents written under ``path``, of the given schema, with the columns shard and volume in a struct ``__shard``."""
    kept = StructType([*schema.fields]).add(FOLDER, "string")
    parts = F.split(FOLDER, "-")
    return spark.read.schema(kept).parquet(path).withColumn(FOLDER, F.struct(parts[0].alias("shard"), parts[1].cast("long").alias("volume")))


def placed_documents(written: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Where each written document lies: doc_id, n_bytes, shard, volume and the shard's bytes."""
    n_bytes = F.octet_length(text_or_empty(text)).cast("long").alias("n_bytes")
    sizes = written.select(F.col(doc_id).alias("doc_id"), n_bytes, f"{FOLDER}.*")
    return sizes.withColumn("shard_bytes", F.sum("n_bytes").over(Window.partitionBy("shard", "volume")))
