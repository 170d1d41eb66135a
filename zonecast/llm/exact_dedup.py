"""Exact duplicates by naming blocks with integers.

Texts are cut into blocks of a fixed number of bytes. The distinct blocks are sorted
and numbered, so that two blocks have one name exactly if their bytes are equal. Then
the distinct pairs of neighbouring names are sorted and numbered in turn, halving each
document's names per round until one is left: its identity. Block bytes cross the
network once, after each task has merged its own repeats; all later steps move numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.llm.rows import SPACES, drop_rows, in_files, row_key, staged, text_or_empty

BLOCK_BYTES = 32_768


def normalised(text: str) -> Column:
    """The text with each run of ASCII white space replaced by one space; null is empty."""
    return F.regexp_replace(text_or_empty(text), SPACES, " ")


def blocks(data: Column, size: int) -> Column:
    """The binary ``data`` as an array of blocks of ``size`` bytes, at least one; the last may be shorter."""
    starts = F.sequence(F.lit(0), F.floor((F.greatest(F.octet_length(data), F.lit(1)) - 1) / size).cast("int"))
    return F.transform(starts, lambda i: F.substring(data, i * size + 1, F.lit(size)))


def route(block: Column, seed: int) -> Column:
    """A 128-bit address under which a block's name is looked up."""
    return F.struct(F.xxhash64(F.lit(2 * seed), block).alias("a"), F.xxhash64(F.lit(2 * seed + 1), block).alias("b"))


def _numbered(distinct: DataFrame, order: list[str]) -> DataFrame:
    """Distinct values with a ``name``: their place in the sorted order of their partition.

    Must be staged before use: the numbers hold for one run of the shuffle.
    """
    return distinct.sortWithinPartitions(*order).withColumn("name", F.monotonically_increasing_id())


def _named_blocks(texts: DataFrame, size: int, route=route) -> DataFrame:
    """One row per block of each row: row, doc_id, text_sha256, pos, n and the block's name."""
    seed = 0
    while True:
        pieces = texts.select(F.explode(blocks(F.col("data"), size)).alias("block"))
        distinct = pieces.select(route(F.col("block"), seed).alias("at"), "block").distinct()
        names = staged(_numbered(distinct, ["block"]).select("at", "name"), "block-names")
        # Two different blocks at one address would share a name; then all take new addresses.
        if names.groupBy("at").count().where("count > 1").isEmpty():
            break
        seed += 1
    addresses = F.transform(blocks(F.col("data"), size), lambda b: route(b, seed))
    places = texts.select(
        "row", "doc_id", F.sha2("data", 256).alias("text_sha256"), F.size(addresses).alias("n"),
        F.posexplode(addresses).alias("pos", "at"),
    )
    return places.join(names, "at").drop("at")


def _paired(named: DataFrame) -> DataFrame:
    """One round: neighbouring names of each row become the name of their pair."""
    pairs = named.groupBy("row", "doc_id", "text_sha256", "n", F.expr("pos div 2").cast("int").alias("pos")).agg(
        F.max(F.when(F.col("pos") % 2 == 0, F.col("name"))).alias("left"),
        F.coalesce(F.max(F.when(F.col("pos") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right"),
    )
    pairs = staged(pairs, "block-pairs")
    names = staged(_numbered(pairs.select("left", "right").distinct(), ["left", "right"]), "pair-names")
    return pairs.join(names, ["left", "right"]).select("row", "doc_id", "text_sha256", "n", "pos", "name")


def identities(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", size: int = BLOCK_BYTES, route=route) -> DataFrame:
    """Per row: row, doc_id, text_sha256 and its identity (``round``, ``name``)."""
    texts = docs.select(row_key(docs).alias("row"), F.col(doc_id).alias("doc_id"), normalised(text).cast("binary").alias("data"))
    named, done, rounds = staged(_named_blocks(texts, size, route), "named-blocks"), None, 0
    while True:
        # A row whose n blocks have come down to one name is complete.
        complete = named.where((F.col("n") <= 2**rounds) & (F.col("n") > 2**rounds // 2))
        part = complete.select("row", "doc_id", "text_sha256", F.lit(rounds).alias("round"), "name")
        done = part if done is None else done.unionByName(part)
        rest = named.where(F.col("n") > 2**rounds)
        if rest.isEmpty():
            return done
        named, rounds = staged(_paired(rest), "named-blocks"), rounds + 1


def exact_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", size: int = BLOCK_BYTES, route=route) -> DataFrame:
    """One row per input row: row, doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they agree after each run of ASCII white space has become one
    space; null counts as empty. Of equal texts the row with the smallest doc_id is kept.
    A null doc_id comes after all others, and of rows that repeat both id and text exactly
    one is kept. An empty table gives an empty result; other columns are not read.
    """
    each = identities(docs, text, doc_id, size, route)
    place = F.struct(F.isnull("doc_id").alias("none"), "doc_id", "row")
    groups = each.groupBy("round", "name").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("group_size"))
    return each.join(groups, ["round", "name"]).select(
        "row", "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256",
    )


def without_exact_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns unchanged."""
    docs = in_files(docs)
    return drop_rows(docs, exact_duplicates(docs, text, doc_id).where("not kept"))
