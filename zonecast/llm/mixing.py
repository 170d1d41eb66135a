"""Mixing sources to target weights.

Each source's documents fall into blocks by a hash of their content, so a block is a
random part of its source. A source gives whole blocks in a permuted order, pass after
pass, until its target of words is reached; the last block gives only as many documents as
are missing. Documents are taken whole or not at all. Beyond ``MOST_BLOCKS`` blocks a source has larger
blocks instead of more, so that ordering them stays a small task.
A splitting tree divides the sources' block counts among the output shards: each node
draws how many blocks of each source go left (multivariate hypergeometric), so every
shard is a fair draw from the mix and no block is drawn twice in a pass. Only counts per
source and shard reach the driver.
"""

from __future__ import annotations

from math import gcd

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonecast.llm.rows import staged, word_count

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
BLOCK_WORDS = 250_000
MOST_BLOCKS = 65_536
SHARDS = 64
SEED = 11


def source_targets(sizes: list[int], weights: tuple[int, ...] = WEIGHTS, most: float = MOST_REPEATS) -> list[float]:
    """Words to take from each source, the sum being the sum of ``sizes``.

    Weights repeat along the list. No target exceeds ``most`` times its source's size;
    what that cuts off is shared among the others by weight until none is above.
    """
    weight = [weights[i % len(weights)] for i in range(len(sizes))]
    targets, free, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while free:
        share = left / sum(weight[i] for i in free)
        full = {i for i in free if share * weight[i] >= most * sizes[i]}
        for i in full or free:
            targets[i] = float(most * sizes[i]) if full else share * weight[i]
        if not full:
            break
        left -= sum(targets[i] for i in full)
        free -= full
    return targets


def split_quotas(quotas: list[int], shards: int, seed: int = SEED) -> list[list[int]]:
    """Block counts per shard and source: ``quotas`` split by recursive hypergeometric draws."""
    if shards == 1:
        return [quotas]
    left = shards // 2
    draw = np.random.default_rng([seed, shards, *quotas])
    share = sum(quotas) * left // shards
    first = draw.multivariate_hypergeometric(quotas, share, method="marginals").tolist() if quotas else []
    rest = [q - f for q, f in zip(quotas, first)]
    return split_quotas(first, left, seed + 1) + split_quotas(rest, shards - left, seed + 2)


def _coprime(n: int) -> int:
    """A step near the golden section of ``n`` that visits every number below ``n`` once."""
    return next(a for a in range(int(n * 0.618) + 1, 2 * n + 2) if gcd(a, n) == 1)


def _draws(rows: DataFrame, plan: DataFrame, shards: int) -> DataFrame:
    """Per source number and block: the ``shards`` that take all of it, and the ``last`` that takes some words of it."""
    sizes = rows.groupBy("number", "block").agg(F.sum("size").alias("words"))
    passes = F.ceil(F.col("wanted") / F.greatest("source_size", F.lit(1))).cast("long")
    items = plan.where("wanted > 0").select(
        "number", "wanted", "blocks", "step", F.explode(F.sequence(F.lit(0).cast("long"), passes * F.col("blocks") - 1)).alias("item")
    )
    block = ((F.col("item") % F.col("blocks")) * F.col("step") + F.expr("item div blocks")) % F.col("blocks")
    order = Window.partitionBy("number").orderBy("item").rowsBetween(Window.unboundedPreceding, -1)
    given = (
        items.withColumn("block", block)
        .join(sizes, ["number", "block"])
        .withColumn("room", F.col("wanted") - F.coalesce(F.sum("words").over(order), F.lit(0)))
        .where("room > 0")
        .withColumn("item", F.row_number().over(Window.partitionBy("number").orderBy("item")) - 1)
    )
    given = staged(given.select("number", "block", "item", "room", "words"), "mix-blocks")
    quotas = {r["number"]: r["count"] for r in given.groupBy("number").count().collect()}
    numbers = sorted(quotas)
    ranges, start = [], dict.fromkeys(numbers, 0)
    for shard, counts in enumerate(split_quotas([quotas[n] for n in numbers], shards)):
        for n, count in zip(numbers, counts):
            if count:
                ranges.append((n, shard, start[n], start[n] + count - 1))
                start[n] += count
    spark = rows.sparkSession
    shard_items = spark.createDataFrame(ranges, "number int, shard int, first long, last long").select(
        "number", "shard", F.explode(F.sequence("first", "last")).alias("item")
    )
    whole = F.col("room") >= F.col("words")
    return given.join(shard_items, ["number", "item"]).groupBy("number", "block").agg(
        F.array_sort(F.collect_list(F.when(whole, F.struct("item", "shard"))))["shard"].alias("shards"),
        F.min(F.when(~whole, F.struct("room", "shard"))).alias("last"),
    )


def _last_documents(rows: DataFrame) -> DataFrame:
    """Rows of the last blocks, with ``chosen`` telling which make up the words that are missing.

    Rows come in random order up to the first that doesn't fit; the shortest others fill the
    gap, so that what is missing or too much at the end is at most half of a document.
    """
    inside = Window.partitionBy("number", "block")
    upto = F.sum("size").over(inside.orderBy("hash", "size").rowsBetween(Window.unboundedPreceding, 0))
    rows = rows.withColumn("upto", upto).withColumn("fits", F.col("upto") <= F.col("last.room"))
    gap = F.col("last.room") - F.coalesce(F.max(F.when(F.col("fits"), F.col("upto"))).over(inside), F.lit(0))
    shortest = Window.partitionBy("number", "block", "fits").orderBy("size", "hash").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("gap", gap).withColumn("more", F.sum("size").over(shortest))
    fills = 2 * F.col("more") - F.col("size") <= 2 * F.col("gap")
    return rows.withColumn("chosen", F.col("fits") | fills).drop("upto", "fits", "gap", "more")


def mix(
    docs: DataFrame,
    text: str = "text",
    source: str = "source",
    doc_id: str = "doc_id",
    carry: list[str] | None = None,
    weights: tuple[int, ...] = WEIGHTS,
    most: float = MOST_REPEATS,
    block_words: int = BLOCK_WORDS,
    shards: int = SHARDS,
) -> DataFrame:
    """Every document with what the mix takes of it.

    Columns: ``doc`` (a struct of the columns in ``carry``, all by default), size,
    source_size, target, taken and ``copies``, an array with the shard of each time the
    document is taken. Documents are taken whole, so a source may miss its target by up to
    half of a document, mostly a short one.

    Sizes count words (runs without ASCII white space); a null text has none and is never
    taken. Sources are ordered by code point, null last, as a source of its own. Equal rows
    count separately. Reruns over the same rows agree. An empty table gives an empty result.
    The number of sources must fit the driver.
    """
    rows = docs.select(
        F.struct(*[F.col(c) for c in carry or docs.columns]).alias("doc"),
        F.col(source).alias("source"), word_count(text).alias("size"), F.xxhash64(doc_id, source, text).alias("hash"),
    )
    totals = [tuple(r) for r in rows.groupBy("source").agg(F.sum("size")).collect()]
    totals.sort(key=lambda t: (t[0] is None, t[0] or ""))
    targets = source_targets([size for _, size in totals], weights, most)
    plan = []
    for i, ((name, size), target) in enumerate(zip(totals, targets)):
        blocks = min(max(1, round(size / block_words)), MOST_BLOCKS)
        plan.append((i, name, size, target, round(target), blocks, _coprime(blocks)))
    schema = "number int, source string, source_size long, target double, wanted long, blocks long, step long"
    plan = docs.sparkSession.createDataFrame(plan, schema)

    numbered = rows.join(F.broadcast(plan), rows["source"].eqNullSafe(plan["source"])).select(
        "doc", "size", "hash", "number", "source_size", "target", F.pmod("hash", "blocks").alias("block")
    )
    draws = _draws(numbered, plan, shards)
    drawn = numbered.join(draws, ["number", "block"], "left").withColumn("copies", F.coalesce("shards", F.array().cast("array<int>")))
    last = _last_documents(drawn.where("last is not null"))
    last = last.withColumn("copies", F.when(F.col("chosen"), F.concat("copies", F.array("last.shard"))).otherwise(F.col("copies")))
    found = drawn.where("last is null").unionByName(last.drop("chosen"))
    copies = F.when(F.col("size") > 0, F.col("copies")).otherwise(F.array().cast("array<int>"))
    return found.withColumn("copies", copies).select(
        "doc", "size", "source_size", "target", (F.col("size") * F.size("copies")).alias("taken"), "copies", "hash"
    )


def mixed_documents(docs: DataFrame, text: str = "text", **options) -> DataFrame:
    """The mix itself: each document once for each time it is taken, shard by shard in random order.

    Columns and texts are those of ``docs``.
    """
    taken = mix(docs, text, **options).select("doc", "hash", F.posexplode("copies").alias("pass", "shard"))
    shuffled = taken.repartition("shard").sortWithinPartitions("shard", F.xxhash64("hash", "pass"))
    return shuffled.select(*[F.col(f"doc.`{c}`").alias(c) for c in docs.columns])
