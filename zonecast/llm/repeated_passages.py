"""Removal of passages that occur more than once, found with suffix arrays.

Every stretch of ``LENGTH`` bytes contains an anchor: its 32 bytes with the lowest hash. Equal
stretches have equal anchors, so only stretches around anchors that occur twice can repeat.
Those are cut out and dealt into shards by anchor, equal ones merged before they move. Each
shard is one text, whose suffix array and common prefixes show which stretches start at more
than one place. All bytes that such stretches cover are removed.

A short phrase that many texts share may put more different stretches around one anchor than
a shard should hold. Those are divided by where a start lies before the anchor, and by the
bytes that all starts of such a range have in common, until every group is small enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.llm.rows import in_files, row_key, staged, text_or_empty
from zonecast.llm.suffix_arrays import common_prefixes, suffix_array
from zonecast.llm.workers import with_package

LENGTH = 200
ANCHOR = 32
SHARD_BYTES = 1_000_000
PART_BYTES = 4_000_000
# Never part of UTF-8: ends a stretch, and stands for zero, which ends the whole text.
BORDER, ZERO = b"\xff", b"\xc0"


def _anchor_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``ANCHOR`` bytes from each position on."""
    words = np.zeros(len(data) - 7, np.uint64)
    for i in range(8):
        words = words << np.uint64(8) | data[i : i + len(words)]
    n = len(data) - ANCHOR + 1
    mixed = np.zeros(n, np.uint64)
    for at in range(0, ANCHOR, 8):
        mixed = (mixed ^ words[at : at + n]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return mixed


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each run of ``width`` values, from minima up to and from the borders of blocks."""
    n = len(values) - width + 1
    padded = np.append(values, np.full(-len(values) % width, np.iinfo(np.uint64).max, np.uint64)).reshape(-1, width)
    upto = np.minimum.accumulate(padded, axis=1).reshape(-1)
    after = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(after[:n], upto[width - 1 : width - 1 + n])


def anchored(data: bytes, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of stretches with one anchor: the anchor's hash, the first and last start, and how far after the first the anchor lies."""
    keys, firsts, lasts, ahead = [], [], [], []
    for begin in range(0, len(data) - length + 1, PART_BYTES):
        part = np.frombuffer(data, np.uint8, min(PART_BYTES + length - 1, len(data) - begin), begin)
        hashes = _anchor_hashes(part)
        # The position in the low bits makes the leftmost of equal hashes the lowest.
        ordered = hashes & ~np.uint64(2**24 - 1) | np.arange(len(hashes), dtype=np.uint64)
        anchors = (_lowest(ordered, length - ANCHOR + 1) & np.uint64(2**24 - 1)).astype(np.int64)
        first = np.flatnonzero(np.diff(anchors, prepend=-1))
        keys.append(hashes[anchors[first]].view(np.int64))
        firsts.append(begin + first)
        lasts.append(begin + np.append(first[1:], len(anchors)) - 1)
        ahead.append(anchors[first] - first)
    return tuple(np.concatenate(x) if x else np.empty(0, np.int64) for x in (keys, firsts, lasts, ahead))


def _anchors(length: int):
    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [anchored(data, length) for data in batch["data"]]
            counts = [len(f[0]) for f in found]
            columns = [np.concatenate(c) for c in zip(*found)] if found else [[]] * 4
            rows = np.repeat(batch["row"].to_numpy(), counts)
            yield pd.DataFrame({"row": rows, "key": columns[0], "first": columns[1], "last": columns[2], "ahead": columns[3]})

    return anchors


def repeated_starts(stretches: list[bytes], times: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of starts whose ``length`` bytes start elsewhere too: index of the stretch, first and last start in it.

    Stretches differ from each other; ``times`` says how often each occurs.
    """
    text = np.frombuffer(BORDER.join(stretches).replace(b"\0", ZERO) + b"\0", np.uint8)
    sizes = np.fromiter(map(len, stretches), np.int64, len(stretches))
    begins = np.cumsum(sizes + 1) - sizes - 1
    owned = np.zeros(len(text) + 1, np.int64)
    np.add.at(owned, begins, times)
    np.add.at(owned, begins + sizes - length + 1, -times)
    weight = np.cumsum(owned)[:-1]
    order = suffix_array(text)
    group = np.empty(len(text), np.int64)
    group[order] = np.cumsum(common_prefixes(text, order, length)[order] < length)
    total = np.bincount(group, weights=weight)
    repeated = (weight > 0) & (total[group] > 1)
    edges = np.flatnonzero(np.diff(repeated.astype(np.int8), prepend=0, append=0))
    starts, ends = edges[::2], edges[1::2]
    index = np.searchsorted(begins, starts, side="right") - 1
    return index, starts - begins[index], ends - 1 - begins[index]


def _shards(length: int):
    def shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        size = 0

        def solved(part: pd.DataFrame) -> pd.DataFrame:
            alone = ~part["key"].duplicated(keep=False)
            whole = part[alone & (part["times"] > 1)]
            out = [pd.DataFrame({"key": whole["key"], "id": whole["id"], "low": 0, "high": whole["bytes"].str.len() - length})]
            mixed = part[~alone]
            if len(mixed):
                index, low, high = repeated_starts(mixed["bytes"].tolist(), mixed["times"].to_numpy(), length)
                out.append(pd.DataFrame({"key": mixed["key"].to_numpy()[index], "id": mixed["id"].to_numpy()[index], "low": low, "high": high}))
            return pd.concat(out)

        for batch in batches:
            held.append(batch)
            size += int(batch["bytes"].str.len().sum())
            if size >= SHARD_BYTES:
                # The last anchor may go on in the next batch.
                part = pd.concat(held)
                last = part["key"] == part["key"].iloc[-1]
                yield from (solved(p) for p in _pieces(part[~last]))
                held = [part[last]]
                size = int(held[0]["bytes"].str.len().sum())
        if held:
            yield from (solved(p) for p in _pieces(pd.concat(held)))

    return shards


def _pieces(part: pd.DataFrame) -> Iterator[pd.DataFrame]:
    """Rows in runs of about ``SHARD_BYTES`` that keep each anchor together."""
    if len(part):
        ends = part["bytes"].str.len().groupby(part["key"], sort=False).sum().cumsum()
        yield from (p for _, p in part.groupby(part["key"].map(ends // SHARD_BYTES), sort=False))


def _crowded(stretches: DataFrame, limit: int) -> DataFrame:
    """Keys with more than ``limit`` bytes of different stretches; few, as each has so many."""
    sizes = stretches.select("key", "id", "size").distinct().groupBy("key").agg(F.sum("size").alias("size"))
    return F.broadcast(staged(sizes.where(F.col("size") > limit).select("key"), "crowded-keys"))


def _repeats(stretches: DataFrame, length: int) -> DataFrame:
    """``key``, ``id``, ``low`` and ``high``: runs of repeated starts in each different stretch."""
    distinct = stretches.groupBy("key", "id", "bytes").agg(F.sum("times").alias("times"))
    dealt = distinct.repartition("key").sortWithinPartitions("key")
    return staged(with_package(dealt).mapInPandas(_shards(length), "key long, id long, low long, high long"), "repeats")


def _divided(stretches: DataFrame, width: int, length: int) -> DataFrame:
    """Stretches cut into runs of starts that lie in one range of ``width`` distances before the anchor.

    Equal starts have equal distances, and agree on the bytes that all starts of their range
    cover. These bytes and the range make the new key.
    """
    final = F.col("ahead") - (F.col("size") - length)
    ranges = F.explode(F.sequence(F.floor(F.greatest(final, F.lit(0)) / width), F.floor(F.col("ahead") / width))).alias("range")
    parts = stretches.select("*", final.alias("final"), ranges).withColumn("near", F.col("range") * width)
    far = F.least(F.col("near") + width - 1, F.lit(length - ANCHOR))
    parts = parts.withColumn("begin", F.least("ahead", far)).withColumn("skipped", F.col("ahead") - F.col("begin"))
    parts = parts.withColumn("size", F.col("begin") - F.greatest("final", "near") + length)
    parts = parts.withColumn("bytes", F.substring("bytes", (F.col("skipped") + 1).cast("int"), F.col("size").cast("int")))
    common = F.substring("bytes", (F.col("begin") - F.col("near") + 1).cast("int"), (length - far + F.col("near")).cast("int"))
    return parts.select(
        "whole", (F.col("shift") + F.col("skipped")).alias("shift"), F.xxhash64("key", "range", common).alias("key"),
        F.xxhash64("bytes").alias("id"), "size", F.col("begin").alias("ahead"), "bytes", "times",
    )


def _divided_repeats(stretches: DataFrame, length: int, limit: int) -> DataFrame:
    """As ``_repeats``, for keys with too many different stretches for one task."""
    whole = stretches.groupBy("key", "id", "size", "ahead", "bytes").agg(F.sum("times").alias("times"))
    parts = whole.select("*", F.struct("key", "id").alias("whole"), F.lit(0).cast("long").alias("shift"))
    width, found = length - ANCHOR + 1, None
    while True:
        width = -(-width // 4)
        parts = staged(_divided(parts, width, length), "stretch-parts")
        crowded = _crowded(parts, limit)
        # In ranges of one distance, all stretches of a key are equal.
        last = width == 1 or crowded.isEmpty()
        small = parts if last else parts.join(crowded, "key", "left_anti")
        runs = small.select("key", "id", "whole", "shift").join(_repeats(small, length), ["key", "id"])
        runs = runs.select("whole.key", "whole.id", (F.col("shift") + F.col("low")).alias("low"), (F.col("shift") + F.col("high")).alias("high"))
        found = runs if found is None else found.unionByName(runs)
        if last:
            return found
        parts = parts.join(crowded, "key", "left_semi")


def repeated_passages(docs: DataFrame, text: str = "text", length: int = LENGTH, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """``row``, ``low`` and ``high``: starts, low to high, of ``length`` bytes that start elsewhere too.

    Runs of one row may touch or overlap in what they cover. Texts shorter than ``length``
    bytes have none. No task compares much more than ``shard_bytes`` of different stretches at once.
    """
    texts = docs.select(row_key(docs).alias("row"), text_or_empty(text).cast("binary").alias("data"))
    long = texts.where(F.octet_length("data") >= length)
    anchors = staged(with_package(long).mapInPandas(_anchors(length), "row long, key long, first long, last long, ahead long"), "anchors")
    twice = anchors.groupBy("key").count().where("count > 1").select("key")
    near = anchors.join(twice, "key", "left_semi").join(long, "row")
    size = F.col("last") - F.col("first") + length
    cut = F.substring(F.col("data"), (F.col("first") + 1).cast("int"), size.cast("int"))
    near = near.select("row", "key", "first", "ahead", size.alias("size"), cut.alias("bytes"))
    near = staged(near.select("*", F.xxhash64("bytes").alias("id")), "stretches")
    stretches, crowded = near.withColumn("times", F.lit(1)), _crowded(near, shard_bytes)
    if crowded.isEmpty():
        found = _repeats(stretches, length)
    else:
        found = _repeats(stretches.join(crowded, "key", "left_anti"), length)
        found = found.unionByName(_divided_repeats(stretches.join(crowded, "key", "left_semi"), length, shard_bytes))
    places = near.select("row", "key", "id", "first").join(found, ["key", "id"])
    return places.select("row", (F.col("first") + F.col("low")).alias("low"), (F.col("first") + F.col("high")).alias("high"))


def _cut(length: int):
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row, data, runs in zip(batch["row"], batch["data"], batch["runs"]):
                spans: list[list[int]] = []
                for run in sorted((r["low"], r["high"] + length) for r in (runs if runs is not None else ())):
                    if spans and run[0] <= spans[-1][1]:
                        spans[-1][1] = max(spans[-1][1], run[1])
                    else:
                        spans.append(list(run))
                borders = [0, *(b for span in spans for b in span), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(borders[::2], borders[1::2]))
                out.append((row, len(data), [{"start": a, "end": b} for a, b in spans], kept))
            yield pd.DataFrame(out, columns=["row", "n_bytes", "removed", "kept"])

    return cut


def without_repeated_passages(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", length: int = LENGTH) -> DataFrame:
    """One row per input row: row, doc_id, n_bytes, removed (spans of bytes) and kept (the remaining bytes).

    Removed is each byte inside ``length`` bytes that also start anywhere else, in the same
    text or another; all are judged on the input. Matches never cross texts. A null text
    counts as empty, and repeated rows lose all that is long enough. What is kept may end
    within a character.
    """
    docs = in_files(docs)
    runs = repeated_passages(docs, text, length).groupBy("row").agg(F.collect_list(F.struct("low", "high")).alias("runs"))
    texts = docs.select(row_key(docs).alias("row"), text_or_empty(text).cast("binary").alias("data"))
    schema = "row long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    cut = with_package(texts.join(runs, "row", "left")).mapInPandas(_cut(length), schema)
    ids = docs.select(row_key(docs).alias("row"), F.col(doc_id).alias("doc_id"))
    return ids.join(cut, "row").select("row", "doc_id", "n_bytes", "removed", "kept")
