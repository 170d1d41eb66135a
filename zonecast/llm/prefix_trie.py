"""The trie of conversation prefixes: which first turns conversations share, and what sharing them saves.

A node stands for a sequence of first turns. The trie is peeled from its deepest nodes: at
each depth, conversations that end there merge with the nodes left from below, every node is
counted and then loses its last turn, and nodes that have become equal are joined one level
up. So each node is found and summed up in the same pass.

Turns are first reduced to a hash and a length, and equal conversations to one path with the
list of their ids behind a digest. Prefixes with few turns below them are then peeled in
parallel, each within one task. The prefixes above those are few, and Spark peels them level
by level, so that no prefix, however common, gathers in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.llm.rows import lookup, staged
from zonecast.llm.workers import with_package

TURNS_IN_TASK = 1_000_000
IDS_IN_LIST_BITS = 8
NO_IDS = sha256(b"").hexdigest()
STEP = "struct<key: binary, length: long>"
COUNTS = "n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
NODE = f"conv_id long, depth long, parent_conv_id long, {COUNTS}, above array<{STEP}>"


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each conversation's path: a key for each of its prefixes, made from the key before and the turn."""
    for batch in batches:
        paths = []
        for turns in batch.column("turns").to_pylist():
            key, path = b"", []
            for turn in turns:
                key = blake2b(key + turn["content"], digest_size=16).digest()
                path.append({"key": key, "length": turn["length"]})
            paths.append(path)
        kind = pa.list_(pa.struct([("key", pa.binary()), ("length", pa.int64())]))
        yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(paths, kind)], ["conv_id", "path"])


def _paths(turns: DataFrame, conversations: DataFrame | None, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    """``conv_id`` and ``path`` of each conversation."""
    who, said = (F.coalesce(F.col(c), F.lit("")) for c in (role, text))
    content = F.unhex(F.md5(F.concat(F.length(who).cast("string"), F.lit(":"), who, said).cast("binary")))
    plain = turns.select(F.col(conv_id).cast("long").alias("conv_id"), F.struct(F.col(turn).alias("turn"), content.alias("content"), F.length(said).cast("long").alias("length")).alias("turn"))
    if conversations is not None:
        plain = plain.unionByName(conversations.select(F.col(conv_id).cast("long").alias("conv_id")), allowMissingColumns=True)
    ordered = plain.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return with_package(ordered).mapInArrow(_chain, f"conv_id long, path array<{STEP}>")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins the id lists of each path, which arrive in order, into one row with their digest."""
    last, n, first, digest = None, 0, 0, sha256()

    def done(rows: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(rows, pa.schema([("conv_id", pa.int64()), ("n_convs", pa.int64()), ("ends_sha256", pa.string())]))

    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            if row["key"] != last:
                if n:
                    rows.append({"conv_id": first, "n_convs": n, "ends_sha256": digest.hexdigest()})
                last, n, first, digest = row["key"], 0, row["least"], sha256()
            digest.update((b"," if n else b"") + row["ids"].encode())
            n += row["n"]
        yield done(rows)
    if n:
        yield done([{"conv_id": first, "n_convs": n, "ends_sha256": digest.hexdigest()}])


def _merged(paths: DataFrame) -> DataFrame:
    """Equal conversations as one: their path, number, smallest id and the digest of all their ids."""
    key = F.when(F.size("path") > 0, F.element_at("path", -1)["key"]).otherwise(F.lit(b""))
    lists = paths.groupBy(key.alias("key"), F.shiftright("conv_id", IDS_IN_LIST_BITS).alias("part")).agg(
        F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("least"), F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids")
    )
    ends = lists.repartition("key").sortWithinPartitions("key", "part").mapInArrow(_digests, "conv_id long, n_convs long, ends_sha256 string")
    return ends.join(paths, "conv_id")


def _peel(group: pa.Table) -> pa.Table:
    """All nodes below the common prefixes of the paths in ``group``, from the deepest up.

    ``shared`` tells how many first turns of a path are common ones. Nodes right below those
    keep the path above them, and their parent is not known yet.
    """
    group = group.combine_chunks().sort_by("conv_id")
    conv, members, shared = (group[c].to_numpy() for c in ("conv_id", "n_convs", "shared"))
    path = group["path"].combine_chunks()
    depth = path.value_lengths().to_numpy()
    start = np.cumsum([0, *depth])
    steps = path.flatten()
    node = np.unique(np.frombuffer(b"".join(steps.field("key").to_pylist()), "V16"), return_inverse=True)[1]
    length = steps.field("length").to_numpy()
    by_depth = np.argsort(depth, kind="stable")
    ends_at = np.searchsorted(depth[by_depth], np.arange(depth.max() + 2))
    # A node is known by its smallest conversation, the lowest place in ``conv``; these describe the last level.
    place, n, leaves, saved = (np.empty(0, np.int64) for _ in range(4))
    levels, parents = [], []
    for d in range(int(depth.max()), 0, -1):
        up = shared[place] < d
        ended = by_depth[ends_at[d] : ends_at[d + 1]]
        rows = np.concatenate([place[up], ended])
        _, joined = np.unique(node[start[rows] + d - 1], return_inverse=True)
        size, below = joined.max(initial=-1) + 1, joined[: up.sum()]
        least = np.full(size, len(conv))
        np.minimum.at(least, joined, rows)
        parent = np.full(len(place), -1)
        parent[up] = least[below]
        parents.append(parent)

        def total(values: np.ndarray, where: np.ndarray) -> np.ndarray:
            out = np.zeros(size, np.int64)
            np.add.at(out, where, values)
            return out

        count = total(np.concatenate([n[up], members[ended]]), joined)
        children = total(np.ones(len(below), np.int64), below)
        leaves = np.where(children > 0, total(leaves[up], below), 1)
        saved = total(saved[up], below) + (count - 1) * length[start[least] + d - 1]
        ends = np.full(size, -1)
        ends[joined[len(below) :]] = ended
        place, n = least, count
        levels.append((place, np.full(size, d), n, children, leaves, saved, ends))
    parents.append(np.full(len(place), -1))
    place, d, n, children, leaves, saved, ends = (np.concatenate(c) for c in zip(*levels))
    parent = np.concatenate(parents[1:])
    top = parent < 0
    digests = group["ends_sha256"].to_pylist()
    above = [path[int(p)].as_py()[: shared[p]] if t else None for p, t in zip(place, top)]
    return pa.table({
        "conv_id": conv[place], "depth": d, "parent_conv_id": pa.array(conv[parent], mask=top), "n_convs": n, "n_children": children, "n_leaves": leaves,
        "saved_tokens": saved, "ends_sha256": [digests[e] if e >= 0 else NO_IDS for e in ends], "above": pa.array(above, path.type),
    })


def _common(paths: DataFrame, turns: int) -> DataFrame:
    """``paths`` with ``shared``, the number of first turns whose prefix has over ``turns`` turns in the paths below it."""
    size = F.size("path").cast("long")
    steps = paths.select("conv_id", size.alias("turns"), F.explode("path.key").alias("key"))
    common = lookup(steps.groupBy("key").agg(F.sum("turns").alias("turns")).where(F.col("turns") > turns).select("key"), "common-prefixes")
    if common.isEmpty():
        return paths.withColumn("shared", F.lit(0).cast("long"))
    shared = steps.join(common, "key", "left_semi").groupBy("conv_id").agg(F.count(F.lit(1)).alias("shared"))
    return paths.join(shared, "conv_id", "left").withColumn("shared", F.coalesce("shared", F.lit(0)).cast("long"))


def _level(rows: DataFrame, depth: int) -> DataFrame:
    """The nodes of one level, from the conversations that end there and the nodes right below.

    Both carry ``above``, the path to the node they belong to; what leaves this level carries one step less.
    """
    last = F.element_at("above", -1) if depth else F.struct(F.lit(b"").alias("key"), F.lit(0).cast("long").alias("length"))
    found = rows.groupBy(last["key"].alias("key")).agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.count(F.when(F.col("below"), 1)).alias("n_children"),
        F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"), F.max("ends_sha256").alias("ends_sha256"),
        F.first(last["length"]).alias("length"), F.first("above").alias("above"),
    )
    return found.select(
        "key", "conv_id", F.lit(depth).cast("long").alias("depth"), "n_convs", "n_children", F.greatest("n_leaves", F.lit(1)).cast("long").alias("n_leaves"),
        (F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("length")).alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(NO_IDS)).alias("ends_sha256"),
        F.slice("above", 1, max(0, depth - 1)).alias("above"),
    )


def prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
    turns_in_task: int = TURNS_IN_TASK,
) -> DataFrame:
    """One row per node: ``conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256``.

    A node is named by its depth and by ``conv_id``, the smallest conversation that starts with
    it. ``n_leaves`` counts the childless nodes in its subtree. ``saved_tokens`` sums over the
    subtree the characters of a node's last turn, once for each conversation after the first.
    ``ends_sha256`` is the digest of the ids of conversations that end at the node, in order,
    joined by commas.

    ``turns`` has a row for each turn. Null numbers come first; turns of equal number follow in
    a fixed order of their own, and repeated rows are repeated turns. Null roles and texts are
    empty, rows without ``conv_id`` are left out and other columns are ignored.
    ``conversations`` lists ids of further conversations, which have no turns unless ``turns``
    has some. Without any conversation there is no node.
    """
    paths = staged(_paths(turns, conversations, conv_id, turn, role, text), "conversation-paths")
    ends = staged(_common(_merged(paths), turns_in_task), "merged-conversations")
    total = ends.agg(F.sum(F.size("path"))).first()[0] or 0
    tasks = max(int(ends.sparkSession.conf.get("spark.sql.shuffle.partitions")), ceil(2 * total / turns_in_task))
    inner = F.size("path") > F.col("shared")
    region = F.xxhash64(F.get(F.col("path.key"), F.col("shared").cast("int")))
    low = with_package(ends.where(inner)).groupBy(F.pmod(region, F.lit(tasks)).alias("task")).applyInArrow(_peel, NODE)
    low = staged(low, "low-nodes")

    values = ["conv_id", "n_convs", "n_leaves", "saved_tokens", "ends_sha256", "above", "below"]
    zero = F.lit(0).cast("long")
    ended = ends.where(~inner).select("conv_id", "n_convs", zero.alias("n_leaves"), zero.alias("saved_tokens"), "ends_sha256", F.col("path").alias("above"), F.lit(False).alias("below"))

    def as_children(nodes: DataFrame) -> DataFrame:
        return nodes.withColumn("ends_sha256", F.lit(None).cast("string")).withColumn("below", F.lit(True)).select(*values)

    waiting = ended.unionByName(as_children(low.where("above is not null")))
    deepest = waiting.agg(F.max(F.size("above"))).first()[0]
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    if deepest is None:
        return low.select(*columns)
    high, survivors = None, None
    for depth in range(deepest, -1, -1):
        here = waiting.where(F.size("above") == depth)
        found = staged(_level(here if survivors is None else here.unionByName(survivors), depth), "high-nodes")
        survivors = as_children(found)
        high = found if high is None else high.unionByName(found)
    names = lookup(high.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id")), "high-node-names")
    # A high node's path ends right above it; the root has no parent.
    over = F.when(F.size("above") > 0, F.element_at("above", -1)["key"]).otherwise(F.lit(b""))
    open_ends = low.where("above is not null").unionByName(high.where("depth > 0").drop("key"), allowMissingColumns=True)
    joined = open_ends.drop("parent_conv_id").withColumn("parent_key", over).join(names, "parent_key")
    root = high.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))
    return low.where("above is null").select(*columns).unionByName(joined.select(*columns)).unionByName(root.select(*columns))
