"""Hard negatives: for each anchor and positive, the closest rows of other labels that stay clearly below the positive.

Scores are inner products of vectors scaled to integers, so they are exact and ties are real
ties. An anchor's positives are its best rows of the same label. A row of another label is a
hard negative when its score lies between two shares of the positive's score.

The search prunes by length and by coordinates. Rows are dealt to blocks by length, and a
block is searched in buckets of falling length. From the least score that an anchor still
wants follows the widest angle to a useful row, and from it, for the coordinates in which the
anchor is largest, the range in which a useful row's coordinate lies. Sorted coordinate lists
give the rows of a range; those within all ranges are scored. Where the narrowest range holds
most of a bucket, the whole bucket is scored, which costs less than intersecting.

Anchors meet all rows block by block. Blocks and the anchors in them have bounded sizes.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonecast.llm.rows import staged
from zonecast.llm.workers import with_package

ROWS_IN_BLOCK = 250_000
LEAST_ROWS_IN_BLOCK = 4_096
ANCHORS_IN_BLOCK = 50_000
FIRST_BUCKET, LARGEST_BUCKET = 256, 8_192
SCORES_AT_ONCE = 1 << 22
FOCUS = 4
WORTH_PRUNING = 0.3
LARGEST = 2.0**31


def scaled(rows: DataFrame, scale: int) -> DataFrame:
    """``id, label, vector, length`` with each component as floor(scale * x), packed as 32-bit integers.

    Rows without id, label or vector, and those with a component that is null, not finite or
    beyond 32 bits once scaled, are left out.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector")
            sizes = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(int)
            values = np.floor(scale * vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False))
            row = np.repeat(np.arange(len(sizes)), sizes)
            good = np.bincount(row[~(np.abs(values) < LARGEST)], minlength=len(sizes)) == 0
            length = np.sqrt(np.bincount(row, np.where(good[row], values, 0) ** 2, minlength=len(sizes)))
            data = pa.py_buffer(values[good[row]].astype("<i4").tobytes())
            ends = pa.py_buffer(np.cumsum([0, *4 * sizes[good]]).astype("<i4").tobytes())
            packed = pa.Array.from_buffers(pa.binary(), int(good.sum()), [None, ends, data])
            kept = pa.array(good)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").filter(kept), batch.column("label").filter(kept), packed, pa.array(length[good])], ["id", "label", "vector", "length"]
            )

    return with_package(rows.dropna()).mapInArrow(pack, "id long, label long, vector binary, length double")


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """The packed vectors as rows of a matrix; shorter ones end in zeros."""
    parts = [np.frombuffer(v, "<i4") for v in vectors.to_pylist()]
    width = max((len(p) for p in parts), default=0)
    if all(len(p) == width for p in parts):
        return np.concatenate(parts).reshape(len(parts), width) if parts else np.empty((0, 0), "<i4")
    return np.stack([np.pad(p, (0, width - len(p))) for p in parts])


def _aligned(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both matrices with the same number of columns, in a type that holds their inner products exactly."""
    width = max(a.shape[1], b.shape[1])
    bound = max(1.0, *(np.abs(m.astype(float)).sum(1).max(initial=0) for m in (a, b))) * max(1.0, *(np.abs(m.astype(float)).max(initial=0) for m in (a, b)))
    kind = np.float32 if bound < 2**24 else np.float64 if bound < 2**53 else np.int64
    return tuple(np.pad(m, ((0, 0), (0, width - m.shape[1]))).astype(kind) for m in (a, b))


class Bucket:
    """Rows of similar length with a sorted list of each coordinate, built when first asked for."""

    def __init__(self, vectors: np.ndarray, lengths: np.ndarray):
        self.vectors, self.longest = vectors, float(lengths.max())
        self.unit = vectors / np.maximum(lengths, 1e-300)[:, None]
        self.lists: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def sorted_by(self, coordinate: int) -> tuple[np.ndarray, np.ndarray]:
        if coordinate not in self.lists:
            order = np.argsort(self.unit[:, coordinate])
            self.lists[coordinate] = order, self.unit[order, coordinate]
        return self.lists[coordinate]

    def reaching(self, anchors: np.ndarray, lengths: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All pairs of anchor and row whose score is at least the anchor's ``least``, with the score."""
        found, whole = [], least <= 0
        cosine = np.full(len(anchors), 2.0)
        some = ~whole & (lengths > 0) & (self.longest > 0)
        cosine[some] = (least[some] - 0.5) / (lengths[some] * self.longest)
        pruned = np.flatnonzero(cosine <= 1)
        if len(pruned):
            focus, low, high, first, last = self._ranges(anchors[pruned] / lengths[pruned, None], np.arccos(cosine[pruned]))
            narrow = np.argmin(last - first, axis=1)
            for i, (a, n) in enumerate(zip(pruned, narrow)):
                start, end = first[i, n], last[i, n]
                if end - start > WORTH_PRUNING * len(self.vectors):
                    whole[a] = True
                    continue
                rows = self.sorted_by(focus[i, n])[0][start:end]
                within = self.unit[np.ix_(rows, focus[i])]
                rows = rows[((within >= low[i]) & (within <= high[i])).all(1)]
                scores = self.vectors[rows] @ anchors[a]
                good = scores >= least[a]
                found.append((np.full(good.sum(), a), rows[good], scores[good]))
        dense = np.flatnonzero(whole)
        step = max(1, SCORES_AT_ONCE // len(self.vectors))
        for part in (dense[i : i + step] for i in range(0, len(dense), step)):
            scores = anchors[part] @ self.vectors.T
            a, row = np.nonzero(scores >= least[part, None])
            found.append((part[a], row, scores[a, row]))
        return tuple(np.concatenate(c) for c in zip(*found)) if found else (np.empty(0, int), np.empty(0, int), np.empty(0))

    def _ranges(self, anchors: np.ndarray, angle: np.ndarray) -> tuple[np.ndarray, ...]:
        """Each anchor's focus coordinates, their feasible values, and the places of those in the sorted lists.

        A row within ``angle`` of the anchor has each coordinate's angle within ``angle`` of the anchor's.
        """
        focus = np.argsort(-np.abs(anchors), axis=1)[:, :FOCUS]
        own = np.arccos(np.clip(np.take_along_axis(anchors, focus, 1), -1, 1))
        low = np.cos(np.minimum(np.pi, own + angle[:, None])) - 1e-5
        high = np.cos(np.maximum(0, own - angle[:, None])) + 1e-5
        first, last = np.empty(focus.shape, int), np.empty(focus.shape, int)
        for c in np.unique(focus):
            at, values = focus == c, self.sorted_by(c)[1]
            first[at], last[at] = np.searchsorted(values, low[at]), np.searchsorted(values, high[at], side="right")
        return focus, low, high, first, last


def _buckets(vectors: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, Bucket]]:
    """Buckets of falling length; the first ones are small, as they only set what later ones must reach."""
    order, first, size = np.argsort(-lengths, kind="stable"), 0, FIRST_BUCKET
    while first < len(order):
        rows = order[first : first + size]
        yield rows, Bucket(vectors[rows], lengths[rows])
        first, size = first + size, min(LARGEST_BUCKET, size * 4)


class Best:
    """The best ``k`` rows of each of ``n`` questions so far: highest score, then smallest id."""

    def __init__(self, n: int, k: int, least: np.ndarray):
        self.k, self.least = k, least.astype(float)
        self.question, self.score, self.id = np.empty(0, int), np.empty(0), np.empty(0, np.int64)

    def add(self, question: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        if not len(question):
            return
        q, s, i = (np.concatenate(c) for c in ((self.question, question), (self.score, score), (self.id, ids)))
        order = np.lexsort((i, -s, q))
        q, s, i = q[order], s[order], i[order]
        rank = np.arange(len(q)) - np.searchsorted(q, q)
        kept = rank < self.k
        full = rank == self.k - 1
        self.least[q[full]] = np.maximum(self.least[q[full]], s[full])
        self.question, self.score, self.id = q[kept], s[kept], i[kept]


def _positives(k: int):
    def best(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        """The best ``k`` rows of the anchor's label within one block."""
        q, x = _aligned(_matrix(anchors["vector"]), _matrix(rows["vector"]))
        q_id, q_label, q_length = (anchors[c].to_numpy() for c in ("id", "label", "length"))
        x_id, x_label, x_length = (rows[c].to_numpy() for c in ("id", "label", "length"))
        top = Best(len(q), k, np.full(len(q), -np.inf))
        for label in np.unique(q_label):
            own, same = np.flatnonzero(q_label == label), np.flatnonzero(x_label == label)
            for part, bucket in _buckets(x[same], x_length[same]):
                a, row, score = bucket.reaching(q[own], q_length[own], top.least[own])
                ids = x_id[same[part[row]]]
                other = ids != q_id[own[a]]
                top.add(own[a[other]], score[other], ids[other])
        return pa.table({"anchor_id": q_id[top.question], "positive_id": top.id, "positive_score": top.score.astype(np.int64)})

    return best


def _negatives(k: int, low: int, high: int):
    def best(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        """The best ``k`` rows of other labels within each positive's range of scores, in one block."""
        q, x = _aligned(_matrix(anchors["vector"]), _matrix(rows["vector"]))
        q_id, q_label, q_length = (anchors[c].to_numpy() for c in ("id", "label", "length"))
        x_id, x_label, x_length = (rows[c].to_numpy() for c in ("id", "label", "length"))
        positives = anchors["positives"].combine_chunks()
        owner = np.repeat(np.arange(len(q)), positives.value_lengths().to_numpy())
        entries = positives.flatten()
        positive, reached = entries.field("positive_id").to_numpy(), entries.field("positive_score").to_numpy()
        most, start = high * reached // 100, np.searchsorted(owner, np.arange(len(q) + 1))
        top = Best(len(owner), k, -(-low * reached // 100))
        for part, bucket in _buckets(x, x_length):
            # What an anchor wants is what any of its positives wants; an anchor without positives wants nothing.
            least, ceiling = np.full(len(q), np.inf), np.full(len(q), -np.inf)
            useful = top.least <= most
            np.minimum.at(least, owner[useful], top.least[useful])
            np.maximum.at(ceiling, owner[useful], most[useful])
            a, row, score = bucket.reaching(q, q_length, least)
            fits = (score <= ceiling[a]) & (x_label[part[row]] != q_label[a])
            a, row, score = a[fits], row[fits], score[fits]
            for turn in range(int((start[1:] - start[:-1]).max(initial=0))):
                pair = start[a] + turn
                has = pair < start[a + 1]
                has[has] &= (score[has] <= most[pair[has]]) & (score[has] >= top.least[pair[has]])
                top.add(pair[has], score[has], x_id[part[row[has]]])
        p = top.question
        return pa.table(
            {"anchor_id": q_id[owner[p]], "positive_id": positive[p], "positive_score": reached[p], "negative_id": top.id, "negative_score": top.score.astype(np.int64)}
        )

    return best


def _first(found: DataFrame, by: list[str], score: str, tie: str, k: int) -> DataFrame:
    """The best ``k`` rows of each group with their ``rank``."""
    order = Window.partitionBy(*by).orderBy(F.desc(score), tie)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    rows: DataFrame, anchors: DataFrame, id: str = "vec_id", vector: str = "embedding", label: str = "label",
    positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``anchors`` holds ids (column ``id``) of rows to search for. Each gets its best ``positives``
    other rows of the same label, and each of those up to ``negatives`` rows of other labels whose
    score is at least ``low`` and at most ``high`` percent of the positive's. Ties go to the
    smaller id. Other columns are ignored. Rows that ``scaled`` leaves out take no part; shorter
    vectors count as ending in zeros. A repeated id stands for several rows, none of which is a
    positive of the others; as an anchor it counts once, with its smallest label and vector.
    """
    plain = rows.select(F.col(id).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(vector).alias("vector"))
    packed = staged(scaled(plain, scale), "scaled-vectors")
    n, session = packed.count(), packed.sparkSession
    parallel = min(int(session.conf.get("spark.sql.shuffle.partitions")), ceil(n / LEAST_ROWS_IN_BLOCK))
    blocks = max(1, parallel, ceil(n / ROWS_IN_BLOCK))
    # Equal shares of the order by length, cut at lengths and, where many are equal, ids.
    dealt = staged(packed.repartitionByRange(blocks, F.desc("length"), "id").withColumn("block", F.spark_partition_id()), "vector-blocks")
    wanted = anchors.select(F.col(id).cast("long").alias("id")).distinct()
    chosen = packed.join(wanted, "id", "left_semi").groupBy("id").agg(F.min(F.struct("label", "vector", "length")).alias("v")).select("id", "v.*")
    chosen = staged(chosen, "anchors")
    parts = max(1, ceil(chosen.count() / ANCHORS_IN_BLOCK))
    part = F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("part")
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    every_part = F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")
    spread = with_package(dealt.select("*", every_part)).groupBy("block", "part")

    near = "anchor_id long, positive_id long, positive_score long"
    asked = chosen.select("*", part).select("*", every_block).groupBy("block", "part")
    found = asked.cogroup(spread).applyInArrow(_positives(positives), near)
    best = _first(found, ["anchor_id"], "positive_score", "positive_id", positives)
    known = best.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    known = staged(chosen.join(known, "id"), "anchors-with-positives")

    asked = known.select("*", part).select("*", every_block).groupBy("block", "part")
    found = asked.cogroup(spread).applyInArrow(_negatives(negatives, low, high), near + ", negative_id long, negative_score long")
    ranked = _first(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
