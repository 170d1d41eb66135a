"""Token files: ids of all documents in order of doc_id, Huffman-coded in independent blocks.

A file set has two Parquet tables. ``codebook`` holds the code length of each id, from the
counts of all ids; the codes follow from the lengths (canonical order), and none exceeds
``LONGEST`` bits. ``blocks`` holds runs of whole documents, each with its coded bits and the
bit offset of every ``STRIDE``-th id, so that any block can be read alone and its ids are
decoded from all offsets at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonecast.llm.rows import staged, text_or_empty
from zonecast.llm.tokens import encoder
from zonecast.llm.workers import with_package

LONGEST = 20
STRIDE = 256
BLOCK_IDS = 65_536
END_ID = 2
BLOCK = (
    "part int, block int, start long, doc_ids array<long>, lengths array<long>, "
    "offsets array<long>, coded binary"
)


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Bits for each symbol of the best prefix code without codes over ``longest`` bits; 0 for unused symbols.

    Package-merge: lists of leaves and pairs of the list before are merged ``longest`` times;
    a leaf's length is the number of lists in which the cheapest solution takes it.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 2**longest:
        raise ValueError(f"{len(used)} symbols don't fit codes of {longest} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    weights = counts[used].astype(np.int64)
    packages, is_leaf = np.empty(0, np.int64), []
    for _ in range(longest):
        both = np.concatenate([weights, packages])
        order = np.argsort(both, kind="stable")
        is_leaf.append(order < len(weights))
        both = both[order]
        packages = both[: len(both) // 2 * 2].reshape(-1, 2).sum(axis=1)
    take = 2 * len(used) - 2
    for leaves in reversed(is_leaf):
        taken = int(leaves[:take].sum())
        lengths[used[:taken]] += 1
        take = 2 * (take - taken)
    return lengths


class Code:
    """The canonical code with the given lengths."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.uint64)
        self.codes = np.zeros(len(lengths), np.uint64)
        ids = np.flatnonzero(lengths)
        ids = ids[np.argsort(lengths[ids], kind="stable")]
        self.bits = int(lengths.max(initial=1))
        # Sorted by length and id, codes fill the space of the longest codes without gaps.
        room = np.uint64(1) << (np.uint64(self.bits) - self.lengths[ids])
        first = np.cumsum(room) - room
        self.codes[ids] = first >> (np.uint64(self.bits) - self.lengths[ids])
        self.id_at = np.zeros(1 << self.bits, np.uint32)
        self.id_at[: int(room.sum())] = np.repeat(ids.astype(np.uint32), room.astype(np.int64))

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The coded bits, and the bit offset of every ``STRIDE``-th id."""
        lengths, codes = self.lengths[ids], self.codes[ids]
        ends = np.cumsum(lengths)
        starts = ends - lengths
        words = np.zeros(int(ends[-1]) // 64 + 2, np.uint64)
        word, over = (starts >> np.uint64(6)).astype(np.int64), (starts & np.uint64(63)) + lengths
        fits = over <= 64
        here = np.where(fits, codes << ((np.uint64(64) - over) & np.uint64(63)), codes >> ((over - np.uint64(64)) & np.uint64(63)))
        first = np.flatnonzero(np.diff(word, prepend=-1))
        words[word[first]] = np.add.reduceat(here, first)
        cut = ~fits
        words[word[cut] + 1] += codes[cut] << (np.uint64(128) - over[cut])
        return words.astype(">u8").tobytes(), starts[::STRIDE].astype(np.int64)

    def decode(self, coded: list[bytes], offsets: list[np.ndarray], sizes: list[int]) -> list[np.ndarray]:
        """The ids of several blocks, one step at a time for all their offsets."""
        words = np.frombuffer(b"".join(coded), ">u4").astype(np.uint64)
        ahead = words << np.uint64(32)
        ahead[:-1] |= words[1:]
        before = np.cumsum([0, *map(len, coded)])[:-1] * 8
        at = np.concatenate([o + b for o, b in zip(offsets, before)]).astype(np.uint64)
        left = np.concatenate([np.minimum(STRIDE, n - STRIDE * np.arange(len(o))) for o, n in zip(offsets, sizes)])
        out = np.zeros((len(at), STRIDE), np.uint32)
        down, low = np.uint64(64 - self.bits), np.uint64(31)
        for step in range(int(left.max(initial=0))):
            peek = (ahead[(at >> np.uint64(5)).astype(np.int64)] << (at & low)) >> down
            ids = self.id_at[peek.astype(np.int64)]
            out[:, step] = ids
            at += np.where(left > step + 1, self.lengths[ids], np.uint64(0))
        ends = np.cumsum([len(o) for o in offsets])
        return [out[end - len(o) : end].reshape(-1)[:n] for o, n, end in zip(offsets, sizes, ends)]


@cache
def _code(lengths: bytes) -> Code:
    return Code(np.frombuffer(lengths, np.uint8))


def _encoded(tokenizer: str, end_id: int):
    """Each document's ids with the end id, in two bytes each where they fit, else in four."""
    end = end_id.to_bytes(4, "little")

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids_of = encoder(tokenizer, keeps_spaces=True).encode
        for batch in batches:
            ids = [np.frombuffer(ids_of(text) + end, "<u4") for text in batch["text"]]
            short = [(i if i.max() > 0xFFFF else i.astype("<u2")).tobytes() for i in ids]
            yield batch[["doc_id", "known", "hash"]].assign(n=[len(i) for i in ids], ids=short)

    return encode


def _ids(packed: bytes, n: int) -> np.ndarray:
    return np.frombuffer(packed, "<u2" if len(packed) == 2 * n else "<u4")


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    total = np.zeros(1, np.int64)
    for batch in batches:
        for start in range(0, len(batch), 500):
            part = batch.iloc[start : start + 500]
            seen = np.bincount(np.concatenate([_ids(i, n) for i, n in zip(part["ids"], part["n"])]), minlength=len(total))
            seen[: len(total)] += total
            total = seen
    ids = np.flatnonzero(total)
    yield pd.DataFrame({"id": ids, "count": total[ids]})


def _block_writer(lengths: bytes):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        code, part = _code(lengths), TaskContext.get().partitionId()
        block, start, size, docs = 0, 0, 0, []

        def coded():
            bits, offsets = code.encode(np.concatenate([ids for _, ids in docs]))
            row = (part, block, start, [d for d, _ in docs], [len(ids) for _, ids in docs], offsets, bits)
            return pd.DataFrame([row], columns=["part", "block", "start", "doc_ids", "lengths", "offsets", "coded"])

        for batch in batches:
            for doc_id, known, packed, n in zip(batch["doc_id"], batch["known"], batch["ids"], batch["n"]):
                docs.append((int(doc_id) if known else None, _ids(packed, n)))
                size += n
                if size >= BLOCK_IDS:
                    yield coded()
                    block, start, size, docs = block + 1, start + size, 0, []
        if docs:
            yield coded()

    return write


def write_token_files(docs: DataFrame, path: str, tokenizer: str, text: str = "text", doc_id: str = "doc_id", end_id: int = END_ID) -> None:
    """Write the ids of all documents, each followed by ``end_id``, in ascending order of doc_id.

    Null texts count as empty; rows without an id come first; rows of one id are ordered by
    a hash of their text. ``path`` must not exist.
    """
    key, words = F.col(doc_id).cast("long"), text_or_empty(text)
    texts = docs.select(F.coalesce(key, F.lit(0)).alias("doc_id"), F.isnotnull(key).alias("known"), F.xxhash64(words).alias("hash"), words.alias("text"))
    # Texts are encoded once; their ids are then counted and put in order.
    encoded = with_package(texts).mapInPandas(_encoded(tokenizer, end_id), "doc_id long, known boolean, hash long, n long, ids binary")
    encoded = staged(encoded, "encoded-texts")
    counts = encoded.select("n", "ids").mapInPandas(_counted, "id long, count long")
    found = counts.groupBy("id").agg(F.sum("count").alias("count")).toPandas()  # one row for each id of the vocabulary
    totals = np.zeros(int(found["id"].max()) + 1 if len(found) else 1, np.int64)
    totals[found["id"]] = found["count"]
    lengths = code_lengths(totals).tobytes()
    spark = docs.sparkSession
    spark.createDataFrame([(bytearray(lengths),)], "lengths binary").coalesce(1).write.parquet(f"{path}/codebook")
    order = ["known", "doc_id", "hash"]
    ordered = encoded.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.mapInPandas(_block_writer(lengths), BLOCK).write.parquet(f"{path}/blocks")


def _block_reader(lengths: bytes):
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        code = _code(lengths)
        for batch in batches:
            for first in range(0, len(batch), 16):
                rows = batch.iloc[first : first + 16]
                sizes = [int(n.sum()) for n in rows["lengths"]]
                for row, ids in zip(rows.itertuples(), code.decode(list(rows["coded"]), list(rows["offsets"]), sizes)):
                    ends = np.cumsum(row.lengths)
                    starts = ends - row.lengths
                    known = pd.array([None if i is None or i != i else int(i) for i in row.doc_ids], "Int64")
                    texts = [ids[a:b].astype("<u4").tobytes() for a, b in zip(starts, ends)]
                    yield pd.DataFrame({"doc_id": known, "start": row.start + starts, "n_tokens": row.lengths, "ids": texts})

    return read


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a file set: doc_id, start (ids before it), n_tokens, and its ids as little-endian 32-bit integers."""
    lengths = bytes(spark.read.parquet(f"{path}/codebook").first()["lengths"])
    blocks = spark.read.schema(BLOCK).parquet(f"{path}/blocks")
    # One row for each partition that wrote.
    sizes = blocks.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)).alias("size"))
    before = F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = sizes.select("part", F.coalesce(before, F.lit(0)).alias("before"))
    placed = blocks.join(F.broadcast(parts), "part").withColumn("start", F.col("start") + F.col("before"))
    columns = placed.select("start", "doc_ids", "lengths", "offsets", "coded")
    return with_package(columns).mapInPandas(_block_reader(lengths), "doc_id long, start long, n_tokens long, ids binary")


