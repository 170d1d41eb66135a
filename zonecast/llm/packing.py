"""Packing documents into token sequences of a fixed capacity, by hierarchical best fit.

Pieces are packed best-fit decreasing within buckets of bounded size. Most sequences are then
final; the emptiest few of each bucket become items of the next round, in which several
buckets merge, until one bucket is left. Only piece lengths move.

Few need to wait: of two sequences that fit together one is at most half full, and best fit
leaves at most one such sequence in a bucket. So ``MERGED_BUCKETS`` buckets bring at most as many
sequences that others can take in, and only the emptiest others can be needed for them.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.llm.rows import row_key, staged
from zonecast.llm.tokens import encoder
from zonecast.llm.workers import with_package

CAPACITY = 4096
END_ID = 1
BUCKET_PIECES = 50_000
MERGED_BUCKETS = 16
NEARLY_FULL = 0.995


def pieces(docs: DataFrame, tokenizer: str, text: str = "text", doc_id: str = "doc_id", capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Each document's ids, with ``end_id`` after them, cut where a sequence would overflow.

    Columns: row, doc_id, piece, start, length and ids_crc32 (of the ids as little-endian
    unsigned 32-bit integers). A null text counts as empty and is one piece of one id.
    """
    end, width = end_id.to_bytes(4, "little"), 4 * capacity

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer, keeps_spaces=False).encode
        for batch in batches:
            out = []
            for row, text in zip(batch["row"], batch["text"]):
                ids = encode(text) + end
                for n, at in enumerate(range(0, len(ids), width)):
                    part = ids[at : at + width]
                    out.append((row, n, at // 4, len(part) // 4, crc32(part)))
            yield pd.DataFrame(out, columns=["row", "piece", "start", "length", "ids_crc32"])

    ids = F.col(doc_id).alias("doc_id")
    key = row_key(docs).alias("row")
    cuts = docs.select(F.struct(key, ids).alias("row"), F.col(text).alias("text"))
    kind = cuts.schema["row"].dataType.simpleString()
    names = cuts.select(F.to_json("row", {"ignoreNullFields": "false"}).alias("row"), "text")
    found = with_package(names).mapInPandas(cut, "row string, piece int, start long, length long, ids_crc32 long")
    return found.withColumn("row", F.from_json("row", kind)).select("row.*", "piece", "start", "length", "ids_crc32")


def best_fit(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    """A (bin, offset) for each length, taken longest first into the fullest bin with room."""
    room_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms, bins = 0, 0  # bit r of open_rooms: some bin has room r
    placed: list[tuple[int, int]] = [(0, 0)] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        fitting = open_rooms >> lengths[i]
        if fitting:
            room = lengths[i] + (fitting & -fitting).bit_length() - 1
            here = room_bins[room].pop()
            if not room_bins[room]:
                open_rooms ^= 1 << room
        else:
            room, here, bins = capacity, bins, bins + 1
        placed[i] = (here, capacity - room)
        left = room - lengths[i]
        if left:
            room_bins[left].append(here)
            open_rooms |= 1 << left
    return placed


def _filler(length: str, capacity: int, rounds: int, last: bool):
    """The best fit of one bucket's bins into new bins, as a function of its key and rows."""

    def fill(key, table):
        # The rows of one earlier bin are one item: they move together.
        group = table.select(["__bin", "__at", length]).to_pandas()
        bins = group.groupby("__bin")[length].sum()
        placed = pd.DataFrame(best_fit(bins.tolist(), capacity), index=bins.index, columns=["bin", "at"])
        used = bins.groupby(placed["bin"]).sum()
        waits = used[used < NEARLY_FULL * capacity].nsmallest(MERGED_BUCKETS + 1).index
        new = group["__bin"].map(placed["bin"])
        table = table.drop_columns(["__bin", "__at"])
        table = table.append_column("__bin", pa.array((rounds << 56) + (key[0].as_py() << 24) + new))
        table = table.append_column("__at", pa.array(group["__at"] + group["__bin"].map(placed["at"])))
        return table.append_column("__full", pa.array(last | ~new.isin(waits)))

    return fill


def pack(items: DataFrame, length: str = "length", capacity: int = CAPACITY, bucket_items: int = BUCKET_PIECES) -> DataFrame:
    """``items`` with the sequence_id and offset where each lies; offsets have no gaps.

    Lengths must lie between 1 and ``capacity``. An empty table gives an empty result.
    """
    columns = items.columns
    buckets = max(1, round(items.count() / bucket_items))
    spread = F.pmod(F.xxhash64(*columns), F.lit(buckets))
    waiting = items.select(*columns, spread.alias("__bucket"), F.monotonically_increasing_id().alias("__bin"), F.lit(0).cast("long").alias("__at"))
    done, rounds = None, 0
    while True:
        last = buckets == 1
        schema = waiting.drop("__bin", "__at").schema.add("__bin", "long").add("__at", "long").add("__full", "boolean")
        filled = staged(with_package(waiting).groupBy("__bucket").applyInArrow(_filler(length, capacity, rounds, last), schema), "packed")
        part = filled.where("__full").select(*columns, F.col("__bin").alias("sequence_id"), F.col("__at").alias("offset"))
        done = part if done is None else done.unionByName(part)
        if last:
            return done
        buckets = -(-buckets // MERGED_BUCKETS)
        rounds += 1
        waiting = filled.where("not __full").drop("__full").withColumn("__bucket", F.pmod("__bucket", F.lit(buckets)))


def pack_documents(docs: DataFrame, tokenizer: str, text: str = "text", doc_id: str = "doc_id", capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Where each piece of each document lies among sequences of at most ``capacity`` ids.

    Columns: doc_id, piece, start, length, ids_crc32, sequence_id and offset. Only documents
    longer than a sequence are cut. Repeated rows are packed once each.
    """
    cut = staged(pieces(docs, tokenizer, text, doc_id, capacity, end_id), "pieces")
    return pack(cut, "length", capacity).drop("row")
