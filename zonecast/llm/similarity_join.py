"""Near duplicates: documents whose sets of word 5-grams have a Jaccard similarity of 0.8 or more.

Two such sets share an n-gram among the first few of each when all n-grams are put in one
order, so only those prefixes are joined. The order puts frequent n-grams last, which keeps
passages that many documents share out of the prefixes. Filters on length, position and the
spread of the remaining n-grams drop pairs that can't reach the threshold, and the rest are
verified once each on whole texts.

Equal sets are one class throughout. Each class is first compared with one other that shares
much of its prefix, in two rounds that connect most of a group of near copies. The first
compares with the class that has the fewest n-grams of its own: among copies with edits here
and there, that is the text they were made from. The full join then compares only classes
that are not yet connected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache, reduce
from operator import and_
from zlib import compress, decompress

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_intdigest

from zonecast.llm.components import components
from zonecast.llm.rows import drop_rows, in_files, lookup, row_key, staged
from zonecast.llm.workers import small_batches, with_package

WORDS = 5
PERCENT = 80
SLOT_BITS = 22
SLOTS = 1 << SLOT_BITS
SLICES = 256
BANDS = 20  # for each factor of e between sizes
CROWD = 32  # classes that may all be compared with each other
PLACE = ["key", "band", "meeting"]
BLOCK = 1 << 18
SPACE = b" \t\n\v\f\r"
_SPACE = re.compile(b"[" + SPACE + b"]")
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _byte_values() -> np.ndarray:
    """A random number for each byte: 0 for white space, and the same for A-Z as for a-z."""
    values = np.random.default_rng(WORDS).integers(1, 2**64, 256, np.uint64)
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    values[list(SPACE)] = 0
    return values


_BYTES = _byte_values()


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of an odd number and of its inverse, modulo 2**64."""
    inverse = np.uint64(pow(int(_MIX), -1, 2**64))
    return tuple(np.cumprod(np.full(size, base)) for base in (_MIX, inverse))


def _word_hashes(data: bytes) -> np.ndarray:
    """A hash of each word, in order: a polynomial over its bytes, computed for all words at once."""
    values = _BYTES[np.frombuffer(data, np.uint8)]
    inside = values != 0
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    if not len(starts):
        return np.empty(0, np.uint64)
    up, down = _powers(max(BLOCK, 1 << len(data).bit_length()))
    values *= up[: len(values)]
    return np.add.reduceat(values, starts) * down[starts]


def _blocks(data: bytes) -> Iterator[bytes]:
    """The text in blocks that end between words, so that long texts take little memory."""
    start = 0
    while start < len(data):
        cut = _SPACE.search(data, start + BLOCK)
        end = cut.start() if cut else len(data)
        yield data[start:end]
        start = end


def ngrams(text: str | None) -> np.ndarray:
    """The text's distinct word n-grams as sorted 64-bit hashes."""
    grams = np.sort(all_ngrams(text))
    return grams[np.diff(grams, prepend=~grams[:1]) != 0]


def all_ngrams(text: str | None) -> np.ndarray:
    """Hashes of the text's word n-grams in order.

    Words are runs without ASCII white space, with A-Z in lower case. A text with fewer
    words than an n-gram is one n-gram; one without words has none.
    """
    hashes = np.concatenate([np.empty(0, np.uint64), *map(_word_hashes, _blocks((text or "").encode()))])
    if not len(hashes):
        return hashes
    width = min(WORDS, len(hashes))
    whole = np.full(len(hashes) - width + 1, width, np.uint64)
    for i in range(width):
        whole = (whole ^ hashes[i : len(hashes) - width + 1 + i]) * _MIX
        whole ^= whole >> np.uint64(29)
    return whole


def least_overlap(n: Column | int, m: Column | int) -> Column | int:
    """N-grams that sets of sizes ``n`` and ``m`` must share to reach the threshold."""
    total = PERCENT * (n + m)
    return F.ceil(total / F.lit(100.0 + PERCENT)) if isinstance(total, Column) else -(-total // (100 + PERCENT))


def _sketched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many n-grams of these texts fall on each slot of the sketch, in slices."""
    counts = np.zeros(SLOTS, np.uint32)
    for batch in batches:
        for text in batch["text"]:
            grams = all_ngrams(text)
            for at in range(0, len(grams), BLOCK):
                slots, found = np.unique(_slots(grams[at : at + BLOCK]), return_counts=True)
                counts[slots] += found.astype(np.uint32)
    yield _packed(dict(enumerate(counts.reshape(SLICES, -1))))


def _added(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The sum of all counts for each slice among these rows."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch["slice"], batch["counts"]):
            found = np.frombuffer(decompress(counts), np.uint32)
            sums[part] = sums[part] + found if part in sums else found.astype(np.uint64)
    # Counts only shape an order, so very large ones may be equal.
    yield _packed({part: np.minimum(total, 2**32 - 1).astype(np.uint32) for part, total in sums.items()})


def _packed(slices: dict[int, np.ndarray]) -> pd.DataFrame:
    return pd.DataFrame({"slice": list(slices), "counts": [compress(counts.tobytes(), 1) for counts in slices.values()]})


def _slots(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def ngram_counts(docs: DataFrame, text: str) -> np.ndarray:
    """A sketch of how often each n-gram occurs in all texts: one count for each range of hashes.

    Each task fills a sketch of ``SLOTS`` counts and they are added up, so what reaches the
    driver never grows. Counts only shape the order of the join, never its result.
    """
    schema = "slice int, counts binary"
    parts = with_package(docs.select(F.col(text).alias("text"))).mapInPandas(_sketched, schema)
    total = np.zeros((SLICES, SLOTS // SLICES), np.uint32)
    for part, counts in parts.repartition("slice").mapInPandas(_added, schema).toLocalIterator():
        total[part] = np.frombuffer(decompress(counts), np.uint32)
    return total.reshape(-1)


def _prefix_length(n: Column | int) -> Column | int:
    """How many of its first n-grams a set of size ``n`` is looked up by."""
    part = PERCENT * n
    return n - (F.ceil(part / F.lit(100.0)) if isinstance(n, Column) else -(-part // 100)) + 1


def _parities(grams: np.ndarray) -> np.ndarray:
    """Whether an odd number of n-grams falls on each place, with about as many places as n-grams, in 64-bit words.

    Two sets differ by at least as many n-grams as they have different parities.
    """
    places = max(64, 1 << len(grams).bit_length())
    odd = np.bincount((grams & np.uint64(places - 1)).astype(np.int64), minlength=places) & 1
    return np.packbits(odd.astype(bool), bitorder="little").view("<i8")


def _folded(parities: Column, other: Column) -> Column:
    """``parities`` with as many places as ``other`` has, if those are half as many."""
    size = F.size(other)
    halves = F.slice(parities, 1, size), F.slice(parities, size + 1, size)
    return F.when(F.size(parities) > size, F.zip_with(*halves, lambda x, y: x.bitwiseXOR(y))).otherwise(parities)


def _prefixes(spark: SparkSession, counts: np.ndarray):
    # Sixteen steps for each doubling tell counts apart well enough, and sort fast.
    levels = (16 * np.log2(counts + 1.0)).astype(np.uint16)
    shared = spark.sparkContext.broadcast(levels)

    def prefixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        levels = shared.value
        for batch in batches:
            out = []
            for row, text in zip(batch["row"], batch["text"]):
                grams = ngrams(text)
                n, digest = len(grams), xxh3_128_intdigest(grams.tobytes())
                parities = _parities(grams)
                grams = grams[np.argsort(levels[_slots(grams)], kind="stable")]
                prefix = grams[: _prefix_length(n)]
                out.append((row, n, digest >> 65, digest & (1 << 63) - 1, parities, prefix.view(np.int64)))
            yield pd.DataFrame(out, columns=["row", "n", "set_a", "set_b", "parities", "prefix"])

    return prefixes


def _verified(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    last, known = None, np.empty(0, np.uint64)
    for batch in batches:
        kept = []
        for a, b, text_a, text_b in zip(batch["a"], batch["b"], batch["text_a"], batch["text_b"]):
            if a != last:
                last, known = a, ngrams(text_a)
            other = ngrams(text_b)
            shared = len(np.intersect1d(known, other, assume_unique=True))
            kept.append(shared >= least_overlap(len(known), len(other)))
        yield batch.loc[np.array(kept, bool), ["a", "b"]]


def _links(pairs: DataFrame, classes: DataFrame, texts: DataFrame) -> DataFrame:
    """Those pairs (a, b) of classes that reach the threshold."""
    sizes = classes.select(F.col("row").alias("a"), F.col("n").alias("n_a"), F.col("parities").alias("odd_a"))
    others = sizes.withColumnsRenamed({"a": "b", "n_a": "n_b", "odd_a": "odd_b"})
    n, m, odd_a, odd_b = map(F.col, ("n_a", "n_b", "odd_a", "odd_b"))
    differing = F.zip_with(_folded(odd_a, odd_b), _folded(odd_b, odd_a), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    least = F.aggregate(differing, F.lit(0), lambda total, x: total + x)
    fitting = (100 * F.least(n, m) >= PERCENT * F.greatest(n, m)) & (least <= n + m - 2 * least_overlap(n, m))
    near = pairs.join(sizes, "a").join(others, "b").where(fitting)
    near = staged(near.select("a", "b"), "near-pairs")
    needed = lookup(near.select(F.explode(F.array("a", "b")).alias("row")).distinct(), "near-rows")
    found = staged(texts.join(needed, "row", "left_semi"), "near-texts")
    both = near.join(found.select(F.col("row").alias("b"), F.col("text").alias("text_b")), "b")
    both = both.join(found.select(F.col("row").alias("a"), F.col("text").alias("text_a")), "a")
    return staged(with_package(both).mapInPandas(_verified, "a long, b long"), "near-links")


def _open(postings: DataFrame, parts: DataFrame) -> DataFrame:
    """Postings with the connected ``part`` of their class, for n-grams that occur in several parts."""
    part = F.coalesce("component", "row").alias("part")
    placed = postings.join(parts.withColumnRenamed("node", "row"), "row", "left").select("key", "row", "n", "at", "own", "before", part)
    keys = placed.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high").select("key")
    return staged(placed.join(keys, "key", "left_semi"), "open-postings")


def _likeliest(postings: DataFrame, leader: Column) -> DataFrame:
    """At most one pair for each class: with the class of another part that leads most of its n-grams."""
    leaders = postings.groupBy("key").agg(leader.alias("leader"))
    shared = postings.join(leaders, "key").where("part != leader.part").groupBy("row", F.col("leader.row").alias("a")).count()
    best = shared.groupBy(F.col("row").alias("b")).agg(F.max(F.struct("count", "a")).alias("best"))
    return best.select("best.a", "b")


def _untried(pairs: DataFrame, tried: DataFrame) -> DataFrame:
    """``pairs`` without those in ``tried``, in either order."""
    both = tried.unionByName(tried.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return pairs.join(both, ["a", "b"], "left_anti")


def _band(n: Column) -> Column:
    """A number shared by sets of nearly the same size; larger sets have no smaller one."""
    return F.floor(F.log(n) * BANDS)


def _sides(postings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The smaller (a) and the larger sets (b) of possible pairs, to be joined by ``PLACE``.

    The first n-gram that two similar sets share comes so early in both that the rest can
    still reach the threshold. For a place in the larger set, that limits the sizes of the
    other. Where one part holds most classes with an n-gram, as in a large group of copies,
    these meet only classes of other parts, never each other. An n-gram of at most ``CROWD``
    classes is not divided: its few comparisons cost less than further rows.
    """
    sizes = postings.groupBy("key", "part").count().groupBy("key")
    largest = sizes.agg(F.max(F.struct("count", "part")).alias("most"), (F.sum("count") > CROWD).alias("crowded"))
    largest = largest.select("key", "crowded", F.col("most.part").alias("largest"))
    n, inside, few = F.col("n"), F.col("part") == F.col("largest"), ~F.col("crowded")
    all_sizes, all_parts = F.lit(-1).cast("long"), F.array(F.lit("all"))
    placed = postings.join(largest, "key")
    meeting = F.when(few, all_parts).when(inside, F.array(F.lit("in-out"))).otherwise(F.array(F.lit("out-in"), F.lit("out-out")))
    a = placed.where(F.col("at") <= n - least_overlap(n, n)).withColumn("band", F.when(few, all_sizes).otherwise(_band(n)))
    a = a.withColumn("meeting", F.explode(meeting))
    # The largest set that can still share enough with this one from here on.
    most = F.least(n, F.floor((n - F.col("at")) * (100 + PERCENT) / PERCENT) - n)
    bands = F.when(few, F.array(all_sizes)).otherwise(F.sequence(_band(F.ceil(n * PERCENT / 100)), _band(most)))
    meeting = F.when(few, all_parts).when(inside, F.array(F.lit("out-in"))).otherwise(F.array(F.lit("in-out"), F.lit("out-out")))
    b = placed.withColumn("band", F.explode(bands)).withColumn("meeting", F.explode(meeting))
    return a.drop("largest", "crowded"), b.drop("largest", "crowded")


def _candidates(postings: DataFrame) -> DataFrame:
    """All pairs of classes in different parts that may reach the threshold.

    The smaller set of a pair has to share more of itself than the larger one, so fewer of
    its first n-grams are looked up. What comes before a shared n-gram in either set, and what
    comes after it, bounds what both can share; a class's own n-grams don't count.
    """
    a, b = (side.alias(name) for side, name in zip(_sides(postings), "ab"))
    smaller = (F.col("a.n") < F.col("b.n")) | ((F.col("a.n") == F.col("b.n")) & (F.col("a.row") < F.col("b.row")))
    fitting = smaller & (100 * F.col("a.n") >= PERCENT * F.col("b.n")) & (F.col("a.part") != F.col("b.part"))
    needed = least_overlap(F.col("a.n"), F.col("b.n"))
    early = (F.col("a.at") <= F.col("a.n") - needed) & (F.col("b.at") <= F.col("b.n") - needed)
    after = F.least(*(F.col(f"{side}.n") - F.col(f"{side}.own") - F.col(f"{side}.before") - 1 for side in "ab"))
    reachable = F.least("a.before", "b.before") + 1 + after >= needed
    met = [F.col(f"a.{name}") == F.col(f"b.{name}") for name in PLACE]
    joined = a.join(b, reduce(and_, met) & fitting & early & reachable)
    pairs = joined.groupBy(F.col("a.row").alias("a"), F.col("b.row").alias("b"), needed.alias("needed"))
    counted = pairs.agg(F.count(F.lit(1)).alias("shared"), F.min(after).alias("after"))
    return counted.where(F.col("shared") + F.col("after") >= F.col("needed")).select("a", "b")


def near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row per input row: row, doc_id, n_shingles (size of its set), component_id and part.

    Documents link when their sets' intersection is at least 80% of their union; the
    component is the smallest doc_id reachable by links, and ``part`` numbers components of rows. Null and blank texts have no
    n-grams and link with nothing. Repeated rows link like any equal texts. An empty table
    gives an empty result; other columns are not read.
    """
    with small_batches(docs.sparkSession):
        return _grouped(in_files(docs), text, doc_id)


def _grouped(docs: DataFrame, text: str, doc_id: str) -> DataFrame:
    spark = docs.sparkSession
    rows = docs.select(row_key(docs).alias("row"), F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    texts = rows.select("row", "text")
    schema = "row long, n int, set_a long, set_b long, parities array<long>, prefix array<long>"
    sets = staged(with_package(texts).mapInPandas(_prefixes(spark, ngram_counts(docs, text)), schema), "ngram-sets")
    same = Window.partitionBy("set_a", "set_b")
    members = staged(sets.where("n > 0").select("row", "set_a", "set_b").withColumn("class", F.min("row").over(same)), "ngram-classes")
    copies = lookup(members.where("row != class").select("row"), "ngram-copies")
    classes = sets.where("n > 0").join(copies, "row", "left_anti").drop("set_a", "set_b")
    postings = classes.select("row", "n", F.posexplode("prefix").alias("at", "key"))
    # Most n-grams occur in one class only and can link nothing.
    postings = postings.withColumn("classes", F.count(F.lit(1)).over(Window.partitionBy("key")))
    inside = Window.partitionBy("row")
    own = (_prefix_length(F.col("n")) - F.count(F.lit(1)).over(inside)).alias("own")
    before = (F.row_number().over(inside.orderBy("at")) - 1).alias("before")
    postings = staged(postings.where("classes > 1").select("key", "row", "n", "at", own, before), "postings")

    tried = links = docs.sparkSession.createDataFrame([], "a long, b long")
    open_postings = postings.withColumn("part", F.col("row"))
    place = F.struct("part", "row")
    for leader in (F.min_by(place, F.struct("own", "row")), F.min(place)):
        pairs = staged(_untried(_likeliest(open_postings, leader), tried), "likely-pairs")
        tried = tried.unionByName(pairs)
        links = links.unionByName(_links(pairs, classes, texts))
        open_postings = _open(open_postings.drop("part"), components(links, "a", "b"))
    links = links.unionByName(_links(_untried(_candidates(open_postings), tried), classes, texts))

    joint = components(links, "a", "b").withColumnRenamed("node", "class")
    member = members.join(joint, "class", "left").select("row", F.coalesce("component", "class").alias("part"))
    named = rows.select("row", "doc_id").join(sets.select("row", "n"), "row").join(member, "row", "left")
    named = named.withColumn("part", F.when(F.col("n") > 0, F.col("part")).otherwise(F.col("row")))
    named = named.select("row", "doc_id", F.col("n").cast("long").alias("n_shingles"), "part", (F.col("n") > 0).alias("filled"))
    named = staged(named, "near-groups")
    least = named.groupBy("filled", "part").agg(F.min("doc_id").alias("component_id"), F.count(F.lit(1)).alias("rows")).where("rows > 1")
    named = named.join(lookup(least.drop("rows"), "near-components"), ["filled", "part"], "left")
    return named.select("row", "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "part")


def without_near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with one row of each component of near duplicates, all columns unchanged.

    The row with the component's smallest doc_id stays; of several such rows, one. Rows
    without any words all stay.
    """
    docs = in_files(docs)
    found = near_duplicates(docs, text, doc_id).where("n_shingles > 0")
    place = F.struct(F.isnull("doc_id").alias("none"), "doc_id", "row")
    first = found.groupBy("part").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("rows")).where("rows > 1")
    return drop_rows(docs, found.join(first, "part").where("row != first.row"))
