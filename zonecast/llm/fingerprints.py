"""Document fingerprints by weighted minimum hashing.

A text is a set of words weighted by how often they occur: the first, second and any further
occurrence of a word are different elements of one set. Each element has one hash. The range
of hashes is cut into as many equal bins as there are samples, and the lowest hash in each bin
is its sample; a bin without elements takes the sample of another one, chosen in an order that
all texts share. Two texts agree on a sample with a probability equal to their generalised
Jaccard similarity (shared weight over total weight), so the share of equal samples estimates it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonecast.llm.rows import SPACES, in_files, row_key, text_or_empty

SAMPLES = 64
SAMPLE_BITS = 16
NEIGHBOURS = 1024
MOST_CELLS = 100_000
BLANKS = " \t\n\v\f\r"


def with_signature(df: DataFrame, text: str, name: str, samples: int = SAMPLES) -> DataFrame:
    """``df`` with a column ``name``: an array of ``samples`` (a power of two) integers for each text.

    Null and blank texts have the signature of a single empty word.
    """

    def bin_of(element: Column) -> Column:
        return F.shiftright(element, 65 - samples.bit_length())

    def times(start: Column, i: Column) -> Column:
        """How often the word whose sorted hashes begin at ``start`` occurs."""
        return F.coalesce(F.get("__starts", i + 1), F.size("__words")) - start

    def borrowed(empty: Column) -> Column:
        choice = F.transform("__lowest", lambda x: F.struct(F.xxhash64(empty, bin_of(x)).alias("order"), x.alias("element")))
        return F.array_min(choice)["element"]

    words = F.split(F.trim(text_or_empty(text), F.lit(BLANKS)), SPACES)
    starts = F.transform("__words", lambda x, i: F.when((i == 0) | (x != F.get("__words", i - 1)), i))
    numbered = F.transform("__starts", lambda start, i: F.transform(F.slice("__words", start + 1, times(start, i)), lambda x, n: F.xxhash64(x, n)))
    lowest = F.filter("__elements", lambda x, i: (i == 0) | (bin_of(x) != bin_of(F.get("__elements", i - 1))))
    bins = F.sequence(F.lit(-samples // 2).cast("long"), F.lit(samples // 2 - 1).cast("long"))
    own = F.transform("__lowest", lambda x: F.struct(bin_of(x).alias("bin"), x.alias("element")))
    others = F.transform(
        F.array_except(bins, F.transform("__lowest", bin_of)), lambda b: F.struct(b.alias("bin"), borrowed(b).alias("element"))
    )
    low_bits = F.lit(2**SAMPLE_BITS - 1).cast("long")
    signed = F.transform(F.sort_array(F.concat(own, others)), lambda s: s["element"].bitwiseAND(low_bits).cast("int"))
    # One step at a time, so that no array is built again for each of its elements.
    return (
        df.withColumn("__words", F.sort_array(F.transform(words, lambda word: F.xxhash64(word))))
        .withColumn("__starts", F.array_compact(starts))
        .withColumn("__elements", F.sort_array(F.flatten(numbered)))
        .withColumn("__lowest", lowest)
        .withColumn(name, signed)
        .drop("__words", "__starts", "__elements", "__lowest")
    )


def fingerprint(signature: Column) -> Column:
    """The signature as text, four hexadecimal digits for each sample."""
    return F.lower(F.array_join(F.transform(signature, lambda s: F.lpad(F.hex(s), SAMPLE_BITS // 4, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal samples: an estimate of the generalised Jaccard similarity, 0 to 1."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same)) / F.size(a)


def _cells(docs: DataFrame, doc_id: str) -> Column:
    """A number that falls as rows come later in descending order of id, shared by about ``NEIGHBOURS`` rows.

    Rows without an id come last and are dealt by the hash of their text.
    """
    low, high, ids, rows = docs.agg(F.min(doc_id), F.max(doc_id), F.count(doc_id), F.count(F.lit(1))).first()
    near = max(NEIGHBOURS, rows // MOST_CELLS)
    width = max(1, (high - low + 1) * near // ids) if ids else 1
    nulls = F.pmod(F.col("hash"), F.lit((rows - ids) // near + 1))
    # Doubles keep the order of ids and don't overflow where those span all 64 bits.
    above = F.col("doc_id").cast("double") - F.lit(float(low or 0))
    return F.coalesce(F.floor(above / F.lit(float(width))), -1 - nulls)


def with_next(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Rows in descending order of id, each with the text of the following row; the last is followed by the first.

    Columns: cell, row, doc_id, hash, text, next_text and ``guest``. Rows are partitioned by
    ``cell``, a run of neighbouring ids; the first row of the following run is repeated at
    the end of each as a guest, so that no run needs another; there are at most about ``MOST_CELLS`` of them. Rows of one id are ordered by
    a hash of their text. Texts cross the network once.
    """
    docs = in_files(docs)
    rows = docs.select(row_key(docs).alias("row"), F.col(doc_id).alias("doc_id"), text_or_empty(text).alias("text"))
    rows = rows.withColumn("hash", F.xxhash64("text"))
    rows = rows.withColumn("cell", _cells(docs, doc_id))
    place = F.struct((-F.isnull("doc_id").cast("int")).alias("known"), "doc_id", "hash", "row")
    heads = rows.groupBy("cell").agg(F.max(place).alias("first"))
    down = Window.orderBy(F.desc("cell"))
    before = F.coalesce(F.lag("cell").over(down), F.last("cell").over(down.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    heads = heads.select(F.col("first.row").alias("row"), before.alias("host"))
    guests = rows.join(F.broadcast(heads), "row").drop("cell").withColumnRenamed("host", "cell")
    both = rows.withColumn("guest", F.lit(False)).unionByName(guests.withColumn("guest", F.lit(True)))
    return both.withColumn("next_text", F.lead("text").over(descending()))


def descending() -> Window:
    return Window.partitionBy("cell").orderBy("guest", F.desc_nulls_last("doc_id"), F.desc("hash"), F.desc("row"))


def with_edit(rows: DataFrame) -> DataFrame:
    """Rows with ``edited``: the second half of the text replaced by as much of the start of the next one."""
    n = F.char_length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half))
    return rows.withColumn("n_chars", n.cast("long")).withColumn("edited", F.coalesce(edited, F.lit("")))


def compare_with_edits(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", samples: int = SAMPLES) -> DataFrame:
    """Each document's fingerprint beside those of an edited copy and of the next document.

    Columns: doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and
    near_next. The edited copy replaces the text's second half by the start of the next
    document in descending order of id. Null texts count as empty, repeated rows and ids
    are kept apart, and rows without an id come last. An empty table gives an empty result.
    """
    rows = with_edit(with_next(docs, text, doc_id)).withColumn("edited_sha256", F.sha2("edited", 256))
    signed = with_signature(with_signature(rows, "text", "own", samples), "edited", "edited", samples)
    signed = signed.select("cell", "row", "guest", "doc_id", "hash", "n_chars", "edited_sha256", "own", "edited")
    return signed.withColumn("next", F.lead("own").over(descending())).where("not guest").select(
        "doc_id", "n_chars", "edited_sha256", fingerprint(F.col("own")).alias("fingerprint"),
        fingerprint(F.col("edited")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("edited")).alias("near_edited"), likeness(F.col("own"), F.col("next")).alias("near_next"),
    )
