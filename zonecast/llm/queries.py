"""Queries over the documents of a data folder, each ``(spark, folder) -> DataFrame``.

Each applies one operator with its production settings to the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.llm import exact_dedup, fingerprints, mixing, packing, quality_classifier, repeated_passages, sharding, similarity_join, token_counts, token_files, toxicity
from zonecast.llm.tokens import tokenizer_path
from zonecast.session import workspace
from zonecast.sources.tables import read_table

DOCUMENTS = "documents"
LABELS = "labels"
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def fingerprint_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, compared with edited copies and with the next document."""
    return fingerprints.compare_with_edits(read_table(spark, folder, DOCUMENTS))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken from each document by a mix of all sources at weights 5, 2 and 1, and the output shards that take it."""
    mixed = mixing.mix(read_table(spark, folder, DOCUMENTS), carry=["doc_id"])
    return mixed.select("doc.doc_id", "size", "source_size", "target", "taken", F.col("copies").alias("shards"))


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Places of all documents in token sequences of at most 4096 ids."""
    return packing.pack_documents(read_table(spark, folder, DOCUMENTS), tokenizer_path(WORD_TOKENIZER))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents whose word 5-grams agree to 80% or more."""
    found = similarity_join.near_duplicates(read_table(spark, folder, DOCUMENTS))
    return found.select("doc_id", "n_shingles", "component_id")


def assign_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as shards of at most 64 MiB of text and read back: the shard and size of each."""
    docs, path = read_table(spark, folder, DOCUMENTS), workspace(spark, "shards")
    sharding.write_shards(docs, path)
    return sharding.placed_documents(sharding.read_shards(spark, path, docs.schema))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents by a lexicon learned from four fifths of the labels."""
    docs = read_table(spark, folder, DOCUMENTS).select("doc_id", "text")
    scored = toxicity.with_toxicity(docs, read_table(spark, folder, LABELS))
    return scored.select("doc_id", "held_out", "score", "predicted")


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as token files and read back: place, size and checksum of their ids."""
    path = workspace(spark, "token-files")
    token_files.write_token_files(read_table(spark, folder, DOCUMENTS), path, tokenizer_path(BYTE_TOKENIZER))
    read = token_files.read_token_files(spark, path)
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of all documents without passages of 200 bytes that occur more than once."""
    cut = repeated_passages.without_repeated_passages(read_table(spark, folder, DOCUMENTS))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return cut.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of all documents, and whether they exceed 512 tokens."""
    return token_counts.token_counts(read_table(spark, folder, DOCUMENTS), tokenizer_path(BYTE_TOKENIZER))


def group_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts up to white space, and the one that is kept."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, DOCUMENTS)).drop("row")


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents by attention over their passages, learned from four fifths of the labels."""
    return quality_classifier.score_quality(read_table(spark, folder, DOCUMENTS), read_table(spark, folder, LABELS))
