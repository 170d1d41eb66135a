"""From raw documents to packed token sequences, in five stages.

Each stage is a function of (spark, docs, folder). Its result is written as Parquet below
the shared folder and read again, so that a lost executor never repeats an earlier stage.
All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonecast.llm.exact_dedup import without_exact_duplicates
from zonecast.llm.mixing import mixed_documents
from zonecast.llm.packing import pack_documents
from zonecast.llm.queries import DOCUMENTS, LABELS, WORD_TOKENIZER
from zonecast.llm.rows import staged
from zonecast.llm.similarity_join import without_near_duplicates
from zonecast.llm.tokens import tokenizer_path
from zonecast.llm.toxicity import without_toxic
from zonecast.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity lexicon doesn't reject."""
    return without_toxic(docs, read_table(spark, folder, LABELS))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with equal texts."""
    return without_exact_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as their source's weight asks for, in random order."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places of the documents' tokens in sequences of at most 4096 ids."""
    return pack_documents(docs, tokenizer_path(WORD_TOKENIZER))


STAGES = [
    ("drop_toxic", drop_toxic),
    ("drop_exact_duplicates", drop_exact_duplicates),
    ("drop_near_duplicates", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = read_table(spark, folder, DOCUMENTS)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name)
    return docs
