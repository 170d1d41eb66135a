"""Toxicity scores from a weighted lexicon.

Texts are folded first: lookalike letters, accents and digits standing for letters become
plain letters. One Aho-Corasick automaton then finds all terms and exception phrases in a
single pass. A term is a word, or with a final ``*`` the start of one, so that inflected
forms count; each word counts once, by its heaviest term, unless it lies in an exception
phrase. The weight found per word of text becomes a probability through a logistic curve.

The lexicon can be given or learned from labelled documents. A term counts once for each
different pair of words around it, so passages that many documents copy don't enter it.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from math import exp, log, log1p
from statistics import NormalDist

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.llm.rows import staged
from zonecast.llm.workers import with_package

# Cyrillic, Greek and Armenian letters that look like Latin ones.
LOOKALIKES = {
    "а": "a", "в": "b", "с": "c", "ԁ": "d", "е": "e", "ё": "e", "һ": "h", "і": "i", "ї": "i", "ј": "j", "к": "k",
    "ӏ": "l", "м": "m", "н": "h", "о": "o", "р": "p", "ԛ": "q", "ѕ": "s", "т": "t", "у": "y", "ѵ": "v", "ԝ": "w",
    "х": "x", "α": "a", "β": "b", "ε": "e", "η": "n", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t",
    "υ": "u", "χ": "x", "ω": "w", "ո": "n", "օ": "o", "ս": "u",
}
DIGITS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b"}
# "1" stands for both letters, so they fold together.
ALIKE = {"l": "i"}
HIDDEN = "­​‌‍⁠﻿"
SIGNS = {"$": "s", "@": "a"}
SIGN_IN_WORD = re.compile(r"(?<=[a-z])[$@](?=[a-z])")
WORD = re.compile(r"[^\W\d_]+")

EXCEPTIONS = ("trash can", "trash bin", "class clown", "clown fish")
LABELLED_ROWS = 20_000
LEXICON_TERMS = 500
STEM_LETTERS = range(3, 8)
CHANCE_TERMS = 0.01
LEAST_WEIGHT = 1.5


def _table() -> dict[int, str | None]:
    plain = {}
    for code in [*range(0xC0, 0x250), *range(0x1E00, 0x1F00), *range(0xFF21, 0xFF5B)]:
        letter = unicodedata.normalize("NFKD", chr(code)).lower()[:1]
        if "a" <= letter <= "z":
            plain[chr(code)] = ALIKE.get(letter, letter)
    folded = {k: ALIKE.get(v, v) for k, v in LOOKALIKES.items()}
    return str.maketrans(plain | folded | DIGITS | ALIKE | dict.fromkeys(HIDDEN))


FOLD = _table()


def fold(text: str) -> str:
    """Lower case with lookalike letters, accents, digits and signs inside words as plain letters."""
    text = text.lower()
    if "$" in text or "@" in text:
        text = SIGN_IN_WORD.sub(lambda sign: SIGNS[sign[0]], text)
    return text.translate(FOLD)


@dataclass(frozen=True)
class Lexicon:
    """Terms with weights, phrases in which terms don't count, and the curve from density to score."""

    terms: tuple[tuple[str, float], ...]
    exceptions: tuple[str, ...] = EXCEPTIONS
    bias: float = -3.0
    slope: float = 4.0


class Scorer:
    def __init__(self, lexicon: Lexicon):
        self.lexicon, self.automaton = lexicon, ahocorasick.Automaton()
        entries: dict[str, dict[bool, float]] = {}
        for term, weight in (*((phrase, 0.0) for phrase in lexicon.exceptions), *lexicon.terms):
            entries.setdefault(fold(term.rstrip("*")), {})[term.endswith("*")] = weight
        for letters, kinds in entries.items():
            self.automaton.add_word(letters, (len(letters), tuple(kinds.items())))
        self.automaton.make_automaton()

    def density(self, text: str | None) -> float:
        """Logarithm of one plus the weight found for every 100 words."""
        if not text or not self.lexicon.terms:
            return 0.0
        folded = fold(text)
        found: dict[int, float] = {}
        excepted = []
        for last, (length, kinds) in self.automaton.iter(folded):
            start, end = last + 1 - length, last + 1
            if folded[start - 1 : start].isalpha():
                continue
            whole = not folded[end : end + 1].isalpha()
            for stem, weight in kinds:
                if weight and (stem or whole):
                    found[start] = max(weight, found.get(start, 0.0))
                elif whole and not weight:
                    excepted.append((start, end))
        total = sum(w for start, w in found.items() if not any(a <= start < b for a, b in excepted))
        return log1p(100 * total / (len(text.split()) or 1))

    def score(self, text: str | None) -> float:
        return 1 / (1 + exp(-max(-500.0, min(500.0, self.lexicon.bias + self.lexicon.slope * self.density(text)))))


@cache
def scorer(lexicon: Lexicon) -> Scorer:
    return Scorer(lexicon)


def _contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for first in range(0, len(batch), 200):
            part, seen = batch.iloc[first : first + 200], set()
            for text, label in zip(part["text"], part["label"]):
                words = ["", *WORD.findall(fold(text or "")), ""]
                seen.update((w, hash_of(a, b), label) for a, w, b in zip(words, words[1:], words[2:]))
            yield pd.DataFrame(list(seen), columns=["term", "context", "label"])


def hash_of(before: str, after: str) -> int:
    from xxhash import xxh3_64_intdigest

    return xxh3_64_intdigest(f"{before} {after}") >> 1


def _most_specific(found: list[tuple[str, float, float]]) -> tuple[tuple[str, float], ...]:
    """Terms (of term, weight, evidence) without the stems that a single longer term explains."""

    def explained(stem: str, evidence: float) -> bool:
        letters = stem.rstrip("*")
        return any(t.startswith(letters) and t != stem and e >= 0.9 * evidence for t, _, e in found)

    return tuple((t, round(w, 4)) for t, w, e in found if not t.endswith("*") or not explained(t, e))


def _fit_curve(density: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Logistic regression of the label on the density, by Newton steps with a slight ridge."""
    x, w = np.column_stack([np.ones(len(density)), density]), np.zeros(2)
    ridge = np.diag([1e-6, 1e-2])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (label - p) - ridge @ w)
        w += step
        if abs(step).max() < 1e-8:
            break
    return float(w[0]), float(w[1])


def least_evidence(tested: int) -> float:
    """Evidence that, among ``tested`` terms without any link to the label, only ``CHANCE_TERMS`` reach on average."""
    return NormalDist().inv_cdf(CHANCE_TERMS / (2 * max(1, tested))) ** 2


def _sample(known: DataFrame, rows: int) -> DataFrame:
    """At most ``rows`` different labelled texts, those of the lowest hashes; copies take no places."""
    hashed = known.withColumn("hash", F.xxhash64("text"))
    places = hashed.select("hash", "label").distinct().orderBy("hash", "label").limit(rows)
    return hashed.join(F.broadcast(places), ["hash", "label"], "left_semi").dropDuplicates(["hash", "label"]).select("text", "label")


def learn_lexicon(labelled: DataFrame, text: str = "text", label: str = "toxic", exceptions: tuple[str, ...] = EXCEPTIONS, rows: int = LABELLED_ROWS) -> Lexicon:
    """A lexicon from documents labelled 1 (toxic) or 0, of which at most ``rows`` different ones are used.

    Terms must be much likelier in toxic texts, beyond chance. Rows without a label are left
    out; without any term the lexicon scores every text alike.
    """
    known = labelled.where(F.col(label).isin(0, 1)).select(F.col(text).alias("text"), F.col(label).cast("int").alias("label"))
    sample = staged(_sample(known, rows), "lexicon-sample").repartition(F.xxhash64("text"))
    contexts = with_package(sample).mapInPandas(_contexts, "term string, context long, label int").distinct()
    hits = F.sum("label"), F.sum(1 - F.col("label"))
    words = contexts.groupBy("term").agg(hits[0].alias("toxic"), hits[1].alias("clean"))
    stems = [F.when(F.length("term") >= n, F.concat(F.substring("term", 1, n), F.lit("*"))) for n in STEM_LETTERS]
    each = words.select(F.explode(F.array("term", *stems)).alias("term"), "toxic", "clean").where("term is not null")
    counts = each.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    counts = staged(counts, "lexicon-counts")
    toxic, clean = F.col("toxic"), F.col("clean")
    sums = counts.where("not endswith(term, '*')").agg(F.sum("toxic"), F.sum("clean")).first()
    all_toxic, all_clean = (F.lit(float(n or 0)) for n in sums)
    share = (toxic + clean) / (all_toxic + all_clean)
    # Twice the log-likelihood ratio against equal shares in both classes.
    evidence = 2 * (toxic * F.log(toxic / (share * all_toxic)) + F.when(clean > 0, clean * F.log(clean / (share * all_clean))).otherwise(0.0))
    weight = F.log((toxic + 0.5) / (all_toxic + 1)) - F.log((clean + 0.5) / (all_clean + 1))
    found = counts.where("toxic > 0")
    best = (
        found.select("term", weight.alias("weight"), evidence.alias("evidence"))
        .where((F.col("weight") >= LEAST_WEIGHT) & (F.col("evidence") >= least_evidence(found.count())))
        .orderBy(F.desc("evidence"), "term").limit(LEXICON_TERMS)
    )
    terms = _most_specific([tuple(r) for r in best.collect()])
    seen = densities(sample, Lexicon(terms, exceptions)).toPandas()
    bias, slope = _fit_curve(seen["density"].to_numpy(float), seen["label"].to_numpy(float)) if seen["label"].nunique() > 1 else (-3.0, 4.0)
    return Lexicon(terms, exceptions, bias, slope)


def densities(rows: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``label`` with the lexicon density of ``text``."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        density = scorer(lexicon).density
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"], "density": [density(t) for t in batch["text"]]})

    return with_package(rows.select("label", "text")).mapInPandas(measure, "label int, density double")


def toxicity(lexicon: Lexicon, text: str = "text") -> Column:
    """The score of a text column, 0 to 1; null texts score as empty ones."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        one = scorer(lexicon).score
        return pd.Series([one(t) for t in texts], dtype="float64")

    return score(F.col(text))


def held_out(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """Whether a row is kept out of learning: one in ``folds``, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == 0, F.lit(False))


def with_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with ``held_out``, ``score`` and ``predicted``, by a lexicon learned from the rows of ``labels`` not held out."""
    known = labels.select(F.col(doc_id).alias("__id"), "toxic").where(~held_out("__id"))
    texts = docs.select(F.col(doc_id).alias("__id"), F.col(text).alias("text"))
    # Ids and hashes tell which texts to learn from; only those texts are fetched.
    hashed = texts.select("__id", F.xxhash64("text").alias("hash")).join(known, "__id").where("toxic in (0, 1)")
    places = hashed.groupBy("hash", "toxic").agg(F.min("__id").alias("__id")).orderBy("hash", "toxic").limit(LABELLED_ROWS)
    lexicon = learn_lexicon(texts.join(F.broadcast(places.select("__id", "toxic")), "__id"))
    scored = with_package(docs).withColumn("held_out", held_out(doc_id)).withColumn("score", toxicity(lexicon, text))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def without_toxic(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that score below 0.5, columns unchanged."""
    names = {c: f"__{i}" for i, c in enumerate(docs.columns)}
    plain = docs.withColumnsRenamed(names)
    kept = with_toxicity(plain, labels.withColumnRenamed("doc_id", names[doc_id]), names[text], names[doc_id]).where("predicted = 0")
    return kept.select(*[F.col(n).alias(c) for c, n in names.items()])
