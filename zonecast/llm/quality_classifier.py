"""Document quality by attention over passages, learned from labels of whole documents.

A document is a bag of passages of 50 words. Each passage is encoded from the pairs of bytes
in it and from how its words repeat. A gated attention then weighs the passages, and the
weighted mean of their representations gives the score, so that a few bad passages can decide
about a long document although nobody marked them.

The network is small and is fitted on a bounded sample of labelled documents. Scoring reads
each text whole, in pieces, and keeps two numbers for each passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonecast.llm.rows import staged
from zonecast.llm.toxicity import held_out
from zonecast.llm.workers import with_package

WORDS_IN_PASSAGE = 50
PIECE = 500_000
LABELLED_ROWS, LABELLED_PASSAGES = 6_000, 60_000
BUCKETS, HIDDEN, GATE = 128, 24, 12
EPOCHS, DOCS_IN_STEP, RATE, DECAY = 40, 128, 0.01, 1e-4

_draw = np.random.default_rng(11)
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
PAIR = _draw.integers(0, BUCKETS, (256, 256))
# Pairs of white space go to a bucket of their own, which is dropped; so do pairs across two texts.
PAIR[np.ix_(SPACE, SPACE)] = BUCKETS
BYTE_VALUE = np.where(SPACE, 0, _draw.integers(1, 2**62, 256)).astype(np.uint64)
PLACE_VALUE = (_draw.integers(0, 2**62, 64) * 2 + 1).astype(np.uint64)
_code = np.arange(256)
KINDS = [
    (_code >= 65) & (_code <= 90), (_code >= 97) & (_code <= 122), (_code >= 48) & (_code <= 57), _code >= 128,
    (_code > 32) & (_code < 127) & ~np.isin(_code, [*range(48, 58), *range(65, 91), *range(97, 123)]),
]
FEATURES = BUCKETS + len(KINDS) + 4


def _shares(where: np.ndarray, true: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return np.bincount(where[true], minlength=len(whole)) / np.maximum(whole, 1)


def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The features of all passages, and the place in ``texts`` of each; a text without words is one passage of zeros."""
    encoded = [t.encode("utf-8", "replace") + b"\n" for t in texts]
    raw = np.frombuffer(b"".join(encoded), np.uint8)
    space = SPACE[raw]
    word = np.flatnonzero(~space & np.concatenate([[True], space[:-1]]))
    ends = np.cumsum([len(e) for e in encoded])
    doc = np.searchsorted(ends, word, side="right")
    new = (np.arange(len(word)) - np.searchsorted(doc, doc)) % WORDS_IN_PASSAGE == 0
    empty = np.setdiff1d(np.arange(len(texts)), doc)
    if not len(word):
        return np.zeros((len(empty), FEATURES), np.float32), empty
    passage, first = np.cumsum(new) - 1, word[new]
    size, words = len(first), np.bincount(passage)
    raw = raw[first[0] :]
    owner = np.repeat(np.arange(size), np.diff([*first, first[0] + len(raw)]))
    pair = PAIR[raw[:-1], raw[1:]]
    last = ends[:-1] - 1 - first[0]
    pair[last[last >= 0]] = BUCKETS
    pairs = np.bincount(owner[:-1] * (BUCKETS + 1) + pair, minlength=size * (BUCKETS + 1)).reshape(size, -1)[:, :BUCKETS]
    letters = _shares(owner, ~SPACE[raw], np.ones(size))
    begin = word - word[0]
    inside = np.arange(len(raw)) - np.repeat(begin, np.diff([*begin, len(raw)]))
    name = np.add.reduceat(BYTE_VALUE[raw] * PLACE_VALUE[inside % 64], begin)
    second = np.flatnonzero(doc[1:] == doc[:-1]) + 1
    again = second[name[second] == name[second - 1]]
    # Words that the passage, and pairs of words that the document, holds for the first time.
    _, fresh = np.unique((passage.astype(np.uint64) << np.uint64(32)) ^ (name >> np.uint64(32)), return_index=True)
    two = (name[second] * np.uint64(3) + name[second - 1]) >> np.uint64(32)
    _, unseen = np.unique((doc[second].astype(np.uint64) << np.uint64(32)) ^ two, return_index=True)
    columns = [np.sqrt(pairs / np.maximum(pairs.sum(1), 1)[:, None])]
    columns += [np.sqrt(_shares(owner, kind[raw], letters)) for kind in KINDS]
    columns += [
        _shares(passage, again, words), _shares(passage, fresh, words), _shares(passage, second[unseen], words), np.log1p(letters / words),
    ]
    features = np.column_stack(columns).astype(np.float32)
    return np.concatenate([features, np.zeros((len(empty), FEATURES), np.float32)]), np.concatenate([doc[new], empty])


def passages(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``encode`` over all texts, some at a time; long texts are cut into pieces."""
    part, places, held = [], [], 0
    for place, text in enumerate(texts):
        text = text or ""
        for start in range(0, max(1, len(text)), PIECE):
            part.append(text[start : start + PIECE])
            places.append(place)
            held += len(part[-1])
            if held >= PIECE:
                features, at = encode(part)
                yield features, np.array(places)[at]
                part, places, held = [], [], 0
    if part:
        features, at = encode(part)
        yield features, np.array(places)[at]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _attention(weight: np.ndarray, doc: np.ndarray, docs: int) -> np.ndarray:
    """Softmax of the passages' weights within each document."""
    most = np.full(docs, -np.inf)
    np.maximum.at(most, doc, weight)
    exp = np.exp(weight - most[doc])
    return exp / np.bincount(doc, exp, docs)[doc]


@dataclass(frozen=True)
class Model:
    """Scaling of the features and the network's weights."""

    mean: np.ndarray
    spread: np.ndarray
    weights: dict[str, np.ndarray]

    def parts(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each passage's weight before the softmax, and what its representation adds to the score."""
        w = self.weights
        hidden = np.tanh((features - self.mean) / self.spread @ w["in"] + w["in0"])
        return np.tanh(hidden @ w["tanh"]) * _sigmoid(hidden @ w["gate"]) @ w["weight"], hidden @ w["out"]

    def scores(self, texts: list[str | None]) -> np.ndarray:
        if not len(texts):
            return np.empty(0)
        found = [(*self.parts(features), doc) for features, doc in passages(texts)]
        weight, value, doc = (np.concatenate(c) for c in zip(*found))
        return _sigmoid(np.bincount(doc, _attention(weight, doc, len(texts)) * value, len(texts)) + self.weights["out0"][0])


def _gradients(w: dict[str, np.ndarray], x: np.ndarray, doc: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean logistic loss over the documents that the passages ``x`` belong to."""
    hidden = np.tanh(x @ w["in"] + w["in0"])
    a, g = np.tanh(hidden @ w["tanh"]), _sigmoid(hidden @ w["gate"])
    share = _attention((a * g) @ w["weight"], doc, len(label))
    value = hidden @ w["out"]
    score = np.bincount(doc, share * value, len(label))
    error = (_sigmoid(score + w["out0"][0]) - label) / len(label)
    by_passage = error[doc] * share
    to_weight = by_passage * (value - score[doc])
    to_gated = to_weight[:, None] * w["weight"]
    to_a, to_g = to_gated * g * (1 - a**2), to_gated * a * g * (1 - g)
    to_hidden = (by_passage[:, None] * w["out"] + to_a @ w["tanh"].T + to_g @ w["gate"].T) * (1 - hidden**2)
    return {
        "in": x.T @ to_hidden, "in0": to_hidden.sum(0), "tanh": hidden.T @ to_a, "gate": hidden.T @ to_g,
        "weight": (a * g).T @ to_weight, "out": hidden.T @ by_passage, "out0": np.array([error.sum()]),
    }


def fit(features: np.ndarray, doc: np.ndarray, label: np.ndarray, seed: int = 1) -> Model:
    """Fits the network to documents 0 to n - 1 with labels 0 or 1; ``doc`` rises and names each passage's document."""
    rng = np.random.default_rng(seed)
    mean, spread = features.mean(0), features.std(0) + 1e-2
    x = ((features - mean) / spread).astype(np.float64)
    shapes = {"in": (FEATURES, HIDDEN), "in0": HIDDEN, "tanh": (HIDDEN, GATE), "gate": (HIDDEN, GATE), "weight": GATE, "out": HIDDEN, "out0": 1}
    w = {k: np.zeros(s) if k.endswith("0") else rng.normal(0, 1 / np.sqrt(np.atleast_1d(s)[0]), s) for k, s in shapes.items()}
    slow, fast, step = {k: np.zeros_like(v) for k, v in w.items()}, {k: np.zeros_like(v) for k, v in w.items()}, 0
    start = np.searchsorted(doc, np.arange(len(label) + 1))
    for epoch in range(EPOCHS):
        order = rng.permutation(len(label))
        for docs in (order[i : i + DOCS_IN_STEP] for i in range(0, len(order), DOCS_IN_STEP)):
            sizes = start[docs + 1] - start[docs]
            rows = np.repeat(start[docs] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            step += 1
            for k, g in _gradients(w, x[rows], np.repeat(np.arange(len(docs)), sizes), label[docs]).items():
                slow[k] += 0.1 * (g - slow[k])
                fast[k] += 0.01 * (g * g - fast[k])
                rate = RATE * (1 - epoch / EPOCHS)
                w[k] = w[k] * (1 - rate * DECAY) - rate * (slow[k] / (1 - 0.9**step)) / (np.sqrt(fast[k] / (1 - 0.99**step)) + 1e-8)
    return Model(mean, spread, w)


def _encoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for name, text, label in zip(batch["name"], batch["text"], batch["label"]):
            features = np.concatenate([f for f, _ in passages([text])])
            yield pd.DataFrame({"name": [name], "label": [label], "n": [len(features)], "features": [features.tobytes()]})


def learn_quality(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id", label: str = "quality", rows: int = LABELLED_ROWS, most_passages: int = LABELLED_PASSAGES) -> Model | None:
    """A model from documents labelled 1 (good) or 0, or None when one of the labels is missing.

    It uses at most ``rows`` labelled documents, chosen by a hash of their ids, and of those at
    most ``most_passages`` passages, of whole documents. Equal texts count once for each label.
    """
    known = labels.select(F.col(doc_id).alias("__id"), F.col(label).cast("int").alias("label")).where("__id is not null and label in (0, 1)")
    chosen = known.orderBy(F.xxhash64("__id"), "__id", "label").limit(rows)
    texts = docs.select(F.col(doc_id).alias("__id"), F.coalesce(F.col(text), F.lit("")).alias("text")).join(F.broadcast(chosen), "__id")
    named = with_package(texts).select(F.xxhash64("text", "label").alias("name"), "text", "label")
    encoded = staged(named.mapInPandas(_encoded, "name long, label int, n long, features binary").dropDuplicates(["name"]), "labelled-passages")
    so_far = F.sum("n").over(Window.orderBy("name"))
    fitting = encoded.select("name", "n").withColumn("n", so_far).where(F.col("n") <= most_passages).select("name")
    sample = encoded.join(F.broadcast(fitting), "name").orderBy("name").toPandas()
    if sample["label"].nunique() < 2:
        return None
    features = np.frombuffer(b"".join(sample["features"]), np.float32).reshape(-1, FEATURES)
    return fit(features, np.repeat(np.arange(len(sample)), sample["n"]), sample["label"].to_numpy(float))


def quality(model: Model | None, text: str = "text") -> Column:
    """The score of a text column, 0 to 1; null texts score as empty ones, and without a model all score 0.5."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(texts.tolist()), dtype="float64")

    return F.lit(0.5) if model is None else score(F.col(text))


def score_quality(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id", threshold: float = 0.3) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for each row of ``docs``, by a model learned from labels not held out.

    A row is held out by its id, for one id in five; such rows tell how well the model does on
    texts it hasn't seen. Rows without an id are scored too. Other columns are ignored.
    """
    model = learn_quality(docs, labels.where(~held_out(doc_id)), text, doc_id)
    scored = with_package(docs).select(F.col(doc_id).alias("doc_id"), held_out(doc_id).alias("held_out"), quality(model, text).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
