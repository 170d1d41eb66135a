"""The quality classifier: its gradients, its encoding, and how well it does on made-up texts that it hasn't seen."""

import random

import numpy as np
import pytest

from zonecast.llm import quality_classifier as Q

SCHEMA = "doc_id long, text string, score string, held_out int"


def made_up(i: int, good: bool) -> str:
    """A made-up text of several passages, of which a bad text has one of junk."""
    rng = random.Random(i)
    words = ["".join(rng.choice("aeiou") + rng.choice("bdklmnrst") for _ in range(rng.randrange(1, 4))) for _ in range(rng.choice([40, 150, 400]))]
    if not good:
        at = rng.randrange(len(words) - 30)
        words[at : at + 30] = rng.choice([["spam"] * 30, [w + "$$#" for w in words[at : at + 30]], [w.upper() + "!!" for w in words[at : at + 30]]])
    return " ".join(words)


@pytest.fixture(scope="module")
def tables(spark):
    rows = [(i, made_up(i, i % 4 > 0), "x", 1) for i in range(900)]
    rows += [(1000, None, None, None), (1001, "", "x", 1), (None, "aeb", "x", 1), (0, made_up(0, False), "x", 1), (1002, "ab " * 400_000, "x", 1)]
    labels = [(i, int(i % 4 > 0)) for i in range(900)] + [(1000, None), (1001, None), (None, 1), (1003, 1)]
    return spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int")


def test_held_out_accuracy_and_odd_rows(tables):
    got = Q.score_quality(*tables).toPandas()
    unseen = got[got.held_out & (got.doc_id < 900)]
    assert len(got) == 905 and len(unseen) > 150 and got.score.between(0, 1).all()
    assert (unseen.predicted == (unseen.doc_id % 4 > 0)).mean() > 0.95
    for alike in ([1000, 1001], [0]):
        assert np.ptp(got[got.doc_id.isin(alike)].score) < 1e-6


def test_without_both_labels_all_score_alike(spark, tables):
    docs, labels = tables
    assert {r.score for r in Q.score_quality(docs, labels.where("quality = 1")).collect()} == {0.5}
    assert Q.score_quality(docs.limit(0), labels).count() == 0


def test_bounds_of_the_sample_hold(tables, monkeypatch):
    seen = {}
    monkeypatch.setattr(Q, "fit", lambda features, doc, label: seen.update(passages=len(features), docs=len(label)))
    Q.learn_quality(*tables, rows=200, most_passages=300)
    assert 250 < seen["passages"] <= 300 and seen["docs"] < 200


def test_encoding_of_a_text_does_not_depend_on_its_neighbours():
    texts = ["", made_up(1, True), "  ", "one", made_up(2, False) + " \n", "é\x00", ""]
    together, place = Q.encode(texts)
    for i, text in enumerate(texts):
        assert np.allclose(together[place == i], Q.encode([text])[0])
    assert sorted(set(place)) == list(range(len(texts)))
    words = sum(-(-max(1, len(t.split())) // Q.WORDS_IN_PASSAGE) for t in texts)
    assert len(place) == words


def test_gradients_equal_differences():
    rng = np.random.default_rng(0)
    shapes = {"in": (5, 4), "in0": 4, "tanh": (4, 3), "gate": (4, 3), "weight": 3, "out": 4, "out0": 1}
    w = {k: rng.normal(size=s) for k, s in shapes.items()}
    x, doc, label = rng.normal(size=(9, 5)), np.array([0, 0, 0, 1, 2, 2, 2, 2, 2]), np.array([1.0, 0.0, 1.0])

    def loss() -> float:
        weight, value = Q.Model(np.zeros(5), np.ones(5), w).parts(x)
        p = Q._sigmoid(np.bincount(doc, Q._attention(weight, doc, 3) * value) + w["out0"])
        return float(-np.mean(label * np.log(p) + (1 - label) * np.log(1 - p)))

    for name, gradient in Q._gradients(w, x, doc, label).items():
        for i in np.ndindex(w[name].shape):
            kept, ends = w[name][i], []
            for change in (1e-6, -1e-6):
                w[name][i] = kept + change
                ends.append(loss())
            w[name][i] = kept
            assert (ends[0] - ends[1]) / 2e-6 == pytest.approx(gradient[i], abs=1e-6)
