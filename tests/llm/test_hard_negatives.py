"""Hard negatives against brute force on small made-up vectors, odd rows included."""

import numpy as np
import pytest

from zonecast.llm import hard_negatives as H

SCHEMA = "vec_id long, embedding array<float>, label int, length string, positives int"


def brute_force(rows, anchors, positives, negatives, low, high):
    """The definition, row by row."""
    good = [(i, np.floor(256 * np.array(v, float)), y) for i, v, y, *_ in rows if None not in (i, v, y) and all(x is not None and np.isfinite(x) for x in v)]
    width, found = max(len(v) for _, v, _ in good), []
    good = [(i, np.pad(v, (0, width - len(v))).astype(int), y) for i, v, y in good]
    for a, q, label in [r for r in good if r[0] in anchors]:
        scored = sorted((-int(v @ q), i, y) for i, v, y in good)
        for p, positive, _ in [s for s in scored if s[2] == label and s[1] != a][:positives]:
            fits = [s for s in scored if s[2] != label and -low * p <= -100 * s[0] <= -high * p][:negatives]
            found += [(a, positive, rank, i, -p, -s) for rank, (s, i, _) in enumerate(fits, 1)]
    return sorted(found)


def found(spark, rows, anchors, **options):
    frame = spark.createDataFrame(rows, SCHEMA)
    return sorted(tuple(r) for r in H.hard_negatives(frame, frame.where(frame.vec_id.isin(anchors)), **options).collect())


@pytest.mark.parametrize("dimensions", [2, 3, 24])
def test_equals_brute_force_over_many_blocks(spark, monkeypatch, dimensions):
    monkeypatch.setattr(H, "LEAST_ROWS_IN_BLOCK", 300)
    monkeypatch.setattr(H, "ANCHORS_IN_BLOCK", 10)
    rng = np.random.default_rng(dimensions)
    centres = rng.normal(size=(6, dimensions))
    vectors = centres[rng.integers(0, 6, 1500)] + 0.3 * rng.normal(size=(1500, dimensions))
    vectors[::3] = vectors[0]
    rows = [(int(i), [float(np.float32(x)) for x in v], int(rng.integers(0, 4)), None, 1) for i, v in enumerate(vectors)]
    anchors = list(range(0, 1500, 60))
    assert found(spark, rows, anchors, positives=3, negatives=7) == brute_force(rows, anchors, 3, 7, 30, 90)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (0, [1.0, 0.5], 1, "x", 1), (1, [1.0, 0.5], 1, "x", 1), (2, [0.9], 1, None, None), (3, [0.5, 0.5], 2, "x", 1), (4, [0.5, 0.5], 2, "x", 1),
        (5, [], 2, "x", 1), (6, None, 2, "x", 1), (7, [0.6, None], 2, "x", 1), (8, [nan, 0.5], 2, "x", 1), (9, [inf, 0.5], 2, "x", 1),
        (10, [0.6, 0.4], None, "x", 1), (None, [0.6, 0.4], 2, "x", 1), (11, [-1.0, -0.5], 3, "x", 1), (12, [0.0, 0.0], 3, "x", 1), (13, [1000.0, 400.0], 3, "x", 1),
    ]
    anchors = [0, 2, 5, 6, 11, 12, 99]
    expected = brute_force(rows, anchors, 5, 10, 30, 90)
    assert expected and found(spark, rows, anchors) == expected


def test_empty_table_and_anchors(spark):
    assert found(spark, [], [1]) == []
    assert found(spark, [(1, [1.0], 1, None, None)], []) == []


def test_narrow_ranges_are_intersected():
    rng = np.random.default_rng(5)
    rows = rng.integers(-200, 200, (4000, 3)).astype(float)
    lengths = np.linalg.norm(rows, axis=1)
    bucket, q = H.Bucket(rows, lengths), rng.integers(-200, 200, (40, 3)).astype(float)
    least = np.quantile(q @ rows.T, 0.99, axis=1)
    a, row, score = bucket.reaching(q, np.linalg.norm(q, axis=1), least)
    expected = np.nonzero(q @ rows.T >= least[:, None])
    assert sorted(zip(a, row)) == sorted(zip(*expected)) and (score == (q @ rows.T)[a, row]).all()
    assert bucket.lists
