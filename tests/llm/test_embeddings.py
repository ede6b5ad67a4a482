"""Hard negatives and whitening against plain Numpy versions, on vectors invented for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratingflow.llm import hard_negatives, whitening
from ratingflow.session import new_run_dir

NAN, INF = float("nan"), float("inf")
SCHEMA = "vec_id long, label int, vector array<float>, place string, own int"


def made_up(n: int, size: int, seed: int, groups: int = 4) -> list[tuple]:
    """Vectors around a few directions, with copies among them."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(groups, size))
    vectors = centres[rng.integers(0, groups, n)] + rng.normal(size=(n, size)) * rng.choice([0.1, 1.0], (n, 1))
    vectors[n // 2 : n // 2 + 20] = vectors[0]
    return [(i, int(rng.integers(0, 3)), v.tolist(), "x", 1) for i, v in enumerate(vectors)]


def plain_negatives(rows, anchors, positives=5, negatives=5, lowest=80):
    ids, labels = (np.array([r[k] for r in rows]) for k in (0, 1))
    x = np.floor(16 * np.array([r[2] for r in rows], np.float32).astype(float)).astype(int)
    out = set()
    for a in anchors:
        (at,) = np.flatnonzero(ids == a)
        scores = x @ x[at]
        order = np.lexsort((ids, -scores))
        for p in [i for i in order if labels[i] == labels[at] and i != at][:positives]:
            near = [i for i in order if labels[i] != labels[at] and lowest * scores[p] <= 100 * scores[i] <= 100 * scores[p]]
            out |= {(a, ids[p], k + 1, ids[i], scores[p], scores[i]) for k, i in enumerate(near[:negatives])}
    return out


@pytest.mark.parametrize("size, anchors", [(8, range(0, 300, 10)), (3, [5]), (2, range(300))])
def test_hard_negatives_equal_a_full_comparison(spark, size, anchors):
    rows = made_up(300, size, size)
    odd = [(900, None, [1.0] * size, "", 0), (901, 1, None, "", 0), (902, 1, [NAN] * size, "", 0), (903, 1, [INF] * size, "", 0), (904, 1, [None] * size, "", 0), (905, 1, [], "", 0), rows[7]]
    df = hard_negatives.quantised(spark.createDataFrame(rows + odd, SCHEMA).repartition(3), "vector", 16)
    found = hard_negatives.mine(df, new_run_dir(spark, "test-negatives"), df.where(F.col("vec_id").isin([*anchors, 900, 901])), clusters=5)
    assert {tuple(r) for r in found.collect()} == plain_negatives(rows, anchors)


def test_a_walk_ends_early_and_loses_nothing(monkeypatch):
    monkeypatch.setattr(hard_negatives, "STEP", 4)
    rng = np.random.default_rng(2)
    x = np.floor(100 * (rng.normal(size=(2000, 6)) + np.where(np.arange(2000)[:, None] < 50, 9, 0)))
    block = hard_negatives.Block(np.arange(2000), np.arange(2000) % 2, x)
    members = hard_negatives.Block(np.arange(20), np.arange(20) % 2, x[:20])
    seen = []
    monkeypatch.setattr(np, "rint", lambda scores: (seen.append(scores.size), np.round(scores))[1])
    slots, scores, ids = hard_negatives.walk(members, np.full((20, 1), -(2**62)), np.full((20, 1), 2**62), block, 3, True)
    for k in range(20):
        own = [(-int(x[j] @ x[k]), j) for j in range(2000) if j != k and j % 2 == k % 2]
        assert [(-int(s), j) for s, j in zip(scores[slots == k], ids[slots == k])] == sorted(own)[:3]
    assert sum(seen) < 20 * 2000 / 4


def test_no_anchors(spark):
    df = hard_negatives.quantised(spark.createDataFrame([], SCHEMA), "vector", 16)
    assert hard_negatives.mine(df, new_run_dir(spark, "test-negatives"), df).count() == 0


@pytest.mark.parametrize("seed", range(40))
def test_components_of_matrices_with_ties_and_gaps(seed):
    rng = np.random.default_rng(seed)
    size = int(rng.integers(1, 20))
    values = rng.integers(0, 4, size) + rng.choice([0, 1e-3, 1e-7], size) * rng.random(size)
    turned = np.linalg.qr(rng.normal(size=(size, size)))[0]
    matrix = (turned * values) @ turned.T
    found, axes = whitening.leading_components((matrix + matrix.T) / 2, 8)
    expected = np.sort(values)[::-1][:8]
    assert np.allclose(found, expected[expected > 1e-9]) and np.allclose(axes @ axes.T, np.eye(len(found)), atol=1e-6)
    assert np.allclose(matrix @ axes.T, axes.T * found, atol=1e-9)


def test_whitening_equals_a_plain_version(spark):
    rng = np.random.default_rng(4)
    x = rng.integers(-1000, 1000, (400, 6)) * np.array([5, 3, 2, 1, 1, 1]) + 10**6
    rows = [(i, 0, v.tolist(), "x", i) for i, v in enumerate(x)]
    odd = [(900, 1, None, "", 0), (901, 1, [], "", 0), (902, 1, [None] * 6, "", 0), (903, 1, [1], "", 0)]
    df = spark.createDataFrame(rows + odd, SCHEMA.replace("float", "long")).withColumnRenamed("place", "whitened").repartition(3)
    found = whitening.components_table(df, "vector", 4).collect()
    assert len(found) == 1600 and found[0].n == 400 and found[0].identity_error < 1e-9
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    mine = np.zeros((400, 4))
    for r in found:
        mine[r.row.vec_id, r.component - 1] = r.whitened
        assert r.deviation == int(((400 * x[r.row.vec_id] - x.sum(0)) ** 2).sum()) and r.row.whitened == "x"
        assert abs(r.explained - values[-r.component] / values.sum()) < 1e-9
    plain = ((x - x.mean(0)) @ vectors[:, ::-1][:, :4]) / np.sqrt(values[::-1][:4])
    assert np.allclose(np.abs(mine), np.abs(plain), atol=1e-8)


def test_vectors_that_cannot_be_whitened(spark):
    schema = "vec_id long, vector array<long>"
    for rows in ([], [(1, None)], [(1, [2, 3]), (2, [2, 3])]):
        df = whitening.components_table(spark.createDataFrame(rows, schema), "vector")
        assert df.count() == 0 and df.columns[0] == "row"
