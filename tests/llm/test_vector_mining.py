"""Whitening and hard negatives against brute force, with odd vectors among them."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.llm import vector_blocks
from kestrel.llm.hard_negatives import hard_negatives
from kestrel.llm.vector_blocks import best, inner_products
from kestrel.llm.vector_whitening import bit_planes, whitened_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, component string, id string"


@pytest.fixture(scope="module")
def plain():
    draw = np.random.default_rng(5)
    base = draw.normal(size=(300, 12)) @ np.diag(np.linspace(0.2, 3, 12))
    return np.concatenate([base, base[:40] + 0.1 * draw.normal(size=(40, 12)), base[:50], base[:50]]).astype("f4")


@pytest.fixture(scope="module")
def vectors(spark, plain):
    rows = [(i, v.tolist(), i % 3, "x", None) for i, v in enumerate(plain)]
    odd = [None, [], [None] + [1.0] * 11, [float("nan")] * 12, [float("-inf")] * 12, [1.0, 2.0]]
    rows += [(1000 + i, v, 1, None, "y") for i, v in enumerate(odd)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def mined(steps, ids, labels, anchors):
    """Hard negatives by sorting all scores of every anchor."""
    found = set()
    for a in anchors:
        scores = [int(s) for s in steps.astype(object) @ steps[a].astype(object)]
        order = sorted((i for i in range(len(ids)) if i != a), key=lambda i: (-scores[i], ids[i]))
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            inside = [i for i in order if labels[i] != labels[a]
                      and 50 * scores[p] <= 100 * scores[i] <= 95 * scores[p]]
            found |= {(ids[a], ids[p], r + 1, ids[i], scores[p], scores[i]) for r, i in enumerate(inside[:3])}
    return found


def test_hard_negatives(plain, vectors, monkeypatch):
    monkeypatch.setattr(vector_blocks, "BLOCK_ROWS", 90)
    monkeypatch.setattr(vector_blocks, "ASKING_ROWS", 7)
    steps = np.floor(256 * plain.astype(float)).astype(int)
    anchors = range(0, len(plain), 20)
    expected = mined(steps, range(len(plain)), [i % 3 for i in range(len(plain))], anchors)
    asks = (F.col("vec_id") % 20 == 0) & (F.col("vec_id") < len(plain))
    rows = [tuple(r) for r in hard_negatives(vectors, asks).collect()]
    assert set(rows) == expected and len(rows) == len(expected) > 100
    assert hard_negatives(vectors.limit(0), asks).count() == 0


def test_hard_negatives_with_ties_zeros_and_large_components(spark):
    vectors = [[2.0, 0.0]] * 4 + [[1.5, 1.0]] * 5 + [[0.0, 0.0]] * 3 + [[3e6, 4e6], [4e6, 3e6], [-1.0, 0.0], [2e6, 1e6]]
    labels = [0, 0, 1, 1, 1, 1, 0, 1, 1, 0, 1, 1, 0, 1, 1, 1]
    table = spark.createDataFrame([(i, v, k, None, None) for i, (v, k) in enumerate(zip(vectors, labels))], SCHEMA)
    steps = np.floor(256 * np.array(vectors)).astype(int)
    expected = mined(steps, range(len(labels)), labels, range(len(labels)))
    expected = {(*r[:4], *(min(2**63 - 1, s) for s in r[4:])) for r in expected}
    rows = [tuple(r) for r in hard_negatives(table, F.lit(True)).collect()]
    assert set(rows) == expected and len(rows) == len(expected)


def test_inner_products_are_exact():
    draw = np.random.default_rng(1)
    left, right = draw.integers(-2**9, 2**9, (6, 5)), draw.integers(-2**9, 2**9, (7, 5))
    left[2, 3], right[1, 3], right[4, 0] = 2**55, -2**55 + 1, 2**40 + 1
    expected = left.astype(object) @ right.T.astype(object)
    assert (inner_products(left, right) == expected).all()
    assert best(np.array([1.0, 5, 5, 2, 5]), np.array([1, 1, 0, 1, 1], bool), 2).tolist() == [1, 4]


def test_bit_planes_hold_every_bit():
    numbers = np.random.default_rng(2).integers(0, 2**9, (100, 3))
    planes = np.unpackbits(bit_planes(numbers, 9).view(np.uint8), axis=2)[:, :, :100]
    assert (sum(planes[p].T.astype(int) << p for p in range(9)) == numbers).all()


def test_whitened_vectors(plain, vectors):
    x = np.floor(64 * plain.astype(float)).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = (n * fit - sums) / n
    covariance = centred.T @ centred / n
    values = np.linalg.eigvalsh(covariance)[::-1]
    rows = whitened_vectors(vectors, 8).collect()
    assert len(rows) == 8 * len(plain)
    white = np.zeros((len(plain), 8))
    for r in rows:
        white[r.vec_id, r.component - 1] = r.whitened
        assert (r.n, r.deviation) == (n, int(((n * x[r.vec_id] - sums)**2).sum()))
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-9)
        assert r.identity_error < 1e-9
    directions = np.linalg.lstsq((n * x - sums) / n, white, rcond=None)[0]
    scaled = covariance @ directions
    assert np.allclose(scaled, directions * values[:8], rtol=1e-8, atol=1e-8 * values[0])
    once = white[np.unique(x, axis=0, return_index=True)[1]]
    assert np.allclose(once.T @ once / n, np.eye(8), atol=1e-9)


def test_whitening_of_odd_tables(spark, vectors):
    assert whitened_vectors(vectors.limit(0)).count() == 0
    assert whitened_vectors(vectors.where("vec_id = 1")).count() == 0  # one vector has no variance
    pairs = [(1, [1e12, 0.5]), (2, [-1e12, 0.25]), (3, [0.0, 4.0])]
    rows = whitened_vectors(spark.createDataFrame(pairs, "vec_id long, embedding array<double>")).collect()
    x = [[Fraction(int(64 * c // 1)) for c in v] for _, v in pairs]
    mean = [sum(c) / 3 for c in zip(*x)]
    first = {r.vec_id: r for r in rows if r.component == 1}
    assert first[1].deviation is None and first[3].n == 3
    assert float(x[0][0] - mean[0]) / np.sqrt(2 / 3 * 64e12**2) == pytest.approx(abs(first[1].whitened), rel=1e-6)
