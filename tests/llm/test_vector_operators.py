"""The vector operators against brute force, with odd vectors among them."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.llm import vector_duplicates
from kestrel.llm.components import local_components
from kestrel.llm.vector_duplicates import duplicate_vectors
from kestrel.llm.vector_search import TopScores, choose_pivots, nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, cell int"


@pytest.fixture(scope="module")
def plain():
    draw = np.random.default_rng(3)
    base = draw.normal(size=(400, 16)).astype("f4")
    near = (base[:60] + 0.05 * draw.normal(size=(60, 16))).astype("f4")
    return np.concatenate([base, near, base[:20], base[:20]])


@pytest.fixture(scope="module")
def vectors(spark, plain):
    rows = [(i, v.tolist(), i % 3, 0) for i, v in enumerate(plain)]
    odd = [None, [], [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, [1.0, 2.0]]
    rows += [(1000 + i, v, 1, 0) for i, v in enumerate(odd)] + [(1010, plain[0].tolist(), None, 0), (1011, [0.0] * 16, 1, 0)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_nearest_vectors(spark, plain, vectors):
    steps = np.concatenate([np.floor(1024 * plain.astype(float)), np.floor(1024 * plain[:1].astype(float)),
                            np.zeros((1, 16))]).astype(int)
    ids = np.array([*range(len(plain)), 1010, 1011])
    expected = set()
    for q in range(0, len(plain), 50):
        scores = steps @ steps[q]
        best = [i for i in np.lexsort((ids, -scores)) if i != q][:10]
        expected |= {(q, rank + 1, ids[i], scores[i]) for rank, i in enumerate(best)}
    asks = (F.col("vec_id") % 50 == 0) & (F.col("vec_id") < len(plain))
    assert {tuple(r) for r in nearest_vectors(vectors, asks).collect()} == expected
    assert nearest_vectors(vectors.limit(0), asks).count() == 0


def test_nearest_vectors_with_large_components(spark):
    vectors = [[1.0, 0.0], [3e6, 0.0], [4e6, 0.0], [3e9, 1.0], [3e9, 2.0], [9e12, 0.0], [1e13, 0.0], [-4e6, 0.0]]
    table = spark.createDataFrame([(i, v, 0, 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int, cell int")
    steps = np.floor(1024 * np.array(vectors)).astype(object)
    steps = np.array([[int(x) for x in v] for v in steps], object)
    for query in (0, 4):
        scores = steps @ steps[query]
        expected = [(i, max(-2**63, min(int(scores[i]), 2**63 - 1))) for i in sorted(range(8), key=lambda i: -scores[i]) if i != query]
        found = nearest_vectors(table, F.col("vec_id") == query).orderBy("rank").collect()
        assert [(r.vec_id, r.score) for r in found] == expected


def test_pivots_rule_candidates_out():
    centres = np.random.default_rng(1).normal(size=(20, 16)) * 4000
    points = (centres[np.arange(4000) % 20] + np.random.default_rng(2).normal(size=(4000, 16)) * 50).astype(int)
    top = TopScores(np.array([0]), points[:1], choose_pivots(points.astype(float), 32), 10)
    top.offer(np.arange(4000), points)
    assert top.evaluated < 2000


@pytest.mark.parametrize("cell_rows", [2000, 10])
def test_duplicate_vectors(plain, vectors, monkeypatch, cell_rows):
    """Also with many small cells, no link is lost."""
    monkeypatch.setattr(vector_duplicates, "CELL_ROWS", cell_rows)
    unit = plain.astype(float) / np.linalg.norm(plain.astype(float), axis=1, keepdims=True)
    label = np.arange(len(plain)) % 3
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    group = local_components(len(plain), *np.nonzero(linked))
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in duplicate_vectors(vectors).collect()}
    assert len(found) == len(plain) + 8
    for i in range(len(plain)):
        assert found[i] == (linked[i].sum(), group[i], group[i] == i)
    assert all(found[i] == (0, i, True) for i in found if i >= 1000)
    assert duplicate_vectors(vectors.limit(0)).count() == 0


def test_duplicate_vectors_in_several_blocks(spark, monkeypatch):
    """Links within and between blocks count once, also where the product is cut into tiles."""
    draw = np.random.default_rng(8)
    near = np.repeat(draw.normal(size=(30, 8)), 10, axis=0) + 0.12 * draw.normal(size=(300, 8))
    monkeypatch.setattr(vector_duplicates, "BLOCK_ROWS", 70)
    monkeypatch.setattr(vector_duplicates, "CELL_ROWS", 60)
    monkeypatch.setattr(vector_duplicates, "TILE", (8, 32))
    unit = near / np.linalg.norm(near, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.93
    np.fill_diagonal(linked, False)
    group = local_components(len(near), *np.nonzero(linked))
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(near)], "vec_id long, embedding array<double>, label int")
    found = {(r.vec_id, r.n_links, r.component_id) for r in duplicate_vectors(table).collect()}
    assert found == {(i, linked[i].sum(), group[i]) for i in range(len(near))}


def test_vectors_are_moved_once_for_each_block_of_their_label(spark, monkeypatch):
    """However many cells a vector visits."""
    moved = []
    pairs = vector_duplicates.block_pairs

    def counted(*args):
        dealt = pairs(*args)
        moved.append(dealt.count())
        return dealt

    monkeypatch.setattr(vector_duplicates, "block_pairs", counted)
    monkeypatch.setattr(vector_duplicates, "CELL_ROWS", 50)
    loose = np.random.default_rng(9).normal(size=(1500, 16))
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(loose)], "vec_id long, embedding array<double>, label int")
    duplicate_vectors(table).count()
    assert moved == [1500]
