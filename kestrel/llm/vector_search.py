"""Exact nearest vectors by inner product, with most candidates ruled out by pivots.

For a few pivot vectors, every candidate's distances are worked out once. By the triangle
inequality, the largest difference between a query's and a candidate's distance to the same pivot
is a lower bound on how far apart the two are, and so an upper bound on their inner product. A
query's candidates are evaluated in the order of that bound, until the bound falls below the k-th
best score found.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.vector_blocks import SCORE, against_all, inner_products, long_score, score_array, whole_vectors
from kestrel.sources.tables import read_table

#: Pivots, chosen far from each other among this many sampled vectors.
PIVOTS = 32
PIVOT_SAMPLE = 2000
#: Components are rounded down to whole multiples of 1 / SCALE.
SCALE = 1024


def finite(vector: Column) -> Column:
    """Whether a vector is there, has components, and all of them are finite numbers."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: F.coalesce(
        F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x)), F.lit(False))


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.stack([np.sqrt(((vectors - p)**2).sum(axis=1)) for p in pivots])


def choose_pivots(sample: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Vectors of a sample, each the farthest from those chosen before."""
    chosen = [0]
    nearest = np.full(len(sample), np.inf)
    while len(chosen) < min(count, len(sample)):
        nearest = np.minimum(nearest, ((sample - sample[chosen[-1]])**2).sum(axis=1))
        chosen.append(int(nearest.argmax()))
    return sample[chosen]


class TopScores:
    """The best scores so far of a block of queries of one length."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray, k: int):
        self.ids, self.vectors, self.pivots, self.k = ids, vectors, pivots, k
        self.real = vectors.astype(float)
        self.to_pivots = _distances(self.real, pivots)
        self.squares = (self.real**2).sum(axis=1)
        self.best = [(np.zeros(0), np.zeros(0, np.int64)) for _ in ids]
        self.evaluated = 0

    def offer(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Let a batch of candidates compete."""
        real = vectors.astype(float)
        to_pivots, squares = _distances(real, self.pivots), (real**2).sum(axis=1)
        exact = squares.max(initial=0) * self.squares.max(initial=0) < 2.0**104  # in doubles
        for q, own in enumerate(self.ids):
            apart = np.abs(to_pivots - self.to_pivots[:, q:q + 1]).max(axis=0)
            bound = (self.squares[q] + squares - apart**2) / 2
            bound += 1e-9 * (self.squares[q] + squares) + 1  # rounding never rules one out
            bound[ids == own] = -np.inf
            order = np.argsort(-bound)
            scores, names = self.best[q]
            for start in range(0, len(order), 64):
                some = order[start:start + 64]
                some = some[bound[some] > -np.inf]
                if not len(some) or len(scores) >= self.k and bound[some[0]] < scores[-1]:
                    break
                self.evaluated += len(some)
                new = real[some] @ self.real[q] if exact else inner_products(vectors[some], self.vectors[q:q + 1])[:, 0]
                scores, names = np.concatenate([scores, new]), np.concatenate([names, ids[some]])
                by_name = np.argsort(names, kind="stable")
                top = by_name[np.argsort(-scores[by_name], kind="stable")[:self.k]]
                scores, names = scores[top], names[top]
            self.best[q] = scores, names


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """The ``k`` candidates with the highest inner product for each query.

    Queries are the rows where ``is_query`` holds; candidates are all rows with another id.
    Returns ``query_id``, ``rank`` from 1, the candidate's id and ``score``; ties go to the
    smaller id. Ranks go by exact scores; one that no long holds is returned as the nearest long.
    Components beyond 2**45 count as that.
    Vectors that are NULL, empty or hold a NULL or non-finite component take no part; vectors of
    different length are not compared. Rows with equal ids count as rows of their own, except that a
    query never meets its own id. Other columns are ignored.
    """
    usable = vectors.where(finite(F.col(vector_col))).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"),
        is_query.alias("asks"))
    sample = usable.orderBy(F.xxhash64("id"), "id").limit(PIVOT_SAMPLE).select("v").toArrow()
    pivots: dict[int, np.ndarray] = {}
    sampled = whole_vectors(sample["v"], SCALE) if sample.num_rows else []
    for length in {len(v) for v in sampled}:
        pivots[length] = choose_pivots(np.stack([v for v in sampled if len(v) == length]).astype(float))

    found = against_all(usable.where("asks").select("id", "v"), usable.select("id", "v"), _searcher(pivots, k),
                        f"query_id long, vec_id long, score {SCORE}")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("vec_id").alias(id_col), long_score("score").alias("score")))


def _searcher(pivots: dict[int, np.ndarray], k: int):
    def search(asking: pa.Table, rows: pa.Table) -> pa.Table:
        asked, offered = whole_vectors(asking["v"], SCALE), whole_vectors(rows["v"], SCALE)
        asked_lengths, lengths = (np.array([len(v) for v in side], int) for side in (asked, offered))
        queries, names, scores = [], [], []
        for length in set(asked_lengths.tolist()) & set(lengths.tolist()):
            own, at = np.flatnonzero(asked_lengths == length), np.flatnonzero(lengths == length)
            top = TopScores(asking["id"].to_numpy()[own], np.stack([asked[i] for i in own]),
                            pivots.get(length, np.zeros((1, length))), k)
            top.offer(rows["id"].to_numpy()[at], np.stack([offered[i] for i in at]))
            for query, (found, ids) in zip(top.ids, top.best):
                queries.extend([query] * len(ids))
                names.extend(ids)
                scores.extend(found)
        return pa.table({"query_id": pa.array(queries, pa.int64()), "vec_id": pa.array(names, pa.int64()),
                         "score": score_array(scores)})
    return search


def vector_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches among all vectors for every hundredth one."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
