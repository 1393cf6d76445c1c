"""Near-duplicate vectors: cells by spherical k-means, then cosines within cells.

Cell centres are fitted on a bounded sample. Every vector lives in the cell of its nearest centre
and also visits each earlier cell whose border is within the angle of near-duplicates. Of two of these in
different cells, the one in the later cell thus always visits the other's, and no link is lost or found
twice. The vectors of a label are dealt out in large blocks, and cells are formed within a task, so a
vector is moved once for each block of its label and not for each cell.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.components import block_pairs, connected_components, local_components, stored
from kestrel.sources.tables import read_table
from kestrel.llm.vector_search import finite

#: Vectors to fit the centres on, passes of the fit, and the most centres there are.
CENTRE_SAMPLE = 20_000
PASSES = 10
MOST_CENTRES = 64
#: Vectors wanted in a cell.
CELL_ROWS = 2000
#: Vectors in a block, and bytes of their components as doubles.
BLOCK_ROWS = 1 << 16
BLOCK_BYTES = 32 << 20
#: Vectors of a cell, and those they meet, that are multiplied at once.
TILE = (1024, 4096)


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # squares stay in range
    return vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))


def spherical_centres(sample: np.ndarray, count: int) -> np.ndarray:
    """K-means on the unit sphere; a centre that loses all its vectors stays where it is."""
    sample = unit(sample)
    centres = sample[np.linspace(0, len(sample) - 1, min(count, len(sample))).astype(int)].copy()
    for _ in range(PASSES):
        nearest = np.concatenate([(part @ centres.T).argmax(axis=1)
                                  for part in np.array_split(sample, -(-len(sample) // 2000))])
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        moved = (sums**2).sum(axis=1) > 1e-12
        centres[moved] = unit(sums[moved])
    return centres


def cells_of(vectors: np.ndarray, centres: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """The cell that each unit vector lives in, and which earlier ones it visits (a column for each cell).

    The border of two cells is a plane through the origin. Vectors on both sides of it are at least as far
    apart as either is from it, so those of cosine ``least`` or more are within their angle of it.
    """
    near = vectors @ centres.T
    home = near.argmax(axis=1)
    apart = np.sqrt(np.maximum(0, 2 - 2 * centres @ centres.T))[home]
    above = near[np.arange(len(near)), home][:, None] - near
    reach = np.sin(np.arccos(least)) if least > 0 else 1
    return home, (above <= reach * apart + 1e-9) & (np.arange(len(centres)) < home[:, None])


def _linked(vectors: np.ndarray, living: np.ndarray, visiting: np.ndarray, least: float
            ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of cosine ``least`` or more of a cell's own vectors, and of these with visiting ones."""
    met = np.concatenate([living, visiting])
    for i in range(0, len(living), TILE[0]):
        rows = living[i:i + TILE[0]]
        for j in range(i, len(met), TILE[1]):
            columns = met[j:j + TILE[1]]
            left, right = np.nonzero(np.triu(vectors[rows] @ vectors[columns].T >= least, i - j + 1))
            yield rows[left], columns[right]


def _compared(least: float, shared: Broadcast):
    def compared(table: pa.Table) -> pa.Table:
        ids, own, copies = (table[c].to_numpy() for c in ("id", "own", "copies"))
        vectors = unit(table["v"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1).astype(float))
        # Lengths that the sample lacked have one cell.
        centres = shared.value.get(vectors.shape[1], vectors[:1])
        home, visits = cells_of(vectors, centres, least)
        crossing = table["low"][0].as_py() != table["high"][0].as_py()
        links = np.zeros(len(ids), np.int64)
        ties = [np.zeros((2, 0), np.int64)]
        for cell in range(len(centres)):
            for left, right in _linked(vectors, np.flatnonzero(home == cell), np.flatnonzero(visits[:, cell]), least):
                if crossing:  # pairs within a block are found where it meets itself
                    apart = own[left] != own[right]
                    left, right = left[apart], right[apart]
                if len(left):
                    np.add.at(links, left, copies[right])
                    np.add.at(links, right, copies[left])
                    # As many ties as connect what was found are enough.
                    some, place = np.unique(np.concatenate([left, right]), return_inverse=True)
                    root = local_components(len(some), *place.reshape(2, -1))
                    ties.append(np.stack([some, some[root]]))
        root = local_components(len(ids), *np.concatenate(ties, axis=1))
        linked = np.flatnonzero(links)
        return pa.table({"a": ids[linked], "b": ids[root[linked]], "links": links[linked]})
    return compared


def duplicate_vectors(vectors: DataFrame, least: float = 0.93, id_col: str = "vec_id",
                      vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Groups of vectors of one label that links of cosine ``least`` or more connect.

    Returns one row per input row: the id, ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id that links reach) and ``kept`` (whether that is its own id).
    Equal vectors are compared as one. A vector that is NULL, empty, all zero or holds a NULL or
    non-finite component, or has no label, is linked with nothing. Ids name one vector each; other
    columns are ignored.
    """
    comparable = finite(F.col(vector_col)) & F.exists(vector_col, lambda x: x != 0) & F.col(label_col).isNotNull()
    kind = dict(vectors.dtypes)[vector_col]
    kind = kind if kind == "array<float>" else "array<double>"
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                          F.when(comparable, F.col(vector_col).cast(kind)).alias("v"))
    distinct = stored(rows.where("v is not null").groupBy("label", "v")
                      .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
                      .select("id", "v", "label", "copies"), "vectors")
    count = distinct.count()
    sample = (distinct.orderBy(F.xxhash64("id"), "id").limit(CENTRE_SAMPLE).select("v").toArrow()["v"].to_pylist())
    centres = {}
    for length in {len(v) for v in sample}:
        some = np.array([v for v in sample if len(v) == length])
        centres[length] = spherical_centres(some, min(MOST_CENTRES, -(-count // CELL_ROWS)))

    shared = vectors.sparkSession.sparkContext.broadcast(centres)
    group = ["label", "length"]
    found = stored(block_pairs(distinct.withColumn("length", F.size("v")), group, BLOCK_ROWS,
                               8 * F.col("length"), BLOCK_BYTES)
                   .groupBy(*group, "low", "high")
                   .applyInArrow(_compared(least, shared), "a long, b long, links long"), "links")
    links = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("a", "b")).withColumnRenamed("node", "id")
    reached = (distinct.join(links, "id", "left").join(groups, "id", "left")
               .select("label", "v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "id").alias("component")))
    component = F.coalesce("component", "id")
    return (rows.join(reached, ["label", "v"], "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), (component == F.col("id")).alias("kept")))


def vector_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all vectors within their labels."""
    return duplicate_vectors(read_table(spark, data_dir, "embeddings"))
