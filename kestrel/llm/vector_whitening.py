"""Whitening of embeddings with an exact covariance.

Components become whole numbers. Each dimension's numbers, shifted so that none is negative, are cut
into bits, and each bit's column is packed into words, 64 rows to a word. The ones that two such
columns share, weighted by both bits' values, add up to the exact sum of products of two dimensions.
The covariance is centred in whole numbers too, so only its eigenvectors are rounded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.components import stored
from kestrel.llm.vector_search import finite
from kestrel.sources.tables import read_table

#: A component c becomes floor(SCALE * c) + OFFSET.
SCALE, OFFSET = 64, 1_000_000
#: Steps beyond this count as this, so that they fit a long.
LARGEST = float(2**60)
#: Rows whose bits are counted at once.
PACKED_ROWS = 8192
#: Directions whose variance is below this share of the largest hold nothing but rounding.
LEAST_VARIANCE = 1e-12


def bit_planes(numbers: np.ndarray, bits: int) -> np.ndarray:
    """Bit p of every row of dimension j as words: an array of bits x dimensions x words."""
    rows = -(-len(numbers) // 64) * 64
    planes = np.zeros((bits, numbers.shape[1], rows), np.uint8)
    for p in range(bits):
        planes[p, :, :len(numbers)] = (numbers >> p & 1).T
    return np.packbits(planes, axis=2).view(np.uint64)


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _scatter(low: int, bits: int, length: int):
    """Counts of shared ones by the sum of both bits' places; dimension -1 stands for "all ones"."""
    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = np.zeros((2 * bits, length, length), np.int64)
        ones = np.zeros((bits, length), np.int64)
        for batch in batches:
            for start in range(0, len(batch), PACKED_ROWS):
                planes = bit_planes(_rows(batch.column(0).slice(start, PACKED_ROWS)) - low, bits)
                ones += np.bitwise_count(planes).sum(axis=2, dtype=np.int64)
                for i in range(length):
                    for p in range(bits):
                        shared[p:p + bits, i, i:] += np.bitwise_count(
                            planes[p, i] & planes[:, i:]).sum(axis=2, dtype=np.int64)
        place, left, right = np.nonzero(shared)
        yield pa.record_batch([pa.array(place), pa.array(left), pa.array(right), pa.array(shared[place, left, right])],
                              names=["place", "left", "right", "ones"])
        place, right = np.nonzero(ones)
        yield pa.record_batch([pa.array(place), pa.array(np.full(len(place), -1)), pa.array(right),
                               pa.array(ones[place, right])], names=["place", "left", "right", "ones"])
    return scatter


def exact_moments(fit: DataFrame, low: int, high: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sums and sums of products of ``x - low`` over a table of whole vectors, as Python integers."""
    bits = max(1, (high - low).bit_length())
    counted = (fit.select("x").mapInArrow(_scatter(low, bits, length), "place long, left long, right long, ones long")
               .groupBy("place", "left", "right").agg(F.sum("ones").alias("ones")).toArrow())
    place, left, right, ones = (counted[c].to_numpy() for c in ("place", "left", "right", "ones"))
    sums, products = np.zeros(length, object), np.zeros((length, length), object)
    for p in np.unique(place):
        alone, both = (place == p) & (left < 0), (place == p) & (left >= 0)
        sums[right[alone]] += ones[alone].astype(object) << int(p)
        products[left[both], right[both]] += ones[both].astype(object) << int(p)
    upper = np.triu_indices(length, 1)
    products.T[upper] = products[upper]
    return sums, products


class Whitening:
    """Directions of falling variance of a list of vectors, each scaled to variance 1."""

    def __init__(self, n: int, low: int, high: int, sums: np.ndarray, products: np.ndarray, count: int):
        centred = n * products - np.outer(sums, sums)
        covariance = (centred / (n * n)).astype(float)
        values, directions = np.linalg.eigh(covariance)
        values, directions = values[::-1][:count], directions[:, ::-1][:, :count]
        real = values > max(values[0], 0) * LEAST_VARIANCE
        self.values, self.directions = values[real], directions[:, real]
        heaviest = np.abs(self.directions).argmax(axis=0)
        self.directions = self.directions * np.sign(self.directions[heaviest, range(len(heaviest))])
        self.explained = self.values / covariance.trace() if len(self.values) else self.values
        self.n, self.low, self.sums = n, low, sums
        # Below this bound, the sum of squared deviations fits a long.
        self.quick = len(sums) * (n * (high - low + 1))**2 < 2**63

    def centred(self, x: np.ndarray) -> np.ndarray:
        """n * x less the sums: exact, as longs where those suffice."""
        kind = np.int64 if self.quick else object
        return self.n * (x.astype(kind) - self.low) - self.sums.astype(kind)

    def project(self, centred: np.ndarray) -> np.ndarray:
        return (centred / self.n).astype(float) @ self.directions / np.sqrt(self.values)


def _measured_error(fit: DataFrame, shared) -> float:
    """How far the covariance of the whitened vectors is from the identity."""
    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whitening = shared.value
        total = np.zeros((len(whitening.values),) * 2)
        for batch in batches:
            white = whitening.project(whitening.centred(_rows(batch.column(0))))
            total += white.T @ white
        left, right = np.indices(total.shape).reshape(2, -1)
        yield pa.record_batch([pa.array(left), pa.array(right), pa.array(total.ravel())], names=["left", "right", "sum"])

    found = (fit.select("x").mapInArrow(scatter, "left long, right long, sum double")
             .groupBy("left", "right").agg(F.sum("sum").alias("sum")).collect())
    return max((abs(r["sum"] / shared.value.n - (r.left == r.right)) for r in found), default=0.0)


def whitened_vectors(vectors: DataFrame, components: int = 16, id_col: str = "vec_id",
                     vector_col: str = "embedding") -> DataFrame:
    """Every vector in the first ``components`` whitened directions, one row for each.

    The covariance is over the distinct vectors. Columns: the id, ``component`` from 1 by falling
    variance, ``n`` (distinct vectors), ``deviation`` (exact sum over the dimensions of the squared
    ``n * x - sum``; NULL where no long holds it), ``whitened``, ``explained`` (the direction's share of
    the variance) and ``identity_error`` (the largest entry by which the covariance of the whitened
    distinct vectors differs from the identity). Vectors that are NULL, empty, hold a NULL or
    non-finite component, or don't have the most common length are left out, and so are directions
    without variance. Equal ids keep a row each; other columns are ignored.
    """
    spark = vectors.sparkSession
    steps = F.transform(vector_col, lambda c: F.floor(F.greatest(F.lit(-LARGEST), F.least(
        F.lit(LARGEST), SCALE * c.cast("double")))) + OFFSET)
    rows = vectors.where(finite(F.col(vector_col))).select(F.col(id_col).alias("id"), steps.alias("x"))
    fit = stored(rows.select("x").distinct(), "distinct_vectors")
    common = (fit.groupBy(F.size("x").alias("length"))
              .agg(F.count("*").alias("n"), F.min(F.array_min("x")).alias("low"), F.max(F.array_max("x")).alias("high"))
              .orderBy(F.desc("n"), F.desc("length")).first())
    schema = "id long, component int, n long, deviation long, whitened double, explained double"
    names = [F.col("id").alias(id_col), "component", "n", "deviation", "whitened", "explained"]
    if common is None:
        return spark.createDataFrame([], schema).select(*names, F.lit(0.0).alias("identity_error"))

    same = F.size("x") == common.length
    fit = fit.where(same)
    sums, products = exact_moments(fit, common.low, common.high, common.length)
    whitening = Whitening(common.n, common.low, common.high, sums, products, components)
    shared = spark.sparkContext.broadcast(whitening)  # as large as its directions
    error = _measured_error(fit, shared)

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        count = len(own.values)
        for batch in batches:
            centred = own.centred(_rows(batch.column(1)))
            white = own.project(centred)
            deviation = [d if d < 2**63 else None for d in (centred**2).sum(axis=1).tolist()]
            yield pa.record_batch([
                pa.array(np.repeat(batch.column(0).to_numpy(), count)),
                pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(batch))),
                pa.array(np.full(len(batch) * count, own.n)),
                pa.array([d for d in deviation for _ in range(count)], pa.int64()),
                pa.array(white.ravel()), pa.array(np.tile(own.explained, len(batch)))],
                names=["id", "component", "n", "deviation", "whitened", "explained"])

    return (rows.where(same).select(F.col("id").cast("long"), "x").mapInArrow(projected, schema)
            .select(*names, F.lit(error).alias("identity_error")))


def whitening_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings in their sixteen whitened directions of largest variance."""
    return whitened_vectors(read_table(spark, data_dir, "embeddings"))
