"""Scores between some vectors and all of them, block by block and without rounding.

Both sides are cut into blocks of a bounded number of rows, and each pair of blocks meets in a group
of its own. So neither the driver nor a task ever holds one whole side.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of either side in one block.
ASKING_ROWS = 2048
BLOCK_ROWS = 8192
#: Whole-number components beyond this count as this, so that scores fit ``SCORE``.
LARGEST = 2**55
#: The type of a score between blocks; a long could overflow.
SCORE = "decimal(38,0)"


def whole_vectors(column: pa.Array | pa.ChunkedArray, scale: int) -> list[np.ndarray]:
    """Vectors in whole steps of 1 / ``scale``, rounded down."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    ends = column.offsets.to_numpy()
    values = column.values.to_numpy(zero_copy_only=False).astype(np.float64)
    steps = np.clip(np.floor(scale * values), -LARGEST, LARGEST).astype(np.int64)
    return [steps[a:b] for a, b in zip(ends[:-1], ends[1:])]


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of two tables of whole numbers.

    Products that a double holds exactly are multiplied as doubles; only rows with larger
    components take the slow way over Python's integers.
    """
    if not len(left) or not len(right):
        return np.zeros((len(left), len(right)))
    safe = np.sqrt(2**53 / max(1, left.shape[1]))
    small_left, small_right = np.abs(left).max(axis=1) < safe, np.abs(right).max(axis=1) < safe
    quick = left[small_left].astype(float) @ right[small_right].astype(float).T
    if small_left.all() and small_right.all():
        return quick
    scores = np.empty((len(left), len(right)), object)
    scores[np.ix_(small_left, small_right)] = quick.astype(np.int64)
    exact_right = right.astype(object)
    scores[~small_left] = left[~small_left].astype(object) @ exact_right.T
    scores[np.ix_(small_left, ~small_right)] = left[small_left].astype(object) @ exact_right[~small_right].T
    return scores


def best(scores: np.ndarray, allowed: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest allowed scores, highest first, earlier places first at ties."""
    places = np.flatnonzero(allowed)
    if len(places) > count and scores.dtype != object:
        own = scores[places]
        places = places[own >= np.partition(own, len(own) - count)[len(own) - count]]
    return places[np.argsort(-scores[places], kind="stable")[:count]]


def score_array(scores: Sequence) -> pa.Array:
    return pa.array([Decimal(int(score)) for score in scores], pa.decimal128(38, 0))


def long_score(column: str):
    """A score as a long; one that no long holds becomes the nearest long."""
    bounds = [F.lit(Decimal(end)) for end in (-2**63, 2**63 - 1)]
    return F.greatest(F.least(F.col(column), bounds[1]), bounds[0]).cast("long")


def against_all(asking: DataFrame, rows: DataFrame, compare: Callable[[pa.Table, pa.Table], pa.Table],
                schema: str, group: Sequence[str] = ()) -> DataFrame:
    """Let every asking row meet every row with the same ``group`` columns.

    ``compare`` gets a block of each side. Both sides need the column ``id``. Shuffled are
    ``asking`` once for each block of ``rows`` and ``rows`` once for each block of ``asking``.
    """
    across = max(1, -(-asking.count() // ASKING_ROWS))
    down = max(1, -(-rows.count() // BLOCK_ROWS))

    def dealt(side: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int):
        return (side.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(own_blocks)))
                .withColumn(other, F.explode(F.expr(f"sequence(0L, {other_blocks - 1}L)")))
                .groupBy(*group, "across", "down"))

    return (dealt(asking, "across", across, "down", down)
            .cogroup(dealt(rows, "down", down, "across", across)).applyInArrow(compare, schema))
