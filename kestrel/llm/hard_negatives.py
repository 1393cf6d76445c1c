"""Hard negatives for contrastive training: close vectors of another label.

Each anchor's nearest vectors of its own label are its positives. A positive opens a window of
scores somewhat below its own; the best vectors of other labels in the window are its negatives.

Blocks of vectors are scored first, and each keeps only pairs that can be among an anchor's results.
These pairs are then sorted in one shuffle by (anchor, falling score, id), so that one pass over a
partition, which holds a few open windows at a time, reads off the negatives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.components import stored
from kestrel.llm.vector_blocks import SCORE, against_all, best, inner_products, score_array, whole_vectors
from kestrel.llm.vector_search import finite

#: Components are rounded down to whole multiples of 1 / SCALE.
SCALE = 256
#: A negative scores between these percentages of its positive.
LOWEST, HIGHEST = 50, 95
PAIRS = f"anchor long, id long, score {SCORE}"


def _found(anchors: list, ids: list, scores: list) -> pa.Table:
    return pa.table({"anchor": pa.array(anchors, pa.int64()), "id": pa.array(ids, pa.int64()),
                     "score": score_array(scores)})


def _scored(asking: pa.Table, rows: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each asking row's place, the places of the rows of its length by id, and their scores."""
    wanted, offered = whole_vectors(asking["v"], SCALE), whole_vectors(rows["v"], SCALE)
    lengths = np.array([len(v) for v in offered], int)
    by_id = np.argsort(rows["id"].to_numpy(), kind="stable")
    for length in {len(v) for v in wanted}:
        places = by_id[lengths[by_id] == length]
        table = np.array([offered[i] for i in places], np.int64).reshape(-1, length)
        own = [i for i, v in enumerate(wanted) if len(v) == length]
        for start in range(0, len(own), 256):
            some = own[start:start + 256]
            for i, scores in zip(some, inner_products(np.stack([wanted[i] for i in some]), table)):
                yield i, places, scores


def _nearest(count: int):
    def nearest(asking: pa.Table, rows: pa.Table) -> pa.Table:
        anchors, ids, found = asking["id"].to_numpy(), rows["id"].to_numpy(), ([], [], [])
        for i, places, scores in _scored(asking, rows):
            top = best(scores, ids[places] != anchors[i], count)
            found[0].extend([anchors[i]] * len(top))
            found[1].extend(ids[places[top]])
            found[2].extend(scores[top])
        return _found(*found)
    return nearest


def _in_windows(count: int, lowest: int, highest: int):
    def in_windows(asking: pa.Table, rows: pa.Table) -> pa.Table:
        anchors, ids, found = asking["id"].to_numpy(), rows["id"].to_numpy(), ([], [], [])
        labels, own, bars = rows["label"].to_numpy(), asking["label"].to_numpy(), asking["bars"].to_pylist()
        for i, places, scores in _scored(asking, rows):
            other, kept = labels[places] != own[i], set()
            for bar in map(int, bars[i]):
                least, most = -(-lowest * bar // 100), highest * bar // 100
                kept.update(best(scores, other & (scores >= least) & (scores <= most), count).tolist())
            top = sorted(kept)
            found[0].extend([anchors[i]] * len(top))
            found[1].extend(ids[places[top]])
            found[2].extend(scores[top])
        return _found(*found)
    return in_windows


def read_off(pairs: Iterator[tuple], count: int, lowest: int, highest: int) -> Iterator[tuple]:
    """The negatives of each window, from pairs sorted by (anchor, -score, is a negative, id)."""
    anchor, windows = None, []
    for (owner, falling, negative, other), _ in pairs:
        score = -falling
        if owner != anchor:
            anchor, windows = owner, []
        if not negative:
            windows.append([other, score, 0])
            continue
        for window in windows:
            positive, bar, taken = window
            if taken < count and lowest * bar <= 100 * score <= highest * bar:
                window[2] += 1
                yield anchor, positive, taken + 1, other, bar, score


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   lowest: int = LOWEST, highest: int = HIGHEST, id_col: str = "vec_id",
                   vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """For every anchor and each of its positives, the best negatives in the positive's window.

    Scores are inner products of the vectors in whole steps of 1 / ``SCALE``; higher ones come first,
    ties go to the smaller id. Returns ``anchor_id``, ``positive_id``, ``rank`` from 1,
    ``negative_id``, ``positive_score`` and ``negative_score``. Rows whose label or vector is NULL, or
    whose vector is empty or holds a NULL or non-finite component, take no part; vectors of different
    length aren't compared. A positive without negatives has no row. Ids name one row each; other
    columns are ignored.
    """
    spark = vectors.sparkSession
    usable = vectors.where(finite(F.col(vector_col)) & F.col(label_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
        F.col(vector_col).cast("array<double>").alias("v"), F.coalesce(is_anchor, F.lit(False)).alias("asks"))
    anchors, usable = usable.where("asks").drop("asks"), usable.drop("asks")

    order = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    near = stored(against_all(anchors, usable, _nearest(positives), PAIRS, ["label"])
                  .withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives)
                  .drop("place"), "positives")
    bars = near.groupBy(F.col("anchor").alias("id")).agg(F.collect_set("score").alias("bars"))
    asking = stored(anchors.join(bars, "id"), "anchors")
    far = against_all(asking, usable, _in_windows(negatives, lowest, highest), PAIRS)

    keyed = near.withColumn("negative", F.lit(False)).union(far.withColumn("negative", F.lit(True))).rdd.map(
        lambda pair: ((pair.anchor, -int(pair.score), pair.negative, pair.id), None))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Anchors are often every so many ids; multiplying spreads them over the partitions.
    in_order = keyed.repartitionAndSortWithinPartitions(
        parts, lambda key: (key[0] * 0x9E3779B97F4A7C15 & 2**64 - 1) >> 32)

    def held(score: int) -> int:
        return max(-2**63, min(2**63 - 1, score))

    rows = in_order.mapPartitions(lambda pairs: (
        (*row[:4], held(row[4]), held(row[5])) for row in read_off(pairs, negatives, lowest, highest)))
    return spark.createDataFrame(rows, "anchor_id long, positive_id long, rank int, negative_id long, "
                                       "positive_score long, negative_score long")
