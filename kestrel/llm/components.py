"""Connected components of links that are too many for one machine, stored steps and a test for ids."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.session import new_work_dir

#: Bits for each id of a quick test, and for all of them: 16 MB however many ids there are.
BITS_PER_ID = 16
MOST_BITS = 1 << 27


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the cluster's shared folder and read it back.

    This ends the lineage: a lost executor costs a re-read, not the work before this point.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def probably_in(ids: DataFrame, column: str) -> Column:
    """True where the long ``column`` holds one of ``ids``, and for a small share of other values.

    A join that needs few rows of a large table can leave most others where they are. ``ids`` has one
    column of the same type and is read twice.
    """
    bits = min(MOST_BITS, max(1 << 15, 1 << (BITS_PER_ID * ids.count()).bit_length()))

    def bit(name: str) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(bits))

    number = bit(ids.columns[0]) + 1  # such bitmaps count from 1
    maps = (ids.groupBy(F.bitmap_bucket_number(number).alias("part"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("bits")).collect())
    held = np.zeros((bits >> 15, 1 << 12), np.uint8)
    for row in maps:
        held[row["part"] - 1] = np.frombuffer(row["bits"], np.uint8)
    shared = ids.sparkSession.sparkContext.broadcast(held.ravel())

    @F.pandas_udf("boolean")
    def is_set(place: pd.Series) -> pd.Series:
        place = place.to_numpy()
        return pd.Series(shared.value[place >> 3] >> (place & 7).astype(np.uint8) & 1 == 1)

    return is_set(bit(column))


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: columns ``node`` and ``component``.

    ``links`` has the long columns ``a`` and ``b``; repeated links and links of a node to itself
    do no harm. Nodes without a link are not listed. In turn, every node ties its larger
    neighbours, then its smaller ones, to the smallest node it knows, until each component is a
    star around its smallest node. The number of rounds grows with the logarithm of its size.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .union(links.select("b", "b").distinct()))
        before = now
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("to"))
        outward = (both.where("b > a").join(smallest, "a").where("b <> to")
                   .select(F.col("b").alias("a"), F.col("to").alias("b")).distinct())
        smallest = outward.groupBy("a").agg(F.min("b").alias("to"))
        inward = outward.join(smallest, "a")
        links = stored(inward.where("b <> to").select(F.col("b").alias("a"), F.col("to").alias("b"))
                       .union(smallest).distinct(), "links")


def local_components(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest index that each of ``size`` items reaches by links within one task."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def block_pairs(members: DataFrame, group: list[str], rows: int, size: Column | None = None,
                most: int = 1) -> DataFrame:
    """Deal the members of each group out to pairs of blocks of about ``rows`` rows.

    With ``size``, the sizes of a block's rows also add up to about ``most`` at most.

    Every two members of a group meet in the task of one pair (``low``, ``high``); ``own`` is a
    member's block. A group that fits one block is one pair. ``members`` has the column ``id``.
    """
    blocks = F.ceil(F.count("*") / rows)
    if size is not None:
        blocks = F.greatest(blocks, F.ceil(F.sum(size) / most))
    sizes = members.groupBy(group).agg(blocks.cast("long").alias("blocks"))
    return (members.join(sizes, group)
            .withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")))
            .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
            .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
            .drop("blocks", "other")
            .repartition(*group, "low", "high"))  # else all pairs of a group share one task
