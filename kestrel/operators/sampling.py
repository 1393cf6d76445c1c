"""Reproducible sampling and splitting.

``DataFrame.sample`` and ``randomSplit`` depend on how rows are partitioned, so a re-run or
a lost task can pick different rows. Every decision here is a seeded hash of the row's own
values instead, which gives the same rows on every run and after any repartitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.columns import unit_hash
from kestrel.session import shared_root

# Rows of one hash-prefix bucket that may be ordered in a single task when the cut of an
# exact-size sample falls inside it; larger buckets are split on further hash bits.
BOUNDARY_ROWS = 1 << 20
PREFIX_BITS = 16


def _key_cols(df: DataFrame, key_cols: list[str] | None) -> list[str]:
    return list(key_cols) if key_cols else list(df.columns)


def sample_exact(df: DataFrame, n: int, seed: int, key_cols: list[str] | None = None) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement, each row equally likely.

    Rows are ordered by a seeded 64-bit hash of their key columns and the first ``n`` are
    kept. No global sort is needed: rows are counted per hash prefix (a bounded table of at
    most 2^16 counts per level), whole prefixes below the cut are kept, and only the prefix
    holding the cut is ordered, after splitting it on further hash bits until it holds at
    most ``BOUNDARY_ROWS`` rows.
    """
    shared_root(df.sparkSession)  # makes sure checkpoints go to the shared folder
    keys = _key_cols(df, key_cols)
    hashed = df.withColumn("__h", F.xxhash64(F.lit(int(seed)), *[F.col(f"`{c}`") for c in keys]))
    unsigned_h = F.col("__h")
    kept_parts: list[DataFrame] = []
    need = int(n)
    # Rows in the current candidate range: hash prefix (of `bits` bits) equal to `prefix`.
    scope = hashed.checkpoint(eager=True)  # the input is computed once; all else reads this copy
    bits = 0
    while True:
        level_bits = min(64, bits + PREFIX_BITS)
        bucket = F.shiftright(unsigned_h, 64 - level_bits) if level_bits < 64 else unsigned_h
        counts = (scope.groupBy(bucket.alias("__b")).agg(F.count(F.lit(1)).alias("__n"))
                  .orderBy("__b").collect())
        total = sum(r["__n"] for r in counts)
        if need >= total:
            kept_parts.append(scope)
            break
        cumulative = 0
        cut_bucket, cut_size = None, 0
        for row in counts:
            if cumulative + row["__n"] >= need:
                cut_bucket, cut_size = row["__b"], row["__n"]
                break
            cumulative += row["__n"]
        if cumulative > 0:
            kept_parts.append(scope.where(bucket < F.lit(cut_bucket)))
        need -= cumulative
        scope = scope.where(bucket == F.lit(cut_bucket))
        bits = level_bits
        if cut_size <= BOUNDARY_ROWS or bits >= 64:
            order = [F.col("__h")] + [F.col(f"`{c}`").asc_nulls_first() for c in keys]
            kept_parts.append(scope.orderBy(*order).limit(need))
            break
    result = kept_parts[0]
    for part in kept_parts[1:]:
        result = result.unionByName(part)
    return result.drop("__h")


def sample_bernoulli(df: DataFrame, expected_rows: int, seed: int,
                     key_cols: list[str] | None = None, total: int | None = None) -> DataFrame:
    """Keep each row independently with probability ``min(1, expected_rows / rows)``,
    decided by the seed and the key columns only."""
    keys = _key_cols(df, key_cols)
    rows = df.count() if total is None else int(total)
    if rows == 0:
        return df
    p = min(1.0, float(expected_rows) / rows)
    return df.where(unit_hash(seed, *keys) < F.lit(p))


def split_train_test(df: DataFrame, seed: int, train_fraction: float = 0.5,
                     key_cols: list[str] | None = None, name: str = "split") -> DataFrame:
    """Label every row ``train`` or ``test`` independently, with probability
    ``train_fraction`` for train, from the seed and the row's own key values."""
    keys = _key_cols(df, key_cols)
    return df.withColumn(name, F.when(unit_hash(seed, *keys) < F.lit(float(train_fraction)),
                                      F.lit("train")).otherwise(F.lit("test")))
