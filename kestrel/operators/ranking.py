"""Global ranks, tiles, running totals and top-k without a single-partition sort.

A window with ``orderBy`` and no ``partitionBy`` moves the whole table into one task. Here
the table is range-partitioned on the order keys instead (balanced by sampling), numbered
inside each partition, and the per-partition row counts (one small number per partition)
are turned into offsets. The numbered table is checkpointed to the shared checkpoint folder
first, so a retried task can never renumber rows differently from the counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import shared_root

_LOCAL_BITS = 33
_LOCAL_MASK = (1 << _LOCAL_BITS) - 1


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return int(partitions)
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def numbered(df: DataFrame, order: list[Column | str], name: str = "row_number",
             partitions: int | None = None) -> tuple[DataFrame, int]:
    """Add ``name`` = 1-based position of each row in the total order ``order``.

    Returns the numbered frame and the row count. Ties in ``order`` are numbered in an
    arbitrary but fixed way; pass a unique key last to make positions deterministic.
    """
    shared_root(df.sparkSession)  # makes sure checkpoints go to the shared folder
    order_cols = [_as_col(c) for c in order]
    n_parts = _partitions(df, partitions)
    tagged = (df.repartitionByRange(n_parts, *order_cols)
              .sortWithinPartitions(*order_cols)
              .withColumn("__mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    tagged = tagged.select(
        "*",
        F.shiftright("__mid", _LOCAL_BITS).cast("int").alias("__part"),
        F.col("__mid").bitwiseAND(F.lit(_LOCAL_MASK)).alias("__local"))
    counts = {r["__part"]: r["__n"] for r in
              tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n")).collect()}
    offsets, running = [], 0
    for part in range(max(counts) + 1 if counts else 0):
        offsets.append(running)
        running += counts.get(part, 0)
    if offsets:
        offset = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]),
                              F.col("__part") + F.lit(1))
    else:
        offset = F.lit(0).cast("bigint")
    result = tagged.withColumn(name, offset + F.col("__local") + F.lit(1)).drop(
        "__mid", "__part", "__local")
    return result, running


def tile_of(position: Column, total: int, tiles: int) -> Column:
    """Tile number (1..tiles) of a 1-based position among ``total`` ordered rows, as SQL
    ``ntile``: the first ``total mod tiles`` tiles hold one extra row."""
    q, r = divmod(int(total), int(tiles))
    big = q + 1
    head = r * big
    in_head = F.floor((position - F.lit(1)) / F.lit(big)) + F.lit(1)
    if q == 0:
        return in_head.cast("int")
    in_tail = F.lit(r) + F.floor((position - F.lit(head) - F.lit(1)) / F.lit(q)) + F.lit(1)
    return F.when(position <= F.lit(head), in_head).otherwise(in_tail).cast("int")


def global_ntile(df: DataFrame, order: list[Column | str], tiles: int, name: str = "tile",
                 partitions: int | None = None) -> DataFrame:
    """``ntile(tiles) over (order by order)`` computed without a single-partition window."""
    pos_name = f"__pos_{name}"
    ranked, total = numbered(df, order, pos_name, partitions)
    return ranked.withColumn(name, tile_of(F.col(pos_name), total, tiles)).drop(pos_name)


def global_dense_rank(df: DataFrame, value_col: str, ascending: bool = True,
                      name: str = "dense_rank", partitions: int | None = None) -> DataFrame:
    """``dense_rank() over (order by value_col)`` for the whole table.

    Distinct values are numbered (see :func:`numbered`) and joined back; Spark picks the
    join by their size.
    """
    values = df.select(value_col).where(F.col(value_col).isNotNull()).distinct()
    key = F.col(value_col).asc() if ascending else F.col(value_col).desc()
    ranks, _ = numbered(values, [key], name, partitions)
    ranks = ranks.withColumn(name, F.col(name).cast("int"))
    return df.join(ranks, on=value_col, how="left")


def running_totals(df: DataFrame, order: list[Column | str], sum_cols: list[str],
                   prefix: str = "before_", partitions: int | None = None) -> DataFrame:
    """For each row, the sums of ``sum_cols`` over all rows strictly before it in ``order``
    (``order`` must be a total order). Per-partition sums become offsets, as in
    :func:`numbered`."""
    pos_name = "__pos_rt"
    ranked, total_rows = numbered(df, order, pos_name, partitions)
    # Equal blocks of consecutive positions; the running sum inside a block is a window over
    # that block only, and the block sums (one per block) become offsets.
    n_blocks = _partitions(df, partitions)
    block = max(1, -(-total_rows // n_blocks))
    by_block = Window.partitionBy("__blk").orderBy(pos_name).rowsBetween(
        Window.unboundedPreceding, -1)
    ranked = ranked.withColumn("__blk", F.floor((F.col(pos_name) - 1) / F.lit(block)).cast("int"))
    for c in sum_cols:
        ranked = ranked.withColumn(f"__in_{c}", F.coalesce(F.sum(c).over(by_block), F.lit(0)))
    block_sums = (ranked.groupBy("__blk").agg(*[F.sum(c).alias(c) for c in sum_cols])
                  .orderBy("__blk").collect())
    offsets: dict[str, list] = {c: [] for c in sum_cols}
    acc = {c: 0 for c in sum_cols}
    max_blk = max((r["__blk"] for r in block_sums), default=-1)
    sums_by_blk = {r["__blk"]: r for r in block_sums}
    for blk in range(max_blk + 1):
        for c in sum_cols:
            offsets[c].append(acc[c])
            row = sums_by_blk.get(blk)
            acc[c] += (row[c] or 0) if row is not None else 0
    for c in sum_cols:
        arr = F.array(*[F.lit(v) for v in offsets[c]]) if offsets[c] else F.array(F.lit(0))
        ranked = ranked.withColumn(
            f"{prefix}{c}", F.element_at(arr, F.col("__blk") + F.lit(1)) + F.col(f"__in_{c}"))
        ranked = ranked.drop(f"__in_{c}")
    return ranked.drop(pos_name, "__blk")


def top_k(df: DataFrame, k: int, order: list[Column | str]) -> DataFrame:
    """The first ``k`` rows in ``order``; planned as a per-partition top-k and a merge of at
    most ``k`` rows per partition, not a full sort."""
    return df.orderBy(*[_as_col(c) for c in order]).limit(int(k))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column | str], k: int,
                    name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group, numbered 1..k in ``name``. Spark applies the
    limit inside each map task before the shuffle, so a hot group sends at most ``k`` rows
    per task."""
    w = Window.partitionBy(*group).orderBy(*[_as_col(c) for c in order])
    return (df.withColumn(name, F.row_number().over(w))
            .where(F.col(name) <= F.lit(int(k))))
