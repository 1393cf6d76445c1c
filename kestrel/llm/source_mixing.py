"""Mixing sources to target shares of words by balanced sampling.

Each source gets a target number of words, so each of its documents is expected a certain number
of times. The whole part of that number is taken as it is. The fraction left becomes an inclusion
probability, and the cube method turns the probabilities into yes or no: three undecided
documents at a time move along the direction that changes neither the expected number of
documents nor that of words, until one of them is decided. What is left of each block, two
documents at most, goes into the next, smaller round. In the last round of a source, its last two
documents are rounded, and decided ones then change places while that brings the words taken nearer to
the target.
"""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.components import stored
from kestrel.sources.tables import read_table
from kestrel.operators.ranking import numbered

#: Weights of the sources in the order of their names, repeated.
WEIGHTS = (5, 2, 1)
#: No document is taken more often than this.
MOST_COPIES = 3
#: Undecided documents of a source that one task balances.
BLOCK_ROWS = 5000
_EDGE = 1e-9


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   most_copies: int = MOST_COPIES) -> DataFrame:
    """Words each source has and should give: ``source``, ``code``, ``source_size``, ``target``.

    ``sizes`` has ``source`` and ``size``. Sources are ordered by code point, NULL last. The
    targets share the size of the whole table by weight; none exceeds ``most_copies`` times its
    source, and the excess goes to the others by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    order = [F.col("source").isNull(), F.col("source")]
    totals = numbered(totals, order, "code")[0]
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.col("code") - 1) % len(weights) + 1).cast("int"))
    totals = stored(totals.withColumn("weight", weight.cast("double")), "sources")
    most = most_copies * F.col("source_size")
    whole, all_weights = totals.agg(F.sum("source_size"), F.sum("weight")).first()
    level = (whole or 0) / (all_weights or 1)
    while True:  # each round fixes the sources that the present level would overfill
        full = most < level * F.col("weight")
        fixed, free = totals.agg(F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("weight")))).first()
        raised = ((whole or 0) - (fixed or 0)) / free if free else level
        if raised <= level:
            break
        level = raised
    return totals.withColumn("target", F.least(most.cast("double"), F.lit(float(level)) * F.col("weight")))


def balance(sizes: list[int], chances: list[float], seed: int, finish: bool) -> list[float]:
    """Move inclusion probabilities to 0 or 1, keeping the expected count and total size.

    At most two stay undecided; with ``finish`` these are rounded so that the total size changes
    least.
    """
    draw = random.Random(seed)
    chances = list(chances)
    active: list[int] = []
    for i in range(len(sizes)):
        active.append(i)
        while len(active) == 3:
            _move(sizes, chances, active, draw)
    if finish:
        while active:
            if len(active) == 2 and sizes[active[0]] == sizes[active[1]]:
                _move(sizes, chances, active, draw)
                continue
            owed = sum(chances[i] * sizes[i] for i in active)
            picks = min(range(2 ** len(active)), key=lambda p: abs(owed - sum(
                sizes[i] for k, i in enumerate(active) if p >> k & 1)))
            for k, i in enumerate(active):
                chances[i] = float(picks >> k & 1)
            active = []
    return chances


def settle(sizes: np.ndarray, taken: np.ndarray, wanted: float) -> np.ndarray:
    """Take in one document, leave one out, or both at once, as long as ``wanted`` comes nearer."""
    taken = taken.copy()
    while True:
        gap = wanted - sizes[taken].sum()
        outside, inside = np.flatnonzero(~taken), np.flatnonzero(taken)
        outside = outside[np.argsort(sizes[outside], kind="stable")]
        # A size of 0 on either side stands for no document.
        new, old = np.concatenate([[0], sizes[outside], [np.inf]]), np.append(0, sizes[inside])
        after = np.clip(np.searchsorted(new, gap + old), 1, len(new) - 1)
        place = after - (np.abs(gap + old - new[after - 1]) <= np.abs(gap + old - new[after]))
        left = np.abs(gap + old - new[place])
        best = int(left.argmin())
        if left[best] >= abs(gap) - _EDGE:
            return taken
        if best:
            taken[inside[best - 1]] = False
        if place[best]:
            taken[outside[place[best] - 1]] = True


def _move(sizes: list[int], chances: list[float], active: list[int], draw: random.Random) -> None:
    """One step along the null space of the constraints; decides at least one of ``active``."""
    if len(active) == 3:
        a, b, c = (sizes[i] for i in active)
        way = (b - c, c - a, a - b) if a != b or b != c else (1, -1, 0)
    else:
        way = (1, -1)
    ahead = min((1 - chances[i] if w > 0 else chances[i]) / abs(w) for i, w in zip(active, way) if w)
    back = min((chances[i] if w > 0 else 1 - chances[i]) / abs(w) for i, w in zip(active, way) if w)
    step = ahead if draw.random() * (ahead + back) < back else -back
    for i, w in zip(active, way):
        chances[i] += step * w
        if chances[i] < _EDGE or chances[i] > 1 - _EDGE:
            chances[i] = float(round(chances[i]))
    active[:] = [i for i in active if 0 < chances[i] < 1]


def _decided(undecided: DataFrame, most_rows: int, seed: int) -> DataFrame:
    """Rounds of balancing until every ``chance`` is 0 or 1.

    The last round gets one block of each source again, so that it has short documents to settle with.
    """

    def balancer(finish: bool):
        def balanced(table: pa.Table) -> pa.Table:
            # Long documents first, so that those left for rounding are mostly short.
            table = table.sort_by([("size", "descending"), ("turn", "ascending"), ("id", "ascending")])
            sizes, before = table["size"].to_numpy(), table["chance"].to_numpy()
            chances, open_ = before.copy(), np.flatnonzero((before > 0) & (before < 1))
            chances[open_] = balance(sizes[open_].tolist(), before[open_].tolist(), table["turn"][0].as_py(), finish)
            if finish:
                chances = settle(sizes, chances > 0.5, float(sizes @ before)).astype(float)
            at = table.schema.get_field_index("chance")
            return table.set_column(at, "chance", pa.array(chances, pa.float64()))
        return balanced

    done: list[DataFrame] = []
    spare = None
    while True:
        last = most_rows <= BLOCK_ROWS
        blocks = F.lit(1) if last else F.ceil(F.col("rows") / BLOCK_ROWS)
        if last and spare is not None:
            undecided = undecided.union(spare)
        blocked = undecided.withColumn(
            "block", F.pmod(F.xxhash64("id", F.lit(seed + len(done))), blocks).cast("long"))
        moved = stored(blocked.groupBy("code", "block").applyInArrow(balancer(last), blocked.schema), "balanced")
        if last:
            return _union([*done, moved.drop("block")])
        settled = F.col("chance").isin(0, 1)
        if spare is None:
            spare = moved.where(settled & (F.col("block") == 0)).drop("block")
            settled_rest = moved.where(settled & (F.col("block") != 0))
        else:
            settled_rest = moved.where(settled)
        done.append(settled_rest.drop("block"))
        undecided = moved.where(~settled).drop("block")
        left = undecided.groupBy("code").agg(F.count("*").alias("rows"))
        most_rows = left.agg(F.max("rows")).first()[0] or 0
        undecided = undecided.drop("rows").join(left, "code").select(spare.columns)


def _union(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.union(part)
    return whole


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                most_copies: int = MOST_COPIES, seed: int = 1, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often each document goes into a mixture with the sources' target shares of words.

    Returns one row per input row: the id, ``size`` (words), ``source_size``, ``target``,
    ``copies`` (0 to ``most_copies``) and ``taken`` (``copies`` times ``size``). Documents without
    a word, NULL texts included, have size 0 and are not taken. A NULL source is a source. The
    choice depends on ids and sizes only, so reruns agree; other columns are ignored.
    """
    count = F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))
    sizes = stored(documents.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                                    count.cast("long").alias("size")), "sizes")
    targets = stored(source_targets(sizes, weights, most_copies), "targets")
    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    whole = F.floor(times + _EDGE)
    expected = (sizes.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
                .select("id", "size", "code", "rows", whole.alias("whole"),
                        F.when(F.col("size") > 0, F.greatest(times - whole, F.lit(0.0)))
                        .otherwise(0.0).alias("chance"),
                        F.xxhash64("id", F.lit(seed)).alias("turn")))
    open_rows = expected.where(f"chance > {_EDGE}")
    most_rows = targets.agg(F.max("rows")).first()[0] or 1
    chosen = _decided(open_rows, most_rows, seed).union(expected.where(f"chance <= {_EDGE}")
                                                        .withColumn("chance", F.lit(0.0)))
    copies = F.when(F.col("size") > 0, F.col("whole") + F.col("chance")).otherwise(0).cast("long")
    return (chosen.drop("rows").join(targets.select("code", "source_size", "target"), "code")
            .select(F.col("id").alias(id_col), "size", "source_size", "target",
                    copies.alias("copies"), (copies * F.col("size")).alias("taken")))


def source_mixture_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mixture with weights 5, 2 and 1 takes."""
    return mix_sources(read_table(spark, data_dir, "documents")).drop("copies")
