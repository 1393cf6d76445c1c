"""Randomised checks of the distributed operators on data where one value or one row holds
at least a third of the table: ranks and tiles against Spark's own single-partition
windows, and the exact-size sample and train/test split against their definitions."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from kestrel.operators.ranking import global_dense_rank, global_ntile

# Row values: a hot value repeated for at least a third of the rows, plus random others.
tables = st.tuples(
    st.integers(min_value=-3, max_value=3),
    st.lists(st.integers(min_value=-20, max_value=20), min_size=1, max_size=60),
    st.integers(min_value=1, max_value=7),
    st.integers(min_value=1, max_value=5),
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(tables)
def test_ranks_and_tiles_match_plain_windows_with_a_hot_value(spark, table):
    hot, others, tiles, partitions = table
    values = [hot] * (len(others) // 2 + 1) + others
    rows = [(i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "id int, v int").repartition(partitions)

    got_rank = {r.id: r.rank for r in global_dense_rank(df, "v", ascending=False, name="rank",
                                                         partitions=partitions).collect()}
    plain = Window.orderBy(F.col("v").desc())
    want_rank = {r.id: r.rank for r in df.select("id", F.dense_rank().over(plain).alias("rank")).collect()}
    assert got_rank == want_rank

    order = [F.col("v").asc(), F.col("id").asc()]
    got_tile = {r.id: r.tile for r in global_ntile(df, order, tiles, partitions=partitions).collect()}
    want_tile = {r.id: r.tile for r in
                 df.select("id", F.ntile(tiles).over(Window.orderBy(*order)).alias("tile")).collect()}
    assert got_tile == want_tile


samples = st.tuples(
    st.lists(st.integers(min_value=0, max_value=30), min_size=0, max_size=80),
    st.integers(min_value=0, max_value=120),
    st.integers(min_value=0, max_value=1000),
    st.integers(min_value=1, max_value=6),
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(samples)
def test_exact_sample_size_membership_and_partition_independence(spark, case):
    from collections import Counter

    from kestrel.operators.sampling import sample_exact, split_train_test

    values, n, seed, partitions = case
    # Copies of one row make up at least a third of the table.
    values = values + [7] * (len(values) // 2 + 1)
    df = spark.createDataFrame([(v, v % 3) for v in values], "v int, w int")
    got = [tuple(r) for r in sample_exact(df, n, seed).collect()]
    assert len(got) == min(n, len(values))
    have = Counter((v, v % 3) for v in values)
    assert not Counter(got) - have
    again = [tuple(r) for r in sample_exact(df.repartition(partitions), n, seed).collect()]
    assert sorted(got) == sorted(again)

    split = split_train_test(df, seed).collect()
    assert len(split) == len(values)
    assert {r.split for r in split} <= {"train", "test"}
    same_row = {}
    for r in split:
        same_row.setdefault((r.v, r.w), set()).add(r.split)
    # Identical rows always land on the same side.
    assert all(len(sides) == 1 for sides in same_row.values())
