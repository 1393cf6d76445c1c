"""Generic operators on small hand-built tables, checked against brute force."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Window
from pyspark.sql import functions as F

from kestrel.functions.columns import epoch_to_wall_clock, strict_double
from kestrel.operators.nested import embed_children, group_references, nest_attributes
from kestrel.operators.profile import (
    distinct_rows,
    profile_describe,
    profile_duplicates,
    profile_nulls,
    value_counts,
)
from kestrel.operators.ranking import (
    global_dense_rank,
    global_ntile,
    numbered,
    running_totals,
    tile_of,
)
from kestrel.operators.sampling import sample_bernoulli, sample_exact, split_train_test


def test_strict_double_accepts_only_finite_decimals(spark):
    cases = [(" 2.1", 2.1), ("1d", None), ("nan", None), ("NaN", None), ("inf", None),
             ("abc", None), ("", None), ("-3e2", -300.0), (".5", 0.5), ("+4", 4.0),
             ("1e999", None), ("0", 0.0), ("-0.25 ", -0.25), (None, None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r[0] for r in df.select(strict_double("s")).collect()]
    assert got == [v for _, v in cases]


def test_epoch_to_wall_clock_uses_zone_rules(spark):
    df = spark.createDataFrame([(1511539200,), (1512316800,)], "epoch bigint")
    got = [str(r[0]) for r in df.select(epoch_to_wall_clock("epoch", "Asia/Shanghai")).collect()]
    assert got == ["2017-11-25 00:00:00", "2017-12-04 00:00:00"]
    utc = [str(r[0]) for r in df.select(epoch_to_wall_clock("epoch", "UTC")).collect()]
    assert utc == ["2017-11-24 16:00:00", "2017-12-03 16:00:00"]


def test_epoch_to_wall_clock_same_under_any_session_zone(spark):
    import datetime as dt
    from zoneinfo import ZoneInfo

    # Hours around the 2017 daylight-saving changes in New York, plus the Shanghai window.
    epochs = [1489302000 + 900 * i for i in range(-8, 9)] + [1509861600 + 900 * i for i in range(-8, 9)]
    epochs += [1511539200, 1512316800, 1]
    df = spark.createDataFrame([(e,) for e in epochs], "epoch bigint")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("America/New_York", "Asia/Shanghai", "UTC"):
            results = []
            for session_zone in ("UTC", "America/Los_Angeles"):
                spark.conf.set("spark.sql.session.timeZone", session_zone)
                results.append([str(r[0]) for r in df.select(epoch_to_wall_clock("epoch", zone)).collect()])
            expected = [dt.datetime.fromtimestamp(e, ZoneInfo(zone)).strftime("%Y-%m-%d %H:%M:%S")
                        for e in epochs]
            assert results[0] == expected
            assert results[1] == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_tile_of_matches_ntile_definition(spark):
    for total in (1, 2, 4, 5, 6, 13, 39):
        for tiles in (1, 3, 5, 7):
            q, r = divmod(total, tiles)
            expected = []
            for t in range(1, tiles + 1):
                expected += [t] * (q + 1 if t <= r else q)
            pos = spark.range(1, total + 1).select("id", tile_of(F.col("id"), total, tiles).alias("t"))
            assert [row.t for row in pos.orderBy("id").collect()] == expected


def _rows_with_ties(spark):
    # Values with heavy ties (one value holds most rows) and a unique key.
    data = [(f"u{i:03d}", 1 if i % 3 else (i % 7)) for i in range(60)]
    return spark.createDataFrame(data, "user_id string, v int")


def test_global_dense_rank_and_ntile_match_plain_windows(spark):
    df = _rows_with_ties(spark)
    ranked = global_dense_rank(df, "v", ascending=False, name="rk")
    tiled = global_ntile(ranked, ["rk", "user_id"], 5, name="tile")
    got = {r.user_id: (r.rk, r.tile) for r in tiled.collect()}
    w_rank = Window.orderBy(F.col("v").desc())
    ref = df.withColumn("rk", F.dense_rank().over(w_rank))
    ref = ref.withColumn("tile", F.ntile(5).over(Window.orderBy("rk", "user_id")))
    expected = {r.user_id: (r.rk, r.tile) for r in ref.collect()}
    assert got == expected


def test_numbered_is_a_total_order_and_survives_repartitioning(spark):
    df = spark.range(0, 500).select((F.col("id") * 7919 % 500).alias("k")).repartition(7)
    out, total = numbered(df, ["k"], "pos", partitions=5)
    rows = out.collect()
    assert total == 500
    assert sorted(r.pos for r in rows) == list(range(1, 501))
    assert all(r.pos == r.k + 1 for r in rows)


def test_running_totals_match_cumulative_sums(spark):
    data = [(i, (i * 37) % 11) for i in range(100)]
    df = spark.createDataFrame(data, "s int, neg int").repartition(3)
    out = running_totals(df, ["s"], ["neg"], prefix="below_", partitions=4)
    got = {r.s: r.below_neg for r in out.collect()}
    acc, expected = 0, {}
    for s, neg in data:
        expected[s] = acc
        acc += neg
    assert got == expected


def test_sample_exact_size_determinism_and_all_rows(spark):
    df = spark.range(0, 2000).select(F.col("id").alias("k"), (F.col("id") % 13).alias("g"))
    a = sorted(r.k for r in sample_exact(df, 150, seed=3).collect())
    b = sorted(r.k for r in sample_exact(df.repartition(11), 150, seed=3).collect())
    c = sorted(r.k for r in sample_exact(df, 150, seed=4).collect())
    assert len(a) == 150 and len(set(a)) == 150
    assert a == b
    assert a != c
    assert sample_exact(df, 5000, seed=3).count() == 2000


def test_sample_exact_splits_large_boundary_buckets(spark):
    import kestrel.operators.sampling as sampling
    old = sampling.BOUNDARY_ROWS
    sampling.BOUNDARY_ROWS = 8
    try:
        df = spark.range(0, 3000).select(F.col("id").alias("k"))
        got = sampling.sample_exact(df, 1234, seed=9).collect()
        assert len(got) == 1234 and len({r.k for r in got}) == 1234
    finally:
        sampling.BOUNDARY_ROWS = old


def test_bernoulli_and_split_laws(spark):
    ids = spark.range(0, 4000).select(F.concat(F.lit("d"), F.col("id")).alias("doc_id"))
    kept = sample_bernoulli(ids, 256, seed=1, key_cols=["doc_id"]).collect()
    n, p = 4000, 256 / 4000
    assert abs(len(kept) - n * p) <= 4 * math.sqrt(n * p * (1 - p))
    again = sample_bernoulli(ids.repartition(5), 256, seed=1, key_cols=["doc_id"]).collect()
    assert sorted(r.doc_id for r in kept) == sorted(r.doc_id for r in again)
    split = split_train_test(ids, seed=5).groupBy("split").count().collect()
    counts = {r.split: r["count"] for r in split}
    assert sum(counts.values()) == 4000
    assert abs(counts["train"] - 2000) <= 4 * math.sqrt(4000 * 0.25)


def test_profiles_on_odd_rows(spark):
    # Made-up rows with NULLs, empty strings, case and space variants and exact copies.
    rows = [(1, "pv", 5), (1, "pv", 5), (None, "", 0), (2, None, None), (3, " pv", 7), (3, "PV", 7)]
    df = spark.createDataFrame(rows, "user_id bigint, behavior string, epoch bigint")
    nulls = {r.column: (r.nulls, r.non_nulls) for r in profile_nulls(df).collect()}
    assert nulls == {"user_id": (1, 5), "behavior": (1, 5), "epoch": (1, 5)}
    counts = [tuple(r) for r in value_counts(df, "behavior").collect()]
    assert counts == [("pv", 2), ("", 1), (" pv", 1), ("PV", 1)]
    dup = profile_duplicates(df).collect()[0]
    assert (dup.rows, dup.distinct_rows, dup.surplus) == (6, 5, 1)
    assert distinct_rows(df).count() == 5
    desc = {r.column: r for r in profile_describe(df, ["epoch"]).collect()}
    ref = pd.Series([5, 5, 0, 7, 7], dtype=float)
    assert desc["epoch"]["count"] == 5
    assert math.isclose(desc["epoch"]["mean"], ref.mean())
    assert math.isclose(desc["epoch"]["stddev"], ref.std(ddof=1))
    assert (desc["epoch"]["min"], desc["epoch"]["max"]) == (0, 7)


def test_nested_shapes(spark):
    parents = spark.createDataFrame([(1, "A, the film"), (2, 'B "quoted"')], "movie_id bigint, title string")
    kids = spark.createDataFrame([(1, 9, 4.0, 5), (1, 3, None, 8), (1, 3, 2.0, 8), (7, 1, 1.0, 1)],
                                 "movie_id bigint, user_id bigint, rating double, rated_at bigint")
    out = {r.movie_id: r for r in embed_children(parents, kids, "movie_id", "ratings",
                                                  ["user_id", "rating", "rated_at"],
                                                  sort_by=["user_id", "rated_at", "rating"]).collect()}
    assert [tuple(x) for x in out[1].ratings] == [(3, None, 8), (3, 2.0, 8), (9, 4.0, 5)]
    assert out[2].ratings == []
    nested = nest_attributes(kids, "info", ["rating", "rated_at"]).first()
    assert set(nested.info.asDict()) == {"rating", "rated_at"}
    refs = {(r.movie_id,): r.users for r in group_references(kids, ["movie_id"], "user_id", "users").collect()}
    assert refs[(1,)] == [3, 9]


def test_exact_sample_reads_its_result_from_one_stored_copy(spark):
    numbers = spark.range(5_000).withColumn("twice", F.col("id") * 2)
    sample = sample_exact(numbers, 700, seed=3)
    plan = sample._jdf.queryExecution().optimizedPlan().toString()
    assert "Range (" not in plan
    assert sample.distinct().count() == sample.count() == 700
