"""Trip parsing, validation rules, rankings and fits on small hand-built lines."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from kestrel.plans import trips as tr
from kestrel.sources.delimited import parse_trip_lines

MED = "A" * 32
DRV = "B" * 32


# Trip lines below are made up for the tests, including the deliberately malformed ones.
def line(med=MED, drv=DRV, pickup="2013-01-05 18:10:00", secs="600", dist="2.0", pay="CRD",
         fare="10.0", surcharge="1.0", tip="2.0", tolls="0.0", total="13.5", extra=None):
    fields = [med, drv, pickup, "2013-01-05 18:20:00", secs, dist, "-73.9", "40.7", "-73.9",
              "40.7", pay, fare, surcharge, "0.5", tip, tolls, total]
    if extra is not None:
        fields = fields + extra if isinstance(extra, list) else fields[:extra]
    return ",".join(fields)


def lines_df(spark, lines):
    return spark.createDataFrame([(x,) for x in lines], "line string")


def test_parse_counts_fields_and_nulls_bad_values(spark):
    raw = [line(), line(extra=16), line(extra=["x"]), "", line(dist="abc"), line(dist="nan"),
           line(dist="1d"), line(dist=" 2.1"), line(pickup="2013-02-30 10:00:00"), line(dist="")]
    rows = parse_trip_lines(lines_df(spark, raw)).collect()
    assert [r.n_fields for r in rows] == [17, 16, 18, 1, 17, 17, 17, 17, 17, 17]
    assert rows[1].total_amount is None and rows[3].medallion == ""
    assert [r.trip_distance for r in rows[4:8]] == [None, None, None, 2.1]
    assert rows[8].pickup_datetime is None and rows[0].pickup_datetime is not None
    assert rows[9].trip_distance is None


def test_validation_rules_on_edge_values(spark):
    raw = {
        "ok": line(secs="600", dist="2", fare="10", tolls="3"),
        "neg_dist": line(dist="-1.5"),
        "zero_fare": line(fare="0"),
        "sixteen": line(extra=16),
        "secs_60": line(secs="60"),
        "secs_61": line(secs="61"),
        "secs_119": line(secs="119", tolls="3", dist="2", fare="10"),
        "secs_120": line(secs="120", tolls="3", dist="2", fare="10"),
        "secs_3600": line(secs="3600", tolls="3", dist="2", fare="10"),
        "secs_3601": line(secs="3601", tolls="3", dist="2", fare="10"),
        "tolls_299": line(tolls="2.99", dist="2", fare="10"),
    }
    names = list(raw)
    df = lines_df(spark, [raw[n] for n in names]).withColumn("name", F.lit(None))
    parsed = parse_trip_lines(lines_df(spark, [raw[n] for n in names]))
    flags = parsed.select(tr._rule(tr.is_basic()).alias("b"), tr._rule(tr.is_positive()).alias("p"),
                          tr._rule(tr.is_regression()).alias("r")).collect()
    got = {n: (f.b, f.p, f.r) for n, f in zip(names, flags)}
    assert got["ok"] == (True, True, True)
    assert got["neg_dist"] == (True, False, False)
    assert got["zero_fare"][0] is False
    assert got["sixteen"] == (False, False, False)
    assert got["secs_60"][1] is False and got["secs_61"][1] is True
    assert [got[k][2] for k in ("secs_119", "secs_120", "secs_3600", "secs_3601")] == [False, True, True, False]
    assert got["tolls_299"][2] is False
    assert df.count() == len(names)


def test_mean_and_pooled_rates(spark):
    # $10 in one minute and $10 in four minutes: mean rate 6.25, pooled rate 4.
    raw = [line(secs="60", total="10"), line(secs="240", total="10"),
           line(drv="C" * 32, secs="0", total="50")]
    trips = parse_trip_lines(lines_df(spark, raw))
    mean = {r.hack_license: r.mean_rate for r in tr.top_drivers_per_minute(trips).collect()}
    pooled = {r.hack_license: r.pooled_rate for r in tr.top_drivers_per_minute(trips, pooled=True).collect()}
    assert math.isclose(mean[DRV], 6.25) and mean["C" * 32] == 0.0
    assert math.isclose(pooled[DRV], 4.0) and pooled["C" * 32] == 0.0


def test_top_k_ties_break_on_key(spark):
    raw = [line(med=m, drv=d) for m, d in [("M2", "D1"), ("M2", "D2"), ("M1", "D1"), ("M1", "D3"), ("M3", "D1")]]
    got = [tuple(r) for r in tr.top_taxis_by_drivers(parse_trip_lines(lines_df(spark, raw)), k=2).collect()]
    assert got == [("M1", 2), ("M2", 2)]


def test_card_share_requires_both_payment_types(spark):
    raw = [line(pay="CRD"), line(pay="CSH"), line(pay="CRD"), line(pay="NOC"),
           line(pickup="2013-01-05 03:00:00", pay="CSH")]
    got = [tuple(r) for r in tr.card_share_by_hour(parse_trip_lines(lines_df(spark, raw))).collect()]
    assert got == [(18, 2, 1, 2 / 3)]


def test_ols_on_exact_line(spark):
    pts = spark.createDataFrame([(1.0, 3.0), (2.0, 5.0), (3.0, 7.0)], "trip_distance double, fare_amount double")
    r = tr.ols_simple(pts).collect()[0]
    assert math.isclose(r.slope, 2.0) and math.isclose(r.intercept, 1.0) and r.n == 3
    const = spark.createDataFrame([(1.0, 3.0), (1.0, 5.0)], "trip_distance double, fare_amount double")
    r = tr.ols_simple(const).collect()[0]
    assert r.slope is None and r.intercept is None


def _direct_history(rows, lr, iters, grow):
    """Descent computed directly over the rows at every step."""
    n = len(rows)
    d = len(rows[0][0])
    w, b, prev, out = [0.1] * d, 0.1, math.inf, []
    for i in range(iters):
        errs = [y - (sum(wj * xj for wj, xj in zip(w, x)) + b) for x, y in rows]
        cost = sum(e * e for e in errs)
        gw = [-(2 / n) * sum(x[j] * e for (x, _), e in zip(rows, errs)) for j in range(d)]
        gb = -(2 / n) * sum(errs)
        w = [wj - lr * g for wj, g in zip(w, gw)]
        b = b - lr * gb
        lr = lr / 2 if cost >= prev else lr * grow
        prev = cost
        out.append((i, *w, b, cost))
    return out


def test_descent_matches_direct_steps_and_cost_falls(spark):
    pts = spark.createDataFrame([(1.0, 3.0), (2.0, 5.0), (3.0, 7.0)], "trip_distance double, fare_amount double")
    hist = [tuple(r) for r in tr.gd_linear_simple(pts).orderBy("iteration").collect()]
    ref = _direct_history([((1.0,), 3.0), ((2.0,), 5.0), ((3.0,), 7.0)], 1e-4, 100, 1.0001)
    for got, exp in zip(hist, ref):
        assert got[0] == exp[0]
        for a, b in zip(got[1:], exp[1:]):
            assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    costs = [h[-1] for h in hist]
    assert all(later < earlier for earlier, later in zip(costs, costs[1:]))


def test_multi_descent_matches_direct_steps(spark):
    data = [(600.0, 2.0, 10.0, 0.5, 14.0), (1200.0, 5.5, 20.0, 1.0, 27.5), (300.0, 1.0, 6.0, 0.0, 7.5),
            (900.0, 3.0, 13.0, 0.5, 17.0)]
    df = spark.createDataFrame(data, "trip_time_in_secs double, trip_distance double, fare_amount double, "
                                     "surcharge double, total_amount double")
    hist = [tuple(r) for r in tr.gd_linear_multi(df, iters=30).orderBy("iteration").collect()]
    ref = _direct_history([((a, b, c, d), y) for a, b, c, d, y in data], 1e-4, 30, 1.01)
    for got, exp in zip(hist, ref):
        for a, b in zip(got[1:], exp[1:]):
            assert math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-9)


def test_multi_ols_matches_numpy_and_flags_collinear_features(spark):
    import numpy as np

    rng = np.random.default_rng(11)
    x = rng.uniform(1, 50, size=(60, 4))
    y = x @ np.array([0.01, 2.5, 1.1, 0.7]) + 3.0 + rng.normal(0, 0.5, size=60)
    rows = [tuple(float(v) for v in (*xi, yi)) for xi, yi in zip(x, y)]
    # A row with a NULL feature is skipped.
    rows.append((None, 1.0, 1.0, 1.0, 100.0))
    schema = ("trip_time_in_secs double, trip_distance double, fare_amount double, "
              "surcharge double, total_amount double")
    got = tr.ols_multi(spark.createDataFrame(rows, schema)).collect()[0]
    design = np.hstack([x, np.ones((60, 1))])
    coef, *_ = np.linalg.lstsq(design, y, rcond=None)
    fitted = [got.w_duration, got.w_distance, got.w_fare, got.w_surcharge, got.b]
    assert all(math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9) for a, b in zip(fitted, coef))
    resid = y - design @ coef
    assert got.n == 60
    assert math.isclose(got.r2, 1 - resid @ resid / ((y - y.mean()) @ (y - y.mean())), rel_tol=1e-9)

    # Surcharge always twice the distance: the features are collinear, so no unique fit.
    collinear = [(float(i), float(i % 7), float(i * 3 % 5), 2.0 * (i % 7), float(i)) for i in range(10)]
    got = tr.ols_multi(spark.createDataFrame(collinear, schema)).collect()[0]
    assert got.w_distance is None and got.b is None and got.n == 10


def test_scaled_descent_matches_direct_standardised_steps(spark):
    import numpy as np

    data = [(600.0, 2.0, 10.0, 0.5, 14.0), (1200.0, 5.5, 20.0, 1.0, 27.5), (300.0, 1.0, 6.0, 0.0, 7.5),
            (900.0, 3.0, 13.0, 0.5, 17.0), (1500.0, 7.0, 26.0, 1.0, 33.0), (450.0, 1.5, 8.0, 0.5, 10.5)]
    df = spark.createDataFrame(data, "trip_time_in_secs double, trip_distance double, fare_amount double, "
                                     "surcharge double, total_amount double")
    hist = [tuple(r) for r in tr.gd_linear_multi_scaled(df, iters=60).orderBy("iteration").collect()]
    x = np.array([r[:4] for r in data])
    y = np.array([r[4] for r in data])
    mean, sd = x.mean(axis=0), x.std(axis=0)
    z = (x - mean) / sd
    ref = _direct_history([(tuple(zi), yi) for zi, yi in zip(z, y)], 0.05, 60, 1.01)
    for got, exp in zip(hist, ref):
        w_z = np.array(exp[1:5])
        w = w_z / sd
        b = exp[5] - float(w @ mean)
        for a, e in zip(got[1:], [*w, b, exp[6]]):
            assert math.isclose(a, e, rel_tol=1e-6, abs_tol=1e-9)
    costs = [h[-1] for h in hist]
    assert costs[-1] < costs[0] / 10
