"""Clickstream preparation and reports on small hand-built logs, checked against brute
force in pandas."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd

from kestrel.plans import clickstream as ck

START = 1511539200  # 2017-11-25 00:00 in the shop's zone (UTC+8)
DAY = 86400


# Clickstream rows passed to this helper are made up for the tests, dirty values included.
def raw_log(spark, rows):
    return spark.createDataFrame(rows, "user_id bigint, item_id bigint, category_id bigint, "
                                       "behavior string, epoch bigint")


def test_window_bounds_duplicates_and_bad_epochs(spark):
    rows = [
        (1, 10, 100, "pv", START),              # exactly on the start: kept
        (1, 10, 100, "pv", START),              # exact copy: kept once
        (2, 11, 100, "buy", START + 9 * DAY),   # exactly on the end: dropped
        (3, None, None, "", START + 5),         # NULL ids and empty behaviour stay
        (4, 12, 101, "buy", 0),                 # non-positive epoch: dropped
        (5, 12, 101, "buy", None),              # missing epoch: dropped
        (6, 13, 101, " buy", START - 1),        # one second before the start: dropped
    ]
    events = ck.prepare_events(raw_log(spark, rows)).collect()
    got = sorted((e.user_id, e.item_id, e.behavior, str(e.ts), str(e.date), e.time) for e in events)
    assert got == [("1", "10", "pv", "2017-11-25 00:00:00", "2017-11-25", "00:00:00"),
                   ("3", None, "", "2017-11-25 00:00:05", "2017-11-25", "00:00:05")]
    converted = ck.normalize_time(raw_log(spark, rows)).count()
    assert converted == 5


def test_funnel_zero_denominators_and_weekdays(spark):
    rows = [(1, 10, 100, "pv", START + 2 * DAY), (1, 10, 100, "PV", START + 2 * DAY + 1),
            (2, 11, 100, "buy", START + 3 * DAY)]
    events = ck.prepare_events(raw_log(spark, rows))
    f = ck.conversion_funnel(events).collect()[0]
    assert (f.pv, f.fav, f.cart, f.buy) == (1, 0, 0, 1)
    assert f.view_to_interest == 0.0 and f.interest_to_buy is None and f.view_to_buy == 100.0
    # 2017-11-27 is a Monday (weekday 1); 2017-11-28 a Tuesday.
    days = {r.weekday: (r.pv, r.buy) for r in ck.behavior_by_weekday(events).collect()}
    assert days == {1: (1, 0), 2: (0, 1)}
    rate = ck.repeat_buyer_rate(events).collect()[0]
    assert (rate.repeat_buyers, rate.users, rate.repeat_rate) == (0, 2, 0.0)


def _brute_rf(pdf: pd.DataFrame, as_of: dt.date) -> dict:
    buys = pdf[pdf.behavior == "buy"]
    g = buys.groupby("user_id").agg(last=("date", "max"), f=("date", "size")).reset_index()
    g["r"] = [(as_of - d).days for d in g["last"]]
    g["r_rank"] = g["r"].rank(method="dense").astype(int)
    g["f_rank"] = g["f"].rank(method="dense", ascending=False).astype(int)
    out = {}
    n = len(g)
    for rank_col, score_col in (("r_rank", "r_score"), ("f_rank", "f_score")):
        order = g.sort_values([rank_col, "user_id"]).user_id.tolist()
        q, rem = divmod(n, 5)
        tiles = []
        for t in range(1, 6):
            tiles += [t] * (q + 1 if t <= rem else q)
        for uid, t in zip(order, tiles):
            out.setdefault(uid, {})[score_col] = 6 - t
    for row in g.itertuples():
        out[row.user_id].update(r=row.r, f=row.f, r_rank=row.r_rank, f_rank=row.f_rank)
    return out


def test_rf_score_matches_brute_force_with_ties(spark):
    rows = []
    for u in range(23):
        for k in range(1 + u % 4):
            rows.append((100 + u, 7, 70, "buy", START + (u % 6) * DAY + k))
        rows.append((100 + u, 8, 70, "pv", START + DAY))
    rows.append((999, 8, 70, "pv", START))  # a user who never buys
    events = ck.prepare_events(raw_log(spark, rows))
    got = {r.user_id: r for r in ck.rf_score(events).collect()}
    pdf = events.toPandas()
    ref = _brute_rf(pdf, dt.date(2017, 12, 4))
    assert set(got) == set(ref)
    for uid, exp in ref.items():
        row = got[uid]
        assert (row.r, row.r_rank, row.f, row.f_rank) == (exp["r"], exp["r_rank"], exp["f"], exp["f_rank"])
        assert (row.r_score, row.f_score, row.score) == (exp["r_score"], exp["f_score"],
                                                          exp["r_score"] + exp["f_score"])


def test_user_profile_for_non_buyer(spark):
    rows = [(1, 10, 100, "pv", START + 10), (1, 10, 100, "cart", START + 20)]
    prof = ck.user_profile(ck.prepare_events(raw_log(spark, rows))).collect()[0]
    assert (prof.events, prof.pv, prof.cart, prof.buy, prof.r, prof.f) == (2, 1, 1, 0, None, None)


def test_roc_auc_matches_pair_counting(spark):
    # Made-up scores with ties across classes.
    scores = [(0.1, 0), (0.4, 1), (0.4, 0), (0.35, 1), (0.8, 1), (0.1, 1), (0.05, 0), (0.8, 0)]
    df = spark.createDataFrame(scores, "probability double, label int")
    got = ck.roc_auc(df).collect()[0]
    pos = [s for s, y in scores if y == 1]
    neg = [s for s, y in scores if y == 0]
    wins = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    assert math.isclose(got.auc, wins / (len(pos) * len(neg)))
    assert (got.n_test, got.positives) == (8, 4)
    one_class = spark.createDataFrame([(0.3, 1), (0.2, 1)], "probability double, label int")
    assert ck.roc_auc(one_class).collect()[0].auc is None


def test_intent_model_gradient_vanishes(spark, small_dir):
    rows = ck.intent_training_rows(ck.prepare_events(ck.read_behavior_log(spark, small_dir)))
    predictions, model, _summary = ck.intent_logreg(rows)
    train = rows.where("split = 'train'").toPandas()
    x = train[["category_num", "hour"]].to_numpy(dtype=float)
    y = train["label"].to_numpy(dtype=float)
    z = x @ model.coefficients.toArray() + model.intercept
    p = 1 / (1 + pd.Series(-z).apply(math.exp).to_numpy())
    grad = [float(((y - p) * x[:, j]).mean()) for j in range(2)] + [float((y - p).mean())]
    scale = [float(abs(x[:, j]).mean()) for j in range(2)] + [1.0]
    assert all(abs(g) <= 1e-4 * s for g, s in zip(grad, scale))
    test_rows = rows.where("split = 'test'").count()
    assert predictions.count() == test_rows


def test_category_conversion_keeps_no_row_per_user_and_item(spark, capsys):
    # Made-up events: category a has a NULL item and one buyer of two items, b was never viewed.
    events = spark.createDataFrame([
        ("u", "i", "a", "pv"), ("u", "i", "a", "buy"), ("u", "j", "a", "buy"), ("v", None, "a", "pv"), ("v", "k", "b", "cart"),
        ("v", "k", None, "buy")], "user_id string, item_id string, category_id string, behavior string")
    found = ck.category_conversion(events)
    assert [tuple(r) for r in found.collect()] == [("a", 2, 0, 0, 2, 1, 2, 1.0), ("b", 0, 0, 1, 0, 0, 1, None)]
    found.explain()
    assert "Expand" not in capsys.readouterr().out  # two distinct counts at once would double every row
