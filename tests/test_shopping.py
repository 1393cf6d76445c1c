"""The shopping analyses against plain loops over the same events, and raw line imports."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal, InvalidOperation

import pytest

from kestrel.operators import profile
from kestrel.plans import clickstream as ck
from kestrel.plans import corpus as cp
from kestrel.plans import shopping as sh
from kestrel.plans import trips as tr
from tests.duck import assert_same_rows, spark_rows


@pytest.fixture(scope="module")
def events(spark, small_dir):
    return ck.prepare_events(ck.read_behavior_log(spark, small_dir)).checkpoint()


@pytest.fixture(scope="module")
def by_user(events):
    users = defaultdict(list)
    for row in events.collect():
        users[row.user_id].append(row)
    return {user: sorted(rows, key=lambda r: r.ts) for user, rows in users.items()}


def test_sessions(events, by_user):
    expected = {}
    for user, rows in by_user.items():
        number, last = 0, None
        for row in rows:
            if last is None or row.ts - last > dt.timedelta(minutes=30):
                number += 1
                expected[user, number] = [row.ts, row.ts, 0, 0]
            visit = expected[user, number]
            visit[1] = last = row.ts
            visit[2] += 1
            visit[3] += row.behavior == "buy"
    found = {(r.user_id, r.session): [r.start_ts, r.end_ts, r.events, r.buy] for r in sh.sessions(events).collect()}
    assert found == expected


def test_more_tasks_share_a_larger_log(spark, small_dir, events, monkeypatch):
    log = ck.read_behavior_log(spark, small_dir)
    monkeypatch.setattr(profile, "ROWS_PER_TASK", log.count() // 9)
    distinct = profile.distinct_rows(log)
    assert distinct.rdd.getNumPartitions() >= 9
    assert sorted(map(repr, distinct.collect())) == sorted(map(repr, log.distinct().collect()))
    visits = sh.sessions_job(spark, small_dir)
    assert visits.rdd.getNumPartitions() >= 9
    assert set(visits.collect()) == set(sh.sessions(events).collect())


def test_retention(events, by_user):
    days = {user: {r.date for r in rows} for user, rows in by_user.items()}
    rows = sh.retention(events).collect()
    for row in rows:
        cohort = [d for d in days.values() if min(d) == row.cohort_date]
        active = sum(row.cohort_date + dt.timedelta(row.day) in d for d in cohort)
        assert (row.cohort_users, row.active_users) == (len(cohort), active)
        assert row.retention == active / len(cohort)
    assert sum(r.cohort_users for r in rows if r.day == 0) == len(days)
    assert all((dt.date(2017, 12, 3) - r.cohort_date).days >= r.day for r in rows)


def test_bought_together(events, by_user):
    baskets = [{r.item_id for r in rows if r.behavior == "buy" and r.item_id} for rows in by_user.values()]
    baskets = [b for b in baskets if b]
    pairs = {(a, b) for basket in baskets for a in basket for b in basket if a < b}
    found = sh.bought_together(events).collect()
    assert {(r.item_a, r.item_b) for r in found} == pairs
    for r in found[:50]:
        a, b = (sum(i in basket for basket in baskets) for i in (r.item_a, r.item_b))
        both = sum({r.item_a, r.item_b} <= basket for basket in baskets)
        assert (r.buyers_a, r.buyers_b, r.buyers_both) == (a, b, both)
        assert r.lift == pytest.approx(both * len(baskets) / (a * b))


def test_cart_abandonment(spark, small_dir, by_user):
    expected = defaultdict(lambda: [0, 0])
    for rows in by_user.values():
        for item in {r.item_id for r in rows if r.behavior == "cart" and r.item_id}:
            first = min(r.ts for r in rows if r.item_id == item and r.behavior == "cart")
            expected[item][0] += 1
            expected[item][1] += any(r.item_id == item and r.behavior == "buy" and r.ts >= first for r in rows)
    found = {r.item_id: [r.carted, r.bought] for r in sh.cart_abandonment_job(spark, small_dir).collect()}
    assert found == expected


def test_rfm_score_agrees_with_its_parts(spark, small_dir):
    rows = sh.rfm_score_job(spark, small_dir).collect()
    plain = {r.user_id: (r.r, r.r_score, r.f, r.f_score) for r in ck.rf_score_job(spark, small_dir).collect()}
    assert {r.user_id: (r.r, r.r_score, r.f, r.f_score) for r in rows} == plain
    order = sorted(rows, key=lambda r: (-r.m_cents, r.user_id))
    assert [r.m_score for r in order] == sorted((r.m_score for r in rows), reverse=True)
    assert all(r.score == r.r_score + r.f_score + r.m_score for r in rows)


def test_link_lines(spark):
    # Made-up lines with correct and broken quoting.
    good = {'"7","a ""b"", c"': ("7", 'a "b", c'), "8,x": ("8", "x"), '"9",': ("9", ""), '1,"a\nb"': ("1", "a\nb")}
    bad = ["", "7", "a,b,c", '"a","b', '"a"x,"b"', 'a"b,c', '"a","b" ', "a,b\"", None]
    lines = spark.createDataFrame([(line,) for line in [*good, *bad]], "line string")
    links, malformed = cp.parse_link_lines(lines)
    assert_same_rows(spark_rows(links), [tuple(v) for v in good.values()])
    assert [r.line for r in malformed.collect()] == bad


def test_route_cells_follow_the_written_decimals(spark, small_dir):
    expected = defaultdict(int)

    def number(text):
        try:
            return Decimal(text.strip()) if text.strip()[-1:].isdigit() else None
        except InvalidOperation:
            return None

    for row in spark.read.parquet(f"{small_dir}/taxi_trip_lines.parquet").collect():
        parts = row.line.split(",")
        if len(parts) != 17 or not number(parts[5]) or not number(parts[11]):
            continue
        places = [number(p) for p in parts[6:10]]
        if all(places) and all(abs(p) <= most for p, most in zip(places, (180, 90, 180, 90))):
            expected[tuple(int((100 * p).to_integral_value("ROUND_FLOOR")) for p in places)] += 1
    found = {(r.from_lon, r.from_lat, r.to_lon, r.to_lat): r.trips for r in tr.route_flows_job(spark, small_dir).collect()}
    assert found == expected


def test_long_classifier_history(spark, small_dir):
    rows = cp.court_logreg_long_job(spark, small_dir, iters=3).orderBy("step").collect()
    assert [r.step for r in rows] == [1, 2, 3]
    assert rows[0].loss == pytest.approx(rows[0].documents * 0.6931471805599453)
    assert all(r.cost == r.loss + r.penalty for r in rows)


def test_parts_of_visits_may_overlap(spark):
    # Made-up parts of one visit, as two batches of events give them; item b is carted in both.
    parts = spark.sql("""SELECT 'u' AS user_id, minute_0 + make_dt_interval(0, 0, a) AS start_ts,
        minute_0 + make_dt_interval(0, 0, b) AS end_ts, carted, size(carted) > 0 AS filled, false AS bought
        FROM VALUES (0, 50, array('a', 'b')), (10, 10, array('b')), (75, 75, array()) AS t(a, b, carted),
             (SELECT timestamp_ntz'2017-11-25 08:00:00' AS minute_0)""")
    found = [((r.end_ts - r.start_ts).seconds, r.cart_items) for r in sh.abandoned_visits(parts).collect()]
    assert found == [(75 * 60, 2)]
