"""Movements through the shop against plain computations, and searches by wording."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import numpy as np
import pytest

from kestrel.functions.columns import written_floor
from kestrel.plans import browsing, clickstream as ck, forecast, trips
from kestrel.sources.tables import read_table
from tests.duck import duck_connection


@pytest.fixture(scope="module")
def log(spark, small_dir):
    return ck.prepared_raw(ck.read_behavior_log(spark, small_dir)).checkpoint()


def test_visitors_of_ranges(spark, small_dir):
    events = ck.prepare_events(ck.read_behavior_log(spark, small_dir)).where("date <> '2017-11-26'")
    users = defaultdict(set)
    for row in events.select("date", "user_id").distinct().collect():
        users[row.date].add(row.user_id)
    rows = browsing.visitors_of_ranges(browsing.visitor_sketches(events)).collect()
    assert len(rows) == 45
    for row in rows:
        days = [row.first_date + dt.timedelta(i) for i in range((row.last_date - row.first_date).days + 1)]
        assert row.approx_visitors == len(set().union(*(users[day] for day in days)))


def test_item_moves(log, small_dir):
    expected = duck_connection(small_dir).execute(browsing.ITEM_MOVES_SQL).fetchall()
    assert sorted(map(tuple, browsing.item_moves(log).collect())) == sorted(expected)


def test_flow_rank(spark):
    moves = [(0, 1, 3), (0, 2, 1), (1, 2, 2), (2, 0, 5), (3, 2, 1), (2, 4, 1)]
    items = spark.createDataFrame([(i,) for i in (*range(6), 0)], "item_id long")
    share = np.zeros((6, 6))
    for source, target, n in moves:
        share[target, source] = n / sum(m for s, _, m in moves if s == source)
    share[:, share.sum(axis=0) == 0] = 1 / 6
    expected = np.linalg.solve(np.eye(6) - 0.85 * share, np.full(6, 0.15 / 6))
    table = spark.createDataFrame(moves, "source long, target long, moves long")
    found = {r.item_id: r.flow_rank for r in browsing.flow_rank(items, table).collect()}
    assert found == pytest.approx(dict(enumerate(expected)), rel=1e-7)
    assert browsing.flow_rank(items.limit(0), table.limit(0)).count() == 0


def test_frequent_paths(log):
    bought = defaultdict(lambda: defaultdict(set))
    for row in log.where("behavior = 'buy' AND category_id IS NOT NULL").collect():
        bought[row.user_id][row.epoch].add(row.category_id)
    followers = Counter()
    for steps in bought.values():
        own, paths = [steps[epoch] for epoch in sorted(steps)], {()}
        for step in own:
            paths |= {(*path, category) for path in paths for category in step if len(path) < 4}
        followers.update(path for path in paths if len(path) > 1)
    found = {r.path: (r.length, r.buyers, r.support) for r in browsing.frequent_paths(log, 0.1).collect()}
    expected = {",".join(map(str, path)): (len(path), n, n / len(bought)) for path, n in followers.items()
                if n >= 2 and 10 * n >= len(bought)}
    assert {path: row for path, row in found.items() if row[0] <= 4} == expected and expected


def test_forecast_ignores_the_day_itself(spark, small_dir):
    day = dt.date(2017, 12, 3)
    events = ck.prepare_events(ck.read_behavior_log(spark, small_dir)).checkpoint()
    whole = {r.user_id: r for r in forecast.next_day_buyers(events, day).collect()}
    before = {r.user_id: r for r in forecast.next_day_buyers(events.where("date < '2017-12-03'"), day).collect()}
    buyers = {r.user_id for r in events.where("date = '2017-12-03' AND behavior = 'buy'").collect()}
    assert whole.keys() == before.keys()
    for user, row in whole.items():
        assert row.probability == pytest.approx(before[user].probability, abs=1e-9) and 0 <= row.probability <= 1
        assert row.bought == (user in buyers) and not before[user].bought


def test_pickup_hotspots(spark, small_dir):
    lines = read_table(spark, small_dir, "taxi_trip_lines")
    cells = Counter()
    for (line,) in lines.select("line").collect():
        fields = line.split(",")
        try:
            distance, fare, lon, lat = (float(fields[i]) for i in (5, 11, 6, 7))
        except (ValueError, IndexError):
            continue
        if len(fields) == 17 and distance and fare and lon and lat and np.isfinite([distance, fare]).all():
            if "_" not in line and fields[5].strip().lower()[-1] not in "df":
                cells[tuple(int(np.floor(round(1000 * float(fields[i]), 6))) for i in (6, 7))] += 1
    total, areas = sum(cells.values()), []
    busy = {cell for cell, n in cells.items() if n >= 0.002 * total}
    while busy:
        area = {busy.pop()}
        while near := {c for c in busy if any(max(abs(c[0] - a[0]), abs(c[1] - a[1])) <= 1 for a in area)}:
            area |= near
            busy -= near
        peak = min(area, key=lambda c: (-cells[c], c))
        areas.append((*peak, len(area), sum(cells[c] for c in area)))
    found = trips.pickup_hotspots(lines, 0.002).collect()
    assert sorted(tuple(r)[:4] for r in found) == sorted(areas) and max(a[2] for a in areas) > 1
    assert all(r.share == r.pickups / total for r in found)
    assert trips.pickup_hotspots(lines.limit(0)).count() == 0


def test_written_floor(spark):
    expected = {"40.72999999999999999999999": 4072, "-73.99": -7399, "-73.990000000000000000001": -7400, "+7": 700, ".5": 50,
                " 1.239 ": 123, "-0.001": -1, "-0.0": 0, "7.399e1": 7399, "5.": 500}
    table = spark.createDataFrame([(text,) for text in expected], "text string")
    assert {r[0]: r[1] for r in table.select("text", written_floor(table["text"], 2)).collect()} == expected
