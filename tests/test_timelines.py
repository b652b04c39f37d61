"""Sweeps, route sets and change feeds against plain Python over made-up trips and against SQL over the tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import numpy as np
import pytest

from tests.oracle import assert_same, duck
from triplake.operators.changes import apply_changes, change_feed
from triplake.operators.route_sets import monthly_route_sketches, route_changes
from triplake.operators.timelines import next_pickup_after_dropoff, trips_under_way
from triplake.plans import timelines

START = dt.datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def trips():
    """Trips of minutes to days, many starting or ending at the same moment, over few zones."""
    rng = np.random.default_rng(3)
    rows = []
    for _ in range(400):
        pickup = START + dt.timedelta(minutes=5 * int(rng.integers(0, 900)))
        lasts = int(rng.choice([-5, 0, 5, 10, 60, 3000]))
        rows.append((int(rng.choice([1, 1, 1, 2, 3])), int(rng.choice([1, 2, 4])), pickup, pickup + dt.timedelta(minutes=lasts)))
    return [*rows, *rows[:50], (1, 1, None, START), (5, 1, START, None)]


def table(spark, trips):
    return spark.createDataFrame(trips, "PULocationID long, DOLocationID long, lpep_pickup_datetime timestamp, lpep_dropoff_datetime timestamp").repartition(3)


def forward(trips):
    return [t for t in trips if t[2] and t[3] and t[3] > t[2]]


def test_peaks_equal_a_count_at_every_pickup(spark, trips):
    got = {r.PULocationID: (r.peak_trips, r.peak_start) for r in trips_under_way(table(spark, trips)).collect()}
    want = {}
    for zone in (1, 2, 3):
        own = [t for t in forward(trips) if t[0] == zone]
        counts = {t[2]: sum(o[2] <= t[2] < o[3] for o in own) for t in own}
        best = max(counts.values())
        want[zone] = (best, min(at for at, n in counts.items() if n == best))
    assert got == want


def test_next_pickups_equal_a_search(spark, trips):
    got = Counter(tuple(r) for r in next_pickup_after_dropoff(table(spark, trips)).collect())
    want = Counter()
    for _, zone, _, end in forward(trips):
        after = min((t[2] for t in forward(trips) if t[0] == zone and t[2] >= end), default=None)
        want[(zone, end, after, after and round((after - end).total_seconds() / 60, 2))] += 1
    assert got == want


@pytest.mark.parametrize("job, sql", [
    (timelines.trips_under_way, timelines.TRIPS_UNDER_WAY_SQL), (timelines.next_pickup_after_dropoff, timelines.NEXT_PICKUP_AFTER_DROPOFF_SQL),
])
def test_sweeps_equal_sql(spark, sf0001, job, sql):
    assert assert_same(job(spark, sf0001), duck(sf0001), sql) > 0


def test_route_changes_are_close_to_exact_sets(spark):
    rng = np.random.default_rng(4)
    used = {m: {tuple(map(int, r)) for r in rng.integers(0, 60 + 20 * m, (3000, 2))} for m in (1, 2, 4)}
    rows = [(2024, m, *r) for m, routes in used.items() for r in routes for _ in range(2)] + [(2025, 1, 1, 2), (None, None, 1, 1)]
    refined = spark.createDataFrame(rows, "trip_year int, trip_month int, PULocationID long, DOLocationID long")
    got = {(r.trip_year, r.trip_month): r for r in route_changes(monthly_route_sketches(refined)).collect()}
    assert set(got) == {(2024, 1), (2024, 2), (2024, 4), (2025, 1)}
    seen, before = set(), {1: set(), 2: used[1], 4: set()}
    for m, routes in used.items():
        seen |= routes
        row, both = got[2024, m], len(routes | before[m])
        assert abs(row.new_routes - len(routes - before[m])) <= 0.05 * both
        assert abs(row.dropped_routes - len(before[m] - routes)) <= 0.05 * both
        assert abs(row.year_routes - len(seen)) <= 0.05 * len(seen)
    assert tuple(got[2025, 1])[2:] == (1, 0, 1)


def test_change_feed_turns_one_version_into_the_other(spark):
    form = "a int, b string, change_of double"
    old = spark.createDataFrame([(1, "x", 0.5)] * 3 + [(2, None, None), (2, None, None), (3, "z", 1.0)], form)
    new = spark.createDataFrame([(1, "x", 0.5), (2, None, None), (2, None, None), (3, "z", None)], form)
    feed = change_feed(old, new)
    assert {tuple(r) for r in feed.collect()} == {(1, "x", 0.5, -2), (3, "z", 1.0, -1), (3, "z", None, 1)}
    assert {tuple(r)[:3] + (-r.change,) for r in change_feed(new, old).collect()} == {tuple(r) for r in feed.collect()}
    assert Counter(map(tuple, apply_changes(old, feed).collect())) == Counter(map(tuple, new.collect()))
    assert change_feed(old, old).count() == 0
