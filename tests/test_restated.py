"""Daily totals with every earlier figure, against plain Python over made-up deliveries."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import numpy as np
import pytest

from triplake.sinks import ensure_database
from triplake.sources import read_table_snapshot
from triplake.streaming import jobs as S
from triplake.streaming.restated import restate_daily_totals

FIRST = dt.datetime(2024, 1, 1, 6)
FORM = (
    "arrival_id long, delivered_at timestamp, lpep_pickup_datetime timestamp, PULocationID long,"
    " passenger_count long, trip_distance double, total_amount double"
)


def deliveries():
    """Made-up weekly deliveries with late, resent and invalid records and clocks that run ahead."""
    rng, out, sent = np.random.default_rng(11), [], []
    for week in range(8):
        at = FIRST + dt.timedelta(weeks=week)
        rows = []
        for _ in range(25):
            hours = int(rng.integers(-40, 400))
            passengers = None if rng.random() < 0.1 else int(rng.integers(0, 3))
            rows.append((at - dt.timedelta(hours=hours), int(rng.integers(1, 3)), passengers, float(rng.integers(0, 4)), float(rng.integers(-1, 9))))
        rows += [sent[int(i)] for i in rng.integers(0, len(sent), 12)] if sent else []
        rows += [rows[0], (None, 1, 1, 1.0, 1.0), (at, 1, 1, 1.0, 2.5), (at + dt.timedelta(seconds=1), 1, 1, 1.0, 2.5)]
        sent += rows
        out += [(len(out) + i + 1, at, *row) for i, row in enumerate(rows)]
    return out


def expected(rows):
    seen, by_day, aside = set(), defaultdict(lambda: defaultdict(list)), set()
    for number, at, *record in sorted(rows, key=lambda r: (r[1], r[0])):
        pickup, _, *amounts = record
        counts = tuple(record) not in seen and pickup is not None and pickup <= at and all(x is not None and x > 0 for x in amounts)
        seen.add(tuple(record))
        if counts:
            by_day[pickup.date()][at].append(amounts[-1])
        else:
            aside.add(number)
    want = set()
    for day, by_delivery in by_day.items():
        times, sums = sorted(by_delivery), []
        for at, then in zip(times, [*times[1:], None], strict=True):
            sums += by_delivery[at]
            want.add((day, at, len(sums), sum(sums), then))
    return want, aside


@pytest.mark.parametrize("size", [1, 3])
def test_every_published_figure_is_kept_across_a_restart(spark, tmp_root, size):
    rows = deliveries()
    for i, at in enumerate(sorted({r[1] for r in rows})):
        spark.createDataFrame([r for r in rows if r[1] == at], FORM).coalesce(1).write.parquet(f"{tmp_root}/landing/{i}")
        for name in os.listdir(f"{tmp_root}/landing/{i}"):
            os.utime(f"{tmp_root}/landing/{i}/{name}", (1e9 + i, 1e9 + i))
    database = f"restated_{size}"
    ensure_database(spark, database, f"{tmp_root}/{database}.db")
    schema = spark.createDataFrame([], FORM).schema

    def start(now):
        arrivals = S.file_stream(spark, f"{tmp_root}/landing", schema, files_per_batch=size)
        return restate_daily_totals(arrivals, f"{database}.totals", f"{tmp_root}/aside", f"{tmp_root}/ck", now)

    first = start(False)
    while not first.recentProgress:
        first.awaitTermination(0.2)
    first.stop()
    for _ in range(2):  # the second run finds nothing new
        start(True).awaitTermination()
    want, aside = expected(rows)
    assert any(row[4] for row in want)
    assert {tuple(r) for r in read_table_snapshot(spark, f"{database}.totals").collect()} == want
    held = spark.read.parquet(f"{tmp_root}/aside").collect()
    assert sorted(r["arrival_id"] for r in held) == sorted(aside)
    assert {x for r in held for x in r["reasons"]} >= {"pickup_missing", "pickup_after_delivery", "resent"}
