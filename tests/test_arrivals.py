"""Streams over deliveries against plain Python, whatever the size of their batches and across a restart."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest

from triplake.streaming import jobs as S
from triplake.streaming.arrivals import alert_silence, match_resent, run_with_state

FIRST = dt.datetime(2024, 1, 1, 6)
FORM = "arrival_id long, delivered_at timestamp, lpep_pickup_datetime timestamp, PULocationID long, trip_distance double"


def deliveries():
    """Ten made-up weekly deliveries: resent records, fast clocks, a zone that falls silent twice."""
    rng = np.random.default_rng(6)
    out, number, sent = [], 0, []
    for week in range(10):
        at = FIRST + dt.timedelta(weeks=week)
        rows = []
        for _ in range(12):
            zone = int(rng.integers(1, 4))
            if zone == 3 and week in (2, 3, 6, 7, 8):
                zone = 1
            rows.append((at - dt.timedelta(hours=int(rng.integers(-30, 160))), zone, float(rng.integers(0, 3))))
        rows += [sent[int(i)] for i in rng.integers(0, len(sent), 4)] if sent else []
        rows += [rows[0], (None, 9, None), (None, 9, None)]
        sent += rows
        for row in rows:
            number += 1
            out.append((number, at, *row))
    return out


def run(spark, root, rows, step, size):
    landing = f"{root}/landing"
    for i, at in enumerate(sorted({r[1] for r in rows})):
        spark.createDataFrame([r for r in rows if r[1] == at], FORM).coalesce(1).write.parquet(f"{landing}/{i}")
        for name in os.listdir(f"{landing}/{i}"):
            os.utime(f"{landing}/{i}/{name}", (1e9 + i, 1e9 + i))
    schema = spark.createDataFrame([], FORM).schema
    start = lambda now: run_with_state(S.file_stream(spark, landing, schema, files_per_batch=size), step, f"{root}/sink", f"{root}/ck", now)
    first = start(False)
    while not first.recentProgress:
        first.awaitTermination(0.2)
    first.stop()
    start(True).awaitTermination()
    return {tuple(r)[:-1] for r in spark.read.parquet(f"{root}/sink").collect()}


@pytest.mark.parametrize("size", [1, 4])
def test_resent_records_find_the_first_one_of_two_weeks(spark, tmp_root, size):
    rows = deliveries()
    want = set()
    for a in rows:
        earlier = [b for b in rows if b[2:] == a[2:] and (b[1], b[0]) < (a[1], a[0]) and a[1] - b[1] <= dt.timedelta(days=14)]
        if earlier:
            b = min(earlier, key=lambda b: (b[1], b[0]))
            want.add((a[0], a[1], b[0], b[1]))
    assert run(spark, tmp_root, rows, match_resent(), size) == want


@pytest.mark.parametrize("size", [1, 4])
def test_each_silence_raises_one_alert(spark, tmp_root, size):
    rows, want, told = deliveries(), set(), set()
    for at in sorted({r[1] for r in rows}):
        for zone in {r[3] for r in rows if r[1] <= at}:
            last = max((r[2] for r in rows if r[3] == zone and r[1] <= at and r[2] and r[2] <= r[1]), default=None)
            if last and at - last > dt.timedelta(days=7) and (zone, last) not in told:
                told.add((zone, last))
                want.add((zone, last, at))
    assert len(want) >= 2
    assert run(spark, tmp_root, rows, alert_silence(), size) == want
