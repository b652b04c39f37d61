"""Streaming jobs on small made-up landing files, across a stop and a restart."""

from __future__ import annotations

import os
import time
from datetime import datetime

from pyspark.sql import functions as F

from tests.trips_fixture import golden_trips, raw_row
from triplake.operators import refine as R
from triplake.schemas import RAW_TRIP_SCHEMA
from triplake.streaming import jobs as S


def _land(spark, folder: str, copies: int = 3) -> None:
    """Land the golden trips `copies` times, one file per landing, oldest first."""
    for i in range(copies):
        golden_trips(spark).coalesce(1).write.mode("append").parquet(folder)
    files = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
    for i, f in enumerate(files):
        os.utime(os.path.join(folder, f), (1_700_000_000 + i, 1_700_000_000 + i))


def _run_twice(start) -> None:
    q = start(False)
    deadline = time.time() + 60
    while q.isActive and time.time() < deadline and not q.recentProgress:
        time.sleep(0.1)
    q.stop()
    q = start(True)
    q.awaitTermination(120)
    assert not q.isActive


def test_refine_stream_restart_keeps_every_row_once(spark, tmp_root):
    landing, sink, ck = (os.path.join(tmp_root, x) for x in ("landing", "silver", "ck"))
    _land(spark, landing)

    def start(now):
        raw = S.file_stream(spark, landing, RAW_TRIP_SCHEMA, files_per_batch=1)
        return S.append_to_files(S.refine_stream(raw), sink, ck, now)

    _run_twice(start)
    out = spark.read.parquet(sink)
    expected = R.refine_trips(golden_trips(spark))
    assert out.count() == 3 * expected.count()
    # Running again finds nothing new.
    start(True).awaitTermination(60)
    assert spark.read.parquet(sink).count() == 3 * expected.count()


def test_dedupe_and_zone_totals(spark, tmp_root):
    landing = os.path.join(tmp_root, "landing")
    _land(spark, landing)
    raw = lambda: S.file_stream(spark, landing, RAW_TRIP_SCHEMA, files_per_batch=1)
    dedupe_sink = os.path.join(tmp_root, "dedupe")
    _run_twice(lambda now: S.append_to_files(S.distinct_records(raw()), dedupe_sink, os.path.join(tmp_root, "ck1"), now))
    assert spark.read.parquet(dedupe_sink).count() == golden_trips(spark).distinct().count()
    totals_sink = os.path.join(tmp_root, "totals")
    _run_twice(lambda now: S.snapshot_to_files(S.zone_totals(S.refine_stream(raw())), totals_sink, os.path.join(tmp_root, "ck2"), now))
    totals = {r.PULocationID: r.trips for r in spark.read.parquet(totals_sink).collect()}
    assert totals and all(v == 3 for v in totals.values())


def test_windows(spark, tmp_root):
    trips = R.refine_trips(golden_trips(spark))
    hourly = {r.window_start: r.trips for r in S.hourly_counts(trips).collect()}
    assert sum(hourly.values()) == trips.where(F.col("lpep_pickup_datetime").isNotNull()).count()
    sliding = S.sliding_revenue(trips)
    assert sliding.agg(F.sum("trips")).first()[0] == 4 * sum(hourly.values())


def _land_days(spark, folder: str, batches: list[list[str]]) -> None:
    """Land one file per batch of made-up pickups (one trip per pickup), oldest first."""
    from tests.trips_fixture import raw_row

    for i, pickups in enumerate(batches):
        rows = [raw_row(j, p, p, 1, 2.0, 10.0, 1.0) for j, p in enumerate(pickups)]
        spark.createDataFrame(rows, RAW_TRIP_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        files = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
        newest = max(files, key=lambda f: os.path.getmtime(os.path.join(folder, f)))
        os.utime(os.path.join(folder, newest), (1_700_000_000 + i, 1_700_000_000 + i))


BATCHES = [
    ["2024-03-10 08:00:00", "2024-03-10 09:00:00"],
    ["2024-03-20 08:00:00"],
    ["2024-03-15 08:00:00", "2024-03-21 08:00:00"],
]


def test_late_rows_are_those_behind_the_previous_maximum(spark, tmp_root):
    landing = os.path.join(tmp_root, "landing")
    _land_days(spark, landing, BATCHES)
    raw = S.file_stream(spark, landing, RAW_TRIP_SCHEMA, files_per_batch=1)
    q = S.start_late_rows(raw, os.path.join(tmp_root, "late"), os.path.join(tmp_root, "ck"), 2 * 86400)
    q.awaitTermination(120)
    late = spark.read.parquet(os.path.join(tmp_root, "late")).collect()
    # After batch 2 the largest pickup is 03-20 08:00, so the watermark is 03-18 08:00.
    assert [str(r.lpep_pickup_datetime) for r in late] == ["2024-03-15 08:00:00"]
    assert str(late[0].watermark) == "2024-03-18 08:00:00"


def test_watermarked_days_close_once_and_drop_late_rows(spark, tmp_root):
    landing = os.path.join(tmp_root, "landing")
    _land_days(spark, landing, BATCHES)
    refined = S.refine_stream(S.file_stream(spark, landing, RAW_TRIP_SCHEMA, files_per_batch=1))
    sink = os.path.join(tmp_root, "daily")
    q = S.append_to_files(S.daily_counts_watermarked(refined, "2 days"), sink, os.path.join(tmp_root, "ck"))
    q.awaitTermination(120)
    rows = {str(r.pickup_date): r.trips for r in spark.read.parquet(sink).collect()}
    # 03-10 closes (watermark reaches 03-19) and drops later arrivals; 03-15 comes late, but its
    # day had not been emitted, so it counts; 03-20 and 03-21 stay open.
    assert rows == {"2024-03-10": 2, "2024-03-15": 1}


def test_days_of_a_feed_that_runs_on_count_in_any_year(spark, tmp_root):
    # Made-up trips in files landing the day after; the first also holds a meter clock ahead of its landing.
    days = ["2024-12-30", "2024-12-31", "2025-01-04", "2025-01-08"]
    for n, day in enumerate(days):
        pickups = [f"{day} 08:00:00", *(["2025-01-20 08:00:00"] if n == 0 else [])]
        folder = os.path.join(tmp_root, "landing", str(n))
        rows = [raw_row(n, p, p, 1, 2.0, 10.0, 1.0) for p in pickups]
        spark.createDataFrame(rows, RAW_TRIP_SCHEMA).coalesce(1).write.parquet(folder)
        landed = datetime.fromisoformat(f"{day} 00:00:00+00:00").timestamp() + 86400
        for name in os.listdir(folder):
            os.utime(os.path.join(folder, name), (landed, landed))
    raw = S.file_stream(spark, os.path.join(tmp_root, "landing"), RAW_TRIP_SCHEMA, files_per_batch=1)
    counts = S.daily_counts_watermarked(S.refine_stream(S.without_fast_clocks(raw)))
    S.append_to_files(counts, os.path.join(tmp_root, "daily"), os.path.join(tmp_root, "ck")).awaitTermination(120)
    rows = spark.read.parquet(os.path.join(tmp_root, "daily")).collect()
    assert sorted((str(r.pickup_date), r.trips) for r in rows) == [(d, 1) for d in days[:3]]


def test_snapshot_table_keeps_whole_versions(spark, tmp_root):
    from triplake.sinks import ensure_database

    landing = os.path.join(tmp_root, "landing")
    _land(spark, landing)
    db = "snap_" + os.path.basename(tmp_root).replace("-", "_")
    ensure_database(spark, db, os.path.join(tmp_root, "db"))
    raw = lambda: S.file_stream(spark, landing, RAW_TRIP_SCHEMA, files_per_batch=1)
    _run_twice(lambda now: S.snapshot_to_table(S.zone_totals(S.refine_stream(raw())), f"{db}.totals", os.path.join(tmp_root, "ck"), now))
    totals = {r.PULocationID: r.trips for r in spark.table(f"{db}.totals").collect()}
    assert totals and all(v == 3 for v in totals.values())
    versions = os.listdir(os.path.join(tmp_root, "db", "totals"))
    assert 1 <= len([v for v in versions if v.startswith("v")]) <= 4
    spark.sql(f"DROP DATABASE {db} CASCADE")


def test_bounded_dedupe_drops_copies_within_the_delay(spark, tmp_root):
    landing = os.path.join(tmp_root, "landing")
    _land(spark, landing, copies=2)
    raw = S.file_stream(spark, landing, RAW_TRIP_SCHEMA, files_per_batch=1)
    raw = raw.where(F.col("lpep_pickup_datetime").isNotNull())
    sink = os.path.join(tmp_root, "dedupe")
    S.append_to_files(S.distinct_records(raw, within="3650 days"), sink, os.path.join(tmp_root, "ck")).awaitTermination(120)
    expected = golden_trips(spark).where(F.col("lpep_pickup_datetime").isNotNull()).distinct().count()
    assert spark.read.parquet(sink).count() == expected
