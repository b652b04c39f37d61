"""Zone name history, retention and public release, on small made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.test_lake_runs import lay_out, raw_trips
from triplake.operators.history import count_in_period, updated_history
from triplake.operators.release import public_release
from triplake.plans import lake
from triplake.session import materialize
from triplake.sources import read_parquet, read_table_snapshot, read_trips

ZONES = "location_id int, borough string, zone string, service_zone string"


def test_history_keeps_every_period_once(spark):
    days = [dt.date(2024, m, 1) for m in (1, 3, 3, 6, 9)]
    exports = [[(1, "N", "Quay", None), (2, "N", None, None)], [(1, "N", "Dock", None), (2, "N", None, None)],
               [(1, "N", "Pier", None), (2, "N", None, None)], [(2, "N", "", None), (3, "S", "Mill", None)], [(1, "N", "Quay", None), (2, "N", "", None)]]
    history = None
    for on, rows in zip(days, exports, strict=True):
        for _ in range(2):  # again: nothing changes
            history = materialize(updated_history(history, spark.createDataFrame(rows, ZONES), "location_id", on))
    got = {(r.location_id, r.zone, r.valid_from.month, r.valid_to and r.valid_to.month) for r in history.collect()}
    assert got == {(1, "Quay", 1, 3), (1, "Pier", 3, 6), (1, "Quay", 9, None), (2, None, 1, 6), (2, "", 6, None), (3, "Mill", 6, 9)}
    assert history.count() == len(got)
    trips = spark.createDataFrame([(1, dt.date(2024, 3, 1))] * 3 + [(1, dt.date(2024, 7, 1)), (2, None)], "zone_code long, day date")
    counted = count_in_period(history, "location_id", trips, "zone_code", "day", "trips").where("trips > 0").collect()
    assert [(r.zone, r.trips) for r in counted] == [("Pier", 3)]


def test_older_exports_are_refused(spark, tmp_root):
    layout = lake.Layout(bronze="", silver="", gold=f"{tmp_root}/gold", database="zone_history_case")
    export = spark.createDataFrame([(1, "N", "b", None), (1, "N", "a", None)], ZONES)
    lake.publish_zone_history(spark, layout, export, dt.date(2024, 5, 1))
    with pytest.raises(ValueError):
        lake.publish_zone_history(spark, layout, export, dt.date(2024, 4, 1))
    assert [r.zone for r in read_table_snapshot(spark, layout.table(lake.ZONE_HISTORY_TABLE)).collect()] == ["a"]


def test_purge_leaves_no_old_trip_in_any_layer(spark, tmp_root):
    layout = lay_out(spark, tmp_root, "purge_case")
    pickups = [dt.datetime(2024, m, 5) for m in range(1, 13)] * 2 + [None]
    raw_trips(spark, pickups).repartition(3).write.parquet(f"{layout.bronze_trips}/deep/month=2")
    raw_trips(spark, pickups[:4], total_amount=-1.0).write.mode("append").parquet(layout.bronze_trips)
    lake.run_all(spark, layout)
    lake.run_publish(spark, layout)
    got = {r.layer: tuple(r)[1:] for r in lake.purge_trips_before(spark, layout, "2024-07-01").collect()}
    assert got == {"bronze": (29, 16, 13, pickups[6]), "silver": (25, 12, 13, pickups[6]), "gold": (25, 12, 13, pickups[6])}
    old = F.col("lpep_pickup_datetime") < "2024-07-01"
    for rows in (read_trips(spark, layout.bronze_trips), read_parquet(spark, layout.silver_trips), spark.table(layout.table(lake.GOLD_TRIP_TABLE))):
        assert rows.count() == 13 and rows.where(old).count() == 0
    everywhere = spark.read.option("recursiveFileLookup", True).schema("lpep_pickup_datetime timestamp").parquet(layout.database_location, layout.silver_trips)
    assert everywhere.where(old).count() == 0
    again = lake.purge_trips_before(spark, layout, "2024-07-01").collect()
    assert [r.rows_purged for r in again] == [0, 0, 0]


def test_released_groups_hold_k_trips_and_count_each_once(spark):
    at = dt.datetime(2024, 5, 1, 8)
    rows = [(1, 2, at, 1.0)] * 5 + [(1, 3, at + dt.timedelta(hours=h), 1.0) for h in range(5)] + [(4, 9, at, 1.0)] * 3 + [(5, 9, at, 1.0)] * 2 + [(1, 2, None, 1.0)]
    rows += [(1, 2, at + dt.timedelta(hours=3), 1.0)] * 4
    refined = spark.createDataFrame(rows, "PULocationID long, DOLocationID long, lpep_pickup_datetime timestamp, total_amount double")
    refined = refined.withColumn("trip_pickup_date", F.to_date("lpep_pickup_datetime"))
    zones = spark.createDataFrame([(1, "N", "a"), (4, "S", "b"), (5, "S", "c")], "location_id int, borough string, zone string")
    got = {(r.level, r.pickup_hour, r.PULocationID, r.DOLocationID, r.pickup_borough, r.dropoff_borough, r.trips) for r in public_release(refined, zones).collect()}
    assert got == {(1, 8, 1, 2, None, None, 5), (2, None, 1, 3, None, None, 5), (3, None, None, None, "S", None, 5)}


def test_damaged_lines_are_set_aside_with_their_text(spark, tmp_root):
    lines = ["location_id,borough,zone,service_zone", '1,"N, upper", Quay ,', "2,N", "x,N,Quay,Inner", '3,N,"a \\"b\\"",Inner', "4,N,Quay,Inner,more", "5,,,"]
    layout = lake.Layout(bronze=f"{tmp_root}/bronze", silver=f"{tmp_root}/silver", gold="")
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(layout.bronze_zones)
    lake.run_zones_checked(spark, layout)
    good = {tuple(r)[:4] for r in read_parquet(spark, layout.silver_zones).collect()}
    assert good == {(1, "N, upper", " Quay ", None), (3, "N", 'a "b"', "Inner"), (5, None, None, None)}
    assert {r[0] for r in read_parquet(spark, layout.silver_zone_quarantine).collect()} == {lines[2], lines[3], lines[5]}
