"""Managed gold tables, audited runs, month backfills and the reporting mart, on small made-up feeds."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from triplake.operators.analytics import revenue_rollup_borough_zone
from triplake.operators.quality import column_profile
from triplake.operators.refine import refine_trips
from triplake.plans import lake, mart
from triplake.schemas import RAW_TRIP_SCHEMA
from triplake.sinks import drop_old_versions, ensure_database, publish_managed_table
from triplake.sources.files import arrow_uri


def raw_trips(spark, pickups, **values):
    """Made-up valid trips of ten minutes, one per pickup time."""
    base = {
        "VendorID": 1, "PULocationID": 1, "DOLocationID": 2, "passenger_count": 1, "trip_distance": 2.0,
        "total_amount": 10.0, "tip_amount": 1.0, "trip_type": 1,
    } | values
    rows = []
    for pickup in pickups:
        row = base | {"lpep_pickup_datetime": pickup}
        row["lpep_dropoff_datetime"] = pickup and pickup + dt.timedelta(minutes=10)
        rows.append(tuple(row.get(name) for name in RAW_TRIP_SCHEMA.fieldNames()))
    return spark.createDataFrame(rows, RAW_TRIP_SCHEMA)


def lay_out(spark, root, name, **kw):
    layout = lake.Layout(bronze=f"{root}/bronze", silver=f"{root}/silver", gold=f"{root}/gold", database=name, **kw)
    spark.createDataFrame([(1, "Street-hail")], "trip_type int, description string").write.option(
        "header", True
    ).csv(layout.bronze_trip_types)
    spark.createDataFrame(
        [(1, "North", "Quay/Dock"), (1, "North", "Arch"), (9, "South", "Mill")],
        "location_id int, borough string, zone string",
    ).write.option("header", True).csv(layout.bronze_zones)
    return layout


def test_managed_tables_own_their_files(spark, tmp_root):
    ensure_database(spark, "owned", f"{tmp_root}/db")
    publish_managed_table(spark.range(3), "owned.t")
    before = spark.table("owned.t")
    publish_managed_table(spark.range(5), "owned.t")
    assert spark.catalog.getTable("owned.t").tableType == "MANAGED"
    assert spark.table("owned.t").count() == 5
    assert before.count() == 3, "readers at work keep the replaced rows until the clean-up"
    for _ in range(2):
        drop_old_versions(spark, "owned")
        assert spark.table("owned.t").count() == 5
        assert len([t for t in spark.catalog.listTables("owned") if not t.isTemporary]) == 1
    spark.sql("DROP TABLE owned.t")
    assert not [f for _, _, files in os.walk(f"{tmp_root}/db") for f in files]


@pytest.mark.parametrize("fmt, rows", [("orc", "id"), ("parquet", "CAST(id AS string) AS name")])
def test_managed_table_changes_format_or_columns(spark, tmp_root, fmt, rows):
    ensure_database(spark, f"changed_{fmt}", f"{tmp_root}/db")
    name = f"changed_{fmt}.t"
    publish_managed_table(spark.range(3), name)
    publish_managed_table(spark.range(4).selectExpr(rows), name, fmt)
    publish_managed_table(spark.range(6).selectExpr(rows), name, fmt)
    drop_old_versions(spark, f"changed_{fmt}")
    assert spark.table(name).count() == 6


def test_failed_publish_keeps_the_table(spark, tmp_root):
    ensure_database(spark, "kept", f"{tmp_root}/db")
    publish_managed_table(spark.range(3), "kept.t")
    failing = spark.range(9).select(F.raise_error(F.lit("made-up failure")).cast("long").alias("id"))
    with pytest.raises(PySparkException):
        publish_managed_table(failing, "kept.t")
    assert spark.table("kept.t").count() == 3
    assert len([t for t in spark.catalog.listTables("kept") if not t.isTemporary]) == 1


def test_cut_off_swap_never_costs_live_rows(spark, tmp_root):
    ensure_database(spark, "cut", f"{tmp_root}/db")
    publish_managed_table(spark.range(3), "cut.t")
    publish_managed_table(spark.range(4), "cut.t")
    live = spark.sql("DESCRIBE TABLE EXTENDED cut.t").where("col_name = 'Location'").first().data_type
    version = next(t.name for t in spark.catalog.listTables("cut") if "__version_" in t.name)
    spark.sql(f"ALTER TABLE cut.{version} SET LOCATION '{live}'")
    drop_old_versions(spark, "cut")
    assert spark.table("cut.t").count() == 4


def test_audited_run_accounts_for_every_trip(spark, tmp_root):
    layout = lay_out(spark, tmp_root, "audited")
    january, march = dt.datetime(2024, 1, 5), dt.datetime(2024, 3, 5)
    raw_trips(spark, [january, january, None]).write.parquet(f"{layout.bronze_trips}/a b")
    raw_trips(spark, [january], trip_distance=0.0).write.parquet(f"{layout.bronze_trips}/month=1")
    raw_trips(spark, [march] * 4).withColumn("passenger_count", F.lit(1.0)).write.parquet(f"{layout.bronze_trips}/ö 1%")
    got = {r.pickup_month: tuple(r)[1:] for r in lake.run_all_audited(spark, layout).collect()}
    assert got == {
        dt.date(2024, 1, 1): (3, 0, 1, 2, 20.0),
        dt.date(2024, 3, 1): (4, 4, 0, 0, 0.0),
        None: (1, 0, 0, 1, 10.0),
    }
    held = spark.read.parquet(layout.silver_held_files).collect()
    assert held and all(r.incompatible == ["passenger_count"] for r in held)


def test_backfill_replaces_one_month_only(spark, tmp_root):
    layout = lay_out(spark, tmp_root, "backfill", silver_trip_partitions=lake.MONTH_PARTITIONS)
    march, april = dt.datetime(2024, 3, 5), dt.datetime(2024, 4, 5)
    raw_trips(spark, [march, march, april, april, None]).write.parquet(layout.bronze_trips)
    lake.run_trips(spark, layout)
    ensure_database(spark, layout.database, layout.database_location)
    corrected = raw_trips(spark, [march], total_amount=12.0)
    for _ in range(2):
        lake.backfill_trip_month(spark, layout, corrected, 2024, 3)
        for trips in (spark.table("backfill.trip_main_table"), spark.read.parquet(layout.silver_trips)):
            got = sorted((r.trip_month or 0, r.total_amount) for r in trips.collect())
            assert got == [(0, 10.0), (3, 12.0), (4, 10.0), (4, 10.0)]
    with pytest.raises(ValueError):
        lake.backfill_trip_month(spark, layout, raw_trips(spark, [april]), 2024, 3)
    assert spark.read.parquet(layout.silver_trips).count() == 4
    for _ in range(2):  # a corrected feed without a valid trip leaves the month empty
        lake.backfill_trip_month(spark, layout, raw_trips(spark, [march], trip_distance=0.0), 2024, 3)
        for trips in (spark.table("backfill.trip_main_table"), spark.read.parquet(layout.silver_trips)):
            assert sorted(r.trip_month or 0 for r in trips.collect()) == [0, 4, 4]


def test_mart_has_one_row_per_code(spark, tmp_root):
    layout = lay_out(spark, tmp_root, "mart")
    day = dt.datetime(2024, 1, 5)
    raw_trips(spark, [day, day, None]).write.mode("append").parquet(layout.bronze_trips)
    raw_trips(spark, [day], trip_type=None, PULocationID=7, tip_amount=None).write.mode("append").parquet(layout.bronze_trips)
    lake.run_all(spark, layout)
    got = {tuple(r) for r in mart.build_mart(spark, layout).collect()}
    assert got == {
        (day.date(), 1, 1, "North", "Arch", "Street-hail", 2, 20.0, 2.0),
        (None, 1, 1, "North", "Arch", "Street-hail", 1, 10.0, 1.0),
        (day.date(), 7, None, None, None, None, 1, 10.0, 0.0),
    }
    assert {r.location_id for r in spark.table("mart.zone_dimension").collect()} == {1, 2, 7, 9}
    with pytest.raises(ValueError):
        mart.check_references(spark.range(3), spark.range(2), "id", "id")


def test_reports_of_no_trips(spark):
    none = raw_trips(spark, [])
    assert column_profile(none).count() == len(none.columns)
    zones = spark.createDataFrame([], "location_id int, borough string, zone string")
    total = revenue_rollup_borough_zone(refine_trips(none), zones).collect()
    assert [(r.level, r.trips, r.revenue) for r in total] == [("total", 0, None)]


def test_object_store_schemes():
    assert arrow_uri("s3a://lake/bronze/a.parquet") == "s3://lake/bronze/a.parquet"
    assert arrow_uri("hdfs://name/a:b.parquet") == "hdfs://name/a:b.parquet"
