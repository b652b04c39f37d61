"""Scans, listings, the footer audit and the lake jobs on small made-up files."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.trips_fixture import golden_trips
from triplake.operators import refine as R
from triplake.plans import lake
from triplake.schemas import RAW_TRIP_COLUMNS
from triplake.sinks import SchemaMismatchError
from triplake.sources import audit_trip_files, list_files, read_csv, read_trips


def _write_text(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_csv_values_and_header_case(spark, tmp_root):
    # A zone lookup made up for the test: quoted comma, empty fields, N/A, header 'Zone'.
    _write_text(
        os.path.join(tmp_root, "zones", "part-0.csv"),
        'location_id,borough,Zone,service_zone\n1,"Hill, North",N/A,\n2,,"",Airport\n3,West, Park /Bay ,Inner Zone\n',
    )
    df = read_csv(spark, os.path.join(tmp_root, "zones"))
    assert dict(df.dtypes)["location_id"] == "int"
    rows = {r.location_id: r for r in df.collect()}
    assert rows[1].borough == "Hill, North" and rows[1].Zone == "N/A" and rows[1].service_zone is None
    assert rows[2].borough is None and rows[2].Zone is None
    assert rows[3].Zone == " Park /Bay "
    parts = {r.location_id: (r.zone1, r.zone2) for r in R.refine_zones(df).collect()}
    assert parts[1] == ("N", "A") and parts[3] == (" Park ", "Bay ")


def test_declared_scan_extra_missing_narrow_and_wrong(spark, tmp_root):
    raw = golden_trips(spark)
    a = os.path.join(tmp_root, "trips", "a")
    b = os.path.join(tmp_root, "trips", "b")
    raw.withColumn("airport_fee", F.lit(1.75)).write.parquet(a)
    raw.drop("congestion_surcharge").withColumn("VendorID", F.col("VendorID").cast("int")).write.parquet(b)
    df = read_trips(spark, [a, b], recursive=False)
    assert df.columns == RAW_TRIP_COLUMNS
    assert dict(df.dtypes)["VendorID"] == "bigint"
    assert df.count() == 2 * raw.count()
    assert df.where(F.col("congestion_surcharge").isNull()).count() == raw.count()
    bad = os.path.join(tmp_root, "bad")
    raw.withColumn("passenger_count", F.col("passenger_count").cast("double")).write.parquet(bad)
    with pytest.raises(Exception):
        read_trips(spark, bad).collect()


def test_recursive_scan_and_listing(spark, tmp_root):
    raw = golden_trips(spark)
    root = os.path.join(tmp_root, "trips2024data")
    raw.write.parquet(root)
    raw.write.parquet(os.path.join(root, "2024", "01"))
    raw.write.parquet(os.path.join(root, "2024", "month=2", "batch"))
    _write_text(os.path.join(root, "2024", "empty.parquet"), "")
    df = read_trips(spark, root, recursive=True)
    assert df.count() == 3 * raw.count() and "month" not in df.columns
    listing = list_files(spark, root).collect()
    names = [r.name for r in listing]
    assert names and all(n.endswith(".parquet") and not n.startswith(("_", ".")) for n in names)
    assert all(r.size > 0 for r in listing)


def test_audit_flags_incompatible_files(spark, tmp_root):
    raw = golden_trips(spark)
    root = os.path.join(tmp_root, "audit")
    raw.coalesce(1).write.parquet(os.path.join(root, "good"))
    raw.coalesce(1).drop("ehail_fee").withColumn("note", F.lit("x")).write.parquet(os.path.join(root, "odd"))
    raw.coalesce(1).withColumn("passenger_count", F.col("passenger_count").cast("double")).write.parquet(os.path.join(root, "bad"))
    report = {os.path.basename(os.path.dirname(r.path)): r for r in audit_trip_files(list_files(spark, root)).collect()}
    assert report["good"].ok and report["good"].missing == [] and report["good"].extra == []
    assert report["odd"].ok and report["odd"].missing == ["ehail_fee"] and report["odd"].extra == ["note"]
    assert not report["bad"].ok and report["bad"].incompatible == ["passenger_count"]


def _bronze(spark, tmp_root) -> lake.Layout:
    layout = lake.Layout(
        bronze=os.path.join(tmp_root, "bronze"),
        silver=os.path.join(tmp_root, "silver"),
        gold=os.path.join(tmp_root, "gold"),
        database="lake_" + os.path.basename(tmp_root).replace("-", "_"),
    )
    # Lookups made up for the test.
    _write_text(os.path.join(layout.bronze_trip_types, "t.csv"), "trip_type,description\n1,Street-hail\n2,Dispatch\n2,Dispatch\n")
    _write_text(os.path.join(layout.bronze_zones, "z.csv"), "location_id,borough,zone,service_zone\n100,A,Hill/Park,Inner Zone\n101,B,Harbor,Airport\n")
    golden_trips(spark).write.parquet(os.path.join(layout.bronze_trips, "2024", "01"))
    return layout


def test_run_all_and_reruns(spark, tmp_root):
    layout = _bronze(spark, tmp_root)
    gold = lake.run_all(spark, layout)
    expected = R.refine_trips(golden_trips(spark))
    assert gold.count() == expected.count() and gold.exceptAll(expected).count() == 0
    assert spark.table(layout.table("trip_type")).count() == 3
    # Publishing again: no error, tables still equal silver, the zone path doubles.
    lake.run_publish(spark, layout)
    assert spark.table(layout.table("trip_zone")).count() == 2
    assert spark.read.parquet(layout.gold_zone_path).count() == 4
    # A second append run adds a second copy to silver.
    lake.run_trips(spark, layout)
    assert spark.read.parquet(layout.silver_trips).count() == 2 * expected.count()
    spark.sql(f"DROP DATABASE {layout.database} CASCADE")


def test_overwrite_mode_is_repeatable(spark, tmp_root):
    layout = _bronze(spark, tmp_root)
    layout = lake.Layout(layout.bronze, layout.silver, layout.gold, silver_mode="overwrite")
    lake.run_trips(spark, layout)
    lake.run_trips(spark, layout)
    assert spark.read.parquet(layout.silver_trips).count() == R.refine_trips(golden_trips(spark)).count()


def test_mismatched_gold_append_is_rejected(spark, tmp_root):
    layout = _bronze(spark, tmp_root)
    lake.run_zones(spark, layout)
    from triplake.sinks import append_checked

    zones = spark.read.parquet(layout.silver_zones)
    append_checked(zones, layout.gold_zone_path)
    with pytest.raises(SchemaMismatchError):
        append_checked(zones.drop("zone2"), layout.gold_zone_path)
    assert spark.read.parquet(layout.gold_zone_path).count() == 2


def test_delta_is_not_silently_replaced(spark, tmp_root):
    with pytest.raises(Exception):
        from triplake.sinks import publish_table

        publish_table(spark.range(1), "default.delta_case", fmt="delta")


def test_audited_refine_skips_bad_files(spark, tmp_root):
    layout = _bronze(spark, tmp_root)
    golden_trips(spark).withColumn("passenger_count", F.lit(1.0)).coalesce(1).write.parquet(os.path.join(layout.bronze_trips, "bad"))
    report = lake.run_trips_audited(spark, layout)
    assert report.where(~F.col("ok")).count() == 1
    assert spark.read.parquet(layout.silver_trips).count() == R.refine_trips(golden_trips(spark)).count()


def test_command_line_runs_the_lake(spark, tmp_root):
    from triplake.__main__ import main

    layout = _bronze(spark, tmp_root)
    main(["--bronze", layout.bronze, "--silver", layout.silver, "--gold", layout.gold, "--database", layout.database])
    assert spark.table(layout.table("trip_main_table")).count() == R.refine_trips(golden_trips(spark)).count()
    main(["--bronze", layout.bronze, "--silver", layout.silver + "_inc", "--gold", layout.gold, "--stage", "incremental"])
    main(["--bronze", layout.bronze, "--silver", layout.silver + "_inc", "--gold", layout.gold, "--stage", "incremental"])
    assert spark.read.parquet(layout.silver + "_inc/trip").count() == R.refine_trips(golden_trips(spark)).count()
    spark.sql(f"DROP DATABASE {layout.database} CASCADE")


@pytest.mark.parametrize("job,sql", [
    (lake.silver_parquet_append, lake.SILVER_PARQUET_APPEND_SQL),
    (lake.rejected_trips_quarantine, lake.REJECTED_TRIPS_QUARANTINE_SQL),
], ids=["silver_parquet_append", "rejected_trips_quarantine"])
def test_layer_jobs_match_duckdb(spark, sf001, job, sql):
    from tests.oracle import assert_same, duck

    assert_same(job(spark, sf001), duck(sf001), sql)


def test_partitioned_silver_prunes_directories(spark, tmp_root):
    layout = _bronze(spark, tmp_root)
    layout = lake.Layout(layout.bronze, layout.silver, layout.gold, silver_trip_partitions=("trip_year", "trip_month"))
    lake.run_trips(spark, layout)
    back = spark.read.parquet(layout.silver_trips)
    assert back.count() == R.refine_trips(golden_trips(spark)).count()
    plan = back.where("trip_year = 2024 AND trip_month = 5")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(trip_year" in plan
