"""Golden rows for each per-row operator, under both ANSI settings."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.trips_fixture import GOLDEN, golden_trips
from triplake.operators import refine as R
from triplake.schemas import REFINED_TRIP_COLUMNS


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


def _by_case(df):
    return {r.PULocationID - 100: r for r in df.collect()}


def test_measures(spark, ansi):
    df = golden_trips(spark).transform(R.add_duration).transform(R.add_cost_per_mile).transform(R.add_tip_percentage)
    got = _by_case(df)
    for i, case in enumerate(GOLDEN):
        minutes, cpm, tip = case[8:11]
        row = got[i]
        assert row.trip_duration_mins == minutes, case[0]
        assert row.cost_per_mile == cpm, case[0]
        assert row.tip_percentage == tip, case[0]


def test_filter_decisions_and_quarantine(spark, ansi):
    raw = golden_trips(spark)
    kept = {r.PULocationID - 100 for r in R.keep_positive(raw).collect()}
    assert kept == {i for i, c in enumerate(GOLDEN) if c[7]}
    rejected = _by_case(R.rejected_rows(raw))
    assert set(rejected) == {i for i, c in enumerate(GOLDEN) if not c[7]}
    assert rejected[9].reasons == ["distance"]
    assert rejected[13].reasons == ["total"]
    assert rejected[15].reasons == ["passengers"]


def test_calendar_follows_pickup_and_is_idempotent(spark, ansi):
    df = R.add_calendar(R.add_calendar(golden_trips(spark)))
    assert df.columns.count("trip_month") == 1
    got = _by_case(df)
    assert (got[1].trip_pickup_date, got[1].trip_month, got[1].trip_year) == (dt.date(2023, 12, 31), 12, 2023)
    assert (got[8].trip_pickup_date, got[8].trip_month, got[8].trip_year) == (None, None, None)


def test_refine_keeps_repeats_and_layout(spark, ansi):
    raw = golden_trips(spark)
    refined = R.refine_trips(raw.union(raw.where(F.col("PULocationID") == 100)))
    assert refined.columns == REFINED_TRIP_COLUMNS
    assert refined.where(F.col("PULocationID") == 100).count() == 2
    assert refined.count() == sum(1 for c in GOLDEN if c[7]) + 1


def test_nan_counts_as_positive(spark):
    raw = golden_trips(spark).where(F.col("PULocationID") == 100).withColumn("trip_distance", F.lit(float("nan")))
    assert R.keep_positive(raw).count() == 1
    assert R.rejected_rows(raw).count() == 0


ZONE_CASES = [
    ("Harbor/Old Town", "Harbor", "Old Town"),
    ("Harbor", "Harbor", None),
    ("Hill/Park/Bay", "Hill", "Park"),
    ("Hill / Park", "Hill ", " Park"),
    ("Hill/", "Hill", ""),
    ("/Park", "", "Park"),
    ("N/A", "N", "A"),
    ("", "", None),
    (None, None, None),
]


def test_zone_parts(spark, ansi):
    # Zone names made up for the test.
    zones = spark.createDataFrame([(i, "Somewhere", z, "Inner Zone") for i, (z, _, _) in enumerate(ZONE_CASES)],
                                  "location_id int, borough string, zone string, service_zone string")
    got = {r.location_id: (r.zone1, r.zone2) for r in R.refine_zones(zones).collect()}
    for i, (_, first, second) in enumerate(ZONE_CASES):
        assert got[i] == (first, second)


def test_rename_and_drop_ignore_case_and_absence(spark):
    types = spark.createDataFrame([(1, "Street-hail")], "trip_type int, Description string")
    assert R.refine_trip_types(types).columns == ["trip_type", "trip_description"]
    assert R.rename_columns(types, {"missing": "x"}).columns == types.columns
    raw = golden_trips(spark)
    assert "store_and_fwd_flag" not in R.drop_columns(raw, ["STORE_AND_FWD_FLAG", "airport_fee"]).columns


def test_preview(spark):
    df = spark.range(200).withColumnRenamed("id", "k")
    assert R.preview(df, 10).count() == 10
    assert R.preview(df.limit(5), 10).count() == 5
    assert R.preview(df.limit(0), 10).count() == 0
    assert [r.k for r in R.preview(df, 3, ["k"]).collect()] == [0, 1, 2]
