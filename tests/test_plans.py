"""Physical-plan checks and partitioning properties."""

from __future__ import annotations

import re

from tests.trips_fixture import golden_trips
from triplake import tables
from triplake.operators import refine as R
from triplake.plans import analytics, refined


def _plan(df) -> str:
    """The formatted physical plan, as `df.explain("formatted")` prints it."""
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_refine_is_one_pruned_pushed_scan_without_shuffle(spark, sf001):
    plan = _plan(refined.refined_trips(spark, sf001))
    assert "Exchange" not in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    for column in ("trip_distance", "total_amount", "passenger_count"):
        assert f"GreaterThan({column},0" in plan
    read_schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert len(read_schema.split(",")) == 18
    assert "store_and_fwd_flag" not in read_schema and "ehail_fee" not in read_schema


def test_reports_stay_jvm_side(spark, sf001):
    for job in (analytics.trips_with_zone_names, analytics.zone_longest_pickup_gap, analytics.fare_outliers_by_zone):
        plan = _plan(job(spark, sf001))
        assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_lookup_join_is_broadcast(spark, sf001):
    plan = _plan(analytics.trips_with_zone_names(spark, sf001))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_refine_does_not_depend_on_partitioning(spark, sf001):
    raw = tables.trip_records(spark, sf001)
    a = R.refine_trips(raw)
    b = R.refine_trips(raw.repartition(13))
    assert a.count() == b.count() and a.exceptAll(b).count() == 0


def test_refining_batches_equals_refining_their_union(spark):
    raw = golden_trips(spark)
    first, second = raw.where("PULocationID < 106"), raw.where("PULocationID >= 106")
    together = R.refine_trips(first).unionByName(R.refine_trips(second))
    assert together.exceptAll(R.refine_trips(raw)).count() == 0
    assert together.count() == R.refine_trips(raw).count()


def test_hot_zone_is_split_before_the_gap_window(spark, sf001):
    plan = _plan(analytics.zone_longest_pickup_gap(spark, sf001))
    exchanges = re.findall(r"hashpartitioning\(([^)]*)\)", plan)
    assert exchanges, plan
    assert any("PULocationID" in e and "__b" in e for e in exchanges)


def test_quantiles_combine_on_the_map_side(spark, sf001):
    plan = _plan(analytics.duration_percentiles_monthly(spark, sf001))
    assert "partial_count" in plan
