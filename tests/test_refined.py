"""Per-row operators and the refine step against DuckDB statements."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same, duck
from triplake.plans import refined as P
from triplake.schemas import REFINED_TRIP_COLUMNS

CASES = [
    (P.refined_trips, P.REFINED_TRIPS_SQL),
    (P.valid_trips, P.VALID_TRIPS_SQL),
    (P.trips_with_duration, P.TRIP_DURATION_SQL),
    (P.trips_with_calendar, P.TRIP_CALENDAR_SQL),
    (P.trips_with_cost_per_mile, P.TRIP_COST_PER_MILE_SQL),
    (P.trips_with_tip_percentage, P.TRIP_TIP_PERCENTAGE_SQL),
    (P.trips_without_unused_columns, P.TRIP_COLUMNS_DROP_SQL),
    (P.trip_types_renamed, P.TRIP_TYPE_RENAME_SQL),
    (P.zones_with_name_parts, P.ZONE_NAME_PARTS_SQL),
    (P.zone_preview_ordered, P.STAGE_PREVIEW_ORDERED_SQL),
    (P.rejected_trips, P.REJECTED_TRIPS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001), sql, ordered="ORDER BY" in sql)


def test_refined_layout(spark, sf0001):
    df = P.refined_trips(spark, sf0001)
    assert df.columns == REFINED_TRIP_COLUMNS
    types = dict(df.dtypes)
    assert types["trip_pickup_date"] == "date"
    assert types["trip_month"] == "int" and types["trip_year"] == "int"
    assert types["trip_duration_mins"] == "double"


def test_quarantine_and_valid_partition_the_input(spark, sf001):
    raw = P.valid_trips(spark, sf001).count() + P.rejected_trips(spark, sf001).count()
    from triplake import tables

    assert raw == tables.trip_records(spark, sf001).count()
