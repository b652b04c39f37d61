"""Per-row trip and lookup jobs: the refine step and each of its parts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triplake import tables
from triplake.operators import refine as R

# --- DuckDB statements of the same results --------------------------------

# Spark's two-decimal rounding goes through the shortest decimal form of a
# double; DuckDB matches it when the value is cast through VARCHAR first.
_R2 = "round(({x})::VARCHAR::DECIMAL(38,20), 2)::DOUBLE"

DURATION_SQL_EXPR = _R2.format(
    x="date_diff('second', timezone('UTC', lpep_pickup_datetime), timezone('UTC', lpep_dropoff_datetime)) / 60"
)
COST_PER_MILE_SQL_EXPR = _R2.format(
    x="CASE WHEN trip_distance > 0 THEN total_amount / trip_distance ELSE 0 END"
)
TIP_PERCENTAGE_SQL_EXPR = _R2.format(
    x="CASE WHEN total_amount > 0 THEN tip_amount / total_amount * 100 ELSE 0 END"
)
CALENDAR_SQL_EXPRS = (
    "CAST(timezone('UTC', lpep_pickup_datetime) AS DATE) AS trip_pickup_date, "
    "CAST(month(timezone('UTC', lpep_pickup_datetime)) AS INTEGER) AS trip_month, "
    "CAST(year(timezone('UTC', lpep_pickup_datetime)) AS INTEGER) AS trip_year"
)
KEPT_TRIP_COLUMNS_SQL = (
    "VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, RatecodeID, "
    "PULocationID, DOLocationID, passenger_count, trip_distance, fare_amount, "
    "extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, "
    "total_amount, payment_type, trip_type, congestion_surcharge"
)
VALID_TRIP_SQL_PREDICATE = "trip_distance > 0 AND total_amount > 0 AND passenger_count > 0"

REFINED_TRIPS_SQL = f"""
SELECT {KEPT_TRIP_COLUMNS_SQL},
       {CALENDAR_SQL_EXPRS},
       {DURATION_SQL_EXPR} AS trip_duration_mins,
       {COST_PER_MILE_SQL_EXPR} AS cost_per_mile,
       {TIP_PERCENTAGE_SQL_EXPR} AS tip_percentage
FROM trip_records
WHERE {VALID_TRIP_SQL_PREDICATE}
"""

VALID_TRIPS_SQL = f"SELECT * FROM trip_records WHERE {VALID_TRIP_SQL_PREDICATE}"

TRIP_DURATION_SQL = f"SELECT *, {DURATION_SQL_EXPR} AS trip_duration_mins FROM trip_records"

TRIP_CALENDAR_SQL = f"SELECT *, {CALENDAR_SQL_EXPRS} FROM trip_records"

TRIP_COST_PER_MILE_SQL = f"SELECT *, {COST_PER_MILE_SQL_EXPR} AS cost_per_mile FROM trip_records"

TRIP_TIP_PERCENTAGE_SQL = (
    f"SELECT *, {TIP_PERCENTAGE_SQL_EXPR} AS tip_percentage FROM trip_records"
)

TRIP_COLUMNS_DROP_SQL = f"SELECT {KEPT_TRIP_COLUMNS_SQL} FROM trip_records"

TRIP_TYPE_RENAME_SQL = "SELECT trip_type, description AS trip_description FROM trip_types"

ZONE_PARTS_SQL_EXPRS = (
    "string_split(zone, '/')[1] AS zone1, string_split(zone, '/')[2] AS zone2"
)

ZONE_NAME_PARTS_SQL = f"SELECT *, {ZONE_PARTS_SQL_EXPRS} FROM taxi_zones"

STAGE_PREVIEW_ORDERED_SQL = f"""
SELECT *, {ZONE_PARTS_SQL_EXPRS} FROM taxi_zones
ORDER BY location_id ASC NULLS FIRST, zone ASC NULLS FIRST,
         borough ASC NULLS FIRST, service_zone ASC NULLS FIRST
LIMIT 10
"""

QUARANTINE_REASONS_SQL_EXPR = """list_filter([
    CASE WHEN NOT coalesce(trip_distance > 0, false) THEN 'distance' END,
    CASE WHEN NOT coalesce(total_amount > 0, false) THEN 'total' END,
    CASE WHEN NOT coalesce(passenger_count > 0, false) THEN 'passengers' END
  ], lambda x: x IS NOT NULL)"""

REJECTED_TRIPS_SQL = f"""
SELECT *, {QUARANTINE_REASONS_SQL_EXPR} AS reasons
FROM trip_records
WHERE NOT coalesce({VALID_TRIP_SQL_PREDICATE}, false)
"""


# --- Spark jobs ------------------------------------------------------------


def refined_trips(spark: SparkSession, root: str) -> DataFrame:
    """Every valid raw trip in the 24-column silver layout."""
    return R.refine_trips(tables.trip_records(spark, root))


def valid_trips(spark: SparkSession, root: str) -> DataFrame:
    """Raw trips with positive distance, total and passenger count."""
    return R.keep_positive(tables.trip_records(spark, root))


def trips_with_duration(spark: SparkSession, root: str) -> DataFrame:
    return R.add_duration(tables.trip_records(spark, root))


def trips_with_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Calendar columns, applied twice to show the operator is idempotent."""
    return R.add_calendar(R.add_calendar(tables.trip_records(spark, root)))


def trips_with_cost_per_mile(spark: SparkSession, root: str) -> DataFrame:
    return R.add_cost_per_mile(tables.trip_records(spark, root))


def trips_with_tip_percentage(spark: SparkSession, root: str) -> DataFrame:
    return R.add_tip_percentage(tables.trip_records(spark, root))


def trips_without_unused_columns(spark: SparkSession, root: str) -> DataFrame:
    return R.drop_unused_trip_columns(tables.trip_records(spark, root))


def trip_types_renamed(spark: SparkSession, root: str) -> DataFrame:
    return R.refine_trip_types(tables.trip_types(spark, root))


def zones_with_name_parts(spark: SparkSession, root: str) -> DataFrame:
    return R.refine_zones(tables.taxi_zones(spark, root))


def zone_preview_ordered(spark: SparkSession, root: str) -> DataFrame:
    """First ten refined zones by location_id, zone, borough, service_zone."""
    zones = R.refine_zones(tables.taxi_zones(spark, root))
    return R.preview(zones, 10, ["location_id", "zone", "borough", "service_zone"])


def rejected_trips(spark: SparkSession, root: str) -> DataFrame:
    """Raw trips the validity filter removes, each with its broken rules."""
    return R.rejected_rows(tables.trip_records(spark, root))
