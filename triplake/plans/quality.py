"""Data-quality reports over the raw trip feed and the lookups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from triplake import tables
from triplake.operators import quality as Q
from triplake.schemas import VALIDITY_COLUMNS

# The raw feed's stored columns: the 20 declared ones plus airport_fee.
STORED_TRIP_COLUMNS = [
    "VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime", "store_and_fwd_flag",
    "RatecodeID", "PULocationID", "DOLocationID", "passenger_count", "trip_distance",
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee",
    "improvement_surcharge", "total_amount", "payment_type", "trip_type",
    "congestion_surcharge", "airport_fee",
]

# --- DuckDB statements of the same results --------------------------------

TRIP_RULE_VIOLATIONS_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS rule, count(*) FILTER (WHERE {c} IS NULL) AS null_rows, "
    f"count(*) FILTER (WHERE {c} <= 0) AS nonpositive_rows FROM trip_records"
    for c in VALIDITY_COLUMNS
)

DUPLICATE_TRIP_REPORT_SQL = (
    "SELECT *, count(*) AS copies FROM trip_records GROUP BY ALL HAVING count(*) >= 2"
)

TRIPS_DEDUPLICATED_SQL = "SELECT DISTINCT * FROM trip_records"

PICKUP_OUT_OF_PERIOD_SQL = """
SELECT *, year(timezone('UTC', lpep_pickup_datetime))::INTEGER AS pickup_year
FROM trip_records
WHERE lpep_pickup_datetime < TIMESTAMPTZ '2024-01-01 00:00:00+00'
   OR lpep_pickup_datetime >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
"""

IMPLAUSIBLE_DURATIONS_SQL = """
SELECT * EXCLUDE (s), CASE WHEN s <= 0 THEN 'not_after' ELSE 'over_day' END AS issue, s AS seconds
FROM (SELECT *, date_diff('second', timezone('UTC', lpep_pickup_datetime),
                       timezone('UTC', lpep_dropoff_datetime)) AS s FROM trip_records)
WHERE s <= 0 OR s > 86400
"""

IMPLAUSIBLE_SPEEDS_SQL = """
SELECT * EXCLUDE (s), trip_distance / (s / 3600.0) AS speed_mph
FROM (SELECT *, date_diff('second', timezone('UTC', lpep_pickup_datetime),
                       timezone('UTC', lpep_dropoff_datetime)) AS s FROM trip_records)
WHERE s > 0 AND trip_distance > 0 AND trip_distance / (s / 3600.0) > 100
"""

CHARGE_TOTAL_MISMATCH_SQL = """
SELECT *, total_amount - charges_sum AS difference FROM (
  SELECT *, coalesce(fare_amount, 0) + coalesce(extra, 0) + coalesce(mta_tax, 0)
          + coalesce(tip_amount, 0) + coalesce(tolls_amount, 0) + coalesce(ehail_fee, 0)
          + coalesce(improvement_surcharge, 0) + coalesce(congestion_surcharge, 0) AS charges_sum
  FROM trip_records)
WHERE total_amount IS NOT NULL AND abs(total_amount - charges_sum) > 0.01
"""

ORPHAN_ZONE_CODES_SQL = """
WITH pu AS (SELECT PULocationID AS code, count(*) AS n FROM trip_records GROUP BY 1),
     do_ AS (SELECT DOLocationID AS code, count(*) AS n FROM trip_records GROUP BY 1),
     used AS (SELECT code FROM pu UNION SELECT code FROM do_)
SELECT u.code, coalesce(pu.n, 0) AS pickup_trips, coalesce(do_.n, 0) AS dropoff_trips
FROM used u LEFT JOIN pu ON pu.code = u.code LEFT JOIN do_ ON do_.code = u.code
WHERE u.code NOT IN (SELECT location_id FROM taxi_zones)
"""

ORPHAN_TRIP_TYPE_CODES_SQL = """
SELECT trip_type, count(*) AS trips FROM trip_records
WHERE trip_type IS NOT NULL AND trip_type NOT IN (SELECT trip_type FROM trip_types)
GROUP BY trip_type
"""

ZONE_LOOKUP_CONFLICTS_SQL = """
SELECT location_id, sum(n)::BIGINT AS rows, count(*) AS distinct_rows FROM (
  SELECT location_id, borough, zone, service_zone, count(*) AS n FROM taxi_zones GROUP BY ALL)
GROUP BY location_id HAVING sum(n) >= 2
"""

TRIP_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"count(DISTINCT {c}) AS distinct_count FROM trip_records"
    for c in STORED_TRIP_COLUMNS
)


# --- Spark jobs ------------------------------------------------------------


def trip_rule_violations_summary(spark: SparkSession, root: str) -> DataFrame:
    return Q.rule_violation_summary(tables.trip_records(spark, root))


def duplicate_trip_report(spark: SparkSession, root: str) -> DataFrame:
    return Q.duplicate_rows(tables.trip_records(spark, root))


def trips_deduplicated(spark: SparkSession, root: str) -> DataFrame:
    return Q.distinct_rows(tables.trip_records(spark, root))


def pickup_out_of_period(spark: SparkSession, root: str) -> DataFrame:
    return Q.pickups_outside(
        tables.trip_records(spark, root), dt.datetime(2024, 1, 1), dt.datetime(2025, 1, 1)
    )


def implausible_durations(spark: SparkSession, root: str) -> DataFrame:
    return Q.implausible_durations(tables.trip_records(spark, root))


def implausible_speeds(spark: SparkSession, root: str) -> DataFrame:
    return Q.implausible_speeds(tables.trip_records(spark, root), 100.0)


def charge_total_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return Q.charge_total_mismatch(tables.trip_records(spark, root))


def orphan_zone_codes(spark: SparkSession, root: str) -> DataFrame:
    return Q.orphan_zone_codes(tables.trip_records(spark, root), tables.taxi_zones(spark, root))


def orphan_trip_type_codes(spark: SparkSession, root: str) -> DataFrame:
    return Q.orphan_trip_type_codes(tables.trip_records(spark, root), tables.trip_types(spark, root))


def zone_lookup_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return Q.lookup_key_conflicts(tables.taxi_zones(spark, root), "location_id")


def trip_column_profile(spark: SparkSession, root: str) -> DataFrame:
    return Q.column_profile(tables.trip_records(spark, root))
