"""Reports that follow trips through time, over a folder of lake tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triplake import tables
from triplake.operators import route_sets
from triplake.operators import timelines as T
from triplake.operators.refine import refine_trips
from triplake.operators.release import public_release
from triplake.plans.analytics import ZONE_NAMES_CTE
from triplake.plans.refined import REFINED_TRIPS_SQL
from triplake.session import materialize

FORWARD_CTE = f"forward AS (SELECT * FROM ({REFINED_TRIPS_SQL}) WHERE lpep_dropoff_datetime > lpep_pickup_datetime)"

TRIPS_UNDER_WAY_SQL = f"""
WITH {FORWARD_CTE},
changes AS (
  SELECT PULocationID, moment, sum(step) AS step FROM (
    SELECT PULocationID, lpep_pickup_datetime AS moment, 1 AS step FROM forward
    UNION ALL SELECT PULocationID, lpep_dropoff_datetime, -1 FROM forward)
  GROUP BY 1, 2),
running AS (SELECT PULocationID, moment, sum(step) OVER (PARTITION BY PULocationID ORDER BY moment) AS trips FROM changes)
SELECT PULocationID, trips::BIGINT AS peak_trips, moment AS peak_start
FROM running QUALIFY row_number() OVER (PARTITION BY PULocationID ORDER BY trips DESC, moment) = 1
"""

NEXT_PICKUP_AFTER_DROPOFF_SQL = f"""
WITH {FORWARD_CTE}
SELECT d.DOLocationID, d.lpep_dropoff_datetime, p.lpep_pickup_datetime AS next_pickup_datetime,
       round((floor(epoch(p.lpep_pickup_datetime)) - floor(epoch(d.lpep_dropoff_datetime))) / 60, 2) AS wait_mins
FROM forward d ASOF LEFT JOIN (SELECT DISTINCT PULocationID, lpep_pickup_datetime FROM forward) p
ON p.PULocationID = d.DOLocationID AND p.lpep_pickup_datetime >= d.lpep_dropoff_datetime
"""

# What the streams give once all input is consumed.
ZONE_BUSY_PERIODS_SQL = f"""
WITH refined AS (SELECT PULocationID, lpep_pickup_datetime AS pickup FROM ({REFINED_TRIPS_SQL}) WHERE lpep_pickup_datetime IS NOT NULL),
parted AS (SELECT *, coalesce(pickup - lag(pickup) OVER by_zone >= INTERVAL 60 MINUTES, true) AS opens FROM refined
           WINDOW by_zone AS (PARTITION BY PULocationID ORDER BY pickup)),
numbered AS (SELECT *, sum(opens::INT) OVER (PARTITION BY PULocationID ORDER BY pickup ROWS UNBOUNDED PRECEDING) AS period FROM parted)
SELECT PULocationID, min(pickup) AS period_start, max(pickup) AS period_end, count(*) AS trips FROM numbered GROUP BY PULocationID, period
"""

_RECORD = ["lpep_pickup_datetime", "lpep_dropoff_datetime", "PULocationID", "DOLocationID", "passenger_count", "trip_distance", "total_amount"]
RESENT_RECORD_MATCHES_SQL = f"""
SELECT a.arrival_id, a.delivered_at, min_by(b.arrival_id, (b.delivered_at, b.arrival_id)) AS original_id, min(b.delivered_at) AS original_delivered_at
FROM trip_arrivals a JOIN trip_arrivals b
ON hash({", ".join("a." + c for c in _RECORD)}) = hash({", ".join("b." + c for c in _RECORD)})
 AND {" AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in _RECORD)}
 AND (b.delivered_at, b.arrival_id) < (a.delivered_at, a.arrival_id) AND b.delivered_at >= a.delivered_at - INTERVAL 14 DAYS
GROUP BY 1, 2
"""

SILENT_ZONE_ALERTS_SQL = """
WITH looked AS (
  SELECT d.delivered_at, t.PULocationID, max(t.lpep_pickup_datetime) AS last_pickup
  FROM (SELECT DISTINCT delivered_at FROM trip_arrivals) d JOIN trip_arrivals t ON t.delivered_at <= d.delivered_at
  WHERE t.lpep_pickup_datetime <= t.delivered_at GROUP BY 1, 2)
SELECT PULocationID, last_pickup, min(delivered_at) AS alerted_at
FROM looked WHERE last_pickup < delivered_at - INTERVAL 7 DAYS GROUP BY 1, 2
"""

DAILY_TOTALS_RESTATED_SQL = f"""
WITH sent AS (SELECT *, row_number() OVER (PARTITION BY {", ".join(_RECORD)} ORDER BY delivered_at, arrival_id) AS copy FROM trip_arrivals),
added AS (
  SELECT lpep_pickup_datetime::DATE AS day, delivered_at, count(*) AS trips, sum(total_amount) AS revenue FROM sent
  WHERE copy = 1 AND lpep_pickup_datetime <= delivered_at AND trip_distance > 0 AND total_amount > 0 AND passenger_count > 0
  GROUP BY 1, 2)
SELECT day AS trip_pickup_date, delivered_at AS published_at, (sum(trips) OVER so_far)::BIGINT AS trips, sum(revenue) OVER so_far AS revenue,
       lead(delivered_at) OVER so_far AS superseded_at
FROM added WINDOW so_far AS (PARTITION BY day ORDER BY delivered_at)
"""

PUBLIC_TRIP_RELEASE_SQL = f"""
WITH t AS (SELECT *, hour(lpep_pickup_datetime)::INT AS pickup_hour FROM ({REFINED_TRIPS_SQL}) WHERE lpep_pickup_datetime IS NOT NULL),
{ZONE_NAMES_CTE},
a AS (SELECT *, count(*) OVER (PARTITION BY PULocationID, DOLocationID, trip_pickup_date, pickup_hour) >= 5 AS one FROM t),
b AS (SELECT *, NOT one AND count(*) FILTER (NOT one) OVER (PARTITION BY PULocationID, DOLocationID, trip_pickup_date) >= 5 AS two FROM a),
c AS (SELECT b.*, p.borough AS pickup_borough, d.borough AS dropoff_borough FROM b
      LEFT JOIN zone_names p ON p.location_id = PULocationID LEFT JOIN zone_names d ON d.location_id = DOLocationID)
SELECT 1 AS level, trip_pickup_date, pickup_hour, PULocationID, DOLocationID, NULL::VARCHAR AS pickup_borough, NULL::VARCHAR AS dropoff_borough,
       count(*) AS trips, sum(total_amount) AS revenue FROM c WHERE one GROUP BY ALL
UNION ALL SELECT 2, trip_pickup_date, NULL, PULocationID, DOLocationID, NULL, NULL, count(*), sum(total_amount) FROM c WHERE two GROUP BY ALL
UNION ALL SELECT 3, trip_pickup_date, NULL, NULL, NULL, pickup_borough, dropoff_borough, count(*), sum(total_amount)
FROM c WHERE NOT one AND NOT two GROUP BY ALL HAVING count(*) >= 5
"""


def public_trip_release(spark: SparkSession, root: str) -> DataFrame:
    return public_release(refine_trips(tables.trip_records(spark, root)), tables.taxi_zones(spark, root))


def trips_under_way(spark: SparkSession, root: str) -> DataFrame:
    return T.trips_under_way(refine_trips(tables.trip_records(spark, root)))


def next_pickup_after_dropoff(spark: SparkSession, root: str) -> DataFrame:
    return T.next_pickup_after_dropoff(refine_trips(tables.trip_records(spark, root)))


def route_sets_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly route sketches are stored first; the comparison reads nothing else."""
    sketches = route_sets.monthly_route_sketches(refine_trips(tables.trip_records(spark, root)))
    return route_sets.route_changes(materialize(sketches, "route-sketches"))
