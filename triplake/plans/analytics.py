"""Reports over refined trips, alone or with the zone and trip-type lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triplake import tables
from triplake.operators import analytics as A
from triplake.operators import lookups as L
from triplake.operators.refine import refine_trips
from triplake.plans.refined import REFINED_TRIPS_SQL

# --- DuckDB statements of the same results --------------------------------

REFINED_CTE = f"refined AS ({REFINED_TRIPS_SQL})"

ZONE_NAMES_CTE = """zone_names AS (
  SELECT location_id, borough, zone FROM (
    SELECT location_id::BIGINT AS location_id, borough, zone,
           row_number() OVER (PARTITION BY location_id
                              ORDER BY zone ASC NULLS LAST, borough ASC NULLS LAST) AS rn
    FROM taxi_zones) WHERE rn = 1)"""

TRIPS_WITH_ZONE_NAMES_SQL = f"""
WITH {REFINED_CTE}, {ZONE_NAMES_CTE}
SELECT r.*, pz.borough AS pickup_borough, pz.zone AS pickup_zone,
       dz.borough AS dropoff_borough, dz.zone AS dropoff_zone
FROM refined r
LEFT JOIN zone_names pz ON pz.location_id = r.PULocationID
LEFT JOIN zone_names dz ON dz.location_id = r.DOLocationID
"""

TRIPS_WITH_TRIP_TYPE_LABEL_SQL = f"""
WITH {REFINED_CTE},
labels AS (SELECT trip_type::BIGINT AS trip_type, min(description) AS trip_description
           FROM trip_types GROUP BY 1)
SELECT r.*, l.trip_description FROM refined r LEFT JOIN labels l ON l.trip_type = r.trip_type
"""

DAILY_TRIP_SUMMARY_SQL = f"""
WITH {REFINED_CTE}
SELECT trip_pickup_date, count(*) AS trips, sum(passenger_count)::BIGINT AS passengers,
       sum(total_amount) AS revenue, avg(trip_duration_mins) AS avg_duration_mins,
       avg(tip_percentage) AS avg_tip_percentage
FROM refined GROUP BY trip_pickup_date
"""

MONTHLY_VENDOR_REVENUE_SQL = f"""
WITH {REFINED_CTE}
SELECT trip_year, trip_month, VendorID, count(*) AS trips, sum(total_amount) AS revenue,
       coalesce(sum(tip_amount), 0.0) AS tips, avg(cost_per_mile) AS avg_cost_per_mile
FROM refined GROUP BY trip_year, trip_month, VendorID
"""

ZONE_PICKUP_TOTALS_SQL = f"""
WITH {REFINED_CTE}, {ZONE_NAMES_CTE},
t AS (SELECT PULocationID, count(*) AS trips, sum(total_amount) AS revenue FROM refined GROUP BY 1)
SELECT t.PULocationID, z.borough, z.zone, t.trips, t.revenue,
       t.trips / sum(t.trips) OVER () AS trip_share
FROM t LEFT JOIN zone_names z ON z.location_id = t.PULocationID
"""

BOROUGH_FLOW_MATRIX_SQL = f"""
WITH {REFINED_CTE}, {ZONE_NAMES_CTE}
SELECT pz.borough AS pickup_borough, dz.borough AS dropoff_borough,
       count(*) AS trips, sum(total_amount) AS revenue
FROM refined r
LEFT JOIN zone_names pz ON pz.location_id = r.PULocationID
LEFT JOIN zone_names dz ON dz.location_id = r.DOLocationID
GROUP BY 1, 2
"""

TOP_ROUTES_SQL = f"""
WITH {REFINED_CTE},
c AS (SELECT PULocationID, DOLocationID, count(*) AS trips FROM refined GROUP BY 1, 2)
SELECT (row_number() OVER (ORDER BY trips DESC, PULocationID, DOLocationID))::INTEGER AS route_rank,
       PULocationID, DOLocationID, trips
FROM c ORDER BY route_rank LIMIT 10
"""

HOURLY_DEMAND_PROFILE_SQL = f"""
WITH {REFINED_CTE}
SELECT isodow(timezone('UTC', lpep_pickup_datetime))::INTEGER AS weekday,
       hour(timezone('UTC', lpep_pickup_datetime))::INTEGER AS hour,
       count(*) AS trips, avg(trip_duration_mins) AS avg_duration_mins
FROM refined WHERE lpep_pickup_datetime IS NOT NULL GROUP BY 1, 2
"""

PAYMENT_TIP_SHARE_SQL = f"""
WITH {REFINED_CTE}
SELECT payment_type, count(*) AS trips, avg(tip_percentage) AS avg_tip_percentage,
       avg(CASE WHEN tip_amount > 0 THEN 1.0 ELSE 0.0 END)::DOUBLE AS tipped_share
FROM refined GROUP BY payment_type
"""

REVENUE_ROLLUP_BOROUGH_ZONE_SQL = f"""
WITH {REFINED_CTE}, {ZONE_NAMES_CTE}
SELECT CASE grouping(z.borough, z.zone) WHEN 0 THEN 'zone' WHEN 1 THEN 'borough' ELSE 'total' END AS level,
       z.borough AS borough, z.zone AS zone, count(*) AS trips, sum(total_amount) AS revenue
FROM refined r LEFT JOIN zone_names z ON z.location_id = r.PULocationID
GROUP BY ROLLUP (z.borough, z.zone)
"""

VENDOR_PAYMENT_CUBE_SQL = f"""
WITH {REFINED_CTE}
SELECT grouping(VendorID) = 0 AS by_vendor, grouping(payment_type) = 0 AS by_payment,
       VendorID, payment_type, count(*) AS trips, sum(total_amount) AS revenue
FROM refined GROUP BY CUBE (VendorID, payment_type)
"""

HEAVY_ZONES_SQL = f"""
WITH {REFINED_CTE},
c AS (SELECT PULocationID, count(*) AS n FROM refined GROUP BY 1),
s AS (SELECT PULocationID, n / sum(n) OVER () AS approx_share FROM c)
SELECT PULocationID, approx_share FROM s WHERE approx_share >= 0.01
"""

ZONE_DAILY_ROLLING_7DAY_SQL = f"""
WITH {REFINED_CTE},
d AS (SELECT PULocationID, trip_pickup_date, count(*) AS trips FROM refined
      WHERE trip_pickup_date IS NOT NULL GROUP BY 1, 2)
SELECT PULocationID, trip_pickup_date, trips,
       (sum(trips) OVER (PARTITION BY PULocationID ORDER BY trip_pickup_date
                         RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW))::BIGINT AS trips_7d
FROM d
"""

ZONE_MONTHLY_REVENUE_RANK_SQL = f"""
WITH {REFINED_CTE},
m AS (SELECT trip_year, trip_month, PULocationID, sum(total_amount) AS revenue FROM refined
      WHERE trip_year IS NOT NULL AND trip_month IS NOT NULL GROUP BY 1, 2, 3)
SELECT trip_year, trip_month, PULocationID, revenue,
       (rank() OVER (PARTITION BY trip_year, trip_month ORDER BY revenue DESC))::INTEGER AS revenue_rank
FROM m
"""

VENDOR_CUMULATIVE_REVENUE_SQL = f"""
WITH {REFINED_CTE},
d AS (SELECT VendorID, trip_pickup_date, sum(total_amount) AS revenue FROM refined
      WHERE trip_pickup_date IS NOT NULL GROUP BY 1, 2)
SELECT VendorID, trip_pickup_date, revenue,
       sum(revenue) OVER (PARTITION BY VendorID ORDER BY trip_pickup_date
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_revenue
FROM d
"""

ZONE_MONTH_PIVOT_SQL = f"""
WITH {REFINED_CTE}
SELECT PULocationID,
{", ".join(f"count(*) FILTER (WHERE trip_month = {m}) AS m{m:02d}" for m in range(1, 13))}
FROM refined WHERE trip_year = 2024 GROUP BY PULocationID
"""

BOROUGH_MONTH_OVER_MONTH_SQL = f"""
WITH {REFINED_CTE}, {ZONE_NAMES_CTE},
m AS (SELECT z.borough AS pickup_borough, trip_year, trip_month, count(*) AS trips
      FROM refined r LEFT JOIN zone_names z ON z.location_id = r.PULocationID
      WHERE trip_year IS NOT NULL AND trip_month IS NOT NULL GROUP BY 1, 2, 3)
SELECT a.pickup_borough, a.trip_year, a.trip_month, a.trips,
       coalesce(b.trips, 0) AS prev_trips,
       CASE WHEN coalesce(b.trips, 0) > 0 THEN (a.trips - b.trips) / b.trips END AS growth
FROM m a LEFT JOIN m b
  ON b.pickup_borough IS NOT DISTINCT FROM a.pickup_borough
 AND b.trip_year * 12 + b.trip_month = a.trip_year * 12 + a.trip_month - 1
"""

FARE_OUTLIERS_BY_ZONE_SQL = f"""
WITH {REFINED_CTE},
v AS (SELECT PULocationID, cost_per_mile,
             row_number() OVER (PARTITION BY PULocationID ORDER BY cost_per_mile) AS rn,
             count(*) OVER (PARTITION BY PULocationID) AS n
      FROM refined WHERE cost_per_mile IS NOT NULL),
q AS (SELECT PULocationID,
             min(cost_per_mile) FILTER (WHERE rn * 4 >= n) AS q25,
             min(cost_per_mile) FILTER (WHERE rn * 4 >= 3 * n) AS q75
      FROM v GROUP BY 1)
SELECT r.*, q.q75 + 3 * (q.q75 - q.q25) AS upper_fence
FROM refined r JOIN q ON q.PULocationID = r.PULocationID
WHERE r.cost_per_mile > q.q75 + 3 * (q.q75 - q.q25)
"""

BUSIEST_HOUR_PER_ZONE_SQL = f"""
WITH {REFINED_CTE},
h AS (SELECT PULocationID, hour(timezone('UTC', lpep_pickup_datetime)) AS hour, count(*) AS trips
      FROM refined WHERE lpep_pickup_datetime IS NOT NULL GROUP BY 1, 2)
SELECT PULocationID, hour::INTEGER AS peak_hour, trips FROM (
  SELECT *, row_number() OVER (PARTITION BY PULocationID ORDER BY trips DESC, hour) AS rn FROM h)
WHERE rn = 1
"""

DURATION_PERCENTILES_MONTHLY_SQL = f"""
WITH {REFINED_CTE},
v AS (SELECT trip_year, trip_month, trip_duration_mins AS d,
             row_number() OVER (PARTITION BY trip_year, trip_month ORDER BY trip_duration_mins) AS rn,
             count(*) OVER (PARTITION BY trip_year, trip_month) AS n
      FROM refined
      WHERE trip_year IS NOT NULL AND trip_month IS NOT NULL AND trip_duration_mins IS NOT NULL)
SELECT trip_year, trip_month, max(n) AS trips,
       min(d) FILTER (WHERE rn * 2 >= n) AS median_mins,
       min(d) FILTER (WHERE rn * 10 >= 9 * n) AS p90_mins
FROM v GROUP BY 1, 2
"""

ZONE_LONGEST_PICKUP_GAP_SQL = f"""
WITH {REFINED_CTE},
p AS (SELECT PULocationID, lpep_pickup_datetime AS t,
             lead(lpep_pickup_datetime) OVER (PARTITION BY PULocationID ORDER BY lpep_pickup_datetime) AS nxt
      FROM refined WHERE lpep_pickup_datetime IS NOT NULL),
g AS (SELECT PULocationID, (epoch_us(nxt) - epoch_us(t)) // 1000000 AS gap_seconds, t AS gap_start
      FROM p WHERE nxt IS NOT NULL)
SELECT PULocationID, gap_seconds, gap_start FROM (
  SELECT *, row_number() OVER (PARTITION BY PULocationID ORDER BY gap_seconds DESC, gap_start) AS rn
  FROM g) WHERE rn = 1
"""


# --- Spark jobs ------------------------------------------------------------


def _refined(spark: SparkSession, root: str) -> DataFrame:
    return refine_trips(tables.trip_records(spark, root))


def trips_with_zone_names(spark: SparkSession, root: str) -> DataFrame:
    return L.with_pickup_and_dropoff_names(_refined(spark, root), tables.taxi_zones(spark, root))


def trips_with_trip_type_label(spark: SparkSession, root: str) -> DataFrame:
    return L.with_trip_type_label(_refined(spark, root), tables.trip_types(spark, root))


def daily_trip_summary(spark: SparkSession, root: str) -> DataFrame:
    return A.daily_summary(_refined(spark, root))


def monthly_vendor_revenue(spark: SparkSession, root: str) -> DataFrame:
    return A.monthly_vendor_revenue(_refined(spark, root))


def zone_pickup_totals(spark: SparkSession, root: str) -> DataFrame:
    return A.zone_pickup_totals(_refined(spark, root), tables.taxi_zones(spark, root))


def borough_flow_matrix(spark: SparkSession, root: str) -> DataFrame:
    return A.borough_flow_matrix(_refined(spark, root), tables.taxi_zones(spark, root))


def top_routes(spark: SparkSession, root: str) -> DataFrame:
    return A.top_routes(_refined(spark, root), 10)


def hourly_demand_profile(spark: SparkSession, root: str) -> DataFrame:
    return A.hourly_demand_profile(_refined(spark, root))


def payment_tip_share(spark: SparkSession, root: str) -> DataFrame:
    return A.payment_tip_share(_refined(spark, root))


def revenue_rollup_borough_zone(spark: SparkSession, root: str) -> DataFrame:
    return A.revenue_rollup_borough_zone(_refined(spark, root), tables.taxi_zones(spark, root))


def vendor_payment_cube(spark: SparkSession, root: str) -> DataFrame:
    return A.vendor_payment_cube(_refined(spark, root))


def approx_distinct_routes(spark: SparkSession, root: str) -> DataFrame:
    return A.approx_distinct_routes(_refined(spark, root))


def approx_duration_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return A.approx_duration_quantiles(_refined(spark, root), tables.taxi_zones(spark, root))


def approx_heavy_zones(spark: SparkSession, root: str) -> DataFrame:
    return A.heavy_zones(_refined(spark, root), 0.01)


def trip_stratified_sample(spark: SparkSession, root: str) -> DataFrame:
    return A.bernoulli_sample(_refined(spark, root), 0.01, seed=42)


def zone_daily_rolling_7day(spark: SparkSession, root: str) -> DataFrame:
    return A.zone_daily_rolling(_refined(spark, root), 7)


def zone_monthly_revenue_rank(spark: SparkSession, root: str) -> DataFrame:
    return A.zone_monthly_revenue_rank(_refined(spark, root))


def vendor_cumulative_revenue(spark: SparkSession, root: str) -> DataFrame:
    return A.vendor_cumulative_revenue(_refined(spark, root))


def zone_month_pivot(spark: SparkSession, root: str) -> DataFrame:
    return A.zone_month_pivot(_refined(spark, root), 2024)


def borough_month_over_month(spark: SparkSession, root: str) -> DataFrame:
    return A.borough_month_over_month(_refined(spark, root), tables.taxi_zones(spark, root))


def fare_outliers_by_zone(spark: SparkSession, root: str) -> DataFrame:
    return A.fare_outliers_by_zone(_refined(spark, root), 3.0)


def busiest_hour_per_zone(spark: SparkSession, root: str) -> DataFrame:
    return A.busiest_hour_per_zone(_refined(spark, root))


def duration_percentiles_monthly(spark: SparkSession, root: str) -> DataFrame:
    return A.duration_percentiles_monthly(_refined(spark, root))


def zone_longest_pickup_gap(spark: SparkSession, root: str) -> DataFrame:
    return A.longest_pickup_gap(_refined(spark, root))
