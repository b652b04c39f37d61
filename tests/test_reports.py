"""Reports and quality checks against DuckDB statements of the same results."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same, duck
from triplake.plans import analytics as A
from triplake.plans import quality as Q

CASES = [
    (A.trips_with_zone_names, A.TRIPS_WITH_ZONE_NAMES_SQL),
    (A.trips_with_trip_type_label, A.TRIPS_WITH_TRIP_TYPE_LABEL_SQL),
    (A.daily_trip_summary, A.DAILY_TRIP_SUMMARY_SQL),
    (A.monthly_vendor_revenue, A.MONTHLY_VENDOR_REVENUE_SQL),
    (A.zone_pickup_totals, A.ZONE_PICKUP_TOTALS_SQL),
    (A.borough_flow_matrix, A.BOROUGH_FLOW_MATRIX_SQL),
    (A.top_routes, A.TOP_ROUTES_SQL),
    (A.hourly_demand_profile, A.HOURLY_DEMAND_PROFILE_SQL),
    (A.payment_tip_share, A.PAYMENT_TIP_SHARE_SQL),
    (A.revenue_rollup_borough_zone, A.REVENUE_ROLLUP_BOROUGH_ZONE_SQL),
    (A.vendor_payment_cube, A.VENDOR_PAYMENT_CUBE_SQL),
    (A.approx_heavy_zones, A.HEAVY_ZONES_SQL),
    (A.zone_daily_rolling_7day, A.ZONE_DAILY_ROLLING_7DAY_SQL),
    (A.zone_monthly_revenue_rank, A.ZONE_MONTHLY_REVENUE_RANK_SQL),
    (A.vendor_cumulative_revenue, A.VENDOR_CUMULATIVE_REVENUE_SQL),
    (A.zone_month_pivot, A.ZONE_MONTH_PIVOT_SQL),
    (A.borough_month_over_month, A.BOROUGH_MONTH_OVER_MONTH_SQL),
    (A.fare_outliers_by_zone, A.FARE_OUTLIERS_BY_ZONE_SQL),
    (A.busiest_hour_per_zone, A.BUSIEST_HOUR_PER_ZONE_SQL),
    (A.duration_percentiles_monthly, A.DURATION_PERCENTILES_MONTHLY_SQL),
    (A.zone_longest_pickup_gap, A.ZONE_LONGEST_PICKUP_GAP_SQL),
    (Q.trip_rule_violations_summary, Q.TRIP_RULE_VIOLATIONS_SUMMARY_SQL),
    (Q.duplicate_trip_report, Q.DUPLICATE_TRIP_REPORT_SQL),
    (Q.trips_deduplicated, Q.TRIPS_DEDUPLICATED_SQL),
    (Q.pickup_out_of_period, Q.PICKUP_OUT_OF_PERIOD_SQL),
    (Q.implausible_durations, Q.IMPLAUSIBLE_DURATIONS_SQL),
    (Q.implausible_speeds, Q.IMPLAUSIBLE_SPEEDS_SQL),
    (Q.charge_total_mismatch, Q.CHARGE_TOTAL_MISMATCH_SQL),
    (Q.orphan_zone_codes, Q.ORPHAN_ZONE_CODES_SQL),
    (Q.orphan_trip_type_codes, Q.ORPHAN_TRIP_TYPE_CODES_SQL),
    (Q.zone_lookup_conflicts, Q.ZONE_LOOKUP_CONFLICTS_SQL),
    (Q.trip_column_profile, Q.TRIP_COLUMN_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb(spark, job, sql, folder):
    from tests.conftest import scale_dir

    root = scale_dir(folder)
    assert_same(job(spark, root), duck(root), sql, ordered="ORDER BY route_rank" in sql)
