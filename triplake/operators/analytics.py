"""Aggregations over refined trips.

Every report groups first, with Spark's partial (map-side) aggregation, and
only then joins lookups or applies windows, so the expensive steps see one
row per group instead of one row per trip. Windows always run over such
pre-aggregated rows (days per zone, months per borough), never over raw trips
of a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplake.operators.lookups import join_lookup, zone_names
from triplake.operators.quantiles import nearest_rank_quantiles
from triplake.session import materialize

PICKUP = "lpep_pickup_datetime"
NAME_COLUMNS = {"borough": "borough", "zone": "zone"}


def daily_summary(trips: DataFrame) -> DataFrame:
    return trips.groupBy("trip_pickup_date").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("passenger_count").alias("passengers"),
        F.sum("total_amount").alias("revenue"),
        F.avg("trip_duration_mins").alias("avg_duration_mins"),
        F.avg("tip_percentage").alias("avg_tip_percentage"),
    )


def monthly_vendor_revenue(trips: DataFrame) -> DataFrame:
    return trips.groupBy("trip_year", "trip_month", "VendorID").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.coalesce(F.sum("tip_amount"), F.lit(0.0)).alias("tips"),
        F.avg("cost_per_mile").alias("avg_cost_per_mile"),
    )


def zone_pickup_totals(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and revenue per pickup code, its names and its share of all trips.

    The share's denominator is a window over the per-zone totals, which hold
    one row per code, never over the trips themselves.
    """
    per_zone = trips.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue")
    )
    named = join_lookup(per_zone, zone_names(zones), "PULocationID", "location_id", NAME_COLUMNS)
    share = F.col("trips") / F.sum("trips").over(Window.partitionBy())
    return named.select("PULocationID", "borough", "zone", "trips", "revenue", share.alias("trip_share"))


def route_counts(trips: DataFrame, *measures) -> DataFrame:
    """Rows (and any extra aggregates) per (PULocationID, DOLocationID) pair."""
    return trips.groupBy("PULocationID", "DOLocationID").agg(
        F.count(F.lit(1)).alias("trips"), *measures
    )


def borough_flow_matrix(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and revenue between pickup and drop-off boroughs.

    Trips collapse to one row per location pair before the two lookups are
    joined, so the joins see at most codes x codes rows.
    """
    pairs = route_counts(trips, F.sum("total_amount").alias("revenue"))
    names = zone_names(zones)
    pairs = join_lookup(pairs, names, "PULocationID", "location_id", {"borough": "pickup_borough"})
    pairs = join_lookup(pairs, names, "DOLocationID", "location_id", {"borough": "dropoff_borough"})
    return pairs.groupBy("pickup_borough", "dropoff_borough").agg(
        F.sum("trips").alias("trips"), F.sum("revenue").alias("revenue")
    )


def top_routes(trips: DataFrame, n: int = 10) -> DataFrame:
    """The `n` most frequent location pairs (ties by codes), ranked 1..n.

    `orderBy(...).limit(n)` plans as a distributed top-k; only `n` rows meet
    in the final window.
    """
    top = (
        route_counts(trips)
        .orderBy(F.desc("trips"), F.asc("PULocationID"), F.asc("DOLocationID"))
        .limit(n)
    )
    rank = F.row_number().over(
        Window.orderBy(F.desc("trips"), F.asc("PULocationID"), F.asc("DOLocationID"))
    )
    return top.select(rank.cast("int").alias("route_rank"), "PULocationID", "DOLocationID", "trips")


def iso_weekday(ts) -> F.Column:
    """1 = Monday ... 7 = Sunday."""
    return (F.weekday(ts) + 1).cast("int")


def hourly_demand_profile(trips: DataFrame) -> DataFrame:
    return (
        trips.where(F.col(PICKUP).isNotNull())
        .groupBy(iso_weekday(PICKUP).alias("weekday"), F.hour(PICKUP).cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).alias("trips"), F.avg("trip_duration_mins").alias("avg_duration_mins"))
    )


def payment_tip_share(trips: DataFrame) -> DataFrame:
    tipped = F.when(F.col("tip_amount") > 0, 1.0).otherwise(0.0)
    return trips.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("tip_percentage").alias("avg_tip_percentage"),
        F.avg(tipped).alias("tipped_share"),
    )


def revenue_rollup_borough_zone(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """ROLLUP(borough, zone) of pickup revenue with an explicit level column.

    A row that stands for no trip joins the totals per code, so that the grand
    total is there (0 trips) even when there are no trips.
    """
    per_code = trips.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue")
    )
    named = join_lookup(per_code, zone_names(zones), "PULocationID", "location_id", NAME_COLUMNS)
    no_trip = trips.sparkSession.range(1).select(
        F.lit(None).cast("string").alias("borough"),
        F.lit(None).cast("string").alias("zone"),
        F.lit(0).cast("bigint").alias("trips"),
        F.lit(None).cast("double").alias("revenue"),
    )
    rolled = (
        named.select("borough", "zone", "trips", "revenue")
        .union(no_trip)
        .rollup("borough", "zone")
        .agg(F.sum("trips").alias("trips"), F.sum("revenue").alias("revenue"), F.grouping_id().alias("gid"))
        .where((F.col("trips") > 0) | (F.col("gid") == 3))
    )
    level = (
        F.when(F.col("gid") == 0, F.lit("zone"))
        .when(F.col("gid") == 1, F.lit("borough"))
        .otherwise(F.lit("total"))
    )
    return rolled.select(level.alias("level"), "borough", "zone", "trips", "revenue")


def vendor_payment_cube(trips: DataFrame) -> DataFrame:
    """CUBE(VendorID, payment_type) with flags telling subtotals from NULL values.

    Trips are first summed per pair of codes, so that the cube copies those few rows.
    """
    pairs = trips.groupBy("VendorID", "payment_type").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue")
    )
    cubed = pairs.cube("VendorID", "payment_type").agg(
        F.grouping("VendorID").alias("g_vendor"),
        F.grouping("payment_type").alias("g_payment"),
        F.coalesce(F.sum("trips"), F.lit(0)).alias("trips"),
        F.sum("revenue").alias("revenue"),
    )
    return cubed.select(
        (F.col("g_vendor") == 0).alias("by_vendor"),
        (F.col("g_payment") == 0).alias("by_payment"),
        "VendorID",
        "payment_type",
        "trips",
        "revenue",
    )


def approx_distinct_routes(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct location pairs per pickup month."""
    route = F.struct("PULocationID", "DOLocationID")
    return (
        trips.where(F.col("trip_year").isNotNull() & F.col("trip_month").isNotNull())
        .groupBy("trip_year", "trip_month")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.approx_count_distinct(route, rsd).cast("double").alias("approx_routes"),
        )
    )


def approx_duration_quantiles(trips: DataFrame, zones: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Mergeable-sketch median and 90th percentile of duration per pickup borough."""
    named = join_lookup(
        trips.where(F.col("trip_duration_mins").isNotNull()).select("PULocationID", "trip_duration_mins"),
        zone_names(zones),
        "PULocationID",
        "location_id",
        {"borough": "borough"},
    )
    q = F.percentile_approx("trip_duration_mins", [0.5, 0.9], accuracy)
    return (
        named.groupBy("borough")
        .agg(F.count(F.lit(1)).alias("trips"), q.alias("q"))
        .select("borough", "trips", F.col("q")[0].alias("approx_median"), F.col("q")[1].alias("approx_p90"))
    )


def heavy_zones(trips: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Pickup codes holding at least `min_share` of trips, with their share.

    Counting per code is a partial aggregate: each map task ships one row per
    code it saw, so the skewed zone costs no more than any other. The shares
    are exact, well inside any sketch's error bound.
    """
    per_zone = trips.groupBy("PULocationID").agg(F.count(F.lit(1)).alias("n"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy())
    return per_zone.select("PULocationID", share.alias("approx_share")).where(
        F.col("approx_share") >= min_share
    )


def bernoulli_sample(trips: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each row independently with probability `fraction`.

    Independent per-row draws make the sample stratified in expectation
    within every month (or any other stratum) at once.
    """
    return trips.sample(withReplacement=False, fraction=fraction, seed=seed)


def zone_daily_rolling(trips: DataFrame, days: int = 7) -> DataFrame:
    """Trips per (pickup code, day) and over the trailing `days` calendar days."""
    daily = (
        trips.where(F.col("trip_pickup_date").isNotNull())
        .groupBy("PULocationID", "trip_pickup_date")
        .agg(F.count(F.lit(1)).alias("trips"))
        .withColumn("__day", F.unix_date("trip_pickup_date"))
    )
    w = Window.partitionBy("PULocationID").orderBy("__day").rangeBetween(-(days - 1), 0)
    return daily.select(
        "PULocationID", "trip_pickup_date", "trips", F.sum("trips").over(w).alias("trips_7d")
    )


def zone_monthly_revenue_rank(trips: DataFrame) -> DataFrame:
    monthly = (
        trips.where(F.col("trip_year").isNotNull() & F.col("trip_month").isNotNull())
        .groupBy("trip_year", "trip_month", "PULocationID")
        .agg(F.sum("total_amount").alias("revenue"))
    )
    w = Window.partitionBy("trip_year", "trip_month").orderBy(F.desc("revenue"))
    return monthly.withColumn("revenue_rank", F.rank().over(w).cast("int"))


def vendor_cumulative_revenue(trips: DataFrame) -> DataFrame:
    daily = (
        trips.where(F.col("trip_pickup_date").isNotNull())
        .groupBy("VendorID", "trip_pickup_date")
        .agg(F.sum("total_amount").alias("revenue"))
    )
    w = (
        Window.partitionBy("VendorID")
        .orderBy("trip_pickup_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.withColumn("cumulative_revenue", F.sum("revenue").over(w))


def zone_month_pivot(trips: DataFrame, year: int = 2024) -> DataFrame:
    """Trip counts per pickup code spread over twelve month columns m01..m12.

    Listing the pivot values up front saves the extra job that would discover
    them.
    """
    months = list(range(1, 13))
    pivoted = (
        trips.where(F.col("trip_year") == year)
        .groupBy("PULocationID")
        .pivot("trip_month", months)
        .agg(F.count(F.lit(1)))
    )
    return pivoted.select(
        "PULocationID",
        *[F.coalesce(F.col(str(m)), F.lit(0)).cast("bigint").alias(f"m{m:02d}") for m in months],
    )


def borough_month_over_month(trips: DataFrame, zones: DataFrame) -> DataFrame:
    per_code = (
        trips.where(F.col("trip_year").isNotNull() & F.col("trip_month").isNotNull())
        .groupBy("PULocationID", "trip_year", "trip_month")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    named = join_lookup(per_code, zone_names(zones), "PULocationID", "location_id", {"borough": "pickup_borough"})
    monthly = (
        named.groupBy("pickup_borough", "trip_year", "trip_month")
        .agg(F.sum("trips").alias("trips"))
        .withColumn("__m", F.col("trip_year") * 12 + F.col("trip_month"))
    )
    w = Window.partitionBy("pickup_borough").orderBy("__m")
    prev = F.when(F.lag("__m").over(w) == F.col("__m") - 1, F.lag("trips").over(w)).otherwise(F.lit(0))
    with_prev = monthly.withColumn("prev_trips", prev.cast("bigint"))
    growth = F.when(
        F.col("prev_trips") > 0, (F.col("trips") - F.col("prev_trips")) / F.col("prev_trips")
    )
    return with_prev.select(
        "pickup_borough", "trip_year", "trip_month", "trips", "prev_trips", growth.alias("growth")
    )


def fare_outliers_by_zone(trips: DataFrame, k: float = 3.0) -> DataFrame:
    """Trips whose cost per mile exceeds their zone's q75 + k * (q75 - q25).

    The fences are written once, since they are counted before they are joined.
    """
    fences = nearest_rank_quantiles(
        trips, ["PULocationID"], "cost_per_mile", {"q25": 0.25, "q75": 0.75}
    ).select(
        "PULocationID",
        (F.col("q75") + F.lit(k) * (F.col("q75") - F.col("q25"))).alias("upper_fence"),
    )
    fences = materialize(fences, "zone-fences")
    flagged = join_lookup(trips, fences, "PULocationID", "PULocationID", {"upper_fence": "upper_fence"})
    return flagged.where(F.col("cost_per_mile") > F.col("upper_fence"))


def busiest_hour_per_zone(trips: DataFrame) -> DataFrame:
    per_hour = (
        trips.where(F.col(PICKUP).isNotNull())
        .groupBy("PULocationID", F.hour(PICKUP).cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    best = F.max(F.struct(F.col("trips"), (-F.col("hour")).alias("neg_hour")))
    return per_hour.groupBy("PULocationID").agg(best.alias("b")).select(
        "PULocationID", (-F.col("b.neg_hour")).cast("int").alias("peak_hour"), F.col("b.trips").alias("trips")
    )


def duration_percentiles_monthly(trips: DataFrame) -> DataFrame:
    kept = trips.where(F.col("trip_year").isNotNull() & F.col("trip_month").isNotNull())
    q = nearest_rank_quantiles(
        kept, ["trip_year", "trip_month"], "trip_duration_mins", {"median_mins": 0.5, "p90_mins": 0.9}, "trips"
    )
    return q.select("trip_year", "trip_month", "trips", "median_mins", "p90_mins")


def _gap(start, end) -> F.Column:
    """A gap as (whole seconds, negated start) so `max` prefers the earliest start."""
    return F.struct(
        F.floor((end - start) / F.lit(1_000_000)).alias("secs"), (-start).alias("neg_start")
    )


def longest_pickup_gap(trips: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Longest stretch without a pickup per zone, in whole seconds, and its start.

    Two levels keep a hot zone from landing in one task: gaps are first found
    inside (zone, time bucket) partitions, then the gap across each bucket
    boundary comes from per-bucket first/last times, one row per bucket.
    Ties go to the earliest start.
    """
    us = F.unix_micros(PICKUP)
    bucket_us = bucket_seconds * 1_000_000
    pts = trips.where(F.col(PICKUP).isNotNull()).select(
        "PULocationID", us.alias("__t"), F.floor(us / F.lit(bucket_us)).alias("__b")
    )
    w_in = Window.partitionBy("PULocationID", "__b").orderBy("__t")
    inner = pts.withColumn("__prev", F.lag("__t").over(w_in))
    buckets = inner.groupBy("PULocationID", "__b").agg(
        F.min("__t").alias("__first"),
        F.max("__t").alias("__last"),
        F.max(F.when(F.col("__prev").isNotNull(), _gap(F.col("__prev"), F.col("__t")))).alias("__best"),
    )
    w_b = Window.partitionBy("PULocationID").orderBy("__b")
    prev_last = F.lag("__last").over(w_b)
    across = buckets.withColumn(
        "__edge", F.when(prev_last.isNotNull(), _gap(prev_last, F.col("__first")))
    )
    best = across.groupBy("PULocationID").agg(
        F.greatest(F.max("__best"), F.max("__edge")).alias("g")
    )
    return best.where(F.col("g").isNotNull()).select(
        "PULocationID",
        F.col("g.secs").cast("bigint").alias("gap_seconds"),
        F.timestamp_micros(-F.col("g.neg_start")).alias("gap_start"),
    )
