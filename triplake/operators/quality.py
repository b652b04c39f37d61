"""Data-quality checks over the raw trip feed and the lookups.

Each check is a filter, a grouped count or an anti-join; counts are
partial aggregates, so even a group of copies that holds a large share of
the feed collapses on the map side before it is shuffled.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.functions import seconds_between
from triplake.schemas import VALIDITY_COLUMNS

PICKUP = "lpep_pickup_datetime"
DROPOFF = "lpep_dropoff_datetime"

# Itemised charges that should add up to total_amount, in feed order.
CHARGE_COLUMNS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "congestion_surcharge",
]


def rule_violation_summary(trips: DataFrame, columns: Sequence[str] = VALIDITY_COLUMNS) -> DataFrame:
    """Per validity rule: rows missing the value and rows with a value <= 0.

    One scan computes all counts; `stack` then turns the single wide row
    into one row per rule.
    """
    aggs = []
    for c in columns:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__null"))
        aggs.append(F.count_if(F.col(c) <= 0).alias(f"{c}__nonpos"))
    wide = trips.agg(*aggs)
    pieces = ", ".join(f"'{c}', `{c}__null`, `{c}__nonpos`" for c in columns)
    return wide.selectExpr(
        f"stack({len(columns)}, {pieces}) AS (rule, null_rows, nonpositive_rows)"
    )


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Groups of identical rows (NULL equal to NULL) with at least two copies."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row, comparing every column."""
    return df.distinct()


def pickups_outside(
    trips: DataFrame,
    start: dt.datetime = dt.datetime(2024, 1, 1),
    end: dt.datetime = dt.datetime(2025, 1, 1),
) -> DataFrame:
    """Trips picked up before `start` or at/after `end` (session time zone)."""
    ts = F.col(PICKUP)
    lo = F.to_timestamp(F.lit(start.strftime("%Y-%m-%d %H:%M:%S")))
    hi = F.to_timestamp(F.lit(end.strftime("%Y-%m-%d %H:%M:%S")))
    return trips.where((ts < lo) | (ts >= hi)).withColumn("pickup_year", F.year(ts))


def implausible_durations(trips: DataFrame, max_seconds: int = 86400) -> DataFrame:
    """Trips whose drop-off is not after pickup, or more than `max_seconds` after."""
    s = seconds_between(PICKUP, DROPOFF)
    issue = F.when(s <= 0, F.lit("not_after")).when(s > max_seconds, F.lit("over_day"))
    return (
        trips.withColumn("seconds", s)
        .withColumn("issue", issue)
        .where(F.col("issue").isNotNull())
        .select(*trips.columns, "issue", "seconds")
    )


def implausible_speeds(trips: DataFrame, max_mph: float = 100.0) -> DataFrame:
    """Trips whose average speed, distance over whole-second duration, exceeds `max_mph`.

    Only trips with a positive distance and a positive duration have a
    speed; the others are left to the duration and validity checks.
    """
    s = seconds_between(PICKUP, DROPOFF)
    speed = F.col("trip_distance") / (s / F.lit(3600.0))
    kept = trips.where((s > 0) & (F.col("trip_distance") > 0))
    return kept.withColumn("speed_mph", speed).where(F.col("speed_mph") > max_mph)


def charge_total_mismatch(trips: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Trips whose total differs from the sum of itemised charges by > `tolerance`."""
    charges = F.coalesce(F.col(CHARGE_COLUMNS[0]), F.lit(0.0))
    for c in CHARGE_COLUMNS[1:]:
        charges = charges + F.coalesce(F.col(c), F.lit(0.0))
    out = trips.withColumn("charges_sum", charges).withColumn(
        "difference", F.col("total_amount") - F.col("charges_sum")
    )
    return out.where(F.col("total_amount").isNotNull() & (F.abs("difference") > tolerance))


def orphan_zone_codes(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Location codes used by trips with no zone row, and how often each is used.

    Trips are first reduced to counts per code; the anti-join then runs on
    those few rows against the distinct lookup codes.
    """
    pu = trips.groupBy(F.col("PULocationID").alias("code")).agg(F.count(F.lit(1)).alias("pickup_trips"))
    do = trips.groupBy(F.col("DOLocationID").alias("code")).agg(F.count(F.lit(1)).alias("dropoff_trips"))
    used = pu.join(do, "code", "full_outer").where(F.col("code").isNotNull())
    known = zones.select(F.col("location_id").cast("bigint").alias("code")).distinct()
    return used.join(known, "code", "left_anti").select(
        "code",
        F.coalesce("pickup_trips", F.lit(0)).alias("pickup_trips"),
        F.coalesce("dropoff_trips", F.lit(0)).alias("dropoff_trips"),
    )


def orphan_trip_type_codes(trips: DataFrame, trip_types: DataFrame) -> DataFrame:
    used = trips.where(F.col("trip_type").isNotNull()).groupBy("trip_type").agg(
        F.count(F.lit(1)).alias("trips")
    )
    known = trip_types.select(F.col("trip_type").cast("bigint").alias("trip_type")).distinct()
    return used.join(known, "trip_type", "left_anti")


def lookup_key_conflicts(lookup: DataFrame, key: str = "location_id") -> DataFrame:
    """Keys listed more than once, with their row count and distinct-row count."""
    rows = lookup.groupBy(*lookup.columns).agg(F.count(F.lit(1)).alias("__n"))
    return (
        rows.groupBy(key)
        .agg(F.sum("__n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("rows") >= 2)
        .select(key, "rows", "distinct_rows")
    )


def _value_key(df: DataFrame, column: str) -> F.Column:
    """A string that is equal for two values exactly when Spark groups them together.

    Floating -0.0 folds into 0.0 (and every NaN into one NaN), as Spark's
    grouping does; timestamps use epoch microseconds, which stay distinct
    in any session time zone.
    """
    kind = dict(df.dtypes)[column]
    c = F.col(column)
    if kind in ("double", "float"):
        c = F.when(c == 0, F.lit(0.0)).otherwise(c)
    elif kind == "timestamp":
        c = F.unix_micros(c)
    elif kind == "timestamp_ntz":
        c = F.unix_micros(F.to_timestamp(c))
    return c.cast("string")


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: NULL count and exact number of distinct non-NULL values.

    One scan: each row becomes one (column, value) pair per column, pairs are
    de-duplicated with a map-side combine before the only shuffle, and a
    second aggregate counts them per column. The pairs stream from the
    generator into the hash aggregate without being stored. An empty table
    gives a row of zeros per column.
    """
    names = df.columns
    pairs = df.select(
        F.inline(
            F.array(
                *[F.struct(F.lit(i).alias("k"), _value_key(df, c).alias("v")) for i, c in enumerate(names)]
            )
        )
    )
    distinct_values = pairs.groupBy("k", "v").agg(F.count(F.lit(1)).alias("n"))
    per_column = distinct_values.groupBy("k").agg(
        F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
        F.count("v").alias("distinct_count"),
    )
    columns = df.sparkSession.range(1).select(F.posexplode(F.array(*[F.lit(c) for c in names])).alias("k", "column_name"))
    return columns.join(per_column, "k", "left").select(
        "column_name",
        F.coalesce("null_count", F.lit(0)).alias("null_count"),
        F.coalesce("distinct_count", F.lit(0)).alias("distinct_count"),
    )
