"""The reporting mart: one row per code in each dimension, and daily trip facts that refer to them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.operators.lookups import join_lookup, trip_type_labels, zone_names
from triplake.plans.lake import GOLD_TRIP_TABLE, GOLD_TRIP_TYPE_TABLE, GOLD_ZONE_TABLE, Layout
from triplake.sinks import publish_managed_table
from triplake.sources import read_table

ZONE_DIMENSION = "zone_dimension"
TRIP_TYPE_DIMENSION = "trip_type_dimension"
DAILY_TRIPS = "daily_trip_facts"


def zone_dimension(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """(location_id, borough, zone) for each code that is listed or used by a trip; names may be NULL."""
    names = zone_names(zones)
    used = trips.select(F.explode(F.array("PULocationID", "DOLocationID")).alias("location_id"))
    codes = used.union(names.select("location_id")).where("location_id IS NOT NULL").distinct()
    return codes.join(names, "location_id", "left")


def trip_type_dimension(trips: DataFrame, trip_types: DataFrame) -> DataFrame:
    """(trip_type, trip_description) for each code that is listed or used by a trip."""
    labels = trip_type_labels(trip_types.withColumnRenamed("trip_description", "description"))
    codes = trips.select("trip_type").union(labels.select("trip_type")).where("trip_type IS NOT NULL").distinct()
    return codes.join(labels, "trip_type", "left")


def daily_trip_facts(trips: DataFrame) -> DataFrame:
    """Trips, revenue and tips per pickup day, pickup code and trip type, NULL being a value of its own."""
    return trips.groupBy("trip_pickup_date", "PULocationID", "trip_type").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.coalesce(F.sum("tip_amount"), F.lit(0.0)).alias("tips"),
    )


def check_references(facts: DataFrame, dimension: DataFrame, fact_key: str, key: str) -> None:
    """Raise unless each non-NULL code in the facts has exactly one row in the dimension."""
    codes = facts.select(F.col(fact_key).alias(key)).where(F.col(key).isNotNull()).distinct()
    rows = dimension.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    wrong = codes.join(rows, key, "left").where(F.coalesce("n", F.lit(0)) != 1).limit(5).collect()
    if wrong:
        raise ValueError(f"{fact_key} without exactly one dimension row, such as {[r[key] for r in wrong]}")


def build_mart(spark: SparkSession, layout: Layout) -> DataFrame:
    """Publish both dimensions and the facts from the gold tables; returns the facts with their names."""
    trips = read_table(spark, layout.table(GOLD_TRIP_TABLE))
    contents = {
        ZONE_DIMENSION: zone_dimension(trips, read_table(spark, layout.table(GOLD_ZONE_TABLE))),
        TRIP_TYPE_DIMENSION: trip_type_dimension(trips, read_table(spark, layout.table(GOLD_TRIP_TYPE_TABLE))),
        DAILY_TRIPS: daily_trip_facts(trips),
    }
    for name, rows in contents.items():
        publish_managed_table(rows, layout.table(name), layout.table_format)
    zones, types, facts = (read_table(spark, layout.table(name)) for name in contents)
    check_references(facts, zones, "PULocationID", "location_id")
    check_references(facts, types, "trip_type", "trip_type")
    named = join_lookup(facts, zones, "PULocationID", "location_id", {"borough": "borough", "zone": "zone"})
    named = join_lookup(named, types, "trip_type", "trip_type", {"trip_description": "trip_description"})
    return named.select(
        "trip_pickup_date", "PULocationID", "trip_type", "borough", "zone", "trip_description", "trips", "revenue", "tips"
    )
