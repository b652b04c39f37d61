"""Which routes came into use and fell out of use, from one small summary per month.

A month's set of routes is kept as a theta sketch: a sample of hashes whose
size does not grow with the number of routes, and from which unions and
differences of sets can be estimated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SKETCH_BITS = 14  # 16,384 hashes a month: a standard error of 0.8% of the sets compared
MONTH = ["trip_year", "trip_month"]


def monthly_route_sketches(refined: DataFrame) -> DataFrame:
    """(trip_year, trip_month, routes): the sketch of a month's pairs of pickup and drop-off zone."""
    route = F.concat_ws(">", "PULocationID", "DOLocationID")
    return refined.where(F.col("trip_month").isNotNull()).groupBy(*MONTH).agg(F.theta_sketch_agg(route, SKETCH_BITS).alias("routes"))


def route_changes(sketches: DataFrame) -> DataFrame:
    """(trip_year, trip_month, new_routes, dropped_routes, year_routes) from stored sketches alone.

    A month is compared with the calendar month before it, which has no routes
    if it has no sketch; year_routes counts the routes used since January.
    """
    number = F.col("trip_year") * 12 + F.col("trip_month")
    months = sketches.withColumn("number", number)
    before = months.select((F.col("number") + 1).alias("number"), F.col("routes").alias("earlier"))
    so_far = sketches.select("trip_year", F.col("trip_month").alias("up_to")).join(sketches, "trip_year").where("trip_month <= up_to")
    so_far = so_far.groupBy("trip_year", F.col("up_to").alias("trip_month")).agg(F.theta_union_agg("routes", SKETCH_BITS).alias("year"))

    def size(sketch) -> F.Column:
        return F.theta_sketch_estimate(sketch).cast("double")

    none = F.col("earlier").isNull()
    return months.join(before, "number", "left").join(so_far, MONTH).select(
        *MONTH,
        F.when(none, size("routes")).otherwise(size(F.theta_difference("routes", "earlier"))).alias("new_routes"),
        F.when(none, F.lit(0.0)).otherwise(size(F.theta_difference("earlier", "routes"))).alias("dropped_routes"),
        size("year").alias("year_routes"),
    )
