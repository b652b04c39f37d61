"""Sweeps over time within a zone, in pieces of an hour so that a busy zone is shared by many tasks.

Each hour of a zone is swept on its own; what carries over from the other hours
of that zone is computed from one row per hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplake.functions import minutes_between
from triplake.operators.refine import DROPOFF, PICKUP


def _forward_trips(refined: DataFrame) -> DataFrame:
    """Trips that end after they start; a missing time leaves a trip out."""
    return refined.where(F.col(DROPOFF) > F.col(PICKUP))


def trips_under_way(refined: DataFrame) -> DataFrame:
    """(PULocationID, peak_trips, peak_start): most trips under way at one moment, and when first.

    A trip is under way from its pickup to just before its drop-off and
    belongs to its pickup zone all the time. Every start counts up and every
    end counts down; the running sum of an hour begins with that of the zone's
    hours before it.
    """
    change = F.explode(F.array(F.struct(F.col(PICKUP).alias("at"), F.lit(1).alias("by")), F.struct(F.col(DROPOFF).alias("at"), F.lit(-1).alias("by"))))
    changes = _forward_trips(refined).select("PULocationID", change.alias("c")).groupBy("PULocationID", F.col("c.at").alias("at")).agg(F.sum("c.by").alias("by"))
    changes = changes.withColumn("hour", F.date_trunc("hour", "at"))
    before = Window.partitionBy("PULocationID").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = changes.groupBy("PULocationID", "hour").agg(F.sum("by").alias("by"))
    carried = carried.select("PULocationID", "hour", F.coalesce(F.sum("by").over(before), F.lit(0)).alias("carried"))
    within = Window.partitionBy("PULocationID", "hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    running = changes.withColumn("running", F.sum("by").over(within)).join(carried, ["PULocationID", "hour"])
    moment = F.struct((F.col("running") + F.col("carried")).alias("trips"), (-F.unix_micros("at")).alias("earlier"), "at")
    return running.groupBy("PULocationID").agg(F.max(moment).alias("peak")).select(
        "PULocationID", F.col("peak.trips").alias("peak_trips"), F.col("peak.at").alias("peak_start")
    )


def next_pickup_after_dropoff(refined: DataFrame) -> DataFrame:
    """(DOLocationID, drop-off, next_pickup_datetime, wait_mins) for every trip that ends after it starts.

    The next pickup is the earliest at or after the drop-off in the zone where
    the trip ended, however much later; without one both columns are NULL. An
    hour without a later pickup takes the first pickup of the zone's next hour
    that has any, so no drop-off is compared with many pickups.
    """
    trips = _forward_trips(refined)
    pickups = trips.select(F.col("PULocationID").alias("zone"), F.col(PICKUP).alias("at"), F.col(PICKUP).alias("pickup")).distinct()
    dropoffs = trips.select(F.col("DOLocationID").alias("zone"), F.col(DROPOFF).alias("at"), F.lit(None).cast("timestamp").alias("pickup"))
    dropoffs = dropoffs.groupBy("zone", "at", "pickup").agg(F.count(F.lit(1)).alias("copies"))
    events = pickups.withColumn("copies", F.lit(0).cast("long")).unionByName(dropoffs).withColumn("hour", F.date_trunc("hour", "at"))
    later = Window.partitionBy("zone").orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = events.groupBy("zone", "hour").agg(F.min("pickup").alias("first"))
    hours = hours.select("zone", "hour", F.min("first").over(later).alias("carried"))
    # Latest first, so that the frame grows row by row; events of one moment see each other.
    within = Window.partitionBy("zone", "hour").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = events.withColumn("soonest", F.min("pickup").over(within)).where("copies > 0").join(hours, ["zone", "hour"])
    found = found.withColumn("next", F.coalesce("soonest", "carried")).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return found.select(
        F.col("zone").alias("DOLocationID"), F.col("at").alias(DROPOFF), F.col("next").alias("next_pickup_datetime"), minutes_between("at", "next").alias("wait_mins")
    )
