"""Release of trip counts in groups in which no single trip can be recognised."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.operators.lookups import maybe_broadcast, zone_names
from triplake.operators.refine import PICKUP

COLUMNS = {
    "trip_pickup_date": "date", "pickup_hour": "int", "PULocationID": "bigint", "DOLocationID": "bigint",
    "pickup_borough": "string", "dropoff_borough": "string",
}
LEVELS = [
    ["PULocationID", "DOLocationID", "trip_pickup_date", "pickup_hour"],
    ["PULocationID", "DOLocationID", "trip_pickup_date"],
    ["pickup_borough", "dropoff_borough", "trip_pickup_date"],
]


def public_release(refined: DataFrame, zones: DataFrame, k: int = 5) -> DataFrame:
    """(level, its columns, trips, revenue) of every group of at least `k` trips, at the finest level it allows.

    Level 1 groups trips by zones and hour, level 2 by zones and day, level 3
    by boroughs and day. A coarser level counts only trips that no finer one
    released; what is left at the end is withheld. Each level works on the
    groups of the one before, so trips are shuffled once.
    """
    names = maybe_broadcast(zone_names(zones))
    trips = refined.where(F.col(PICKUP).isNotNull()).withColumn("pickup_hour", F.hour(PICKUP))
    left = trips.groupBy(*LEVELS[0]).agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"))
    released = []
    for number, columns in enumerate(LEVELS, 1):
        if number > 1:
            left = left.where(F.col("trips") < k)
            if number == 3:
                for side, code in (("pickup_borough", "PULocationID"), ("dropoff_borough", "DOLocationID")):
                    left = left.join(names.select(F.col("location_id").alias(code), F.col("borough").alias(side)), code, "left")
            left = left.groupBy(*columns).agg(F.sum("trips").alias("trips"), F.sum("revenue").alias("revenue"))
        shown = [(F.col(c) if c in columns else F.lit(None)).cast(kind).alias(c) for c, kind in COLUMNS.items()]
        released.append(left.where(F.col("trips") >= k).select(F.lit(number).alias("level"), *shown, "trips", "revenue"))
    return released[0].unionByName(released[1]).unionByName(released[2])
