"""Resolve the lookups to one row per code and join them to trips.

The lookups are dirty: a code can be listed twice. Each is first reduced to
one row per code with a deterministic rule, so a join never multiplies trips.
The reduced lookup is broadcast only after its row count is checked; a
lookup over the bound falls back to a shuffle join that AQE can split when a
code is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.session import DEFAULT_BROADCAST_ROWS, small_enough_to_broadcast


def zone_names(zones: DataFrame) -> DataFrame:
    """One (location_id, borough, zone) row per code.

    A code listed several times takes the row with the least zone, then the
    least borough, comparing bytes and putting NULL last.
    """
    pick = F.min(
        F.struct(
            F.col("zone").isNull().alias("zone_missing"),
            F.col("zone").alias("zone"),
            F.col("borough").isNull().alias("borough_missing"),
            F.col("borough").alias("borough"),
        )
    )
    return (
        zones.groupBy(F.col("location_id").cast("bigint").alias("location_id"))
        .agg(pick.alias("best"))
        .select("location_id", F.col("best.borough").alias("borough"), F.col("best.zone").alias("zone"))
    )


def one_row_per_zone(zones: DataFrame) -> DataFrame:
    """One row per code with all names: that of the least zone, then borough, then service zone, NULL last."""
    names = ["zone", "borough", "service_zone"]
    order = F.struct(*[x for c in names for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))])
    best = zones.groupBy("location_id").agg(F.min(order).alias("best"))
    return best.select("location_id", *[F.col(f"best.{c}").alias(c) for c in ("borough", "zone", "service_zone")])


def trip_type_labels(trip_types: DataFrame) -> DataFrame:
    """One (trip_type, trip_description) row per code: the least non-NULL label."""
    return trip_types.groupBy(F.col("trip_type").cast("bigint").alias("trip_type")).agg(
        F.min("description").alias("trip_description")
    )


def maybe_broadcast(lookup: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark `lookup` for broadcast if it holds at most `max_rows` rows.

    The outcome of the check is remembered on the DataFrame, so a lookup
    joined several times is counted once.
    """
    fits = getattr(lookup, "_triplake_small", None)
    if fits is None:
        fits = small_enough_to_broadcast(lookup, max_rows)
        lookup._triplake_small = fits
    return F.broadcast(lookup) if fits else lookup


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    lookup_key: str,
    columns: dict[str, str],
    max_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Left-join `columns` (lookup name -> output name) of a one-row-per-key lookup.

    The lookup is joined as it is and renamed afterwards, so joining the
    same lookup twice (pickup and drop-off) plans one identical subtree that
    Spark builds and broadcasts once.
    """
    right = maybe_broadcast(lookup, max_rows).alias("__lookup")
    left = df.alias("__trips")
    joined = left.join(right, F.col(f"__trips.{key}") == F.col(f"__lookup.{lookup_key}"), "left")
    return joined.select(
        *[F.col(f"__trips.`{c}`") for c in df.columns],
        *[F.col(f"__lookup.`{src}`").alias(dst) for src, dst in columns.items()],
    )


def with_zone_names(
    trips: DataFrame,
    zones: DataFrame,
    key: str = "PULocationID",
    prefix: str = "pickup_",
    fields: tuple[str, ...] = ("borough", "zone"),
) -> DataFrame:
    """Append `<prefix>borough` and `<prefix>zone` for the location code in `key`."""
    return join_lookup(trips, zone_names(zones), key, "location_id", {f: f"{prefix}{f}" for f in fields})


def with_pickup_and_dropoff_names(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """pickup_borough, pickup_zone, dropoff_borough, dropoff_zone from one resolved lookup."""
    names = zone_names(zones)
    out = join_lookup(trips, names, "PULocationID", "location_id", {"borough": "pickup_borough", "zone": "pickup_zone"})
    dropoff = {"borough": "dropoff_borough", "zone": "dropoff_zone"}
    return join_lookup(out, names, "DOLocationID", "location_id", dropoff)


def with_trip_type_label(trips: DataFrame, trip_types: DataFrame) -> DataFrame:
    labels = trip_type_labels(trip_types)
    return join_lookup(trips, labels, "trip_type", "trip_type", {"trip_description": "trip_description"})
