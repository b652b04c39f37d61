"""Schemas of the raw and refined trip datasets."""

from __future__ import annotations

from pyspark.sql import types as T

# The declared raw trip layout: 20 columns, in feed order, all nullable.
RAW_TRIP_DDL = """
    VendorID BIGINT,
    lpep_pickup_datetime TIMESTAMP,
    lpep_dropoff_datetime TIMESTAMP,
    store_and_fwd_flag STRING,
    RatecodeID BIGINT,
    PULocationID BIGINT,
    DOLocationID BIGINT,
    passenger_count BIGINT,
    trip_distance DOUBLE,
    fare_amount DOUBLE,
    extra DOUBLE,
    mta_tax DOUBLE,
    tip_amount DOUBLE,
    tolls_amount DOUBLE,
    ehail_fee DOUBLE,
    improvement_surcharge DOUBLE,
    total_amount DOUBLE,
    payment_type BIGINT,
    trip_type BIGINT,
    congestion_surcharge DOUBLE
"""

_DDL_TYPES = {
    "BIGINT": T.LongType(),
    "TIMESTAMP": T.TimestampType(),
    "STRING": T.StringType(),
    "DOUBLE": T.DoubleType(),
}

RAW_TRIP_SCHEMA: T.StructType = T.StructType(
    [
        T.StructField(name, _DDL_TYPES[kind], True)
        for name, kind in (
            line.strip().rstrip(",").split() for line in RAW_TRIP_DDL.strip().splitlines()
        )
    ]
)
RAW_TRIP_COLUMNS: list[str] = RAW_TRIP_SCHEMA.fieldNames()

# Columns the refine step removes; airport_fee is not declared but often stored.
UNUSED_TRIP_COLUMNS: list[str] = ["store_and_fwd_flag", "airport_fee", "ehail_fee"]

# The validity rules: each column must be present and above zero.
VALIDITY_COLUMNS: list[str] = ["trip_distance", "total_amount", "passenger_count"]

# Short rule names used in quarantine reasons, in rule order.
RULE_NAMES: dict[str, str] = {
    "trip_distance": "distance",
    "total_amount": "total",
    "passenger_count": "passengers",
}

DERIVED_TRIP_COLUMNS: list[str] = [
    "trip_pickup_date",
    "trip_month",
    "trip_year",
    "trip_duration_mins",
    "cost_per_mile",
    "tip_percentage",
]

REFINED_TRIP_COLUMNS: list[str] = [
    c for c in RAW_TRIP_COLUMNS if c not in UNUSED_TRIP_COLUMNS
] + DERIVED_TRIP_COLUMNS

REFINED_TRIP_SCHEMA: T.StructType = T.StructType(
    [f for f in RAW_TRIP_SCHEMA.fields if f.name not in UNUSED_TRIP_COLUMNS]
    + [
        T.StructField("trip_pickup_date", T.DateType()),
        T.StructField("trip_month", T.IntegerType()),
        T.StructField("trip_year", T.IntegerType()),
        T.StructField("trip_duration_mins", T.DoubleType()),
        T.StructField("cost_per_mile", T.DoubleType()),
        T.StructField("tip_percentage", T.DoubleType()),
    ]
)
