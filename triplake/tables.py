"""Readers for a folder that holds the lake's tables as `<name>.parquet`.

`root` is any folder (local, HDFS or object storage) with the raw trip feed
and its lookups in that layout. Each reader returns the table as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triplake.session import use_utc

TRIP_RECORDS = "trip_records"
TAXI_ZONES = "taxi_zones"
TRIP_TYPES = "trip_types"
LANDED_FILES = "landed_files"
TRIP_ARRIVALS = "trip_arrivals"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table_file(spark: SparkSession, root: str, name: str) -> DataFrame:
    use_utc(spark)
    return spark.read.parquet(table_path(root, name))


def trip_records(spark: SparkSession, root: str) -> DataFrame:
    """The raw trip feed: 20 declared columns plus the stored airport_fee."""
    return read_table_file(spark, root, TRIP_RECORDS)


def taxi_zones(spark: SparkSession, root: str) -> DataFrame:
    return read_table_file(spark, root, TAXI_ZONES)


def trip_types(spark: SparkSession, root: str) -> DataFrame:
    return read_table_file(spark, root, TRIP_TYPES)


def landed_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table_file(spark, root, LANDED_FILES)


def trip_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Trip records as they were received, each with its number and the time of its delivery."""
    return read_table_file(spark, root, TRIP_ARRIVALS)
