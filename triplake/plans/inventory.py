"""What has landed in bronze: data files, and those newer than a cut-off."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from triplake import tables
from triplake.sources import data_files, files_since

DEFAULT_CUTOFF = dt.datetime(2024, 7, 1)

DATA_FILE_SQL_PREDICATE = (
    "NOT suffix(name, '/') AND size > 0 AND NOT prefix(name, '_') AND NOT prefix(name, '.')"
)

LANDING_FILE_INVENTORY_SQL = f"""
SELECT path, name, size, modification_time FROM landed_files WHERE {DATA_FILE_SQL_PREDICATE}
"""

LANDING_FILES_SINCE_SQL = f"""
SELECT path, name, size, modification_time FROM landed_files
WHERE {DATA_FILE_SQL_PREDICATE} AND modification_time > TIMESTAMPTZ '2024-07-01 00:00:00+00'
"""


def landing_file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Data files of a bronze listing: no folders, empty files, markers or hidden files."""
    return data_files(tables.landed_files(spark, root))


def landing_files_since(spark: SparkSession, root: str, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Data files modified strictly after `cutoff` (UTC): the next incremental batch."""
    return files_since(tables.landed_files(spark, root), cutoff)
