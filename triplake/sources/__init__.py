"""Readers: lookup CSV, raw trip Parquet, silver Parquet, catalog tables, listings."""

from triplake.sources.files import (
    audit_trip_files,
    data_files,
    files_since,
    list_files,
    read_csv,
    read_csv_checked,
    read_parquet,
    read_table,
    read_table_snapshot,
    read_trips,
)

__all__ = [
    "audit_trip_files",
    "data_files",
    "files_since",
    "list_files",
    "read_csv",
    "read_csv_checked",
    "read_parquet",
    "read_table",
    "read_table_snapshot",
    "read_trips",
]
