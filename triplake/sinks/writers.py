"""Writes to paths and to the catalog.

Spark's file commit protocol makes each write all-or-nothing for readers of
the folder: task output stays in `_temporary` until the job commits. On top of
that, table replacement writes a new version folder first and only then
points the table at it, so a failed replacement leaves the old rows readable.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from triplake.storage import finish_replacement, replace_folder


class SchemaMismatchError(ValueError):
    """A batch's columns differ from the data already at the target."""


OPEN_PARTITIONS = 24  # two years of months


@contextmanager
def partitions_unsorted(spark: SparkSession) -> Iterator[None]:
    """Let each task write its rows to partition folders as they come, with a file open for each folder.

    Spark otherwise sorts all rows of a task by partition first. It still
    sorts the rest of a task that meets more than `OPEN_PARTITIONS` folders.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, max(int(before), OPEN_PARTITIONS))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def write_path(
    df: DataFrame,
    path: str,
    mode: str = "append",
    fmt: str = "parquet",
    partition_by: tuple[str, ...] = (),
    max_records_per_file: int | None = None,
) -> None:
    """Write `df` to a folder; appends add files, reruns add copies.

    `partition_by` lays the folder out in `column=value` directories, so later
    reads filtered on those columns skip whole directories (readers then see
    the partition columns last). `max_records_per_file` caps file size when
    input splits are large.

    An overwrite that is stopped at any point leaves either the old or the new
    rows to `read_parquet`; see `triplake.storage`. An append first finishes
    such an overwrite.
    """
    writer = df.write.format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", int(max_records_per_file))
    with partitions_unsorted(df.sparkSession):
        if mode == "overwrite":
            replace_folder(df.sparkSession, path, writer.save)
            return
        finish_replacement(df.sparkSession, path)
        writer.mode(mode).save(path)


def _existing_schema(spark: SparkSession, path: str, fmt: str) -> T.StructType | None:
    try:
        return spark.read.format(fmt).load(path).schema
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def _describe(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name.lower(), f.dataType.simpleString()) for f in schema.fields]


def append_checked(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append to `path` only if the batch's names and types match the data there.

    Plain Parquet folders accept any schema, which would leave unreadable or
    silently NULL columns behind; the check rejects such a batch before a
    single file is written. An empty or absent target accepts any batch.
    """
    existing = _existing_schema(df.sparkSession, path, fmt)
    if existing is not None and _describe(existing) != _describe(df.schema):
        raise SchemaMismatchError(
            f"batch columns {_describe(df.schema)} differ from {_describe(existing)} at {path}"
        )
    df.write.format(fmt).mode("append").save(path)


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def ensure_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create the database unless it exists; repeating the call is harmless."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(name)}{where}")


def _database_location(spark: SparkSession, database: str) -> str:
    return spark.catalog.getDatabase(database).locationUri.rstrip("/")


def _table_detail(spark: SparkSession, name: str, detail: str) -> str | None:
    """What the catalog states about a table, such as its Location or Provider."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(name)}").collect()
    return next((r.data_type for r in reversed(rows) if r.col_name == detail), None)


def _location(spark: SparkSession, name: str) -> str | None:
    return _table_detail(spark, name, "Location")


# Table formats whose own commit protocol makes an overwrite atomic.
TRANSACTIONAL_FORMATS = {"delta", "iceberg", "hudi"}


def publish_table(df: DataFrame, name: str, fmt: str = "parquet") -> str:
    """Replace the rows of catalog table `name` (database.table) with `df`.

    Delta, Iceberg and Hudi replace atomically by themselves. For plain
    file formats (Parquet, ORC, ...), the rows go to a new version folder
    under the database location first; only after that write commits is the
    table pointed at it. A failure mid-write therefore leaves the previous version
    in place and readable. Earlier version folders are kept, as the data
    behind older readers; storage lifecycle rules can expire them.
    Returns the location now holding the table's rows.
    """
    spark = df.sparkSession
    if fmt.lower() in TRANSACTIONAL_FORMATS:
        df.write.format(fmt).mode("overwrite").option("overwriteSchema", "true").saveAsTable(name)
        return _table_detail(spark, name, "Location") or name
    database, _, table = name.rpartition(".")
    base = _database_location(spark, database or spark.catalog.currentDatabase())
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    version = f"{base}/{table}/v{stamp}-{uuid.uuid4().hex[:8]}"
    df.write.format(fmt).mode("errorifexists").save(version)
    fits = False
    if spark.catalog.tableExists(name):
        same_format = (_table_detail(spark, name, "Provider") or "").lower() == fmt.lower()
        fits = same_format and _describe(spark.table(name).schema) == _describe(df.schema)
    if fits:
        spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION '{version}'")
        spark.sql(f"REFRESH TABLE {_quote(name)}")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
        spark.sql(f"CREATE TABLE {_quote(name)} USING {fmt} LOCATION '{version}'")
    return version


# Tables named <table>__version_<stamp> hold rows that wait for their table or were replaced in it.
VERSION_MARK = "__version_"


def publish_managed_table(df: DataFrame, name: str, fmt: str = "parquet") -> None:
    """Replace the rows of `name` (database.table), whose files the catalog owns.

    Dropping such a table deletes its data. The rows are first written to a
    managed version table; then the two tables swap folders, which moves no
    data. A failed write leaves the table as it was. The version table then
    holds the replaced rows, for readers still at work, until
    `drop_old_versions` removes it.

    A table of other columns, another format or external files is renamed to a
    version table first and gets its name back if the new one can't be made.
    """
    spark = df.sparkSession
    if fmt.lower() in TRANSACTIONAL_FORMATS:
        publish_table(df, name, fmt)
        return
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dt%H%M%S")
    version = f"{name}{VERSION_MARK}{stamp}_{uuid.uuid4().hex[:8]}"
    spark.catalog.createTable(version, source=fmt, schema=df.schema)
    try:
        df.write.insertInto(version)
    except Exception:
        spark.sql(f"DROP TABLE {_quote(version)}")
        raise
    replaced = None
    if spark.catalog.tableExists(name) and not _can_swap(spark, name, version):
        replaced = f"{version}_replaced"
        spark.sql(f"ALTER TABLE {_quote(name)} RENAME TO {_quote(replaced)}")
    try:
        created = not spark.catalog.tableExists(name)
        if created:
            spark.catalog.createTable(name, source=fmt, schema=df.schema)
        _swap_folders(spark, name, version)
        if created:  # what the version table got in exchange is an empty folder
            spark.sql(f"DROP TABLE {_quote(version)}")
    except Exception:
        if replaced:
            spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
            spark.sql(f"ALTER TABLE {_quote(replaced)} RENAME TO {_quote(name)}")
        raise


def _can_swap(spark: SparkSession, name: str, version: str) -> bool:
    def shape(table: str):
        return (
            spark.catalog.getTable(table).tableType,
            (_table_detail(spark, table, "Provider") or "").lower(),
            _describe(spark.table(table).schema),
        )

    return shape(name) == shape(version)


def _swap_folders(spark: SparkSession, name: str, version: str) -> None:
    old, new = _location(spark, name), _location(spark, version)
    for table, folder in ((name, new), (version, old)):
        spark.sql(f"ALTER TABLE {_quote(table)} SET LOCATION '{folder}'")
        spark.sql(f"REFRESH TABLE {_quote(table)}")


def drop_old_versions(spark: SparkSession, database: str) -> None:
    """Drop the version tables of a database, and with them the rows that they hold.

    Run it while nothing is being published. A publish cut off in the middle
    of its swap leaves a version table that shares the live table's folder;
    such a version stays, so that no live row is ever deleted.
    """
    names = [t.name for t in spark.catalog.listTables(database) if not t.isTemporary]
    live = {_location(spark, f"{database}.{n}") for n in names if VERSION_MARK not in n}
    for name in names:
        if VERSION_MARK in name and _location(spark, f"{database}.{name}") not in live:
            spark.sql(f"DROP TABLE {_quote(f'{database}.{name}')}")
