"""File and catalog scans.

All scans are lazy Spark reads. Listings and footer checks run on the
executors: Spark's file index lists large folders in parallel, and footers are
opened by the tasks that own the paths, never in a driver-side loop.
"""

from __future__ import annotations

import sys

import datetime as dt
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triplake.schemas import RAW_TRIP_SCHEMA
from triplake.storage import current_folders


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Headed CSV with inferred types; empty fields (quoted or not) read as NULL.

    Inference costs an extra pass over the files; pass `schema` to skip it.
    """
    reader = spark.read.option("header", True)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


DAMAGED = "damaged_line"


def read_csv_checked(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Headed CSV of known columns, with the exact text of damaged lines in `damaged_line`.

    A line is damaged if it has another number of fields or a value of another
    type; its other columns are then NULL, even where a part could be read. A
    good line has a NULL there. Each line is judged on its own.
    """
    reader = spark.read.option("header", True).option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", DAMAGED)
    lines = reader.schema(f"{schema}, {DAMAGED} string").csv(path)
    good = F.col(DAMAGED).isNull()
    return lines.select(*[F.when(good, F.col(c)).alias(c) for c in lines.columns if c != DAMAGED], DAMAGED)


def read_trips(
    spark: SparkSession,
    path: str | list[str],
    recursive: bool = True,
    schema: T.StructType = RAW_TRIP_SCHEMA,
) -> DataFrame:
    """Raw trip Parquet against the declared schema.

    Extra stored columns are ignored, a missing column reads NULL and INT32
    widens to BIGINT; a stored type that cannot widen fails the read. With
    `recursive`, files at any depth are read and folder names such as
    `month=2` add no columns.
    """
    reader = spark.read.schema(schema)
    if recursive:
        reader = reader.option("recursiveFileLookup", True)
    paths = [path] if isinstance(path, str) else list(path)
    return reader.parquet(*paths)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet folder with the schema stored in its footers, whole even if its replacement was stopped."""
    first, *others = [spark.read.parquet(folder) for folder in current_folders(spark, path)]
    return first.unionByName(others[0]) if others else first


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """All columns of a catalog table."""
    return spark.table(name)


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per file a recursive scan of `root` would read.

    Uses the `binaryFile` source with its content column pruned, so only the
    listing is read. Hidden (`.`) and marker (`_`) files are skipped by
    Spark's file index; empty files are dropped here.
    """
    listed = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(root)
        .select("path", F.col("length").alias("size"), F.col("modificationTime").alias("modification_time"))
    )
    name = F.element_at(F.split("path", "/"), -1)
    return listed.where(F.col("size") > 0).select(
        "path", name.alias("name"), "size", "modification_time"
    )


def is_data_file(name: str = "name", size: str = "size") -> F.Column:
    """A listed object a scan reads: not a folder, not empty, not hidden or a marker."""
    n = F.col(name)
    return (
        ~n.endswith("/")
        & (F.col(size) > 0)
        & ~n.startswith("_")
        & ~n.startswith(".")
    )


def data_files(listing: DataFrame) -> DataFrame:
    """The data files among a storage listing (path, name, size, modification_time)."""
    return listing.where(is_data_file()).select("path", "name", "size", "modification_time")


def files_since(listing: DataFrame, cutoff: dt.datetime | str) -> DataFrame:
    """Data files modified strictly after `cutoff` (session time zone)."""
    ts = F.to_timestamp(F.lit(str(cutoff)))
    return data_files(listing).where(F.col("modification_time") > ts)


# Stored Parquet types that a declared type accepts without a cast.
_WIDENS_TO = {
    "bigint": {"bigint", "int"},
    "double": {"double", "float"},
}


def _arrow_type_name(t: pa.DataType) -> str:
    if pa.types.is_int64(t):
        return "bigint"
    if pa.types.is_int32(t):
        return "int"
    if pa.types.is_int16(t):
        return "smallint"
    if pa.types.is_int8(t):
        return "tinyint"
    if pa.types.is_float64(t):
        return "double"
    if pa.types.is_float32(t):
        return "float"
    if pa.types.is_string(t) or pa.types.is_large_string(t):
        return "string"
    if pa.types.is_boolean(t):
        return "boolean"
    if pa.types.is_timestamp(t):
        return "timestamp" if t.tz is not None else "timestamp_ntz"
    if pa.types.is_date(t):
        return "date"
    return str(t)


def _stored_columns(pf: pq.ParquetFile) -> list[tuple[str, str]]:
    """(name, Spark type name) of each top-level column of one Parquet file.

    INT96 timestamps (Spark's legacy encoding) and UTC-adjusted timestamps
    both read as TIMESTAMP; only unadjusted ones are TIMESTAMP_NTZ.
    """
    int96 = {
        pf.schema.column(i).path.split(".")[0]
        for i in range(pf.metadata.num_columns)
        if pf.schema.column(i).physical_type == "INT96"
    }
    out = []
    for field in pf.schema_arrow:
        name = _arrow_type_name(field.type)
        if name == "timestamp_ntz" and field.name in int96:
            name = "timestamp"
        out.append((field.name, name))
    return out


def arrow_uri(uri: str) -> str:
    """A path as Spark lists it, with the scheme under which PyArrow knows the same store."""
    scheme, colon, rest = uri.partition(":")
    return {"s3a": "s3", "s3n": "s3"}.get(scheme, scheme) + colon + rest


def _open_parquet(uri: str) -> pq.ParquetFile:
    if uri.startswith("file:"):
        return pq.ParquetFile(uri[len("file:") :])
    fs, inner = pafs.FileSystem.from_uri(arrow_uri(uri))
    return pq.ParquetFile(fs.open_input_file(inner))


def _footer_columns(paths: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in paths:
        rows = []
        for p in batch["path"]:
            for column, kind in _stored_columns(_open_parquet(p)):
                rows.append((p, column, kind))
        yield pd.DataFrame(rows, columns=["path", "column", "stored_type"])


def audit_trip_files(files: DataFrame, schema: T.StructType = RAW_TRIP_SCHEMA) -> DataFrame:
    """Compare each file's stored columns with the declared schema.

    `files` needs a `path` column. Footers are read by `mapInPandas` tasks;
    the declared columns are generated beside each path, and the comparison
    is an outer join on (path, lower-cased name). Output per path:
    missing, extra and incompatible column names (sorted) and `ok`.
    """
    stored = files.select("path").mapInPandas(
        _footer_columns, "path string, column string, stored_type string"
    ).withColumn("key", F.lower("column"))
    declared_columns = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("declared"),
                F.lit(f.name.lower()).alias("key"),
                F.lit(f.dataType.simpleString()).alias("declared_type"),
            )
            for f in schema.fields
        ]
    )
    expected = (
        files.select("path")
        .distinct()
        .select("path", F.inline(declared_columns))
    )
    joined = expected.join(stored, ["path", "key"], "full_outer")
    stored_type, declared_type = F.col("stored_type"), F.col("declared_type")
    compatible = stored_type == declared_type
    for target, sources in _WIDENS_TO.items():
        compatible = compatible | ((declared_type == target) & stored_type.isin(*sorted(sources)))
    both = F.col("declared").isNotNull() & F.col("column").isNotNull()
    flagged = joined.select(
        "path",
        F.when(F.col("column").isNull(), F.col("declared")).alias("missing"),
        F.when(F.col("declared").isNull(), F.col("column")).alias("extra"),
        F.when(both & ~compatible, F.col("declared")).alias("incompatible"),
    )
    report = flagged.groupBy("path").agg(
        F.array_sort(F.collect_list("missing")).alias("missing"),
        F.array_sort(F.collect_list("extra")).alias("extra"),
        F.array_sort(F.collect_list("incompatible")).alias("incompatible"),
    )
    return report.withColumn("ok", F.size("incompatible") == 0)


def read_table_snapshot(spark: SparkSession, name: str) -> DataFrame:
    """The rows a catalog table holds now, unaffected by later replacements.

    Tables published by `publish_table` live in immutable version folders;
    reading the current folder by path pins that version.
    """
    info = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
    location, provider = info.get("Location"), (info.get("Provider") or "parquet").lower()
    if not location:
        return spark.table(name)
    return spark.read.format(provider).load(location)


# Tasks run this module's pandas functions; pickling them by value lets
# Python workers run them even where the package is not on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
