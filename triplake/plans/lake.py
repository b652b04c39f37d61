"""The lake's jobs: refine bronze into silver, publish silver into gold.

A `Layout` names the three layer roots, the gold database and formats; every
job takes one, so the same code runs against local folders in tests and
object storage on a cluster. Refining is row-local (scan, filter, project,
write: no shuffle), publishing is a set of copies.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake import tables
from triplake.operators import refine as R
from triplake.operators.history import updated_history
from triplake.operators.lookups import one_row_per_zone
from triplake.plans.refined import REFINED_TRIPS_SQL, REJECTED_TRIPS_SQL
from triplake.schemas import RAW_TRIP_SCHEMA, REFINED_TRIP_COLUMNS
from triplake.session import materialize, new_work_dir, use_utc
from triplake.sinks import append_checked, drop_old_versions, ensure_database, publish_managed_table, write_path
from triplake.sinks.writers import partitions_unsorted
from triplake.sources import audit_trip_files, list_files, read_csv, read_csv_checked, read_parquet, read_table, read_table_snapshot, read_trips
from triplake.sources.files import DAMAGED
from triplake.storage import current_folders, finish_replacement


@dataclass(frozen=True)
class Layout:
    """Where each layer lives and how gold is written.

    `silver_mode` is "append" (each run adds a full copy) or "overwrite" (a
    repeatable full refresh).
    """

    bronze: str
    silver: str
    gold: str
    database: str = "gold2"
    table_format: str = "parquet"
    silver_mode: str = "append"
    # Optional layout of silver trip for large feeds, e.g. ("trip_year", "trip_month").
    silver_trip_partitions: tuple[str, ...] = ()
    max_records_per_file: int | None = None
    # Where the zone export lies, if not in bronze's own folder.
    bronze_zone_files: str | None = None

    # bronze inputs
    @property
    def bronze_trip_types(self) -> str:
        return f"{self.bronze}/trip_type"

    @property
    def bronze_zones(self) -> str:
        return self.bronze_zone_files or f"{self.bronze}/trip_zone"

    @property
    def bronze_trips(self) -> str:
        return f"{self.bronze}/trips2024data"

    # silver datasets
    @property
    def silver_trip_types(self) -> str:
        return f"{self.silver}/trip_type"

    @property
    def silver_zones(self) -> str:
        return f"{self.silver}/trip_zone"

    @property
    def silver_trips(self) -> str:
        return f"{self.silver}/trip"

    @property
    def silver_zone_quarantine(self) -> str:
        return f"{self.silver}/trip_zone_quarantine"

    @property
    def silver_quarantine(self) -> str:
        return f"{self.silver}/trip_quarantine"

    @property
    def silver_held_files(self) -> str:
        return f"{self.silver}/trip_held_files"

    # gold
    @property
    def gold_zone_path(self) -> str:
        return f"{self.gold}/trip_zone"

    @property
    def database_location(self) -> str:
        return f"{self.gold}/{self.database}.db"

    def table(self, name: str) -> str:
        return f"{self.database}.{name}"


ZONE_SCHEMA = "location_id int, borough string, zone string, service_zone string"
GOLD_ZONE_TABLE = "trip_zone"
GOLD_TRIP_TYPE_TABLE = "trip_type"
GOLD_TRIP_TABLE = "trip_main_table"


def run_trip_types(spark: SparkSession, layout: Layout) -> None:
    """Bronze trip-type CSV -> rename description -> silver Parquet."""
    df = R.refine_trip_types(read_csv(spark, layout.bronze_trip_types))
    write_path(df, layout.silver_trip_types, layout.silver_mode)


def run_zones(spark: SparkSession, layout: Layout) -> None:
    """Bronze zone CSV -> add zone1/zone2 -> silver Parquet."""
    df = R.refine_zones(read_csv(spark, layout.bronze_zones))
    write_path(df, layout.silver_zones, layout.silver_mode)


def run_zones_checked(spark: SparkSession, layout: Layout) -> None:
    """Bronze zone CSV -> silver, with damaged lines set aside as text in trip_zone_quarantine."""
    lines = materialize(read_csv_checked(spark, layout.bronze_zones, ZONE_SCHEMA), "zone-lines")
    damaged = F.col(DAMAGED).isNotNull()
    write_path(R.refine_zones(lines.where(~damaged).drop(DAMAGED)), layout.silver_zones, layout.silver_mode)
    write_path(lines.where(damaged).select(DAMAGED), layout.silver_zone_quarantine, layout.silver_mode)


def refined_bronze_trips(spark: SparkSession, layout: Layout) -> DataFrame:
    """Every bronze trip file, at any depth, refined to the silver layout."""
    use_utc(spark)
    return R.refine_trips(read_trips(spark, layout.bronze_trips, recursive=True))


def run_trips(spark: SparkSession, layout: Layout) -> None:
    """Bronze trip Parquet -> refine -> silver Parquet (no shuffle)."""
    _write_silver_trips(refined_bronze_trips(spark, layout), layout)


def held_back_files(spark: SparkSession, layout: Layout) -> tuple[DataFrame, list[str]]:
    """The audit of all bronze trip files, and the files that the declared schema can't read.

    Only those files' paths come to the driver.
    """
    report = materialize(audit_trip_files(list_files(spark, layout.bronze_trips)), "bronze-audit")
    bad = report.where(~F.col("ok")).select("path")
    stored = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(layout.bronze_trips)
    named = stored.select("path", F.col("_metadata.file_path").alias("file"))
    return report, [r.file for r in named.join(bad, "path").select("file").collect()]


def readable_bronze_trips(spark: SparkSession, layout: Layout, held: list[str]) -> DataFrame:
    """Raw trips of all files but `held`; Spark drops those files before it opens any."""
    trips = read_trips(spark, layout.bronze_trips, recursive=True)
    return trips.where(~F.col("_metadata.file_path").isin(held)) if held else trips


def _write_silver_trips(trips: DataFrame, layout: Layout) -> None:
    write_path(
        trips,
        layout.silver_trips,
        layout.silver_mode,
        partition_by=layout.silver_trip_partitions,
        max_records_per_file=layout.max_records_per_file,
    )


def run_trips_audited(spark: SparkSession, layout: Layout) -> DataFrame:
    """Refine only bronze files whose stored columns fit the declared schema.

    Returns the audit report; files with incompatible columns are left out
    of the refine instead of failing it.
    """
    use_utc(spark)
    report, held = held_back_files(spark, layout)
    _write_silver_trips(R.refine_trips(readable_bronze_trips(spark, layout, held)), layout)
    return report


def run_all_audited(spark: SparkSession, layout: Layout) -> DataFrame:
    """Run the lake around bad input and account for every bronze trip by pickup month.

    Trip files that the declared schema can't read are held back and listed,
    with the columns at fault, in silver's trip_held_files; rows that break a
    validity rule go to quarantine; the rest is refined and published. In the
    result, bronze_rows = held_rows + quarantined_rows + gold_rows for every
    month, given that silver held no trips before or is overwritten.
    """
    use_utc(spark)
    run_trip_types(spark, layout)
    run_zones(spark, layout)
    report, held = held_back_files(spark, layout)
    write_path(report.where(~F.col("ok")), layout.silver_held_files, layout.silver_mode)
    readable = readable_bronze_trips(spark, layout, held)
    _write_silver_trips(R.refine_trips(readable), layout)
    quarantine_trips(readable, layout.silver_quarantine, layout.silver_mode)
    run_publish(spark, layout)

    def monthly(df: DataFrame, count: str, revenue=None) -> DataFrame:
        month = F.trunc(F.to_date(R.PICKUP), "month").alias("pickup_month")
        rows = df.select(month, (F.lit(0.0) if revenue is None else F.col(revenue)).alias("revenue"))
        return rows.groupBy("pickup_month").agg(
            *[(F.count(F.lit(1)) if c == count else F.lit(0).cast("bigint")).alias(c) for c in counts],
            F.sum("revenue").alias("gold_revenue"),
        )

    counts = ["bronze_rows", "held_rows", "quarantined_rows", "gold_rows"]
    parts = monthly(readable, "bronze_rows")
    parts = parts.union(monthly(read_parquet(spark, layout.silver_quarantine), "quarantined_rows"))
    parts = parts.union(monthly(gold_trips(spark, layout), "gold_rows", "total_amount"))
    if held:
        held_trips = _pickups_of_held_files(spark, layout, report, held)
        parts = parts.union(monthly(held_trips, "held_rows")).union(monthly(held_trips, "bronze_rows"))
    return parts.groupBy("pickup_month").agg(
        *[F.sum(c).alias(c) for c in counts], F.coalesce(F.sum("gold_revenue"), F.lit(0.0)).alias("gold_revenue")
    )


def _pickups_of_held_files(spark: SparkSession, layout: Layout, report: DataFrame, held: list[str]) -> DataFrame:
    """Pickup times in the held-back files; NULL for all if some file's pickup column is itself unreadable."""
    trips = read_trips(spark, layout.bronze_trips, recursive=True).where(F.col("_metadata.file_path").isin(held))
    unreadable = report.where(F.array_contains("incompatible", R.PICKUP)).limit(1).count()
    return trips.select(F.lit(None).cast("timestamp").alias(R.PICKUP) if unreadable else R.PICKUP)


def run_quarantine(spark: SparkSession, layout: Layout) -> None:
    """Raw trips the validity filter removes, with reasons, beside silver trip."""
    use_utc(spark)
    rejected = R.rejected_rows(read_trips(spark, layout.bronze_trips, recursive=True))
    write_path(rejected, layout.silver_quarantine, layout.silver_mode)


def quarantine_trips(raw: DataFrame, silver_quarantine: str, mode: str = "append") -> None:
    """Write the rejected rows of any raw trip DataFrame to a quarantine folder."""
    write_path(R.rejected_rows(raw), silver_quarantine, mode)


def run_publish(spark: SparkSession, layout: Layout) -> None:
    """Silver -> gold: database, zone path append, three table replacements.

    Each table replacement is individually safe (see `publish_managed_table`); there
    is no transaction across the four writes, so a failure part-way leaves
    the earlier ones done and the later ones at their previous version.
    """
    ensure_database(spark, layout.database, layout.database_location)
    zones = read_parquet(spark, layout.silver_zones)
    append_checked(zones, layout.gold_zone_path, layout.table_format)
    publish_managed_table(zones, layout.table(GOLD_ZONE_TABLE), layout.table_format)
    trip_types = read_parquet(spark, layout.silver_trip_types)
    publish_managed_table(trip_types, layout.table(GOLD_TRIP_TYPE_TABLE), layout.table_format)
    publish_trips(spark, layout)


def silver_trips(spark: SparkSession, layout: Layout) -> DataFrame:
    """Silver trip as it stands; without rows where a folder laid out in partitions holds no file yet."""
    try:
        return read_parquet(spark, layout.silver_trips)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return R.refine_trips(spark.createDataFrame([], RAW_TRIP_SCHEMA))


def publish_trips(spark: SparkSession, layout: Layout) -> None:
    """Silver trip to its gold table, columns in their declared order however silver is laid out."""
    trips = silver_trips(spark, layout).select(*REFINED_TRIP_COLUMNS)
    publish_managed_table(trips, layout.table(GOLD_TRIP_TABLE), layout.table_format)


def _silver_size(spark: SparkSession, layout: Layout) -> tuple[int, int]:
    """Numbers of files and bytes in silver trip."""
    finish_replacement(spark, layout.silver_trips)
    found = list_files(spark, layout.silver_trips).agg(F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("size"), F.lit(0)).alias("bytes")).first()
    return found["files"], found["bytes"]


def compact_silver_trips(spark: SparkSession, layout: Layout, file_bytes: int = 128 << 20) -> bool:
    """Merge the small files that appends leave in silver trip; False if there is nothing to merge.

    Afterwards files hold about `file_bytes` each. Input files are combined
    without a shuffle; where silver is laid out in partitions, rows are dealt
    by range so that a partition gets few files. No row changes, and a stop at
    any point leaves every row readable once (`write_path`).
    """
    files, size = _silver_size(spark, layout)
    wanted = max(1, round(size / file_bytes))
    if files <= wanted:
        return False
    trips, parts = read_parquet(spark, layout.silver_trips), layout.silver_trip_partitions
    merged = trips.repartitionByRange(wanted, *parts, R.PICKUP) if parts else trips.coalesce(wanted)
    write_path(merged, layout.silver_trips, "overwrite", partition_by=parts)
    return True


def cluster_silver_trips(spark: SparkSession, layout: Layout, files: int = 72, file_bytes: int = 128 << 20) -> None:
    """Rewrite silver trip so that filters on a pickup zone, a time or both read few files.

    Time is cut into slices of about equal numbers of trips, as many as each
    slice then has files. Inside a slice, trips are dealt to files by zone and
    pickup, so that each file covers a short time and few zones; a zone that
    holds a large part of all trips is spread over several files by time. The
    rows stay the same. There are `files` files at least, of `file_bytes` at
    most on average, and a stop at any point leaves every row readable once.
    """
    if layout.silver_trip_partitions:
        raise ValueError("silver trip is laid out by partitions; clustering needs one folder")
    files = max(files, -(-_silver_size(spark, layout)[1] // file_bytes))
    trips = read_parquet(spark, layout.silver_trips)
    slices, seconds = round(files**0.5), F.unix_timestamp(R.PICKUP)
    ends = trips.agg(F.percentile_approx(seconds, [i / slices for i in range(1, slices)], 100 * slices)).first()[0] or []
    # The place of a pickup among the slice ends; trips without one stand in the first slice.
    at = F.size(F.filter(F.array(*map(F.lit, ends)), lambda end: end <= seconds)) if ends else F.lit(0)
    order = ["slice", "PULocationID", R.PICKUP]
    laid = trips.withColumn("slice", at).repartitionByRange(files, *order).sortWithinPartitions(*order).drop("slice")
    write_path(laid, layout.silver_trips, "overwrite")


MONTH_PARTITIONS = ("trip_year", "trip_month")


def backfill_trip_month(spark: SparkSession, layout: Layout, corrected: DataFrame, year: int, month: int) -> None:
    """Put a corrected raw feed in place of one pickup month in silver, and republish gold.

    Silver trip must be laid out by year and month, so that only that month's
    folder is replaced. Spark writes the new files beside the old ones and
    swaps the folder when all are complete. Rows of the feed picked up in
    other months are an error. A feed without a valid trip leaves the month
    empty; silver is then replaced by its other months.
    """
    if layout.silver_trip_partitions != MONTH_PARTITIONS:
        raise ValueError(f"silver trip must be partitioned by {MONTH_PARTITIONS}")
    use_utc(spark)
    refined = materialize(R.refine_trips(corrected).select(*REFINED_TRIP_COLUMNS), "corrected-month")
    inside = (F.col("trip_year") == year) & (F.col("trip_month") == month)
    seen = refined.agg(F.count(F.lit(1)).alias("rows"), F.count_if(inside).alias("inside")).first()
    if seen["rows"] == 0:
        others = silver_trips(spark, layout).where(~F.coalesce(inside, F.lit(False)))
        write_path(others, layout.silver_trips, "overwrite", partition_by=MONTH_PARTITIONS)
        publish_trips(spark, layout)
        return
    if seen["rows"] != seen["inside"]:
        raise ValueError(f"{seen['inside']} of {seen['rows']} valid trips lie in {year}-{month:02d}")
    writer = refined.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    with partitions_unsorted(spark):
        writer.partitionBy(*MONTH_PARTITIONS).parquet(layout.silver_trips)
    publish_trips(spark, layout)


ZONE_HISTORY_TABLE = "trip_zone_history"


def publish_zone_history(spark: SparkSession, layout: Layout, export: DataFrame, on: dt.date) -> None:
    """Bring gold's history of zone names up to an export of the lookup dated `on`.

    The lookup is reduced to one row per code. Publishing the latest export
    again changes nothing; an older one than the last is refused.
    """
    ensure_database(spark, layout.database, layout.database_location)
    name = layout.table(ZONE_HISTORY_TABLE)
    known = read_table_snapshot(spark, name) if spark.catalog.tableExists(name) else None
    if known is not None:
        last = known.agg(F.greatest(F.max("valid_from"), F.max("valid_to"))).first()[0]
        if last is not None and on < last:
            raise ValueError(f"the history already holds an export of {last}")
    publish_managed_table(updated_history(known, one_row_per_zone(export), "location_id", on), name, layout.table_format)


def purge_trips_before(spark: SparkSession, layout: Layout, cutoff: str) -> DataFrame:
    """Remove trips picked up before `cutoff` from bronze, silver and gold; say how many each layer held.

    Gives (layer, rows_before, rows_purged, rows_kept, oldest_pickup). Trips
    without a pickup stay. Silver and bronze are replaced by what they keep, so
    a stop at any point loses nothing (`triplake.storage`) and the next run
    completes the purge. Replaced versions of gold are dropped, as they hold
    purged trips too. A layer without such trips is not rewritten.
    """
    use_utc(spark)
    old = F.coalesce(F.col(R.PICKUP) < F.to_timestamp(F.lit(cutoff)), F.lit(False))

    def bronze() -> DataFrame:
        paths = current_folders(spark, layout.bronze_trips)
        return spark.read.option("recursiveFileLookup", True).option("mergeSchema", True).parquet(*paths)

    def silver() -> DataFrame:
        return read_parquet(spark, layout.silver_trips)

    table, parts = layout.table(GOLD_TRIP_TABLE), layout.silver_trip_partitions
    layers = {
        "bronze": (bronze, lambda kept: write_path(kept, layout.bronze_trips, "overwrite")),
        "silver": (silver, lambda kept: write_path(kept, layout.silver_trips, "overwrite", partition_by=parts)),
        "gold": (lambda: read_table_snapshot(spark, table), lambda kept: publish_managed_table(kept, table, layout.table_format)),
    }
    found = []
    for layer, (read, replace) in layers.items():
        rows = read().agg(F.count(F.lit(1)).alias("all"), F.count_if(old).alias("old"), F.min(F.when(~old, F.col(R.PICKUP))).alias("oldest")).first()
        if rows["old"]:
            replace(read().where(~old))
        found.append((layer, rows["all"], rows["old"], rows["all"] - rows["old"], rows["oldest"]))
    drop_old_versions(spark, layout.database)
    return spark.createDataFrame(found, "layer string, rows_before long, rows_purged long, rows_kept long, oldest_pickup timestamp")


def run_all(spark: SparkSession, layout: Layout) -> DataFrame:
    """Refine trip types, zones and trips, then publish; a failing stage stops the rest.

    Returns the published trip table.
    """
    use_utc(spark)
    run_trip_types(spark, layout)
    run_zones(spark, layout)
    run_trips(spark, layout)
    run_publish(spark, layout)
    return read_table(spark, layout.table(GOLD_TRIP_TABLE))


def gold_trips(spark: SparkSession, layout: Layout) -> DataFrame:
    return read_table(spark, layout.table(GOLD_TRIP_TABLE))


def gold_preview(spark: SparkSession, layout: Layout, table: str = GOLD_TRIP_TYPE_TABLE, n: int = 10) -> DataFrame:
    """Up to `n` arbitrary rows of a gold table (an early-stopping limit)."""
    return R.preview(read_table(spark, layout.table(table)), n)


def run_trips_incremental(
    spark: SparkSession,
    layout: Layout,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Refine bronze trip files not refined before, appending them to silver trip.

    A file stream over the bronze folder remembers in `checkpoint` which
    files it has taken, and the file sink's commit log makes each append
    exactly-once: a run stopped at any point and started again leaves one
    copy of every row. Returns the started query; with `available_now` it
    stops by itself once the files present at its start are done.

    Silver trip written this way is read through its `_spark_metadata` log,
    so it should not also receive batch appends.
    """
    from triplake.streaming import jobs as S

    raw = S.file_stream(spark, layout.bronze_trips, RAW_TRIP_SCHEMA, files_per_batch)
    return S.append_to_files(S.refine_stream(raw), layout.silver_trips, checkpoint, available_now)


# --- Table-level jobs over a folder of lake tables -------------------------

# DuckDB statements of the same results, over the lake tables as views.
SILVER_PARQUET_APPEND_SQL = f"{REFINED_TRIPS_SQL} UNION ALL {REFINED_TRIPS_SQL}"
REJECTED_TRIPS_QUARANTINE_SQL = REJECTED_TRIPS_SQL


def silver_parquet_append(spark: SparkSession, root: str) -> DataFrame:
    """Append the refined trips to a new silver folder twice and read it back.

    Shows the append semantics of silver: every run adds a full copy, and
    nothing is deduplicated (trips carry no key). The folder is a new run
    folder under the shared checkpoint root.
    """
    folder = f"{new_work_dir(spark, 'silver-append')}/trip"
    refined = R.refine_trips(tables.trip_records(spark, root))
    write_path(refined, folder, "append")
    write_path(refined, folder, "append")
    return read_parquet(spark, folder)


def rejected_trips_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Refined trips to silver trip and the rejected ones, with reasons, beside it.

    The raw table is read as stored, so the quarantine keeps every stored
    column (airport_fee included) for later inspection.
    """
    run = new_work_dir(spark, "quarantine")
    raw = tables.trip_records(spark, root)
    write_path(R.refine_trips(raw), f"{run}/silver/trip")
    quarantine_trips(raw, f"{run}/silver/trip_quarantine")
    return read_parquet(spark, f"{run}/silver/trip_quarantine")
