"""Streaming versions of the lake's jobs.

Sources are file streams: each bronze file is read once, and the source's log
in the checkpoint remembers which files were taken, so a stopped query
restarts where it left off. Row-local refinement appends to a file sink whose
`_spark_metadata` log makes it exactly-once; batch readers of the folder see
only committed files. Aggregations keep their state in the checkpoint and
publish a complete snapshot per micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from triplake.operators import refine as R
from triplake.session import remove_own_folder, use_utc
from triplake.sinks.writers import TRANSACTIONAL_FORMATS, publish_table
from triplake.sources.files import is_data_file

PICKUP = "lpep_pickup_datetime"


def file_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    files_per_batch: int | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Stream the files under `path` (any depth), oldest first.

    Files count whatever their modification time: Spark would otherwise skip
    those over a week older than the newest one, such as copies that kept
    their times.
    """
    use_utc(spark)
    reader = spark.readStream.format(fmt).schema(schema).option("recursiveFileLookup", True)
    reader = reader.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(path)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")


def append_to_files(
    df: DataFrame, path: str, checkpoint: str, available_now: bool = True, fmt: str = "parquet"
) -> StreamingQuery:
    """Exactly-once append of a streaming DataFrame to a file folder."""
    writer = df.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start(path)


def snapshot_to_files(
    df: DataFrame, path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Run an aggregation in complete mode, rewriting `path` with each batch's result.

    A replayed batch rewrites the same snapshot, so restarts neither lose
    nor double-count rows: the counts live in the checkpointed state, not in
    the sink. A reader during a rewrite can find the folder empty; use
    `snapshot_to_table` where others read the result while the stream runs.
    """

    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    writer = df.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(writer, available_now).start()


def snapshot_to_table(
    df: DataFrame,
    name: str,
    checkpoint: str,
    available_now: bool = True,
    fmt: str = "parquet",
    keep_versions: int = 2,
) -> StreamingQuery:
    """Run an aggregation in complete mode, replacing catalog table `name` per batch.

    Each micro-batch's complete result is published with `publish_table`:
    written to a new version folder, then swapped in, so readers of the table
    always see a whole snapshot. Of the version folders this query writes in
    this run, the newest `keep_versions` are kept (a reader may still be
    scanning the previous one) and older ones are removed.
    """
    spark = df.sparkSession
    made: list[str] = []

    def write(batch: DataFrame, _batch_id: int) -> None:
        version = publish_table(batch, name, fmt)
        if fmt.lower() in TRANSACTIONAL_FORMATS:
            return
        made.append(version)
        while len(made) > keep_versions:
            remove_own_folder(spark, made.pop(0))

    writer = df.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write)
    return _trigger(writer, available_now).start()


STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # One memory limit for all of an executor's stores; each would otherwise have its own.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Counting a store's rows looks each key up twice.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state on the executors' disks (RocksDB) instead of in their heap.

    For state that grows with the feed, such as that of `distinct_records`. A
    restarted stream keeps the kind of store that it began with.
    """
    before = {name: spark.conf.get(name, None) for name in STATE_ON_DISK}
    try:
        for name, value in STATE_ON_DISK.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def refine_stream(raw: DataFrame) -> DataFrame:
    """Refined rows of a raw trip stream (same rules as the batch refine)."""
    return R.refine_trips(raw)


def reject_stream(raw: DataFrame) -> DataFrame:
    """Rejected rows of a raw trip stream, with the rules each broke."""
    return R.rejected_rows(raw)


def hourly_counts(refined: DataFrame) -> DataFrame:
    """Trips and revenue per whole UTC hour of pickup; no row is ever too late."""
    return (
        refined.where(F.col(PICKUP).isNotNull())
        .groupBy(F.window(PICKUP, "1 hour"))
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"))
        .select(F.col("window.start").alias("window_start"), "trips", "revenue")
    )


def sliding_revenue(refined: DataFrame, length: str = "1 hour", slide: str = "15 minutes") -> DataFrame:
    """Trips and revenue over windows of `length` starting every `slide`."""
    return (
        refined.where(F.col(PICKUP).isNotNull())
        .groupBy(F.window(PICKUP, length, slide))
        .agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"))
        .select(F.col("window.start").alias("window_start"), "trips", "revenue")
    )


def zone_totals(refined: DataFrame) -> DataFrame:
    """Running trips and revenue per pickup zone."""
    return refined.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue")
    )


def distinct_records(raw: DataFrame, within: str | None = None, event_time: str = PICKUP) -> DataFrame:
    """Pass each distinct record once.

    By default a repeat is dropped however far back its first copy came: the
    seen rows stay in checkpointed state, growing with the distinct rows
    (start large feeds inside `state_on_disk`). With
    `within` (e.g. "3 days"), a copy is recognised only while it arrives
    within that event-time delay of the watermark, and state for older rows
    is dropped, which bounds the state by the delay.
    """
    if within is None:
        return raw.dropDuplicates()
    return raw.withWatermark(event_time, within).dropDuplicatesWithinWatermark()


def busy_periods(refined: DataFrame, gap_minutes: int = 60) -> DataFrame:
    """(PULocationID, period_start, period_end, trips): runs of pickups less than `gap_minutes` apart.

    A late pickup extends a period or joins two. Spark merges sessions that
    touch, so they last a microsecond less than the gap, which parts pickups
    exactly that far apart. Tasks merge their own sessions before the shuffle,
    so that a busy zone sends one row per period.
    """
    refined.sparkSession.conf.set("spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition", "true")
    period = F.session_window(PICKUP, f"{gap_minutes * 60 - 1}.999999 seconds")
    return (
        refined.where(F.col(PICKUP).isNotNull()).groupBy("PULocationID", period)
        .agg(F.min(PICKUP).alias("period_start"), F.max(PICKUP).alias("period_end"), F.count(F.lit(1)).alias("trips")).drop("session_window")
    )


def landed_data_files(listing: DataFrame) -> DataFrame:
    """Data files from a stream of storage listings, each path once."""
    return (
        listing.where(is_data_file())
        .select("path", "name", "size", "modification_time")
        .dropDuplicates(["path"])
    )


def fast_clocks(raw: DataFrame) -> DataFrame:
    """The rows that `without_fast_clocks` leaves out, to be set aside."""
    return raw.where(F.col(PICKUP) > F.col("_metadata.file_modification_time"))


def without_fast_clocks(raw: DataFrame) -> DataFrame:
    """Rows of a `file_stream` less those whose pickup lies after their file landed.

    A meter clock that is ahead gives such pickups; one of them would move the
    watermark past every open day.
    """
    return raw.where(F.col(PICKUP).isNull() | (F.col(PICKUP) <= F.col("_metadata.file_modification_time")))


def daily_counts_watermarked(refined: DataFrame, lateness: str = "2 days") -> DataFrame:
    """Daily trip counts and revenue, each day emitted once the watermark closes it.

    The watermark is the largest pickup so far minus `lateness`. Rows of a day
    that has been emitted are dropped; a late row whose day has not been
    emitted yet still counts. The state is one (count, revenue) pair per open
    day, and rows are combined before they are shuffled. Take pickups of the
    future out first (`without_fast_clocks`).
    """
    rows = refined.where(F.col(PICKUP).isNotNull())
    days = rows.withWatermark(PICKUP, lateness).groupBy(F.window(PICKUP, "1 day").alias("day"))
    return days.agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue")).select(
        F.to_date("day.start").alias("pickup_date"),
        F.col("day.start").alias("window_start"),
        F.col("day.end").alias("window_end"),
        "trips",
        "revenue",
    )


def late_rows_writer(
    spark: SparkSession, sink: str, state: str, lateness_seconds: int, before: str | None = None, landed: str | None = None
) -> Callable[[DataFrame, int], None]:
    """A `foreachBatch` function writing the rows that arrive behind the watermark.

    The watermark at batch N is the largest pickup seen in batches before N
    minus the allowed lateness, as Spark defines it. That maximum is kept as
    one small Parquet row per batch id under `state`, so a replayed batch
    reads the same watermark and rewrites the same output folder
    (`batch_id=<n>`, which readers see as a column). Pickups from `before` on,
    or later than the time in the column `landed`, come from bad meter clocks
    and do not move the watermark.
    """

    def previous_max(batch_id: int):
        # Every batch leaves its state row, so any failure to read the previous
        # one must fail this batch (and be retried) rather than drop its output.
        if batch_id == 0:
            return None
        rows = spark.read.parquet(f"{state}/batch={batch_id - 1}").collect()
        return rows[0]["max_pickup"] if rows else None

    def write(batch: DataFrame, batch_id: int) -> None:
        seen = previous_max(batch_id)
        # Without an earlier batch nothing is late; the empty output still gives readers the columns.
        watermark = F.lit(seen).cast("timestamp") - F.expr(f"INTERVAL {int(lateness_seconds)} SECONDS")
        late = batch.where(F.col(PICKUP) < watermark).withColumn("watermark", watermark)
        late.drop(*filter(None, [landed])).write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")
        drives = F.lit(True) if before is None else F.col(PICKUP) < F.to_timestamp(F.lit(before))
        if landed:
            drives &= F.col(PICKUP) <= F.col(landed)
        batch_max = batch.agg(F.max(F.when(drives, F.col(PICKUP))).alias("m")).collect()[0]["m"]
        if seen is not None and (batch_max is None or seen > batch_max):
            batch_max = seen
        spark.createDataFrame([(batch_max,)], "max_pickup timestamp").write.mode("overwrite").parquet(
            f"{state}/batch={batch_id}"
        )

    return write


def start_late_rows(
    raw: DataFrame, sink: str, checkpoint: str, lateness_seconds: int = 2 * 86400, available_now: bool = True,
    before: str | None = None, landed: str | None = None,
) -> StreamingQuery:
    """Side output of the rows whose pickup is behind the watermark on arrival."""
    spark = raw.sparkSession
    fn = late_rows_writer(spark, sink, f"{checkpoint}/watermarks", lateness_seconds, before, landed)
    writer = raw.writeStream.option("checkpointLocation", f"{checkpoint}/query").foreachBatch(fn)
    return _trigger(writer, available_now).start()
