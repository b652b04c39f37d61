"""Streams over deliveries of trip records, with a state that is stored for each micro-batch.

A micro-batch holds whole deliveries, oldest first, as a file stream gives them
when every delivery lands as one file. Its output and the state after it go to
folders named by its number, so a batch that is run again after a stop reads
the same state and writes the same result over its own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from triplake.session import remove_own_folder
from triplake.streaming.jobs import PICKUP, _trigger

# (rows of the batch, state before it or None) -> (output, state after it)
Step = Callable[[DataFrame, DataFrame | None], tuple[DataFrame, DataFrame]]
OWN = ("arrival_id", "delivered_at")  # what differs between a record and a copy sent again
DAY = 86_400


def run_with_state(stream: DataFrame, step: Step, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Run `step` on every micro-batch and append its output to `sink`, exactly once."""
    made: list[str] = []

    def run(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        before = spark.read.parquet(f"{checkpoint}/state/{number - 1}") if number else None
        batch = batch.persist()
        try:
            output, after = step(batch, before)
            after.write.mode("overwrite").parquet(f"{checkpoint}/state/{number}")
            output.write.mode("overwrite").parquet(f"{sink}/batch_id={number}")
        finally:
            batch.unpersist()
        made.append(f"{checkpoint}/state/{number}")
        while len(made) > 2:  # the state before this batch is needed to run it again
            remove_own_folder(spark, made.pop(0))

    writer = stream.writeStream.option("checkpointLocation", f"{checkpoint}/query").foreachBatch(run)
    return _trigger(writer, available_now).start()


def match_resent(days: int = 14) -> Step:
    """(arrival_id, delivered_at, original_id, original_delivered_at) of every record that repeats an earlier one.

    A record repeats another if all columns but those of its delivery are
    equal, NULL to NULL, and the other came at most `days` before it; its
    original is the first of those. The state has one row per record and
    delivery of the last `days`, however often the record came in it.
    """

    def step(batch: DataFrame, before: DataFrame | None) -> tuple[DataFrame, DataFrame]:
        record = [c for c in batch.columns if c not in OWN]
        seen = batch.select(*record, *OWN)
        seen = seen if before is None else seen.unionByName(before)
        seen = seen.groupBy(*record, "delivered_at").agg(F.min("arrival_id").alias("arrival_id"))
        recent = Window.partitionBy(*record).orderBy(F.unix_timestamp("delivered_at")).rangeBetween(-days * DAY, 0)
        first = F.min(F.struct("delivered_at", "arrival_id")).over(recent)
        first = seen.withColumn("first", first).select(*[F.col(c).alias(f"first_{c}") for c in record], F.col("delivered_at").alias("of"), "first")
        same = F.col("delivered_at") == F.col("of")
        for c in record:
            same &= F.col(c).eqNullSafe(F.col(f"first_{c}"))
        found = batch.join(first, same).where(F.col("first.arrival_id") != F.col("arrival_id")).select(
            *OWN, F.col("first.arrival_id").alias("original_id"), F.col("first.delivered_at").alias("original_delivered_at")
        )
        newest = seen.agg(F.max("delivered_at")).first()[0]
        kept = seen if newest is None else seen.where(F.unix_timestamp("delivered_at") >= F.unix_timestamp(F.lit(newest)) - days * DAY)
        return found, kept

    return step


def alert_silence(days: int = 7) -> Step:
    """(PULocationID, last_pickup, alerted_at): a zone whose last pickup lies more than `days` before a delivery.

    Every delivery looks at all zones seen so far. A zone's last pickup raises
    one alert, at the first delivery that finds it too old; pickups later than
    their own delivery come from bad clocks and don't count. The state has one
    row per zone.
    """

    def step(batch: DataFrame, before: DataFrame | None) -> tuple[DataFrame, DataFrame]:
        zone, times = "PULocationID", [r[0] for r in batch.select("delivered_at").distinct().orderBy("delivered_at").collect()]
        if before is None:
            before = batch.select(zone, F.lit(None).cast("timestamp").alias("last_pickup"), F.lit(False).alias("alerted")).limit(0)
        pickup = F.when(F.col(PICKUP) <= F.col("delivered_at"), F.col(PICKUP))
        newest = batch.groupBy(zone, "delivered_at").agg(F.max(pickup).alias("pickup"))
        known = newest.select(zone).unionByName(before.select(zone)).distinct()
        looked = known.withColumn("delivered_at", F.explode(F.array(*map(F.lit, times)))) if times else newest.select(zone, "delivered_at")
        so_far = Window.partitionBy(zone).orderBy("delivered_at").rowsBetween(Window.unboundedPreceding, 0)
        looked = looked.join(newest, [zone, "delivered_at"], "left").join(before, zone, "left")
        looked = looked.withColumn("last", F.greatest("last_pickup", F.max("pickup").over(so_far)))
        silent = looked.where(F.col("last") < F.col("delivered_at") - F.make_dt_interval(F.lit(days)))
        told = F.col("alerted") & (F.col("last") == F.col("last_pickup"))
        alerts = silent.where(~F.coalesce(told, F.lit(False))).groupBy(zone, F.col("last").alias("last_pickup")).agg(F.min("delivered_at").alias("alerted_at"))
        last = looked.groupBy(zone).agg(F.max("last").alias("last_pickup"), F.max(F.when(told, F.col("last"))).alias("told"))
        after = last.join(alerts.select(zone, "last_pickup", F.lit(True).alias("new")), [zone, "last_pickup"], "left")
        alerted = F.coalesce(F.col("new"), F.col("told") == F.col("last_pickup"), F.lit(False))
        return alerts, (after.select(zone, "last_pickup", alerted.alias("alerted")) if times else before)

    return step
