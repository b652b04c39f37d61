"""Daily totals that are published anew after every delivery, with all earlier figures kept."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from triplake.operators import refine as R
from triplake.session import remove_own_folder
from triplake.sinks.writers import publish_table
from triplake.streaming.arrivals import OWN
from triplake.streaming.jobs import PICKUP, _trigger

ADDED = "trip_pickup_date date, published_at timestamp, trips bigint, revenue double"


def published_totals(added: DataFrame) -> DataFrame:
    """(trip_pickup_date, published_at, trips, revenue, superseded_at) from what each delivery added to each day.

    A row is in force from published_at until superseded_at, which is null for
    a day's latest figures.
    """
    by_day = Window.partitionBy("trip_pickup_date").orderBy("published_at")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, 0)
    added = added.groupBy("trip_pickup_date", "published_at").agg(F.sum("trips").alias("trips"), F.sum("revenue").alias("revenue"))
    return added.select(
        "trip_pickup_date", "published_at", F.sum("trips").over(so_far).alias("trips"), F.sum("revenue").over(so_far).alias("revenue"),
        F.lead("published_at").over(by_day).alias("superseded_at"),
    )


def _first_records(batch: DataFrame, known: DataFrame | None) -> DataFrame:
    """The records that no earlier delivery held, each as it first came."""
    record = ["month", *(c for c in batch.columns if c not in OWN)]
    month = F.date_format(PICKUP, "yyyyMM").cast("int")
    rows = R.keep_positive(batch).where(F.col(PICKUP).isNotNull()).withColumns({"month": month, "known": F.lit(False)})
    rows = rows.withColumn("first", F.struct("delivered_at", "arrival_id")).select(*record, "first", "known")
    if known is not None:
        # An equal record has the same pickup, so only the months of this batch are read.
        months = [r["month"] for r in rows.select("month").distinct().collect()]
        nothing = F.lit(None).cast(rows.schema["first"].dataType)
        rows = rows.unionByName(known.where(F.col("month").isin(months)).select(*record, nothing.alias("first"), F.lit(True).alias("known")))
    found = rows.groupBy(*record).agg(F.min("first").alias("first"), F.bool_or("known").alias("known"))
    return found.where(~F.col("known")).select(*record, "first.*")


def _reasons(came_first: Column) -> Column:
    """Why a record doesn't count; empty if it does."""
    could = R.validity_condition() & F.col(PICKUP).isNotNull()
    others = F.array(
        F.when(F.col(PICKUP).isNull(), F.lit("pickup_missing")),
        F.when(F.col(PICKUP) > F.col("delivered_at"), F.lit("pickup_after_delivery")),
        F.when(could & came_first.isNull(), F.lit("resent")),
    )
    return F.concat(R.broken_rules(), F.filter(others, lambda x: x.isNotNull()))


def restate_daily_totals(stream: DataFrame, table: str, set_aside: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep `table` at the `published_totals` of all deliveries that came.

    A record counts once, in the delivery that first held it, if it passes the
    validity rules and its pickup is no later than that delivery. All others go
    to the folder `set_aside` with their reasons; whether a record was sent
    again is only looked up where nothing else rules it out.

    Deliveries come whole and oldest first, one or more per micro-batch. What a
    batch found is stored under its number, and it reads only what batches
    before it stored, so running it again after a stop changes nothing. The
    records seen are kept for good, by month of pickup, and are added to, never
    rewritten.
    """
    made: list[str] = []
    seen_schema = T.StructType([*stream.schema.fields, T.StructField("batch", T.IntegerType()), T.StructField("month", T.IntegerType())])

    def stored(spark: SparkSession, name: str, schema: T.StructType | str) -> DataFrame:
        return spark.read.schema(schema).parquet(f"{checkpoint}/{name}")

    def run(batch: DataFrame, number: int) -> None:
        spark, of_batch = batch.sparkSession, F.col("batch")
        known = stored(spark, "seen", seen_schema).where(of_batch < number) if number else None
        _first_records(batch, known).write.mode("overwrite").partitionBy("month").parquet(f"{checkpoint}/seen/batch={number}")
        first = stored(spark, "seen", seen_schema).where(of_batch == number)

        day = F.to_date(PICKUP).alias("trip_pickup_date")
        added = first.where(F.col(PICKUP) <= F.col("delivered_at")).groupBy(day, F.col("delivered_at").alias("published_at"))
        added = added.agg(F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"))
        added.write.mode("overwrite").parquet(f"{checkpoint}/added/batch={number}")

        marked = batch.join(first.select(*OWN, F.lit(True).alias("came_first")), list(OWN), "left")
        aside = marked.withColumn("reasons", _reasons(F.col("came_first"))).where(F.size("reasons") > 0)
        aside.select(*batch.columns, "reasons").write.mode("overwrite").parquet(f"{set_aside}/batch_id={number}")

        so_far = stored(spark, "added", f"{ADDED}, batch int").where(of_batch <= number)
        made.append(publish_table(published_totals(so_far), table))
        while len(made) > 2:  # someone may still read the version before
            remove_own_folder(spark, made.pop(0))

    writer = stream.writeStream.option("checkpointLocation", f"{checkpoint}/query").foreachBatch(run)
    return _trigger(writer, available_now).start()
