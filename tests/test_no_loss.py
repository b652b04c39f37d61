"""Rows that must not get lost: old files, quiet zones, failed refreshes, unfinished loops."""

import os

import pytest
from pyspark.sql import functions as F

from triplake.operators import graph
from triplake.operators.analytics import vendor_payment_cube
from triplake.sinks import publish_table, write_path
from triplake.sinks.writers import ensure_database
from triplake.streaming import jobs


def test_stream_reads_files_much_older_than_the_newest(spark, tmp_root):
    rows = spark.createDataFrame([(1,), (2,)], "n int")
    for n, modified in ((1, 1_600_000_000), (2, 1_700_000_000)):
        folder = f"{tmp_root}/in/{n}"
        rows.where(F.col("n") == n).coalesce(1).write.parquet(folder)
        for name in os.listdir(folder):
            os.utime(f"{folder}/{name}", (modified, modified))
    stream = jobs.file_stream(spark, f"{tmp_root}/in", rows.schema, files_per_batch=1)
    jobs.append_to_files(stream, f"{tmp_root}/out", f"{tmp_root}/ck").awaitTermination()
    assert sorted(r.n for r in spark.read.parquet(f"{tmp_root}/out").collect()) == [1, 2]


def test_late_rows_include_pickups_of_earlier_years(spark, tmp_root):
    schema = "lpep_pickup_datetime timestamp"
    for n, pickup in enumerate(["2024-03-20 08:00:00", "2031-01-01 00:00:00", "2009-05-01 00:00:00", "2024-03-19 08:00:00"]):
        one = spark.createDataFrame([(pickup,)], "p string").select(F.to_timestamp("p").alias("lpep_pickup_datetime"))
        one.coalesce(1).write.parquet(f"{tmp_root}/in/{n}")
        for name in os.listdir(f"{tmp_root}/in/{n}"):
            os.utime(f"{tmp_root}/in/{n}/{name}", (1_700_000_000 + n, 1_700_000_000 + n))
    raw = jobs.file_stream(spark, f"{tmp_root}/in", spark.createDataFrame([], schema).schema, files_per_batch=1)
    jobs.start_late_rows(raw, f"{tmp_root}/late", f"{tmp_root}/ck", before="2025-01-01").awaitTermination()
    late = spark.read.parquet(f"{tmp_root}/late").collect()
    assert [str(r.lpep_pickup_datetime) for r in late] == ["2009-05-01 00:00:00"]


def test_graph_loop_that_has_not_settled_raises(spark):
    trips = spark.createDataFrame([(i, i + 1) for i in range(30)], "PULocationID long, DOLocationID long")
    with pytest.raises(RuntimeError):
        graph.hops_from(trips, 0, max_iterations=4)


def test_failed_overwrite_keeps_the_old_rows(spark, tmp_root):
    path = f"{tmp_root}/silver"
    write_path(spark.range(9), path)
    bad = spark.range(5).select(F.when(F.col("id") < 3, F.col("id")).otherwise(F.raise_error(F.lit("bad file")).cast("long")).alias("id"))
    with pytest.raises(Exception, match="bad file"):
        write_path(bad, path, mode="overwrite")
    assert spark.read.parquet(path).count() == 9
    write_path(spark.read.parquet(path).where("id < 4"), path, mode="overwrite")
    assert spark.read.parquet(path).count() == 4


def test_table_stays_readable_when_its_format_changes(spark, tmp_root):
    ensure_database(spark, "formats", f"{tmp_root}/formats.db")
    publish_table(spark.range(3), "formats.t", "orc")
    publish_table(spark.range(5), "formats.t", "parquet")
    assert spark.table("formats.t").count() == 5


def test_cube_of_no_trips(spark):
    none = spark.createDataFrame([], "VendorID long, payment_type long, total_amount double")
    assert vendor_payment_cube(none).where("by_vendor").count() == 0
