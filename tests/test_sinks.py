"""Writers: appends accumulate, checked appends reject, replacement is safe."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from triplake.sinks import writers
from triplake.sinks import SchemaMismatchError, append_checked, ensure_database, publish_table, write_path


def test_append_accumulates(spark, tmp_root):
    df = spark.range(5).withColumn("x", F.col("id") * 2)
    target = os.path.join(tmp_root, "silver")
    write_path(df, target)
    write_path(df, target)
    assert spark.read.parquet(target).count() == 10
    write_path(df, target, mode="overwrite")
    assert spark.read.parquet(target).count() == 5


def test_checked_append_rejects_before_writing(spark, tmp_root):
    df = spark.range(3).withColumn("x", F.lit("a"))
    target = os.path.join(tmp_root, "gold")
    append_checked(df, target)
    with pytest.raises(SchemaMismatchError):
        append_checked(df.drop("x"), target)
    with pytest.raises(SchemaMismatchError):
        append_checked(df.withColumn("id", F.col("id").cast("string")), target)
    back = spark.read.parquet(target)
    assert back.count() == 3 and back.dtypes == [("id", "bigint"), ("x", "string")]


def test_failed_replacement_keeps_old_rows(spark, tmp_root):
    db = "sinks_case_" + os.path.basename(tmp_root).replace("-", "_")
    ensure_database(spark, db, os.path.join(tmp_root, "db"))
    ensure_database(spark, db, os.path.join(tmp_root, "db"))
    name = f"{db}.t"
    publish_table(spark.range(4), name)
    publish_table(spark.range(10, 13), name)
    broken = spark.range(100).select(
        F.when(F.col("id") < 50, F.col("id")).otherwise(F.raise_error(F.lit("made-up failure for the test"))).alias("id")
    )
    with pytest.raises(Exception):
        publish_table(broken, name)
    assert sorted(r.id for r in spark.table(name).collect()) == [10, 11, 12]
    spark.sql(f"DROP DATABASE {db} CASCADE")


def test_orc_tables_are_replaced_through_versions(spark, tmp_root):
    db = "orc_case_" + os.path.basename(tmp_root).replace("-", "_")
    ensure_database(spark, db, os.path.join(tmp_root, "db"))
    first = publish_table(spark.range(3), f"{db}.t", fmt="orc")
    second = publish_table(spark.range(5), f"{db}.t", fmt="orc")
    assert first != second and spark.table(f"{db}.t").count() == 5
    assert spark.read.orc(first).count() == 3
    spark.sql(f"DROP DATABASE {db} CASCADE")


def test_partitioned_writes_do_not_sort(spark, tmp_path, monkeypatch):
    months = spark.range(0, 1200, 1, 1).select("id", (F.col("id") % 40).alias("month"))
    months.limit(0).write.partitionBy("month").saveAsTable("by_month", path=f"{tmp_path}/by_month")
    months.createOrReplaceTempView("months")
    plans = []

    def plan(session, _path):
        plans.append(session.sql("EXPLAIN INSERT INTO by_month SELECT * FROM months").first()[0])

    monkeypatch.setattr(writers, "finish_replacement", plan)
    plan(spark, "")
    try:
        writers.write_path(months, f"{tmp_path}/out", partition_by=("month",))
        plan(spark, "")
    finally:
        spark.sql("DROP TABLE by_month")
    assert ["Sort" in p for p in plans] == [True, False, True]
    # More months than files that may be open: the rest is sorted, and every row is there once.
    assert sorted(spark.read.parquet(f"{tmp_path}/out").collect()) == sorted(months.collect())
