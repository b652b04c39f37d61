"""Differences between two versions of a table without a key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def change_feed(old: DataFrame, new: DataFrame) -> DataFrame:
    """Each distinct row whose number of copies differs, with `change`: its copies in `new` less those in `old`.

    NULL equals NULL. Copies are added up before the shuffle, those of the old
    version as negative numbers. A changed row is one removed and one added.
    """
    columns = old.columns
    signed = old.withColumn("change", F.lit(-1)).unionByName(new.withColumn("change", F.lit(1)))
    return signed.groupBy(*columns).agg(F.sum("change").alias("change")).where("change <> 0")


def apply_changes(old: DataFrame, changes: DataFrame) -> DataFrame:
    """The new version: `old` with a change feed applied, for consumers that keep a copy."""
    columns = old.columns
    counted = old.withColumn("change", F.lit(1).cast("long")).unionByName(changes)
    counted = counted.groupBy(*columns).agg(F.sum("change").alias("copies"))
    return counted.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*columns)
