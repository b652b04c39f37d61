"""Validity periods: every version that a lookup's rows have had, kept from one export to the next."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _same(columns: list[str], one: str, other: str) -> Column:
    same = F.lit(True)
    for c in columns:
        same &= F.col(f"{one}.{c}").eqNullSafe(F.col(f"{other}.{c}"))
    return same


def updated_history(history: DataFrame | None, export: DataFrame, key: str, on: dt.date) -> DataFrame:
    """(*export columns, valid_from, valid_to): the history after an export dated `on`.

    `export` has one row per `key`. A row of the history ends on the day of the
    export that changed or dropped it, and what the export brings begins there;
    text is compared exactly, NULL equal to NULL. The same export again changes
    nothing, and another one of the same day replaces what that day brought.
    """
    day, values = F.lit(on).cast("date"), [c for c in export.columns if c != key]
    if history is None:
        return export.select("*", day.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"))
    # Only rows that still hold meet the export; a side is present where its first date or mark is.
    meet = [key, "open"]
    old = history.withColumn("open", F.col("valid_to").isNull()).alias("old")
    both = old.join(export.withColumns({"open": F.lit(True), "present": F.lit(True)}).alias("new"), meet, "full_outer")
    was, now = F.col("valid_from").isNotNull(), F.coalesce("present", F.lit(False))
    kept = was & (~F.col("open") | (now & _same(values, "old", "new")))

    def row(side: str, start: Column, end: Column) -> Column:
        return F.struct(key, *[F.col(f"{side}.{c}").alias(c) for c in values], start.alias("valid_from"), end.cast("date").alias("valid_to"))

    before = F.when(kept, row("old", F.col("valid_from"), F.col("valid_to"))).when(was & (F.col("valid_from") < day), row("old", F.col("valid_from"), day))
    after = F.when(now & ~kept, row("new", day, F.lit(None)))
    return both.select(F.inline(F.array_compact(F.array(before, after))))


def count_in_period(history: DataFrame, key: str, events: DataFrame, event_key: str, day: str, name: str) -> DataFrame:
    """`history` with the number of `events` whose day lies in each row's period, 0 if none.

    Events are counted per key and day first, so that the join sees few rows.
    """
    daily = events.groupBy(F.col(event_key).alias("event_key"), F.col(day).alias("day")).agg(F.count(F.lit(1)).alias("events"))
    inside = (F.col(key) == F.col("event_key")) & (F.col("day") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("day") < F.col("valid_to")))
    return history.join(daily, inside, "left").groupBy(*history.columns).agg(F.coalesce(F.sum("events"), F.lit(0)).alias(name))
