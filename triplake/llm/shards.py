"""Sharding by weighted rendezvous hashing.

Each shard draws a number for each record key from a hash of both, and the
best draw has the record. A draw does not depend on the other shards, so with
one more shard a record either stays or moves into the new one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplake.session import materialize

SLOT_GROUPS = 1024  # parts in which each shard's rows are numbered


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, that `key` belongs to; a shard's share follows its weight.

    The draw is -ln(u) / weight with u uniform from the hash; the least wins,
    the lower shard in a tie. A null key is a key of its own, so all null keys
    share a shard. A shard of weight 0 gets nothing.
    """
    if not any(w > 0 for w in weights):
        raise ValueError("at least one shard needs a weight above zero")
    key = F.coalesce(key.cast("string"), F.lit("null key"))
    draws = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            # The upper 53 bits of the hash, moved half a step off zero.
            uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11).cast("double") + 0.5) / F.lit(2.0**53)
            draws.append(F.struct((-F.ln(uniform) / F.lit(float(weight))).alias("draw"), F.lit(shard).alias("shard")))
    return (F.least(*draws) if len(draws) > 1 else draws[0])["shard"]


def assign_shards(rows: DataFrame, shard: Column, keep: dict[str, Column]) -> DataFrame:
    """The columns of `keep` with `shard` and `slot`, a gapless number from 0 in each shard.

    Slots are counted in parts: a row's slot is its number within its part
    plus the rows in the shard's earlier parts, so no task holds a whole
    shard. Rows are dealt to parts by row number, which also splits the rows
    of a frequent key. Repeated rows get slots of their own; an empty table
    gives no rows.
    """
    named = rows.select(*[c.alias(n) for n, c in keep.items()], shard.alias("shard"))
    written = materialize(named, "shards").withColumn("__row", F.monotonically_increasing_id())
    written = written.withColumn("__part", F.pmod(F.xxhash64("__row"), F.lit(SLOT_GROUPS)))
    counts = written.groupBy("shard", "__part").agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy("shard").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per shard and part: the number of shards bounds it.
    before = counts.select("shard", "__part", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before"))
    within = F.row_number().over(Window.partitionBy("shard", "__part").orderBy("__row"))
    numbered = written.withColumn("__at", within).join(F.broadcast(before), ["shard", "__part"])
    return numbered.select(*keep, "shard", (F.col("__before") + F.col("__at") - 1).cast("long").alias("slot"))
