"""Mixing sources to target weights by dependent rounding.

A source whose target is 1.3 times its size should give every document 1.3
times. Whole copies are certain; the fraction is a probability. The pivotal
method takes two documents with fractional probabilities and randomly moves
mass from one to the other, counted in words, until one of them is 0 or 1. The
expected number of copies of a document stays what it was, and the words a
source gives stay at its target but for the one document left at the end.

Documents of a source are rounded in groups, each leaves one open document,
and those are rounded in groups again: a tree of reductions whose width does
not depend on the size of a source.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplake.session import materialize

GROUP = 4096
MOST = 3.0  # times its size that a source may give


def word_count(text: Column) -> Column:
    """The number of words that ASCII white space separates; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3), most: float = MOST) -> DataFrame:
    """Share all words among the sources by weight: source, source_size, target.

    `sizes` holds (source, source_size). Sources in byte order, null last, take
    `weights` in turn. A target stops at `most` times its source's size and
    the others share what that leaves. Works on one row per source.

    With the sources ordered by the level (size over weight) at which they
    reach their limit, those stopped come first. The common level of the
    others is the first one that stops no further source.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.encode("source", "utf-8"))
    given = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    rows = sizes.withColumn("weight", given).withColumn("limit", F.col("source_size") * F.lit(float(most)))
    rows = rows.withColumn("stop", F.col("limit") / F.col("weight"))
    from_here = Window.orderBy("stop", F.col("source").isNull(), "source")
    every = Window.partitionBy()
    rows = rows.withColumns({
        "stopped": F.coalesce(F.sum("limit").over(from_here.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)),
        "sharing": F.sum("weight").over(from_here.rowsBetween(0, Window.unboundedFollowing)),
        "all": F.sum("source_size").over(every),
    })
    level = (F.col("all") - F.col("stopped")) / F.col("sharing")
    rows = rows.withColumn("level", F.max(F.when(level <= F.col("stop"), level)).over(every))
    target = F.least("limit", F.coalesce(F.col("level"), F.col("stop")) * F.col("weight"))
    return rows.select("source", "source_size", target.alias("target"))


def _settle(seed: int, last: bool):
    def settle(frame: pd.DataFrame) -> pd.DataFrame:
        return _round_group(frame, seed, last)[["source", "row", "draw", "size", "chance", "open"]]

    return settle


def _round_group(frame: pd.DataFrame, seed: int, last: bool) -> pd.DataFrame:
    """Round one group's open documents; `last` settles the one that is left."""
    frame = frame.sort_values(["size", "draw", "row"], ascending=[False, True, True], kind="stable")
    sizes, chance = frame["size"].tolist(), frame["chance"].tolist()
    rng = np.random.default_rng([seed, int(frame["draw"].iloc[0]) & 0x7FFFFFFF, len(frame)])
    draws = rng.random(len(sizes) + 1).tolist()
    held = 0
    # From long to short, so that the document left open tends to be a short one.
    for i in range(1, len(sizes)):
        a, b, p, q = sizes[held], sizes[i], chance[held], chance[i]
        up = min((1 - p) * a, q * b)  # words that can move to the held document
        down = min(p * a, (1 - q) * b)
        moved = up if draws[i] * (up + down) < down else -down
        p, q = p + moved / a, q - moved / b
        # Exactly one reaches a whole number; tell it by which bound was met.
        if moved > 0:
            held_done = (1 - chance[held]) * a <= chance[i] * b
        else:
            held_done = chance[held] * a <= (1 - chance[i]) * b
        chance[held], chance[i] = (float(round(p)), q) if held_done else (p, float(round(q)))
        if held_done:
            held = i
    if last:
        chance[held] = float(draws[-1] < chance[held])
    frame["chance"] = chance
    frame["open"] = [i == held and not last for i in range(len(sizes))]
    return frame


def mix_sources(
    rows: DataFrame, size: Column, source: Column, tie: Column, keep: dict[str, Column],
    weights: Sequence[float] = (1, 2, 3), most: float = MOST, seed: int = 5,
) -> DataFrame:
    """The columns of `keep` with size, source_size, target and copies.

    `copies` says how often the mix takes a row: the whole or the next whole
    number to target / source_size, so never above `most`. Draws come from a hash of `tie`
    and the size, so reruns agree. Rows of size 0 are taken once and move no
    words; repeated rows are rounded one by one. An empty table gives no rows.
    """
    named = rows.select(*[c.alias(f"keep_{n}") for n, c in keep.items()], size.alias("size"), source.alias("source"), F.xxhash64(tie, size, F.lit(seed)).alias("draw"))
    all_rows = materialize(named, "mixing")
    totals = all_rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count_if(F.col("size") > 0).alias("n"))
    targets = materialize(source_targets(totals.select("source", "source_size"), weights, most), "mixing")
    same = all_rows["source"].eqNullSafe(targets["source"])
    ratio = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(1.0))
    ratio = F.when(F.abs(ratio - F.round(ratio)) < 1e-12, F.round(ratio)).otherwise(ratio)
    planned = all_rows.join(targets, same).drop(targets["source"]).withColumn("whole", F.floor(ratio))
    planned = materialize(planned.withColumn("chance", ratio - F.col("whole")).withColumn("row", F.monotonically_increasing_id()), "mixing")
    fixed = planned.where("chance = 0").select("row", F.lit(0.0).alias("chance"))
    groups = max(1, -(-(totals.agg(F.max("n")).first()[0] or 0) // GROUP))
    opened = planned.where("chance > 0").select("source", "row", "draw", "size", "chance")
    settled = []
    while True:
        last = groups == 1
        dealt = opened.withColumn("group", F.pmod(F.xxhash64("draw"), F.lit(groups)))
        done = materialize(
            dealt.groupBy("source", "group").applyInPandas(_settle(seed, last), "source string, row long, draw long, size long, chance double, open boolean"), "mixing"
        )
        settled.append(done.where("not open").select("row", "chance"))
        if last:
            break
        opened, groups = done.where("open").drop("open"), -(-groups // GROUP)
    for part in settled:
        fixed = fixed.unionAll(part)
    copies = (F.col("whole") + F.col("extra")).cast("int")
    result = planned.drop("chance").join(fixed.withColumnRenamed("chance", "extra"), "row")
    return result.select(*[F.col(f"keep_{n}").alias(n) for n in keep], "size", "source_size", "target", copies.alias("copies"))
