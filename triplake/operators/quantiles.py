"""Exact nearest-rank quantiles without collecting a group into one place.

q(p) is the smallest value v with at least a fraction p of the group's values
<= v. Values are first counted per (group, value) with a map-side combine, so
a hot group shrinks to its distinct values before any shuffle; a running count
over those distinct values then finds the rank. The comparison is done in
integers (count * den >= num * n) so 0.9 * n never suffers a rounding error.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_rank_quantiles(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    probabilities: dict[str, float],
    count_name: str | None = None,
) -> DataFrame:
    """One row per group: each named quantile of `value` (NULL values skipped)."""
    counted = (
        df.where(F.col(value).isNotNull())
        .groupBy(*groups, value)
        .agg(F.count(F.lit(1)).alias("__n"))
    )
    w_run = Window.partitionBy(*groups).orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    w_all = Window.partitionBy(*groups)
    ranked = counted.withColumn("__cum", F.sum("__n").over(w_run)).withColumn(
        "__total", F.sum("__n").over(w_all)
    )
    aggs = []
    for name, p in probabilities.items():
        frac = Fraction(p).limit_denominator(1_000_000)
        reached = F.col("__cum") * F.lit(frac.denominator) >= F.col("__total") * F.lit(frac.numerator)
        aggs.append(F.min(F.when(reached, F.col(value))).alias(name))
    if count_name:
        aggs.append(F.max("__total").alias(count_name))
    return ranked.groupBy(*groups).agg(*aggs)
