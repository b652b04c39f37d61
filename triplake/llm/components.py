"""Connected components of a graph given by its links, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.session import materialize


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node of `links`; component is its smallest reachable node.

    Each round takes the smallest label among a node and its neighbours, then
    the label of that label, so labels travel distances that double. Rounds go
    on until no label changes. Every round is written to the shared checkpoint
    folder, which cuts the lineage; a node with very many links is split by
    the join and combined before the shuffle. Links with a null end are left out.
    """
    pairs = links.select(F.col(a).alias("node"), F.col(b).alias("other")).dropna()
    both = materialize(pairs.unionAll(pairs.select(F.col("other").alias("node"), F.col("node").alias("other"))).distinct(), "links")
    labels = materialize(both.groupBy("node").agg(F.least(F.col("node"), F.min("other")).alias("label")), "labels")
    while True:
        heard = both.join(labels.select(F.col("node").alias("other"), "label"), "other").select("node", "label", F.lit(None).cast("long").alias("own"))
        spread = labels.select("node", "label", F.col("label").alias("own")).unionAll(heard)
        spread = materialize(spread.groupBy("node").agg(F.min("label").alias("label"), F.max("own").alias("own")), "labels")
        jump = spread.select(F.col("node").alias("label"), F.col("label").alias("next"))
        labels = materialize(
            spread.join(jump, "label").select("node", F.col("next").alias("label"), (F.col("next") != F.col("own")).alias("moved")), "labels"
        )
        if labels.where("moved").limit(1).count() == 0:
            return labels.select("node", F.col("label").alias("component"))
        labels = labels.drop("moved")
