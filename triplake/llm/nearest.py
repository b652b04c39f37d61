"""Approximate nearest neighbours with a permutation index.

Pivots are a few vectors of the table. Every vector is described by the order
in which its nearest pivots come, and is posted under each of them with the
pivot's place in that order. Vectors near each other see the pivots in similar
orders. A query adds up, over the postings of its own pivots, how far apart
the places are (Spearman's footrule); the best part of that ranking is
compared by true distance.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triplake.llm.vectors import stacked, usable, usual_length
from triplake.session import materialize

PIVOTS = 256
ORDERED = 64  # nearest pivots that describe a vector
RERANKED = 0.12  # share of the vectors that is compared by distance
LEAST = 100  # of each block, at least so many
BLOCK = 1024


def pivot_order(vectors: np.ndarray, pivots: np.ndarray, ordered: int = ORDERED) -> np.ndarray:
    """The numbers of each vector's nearest pivots, nearest first, ties by number."""
    distance = (pivots**2).sum(axis=1)[None] - 2 * vectors @ pivots.T
    return np.argsort(distance, axis=1, kind="stable")[:, :ordered].astype(np.int16)


class InvertedFile:
    """For each pivot, the vectors that have it among their nearest, and at which place."""

    def __init__(self, orders: np.ndarray, pivots: int):
        self.rows, self.ordered = orders.shape
        flat = orders.ravel()
        by_pivot = np.argsort(flat, kind="stable")
        self.vector, self.place = by_pivot // self.ordered, by_pivot % self.ordered
        self.begin = np.searchsorted(flat[by_pivot], np.arange(pivots + 1))

    def footrule(self, order: np.ndarray) -> np.ndarray:
        """The footrule distance of every vector to `order`, less a constant.

        A pivot that only one side has counts as if it came last on the other.
        """
        total = np.zeros(self.rows, np.int64)
        for place, pivot in enumerate(order.tolist()):
            posted = slice(self.begin[pivot], self.begin[pivot + 1])
            there = self.place[posted]
            total[self.vector[posted]] += np.abs(there - place) + place + there - 2 * self.ordered
        return total


def _search(k: int, pivots: int, share: float):
    def search(frame: pd.DataFrame) -> pd.DataFrame:
        asked, held = frame[frame["asked"]], frame[~frame["asked"]]
        rows = []
        if len(asked) and len(held):
            vectors, keys = stacked(held["v"]), held["keys"].to_numpy()
            index = InvertedFile(np.stack(held["order"].to_numpy()), pivots)
            best = min(len(held), max(LEAST, k + 1, int(np.ceil(share * len(held)))))
            for query, row, order, v in zip(asked["keys"], asked["row"], asked["order"], stacked(asked["v"]), strict=True):
                apart = index.footrule(order)
                near = np.flatnonzero(apart <= np.partition(apart, best - 1)[best - 1])  # with all that tie for the last place
                distance = np.sqrt(((vectors[near] - v) ** 2).sum(axis=1))
                # Each vector has a key at least, and one of them may be the query's own.
                close = distance <= np.partition(distance, min(k, len(near) - 1))[min(k, len(near) - 1)]
                near, distance = near[close], distance[close]
                named, distance = np.concatenate(keys[near]), np.repeat(distance, [len(x) for x in keys[near]])
                first = np.lexsort((named, distance))
                own = np.flatnonzero((named[first] == query[0]) & (distance[first] == 0))[:1]
                first = np.delete(first, own)[:k]
                rows += zip([row] * len(first), [query[0]] * len(first), named[first], distance[first], strict=True)
        return pd.DataFrame(rows, columns=["row", "query", "key", "score"])

    return search


def nearest_neighbours(
    rows: DataFrame, key: str, vector: str, is_query: Column, k: int = 10,
    pivots: int = PIVOTS, share: float = RERANKED, query_block: int = 1024,
) -> DataFrame:
    """(query, rank, key, score): for each query its `k` nearest other rows found.

    score is the Euclidean distance in double precision; equal distances are
    ranked by the smaller key. Every distinct vector is indexed once, with the
    `k` + 1 smallest keys that have it, so copies don't crowd out others; only the
    pivots are a sample, `pivots` rows drawn by hash.
    Vectors that are null, all zero, hold null or non-finite components or
    have another length than most take no part. With fewer other rows than
    `k`, all are returned; an empty table gives no rows.

    The index is split into blocks, each with an inverted file of its own, and
    each block of queries visits each block of the index.
    """
    length = usual_length(rows, vector)
    session = rows.sparkSession
    if length is None:
        return session.createDataFrame([], "query long, rank int, key long, score double")
    good = rows.where(usable(F.col(vector)) & (F.size(vector) == length))
    good = good.select(F.col(key).cast("long").alias("key"), F.col(vector).alias("v"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
    drawn = good.select("v").distinct().orderBy(F.xxhash64("v"), "v").limit(pivots).toPandas()
    chosen = stacked(drawn["v"])

    @F.pandas_udf("array<smallint>")
    def order(vectors: pd.Series) -> pd.Series:
        return pd.Series(list(pivot_order(stacked(vectors), chosen)) if len(vectors) else [], dtype=object)

    # No query needs more copies of a vector than these: k others and itself.
    copy = F.row_number().over(Window.partitionBy("v").orderBy("key"))
    distinct = good.select("key", "v").withColumn("copy", copy).where(F.col("copy") <= k + 1).groupBy("v").agg(F.collect_list("key").alias("keys"))
    columns = ["keys", "row", "v", "order"]
    index = materialize(distinct.withColumn("order", order("v")), "pivot-index").withColumn("row", F.monotonically_increasing_id())
    queries = good.where("is_query").select(F.array("key").alias("keys"), "v").withColumn("order", order("v"))
    queries = materialize(queries, "pivot-queries").withColumn("row", F.monotonically_increasing_id())
    blocks = max(1, -(-index.count() // BLOCK))
    groups = max(1, -(-queries.count() // query_block))
    held = index.select(
        F.pmod("row", F.lit(blocks)).alias("block"), F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"), F.lit(False).alias("asked"), *columns
    )
    asked = queries.select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"), F.pmod(F.xxhash64("row"), F.lit(groups)).cast("int").alias("group"),
        F.lit(True).alias("asked"), *columns,
    )
    found = held.unionAll(asked).groupBy("block", "group").applyInPandas(
        _search(k, len(chosen), share), "row long, query long, key long, score double"
    )
    rank = F.row_number().over(Window.partitionBy("row").orderBy("score", "key"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query", "rank", "key", "score")
