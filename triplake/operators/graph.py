"""Graph jobs over the trip flow between location codes.

Trips are first reduced to weighted edges (one row per code pair, a partial
aggregate), so the iterative part works on at most codes x codes rows
however many trips there are. Each iteration is a join plus an aggregate;
iterations are unrolled a few at a time and then written as Parquet to the
shared checkpoint folder, which cuts the lineage and lets a lost executor's
work be reread instead of recomputed from the first iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.session import DEFAULT_BROADCAST_ROWS, materialize


def flow_pairs(trips: DataFrame) -> DataFrame:
    """Trips per (src, dst) pair of codes, pairs of a code with itself included.

    Nodes, edges and the busiest pickup all follow from these few rows, so a
    job that writes them first scans the trips once.
    """
    return trips.groupBy(F.col("PULocationID").alias("src"), F.col("DOLocationID").alias("dst")).agg(
        F.count(F.lit(1)).alias("trips")
    )


def flow_edges(pairs: DataFrame) -> DataFrame:
    """Directed (src, dst, weight) edges between different codes, weight = trips."""
    return pairs.where(F.col("src") != F.col("dst")).select("src", "dst", F.col("trips").cast("double").alias("weight"))


def flow_nodes(pairs: DataFrame) -> DataFrame:
    """Every code seen as a pickup or a drop-off."""
    return pairs.select(F.col("src").alias("code")).union(pairs.select(F.col("dst").alias("code"))).distinct()


def _materialize(df: DataFrame) -> DataFrame:
    return materialize(df, "graph")


# Rows per task for the small, repeatedly scanned graph tables.
ROWS_PER_TASK = 2_000_000


def _sized(df: DataFrame) -> DataFrame:
    """Group a written table's splits so each task scans about ROWS_PER_TASK rows.

    The count comes from Parquet footers; `coalesce` on a file scan only
    groups splits, so no shuffle is added.
    """
    tasks = max(1, -(-df.count() // ROWS_PER_TASK))
    return df.coalesce(tasks) if df.rdd.getNumPartitions() > tasks else df


def pagerank(
    trips: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-12,
    max_iterations: int = 2000,
    steps_per_checkpoint: int = 12,
) -> DataFrame:
    """PageRank of each code over trip-weighted edges; ranks sum to 1.

    rank(v) = (1 - d) / N + d * (sum_u rank(u) * w(u, v) / out(u) + D / N),
    with D the rank held by nodes without out-edges, iterated from 1 / N
    until no rank moves by more than `tolerance`.

    To unroll several steps into one plan, each step must read the previous
    state once. The state is therefore kept as rank(v) = a(v) + g: a per-node
    part and one shared term g = d * D / N, held in a single extra row. Both
    update linearly through one static link table (one row per edge, plus a
    few per node, never node pairs): a node passes a(u) along its edges and
    to the shared row if it has no out-edges, and the shared row passes g to
    each node scaled by that node's static in-weight. The result equals the
    plain iteration step for step.
    """
    spark = trips.sparkSession
    pairs = _materialize(flow_pairs(trips))
    nodes = _materialize(flow_nodes(pairs))
    d = float(damping)
    edges = flow_edges(pairs)
    out = _materialize(edges.groupBy("src").agg(F.sum("weight").alias("out")))
    # Node count and dangling-node count in one pass over the (small) node table.
    has_out = out.select(F.col("src").alias("code"), F.lit(True).alias("__has_out"))
    counts = nodes.join(has_out, "code", "left").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("__has_out").isNull()).alias("dangling")
    ).first()
    n, n_dangling = counts["n"], counts["dangling"]
    if n == 0:
        return spark.createDataFrame([], "code bigint, rank double")
    p = edges.join(out, "src").select("src", "dst", (F.col("weight") / F.col("out")).alias("p"))
    real, shared = F.lit(False), F.lit(True)
    zero = F.lit(0).cast("bigint")

    def link(src, src_z, dst, dst_z, weight, is_self=False):
        return [src.alias("src"), src_z.alias("src_z"), dst.alias("dst"), dst_z.alias("dst_z"),
                weight.cast("double").alias("w"), F.lit(is_self).alias("self")]

    dangling = nodes.join(out.select(F.col("src").alias("code")), "code", "left_anti")
    in_weight = p.groupBy("dst").agg(F.sum("p").alias("col"))
    links = _sized(_materialize(
        p.select(*link(F.col("src"), real, F.col("dst"), real, F.lit(d) * F.col("p")))
        .union(dangling.select(*link(F.col("code"), real, zero, shared, F.lit(d / n))))
        .union(in_weight.select(*link(zero, shared, F.col("dst"), real, F.lit(d) * F.col("col"))))
        .union(spark.range(1).select(*link(zero, shared, zero, shared, F.lit(d * n_dangling / n))))
        .union(nodes.select(*link(F.col("code"), real, F.col("code"), real, F.lit(1.0), True)))
        .union(spark.range(1).select(*link(zero, shared, zero, shared, F.lit(1.0), True)))
    ))
    teleport = (1.0 - d) / n
    no_prev = F.lit(None).cast("double").alias("prev")
    state = nodes.select("code", real.alias("z"), F.lit(1.0 / n).alias("v"), no_prev).union(
        spark.range(1).select(zero.alias("code"), shared.alias("z"), F.lit(0.0).alias("v"), no_prev)
    )
    small = n + 1 <= DEFAULT_BROADCAST_ROWS

    def step(s: DataFrame) -> DataFrame:
        s = s.select(F.col("code").alias("src"), F.col("z").alias("src_z"), "v")
        side = F.broadcast(s) if small else s
        sent = links.join(side, ["src", "src_z"]).select(
            F.col("dst").alias("code"), F.col("dst_z").alias("z"), "self", (F.col("v") * F.col("w")).alias("m")
        )
        return sent.groupBy("code", "z").agg(
            (
                F.when(F.col("z"), F.lit(0.0)).otherwise(F.lit(teleport))
                + F.coalesce(F.sum(F.when(~F.col("self"), F.col("m"))), F.lit(0.0))
            ).alias("v"),
            F.sum(F.when(F.col("self"), F.col("m"))).alias("prev"),
        )

    def ranks_of(s: DataFrame) -> DataFrame:
        g = s.where(F.col("z")).select(F.col("v").alias("g"), F.col("prev").alias("g_prev"), F.lit(0).alias("__k"))
        return (
            s.where(~F.col("z"))
            .withColumn("__k", F.lit(0))
            .join(F.broadcast(g), "__k")
            .select("code", (F.col("v") + F.col("g")).alias("rank"), (F.col("prev") + F.col("g_prev")).alias("prev"))
        )

    done = 0
    while done < max_iterations:
        for _ in range(steps_per_checkpoint):
            state = step(state)
        state = _sized(_materialize(state))
        done += steps_per_checkpoint
        delta = ranks_of(state).agg(F.max(F.abs(F.col("rank") - F.col("prev")))).first()[0]
        if delta is not None and delta <= tolerance:
            break
    else:
        raise RuntimeError(f"ranks still move by more than {tolerance} after {done} iterations")
    return ranks_of(state).select("code", "rank")


def _relax(values: DataFrame, links: DataFrame, value: str, cost: int) -> DataFrame:
    """One relaxation step: each code takes the least of its own value and its
    in-neighbours' values plus `cost`; reads `values` once.

    `links` holds (src, dst) edges plus a (v, v) self row per code, so the
    own value comes through the same join. `changed` tells whether a
    neighbour improved the value.
    """
    sent = links.join(values.select(F.col("code").alias("src"), F.col(value).alias("__v")), "src").select(
        F.col("dst").alias("code"),
        F.when(F.col("src") == F.col("dst"), F.col("__v")).alias("__own"),
        F.when(F.col("src") != F.col("dst"), F.col("__v") + F.lit(cost)).alias("__offer"),
    )
    return sent.groupBy("code").agg(
        F.least(F.min("__own"), F.coalesce(F.min("__offer"), F.min("__own"))).alias(value),
        F.coalesce(F.min("__offer") < F.min("__own"), F.min("__own").isNull() & F.min("__offer").isNotNull()).alias(
            "changed"
        ),
    )


def _relax_until_stable(
    values: DataFrame, links: DataFrame, value: str, cost: int, max_iterations: int, steps_per_write: int
) -> DataFrame:
    done = 0
    while done < max_iterations:
        for _ in range(steps_per_write):
            values = _relax(values, links, value, cost)
        values = _sized(_materialize(values))
        done += steps_per_write
        if values.where("changed").limit(1).count() == 0:
            break
    else:
        raise RuntimeError(f"values still change after {done} iterations")
    return values.drop("changed")


def connected_components(trips: DataFrame, max_iterations: int = 1000, steps_per_write: int = 4) -> DataFrame:
    """Label each code with the smallest code of its undirected component.

    Labels spread along edges in both directions, each code taking the
    least label among itself and its neighbours, until no label changes.
    Each step reads the labels once, so several steps run per written state.
    """
    flows = _materialize(flow_pairs(trips))
    nodes = flow_nodes(flows)
    edges = flow_edges(flows).select("src", "dst")
    links = _sized(_materialize(
        edges.union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        .union(nodes.select(F.col("code").alias("src"), F.col("code").alias("dst")))
        .distinct()
    ))
    labels = nodes.select("code", F.col("code").alias("component"))
    return _relax_until_stable(labels, links, "component", 0, max_iterations, steps_per_write)


def hops_from(
    trips: DataFrame, hub: int | None = None, max_iterations: int = 1000, steps_per_write: int = 4
) -> DataFrame:
    """Fewest directed trip legs from `hub` (default: the busiest pickup) to every reachable code.

    A min-plus relaxation over the edges (unreached codes hold NULL), run
    until no distance changes; equal to breadth-first search, and each step
    reads the distances once so several steps run per written state.
    """
    flows = _materialize(flow_pairs(trips))
    if hub is None:
        hub = busiest_pickup(flows)
        if hub is None:
            return trips.sparkSession.createDataFrame([], "code bigint, hops int")
    nodes = flow_nodes(flows)
    links = _sized(_materialize(
        flow_edges(flows)
        .select("src", "dst")
        .union(nodes.select(F.col("code").alias("src"), F.col("code").alias("dst")))
    ))
    start = nodes.select(
        "code", F.when(F.col("code") == F.lit(int(hub)), F.lit(0)).cast("int").alias("hops")
    )
    dist = _relax_until_stable(start, links, "hops", 1, max_iterations, steps_per_write)
    return dist.where(F.col("hops").isNotNull())


def busiest_pickup(pairs: DataFrame) -> int | None:
    """The pickup code with the most trips (smallest code on ties); one value."""
    row = pairs.groupBy("src").agg(F.sum("trips").alias("n")).orderBy(F.desc("n"), F.asc("src")).first()
    return None if row is None else row["src"]
