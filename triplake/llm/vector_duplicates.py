"""Near-duplicate vectors by sorted projection passes.

Each pass gives every vector a row of random hash bits, the signs of its
products with random directions, and sorts the vectors by them. Similar
vectors tend to share their first bits and so to lie close together; each
vector is compared with the next ones of the order, a window of fixed size. A
pair is linked if its cosine passes the threshold. Other passes, with other
directions, find the pairs that a pass parts, and all links are united.

Where vectors lie so densely that more share their first bits than a window
holds, the window alone would miss some of them. Such a run is compared as a
whole, in blocks if it is long.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.llm.components import connected_components
from triplake.llm.vectors import stacked, usable
from triplake.session import materialize

RUN = 32  # vectors that share their first bits in a pass, if spread evenly
WINDOW = 128  # following vectors that each vector is compared with, at least
FURTHER = 12  # bits that order the vectors of a run
ZONE = 3  # windows slide over the runs that differ in so many of the first bits
MISSED = 1e-3  # chance that all passes miss a pair right at the threshold
BLOCK = 1024  # vectors compared at once; longer runs and components are split


def bits_needed(rows: int, run: int = RUN) -> int:
    """First bits that leave about `run` evenly spread vectors together."""
    return max(0, math.floor(math.log2(max(1, rows) / run)))


def passes_needed(bits: int, threshold: float, missed: float = MISSED) -> int:
    """Passes until a pair at the threshold has shared all its first bits.

    One bit agrees with probability 1 - angle / pi, whatever other vectors lie near.
    """
    together = (1 - math.acos(threshold) / math.pi) ** bits
    return 1 if together >= 1 - missed else math.ceil(math.log(missed) / math.log(1 - together))


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Scaled first, so that squares of very large or small components stay finite.
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _hashes(frame: pd.DataFrame, passes: int, bits: int, seed: int):
    """(pass, length, hash of each row, rows) for every pass and vector length of the frame.

    Hashes are numbers whose order is that of their bits, first to last.
    """
    places = 1 << np.arange(bits + FURTHER, dtype=np.int64)[::-1]
    for length, part in frame.groupby(frame["v"].map(len)):
        unit = _unit(stacked(part["v"]))
        for number in range(passes):
            directions = np.random.default_rng([seed, number, length]).normal(size=(length, len(places)))
            yield number, length, (unit @ directions > 0) @ places, part


def _hashed(passes: int, bits: int, seed: int):
    def hashed(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for number, length, code, part in _hashes(frame, passes, bits, seed):
                yield pd.DataFrame({"pass": number, "length": length, "code": code, "rep": part["rep"], "v": part["v"]})

    return hashed


def _run_sizes(passes: int, bits: int, seed: int):
    def sizes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for number, length, code, _ in _hashes(frame, passes, bits, seed):
                values, counts = np.unique(code >> FURTHER, return_counts=True)
                yield pd.DataFrame({"pass": number, "length": length, "run": values, "size": counts})

    return sizes


def _links(names: np.ndarray, unit: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same vectors as all pairs at the threshold do."""
    linked = unit @ unit.T >= threshold
    np.fill_diagonal(linked, True)
    if np.count_nonzero(linked) <= 3 * len(names):
        one, other = np.nonzero(linked)
        return names[one[one > other]], names[other[one > other]]
    # One link to the first of each group found here says as much as all pairs.
    first = np.arange(len(names), dtype=np.int32)
    while True:
        lower = np.where(linked, first[None], np.int32(len(names))).min(axis=1)
        if (lower == first).all():
            break
        first = lower
    joined = np.flatnonzero(first != np.arange(len(names)))
    return names[joined], names[first[joined]]


def _fewer(one: np.ndarray, other: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between row numbers that join the same rows, at most three a row."""
    if len(one) <= 3 * rows:
        return one, other
    first = np.arange(rows)
    while True:
        lower = first.copy()
        np.minimum.at(lower, one, first[other])
        np.minimum.at(lower, other, first[one])
        lower = lower[lower]
        if (lower == first).all():
            break
        first = lower
    joined = np.flatnonzero(first != np.arange(rows))
    return joined, first[joined]


def _window_links(names: np.ndarray, runs: np.ndarray, unit: np.ndarray, threshold: float) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links of sorted vectors: each with those of its window, and all of a run longer than that."""
    step, ones, others = WINDOW // 2, [], []
    for a in range(0, len(unit), step):
        near = unit[a : a + step] @ unit[a : a + step + WINDOW].T >= threshold
        one, other = np.nonzero(np.triu(near, 1))
        ones.append(one + a)
        others.append(other + a)
    one, other = _fewer(np.concatenate(ones), np.concatenate(others), len(unit))
    starts = np.flatnonzero(np.r_[True, runs[1:] != runs[:-1], True])
    dense = [(a, b) for a, b in zip(starts[:-1], starts[1:], strict=True) if b - a > WINDOW]
    return [(names[one], names[other])] + [_links(names[a:b], unit[a:b], threshold) for a, b in dense]


def _compare_groups(threshold: float):
    of_group = ["pass", "length", "area", "low", "high"]

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def found(frame: pd.DataFrame, starts: np.ndarray) -> pd.DataFrame:
            names, runs, pairs = frame["rep"].to_numpy(), frame["code"].to_numpy() >> FURTHER, [(np.empty(0, np.int64),) * 2]
            in_zone = (frame["low"] == frame["high"]).to_numpy()
            for a, b in zip(starts[:-1], starts[1:], strict=True):
                if b - a > 1:
                    unit = _unit(stacked(frame["v"].iloc[a:b]))
                    pairs += _window_links(names[a:b], runs[a:b], unit, threshold) if in_zone[a] else [_links(names[a:b], unit, threshold)]
            a, b = map(np.concatenate, zip(*pairs, strict=True))
            return pd.DataFrame({"a": a, "b": b})

        kept = None
        for frame in frames:
            frame = frame if kept is None else pd.concat([kept, frame], ignore_index=True)
            if frame.empty:
                continue
            groups = frame[of_group].to_numpy()
            starts = np.flatnonzero(np.r_[True, (groups[1:] != groups[:-1]).any(axis=1)])
            yield found(frame, starts)
            kept = frame.iloc[starts[-1] :]  # may go on in the next frame
        if kept is not None:
            yield found(kept, np.array([0, len(kept)]))

    return compare


def _count_links(threshold: float):
    def count(frame: pd.DataFrame) -> pd.DataFrame:
        unit, group, block = _unit(stacked(frame["v"])), frame["component"].to_numpy(), frame["block"].to_numpy()
        low, high = int(frame["low"].iloc[0]), int(frame["high"].iloc[0])
        copies, found = frame["copies"].to_numpy(), np.zeros(len(frame), np.int64)
        sides = [(block == low, block == high)] if low == high else [(block == low, block == high), (block == high, block == low)]
        for one, other in sides:
            same = (unit[one] @ unit[other].T >= threshold) & (group[one][:, None] == group[other][None])
            found[one] += same @ copies[other]
        return pd.DataFrame({"rep": frame["rep"], "links": found})

    return count


def vector_duplicates(rows: DataFrame, key: str, vector: str, threshold: float = 0.95, seed: int = 3) -> DataFrame:
    """(key, n_links, component, kept) for every row.

    n_links counts the other vectors with a cosine of at least `threshold`,
    component is the smallest key reachable by such links and kept marks the
    row that has it. Vectors that are null, all zero or hold null or
    non-finite components have no links, nor do vectors of different lengths
    have any with each other. Equal vectors are collapsed before the passes.
    After them, links are counted exactly among the vectors of a component,
    block by block, without a row per pair. An empty table gives no rows.
    """
    keyed = materialize(rows.select(F.col(key).cast("long").alias("key"), F.when(usable(F.col(vector)), F.col(vector)).alias("v")), "vectors")
    distinct = materialize(keyed.dropna().groupBy("v").agg(F.min("key").alias("rep"), F.count(F.lit(1)).alias("copies")), "vectors")
    bits = bits_needed(distinct.count())
    passes = passes_needed(bits, threshold)
    of_vector = distinct.schema["v"].dataType.simpleString()
    run, group = ["pass", "length", "run"], ["pass", "length", "area", "low", "high"]
    long_runs = materialize(
        distinct.select("v").mapInPandas(_run_sizes(passes, bits, seed), "pass int, length int, run long, size long")
        .groupBy(run).agg(F.sum("size").alias("size")).where(F.col("size") > BLOCK), "vectors"
    )
    parts = F.coalesce(F.ceil(F.col("size") / BLOCK), F.lit(1)).cast("int")
    compared = (
        distinct.select("rep", "v").mapInPandas(_hashed(passes, bits, seed), f"pass int, length int, code long, rep long, v {of_vector}")
        .withColumn("run", F.shiftright("code", FURTHER))
        .join(long_runs, run, "left").withColumn("parts", parts)
        .withColumn("part", F.pmod(F.xxhash64("rep"), F.col("parts")).cast("int"))
        # Every two parts of a long run meet; short runs stay whole and form zones, over which windows slide.
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .where((F.col("parts") == 1) | (F.col("other") != F.col("part")))
        .withColumn("area", F.when(F.col("parts") == 1, F.shiftright("run", ZONE)).otherwise(F.col("run")))
        .select("pass", "length", "area", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "code", "rep", "v")
        .repartition(*group).sortWithinPartitions(*group, "code", "rep")
    )
    links = compared.mapInPandas(_compare_groups(threshold), "a long, b long").distinct()
    found = connected_components(links, "a", "b")

    members = materialize(distinct.join(found, distinct["rep"] == found["node"]).select("rep", "copies", "v", "component"), "vectors")
    sizes = materialize(members.groupBy("component").agg(F.count(F.lit(1)).alias("size")), "vectors")
    small = max(1, -(-members.count() // BLOCK))
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    placed = (
        members.join(sizes, "component").withColumn("blocks", blocks)
        .withColumn("block", F.pmod(F.xxhash64("rep"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other"), "length": F.size("v")})
        # Small components share a group; the parts of a large one are paired.
        .withColumn("group", F.when(F.col("blocks") == 1, -1 - F.pmod(F.xxhash64("component"), F.lit(small))).otherwise(F.col("component")))
    )
    counted = (
        placed.groupBy("group", "length", "low", "high").applyInPandas(_count_links(threshold), "rep long, links long")
        .groupBy("rep").agg(F.sum("links").alias("links"))
    )
    named = materialize(
        distinct.join(counted, "rep", "left").join(found.withColumnRenamed("node", "rep"), "rep", "left")
        .select("v", (F.coalesce("links", "copies") - 1).alias("n_links"), F.coalesce("component", "rep").alias("component")), "vectors"
    )
    # Without a vector there is nothing to join on; those rows stand alone.
    joined = keyed.dropna(subset=["v"]).join(named, "v").select("key", "n_links", "component")
    alone = keyed.where("v is null").select("key", F.lit(0).cast("long").alias("n_links"), F.col("key").alias("component"))
    return joined.unionAll(alone).withColumn("kept", F.col("key").eqNullSafe(F.col("component")))
