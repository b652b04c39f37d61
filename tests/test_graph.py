"""Graph jobs against brute-force versions on a small made-up trip graph."""

from __future__ import annotations

from collections import defaultdict, deque

import numpy as np
from pyspark.sql import functions as F

from triplake.operators import graph as G

# Made-up (pickup, drop-off) code pairs: two components, a dangling node (9),
# self-loops (5 -> 5 and 20 -> 20), repeated pairs and an isolated self-loop code (20).
PAIRS = [(1, 2), (2, 3), (3, 1), (1, 3), (1, 3), (3, 4), (4, 9), (5, 5), (6, 7), (7, 6), (7, 8), (20, 20), (2, 1)]


def _trips(spark):
    return spark.createDataFrame(PAIRS, "PULocationID bigint, DOLocationID bigint")


def _brute_pagerank(d=0.85, tol=1e-12):
    nodes = sorted({c for p in PAIRS for c in p})
    idx = {c: i for i, c in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b in PAIRS:
        if a != b:
            w[idx[a], idx[b]] += 1
    out = w.sum(1)
    p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    r = np.full(n, 1 / n)
    while True:
        nr = (1 - d) / n + d * (p.T @ r + r[out == 0].sum() / n)
        if np.abs(nr - r).max() <= tol:
            return dict(zip(nodes, nr))
        r = nr


def test_pagerank_matches_power_iteration(spark):
    got = {r.code: r.rank for r in G.pagerank(_trips(spark), steps_per_checkpoint=4).collect()}
    want = _brute_pagerank()
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for code, rank in want.items():
        assert abs(got[code] - rank) < 1e-10


def test_components_match_union_find(spark):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in PAIRS:
        find(a), find(b)
        if a != b:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for c in list(parent):
        groups[find(c)].append(c)
    want = {c: min(g) for g in groups.values() for c in g}
    got = {r.code: r.component for r in G.connected_components(_trips(spark)).collect()}
    assert got == want


def test_hops_match_bfs(spark):
    trips = _trips(spark)
    hub = G.busiest_pickup(G.flow_pairs(trips))
    assert hub == 1
    adj = defaultdict(set)
    for a, b in PAIRS:
        if a != b:
            adj[a].add(b)
    want, queue = {hub: 0}, deque([hub])
    while queue:
        u = queue.popleft()
        for v in adj[u]:
            if v not in want:
                want[v] = want[u] + 1
                queue.append(v)
    got = {r.code: r.hops for r in G.hops_from(trips, hub).collect()}
    assert got == want


def test_edges_skip_self_loops_and_count_repeats(spark):
    edges = {(r.src, r.dst): r.weight for r in G.flow_edges(G.flow_pairs(_trips(spark))).collect()}
    assert edges[(1, 3)] == 2.0 and (5, 5) not in edges
    assert G.flow_nodes(G.flow_pairs(_trips(spark))).where(F.col("code") == 20).count() == 1
