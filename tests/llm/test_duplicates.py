"""SimHash groups, components, vector duplicates and neighbours against brute force."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from triplake.llm import nearest, simhash, vector_duplicates
from triplake.llm.components import connected_components
from triplake.llm.corpus import import_on_workers


def smallest_reachable(keys, links):
    label = {k: k for k in keys}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_of_a_path_a_star_and_a_null(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 60)] + [(None, 3)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect())
    assert got == smallest_reachable({x for p in links[:-1] for x in p}, links[:-1])


def test_fingerprint_of_each_bit_by_hand():
    from xxhash import xxh64_intdigest

    hashes = [xxh64_intdigest(s, 42) for s in ("a b c", "b c d", "c d é")]
    want = sum(1 << k for k in range(64) if sum(h >> k & 1 for h in hashes) > 1.5)
    assert simhash.fingerprint(" A b\tC\nd É".replace("É", "é")) == want
    assert simhash.fingerprint("One") == xxh64_intdigest("one", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


def test_anchors_find_all_fingerprints_within_three_bits(spark):
    rng = np.random.default_rng(6)
    base = [int(x) for x in rng.integers(0, 1 << 63, 60)] + [0]
    prints = set(base)
    for x in base:
        for bits in (1, 2, 3, 4):
            for _ in range(4):
                prints.add(x ^ sum(1 << int(k) for k in rng.choice(64, bits, replace=False)))
    prints = sorted(prints)
    signed = [x - (1 << 64) if x >> 63 else x for x in prints]
    visits = simhash._visits(spark.createDataFrame(list(zip(signed, range(len(prints)), strict=True)), "print long, rep long")).toPandas()
    home = visits[visits["home"]].groupby("rep")["anchor"].agg(set)
    every = visits.groupby("rep")["anchor"].agg(set)
    for a, b in combinations(range(len(prints)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= 3:
            assert home[a] & every[b] and home[b] & every[a]


def test_groups_of_odd_texts(spark):
    import_on_workers(spark)
    long = " ".join(f"w{i}" for i in range(4000))
    rows = [(4, long), (2, long + " end"), (9, None), (7, " "), (5, "alone here"), (5, "alone here"), (None, "alone here")]
    table = spark.createDataFrame([(*r, 0) for r in rows], "id long, text string, print int")
    got = simhash.near_duplicates(table, "id", "text").toPandas()
    assert sorted(got["component"]) == [2, 2, 5, 5, 5, 7, 7]
    assert simhash.near_duplicates(table.limit(0), "id", "text").count() == 0
    with pytest.raises(ValueError):
        simhash.near_duplicates(table, "id", "text", max_bits=4)


def _vectors(spark):
    rng = np.random.default_rng(8)
    rows = [rng.normal(size=16) for _ in range(300)]
    for centre in rows[:6]:
        rows += [centre + rng.normal(size=16) * s for s in (0.05, 0.1, 0.2, 0.3) for _ in range(6)]
    rows += [rows[0], rows[0], rows[0] * 1e200]
    rows = [[float(x) for x in r] for r in rows] + [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    return rows, spark.createDataFrame([(i, r, 0) for i, r in enumerate(rows)], "id long, v array<double>, component int")


def _good(rows):
    return [i for i, r in enumerate(rows) if r is not None and len(r) == 16 and None not in r and np.isfinite(r).all() and any(r)]


def test_vector_duplicates_match_brute_force(spark):
    rows, table = _vectors(spark)
    good = _good(rows)
    unit = {i: np.array(rows[i]) / np.abs(rows[i]).max() for i in good}
    unit = {i: x / np.linalg.norm(x) for i, x in unit.items()}
    links = [(a, b) for a, b in combinations(good, 2) if unit[a] @ unit[b] >= 0.95]
    label = smallest_reachable(range(len(rows)), links)
    got = vector_duplicates.vector_duplicates(table, "id", "v").toPandas().set_index("key").sort_index()
    counts = np.bincount(np.array(links).ravel(), minlength=len(rows))
    assert got["n_links"].tolist() == counts.tolist()
    assert got["component"].tolist() == [label[i] for i in range(len(rows))]
    assert got["kept"].tolist() == [label[i] == i for i in range(len(rows))]


def test_pairs_inside_a_dense_cluster_are_found(spark):
    import_on_workers(spark)
    rng = np.random.default_rng(4)
    centre, *own = np.linalg.qr(rng.normal(size=(256, 256)))[0]
    # Any two lie at a cosine of about 0.9, each with its partner at 0.96.
    around = rng.normal(size=(1500, 255)) / np.sqrt(255)
    partner = 0.6 * around + 0.8 * rng.normal(size=around.shape) / np.sqrt(255)
    rows = np.sqrt(0.9) * centre + np.sqrt(0.1) * np.concatenate([around, partner]) @ np.array(own)
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    links = np.argwhere(np.triu(unit @ unit.T >= 0.95, 1))
    assert len(links) > 1000
    table = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "id long, v array<double>")
    got = vector_duplicates.vector_duplicates(table, "id", "v").toPandas().set_index("key").sort_index()
    label = smallest_reachable(range(len(rows)), links.tolist())
    assert (got["n_links"] == np.bincount(links.ravel(), minlength=len(rows))).mean() >= 0.998
    assert (got["component"] == [label[i] for i in range(len(rows))]).mean() >= 0.998


@pytest.mark.parametrize("noise", [0.02, 0.3])
def test_windows_join_all_that_share_a_run(noise):
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(30, 8))
    rows = centres[rng.integers(0, 30, 900)] + rng.normal(size=(900, 8)) * noise
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    runs = np.repeat([0, 1, 2, 3], [40, 500, 60, 300])
    names = np.arange(900) + 5000
    found = [(int(a), int(b)) for part in vector_duplicates._window_links(names, runs, unit, 0.95) for a, b in zip(*part, strict=True)]
    near = {(a, b) for a, b in np.argwhere(np.triu(unit @ unit.T >= 0.95, 1)).tolist()}
    label = smallest_reachable(names.tolist(), found)
    assert all(label[a + 5000] == label[b + 5000] for a, b in near if runs[a] == runs[b] or b - a <= vector_duplicates.WINDOW)
    whole = smallest_reachable(range(900), near)
    assert all(whole[a - 5000] == whole[b - 5000] for a, b in found)


def test_neighbours_reach_nine_in_ten(spark):
    import_on_workers(spark)
    rows, table = _vectors(spark)
    table = table.where(F.size("v") != 16) .unionAll(table.where((F.size("v") == 16) & (F.abs(F.col("v")[0]) < 1e100)))
    good = [i for i in _good(rows) if abs(rows[i][0]) < 1e100]
    got = nearest.nearest_neighbours(table, "id", "v", F.col("id") % 10 == 0, k=5).toPandas()
    found = 0
    for query in [i for i in good if i % 10 == 0]:
        own = got[got["query"] == query].sort_values("rank")
        assert own["rank"].tolist() == [1, 2, 3, 4, 5] and own["score"].is_monotonic_increasing
        exact = sorted((float(np.sqrt(((np.array(rows[i]) - rows[query]) ** 2).sum())), i) for i in good if i != query)[:5]
        found += len({i for _, i in exact} & set(own["key"])) / 5
    assert found / len([i for i in good if i % 10 == 0]) >= 0.9
    assert nearest.nearest_neighbours(table.limit(0), "id", "v", F.lit(True)).count() == 0


def test_neighbours_among_many_copies_have_the_smallest_keys(spark):
    import_on_workers(spark)
    rng = np.random.default_rng(5)
    rows = rng.normal(size=(1500, 16))
    rows[rng.permutation(1500)[:600]] = rows[0]
    copies = np.flatnonzero((rows == rows[0]).all(axis=1)).tolist()
    table = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "id long, v array<double>")
    asked = [copies[3], copies[-1]]
    got = nearest.nearest_neighbours(table, "id", "v", F.col("id").isin(asked), k=5).orderBy("query", "rank").collect()
    assert [(r.query, r.key, r.score) for r in got] == [(q, i, 0.0) for q in asked for i in [c for c in copies if c != q][:5]]


def test_visits_to_anchors_are_never_broadcast(spark):
    prints = spark.range(100).selectExpr("xxhash64(id) AS print", "id AS rep")
    plan = simhash.close_prints(prints)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
