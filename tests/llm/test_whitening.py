"""Whitening against a full eigendecomposition of the covariance."""

import numpy as np
import pytest

from triplake.llm.whitening import rank_one_update, whiten


def test_updates_rebuild_the_scatter():
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(50, 7)) * 10.0 ** np.arange(-3, 4)
    rows[:, 0] = rows[:, 1]  # equal and missing eigenvalues
    rows[10:20] = 0
    values, vectors = np.zeros(7), np.eye(7)
    for row in rows:
        values, vectors = rank_one_update(values, vectors, row)
    assert np.allclose(vectors @ np.diag(values) @ vectors.T, rows.T @ rows, rtol=1e-10, atol=1e-8)
    assert np.allclose(vectors.T @ vectors, np.eye(7), atol=1e-12)


@pytest.mark.parametrize("parts", [1, 20])
def test_whitened_vectors(spark, parts):
    rng = np.random.default_rng(2)
    x = (rng.normal(size=(400, 12)) @ rng.normal(size=(12, 12)) * 300).astype(int) + 100_000
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [1, None] * 6), (902, []), (903, [5])]
    table = spark.createDataFrame(rows, "id long, x array<long>").repartition(parts).selectExpr("*", "1 AS n", "2 AS key")
    got = whiten(table, "id", "x", 8).toPandas().sort_values(["key", "component"])
    assert got[["key", "component"]].values.tolist() == [[i, k] for i in range(400) for k in range(1, 9)]
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(axis=0)) @ vectors[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    made = got["whitened"].to_numpy().reshape(400, 8)
    assert np.allclose(made * np.sign((made * want).sum(axis=0)), want, atol=1e-8)
    assert np.allclose(got["explained"][:8], values[::-1][:8] / values.sum(), rtol=1e-9)
    assert got["identity_error"].max() < 1e-9
    exact = [sum((400 * int(a) - int(s)) ** 2 for a, s in zip(v, x.sum(axis=0), strict=True)) for v in x]
    assert got["deviation"][::1].to_numpy().reshape(400, 8)[:, 0].tolist() == exact


def test_few_equal_and_missing_vectors(spark):
    def run(rows):
        return whiten(spark.createDataFrame(rows, "id long, x array<double>"), "id", "x", 3).collect()

    assert run([]) == run([(1, None), (2, [float("nan"), 1.0])]) == []
    assert [(r.whitened, r.deviation, r.identity_error) for r in run([(1, [2.0, 3.0])] * 4)] == [(0, 0, 1)] * 8
