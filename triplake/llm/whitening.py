"""Whitening: vectors turned onto the directions in which they vary most, each scaled to variance one.

The directions are found incrementally. Every partition keeps the eigenvalues
and eigenvectors of the scatter seen so far and updates them by one centred
row at a time; the new eigenvalues are the roots of the secular equation.
The partitions' spectra are then merged by the same updates, in a tree. A last
pass over all vectors (Rayleigh-Ritz) takes out the rounding of these steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.llm.vectors import stacked
from triplake.session import materialize

FAN_IN = 8  # spectra merged by one task
TINY = 1e-15


@dataclass
class Spectrum:
    """What a table of vectors was fitted to; `values` fall, `directions` has a column for each."""

    rows: int
    sums: np.ndarray  # by dimension, exact for whole-number vectors
    values: np.ndarray
    directions: np.ndarray
    trace: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors * self.rows - self.sums) / self.rows

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        """Coordinates of variance one; zero where nothing varies."""
        varies = self.values > TINY * self.trace
        return self.centred(vectors) @ self.directions * np.where(varies, 1 / np.sqrt(np.where(varies, self.values, 1)), 0)


def rank_one_update(values: np.ndarray, vectors: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (rising) and eigenvectors of V diag(values) V' + row row'."""
    z, values, vectors = vectors.T @ row, values.copy(), vectors.copy()
    scale = max(values[-1], z @ z)
    if scale == 0:
        return values, vectors
    # Deflation: of equal eigenvalues all but one are turned away from the row; those at a right angle to it stay.
    for i in np.flatnonzero(np.diff(values) <= 8 * TINY * scale):
        length = np.hypot(z[i], z[i + 1])
        if length > 0:
            c, s = z[i + 1] / length, z[i] / length
            vectors[:, [i, i + 1]] = vectors[:, [i, i + 1]] @ np.array([[c, s], [-s, c]])
            z[i], z[i + 1] = 0, length
    moved = np.flatnonzero(np.abs(z) > TINY * np.sqrt(scale))
    if not len(moved):
        return values, vectors
    d, w = values[moved], z[moved]
    gaps = np.append(np.diff(d), w @ w)
    # A root lies above each eigenvalue. It is sought as a distance from the nearer end of its gap.
    apart = d[None] - d[:, None]
    upper = 1 + (w**2 / (apart - gaps[:, None] / 2)).sum(axis=1) < 0
    upper[-1] = False
    origin = np.where(upper, np.append(d[1:], d[-1]), d)
    apart = d[None] - origin[:, None]
    low, high = np.where(upper, -gaps / 2, 0), np.where(upper, 0, np.where(np.arange(len(d)) == len(d) - 1, gaps, gaps / 2))
    with np.errstate(divide="ignore", invalid="ignore"):
        for _ in range(60):
            middle = (low + high) / 2
            above = 1 + (w**2 / (apart - middle[:, None])).sum(axis=1) > 0
            low, high = np.where(above, low, middle), np.where(above, middle, high)
        away = apart - ((low + high) / 2)[:, None]  # (root, eigenvalue)
        # The row for which these roots are exact gives eigenvectors at right angles to each other.
        ratio = np.abs(away) / np.where(np.eye(len(d), dtype=bool), 1, np.abs(d[None] - d[:, None]))
        w = np.sign(w) * np.sqrt(np.exp(np.log(ratio).sum(axis=0)))
        turned = w[None] / away
    turned = np.where(np.isfinite(turned), turned, 0)
    lengths = np.linalg.norm(turned, axis=1, keepdims=True)
    turned = np.where(lengths > 0, turned / np.where(lengths > 0, lengths, 1), np.eye(len(d)))
    values[moved] = origin + (low + high) / 2
    vectors[:, moved] = vectors[:, moved] @ turned.T
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


def _absorb(values: np.ndarray, vectors: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Update by each row; more rows than dimensions are first reduced to as many with the same scatter."""
    for row in np.linalg.qr(rows, mode="r") if len(rows) > rows.shape[1] else rows:
        values, vectors = rank_one_update(values, vectors, row)
    return values, vectors


def _partition_spectrum(mean: np.ndarray):
    def spectrum(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        values, vectors, seen = np.zeros(len(mean)), np.eye(len(mean)), False
        for frame in frames:
            if len(frame):
                seen = True
                values, vectors = _absorb(values, vectors, stacked(frame["v"]) - mean)
        if seen:
            yield _as_row(TaskContext.get().partitionId(), values, vectors)

    return spectrum


def _as_row(part: int, values: np.ndarray, vectors: np.ndarray) -> pd.DataFrame:
    return pd.DataFrame({"part": [part], "scaled": [(vectors * np.sqrt(np.maximum(values, 0))).T.ravel()]})


def _merged(dims: int):
    def merge(frame: pd.DataFrame) -> pd.DataFrame:
        values, vectors = np.zeros(dims), np.eye(dims)
        for scaled in frame.sort_values("part")["scaled"]:
            values, vectors = _absorb(values, vectors, np.reshape(scaled, (dims, dims)))
        return _as_row(int(frame["part"].iloc[0]) // FAN_IN, values, vectors)

    return merge


def _scatter(vectors: DataFrame, turn) -> np.ndarray:
    """Sum of the outer products of all rows after `turn`; only this small matrix reaches the driver."""

    def products(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for frame in frames:
            if len(frame):
                turned = turn(stacked(frame["v"]))
                total = turned.T @ turned + (0 if total is None else total)
        if total is not None:
            yield pd.DataFrame({"product": [total.ravel()]})

    summed = vectors.mapInPandas(products, "product array<double>").select(F.posexplode("product")).groupBy("pos").agg(F.sum("col").alias("sum"))
    cells = summed.toPandas().sort_values("pos")["sum"].to_numpy()
    size = int(np.sqrt(len(cells)))
    return cells.reshape(size, size)


def finite(vector: Column) -> Column:
    """True for vectors without null, infinite or not-a-number entries."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x) < F.lit(float("inf")))), F.lit(False))


def fit_spectrum(table: DataFrame, vector: str) -> Spectrum | None:
    """The spectrum of all finite vectors of `table`, or None if there are none.

    Vectors of another length than most take no part, nor do empty ones. The
    driver receives sums and matrices whose size depends on the number of
    dimensions alone.
    """
    usable = table.where(finite(F.col(vector))).select(F.col(vector).alias("v"))
    sums = usable.select(F.size("v").alias("dims"), F.posexplode("v")).groupBy("dims", "pos").agg(F.count(F.lit(1)).alias("n"), F.sum("col").alias("sum")).toPandas()
    if sums.empty:
        return None
    dims = int(sums.sort_values(["n", "dims"], ascending=[False, True])["dims"].iloc[0])
    sums = sums[sums["dims"] == dims].sort_values("pos")
    n, total = int(sums["n"].iloc[0]), sums["sum"].to_numpy()
    usable = usable.where(F.size("v") == dims)
    spectra = materialize(usable.mapInPandas(_partition_spectrum(total / n), "part int, scaled array<double>"), "spectra")
    last = spectra.agg(F.max("part")).first()[0]
    while last > 0:
        spectra = spectra.groupBy(F.floor(F.col("part") / FAN_IN).alias("group")).applyInPandas(_merged(dims), "part int, scaled array<double>")
        last //= FAN_IN
    rough = np.reshape(spectra.first()["scaled"], (dims, dims))[::-1].T
    # Directions without variance are filled up by any that complete the space.
    basis = np.linalg.qr(np.hstack([rough / max(np.abs(rough).max(), 1e-300), np.eye(dims) * 1e-12]))[0]
    spectrum = Spectrum(n, total, np.ones(dims), basis, 1.0)
    values, turn = np.linalg.eigh(_scatter(usable, lambda v: spectrum.centred(v) @ basis) / n)
    values = np.maximum(values[::-1], 0)
    return Spectrum(n, total, values, basis @ turn[:, ::-1], float(values.sum()))


def whiten(table: DataFrame, key: str, vector: str, components: int = 8) -> DataFrame:
    """(key, component, n, deviation, whitened, explained, identity_error), a row for each vector and component.

    Components are numbered from 1 by falling variance; `explained` is their
    share of all variance. `deviation` is the sum over dimensions of
    (n x - sum of x)^2, exact for vectors of whole numbers and null where it
    exceeds a long. `identity_error` says how far the covariance of the result
    is from the identity; it is 1 if a component has no variance, whose
    coordinate is then zero. Rows whose vector is null, empty, not finite or of
    an unusual length are left out; repeated rows are kept.
    """
    fitted = fit_spectrum(table, vector)
    rows = table.select(F.col(key).alias("key"), F.col(vector).alias("v"))
    form = f"key {rows.schema['key'].dataType.simpleString()}, component int, n long, deviation long, whitened double, explained double"
    if fitted is None:
        return table.sparkSession.createDataFrame([], form + ", identity_error double")
    dims = len(fitted.sums)
    used = Spectrum(fitted.rows, fitted.sums, fitted.values[:components], fitted.directions[:, :components], fitted.trace)
    rows = rows.where(finite(F.col("v")) & (F.size("v") == dims))
    error = np.abs(_scatter(rows.select("v"), used.whitened) / used.rows - np.eye(len(used.values))).max()

    def project(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        k = len(used.values)
        share = used.values / used.trace if used.trace > 0 else np.zeros(k)
        for frame in frames:
            if len(frame):
                raw = np.stack(frame["v"].to_numpy())
                yield pd.DataFrame({
                    "key": frame["key"].repeat(k), "component": np.tile(np.arange(1, k + 1), len(frame)), "n": used.rows,
                    "deviation": pd.Series(_deviation(raw, used), dtype="Int64").repeat(k).to_numpy(),
                    "whitened": used.whitened(raw.astype(np.float64)).ravel(), "explained": np.tile(share, len(frame)),
                })

    return rows.mapInPandas(project, form).withColumn("identity_error", F.lit(float(error)))


def _deviation(raw: np.ndarray, fitted: Spectrum) -> list[int | None]:
    """Sums of squares in whole numbers of any size, or in double precision for fractions."""
    most = (np.abs(raw).max() * float(fitted.rows) + np.abs(fitted.sums).max()) ** 2 * raw.shape[1]
    if most < 2**63 and raw.dtype.kind == "i":
        return ((raw * fitted.rows - fitted.sums) ** 2).sum(axis=1).tolist()
    exact = raw.astype(object) * fitted.rows - fitted.sums.astype(object)
    return [int(x) if x < 2**63 else None for x in (exact**2).sum(axis=1)]
