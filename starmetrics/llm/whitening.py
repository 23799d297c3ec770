"""Whitened embeddings: principal components of unit variance.

Two scans give the covariance of whole-number coordinates, centred before anything is
multiplied. Its eigenvectors are found in single precision and then corrected by matrix
products in extended precision (the iteration of Ogita and Aishima), which about doubles the
correct digits each time. Components with nearly equal eigenvalues cannot be told apart by
that, so each such cluster is solved on its own, in the space that it spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starmetrics.llm.vectors import as_matrix, longest, matrix_sum, usable_vectors
from starmetrics.sources.tables import read_table

COMPONENTS = 8
SCALE, SHIFT = 1024, 100_000      # coordinates are floor(SCALE * entry) + SHIFT
CLOSE = 1e-6                      # eigenvalues within this share of the largest entry form a cluster

SCHEMA = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
          "identity_error double")


def coordinates(column: pa.Array, width: int) -> np.ndarray:
    return np.floor(SCALE * as_matrix(column, width)).astype(np.int64) + SHIFT


def _clusters(values: np.ndarray, gap: float) -> Iterator[np.ndarray]:
    """Places of eigenvalues that follow each other within ``gap``, where there are two or more."""
    order = np.argsort(values)
    for run in np.split(order, np.flatnonzero(np.diff(values[order]) > gap) + 1):
        if len(run) > 1:
            yield run


def refined_eigenvectors(matrix: np.ndarray, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix.

    Starts from single precision. Each round corrects the vectors by the errors of X'X and
    X'AX; vectors of a cluster are only kept orthogonal to each other, and turned by the
    eigenvectors of the matrix within their space.
    """
    a = matrix.astype(np.longdouble)
    size = float(np.abs(a).max(initial=0))
    if not size:
        return np.zeros(len(a)), np.eye(len(a))
    a = a / size
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    one = np.eye(len(a), dtype=np.longdouble)
    for _ in range(rounds):
        r = one - x.T @ x
        s = x.T @ a @ x
        values = np.diag(s) / (1 - np.diag(r))
        off = s - np.diag(values)
        spread = max(CLOSE, 2 * float(np.linalg.norm(off.astype(float), 2)
                                      + np.abs(values).max() * np.linalg.norm(r.astype(float), 2)))
        apart = values[None, :] - values[:, None]
        near = np.abs(apart) <= spread
        change = np.where(near, r / 2, (s + values[None, :] * r) / np.where(near, 1, apart))
        x = x + x @ change
        for run in _clusters(values, spread):
            base = x[:, run]
            middle = values[run].mean()
            inner = base.T @ (a @ base - middle * base)
            scale = np.abs(inner).max()
            if scale > 0:
                x[:, run] = base @ np.linalg.eigh((inner / scale).astype(np.float64))[1].astype(np.longdouble)
        if np.abs(change).max() < 1e-17:
            break
    x = x + x @ (one - x.T @ x) / 2
    values = np.einsum("ij,ij->j", x, a @ x) / np.einsum("ij,ij->j", x, x)
    order = np.argsort(-values, kind="stable")
    x = x[:, order] / np.sqrt((x[:, order] ** 2).sum(axis=0))
    x = x * np.where(x[np.abs(x).argmax(axis=0), np.arange(len(a))] < 0, -1, 1)
    return (values[order] * size).astype(np.float64), x.astype(np.float64)


@dataclass
class Whitening:
    """A fitted transformation of coordinates; ``scales`` holds null (NaN) where nothing varies."""

    n: int
    sums: np.ndarray
    vectors: np.ndarray
    scales: np.ndarray
    explained: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        """The mean's distance of each coordinate, times ``n``: exact."""
        return self.n * x - self.sums

    def apply(self, x: np.ndarray) -> np.ndarray:
        return (self.centred(x) / self.n) @ self.vectors / self.scales


def fit_whitening(vectors: DataFrame, width: int, components: int = COMPONENTS) -> Whitening:
    """Fit to all rows of ``vectors`` (usable ones)."""
    def sums(batch: pa.RecordBatch) -> np.ndarray:
        x = coordinates(batch.column(0), width)
        return np.append(x.sum(axis=0), len(x))[None, :]

    *total, n = matrix_sum(vectors.select("embedding"), (1, width + 1), sums, "long")[0].tolist()
    total = np.array(total, np.int64)
    middle = total // max(n, 1)

    def products(batch: pa.RecordBatch) -> np.ndarray:
        y = (coordinates(batch.column(0), width) - middle).astype(np.float64)
        return y.T @ y

    # The whole-number centre is off by less than one; the rest of the mean is taken out here.
    rest = (total - n * middle).astype(np.longdouble) / max(n, 1)
    covariance = (matrix_sum(vectors.select("embedding"), (width, width), products).astype(np.longdouble)
                  / max(n, 1) - np.outer(rest, rest))
    values, x = refined_eigenvectors(covariance)
    trace = float(np.trace(covariance))
    varies = values[:components] > 1e-13 * max(trace, 1e-300)
    return Whitening(n, total, x[:, :components], np.sqrt(np.where(varies, values[:components], np.nan)),
                     values[:components] / trace if trace > 0 else np.full(len(varies), np.nan))


def identity_error(vectors: DataFrame, model: Whitening, width: int) -> float:
    """How far the covariance of the whitened rows is from the identity, at most (NaN if nothing varies)."""
    varies = ~np.isnan(model.scales)

    def products(batch: pa.RecordBatch) -> np.ndarray:
        z = model.apply(coordinates(batch.column(0), width))[:, varies]
        z = np.column_stack([z, np.ones(len(z))])
        return z.T @ z

    k = int(varies.sum())
    if not k:
        return float("nan")
    total = matrix_sum(vectors.select("embedding"), (k + 1, k + 1), products) / model.n
    return float(np.abs(total[:k, :k] - np.outer(total[k, :k], total[k, :k]) - np.eye(k)).max())


def whitened_embeddings(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row for each usable vector and component, numbered from 1 by falling variance.

    Rows whose vector is null or holds a null or non-finite entry are left out, shorter vectors
    count as ending in zeros, and repeated rows or ids give rows of their own. ``whitened`` is
    null for a component without variance, as in a table of equal vectors, and ``deviation``
    where it is too large for a long. No usable vector gives no rows.
    """
    usable = usable_vectors(vectors.select("vec_id", "embedding"))
    width = longest(usable)
    model = fit_whitening(usable, width, components)
    error = identity_error(usable, model, width)
    count = len(model.scales)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = coordinates(batch.column(1), width)
            away = model.centred(x)
            deviation = pa.array((away * away).sum(axis=1),
                                 mask=(away.astype(np.float64) ** 2).sum(axis=1) > 2.0 ** 62)
            row = np.repeat(np.arange(len(x)), count)
            each = len(x)

            def numbers(values: np.ndarray) -> pa.Array:
                return pa.array(values, mask=np.isnan(values))

            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), each)),
                 pa.array(np.full(len(row), model.n)), deviation.take(pa.array(row)),
                 numbers(model.apply(x).ravel()), numbers(np.tile(model.explained, each)),
                 numbers(np.full(len(row), error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return usable.mapInArrow(rows, SCHEMA)


def embedding_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight strongest components of all stored embeddings, whitened."""
    return whitened_embeddings(read_table(spark, tables_dir, "embeddings"))
