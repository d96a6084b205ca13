"""Embedding whitening: the leading principal components, each scaled to variance 1.

Entries become integers first (:func:`grid`), so means and distances from the
mean are exact sums. Tasks add up the centred covariance of their rows; only its
entries, as many as the square of the dimension, reach the driver. There the
matrix is brought to tridiagonal form by Householder reflections, Sturm counts
bracket the largest eigenvalues by bisection, and inverse iteration gives their
vectors, kept orthogonal inside clusters of close eigenvalues. The components
are broadcast and every row is projected where it lies.

Defined results for odd input: a vector that is null, has another length than
most, or holds a null, non-finite or huge entry (:data:`LARGEST` and up) is
dropped; components without any variance are left out, so equal vectors or a
single one give no rows; a ``deviation`` too large for a long is null.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graph_overlap.sources.storage import checkpointed

#: Steps of the grid for one unit of an entry, and the grid's zero.
STEPS, ZERO = 1024, 100_000
#: Entries from this size on do not fit the grid.
LARGEST = 2.0**31


def grid(values: np.ndarray) -> np.ndarray:
    """Entries of vectors as integers."""
    return np.floor(STEPS * values.astype(np.float64)).astype(np.int64) + ZERO


def _vectors(batch: pa.RecordBatch, width: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(rows, vectors on the grid)`` for every length (or only ``width``) among the usable rows of a batch."""
    lists = batch["embedding"]
    sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    flat = lists.flatten().cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False)
    begins = np.cumsum(sizes) - sizes
    for size in [width] if width else np.unique(sizes[sizes > 0]).tolist():
        rows = np.flatnonzero(sizes == size)
        values = flat[begins[rows, None] + np.arange(size)]
        usable = (np.abs(values) < LARGEST).all(axis=1)  # false for NaN, too
        yield rows[usable], grid(values[usable])


def _totals(vectors: DataFrame) -> tuple[int, np.ndarray]:
    """How many vectors there are of the most frequent length, and their sum."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for rows, x in _vectors(batch):
                total = np.append(x.sum(axis=0), len(rows))
                sums[x.shape[1]] = sums.get(x.shape[1], 0) + total
        totals = pa.array([s.tolist() for s in sums.values()], pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), totals], ["width", "sums"])

    sums = vectors.mapInArrow(add, "width long, sums array<long>").select("width", F.posexplode("sums").alias("i", "part"))
    sums = checkpointed(sums.groupBy("width", "i").agg(F.sum("part").alias("total")), "vector_sums")
    longest = sums.where("i = width AND total > 0").orderBy(F.desc("total"), "width").first()
    if longest is None:
        return 0, np.empty(0, np.int64)
    rows = sums.where(F.col("width") == longest.width).orderBy("i").toArrow()  # one row for each dimension
    return longest.total, rows["total"].to_numpy()[:-1]


def _covariance(vectors: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """The covariance matrix of all vectors, centred before multiplying."""
    width = len(sums)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            for _, x in _vectors(batch, width):
                centred = (n * x - sums) / n
                total += centred.T @ centred
        upper = total[np.triu_indices(width)]
        yield pa.RecordBatch.from_arrays([pa.array([upper.tolist()], pa.list_(pa.float64()))], ["products"])

    products = vectors.mapInArrow(multiply, "products array<double>").select(F.posexplode("products").alias("i", "part"))
    rows = products.groupBy("i").agg(F.sum("part").alias("total")).toArrow()  # width * (width + 1) / 2 rows
    upper = np.empty(len(rows))
    upper[rows["i"].to_numpy()] = rows["total"].to_numpy()
    matrix = np.zeros((width, width))
    matrix[np.triu_indices(width)] = upper / n
    return matrix + np.triu(matrix, 1).T


def _tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``diagonal, beside, turn`` with ``matrix = turn @ tridiagonal @ turn.T``, by Householder reflections."""
    a, turn = matrix.copy(), np.eye(len(matrix))
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        if length := np.linalg.norm(v):
            v /= length
            a[k + 1 :] -= 2 * np.outer(v, v @ a[k + 1 :])
            a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ v, v)
            turn[:, k + 1 :] -= 2 * np.outer(turn[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), turn


def _largest_values(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """The largest eigenvalues of a tridiagonal matrix, falling, by bisection on Sturm counts."""
    around = np.append(np.abs(beside), 0) + np.append(0, np.abs(beside))
    low, high = np.full(count, (diagonal - around).min()), np.full(count, (diagonal + around).max())
    tiny = np.finfo(float).tiny ** 0.5
    while True:
        middle = (low + high) / 2
        if not ((low < middle) & (middle < high)).any():
            return high
        above, pivot = np.zeros(count, int), np.ones(count)
        for d, b in zip(diagonal, np.append(0, beside)):
            pivot = d - middle - b * b / pivot
            pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
            above += pivot > 0
        # The eigenvalue number i (from 0) is above the middle when more than i of them are.
        is_above = above > np.arange(count)
        low, high = np.where(is_above, middle, low), np.where(is_above, high, middle)


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    diagonal, beside, turn = _tridiagonal(matrix)
    values = _largest_values(diagonal, beside, min(count, len(diagonal)))
    size = max(abs(values[0]), np.abs(diagonal).max())
    least = 4 * len(diagonal) * np.finfo(float).eps * size
    values = values[values > least]
    whole = np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1)
    vectors = np.empty((len(diagonal), len(values)))
    start = np.random.default_rng(1).standard_normal(vectors.shape)
    first = 0
    for i, value in enumerate(values):
        if i and values[i - 1] - value > 1e-3 * size:
            first = i  # a new cluster of close eigenvalues
        shifted = whole - (value + (i - first + 1) * least / 4) * np.eye(len(whole))
        vector = start[:, i]
        for _ in range(4):
            vector = np.linalg.solve(shifted, vector)
            for _ in range(2):
                vector = vector - vectors[:, first:i] @ (vectors[:, first:i].T @ vector)
                vector /= np.linalg.norm(vector)
        vectors[:, i] = vector
    return values, turn @ vectors


def _projection(n: int, sums: np.ndarray, scaled) -> Callable:
    """The task that projects rows on the broadcast components."""

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, x in _vectors(batch, len(sums)):
                apart = n * x - sums
                fits = (apart.astype(np.float64) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
                squares = (np.where(fits[:, None], apart, 0) ** 2).sum(axis=1)
                white = (apart / n) @ scaled.value
                ends = np.arange(len(rows) + 1, dtype=np.int32) * white.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["vec_id"].take(pa.array(rows)),
                        pa.array(squares, mask=~fits),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(white.ravel())),
                    ],
                    ["vec_id", "deviation", "whitened"],
                )

    return project


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """``vec_id, n, deviation, whitened, explained, identity_error`` for every usable row of ``vectors(vec_id, embedding)``.

    ``whitened`` and ``explained`` hold one entry for each component: the row's
    value, and the share of all variance. ``deviation`` is the squared distance
    of ``n`` times the row from the sum of all ``n`` rows. ``identity_error``
    tells how far the covariance of ``whitened`` is from the identity at most.
    """
    vectors = vectors.select(F.col("vec_id").cast("long"), "embedding")
    schema = "vec_id long, deviation long, whitened array<double>"
    n, sums = _totals(vectors)
    matrix = _covariance(vectors, n, sums) if n else np.zeros((1, 1))
    values, found = leading_components(matrix, components)
    if not len(values):
        empty = vectors.sparkSession.createDataFrame([], schema)
        return empty.selectExpr("vec_id", "0L AS n", "deviation", "whitened", "whitened AS explained", "0D AS identity_error")
    scaled = vectors.sparkSession.sparkContext.broadcast(found / np.sqrt(values))  # one column for each component
    white = checkpointed(vectors.mapInArrow(_projection(n, sums, scaled), schema), "whitened")
    pairs = [(i, j) for i in range(len(values)) for j in range(i + 1)]
    measured = white.agg(*[F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) for i, j in pairs]).first()
    error = max(abs(value - (i == j)) for value, (i, j) in zip(measured, pairs))
    explained = F.array(*[F.lit(float(share)) for share in values / np.trace(matrix)])
    return white.select("vec_id", F.lit(n).cast("long").alias("n"), "deviation", "whitened", explained.alias("explained"), F.lit(float(error)).alias("identity_error"))
