"""Whitening of embeddings: leading components with unit variance and no correlation.

Tasks sum the vectors, then the products of the centred vectors; only these sums, whose size
depends on the vectors' length alone, reach the driver. There a Householder reduction makes the
covariance tridiagonal, bisection on Sturm counts finds its leading eigenvalues, and inverse
iteration their eigenvectors, orthogonalised anew within clusters of close eigenvalues. The
projection is broadcast. The input is read four times, so give a stored table.

Entries are rounded down to steps of 1/1024. Sums of whole numbers don't depend on how rows are
spread over tasks, so neither does the result, but for the last digits.

Vectors that are null or hold a null, infinite or not-a-number entry are left out, as are those
with an entry of 2**51 or more in size and those shorter than the longest one, which lack
entries. Repeated rows and ids count as often as they occur; ids may be null. Without a usable
vector there are no rows. A component without variance (all vectors equal, or fewer vectors than
components) has no scale: its values are null.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STEPS = 1024
LARGEST = float(1 << 61)
BLOCK_ENTRIES = 1 << 19
CLOSE = 1e-3


class Whitening(NamedTuple):
    """Number of vectors, their sum in steps, and the scaled components as columns (NaN without variance)."""

    count: int
    total: list[int]
    projection: np.ndarray
    explained: np.ndarray


def _blocks(batches: Iterator[pa.RecordBatch], length: int | None = None) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and entries in steps of all usable vectors of one length, a bounded number at a time."""
    for batch in batches:
        sizes = pc.fill_null(pc.list_value_length(batch.column(1)), 0)
        for size in [length] if length else pc.unique(sizes).to_pylist():
            of_size = batch.filter(pc.equal(sizes, size)) if size else batch[:0]
            rows = max(1, BLOCK_ENTRIES // max(1, size))
            for at in range(0, of_size.num_rows, rows):
                part = of_size.slice(at, rows)
                entries = pc.fill_null(part.column(1).flatten().cast(pa.float64()), np.nan)
                steps = np.floor(entries.to_numpy(zero_copy_only=False).reshape(-1, size) * STEPS)
                usable = (np.abs(steps) < LARGEST).all(axis=1)
                if usable.any():
                    yield part.column(0).filter(pa.array(usable)), steps[usable].astype(np.int64)


def _exact(x: np.ndarray, largest: float) -> np.ndarray:
    """``x`` as Python's unbounded integers where numbers up to ``largest`` may not fit 63 bits."""
    return x if largest < 2.0**62 else x.astype(object)


def _sums(vectors: DataFrame) -> tuple[int, list[int]]:
    """Number and sum of the longest usable vectors."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = {}, {}
        for _, x in _blocks(batches):
            size = x.shape[1]
            own = _exact(x, float(np.abs(x).max()) * len(x)).sum(axis=0).tolist()
            count[size] = count.get(size, 0) + len(x)
            total[size] = [a + b for a, b in zip(total.get(size, [0] * size), own, strict=True)]
        for size, own in total.items():
            columns = [[size] * size, range(size), [count[size]] * size, [str(x) for x in own]]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["size", "place", "count", "total"])

    of_task = vectors.mapInArrow(add, "size long, place long, count long, total string")
    of_size = of_task.groupBy("size", "place").agg(F.sum("count").alias("count"), F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    # Every place of the longest vectors; shorter ones never win a place.
    longest = of_size.groupBy("place").agg(F.max(F.struct("size", "count", "total")).alias("x"))
    rows = longest.orderBy("place").select("x.count", "x.total").collect()
    return (rows[0][0] if rows else 0), [int(total) for _, total in rows]


def _products(vectors: DataFrame, length: int, values) -> np.ndarray:
    """The sum of ``v.T @ v`` over blocks ``v`` of values, one row for each column of them."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for _, x in _blocks(batches, length):
            v = values(x)
            total = total + v.T @ v
        if np.ndim(total):
            places = pa.array(range(len(total)), pa.int64())
            yield pa.RecordBatch.from_arrays([places, pa.array(total.tolist())], ["place", "products"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = {}
        for batch in batches:
            for place, own in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                total[place] = total.get(place, 0.0) + own.values.to_numpy()
        if total:
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(total), pa.int64()), pa.array([x.tolist() for x in total.values()])], ["place", "products"]
            )

    schema = "place long, products array<double>"
    rows = vectors.mapInArrow(multiply, schema).repartition("place").mapInArrow(add, schema).collect()
    return np.array([products for _, products in sorted(rows)])


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Householder reduction of a symmetric matrix: diagonal, off-diagonal, and the reflectors as rows."""
    a = matrix.astype(float).copy()
    n = len(a)
    reflectors = np.zeros((max(0, n - 2), n))
    for k in range(n - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        if not (length := np.linalg.norm(v)):
            continue
        v /= length
        reflectors[k, k + 1 :] = v
        rest = a[k + 1 :, k + 1 :]
        w = 2 * rest @ v
        w -= (v @ w) * v
        rest -= np.outer(v, w) + np.outer(w, v)
        a[k + 1 :, k] -= 2 * v * (v @ a[k + 1 :, k])
        a[k, k + 1 :] = a[k + 1 :, k]
    return np.diag(a).copy(), np.diag(a, -1).copy(), reflectors


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The largest eigenvalues of a tridiagonal matrix, falling, by bisection on Sturm counts."""
    reach = np.append(np.abs(off), 0) + np.append(0, np.abs(off))
    size = np.abs(diagonal).max() + reach.max()
    low, high = np.full(count, (diagonal - reach).min()), np.full(count, (diagonal + reach).max())
    low, high = low - 1e-15 * size, high + 1e-15 * size
    least = np.finfo(float).eps ** 2 * size
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high) | (high - low <= 1e-16 * size)).all():
            return middle
        # The signs of the pivots of (matrix - middle) tell how many eigenvalues lie above it.
        above, pivot = np.zeros(count, int), np.ones(count)
        for d, e in zip(diagonal, np.append(0, off), strict=True):
            pivot = d - middle - e * e / pivot
            pivot = np.where(np.abs(pivot) < least, -least, pivot)
            above += pivot > 0
        more = above > np.arange(count)
        low, high = np.where(more, middle, low), np.where(more, high, middle)


def _solve(diagonal: np.ndarray, off: np.ndarray, b: np.ndarray, least: float) -> np.ndarray:
    """Solve a tridiagonal system by elimination with row exchange; pivots are ``least`` at least."""
    n = len(b)
    rows, x = [[diagonal[0], off[0] if n > 1 else 0.0, 0.0]], b.tolist()
    for i in range(1, n):
        above, own = rows[-1], [off[i - 1], diagonal[i], off[i] if i < n - 1 else 0.0]
        if abs(own[0]) > abs(above[0]):
            rows[-1], above, own = own, own, above
            x[i - 1], x[i] = x[i], x[i - 1]
        if abs(above[0]) < least:
            above[0] = least
        factor = own[0] / above[0]
        rows.append([own[1] - factor * above[1], own[2] - factor * above[2], 0.0])
        x[i] -= factor * x[i - 1]
    if abs(rows[-1][0]) < least:
        rows[-1][0] = least
    x += [0.0, 0.0]
    for i in reversed(range(n)):
        x[i] = (x[i] - rows[i][1] * x[i + 1] - rows[i][2] * x[i + 2]) / rows[i][0]
    return np.array(x[:n])


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    scale = np.abs(matrix).max()
    if not scale:
        return np.zeros(count), np.eye(len(matrix))[:, :count]
    diagonal, off, reflectors = tridiagonal(matrix / scale)
    values = leading_eigenvalues(diagonal, off, count)
    size = max(np.abs(diagonal).max(), np.abs(off).max(initial=0))
    least = np.finfo(float).eps * size
    found, cluster, pick = [], 0, np.random.default_rng(1)
    for k, value in enumerate(values):
        if k and values[k - 1] - value > CLOSE * size:
            cluster = k
        v = pick.standard_normal(len(diagonal))
        for _ in range(5):
            v = _solve(diagonal - value, off, v / np.linalg.norm(v), least)
            v /= np.linalg.norm(v)
            for _ in range(2):
                for other in found[cluster:]:
                    v -= (other @ v) * other
            v /= np.linalg.norm(v)
        found.append(v)
    vectors = np.array(found).T
    for v in reflectors[::-1]:
        vectors -= 2 * np.outer(v, v @ vectors)
    return values * scale, vectors


def fit_whitening(vectors: DataFrame, components: int = 8) -> Whitening | None:
    """Fit the leading components of ``vectors`` (id, vector); none without a usable vector."""
    count, total = _sums(vectors)
    if not count:
        return None
    mean = np.array([x / count for x in total])
    covariance = _products(vectors, len(total), lambda x: x - mean) / count
    trace = np.trace(covariance)
    values, found = leading_components(covariance, min(components, len(total)))
    varied = values > len(total) * np.finfo(float).eps * max(values[0], 0)
    scale = np.where(varied, 1 / np.sqrt(np.where(varied, values, 1)), np.nan)
    return Whitening(count, total, found * scale, values / trace if trace else np.full(len(values), np.nan))


def identity_error(vectors: DataFrame, fitted: Whitening) -> float | None:
    """The largest entry by which the covariance of the whitened vectors differs from the identity."""
    mean = np.array([x / fitted.count for x in fitted.total])
    own = fitted.projection[:, ~np.isnan(fitted.projection[0])]
    if not own.size:
        return None
    # Projections of centred vectors are centred already.
    covariance = _products(vectors, len(mean), lambda x: (x - mean) @ own) / fitted.count
    return float(np.abs(covariance - np.eye(len(covariance))).max())


def whiten(vectors: DataFrame, fitted: Whitening) -> DataFrame:
    """Project ``vectors`` (id, vector) on fitted components.

    Returns the id, ``whitened`` (one value for each component) and ``deviation``: the exact sum
    of ``(count * x - total) ** 2`` over the entries ``x`` in steps, null where it exceeds a long.
    """
    given = vectors.sparkSession.sparkContext.broadcast(fitted)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total, projection, _ = given.value
        mean = np.array([x / count for x in total])
        total = np.array(total, object)
        highest = float(max(abs(x) for x in total))
        for ids, x in _blocks(batches, len(total)):
            values = (x - mean) @ projection
            reach = count * float(np.abs(x).max()) + highest
            apart = _exact(x, reach) * count - (total if reach >= 2.0**62 else total.astype(np.int64))
            furthest = float(max(apart.max(), -apart.min()))
            square = (_exact(apart, len(total) * furthest**2) ** 2).sum(axis=1).tolist()
            yield pa.RecordBatch.from_arrays(
                [
                    ids,
                    pa.array([[None if np.isnan(x) else x for x in row] for row in values.tolist()], pa.list_(pa.float64())),
                    pa.array([x if x < 1 << 63 else None for x in square], pa.int64()),
                ],
                ["id", "whitened", "deviation"],
            )

    kind = vectors.schema[0].dataType.simpleString()
    done = vectors.mapInArrow(project, f"id {kind}, whitened array<double>, deviation long")
    return done.withColumnRenamed("id", vectors.columns[0])


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The eight leading whitened components of every embedding.

    One row per usable vector and component: ``vec_id``, ``component`` (from 1), ``n`` (vectors),
    ``deviation``, ``whitened``, ``explained`` (share of the variance) and ``identity_error``.
    """
    vectors = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding")
    fitted = fit_whitening(vectors, components=8)
    if fitted is None:
        columns = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
        return spark.createDataFrame([], columns)
    explained = F.array(*[F.lit(None if np.isnan(x) else float(x)).cast("double") for x in fitted.explained])
    error = identity_error(vectors, fitted)
    rows = whiten(vectors, fitted).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(fitted.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, "place").alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )
