"""Whitening of embedding vectors: their leading principal components, each scaled to unit variance."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.common import read_raw, stored

#: Entries are rounded down to multiples of one part in this many before anything is measured.
STEPS = 256
EPSILON = np.finfo(np.float64).eps


def matrix_of(column: pa.ListArray, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def householder(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Reflect a symmetric matrix to tridiagonal form: its diagonal, the entries beside it, and the reflectors."""
    a = matrix.copy()
    reflectors = []
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = np.linalg.norm(v)
        if size:
            v /= size
            block = a[k + 1 :, k + 1 :]
            p = 2 * (block @ v)
            p -= (p @ v) * v
            block -= np.outer(v, p) + np.outer(p, v)
            a[k + 1 :, k] -= 2 * v * (v @ a[k + 1 :, k])
        reflectors.append(v)
    return np.diagonal(a).copy(), np.diagonal(a, -1).copy(), reflectors


def count_below(diagonal: np.ndarray, beside: np.ndarray, x: float, least: float) -> int:
    """Eigenvalues of a tridiagonal matrix below ``x``: the sign changes of its Sturm sequence."""
    count, q = 0, 1.0
    for d, b in zip(diagonal.tolist(), [0.0, *beside.tolist()]):
        q = d - x - b * b / q
        if abs(q) < least:
            q = -least
        count += q < 0
    return count


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, most: int) -> list[float]:
    """The largest eigenvalues, falling, each halved down to the last bits of the matrix's size."""
    reach = np.abs(np.concatenate([[0], beside])) + np.abs(np.concatenate([beside, [0]]))
    bottom, top = float((diagonal - reach).min()), float((diagonal + reach).max())
    size = max(abs(bottom), abs(top), np.finfo(np.float64).tiny)
    found = []
    for number in range(1, min(most, len(diagonal)) + 1):
        low, high = bottom - size * EPSILON * 4, top + size * EPSILON * 4
        while high - low > 2 * EPSILON * max(abs(low), abs(high)) + size * EPSILON * EPSILON:
            middle = (low + high) / 2
            if middle in (low, high):
                break
            if len(diagonal) - count_below(diagonal, beside, middle, size * EPSILON * EPSILON) >= number:
                low = middle
            else:
                high = middle
        found.append((low + high) / 2)
    return found


def solve(diagonal: np.ndarray, beside: np.ndarray, right: np.ndarray, least: float) -> np.ndarray:
    """Solve a tridiagonal system by elimination with row exchanges; a pivot of zero becomes ``least``."""
    n = len(diagonal)
    d, up, upper, x = diagonal.copy(), np.append(beside, 0.0), np.zeros(n), right.copy()
    for k in range(n - 1):
        low = beside[k]
        if abs(low) > abs(d[k]):
            factor = d[k] / low
            d[k], up[k], upper[k], d[k + 1], up[k + 1] = low, d[k + 1], up[k + 1], up[k] - factor * d[k + 1], -factor * up[k + 1]
            x[k], x[k + 1] = x[k + 1], x[k] - factor * x[k + 1]
        else:
            d[k] = d[k] or least
            factor = low / d[k]
            d[k + 1] -= factor * up[k]
            x[k + 1] -= factor * x[k]
    d[n - 1] = d[n - 1] or least
    for k in range(n - 1, -1, -1):
        if k + 1 < n:
            x[k] -= up[k] * x[k + 1]
        if k + 2 < n:
            x[k] -= upper[k] * x[k + 2]
        x[k] /= d[k]
    return x


def eigenvectors(diagonal: np.ndarray, beside: np.ndarray, values: list[float]) -> np.ndarray:
    """Unit vectors by inverse iteration; within a cluster of close eigenvalues each is kept orthogonal to those before."""
    size = max(float(np.abs(diagonal).max()), float(np.abs(beside).max(initial=0)), np.finfo(np.float64).tiny)
    rng = np.random.default_rng(1)
    found: list[np.ndarray] = []
    cluster = 0
    for k, value in enumerate(values):
        if k and values[k - 1] - value > 1e-3 * size:
            cluster = k
        shifted = diagonal - (value - (k - cluster) * 4 * EPSILON * size)
        v = rng.standard_normal(len(diagonal))
        for _ in range(5):
            v = solve(shifted, beside, v / np.linalg.norm(v), EPSILON * size)
            v /= np.abs(v).max()
            for _ in range(2):
                for other in found[cluster:]:
                    v -= (v @ other) * other
        found.append(v / np.linalg.norm(v))
    return np.array(found).reshape(-1, len(diagonal))


def leading_components(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance and their unit vectors as rows; directions without variance are left out."""
    if not matrix.any():
        return np.zeros(0), np.zeros((0, len(matrix)))
    diagonal, beside, reflectors = householder(matrix)
    values = leading_eigenvalues(diagonal, beside, most)
    values = [v for v in values if v > len(matrix) * EPSILON * max(values[0], 0)]
    vectors = eigenvectors(diagonal, beside, values)
    for k in range(len(reflectors) - 1, -1, -1):
        v = reflectors[k]
        vectors[:, k + 1 :] -= 2 * np.outer(vectors[:, k + 1 :] @ v, v)
    return np.array(values), vectors


def covariance(vectors: DataFrame, column: str, n: int, mean: np.ndarray, project: np.ndarray) -> np.ndarray:
    """The covariance of all vectors after ``project``, divisor ``n``; every task adds up its own share first."""
    width, size = len(mean), len(project)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            centred = (matrix_of(batch.column(0), width) - mean) @ project.T
            total += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array(range(size * size), pa.int64()), pa.array(total.ravel())], names=["cell", "value"])

    cells = vectors.select(column).mapInArrow(run, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    result = np.zeros(size * size)
    for cell, value in cells.collect():  # one row per pair of dimensions
        result[cell] = value / n
    return result.reshape(size, size)


def whiten(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 4) -> DataFrame:
    """The leading principal components of every vector, scaled to unit variance.

    Entries are first rounded down to multiples of 1/256 and counted in that
    unit.  Mean and covariance are those of the distinct rounded vectors, so
    copies weigh nothing.  One row per vector and component:

    * the id column, and ``component`` from 1, by falling variance;
    * ``n``: the distinct vectors;
    * ``deviation``: the squared distance from the mean times ``n`` squared, exact; null beyond 64 bits;
    * ``whitened``: the scaled coordinate;
    * ``explained``: the component's share of the total variance;
    * ``identity_error``: how far the covariance of the whitened distinct vectors is from the identity.

    Vectors that are null, empty, or hold null or non-finite entries are left
    out.  All others must have one length, else ``ValueError``.  There are
    fewer components where fewer directions vary: vectors that are all equal,
    or an empty table, give no rows.  Repeated rows and null ids give rows of
    their own.  Other columns are not read.  Only matrices with a row per
    dimension reach the driver.
    """
    id_type = df.schema[id_col].dataType.simpleString()
    vector = F.col(vector_col)
    sound = (F.size(vector) > 0) & F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    steps = F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS).cast("long"))
    rows = df.where(sound).select(F.col(id_col).alias("id"), steps.alias("x"))
    schema = f"{id_col} {id_type}, component int, n long, deviation long, whitened double, explained double, identity_error double"

    fit = stored(rows.select("x").distinct(), "distinct-vectors")
    n, shortest, width = fit.agg(F.count("*"), F.min(F.size("x")), F.max(F.size("x"))).first()
    if shortest != width:
        raise ValueError(f"vectors have from {shortest} to {width} entries")
    if not n:
        return df.sparkSession.createDataFrame([], schema)
    sums = np.array(fit.select(*(F.sum(F.col("x")[k]) for k in range(width))).first(), dtype=object)
    mean = np.array([float(s) / n for s in sums])
    spread = covariance(fit, "x", n, mean, np.eye(width))
    variances, vectors = leading_components(spread, components)
    if not len(variances):
        return df.sparkSession.createDataFrame([], schema)
    scaled = vectors / np.sqrt(variances)[:, None]
    error = float(np.abs(covariance(fit, "x", n, mean, scaled) - np.eye(len(scaled))).max())
    explained = variances / np.trace(spread)
    exact_sums = np.array([int(s) for s in sums], np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(scaled)
        for batch in batches:
            x = matrix_of(batch.column("x"), width)
            far = x * n - exact_sums
            fits = ((x * float(n) - exact_sums) ** 2).sum(axis=1) < 2**63
            count = len(x)
            yield pa.RecordBatch.from_arrays([
                batch.column("id").take(pa.array(np.repeat(np.arange(count), k))),
                pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), count)),
                pa.array(np.full(count * k, n)),
                pa.array(np.repeat((far * far).sum(axis=1), k), mask=np.repeat(~fits, k)),
                pa.array(((x - mean) @ scaled.T).ravel()),
                pa.array(np.tile(explained, count)),
                pa.array(np.full(count * k, error)),
            ], names=[id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four whitened components of every embedding."""
    return whiten(read_raw(spark, data_dir, "embeddings"))
