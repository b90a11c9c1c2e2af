"""Whitening of vectors by spectrum slicing.

Vectors are centred, projected on the leading components of their covariance and scaled
to unit variance. The covariance is summed by Spark; only its ``d x d`` entries reach the
driver. There, an LDL' factorisation of the covariance less a shift counts the eigenvalues
above the shift. Such counts narrow an interval down to one eigenvalue, Rayleigh quotient
iteration converges to it cubically, and two more counts certify its number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Growth of entries is least if a 1 x 1 pivot is taken from this share of the largest entry on.
PIVOT_SHARE = (1 + 17**0.5) / 8
# Components whose share of the variance is below this are rounding errors.
NO_VARIANCE = 1e-12


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``shift``, by the signs of D in LDL' = matrix - shift * I."""
    left, above = matrix - shift * np.eye(len(matrix)), 0
    while len(left):
        diagonal, beside = np.abs(np.diag(left)), np.abs(np.triu(left, 1))
        at, (row, column) = int(diagonal.argmax()), divmod(int(beside.argmax()), len(left))
        if diagonal[at] >= PIVOT_SHARE * beside[row, column]:
            if diagonal[at] == 0:
                break
            pivot = [at]
            above += left[at, at] > 0
        else:
            pivot = [row, column]  # such a block has one positive and one negative eigenvalue
            above += 1
        rest = np.delete(np.arange(len(left)), pivot)
        edge = left[np.ix_(rest, pivot)]
        left = left[np.ix_(rest, rest)] - edge @ np.linalg.solve(left[np.ix_(pivot, pivot)], edge.T)
    return above


def rayleigh(matrix: np.ndarray, shift: float, found: list[np.ndarray], number: int) -> tuple[float, np.ndarray]:
    """An eigenvalue near ``shift`` and its vector, orthogonal to the vectors in ``found``."""
    size = len(matrix)
    scale = max(float(np.abs(matrix).max()), np.finfo(float).tiny)

    def cleaned(v: np.ndarray) -> np.ndarray:
        for _ in range(2):
            for other in found:
                v = v - (v @ other) * other
            v = v / np.linalg.norm(v)
        return v

    vector = cleaned(np.random.default_rng(number).standard_normal(size))
    for step in range(50):
        try:
            solved = np.linalg.solve(matrix - shift * np.eye(size), vector)
        except np.linalg.LinAlgError:
            solved = np.linalg.solve(matrix - (shift + 1e-15 * scale) * np.eye(size), vector)
        vector = cleaned(solved / np.abs(solved).max())
        value = float(vector @ matrix @ vector)
        if np.linalg.norm(matrix @ vector - value * vector) <= 1e-14 * size * scale:
            break
        if step:  # the first two solutions keep the shift, which brings the nearest eigenvalue forward
            shift = value
    return value, vector


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a covariance matrix, falling, and their unit vectors as rows."""
    if not matrix.any():
        none = min(count, len(matrix))
        return np.zeros(none), np.eye(len(matrix))[:none]
    bound = float(np.abs(matrix).sum(axis=1).max()) * (1 + 1e-9)
    exact = bound * 1e-13
    counts = {-exact: len(matrix), bound: 0}  # eigenvalues above a shift
    values: list[float] = []
    vectors: list[np.ndarray] = []
    for number in range(1, min(count, len(matrix)) + 1):
        while True:
            low = max(s for s, n in counts.items() if n >= number)
            high = min(s for s, n in counts.items() if n < number)
            if (counts[low] == number and counts[high] == number - 1) or high - low <= exact:
                value, vector = rayleigh(matrix, (low + high) / 2, vectors, number)
                if count_above(matrix, value + exact) < number <= count_above(matrix, value - exact) or high - low <= exact:
                    break
            middle = (low + high) / 2
            counts[middle] = count_above(matrix, middle)
        values.append(value)
        vectors.append(vector)
    return np.array(values), np.array(vectors).reshape(len(values), len(matrix))


def matrices(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The vectors of a batch by their length: row numbers, and one row for each vector."""
    column = batch.column("vector")
    sizes, flat = np.diff(column.offsets.to_numpy()), column.flatten().to_numpy()
    starts = np.cumsum(sizes) - sizes
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        yield rows, flat[starts[rows][:, None] + np.arange(size)]


def summed(vectors: DataFrame, kind: str, part: Callable[[np.ndarray], np.ndarray]) -> dict[int, np.ndarray]:
    """``part`` of all vectors of one length, summed over all batches, by that length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, values in matrices(batch):
                sums[values.shape[1]] = sums.get(values.shape[1], 0) + part(values)
        for size, total in sums.items():
            yield pa.record_batch([pa.array(np.full(len(total), size)), pa.array(np.arange(len(total))), pa.array(total)], ["size", "cell", "value"])

    cells = vectors.select("vector").mapInArrow(run, f"size long, cell long, value {kind}").groupBy("size", "cell").agg(F.sum("value").alias("value"))
    found: dict[int, dict[int, float]] = {}
    for size, cell, value in cells.collect():
        found.setdefault(size, {})[cell] = value
    return {size: np.array([own[i] for i in range(len(own))]) for size, own in found.items()}


def whiten(vectors: DataFrame, components: int = 8) -> DataFrame:
    """Whiten ``vectors(vec_id, vector array<long>)``: fixed-point numbers, so that sums and deviations are exact.

    Returns one row for each vector and component, the first having the most variance:
    ``vec_id``, ``component`` from 1, ``n`` (vectors in all), ``deviation`` (the sum of
    ``(n * x - sum of x)^2`` over the dimensions, null if it needs over 63 bits),
    ``whitened``, ``explained`` (the component's share of the variance) and
    ``identity_error`` (how far the covariance of the result is from the identity at most).

    Null vectors and those with null entries are left out, as are vectors of another length
    than most have (the longest of equally frequent ones). Components without variance are
    left out too: a table of equal vectors has no rows. Repeated ids and vectors count as
    often as they occur. Other columns are ignored.
    """
    used = vectors.where(F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull())).select("vec_id", "vector")
    kind = vectors.schema["vec_id"].dataType.simpleString()
    sums = summed(used, "long", lambda x: np.append(x.sum(axis=0), len(x)))
    size = max(sums, key=lambda k: (sums[k][-1], k), default=0)
    *total, n = sums.get(size, np.zeros(1, np.int64))
    total = np.array(total, np.int64)
    used = used.where(F.size("vector") == size)

    def centred(x: np.ndarray) -> np.ndarray:
        return (n * x - total) / n

    def products(x: np.ndarray) -> np.ndarray:
        c = centred(x)
        return (c.T @ c).ravel()

    cells = summed(used, "double", products).get(size, np.zeros(size * size)) if size else np.zeros(0)
    covariance = cells.reshape(size, size) / max(int(n), 1)
    values, axes = leading_components((covariance + covariance.T) / 2, components)
    share = values / max(float(np.trace(covariance)), np.finfo(float).tiny)
    values, axes, share = (x[share > NO_VARIANCE] for x in (values, axes, share))
    scaled = axes.T / np.sqrt(values)

    def spread(x: np.ndarray) -> np.ndarray:
        w = centred(x) @ scaled
        return (w.T @ w).ravel()

    error = 0.0
    if len(values):
        error = float(np.abs(summed(used, "double", spread)[size].reshape(len(values), -1) / n - np.eye(len(values))).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, x in matrices(batch):
                away = n * x - total
                deviation = pa.array((away**2).sum(axis=1), mask=(away.astype(float) ** 2).sum(axis=1) >= 2.0**63)
                white = (away / n) @ scaled
                for i in range(len(values)):
                    fixed = [np.full(len(rows), v) for v in (i + 1, n, share[i], error)]
                    columns = [batch.column("vec_id").take(pa.array(rows)), pa.array(fixed[0], pa.int32()), pa.array(fixed[1]), deviation, pa.array(white[:, i]), pa.array(fixed[2]), pa.array(fixed[3])]
                    yield pa.record_batch(columns, ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return used.mapInArrow(run, f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double")
