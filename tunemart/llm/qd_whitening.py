"""Whitening of vectors: decorrelated components of unit variance.

The centred rows are reduced block by block to one small triangular factor that has
the same singular values and directions.  It is brought to bidiagonal form; the
differential qd algorithm finds its singular values to full relative accuracy, and
twisted factorisations give the direction that belongs to each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemart.llm.shared import saved
from tunemart.llm.text import list_array

EPS = np.finfo(np.float64).eps
# So many triangular factors are joined in one task.
FAN_IN = 32
# Directions of singular values with squares closer than this are kept apart by force.
CLOSE = 1e-3


def bidiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper diagonal and right-hand rotation (as columns) of a square matrix, by reflections."""
    a = matrix.astype(np.float64)
    n = len(a)
    right = np.eye(n)
    for k in range(n):
        v = _reflection(a[k:, k])
        a[k:, k:] -= np.outer(2 * v, v @ a[k:, k:])
        if k + 2 < n:
            v = _reflection(a[k, k + 1 :])
            a[k:, k + 1 :] -= np.outer(a[k:, k + 1 :] @ v, 2 * v)
            right[:, k + 1 :] -= np.outer(right[:, k + 1 :] @ v, 2 * v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _reflection(x: np.ndarray) -> np.ndarray:
    """The unit vector whose reflection turns x into a multiple of the first axis (zero if it is one)."""
    v = x.copy()
    if not v[1:].any():
        return np.zeros_like(v)
    v /= np.abs(v).max()
    v[0] += np.copysign(np.linalg.norm(v), v[0])
    return v / np.linalg.norm(v)


def _qd_step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float]:
    """One differential qd transform; the least intermediate value is negative if the shift was too large."""
    d = q[0] - shift
    least, new_q, new_e = d, [], []
    for k in range(len(e)):
        new_q.append(d + e[k])
        ratio = q[k + 1] / new_q[k] if new_q[k] else 0.0
        new_e.append(e[k] * ratio)
        d = d * ratio - shift if new_q[k] else q[k + 1] - shift
        least = min(least, d)
    return [*new_q, d], new_e, least


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squares of a bidiagonal matrix's singular values, falling.

    Each round shifts by an estimate of the least value that is left, takes a smaller
    step where that proves too large, and splits off what has settled.
    """
    found, parts = [], [((diagonal**2).tolist(), (upper**2).tolist(), 0.0)]
    while parts:
        q, e, moved = parts.pop()
        shift = 0.0
        while len(q) > 1:
            cut = next((k for k in range(len(e) - 1, -1, -1) if e[k] <= EPS**2 * (moved + q[k + 1]) or e[k] <= EPS**2 * max(q[k], q[k + 1])), None)
            if cut is not None:
                parts.append((q[: cut + 1], e[:cut], moved))
                q, e, shift = q[cut + 1 :], e[cut + 1 :], 0.0
                continue
            new_q, new_e, least = _qd_step(q, e, shift)
            while least < 0 and shift > 0:
                shift = shift / 4 if shift > EPS * moved else 0.0
                new_q, new_e, least = _qd_step(q, e, shift)
            q, e, moved = new_q, new_e, moved + shift
            # The last two rows tell about how far the next shift may go.
            mean, half = (q[-1] + e[-1] + q[-2]) / 2, (q[-2] + e[-1] - q[-1]) / 2
            shift = max(0.0, (q[-1] * q[-2]) / (mean + np.hypot(half, np.sqrt(q[-1] * e[-1]))) * (1 - 8 * EPS)) if q[-1] > 0 else 0.0
        found.append(moved + q[0])
    return np.sort(np.maximum(found, 0))[::-1]


def directions(diagonal: np.ndarray, upper: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """The right singular vector for each squared singular value, as columns.

    The matrix minus the value is factored from the top and from the bottom.  Where
    the two meet with the least remainder, the vector follows by multiplications only.
    """
    n = len(diagonal)
    tiny = EPS * max(np.abs(diagonal).max(), np.abs(upper).max(initial=0.0))
    diagonal = np.where(np.abs(diagonal) < tiny, tiny, diagonal)
    d, low = diagonal**2, upper / diagonal[:-1]
    vectors = np.zeros((n, len(squares)))
    for k, square in enumerate(squares):
        down, up, remainder = _twisted(d, low, square)
        near = vectors[:, :k][:, np.abs(squares[:k] - square) <= CLOSE * square]
        best, least = None, np.inf
        for twist in range(n) if near.shape[1] else [int(np.abs(remainder).argmin())]:
            z = np.zeros(n)
            z[twist] = 1.0
            for i in range(twist - 1, -1, -1):
                z[i] = -down[i] * z[i + 1]
            for i in range(twist, n - 1):
                z[i + 1] = -up[i] * z[i]
            for _ in range(2):
                z -= near @ (near.T @ z)
            size = np.linalg.norm(z)
            left = abs(remainder[twist]) / size if size > np.sqrt(EPS) else np.inf
            if best is None or left < least:
                best, least = z / max(size, tiny), left
        vectors[:, k] = best
    return vectors


def _twisted(d: np.ndarray, low: np.ndarray, square: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Multipliers of the factorisations from the top and from the bottom, and the remainder of each twist."""
    n, floor = len(d), EPS * EPS * max(d.max(), square)
    s, p = np.empty(n), np.empty(n)
    down, up = np.empty(n - 1), np.empty(n - 1)
    s[0] = -square
    for i in range(n - 1):
        pivot = s[i] + d[i]
        down[i] = d[i] * low[i] / (pivot if abs(pivot) > floor else -floor)
        s[i + 1] = down[i] * low[i] * s[i] - square
    p[n - 1] = d[n - 1] - square
    for i in range(n - 2, -1, -1):
        pivot = d[i] * low[i] ** 2 + p[i + 1]
        ratio = d[i] / (pivot if abs(pivot) > floor else -floor)
        up[i] = low[i] * ratio
        p[i] = p[i + 1] * ratio - square
    return down, up, s + p + square


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _centred(rows: np.ndarray, count: int, sums: np.ndarray) -> np.ndarray:
    """Rows less their mean; of whole numbers the difference is exact before it is divided."""
    return (count * rows - sums) / count


def _column_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    count, total = 0, 0
    for batch in batches:
        if len(batch):
            count, total = count + len(batch), total + _matrix(batch.column(0)).sum(axis=0)
    if count:
        yield pa.RecordBatch.from_arrays([pa.array([count]), list_array(total[None], pa.from_numpy_dtype(total.dtype))], ["rows", "sums"])


def column_sums(rows: DataFrame) -> tuple[int, np.ndarray] | None:
    """Number of rows and the sum of each component, exact for whole numbers; None without rows."""
    kind = rows.schema[0].dataType
    parts = rows.mapInArrow(_column_sums, f"rows bigint, sums {kind.simpleString()}")
    totals = parts.select("rows", F.posexplode("sums")).groupBy("pos").agg(F.sum("rows"), F.sum("col")).orderBy("pos").collect()
    return (totals[0][1], np.array([row[2] for row in totals])) if totals else None


def _reduced(batches: Iterator[pa.RecordBatch], count: int, sums: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The triangular factor of a task's centred rows."""
    factor = np.zeros((0, len(sums)))
    for batch in batches:
        if len(batch):
            factor = np.linalg.qr(np.vstack([factor, _centred(_matrix(batch.column(0)), count, sums)]), mode="r")
    if len(factor):
        yield pa.RecordBatch.from_arrays([list_array(factor.reshape(1, -1), pa.float64())], ["factor"])


def _joined(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The triangular factor of a task's triangular factors."""
    factor = np.zeros((0, size))
    for batch in batches:
        for part in batch.column("factor"):
            factor = np.linalg.qr(np.vstack([factor, part.values.to_numpy().reshape(-1, size)]), mode="r")
    if len(factor):
        yield pa.RecordBatch.from_arrays([list_array(factor.reshape(1, -1), pa.float64())], ["factor"])


def triangular_factor(rows: DataFrame, count: int, sums: np.ndarray) -> np.ndarray:
    """R of the QR factorisation of all rows less their mean.

    Each task hands on one small factor.  Factors are joined FAN_IN at a time, so
    neither a task nor the driver ever holds more than that many.
    """
    factors = saved(rows.mapInArrow(partial(_reduced, count=count, sums=sums), "factor array<double>"), "factors")
    left = factors.count()
    while left > 1:
        left = -(-left // FAN_IN)
        factors = saved(factors.repartition(left).mapInArrow(partial(_joined, size=len(sums)), "factor array<double>"), "factors")
        left = factors.count() if left > 1 else 1
    factor = np.array(factors.first()[0]).reshape(-1, len(sums))
    return np.vstack([factor, np.zeros((len(sums) - len(factor), len(sums)))])


@dataclass(frozen=True)
class Whitening:
    """Fitted components: ``directions`` has one per column, by falling ``variances``.

    ``count`` and ``sums`` are those of the fitted vectors, ``total_variance`` is that of all components.
    """

    count: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float


def fit(vectors: DataFrame, components: int = 32) -> Whitening | None:
    """Fit the leading components of the column vector (array<bigint>), without nulls and all of one length.

    Real vectors are to be scaled to whole numbers first; then means and differences
    are exact.  Directions without variance are left out, so there may be fewer
    components than asked for, none if all vectors are equal.  None without vectors.
    """
    found = column_sums(vectors.select("vector"))
    if found is None or not len(found[1]):
        return None
    count, sums = found
    diagonal, upper, right = bidiagonal(triangular_factor(vectors.select("vector"), count, sums))
    squares = squared_singular_values(diagonal, upper)
    lead = squares[:components]
    lead = lead[lead > (len(squares) * EPS) ** 2 * squares[0]]
    return Whitening(count, sums, right @ directions(diagonal, upper, lead) if len(lead) else np.zeros((len(sums), 0)), lead / count, float(squares.sum() / count))


def _whitened(batches: Iterator[pa.RecordBatch], model: Whitening) -> Iterator[pa.RecordBatch]:
    scaled = model.directions / np.sqrt(model.variances)
    for batch in batches:
        if len(batch):
            white = _centred(_matrix(batch.column("vector")), model.count, model.sums) @ scaled
            yield pa.RecordBatch.from_arrays([*batch.columns, list_array(white, pa.float64())], ["vec_id", "vector", "whitened"])


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """Vectors (vec_id, vector) with the column whitened: one value per component, array<double>."""
    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.select("vec_id", "vector").mapInArrow(partial(_whitened, model=model), f"vec_id {kind}, vector array<bigint>, whitened array<double>")


def identity_error(whitened: DataFrame) -> float:
    """How far the covariance of the column whitened is from the identity, in its worst entry."""
    rows = whitened.select("whitened")
    count, sums = column_sums(rows)
    factor = triangular_factor(rows, count, sums)
    return float(np.abs(factor.T @ factor / count - np.eye(len(sums))).max())
