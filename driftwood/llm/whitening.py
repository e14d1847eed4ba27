"""Whitening of embeddings along their strongest components.

Spark gathers the vectors' exact sums and centred products. The components come
from the covariance, whose size depends on the number of dimensions alone: by
contour integrals around intervals of its spectrum (the FEAST method). Solving
the shifted covariance at points of a circle projects a few random vectors onto
the eigenvectors whose eigenvalues lie inside. An inertia count says how many
there must be, so none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.llm.tables import read_table

COMPONENTS = 8
#: Entries are counted in steps of 1 / SCALE from -OFFSET / SCALE on.
SCALE, OFFSET = 1024, 100_000
#: Points on the upper half of each circle; the lower half mirrors them.
POINTS = 8
#: An eigenvalue that falls by this share to the next one ends an interval.
GAP = 0.25
#: Entries beyond this many steps count as this many.
_LARGEST = 2.0 ** 61


# ----------------------------------------------------------- the spectrum

def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same
    eigenvalues (Householder reflections)."""
    a = np.array(matrix, float)
    for k in range(len(a) - 2):
        x = a[k + 1:, k].copy()
        x[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(x)
        if size:
            x /= size
            a[k + 1:, :] -= 2 * np.outer(x, x @ a[k + 1:, :])
            a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ x, x)
    return np.diag(a).copy(), np.diag(a, -1).copy()


def count_above(shape: tuple[np.ndarray, np.ndarray], edge: float) -> int:
    """How many eigenvalues exceed ``edge``: the positive pivots of the
    tridiagonal matrix less ``edge`` (Sylvester's law of inertia)."""
    diagonal, beside = shape
    least = np.finfo(float).tiny / np.finfo(float).eps
    count, pivot = 0, 1.0
    for x, square in zip(diagonal.tolist(), [0.0, *(beside ** 2).tolist()]):
        pivot = x - edge - square / pivot
        if abs(pivot) < least:
            pivot = -least
        count += pivot > 0
    return count


def _eigenvalue(shape: tuple[np.ndarray, np.ndarray], place: int, high: float) -> float:
    """The eigenvalue at a place (0: the largest), located by inertia counts."""
    low, width = 0.0, high
    while width > 1e-12 * high:
        width /= 2
        if count_above(shape, low + width) > place:
            low += width
    return low


def _intervals(shape: tuple[np.ndarray, np.ndarray], wanted: int, top: float) -> list[tuple[float, float]]:
    """Intervals, highest first, that hold the ``wanted`` largest eigenvalues.
    They end close to eigenvalues, at most half way to the next one outside."""
    values = [_eigenvalue(shape, k, top) for k in range(min(wanted + 1, len(shape[0])))]
    while len(values) < len(shape[0]) and values[-2] - values[-1] < 1e-9 * top:
        values.append(_eigenvalue(shape, len(values), top))  # equal ones stay together
    values.append(-values[-1])
    found, first, above = [], 0, 3 * values[0]
    for k, value in enumerate(values[:-1]):
        fall = value - values[k + 1]
        last = k + 1 >= wanted and fall >= 1e-9 * top
        if last or fall > GAP * value:
            found.append((value - min(fall / 2, value / 20),
                          values[first] + min((above - values[first]) / 2, values[first] / 20)))
            first, above = k + 1, value
        if last:
            break
    return found


def _inside(matrix: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues between low and high, with their vectors."""
    d, scale = len(matrix), np.abs(matrix).max()
    centre, radius = (low + high) / 2, (high - low) / 2
    angles = np.pi * (np.arange(POINTS) + 0.5) / POINTS
    shifts = centre + radius * np.exp(1j * angles)
    inverses = [np.linalg.inv(z * np.eye(d) - matrix) for z in shifts]
    # The integral of the resolvent around the circle, by the trapezoidal rule.
    project = sum(((z - centre) * inverse).real for z, inverse in zip(shifts, inverses)) / POINTS
    basis = np.random.default_rng(1).standard_normal((d, min(d, 2 * count + 8)))
    for _ in range(200):
        basis, _ = np.linalg.qr(project @ basis)
        values, mix = np.linalg.eigh(basis.T @ matrix @ basis)  # Rayleigh-Ritz
        basis = basis @ mix
        chosen = (values > low) & (values < high)
        if chosen.sum() == count:
            vectors = basis[:, chosen]
            if np.abs(matrix @ vectors - vectors * values[chosen]).max() < 1e-13 * scale * np.sqrt(d):
                return values[chosen], vectors
    raise ArithmeticError(f"found {chosen.sum()} of {count} eigenvalues between {low} and {high}")


def largest_components(matrix: np.ndarray, wanted: int = COMPONENTS) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues of a covariance, falling, and unit
    eigenvectors as columns; fewer if fewer directions have any variance."""
    top = float(np.trace(matrix))
    d = len(matrix)
    if not top > 0:
        return np.empty(0), np.empty((d, 0))
    unit = matrix / top
    shape = tridiagonal(unit)
    wanted = min(wanted, count_above(shape, 1e-13 * d))
    values, vectors = [], []
    for low, high in _intervals(shape, wanted, 1.0):
        count = count_above(shape, low) - count_above(shape, high)
        if count:
            found = _inside(unit, low, high, count)
            values.append(found[0][::-1])
            vectors.append(found[1][:, ::-1])
    values, vectors = np.concatenate(values)[:wanted], np.concatenate(vectors, axis=1)[:, :wanted]
    # Vectors of different intervals are orthogonal only as far as their small eigenvalues are exact.
    vectors = np.linalg.qr(vectors)[0]
    largest = np.abs(vectors).argmax(axis=0)
    return values * top, vectors * np.sign(vectors[largest, range(len(values))])


# ----------------------------------------------------------- the vectors

@dataclass(frozen=True)
class Whitening:
    """``n`` fitted vectors with the entries' exact ``sums``; ``weights`` turns
    a centred vector into its whitened components."""

    n: int
    sums: list[int]
    weights: np.ndarray
    explained: np.ndarray
    identity_error: float | None = None

    @property
    def mean(self) -> np.ndarray:
        return np.array([s / self.n for s in self.sums])

    def whitened(self, x: np.ndarray) -> np.ndarray:
        # Whole steps first: the remainder is small and nothing is rounded away.
        whole = np.array([s // self.n for s in self.sums])
        rest = np.array([s % self.n / self.n for s in self.sums])
        return ((x - whole) - rest) @ self.weights

    def deviation(self, x: np.ndarray) -> pa.Array:
        """Sums of squares of n * x - sums; null beyond 64 bits."""
        with np.errstate(over="ignore"):
            exact = ((self.n * x - np.array([s % 2 ** 64 for s in self.sums], np.uint64).view(np.int64)) ** 2).sum(axis=1)
        size = ((x - self.mean) ** 2).sum(axis=1) * float(self.n) ** 2
        return pa.array(exact, pa.int64(), mask=size > 9.2e18)


def _usable(embeddings: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector isn't null and holds finite numbers only."""
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return embeddings.filter(F.col(vector).isNotNull() & finite)


def _steps(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """Vectors as whole numbers, one row each; missing last entries count as 0."""
    sizes = np.diff(vectors.offsets.to_numpy())
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    flat = np.clip(np.floor(SCALE * flat), -_LARGEST, _LARGEST).astype(np.int64) + OFFSET
    if (sizes == dimensions).all():
        return flat.reshape(-1, dimensions)
    out = np.full((len(sizes), dimensions), OFFSET)
    out[np.arange(dimensions) < sizes[:, None]] = flat
    return out


def _summed(rows: DataFrame, of_batch, cells: int) -> np.ndarray:
    """Adds up one array of ``cells`` numbers per task."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(cells)
        for batch in batches:
            total += of_batch(batch.column(0))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(cells)), pa.array(total)], ["cell", "total"])

    found = rows.mapInArrow(partial, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total"))
    out = np.zeros(cells)
    for cell, total in found.collect():  # as many rows as the covariance has entries
        out[cell] = total
    return out


def fit(embeddings: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """Learns the whitening of all vectors; None without any usable vector.

    Products are of whole numbers, centred at the rounded mean, so that their
    sums are exact and reruns agree.
    """
    rows = _usable(embeddings, vector).select(vector)
    n, d = rows.agg(F.count("*"), F.max(F.size(vector))).first()
    if not n or not d:
        return None
    steps = F.greatest(F.least(F.col("entry").cast("double") * SCALE, F.lit(_LARGEST)), F.lit(-_LARGEST))
    entry = F.floor(steps).cast("decimal(38,0)") + OFFSET
    found = {k: int(s) for k, s in rows.select(F.posexplode(vector).alias("k", "entry"))
             .groupBy("k").agg(F.sum(entry) + OFFSET * (n - F.count("*"))).collect()}
    sums = [found[k] for k in range(d)]
    centre = np.array([round(s / n) for s in sums])
    rest = np.array([(s - n * int(c)) / n for s, c in zip(sums, centre)])

    def products(vectors: pa.Array) -> np.ndarray:
        x = (_steps(vectors, d) - centre).astype(float)
        return (x.T @ x).ravel()

    covariance = _summed(rows, products, d * d).reshape(d, d) / n - np.outer(rest, rest)
    values, directions = largest_components((covariance + covariance.T) / 2, components)
    found = Whitening(n, sums, directions / np.sqrt(values), values / max(np.trace(covariance), 1e-300))
    k = len(values)

    def moments(vectors: pa.Array) -> np.ndarray:
        y = found.whitened(_steps(vectors, d))
        return np.concatenate([(y.T @ y).ravel(), y.sum(axis=0)])

    total = _summed(rows, moments, k * k + k) / n if k else np.empty(0)
    error = np.abs(total[:k * k].reshape(k, k) - np.outer(total[k * k:], total[k * k:]) - np.eye(k)).max() if k else None
    return Whitening(n, sums, found.weights, found.explained, None if error is None else float(error))


def whitened(embeddings: DataFrame, key: str = "vec_id", vector: str = "embedding",
             components: int = COMPONENTS) -> DataFrame:
    """``key, component, n, deviation, whitened, explained, identity_error``
    for every usable vector and component, numbered from 1.

    Vectors that are null or hold null, NaN or infinite entries are left out;
    shorter vectors count as filled up with zeros. Repeated rows stay repeated,
    a null key stays null, and other columns are ignored. Directions without
    variance are no components: a table of equal vectors gives no rows.
    ``deviation`` is null where it exceeds 64 bits.
    """
    rows = _usable(embeddings, vector).select(F.col(key).cast("long"), vector)
    names = [key, "component", "n", "deviation", "whitened", "explained", "identity_error"]
    kinds = ["long", "int", "long", "long", "double", "double", "double"]
    schema = ", ".join(f"`{name}` {kind}" for name, kind in zip(names, kinds))
    model = fit(embeddings, vector, components)
    if model is None or not len(model.explained):
        return embeddings.sparkSession.createDataFrame([], schema)

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(model.explained)
        for batch in batches:
            x = _steps(batch.column(1), len(model.sums))
            each = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(len(each), model.n)), model.deviation(x).take(pa.array(each)),
                 pa.array(model.whitened(x).ravel()), pa.array(np.tile(model.explained, len(x))),
                 pa.array(np.full(len(each), model.identity_error))], names)

    return rows.mapInArrow(transform, schema)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The eight strongest whitened components of every embedding."""
    return whitened(read_table(spark, folder, "embeddings"))
