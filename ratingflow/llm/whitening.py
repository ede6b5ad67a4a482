"""Whitening of embedding vectors along their leading components.

Spark sums the covariance; its leading eigenvalue intervals are then solved one by
one by contour integration: shifted complex solves at points on a circle around
an interval, added up, project trial vectors onto the components inside, and a
Rayleigh-Ritz step extracts them.  Counts of eigenvalues by inertia place the
intervals and prove that no component is missed.  Only sums by dimension and by
pair of dimensions reach the driver.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Entries from this size on count as not finite: their squares would lose all others.
TOO_LARGE = 2.0**40
# Components with less than this share of the variance are noise of rounding, which nothing can be divided by.
LEAST_SHARE = 1e-11
# Points on each circle, half of which are solved, as the others mirror them.
NODES = 16


@dataclass(frozen=True)
class Whitening:
    """Components in falling order of variance, one row of ``axes`` each, with what they were fitted on."""

    n: int
    sums: np.ndarray
    trace: float
    variances: np.ndarray
    axes: np.ndarray

    def apply(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.sums / self.n) @ (self.axes / np.sqrt(self.variances)[:, None]).T


def usable(df: DataFrame, column: str) -> DataFrame:
    """Rows whose vector isn't null or empty and holds only finite numbers below ``TOO_LARGE``."""
    return df.where(F.size(column) > 0).where(F.forall(column, lambda c: F.coalesce(F.abs(c.cast("double")) < TOO_LARGE, F.lit(False))))


def _matrix(column: pa.ListArray) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    return values.reshape(len(column), -1)


def _added_up(df: DataFrame, column: str, amounts: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``amounts`` over all vectors: one array from each task, added by Spark place by place."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(amounts(_matrix(batch.column(0))) for batch in batches if batch.num_rows)
        if not np.isscalar(total):
            yield pa.record_batch([pa.array([total.tolist()], pa.list_(pa.float64()))], names=["part"])

    parts = df.select(F.col(column)).mapInArrow(run, "part array<double>")
    rows = parts.select(F.posexplode("part")).groupBy("pos").agg(F.sum("col").alias("total")).collect()
    return np.array([r.total for r in sorted(rows, key=lambda r: r.pos)])


def covariance(df: DataFrame, column: str, mean: np.ndarray, n: int) -> np.ndarray:
    """The covariance with divisor ``n`` of vectors that are centred before they are multiplied."""
    size = len(mean)
    upper = np.triu_indices(size)

    def amounts(x: np.ndarray) -> np.ndarray:
        x = x - mean
        return np.concatenate([x.sum(0), (x.T @ x)[upper]])

    sums = _added_up(df, column, amounts) / n
    out = np.zeros((size, size))
    out[upper] = sums[size:]
    # What rounding has left of the mean goes out again.
    return out + np.triu(out, 1).T - np.outer(sums[:size], sums[:size])


def _tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and squared off-diagonal of a tridiagonal matrix with the same eigenvalues."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        if length:
            v /= length
            a[k + 1 :, :] -= 2 * np.outer(v, v @ a[k + 1 :, :])
            a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1) ** 2


def count_above(tri: tuple[np.ndarray, np.ndarray], shifts: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie above each shift, by the signs of the pivots of the shifted matrix."""
    diagonal, off = tri
    tiny = np.finfo(float).tiny * 1e20
    pivot, count = np.ones(len(shifts)), np.zeros(len(shifts), int)
    for value, before in zip(diagonal, np.append(0.0, off)):
        pivot = value - shifts - before / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        count += pivot > 0
    return count


def _places(tri: tuple[np.ndarray, np.ndarray], most: int, bound: float) -> np.ndarray:
    """The ``most`` largest eigenvalues by bisection on counts, exact enough to tell gaps."""
    wanted = np.arange(1, most + 1)
    low, high = np.full(most, -bound), np.full(most, bound)
    for _ in range(60):
        middle = (low + high) / 2
        above = count_above(tri, middle) >= wanted
        low, high = np.where(above, middle, low), np.where(above, high, middle)
    return (low + high) / 2


def _inside(matrix: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenpairs in an interval, in falling order: contour projection and Rayleigh-Ritz in turn until the residual stands."""
    size, centre, radius = len(matrix), (low + high) / 2, (high - low) / 2
    turns = radius * np.exp(1j * np.pi * (2 * np.arange(NODES // 2) + 1) / NODES)
    shifted = (centre + turns)[:, None, None] * np.eye(size) - matrix
    trial = np.random.default_rng(1).normal(size=(size, min(size, count + 4)))
    last = np.inf
    for _ in range(100):
        solved = np.linalg.solve(shifted, np.broadcast_to(trial, (len(turns), *trial.shape)))
        basis = np.linalg.qr((turns[:, None, None] * solved).real.sum(0))[0]
        values, vectors = np.linalg.eigh(basis.T @ matrix @ basis)
        trial = basis @ vectors
        residuals = np.abs(matrix @ trial - trial * values).max(0)
        # Mixtures of components on both sides may seem to lie inside; their residuals tell them apart.
        own = np.flatnonzero((values > low) & (values < high))
        own = np.sort(own[np.argsort(residuals[own])][:count])[::-1]
        left = residuals[own].max(initial=0) if len(own) == count else np.inf
        if left >= last / 2 and left < 1e-9 * np.abs(matrix).max():
            return values[own], trial[:, own]
        last = left
    raise ArithmeticError(f"{len(own)} components found between {low} and {high}, where {count} lie")


def leading_components(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance in falling order, and their unit vectors as rows.

    Eigenvalues that lie closer together than rounding can part are solved in one interval.
    Those with less than ``LEAST_SHARE`` of the trace are left out.
    """
    size, trace = len(matrix), float(np.trace(matrix))
    if not trace > 0:
        return np.zeros(0), np.zeros((0, size))
    scaled = matrix / trace
    tri = _tridiagonal(scaled)
    places = _places(tri, size, 1.5)
    gaps = np.append(places[:-1] - places[1:], 1.0)
    values, vectors, start = [], [], 0
    for end in np.flatnonzero(gaps > 1e-9):
        if start >= most or places[start] < LEAST_SHARE:
            break
        # Half the way to the nearest neighbour on either side, so that the circle parts both alike.
        margin = min(gaps[end], gaps[start - 1] if start else 1.0, places[0]) / 2
        lower, upper = places[end] - margin, places[start] + margin
        inside = end + 1 - start
        if count_above(tri, np.array([lower, upper])).tolist() != [end + 1, start]:
            raise ArithmeticError(f"the components between {lower} and {upper} can't be counted")
        found = _inside(scaled, lower, upper, inside)
        values.append(found[0])
        vectors.append(found[1].T)
        start = end + 1
    values = np.concatenate([np.zeros(0), *values])[:most]
    keep = values >= LEAST_SHARE
    return values[keep] * trace, np.concatenate([np.zeros((0, size)), *vectors])[:most][keep]


def fit(df: DataFrame, column: str, components: int = 8) -> tuple[DataFrame, Whitening | None]:
    """The rows that take part, and the whitening fitted on all of them; None if there are none.

    Rows of ``usable`` take part whose vectors have the commonest length, the greater one on ties;
    a repeated row counts each time.  Sums of whole numbers are exact below 2**53.
    """
    rows = usable(df, column)
    common = rows.groupBy(F.size(column).alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("size")).first()
    if common is None:
        return rows, None
    rows = rows.where(F.size(column) == common["size"])
    sums = _added_up(rows, column, lambda x: x.sum(0))
    matrix = covariance(rows, column, sums / common["n"], common["n"])
    return rows, Whitening(common["n"], sums, float(np.trace(matrix)), *leading_components(matrix, components))


def whiten(rows: DataFrame, column: str, model: Whitening, name: str = "whitened") -> DataFrame:
    """The rows of ``fit`` with their ``whitened`` coordinates, a column of that name replaced."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = model.apply(_matrix(batch.column(1)))
                offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
                yield pa.record_batch([batch.column(0), pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel()))], names=["row", name])

    kept = [c for c in rows.columns if c != name]
    packed = rows.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.col(column).alias("vector"))
    schema = T.StructType([packed.schema["row"], T.StructField(name, T.ArrayType(T.DoubleType()))])
    return packed.mapInArrow(run, schema).select("row.*", name)


def identity_error(whitened: DataFrame, name: str, n: int, components: int) -> float:
    """The largest absolute entry of the whitened covariance minus the identity."""
    return float(np.abs(covariance(whitened, name, np.zeros(components), n) - np.eye(components)).max(initial=0))


def components_table(df: DataFrame, column: str, components: int = 8) -> DataFrame:
    """One row for each usable row of whole-number vectors and component, numbered from 1 by falling variance.

    Returns ``row`` (the other columns), ``component``, ``n`` (rows fitted on), ``deviation`` (the
    sum over dimensions of (n * x - S) ** 2 with S the dimension's sum; null where it passes a
    long), ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error`` of all whitened rows.  Without any variance there are no rows.
    """
    rows, model = fit(df, column, components)
    schema = T.StructType([T.StructField("row", T.StructType([f for f in df.schema if f.name != column]))])
    names = "component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    if model is None or not len(model.variances):
        return df.sparkSession.createDataFrame([], T.StructType([*schema.fields, *T.StructType.fromDDL(names).fields]))
    sums = F.array(*[F.lit(int(s)) for s in model.sums])
    apart = F.zip_with(column, sums, lambda x, s: F.try_subtract(F.try_multiply(F.lit(model.n), x.cast("long")), s))
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, x: F.try_add(total, F.try_multiply(x, x)))
    packed = rows.select(F.struct(*[F.col(f"`{f.name}`") for f in schema["row"].dataType]).alias("row"), F.col(column).alias("vector"), deviation.alias("deviation"))
    out = whiten(packed, "vector", model)
    error = identity_error(out, "whitened", model.n, len(model.variances))
    shares = F.array(*[F.lit(float(v)) for v in model.variances / model.trace])
    return out.select("row", "deviation", F.posexplode("whitened").alias("k", "whitened")).select(
        "row", (F.col("k") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened", F.get(shares, F.col("k")).alias("explained"), F.lit(error).alias("identity_error")
    )
