"""Whiten embeddings along their principal directions, found by a bidiagonal qd solver."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fedipost.session import table

COMPONENTS = 8
EPS = float(np.finfo(float).eps)
# Triangular factors that one task merges.
FAN_IN = 32


def bidiagonal(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal a, upper diagonal b and right factor p of a square r = q @ bidiag(a, b) @ p.T, by Householder steps."""
    m, d = r.astype(float), len(r)
    p = np.eye(d)

    def reflector(x: np.ndarray) -> np.ndarray:
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        size = np.linalg.norm(v)
        return v / size if size else v

    for i in range(d):
        v = reflector(m[i:, i])
        m[i:, i:] -= 2 * np.outer(v, v @ m[i:, i:])
        if i + 2 < d:
            v = reflector(m[i, i + 1 :])
            m[i:, i + 1 :] -= 2 * np.outer(m[i:, i + 1 :] @ v, v)
            p[:, i + 1 :] -= 2 * np.outer(p[:, i + 1 :] @ v, v)
    return np.diag(m).copy(), np.diag(m, 1).copy(), p


def _sweep(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """One differential qd step with a shift: new q, new e and the pivots; None if the shift is too large."""
    q, e = q.tolist(), e.tolist()
    d, pivots = q[0] - shift, []
    for i in range(len(e)):
        if d < 0:
            return None
        pivots.append(d)
        q[i] = d + e[i]
        t = q[i + 1] / q[i] if q[i] else 0.0
        e[i] *= t
        d = d * t - shift if q[i] else q[i + 1] - shift
    if d < 0:
        return None
    q[-1] = d
    return np.array(q), np.array(e), np.array([*pivots, d])


def squared_singular_values(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared singular values of the bidiagonal matrix (a, b), falling, each to high relative accuracy.

    dqds: the reciprocals of the pivots of an unshifted step add up to the trace of the
    inverse, so their sum gives a shift that never passes the smallest value.  Values
    settle at the end of a block; blocks part where an off-diagonal entry vanishes.
    """
    found: list[float] = []
    blocks = [(a * a, b * b, 0.0)]
    while blocks:
        q, e, base = blocks.pop()
        while len(q) > 1:
            gap = np.flatnonzero(e <= (EPS * EPS) * (base + np.minimum(q[:-1], q[1:])))
            if len(gap):
                k = int(gap[-1]) + 1
                blocks.append((q[:k], e[: k - 1], base))
                q, e = q[k:], e[k:]
                continue
            q, e, pivots = _sweep(q, e, 0.0)
            shift = 1 / np.sum(1 / pivots) if pivots.min() > 0 else 0.0
            while shift > EPS * base and (step := _sweep(q, e, shift)) is None:
                shift /= 2
            if shift > EPS * base:
                q, e, base = step[0], step[1], base + shift
        found.append(base + float(q[0]))
    return np.sort(np.array(found))[::-1]


def directions(a: np.ndarray, b: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Right singular vectors of the bidiagonal matrix (a, b) for the squared singular ``values``, as columns.

    A twisted factorisation meets a top-down and a bottom-up one where the remaining pivot
    is smallest, which gives the vector without iteration.  Values that are equal to
    rounding share a space: there the twist is taken that adds most to the vectors before.
    """
    n, top = len(a), float(values.max(initial=0.0))
    if not top:
        return np.eye(n)[:, : len(values)]
    a = np.where(np.abs(a) < EPS * np.sqrt(top), EPS * np.sqrt(top), a)
    diagonal, lower = a * a, b / a[:-1]
    tiny = EPS * EPS * top
    out = np.zeros((n, len(values)))
    for j, value in enumerate(values):
        s, p = np.full(n, -value), np.empty(n)
        down, up = np.zeros(n - 1), np.zeros(n - 1)
        for i in range(n - 1):
            if abs(s[i] + diagonal[i]) <= tiny:  # a vanishing pivot is moved within rounding
                s[i] += 2 * tiny + EPS * diagonal[i]
            down[i] = diagonal[i] * lower[i] / (s[i] + diagonal[i])
            s[i + 1] = down[i] * lower[i] * s[i] - value
        p[-1] = diagonal[-1] - value
        for i in range(n - 2, -1, -1):
            if abs(diagonal[i] * lower[i] ** 2 + p[i + 1]) <= tiny:
                p[i + 1] += 2 * tiny + EPS * diagonal[i] * lower[i] ** 2
            t = diagonal[i] / (diagonal[i] * lower[i] ** 2 + p[i + 1])
            up[i] = lower[i] * t
            p[i] = p[i + 1] * t - value
        twist = np.abs(s + p + value)
        near = np.flatnonzero(np.abs(values[:j] - value) <= 1e3 * n * EPS * top)
        best, most = np.zeros(n), -1.0
        for k in np.argsort(twist, kind="stable")[: 1 if not len(near) else n]:
            z = np.zeros(n)
            z[k] = 1.0
            for i in range(k - 1, -1, -1):
                z[i] = -down[i] * z[i + 1]
            for i in range(k, n - 1):
                z[i + 1] = -up[i] * z[i]
            z /= np.linalg.norm(z)
            for _ in range(2):
                z -= out[:, near] @ (out[:, near].T @ z)
            if (size := float(np.linalg.norm(z))) > most:
                best, most = z / size if size else z, size
            if most > 0.5:
                break
        out[:, j] = best
    return out


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening: vectors it was fitted on, sums by dimension, variances, directions and the whole variance."""

    n: int
    sums: np.ndarray
    variances: np.ndarray
    axes: np.ndarray
    total: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """n times the distance from the mean, as whole numbers."""
        small = x.dtype != object and np.abs(x).max(initial=1) < (1 << 62) // (2 * self.n)
        return x * self.n - self.sums.astype(np.int64) if small else x.astype(object) * self.n - self.sums

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Vectors on the axes, each divided by its deviation; NaN where an axis has no variance."""
        scale = np.sqrt(np.where(self.variances > 0, self.variances, np.nan))
        return (self.centred(x) / self.n).astype(float) @ self.axes / scale


def scaled(batch: pa.RecordBatch) -> np.ndarray:
    """Vectors of a batch as whole numbers floor(1024 c) + 100000, a row each."""
    values = batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(float)
    x = np.floor(values * 1024)
    x = x.astype(np.int64) + 100_000 if np.abs(x).max(initial=0) < 1 << 52 else np.array([int(v) + 100_000 for v in x], object)
    return x.reshape(len(batch), -1)


def usable(vectors: DataFrame, column: str, key: str) -> DataFrame:
    """``key`` and ``vector`` of the rows whose vector has only finite entries and the most frequent length."""
    finite = F.forall(column, lambda v: F.abs(v) < float("inf"))
    rows = vectors.where(finite).select(F.col(key).alias("vec_id"), F.col(column).alias("vector"))
    size = rows.where(F.size("vector") > 0).groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return rows.where(F.size("vector") == (size["size"] if size else -1))


def _per_task(rows: DataFrame, summarize: Callable[[Iterator[np.ndarray]], Iterable[dict]], schema: str) -> DataFrame:
    """One summary of the scaled vectors of each task."""
    target = rows.sparkSession.createDataFrame([], schema).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        out = list(summarize(scaled(b) for b in batches if len(b)))
        if out:
            yield pa.RecordBatch.from_pylist(out, to_arrow_schema(target))

    return rows.select("vector").mapInArrow(run, target)


def _sums(blocks: Iterator[np.ndarray]) -> Iterator[dict]:
    n, sums = 0, 0
    for x in blocks:
        n, sums = n + len(x), sums + x.sum(axis=0).astype(object)
    if n:
        yield from ({"dimension": i, "total": Decimal(int(s)), "n": n} for i, s in enumerate(sums))


def triangular(rows: DataFrame, model: Whitening) -> np.ndarray:
    """The triangular QR factor of all centred rows; factors of blocks are merged in groups, level by level."""

    def factor(blocks: Iterable[np.ndarray]) -> np.ndarray | None:
        r = None
        for x in blocks:
            r = np.linalg.qr(x if r is None else np.vstack([r, x]), mode="r")
        return r

    def first(blocks: Iterator[np.ndarray]) -> Iterator[dict]:
        r = factor((model.centred(x) / model.n).astype(float) for x in blocks)
        if r is not None:
            yield {"r": r.tobytes(), "rows": len(r)}

    def merge(group: pa.Table) -> pa.Table:
        d = len(model.sums)
        parts = (np.frombuffer(r.as_py(), float).reshape(-1, d) for r in group.column("r"))
        r = factor(parts)
        return pa.table({"r": pa.array([r.tobytes()], pa.binary()), "rows": pa.array([len(r)], pa.int64())})

    schema = "r binary, rows long"
    parts = _per_task(rows, first, schema)
    left = parts.rdd.getNumPartitions()
    while left > 1:
        left = -(-left // FAN_IN)
        place = F.pmod(F.spark_partition_id() if left > 1 else F.lit(0), F.lit(left))
        parts = parts.groupBy(place.alias("place")).applyInArrow(merge, schema)
    r = np.frombuffer(parts.first()["r"], float).reshape(-1, len(model.sums))
    return np.vstack([r, np.zeros((len(model.sums) - len(r), len(model.sums)))])


def fit(rows: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit a whitening on all ``rows`` (see ``usable``); None if there are none.

    Only sums by dimension and one triangular factor reach the driver.
    """
    sums = _per_task(rows, _sums, "dimension int, total decimal(38,0), n long").groupBy("dimension")
    found = sorted(sums.agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect())
    if not found:
        return None
    n, d = found[0]["n"], len(found)
    blank = Whitening(n, np.array([int(r["total"]) for r in found], object), np.zeros(d), np.eye(d), 0.0)
    r = triangular(rows, blank)
    a, b, right = bidiagonal(r)
    values = squared_singular_values(a, b)
    top = values[:components]
    # Below the rounding of the largest value there is no variance.
    top = np.where(top > (d * EPS) ** 2 * values[0], top, 0.0)
    return Whitening(n, blank.sums, top / n, right @ directions(a, b, top), float(values.sum() / n))


def identity_error(rows: DataFrame, model: Whitening) -> float:
    """Largest difference between the covariance of the whitened ``rows`` and the identity."""
    live = np.flatnonzero(model.variances > 0)

    def products(blocks: Iterator[np.ndarray]) -> Iterator[dict]:
        total = 0
        for x in blocks:
            w = np.column_stack([np.ones(len(x)), model.apply(x)[:, live]])
            total = total + w.T @ w
        if np.ndim(total):
            yield from ({"place": i, "value": float(v)} for i, v in enumerate(total.ravel()))

    found = _per_task(rows, products, "place int, value double").groupBy("place").agg(F.sum("value").alias("value"))
    sums = np.array([r["value"] for r in sorted(found.collect())]).reshape(len(live) + 1, -1) / model.n
    covariance = sums[1:, 1:] - np.outer(sums[0, 1:], sums[0, 1:])
    return float(np.abs(covariance - np.eye(len(live))).max(initial=0.0))


def whiten(vectors: DataFrame, column: str = "embedding", key: str = "vec_id", components: int = COMPONENTS) -> DataFrame:
    """Whitened coordinates of every vector: a row per vector and component.

    Entries become whole numbers floor(1024 c) + 100000, so mean and deviation (the sum of
    squared distances from the mean, times n squared) are exact.  ``whitened`` is the
    centred vector on a unit eigenvector of the covariance, over its standard deviation.
    ``explained`` is the component's share of all variance, and ``identity_error`` how far
    the covariance of the result is from the identity.

    Left out are vectors that are null, hold a null, infinite or NaN entry, or have
    another length than most.  Repeated rows count each time; a null key stays null.
    Components without variance have a null ``whitened``; with no variance at all
    ``explained`` is null too.  An empty table gives no rows.  Other columns are ignored.
    """
    schema = (
        "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    )
    spark = vectors.sparkSession
    rows = usable(vectors, column, key)
    model = fit(rows, components)
    if model is None:
        return spark.createDataFrame([], schema)
    error = identity_error(rows, model)
    target = spark.createDataFrame([], schema).schema
    count = len(model.variances)
    shares = model.variances / model.total if model.total else np.full(count, np.nan)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        for b in batches:
            if not len(b):
                continue
            x = scaled(b)
            far = model.centred(x)
            if far.dtype != object and float(np.abs(far).max()) ** 2 * far.shape[1] >= 1 << 62:
                far = far.astype(object)
            deviation = [Decimal(int(v)) for v in (far * far).sum(axis=1)]
            place = np.repeat(np.arange(len(b)), count)
            columns = [
                b.column("vec_id").take(pa.array(place)),
                np.tile(np.arange(1, count + 1, dtype=np.int32), len(b)),
                np.full(len(place), model.n),
                pa.array(deviation, pa.decimal128(38, 0)).take(pa.array(place)),
                pa.array(model.apply(x).ravel(), from_pandas=True),
                pa.array(np.tile(shares, len(b)), from_pandas=True),
                np.full(len(place), error),
            ]
            arrow = to_arrow_schema(target)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) if isinstance(c, np.ndarray) else c for c, f in zip(columns, arrow, strict=True)], schema=arrow)

    return rows.mapInArrow(run, target)


def whiten_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Whitened coordinates of all embeddings; deviations beyond 64 bits are null."""
    return whiten(table(spark, base, "embeddings")).withColumn("deviation", F.col("deviation").try_cast("long"))
