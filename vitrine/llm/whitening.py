"""Whitening of embeddings: components without correlation, of unit variance.

Vectors are rounded to whole numbers first, so that means and distances are
exact, and each different vector counts once, so copies do not bend the
components.  Spark adds up the scatter of the centred vectors; what reaches
the driver is one matrix of the size of the embedding, whatever the number of
rows.  There a Cholesky factorisation with pivots gives a triangular factor,
and one-sided Jacobi rotations make the columns of that factor orthogonal:
their squared lengths are the eigenvalues, their directions the components.
Squaring the factor again is never needed, which keeps small eigenvalues exact.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.session import checkpoint_dir

SCALE = 256
COMPONENTS = 4
#: Vectors per matrix product.
BLOCK_ROWS = 4096


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """A factor L with L @ L.T equal to ``scatter``, one column per pivot.

    The greatest remaining diagonal entry is the next pivot, so the rows of L,
    taken in the order of the pivots, are lower triangular.  It ends where
    nothing but rounding errors remains."""
    d = len(scatter)
    factor, done = np.zeros((d, d)), np.zeros(d, bool)
    left = np.diag(scatter).astype(float)
    least = d * np.finfo(float).eps * left.max(initial=0)
    for k in range(d):
        p = int(np.where(done, -1, left).argmax())
        if left[p] <= least:
            return factor[:, :k]
        column = (scatter[:, p] - factor[:, :k] @ factor[p, :k]) / np.sqrt(left[p])
        column[done] = 0
        column[p] = np.sqrt(left[p])
        factor[:, k] = column
        left = left - column ** 2
        done[p] = True
    return factor


def jacobi_columns(factor: np.ndarray) -> np.ndarray:
    """``factor`` with its columns rotated until they are orthogonal.

    In each turn every column meets one other; those pairs are rotated at once.
    It ends when all pairs have met and only rounding errors were left."""
    a = factor.copy()
    n = a.shape[1]
    rounding = n * np.finfo(float).eps
    seats = np.arange(n + n % 2)  # an odd column sits out in the seat of number n
    turned = n > 1
    while turned:
        turned = False
        for _ in range(len(seats) - 1):
            i, j = seats[:len(seats) // 2], seats[len(seats) // 2:][::-1]
            both = (i < n) & (j < n)
            i, j = i[both], j[both]
            x, y = a[:, i], a[:, j]
            xx, yy, xy = (x * x).sum(0), (y * y).sum(0), (x * y).sum(0)
            size = np.sqrt(xx * yy)
            turn = np.abs(xy) > rounding * size
            turned |= bool(turn.any())
            zeta = (yy - xx) / np.where(turn, 2 * xy, 1)
            t = np.where(turn, np.where(zeta < 0, -1.0, 1.0) / (np.abs(zeta) + np.hypot(1, zeta)), 0)
            c = 1 / np.hypot(1, t)
            a[:, i], a[:, j] = c * x - c * t * y, c * t * x + c * y
            seats = np.concatenate([seats[:1], seats[-1:], seats[1:-1]])
    return a


@dataclass(frozen=True)
class Whitening:
    """A fitted transform: the number of different vectors, the sum of their
    entries, eigenvalues of the covariance from the greatest down, components
    as columns, and the sum of all eigenvalues."""
    n: int
    sums: list[int]
    variances: np.ndarray
    components: np.ndarray
    total_variance: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        return x - np.array([s / self.n for s in self.sums])

    def whitened(self, x: np.ndarray) -> np.ndarray:
        """Each vector's coordinates on the components, in standard deviations."""
        return self.centred(x) @ self.components / np.sqrt(self.variances)


def whole_vectors(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """vec_id and ``x``, the entries times ``scale`` rounded down.

    Rows go whose vector is null, empty or holds a null or non-finite entry,
    and so do rows whose vector has another length than most have."""
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))
    rows = (embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("c"))
            .where((F.size("c") > 0) & F.forall("c", finite)))
    usual = rows.groupBy(F.size("c").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return (rows.where(F.size("c") == (usual["size"] if usual else 0))
            .select("vec_id", F.transform("c", lambda c: F.floor(c * scale).cast("long")).alias("x")))


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_ROWS):
            part = batch.column("x").slice(at, BLOCK_ROWS)
            yield np.asarray(part.flatten(), np.int64).reshape(len(part), -1)


def _added(vectors: DataFrame, of_block: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all blocks of vectors of a numpy array made from each.  Each
    task adds up its blocks; Spark adds up the tasks' sums entry by entry."""
    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for x in _blocks(batches):
            part = of_block(x).ravel()
            total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["at", "part"])

    parts = vectors.select("x").mapInArrow(add, f"at long, part {kind}")
    rows = parts.groupBy("at").agg(F.sum("part").alias("total")).collect()
    return np.array([r["total"] for r in sorted(rows, key=lambda r: r["at"])])


def fit(different: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit the transform to ``different`` vectors ``x``; None without any.

    There are fewer components where the vectors vary in fewer directions."""
    sums = _added(different, lambda x: np.append(x.sum(0), len(x)), "long")
    if not len(sums):
        return None
    *sums, n = (int(s) for s in sums)
    d = len(sums)
    mean = np.array([s / n for s in sums])

    def scatter(x: np.ndarray) -> np.ndarray:
        y = x - mean
        return y.T @ y

    rotated = jacobi_columns(pivoted_cholesky(_added(different, scatter, "double").reshape(d, d)))
    lengths = np.sqrt((rotated ** 2).sum(0))
    order = np.argsort(-lengths, kind="stable")
    best = order[:components]
    return Whitening(n, sums, lengths[best] ** 2 / n, rotated[:, best] / lengths[best], float((lengths ** 2).sum() / n))


def identity_error(different: DataFrame, model: Whitening) -> float:
    """Greatest deviation of the whitened vectors' covariance from the identity."""
    k = len(model.variances)
    if not k:
        return 0.0
    mean = _added(different, lambda x: model.whitened(x).sum(0), "double") / model.n

    def scatter(x: np.ndarray) -> np.ndarray:
        w = model.whitened(x) - mean
        return w.T @ w

    return float(np.abs(_added(different, scatter, "double").reshape(k, k) / model.n - np.eye(k)).max())


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened coordinates of all embeddings.

    ``embeddings`` needs vec_id and embedding; other columns are ignored.
    Returns one row per usable vector and component: vec_id, component (from
    1), n (different vectors), deviation (squared distance from the mean, times
    n squared, exact while it fits a long, else null), whitened, explained (the
    component's share of the variance) and identity_error.  Unusable vectors
    (see ``whole_vectors``) have no rows, nor has any vector where all are equal.
    A row given twice comes out twice; an empty table gives no rows."""
    spark = embeddings.sparkSession
    folder = f"{checkpoint_dir(spark)}/vectors-{uuid.uuid4().hex[:12]}"
    vectors = whole_vectors(embeddings)
    vectors.select("x").distinct().write.parquet(folder)
    different = spark.read.schema("x array<bigint>").parquet(folder)
    model = fit(different, components)
    columns = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if model is None:
        return spark.createDataFrame([], columns)
    error, k = identity_error(different, model), len(model.variances)

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.array(model.sums)
        for batch in batches:
            if not batch.num_rows:
                continue
            x = np.asarray(batch.column("x").flatten(), np.int64).reshape(batch.num_rows, -1)
            w = model.whitened(x)
            fits = ((model.n * model.centred(x)) ** 2).sum(1) < 2.0 ** 62
            deviation = pa.array(((model.n * x - sums) ** 2).sum(1), mask=~fits)
            row = np.repeat(np.arange(len(x)), k)
            number = np.tile(np.arange(k), len(x))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(row)), pa.array(number + 1, pa.int32()),
                 pa.array(np.full(len(row), model.n)), deviation.take(pa.array(row)), pa.array(w.ravel()),
                 pa.array((model.variances / model.total_variance)[number]), pa.array(np.full(len(row), error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "x").mapInArrow(project, columns)
