"""Whitens embeddings: uncorrelated components with variance one, the widest direction first.

Covariances are recovered from squares alone (polarisation): ``cov(a, b)`` is half of
``var(a + b) - var(a) - var(b)``. Tasks add up the squares of every dimension and of every sum of two
dimensions, as integers around the mean, so the covariance matrix is exact up to its last rounding,
whatever the order of rows and however far the values lie from zero. Only these sums, as many as
there are pairs of dimensions, reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.common import read
from vitrine.llm.vectors import matrix, on_grid
from vitrine.session import materialize

EXACT = pa.decimal128(38, 0)


@dataclass(frozen=True)
class Whitening:
    """``n`` vectors with these ``sums`` span components: columns of ``axes``, variances ``values``."""

    n: int
    sums: list[int]
    axes: np.ndarray
    values: np.ndarray
    explained: np.ndarray

    @property
    def middle(self) -> np.ndarray:
        """Integers next to the means. Values are taken relative to them, which keeps squares small."""
        return np.array([s // self.n for s in self.sums], np.int64)

    @property
    def rest(self) -> list[int]:
        """``n`` times what the means exceed ``middle`` by."""
        return [s % self.n for s in self.sums]

    def whitened(self, grid: np.ndarray) -> np.ndarray:
        centred = (grid - self.middle) - np.array(self.rest) / self.n
        return centred @ (self.axes / np.sqrt(self.values))

    def deviations(self, grid: np.ndarray) -> list[Decimal]:
        """Exact sum of ``(n * x - sum) ** 2`` over the dimensions of each row."""
        near, rest = grid - self.middle, np.array(self.rest, np.int64)
        own = sum(r * r for r in self.rest)
        return [Decimal(self.n**2 * a - 2 * self.n * b + own)
                for a, b in zip((near * near).sum(1).tolist(), (near @ rest).tolist(), strict=True)]


def total(fit: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: pa.DataType = EXACT) -> list:
    """Each figure of ``measure`` summed over all batches of vectors."""
    spark_type = "double" if kind == pa.float64() else "decimal(38,0)"

    def in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = 0
        for batch in batches:
            if len(batch):
                own = own + measure(matrix(batch.column(0)))
        if not isinstance(own, int):
            figures = own.tolist() if kind == pa.float64() else [Decimal(v) for v in own]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(figures)), pa.int32()), pa.array(figures, kind)], ["i", "v"])

    sums = fit.select("grid").mapInArrow(in_task, f"i int, v {spark_type}").groupBy("i").agg(F.sum("v").alias("v")).collect()
    return [r["v"] if kind == pa.float64() else int(r["v"]) for r in sorted(sums)]


def squares(near: np.ndarray) -> np.ndarray:
    """Sums of squares of every dimension, then of every sum of two dimensions, as Python integers."""
    out = 0
    step = max(2**62 // (2 * int(np.abs(near).max(initial=0)) + 1) ** 2, 1)  # rows whose squares fit 64 bits together
    for at in range(0, len(near), step):
        rows = np.ascontiguousarray(near[at:at + step].T)
        pairs = [rows[i + 1:] + rows[i] for i in range(len(rows) - 1)]
        out = out + np.concatenate([np.einsum("ij,ij->i", x, x) for x in [rows, *pairs]]).astype(object)
    return out


def covariance(n: int, rest: list[int], sums: list[int]) -> np.ndarray:
    """Covariance matrix (divisor ``n``) from the ``squares`` summed over all vectors."""
    dims = len(rest)
    single = [n * q - r * r for q, r in zip(sums, rest, strict=False)]  # n * n times the variance
    out = np.diag([v / n**2 for v in single])
    pairs = iter(sums[dims:])
    for i in range(dims):
        for j in range(i + 1, dims):
            both = n * next(pairs) - (rest[i] + rest[j]) ** 2
            out[i, j] = out[j, i] = (both - single[i] - single[j]) / (2 * n**2)
    return out


def fit_whitening(fit: DataFrame, components: int = 16) -> Whitening | None:
    """The widest ``components`` directions of the ``grid`` vectors in ``fit``; None without vectors.

    Directions in which the vectors don't differ are left out, so there may be fewer.
    """
    n = fit.count()
    if not n:
        return None
    start = Whitening(n, total(fit, lambda x: x.sum(0).astype(object)), *np.zeros((3, 0)))
    middle = start.middle
    spread = covariance(n, start.rest, total(fit, lambda x: squares(x - middle)))
    values, axes = np.linalg.eigh(spread)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    real = values > len(spread) * np.finfo(float).eps * max(values.max(initial=0), 0)
    return Whitening(n, start.sums, axes[:, real], values[real], values[real] / max(np.trace(spread), np.finfo(float).tiny))


def identity_error(fit: DataFrame, model: Whitening) -> float:
    """Largest difference between the covariance of the whitened vectors, measured over them, and the identity."""
    k = len(model.values)
    if not k:
        return 0.0
    means = np.array(total(fit, lambda x: model.whitened(x).sum(0), pa.float64())) / model.n

    def products(grid: np.ndarray) -> np.ndarray:
        centred = model.whitened(grid) - means
        return (centred.T @ centred).ravel()

    measured = np.array(total(fit, products, pa.float64())).reshape(k, k) / model.n
    return float(np.abs(measured - np.eye(k)).max())


def whiten(table: DataFrame, column: str = "embedding", components: int = 16, scale: int = 64,
           offset: int = 0) -> DataFrame:
    """Rows of ``table`` whose vector is usable, with the struct ``whitening``.

    Entries are first rounded down to multiples of ``1 / scale``; in these units, ``offset`` is added.
    Every different vector counts once for the fit, so copies don't bend it. The struct holds ``n``
    (vectors in the fit), ``deviation`` (exact ``sum((n * x - sum) ** 2)``), ``whitened`` and
    ``explained`` (an entry for each component) and ``identity_error``. Rows with a null vector or
    with an entry that is null, not finite or at least 2**20 are dropped. Shorter vectors are filled
    up with zeros. Vectors that are all equal have no components. Other columns stay; columns named
    ``grid`` or ``whitening`` are replaced.
    """
    points = on_grid(table, column, scale, offset)
    fit = materialize(points.select("grid").distinct(), "whitening")
    model = fit_whitening(fit, components)
    kind = ("n long, deviation decimal(38,0), whitened array<double>, explained array<double>, identity_error double")
    if model is None:
        return points.drop("grid").withColumn("whitening", F.lit(None).cast(f"struct<{kind.replace(' ', ':').replace(',:', ',')}>"))
    error = identity_error(fit, model)

    @F.arrow_udf("deviation decimal(38,0), whitened array<double>")
    def apply(grids: pa.Array) -> pa.Array:
        grid = matrix(grids)
        return pa.StructArray.from_arrays([pa.array(model.deviations(grid), EXACT),
                                           pa.array(model.whitened(grid).tolist(), pa.list_(pa.float64()))],
                                          ["deviation", "whitened"])

    out = points.withColumn("grid", apply("grid"))
    return out.withColumn("whitening", F.struct(
        F.lit(model.n).cast("long").alias("n"), "grid.deviation", "grid.whitened",
        F.array(*[F.lit(float(e)) for e in model.explained]).cast("array<double>").alias("explained"),
        F.lit(error).alias("identity_error"))).drop("grid")


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """A row for each embedding and component, with the whitened value and the quality of the fit.

    ``deviation`` is null where it exceeds a long.
    """
    w = whiten(read(spark, root, "embeddings").select("vec_id", "embedding"), offset=1_000_000)
    each = w.select("vec_id", "whitening", F.posexplode("whitening.whitened").alias("at", "whitened"))
    return each.select("vec_id", (F.col("at") + 1).alias("component"), "whitening.n",
                       F.col("whitening.deviation").try_cast("long").alias("deviation"), "whitened",
                       F.get("whitening.explained", F.col("at")).alias("explained"), "whitening.identity_error")
