"""Whitening of vectors by the leading eigenvectors of their covariance, found by Jacobi-Davidson.

The covariance is never built: Spark multiplies it with a few columns at a time by passing over the
centred vectors. Each round improves the eigenpairs within a small subspace and extends it by
approximate solutions of the projected correction equations, each of which takes some steps of MINRES.
Pairs whose residual is at double precision are locked; the others go on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotehouse.session import new_run_folder

PRECISION = 1e-14  # residuals, as a share of the trace
GUARDED = 4  # pairs to improve, for each wanted one
KEPT = 8  # columns before the subspace starts anew, for each pair to improve
INNER_STEPS = 3
INNER_DROP = 0.05
NO_VARIANCE = 1e-12


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _sum(vectors: DataFrame, make: Callable[[np.ndarray], np.ndarray], size: int, kind: str = "double") -> np.ndarray:
    """The sum over all rows of the ``size`` numbers that ``make`` returns for a batch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                found = make(_rows(batch.column(0)))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], names=["place", "x"])

    out = np.zeros(size, np.int64 if kind == "long" else np.float64)
    found = vectors.select("vector").mapInArrow(run, f"place long, x {kind}").groupBy("place").agg(F.sum("x").alias("x")).toArrow()
    out[found["place"].to_numpy()] = found["x"].to_numpy()
    return out


def _orthonormal(new: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Unit columns for what the new columns add to the basis."""
    for _ in range(2):  # once more, as the first pass leaves rounding errors
        new = new / np.maximum(np.linalg.norm(new, axis=0), 1e-300)
        new = new - basis @ (basis.T @ new)
        q, r = np.linalg.qr(new)
        new = q[:, np.abs(np.diag(r)) > 1e-10]
    return new


def minres(product: Callable[[np.ndarray], np.ndarray], wanted: np.ndarray, steps: int, drop: float) -> np.ndarray:
    """Columns x with product(x) near the wanted ones, all of them improved by each product.

    ``product`` is symmetric. Stops after some steps, or once every residual has fallen to the share ``drop``.
    """
    x, left = np.zeros_like(wanted), wanted.copy()
    goal = drop * np.linalg.norm(wanted, axis=0)
    new, its, ways = wanted, product(wanted), []
    for number in range(steps):
        for old, old_image in ways:
            share = (its * old_image).sum(axis=0) / np.maximum((old_image * old_image).sum(axis=0), 1e-300)
            new, its = new - share * old, its - share * old_image
        ways = [(new, its), *ways[:1]]
        way, image = new, its
        size = np.maximum((image * image).sum(axis=0), 1e-300)
        step = (left * image).sum(axis=0) / size
        x, left = x + step * way, left - step * image
        if number == steps - 1 or (np.linalg.norm(left, axis=0) <= goal).all():
            break
        new, its = image, product(image)
    return x


def leading_eigenpairs(product: Callable[[np.ndarray], np.ndarray], size: int, count: int, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric operator and their unit vectors, in falling order.

    ``product`` applies the operator to columns. Residuals end below ``PRECISION`` of ``scale``, or
    where rounding keeps them from falling any further.
    """
    count = min(count, size)
    width = min(size, GUARDED * count)  # pairs just beyond the wanted ones are improved too, which parts close ones
    basis = _orthonormal(np.random.default_rng(3).standard_normal((size, min(size, 2 * width))), np.zeros((size, 0)))
    images, before = product(basis), np.inf
    while True:
        values, turns = np.linalg.eigh((basis.T @ images + images.T @ basis) / 2)
        values, turns = values[::-1], turns[:, ::-1]
        ritz = basis @ turns[:, :width]
        residuals = images @ turns[:, :width] - ritz * values[:width]
        norms = np.linalg.norm(residuals, axis=0)
        worst = norms[:count].max()
        stuck = before / 2 < worst < 1e3 * PRECISION * scale
        if worst <= PRECISION * scale or stuck or basis.shape[1] == size:
            return values[:count], ritz[:, :count]
        before = worst
        if basis.shape[1] >= KEPT * width:
            basis, images = basis @ turns[:, : 2 * width], images @ turns[:, : 2 * width]
        open_pairs = norms > PRECISION * scale
        shifts = values[:width][open_pairs]

        def projected(columns: np.ndarray) -> np.ndarray:
            columns = columns - ritz @ (ritz.T @ columns)
            columns = product(columns) - columns * shifts
            return columns - ritz @ (ritz.T @ columns)

        new = _orthonormal(minres(projected, -residuals[:, open_pairs], INNER_STEPS, INNER_DROP), basis)
        if not new.shape[1]:
            return values[:count], ritz[:, :count]
        basis, images = np.hstack([basis, new]), np.hstack([images, product(new)])


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "vector", components: int = 4) -> DataFrame:
    """One row per vector and component: key, component, n, deviation, whitened, explained, identity_error.

    Vectors hold whole numbers. Mean and covariance are taken over the ``n`` different vectors, so
    copies don't count twice. ``whitened`` is the centred vector's part along the component, divided by
    its standard deviation; ``explained`` the component's share of all variance; ``deviation`` the
    squared distance from the mean, times n squared, exactly; ``identity_error`` how far the covariance
    of the whitened vectors is from the identity at most.

    Null vectors and those with null components take no part, nor do those of another length than most
    (of equally common lengths the longest counts). Components without variance are left out, so a
    single vector, equal vectors and an empty table give no rows. Repeated rows are kept.
    """
    spark = vectors.sparkSession
    folder = new_run_folder(spark, "whitening")
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).cast("array<long>").alias("vector"))
    rows = rows.where(F.col("vector").isNotNull() & ~F.exists("vector", lambda x: x.isNull()))
    out = "id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    common = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if common is None or not common.size:
        return spark.createDataFrame([], out).withColumnRenamed("id", key)
    size = common.size
    rows = rows.where(F.size("vector") == size)
    rows.select("vector").distinct().write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    n = distinct.count()
    sums = _sum(distinct, lambda x: x.sum(axis=0), size, "long")
    mean = sums / n

    def product(columns: np.ndarray) -> np.ndarray:
        def make(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return (centred.T @ (centred @ columns)).ravel()

        return _sum(distinct, make, columns.size).reshape(columns.shape) / n

    trace = _sum(distinct, lambda x: np.array([((x - mean) ** 2).sum()]), 1)[0] / n
    if not trace:
        return spark.createDataFrame([], out).withColumnRenamed("id", key)
    values, axes = leading_eigenpairs(product, size, components, trace)
    some = values > NO_VARIANCE * trace
    values, axes = values[some], axes[:, some] / np.sqrt(values[some])
    error = float(np.abs(axes.T @ product(axes) - np.eye(len(values))).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = _rows(batch.column("vector"))
                parts = pa.array(list((x - mean) @ axes), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array((x * x).sum(axis=1)), pa.array(x @ sums), parts], names=["id", "squares", "along", "parts"])

    # The sum of (n x - S)^2, from whole numbers that are exact at any size.
    whole = "decimal(38,0)"
    times, total = F.lit(n).cast(whole), F.lit(str(sum(int(s) ** 2 for s in sums))).cast(whole)
    deviation = (times * (times * F.col("squares").cast(whole) - F.lit(2).cast(whole) * F.col("along").cast(whole)) + total).cast(whole)
    shares = F.array(*[F.lit(float(v / trace)) for v in values])
    found = rows.mapInArrow(run, "id long, squares long, along long, parts array<double>").withColumn("deviation", deviation)
    found = found.select("id", "deviation", F.posexplode("parts").alias("place", "whitened"))
    return found.select(
        F.col("id").alias(key), (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.element_at(shares, F.col("place") + 1).alias("explained"), F.lit(error).alias("identity_error"),
    )
