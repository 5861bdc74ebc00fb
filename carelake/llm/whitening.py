"""Whitening of embeddings: leading eigenvectors of their covariance by a block Jacobi-Davidson method.

The covariance itself is never built. Every step multiplies it with a few vectors in one pass over
the centred rows, and only sums of the size of these vectors leave the tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.session import cut_lineage

#: Values of the fit list that a task multiplies, about.
TASK_VALUES = 4_000_000
#: Entries are counted in steps of 1 / STEPS from -ORIGIN / STEPS on.
STEPS, ORIGIN = 64, 1_000_000
Product = Callable[[np.ndarray], np.ndarray]


def orthonormal(new: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Orthonormal basis of what the columns of ``new`` add to the orthonormal ``known``."""
    for _ in range(2):  # the second time removes what rounding has left
        new = new - known @ (known.T @ new)
        left, size, _ = np.linalg.svd(new / np.maximum(np.linalg.norm(new, axis=0), 1e-300), full_matrices=False)
        new = left[:, size > 1e-10]
    return new


def solve_corrections(multiply: Product, shifts: np.ndarray, residuals: np.ndarray, fixed: np.ndarray, steps: int) -> np.ndarray:
    """Directions t, each orthogonal to ``fixed``, with nearly (A - shift) t = -residual in that space.

    MINRES: of all vectors in the Krylov space of a residual it takes the one that leaves least.
    All equations advance together, so a step is one product.
    """
    def project(x: np.ndarray) -> np.ndarray:
        return x - fixed @ (fixed.T @ x)

    start = project(-residuals)
    norm = np.linalg.norm(start, axis=0)
    basis = [start / np.maximum(norm, 1e-300)]
    images = []
    for _ in range(steps):
        image = project(multiply(basis[-1]) - basis[-1] * shifts)
        images.append(image)
        rest = image
        for _ in range(2):
            for known in basis:
                rest = rest - known * (known * rest).sum(0)
        size = np.linalg.norm(rest, axis=0)
        basis.append(np.where(size > 1e-12 * np.abs(shifts).max(initial=0), rest / np.maximum(size, 1e-300), 0))
    krylov, reached = np.stack(basis[:-1], 2), np.stack(images, 2)
    return np.stack([krylov[:, j] @ np.linalg.lstsq(reached[:, j], start[:, j], rcond=1e-12)[0] for j in range(len(norm))], 1)


def leading_eigenvectors(multiply: Product, size: int, count: int, inner_steps: int = 6, most_rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Largest eigenvalues, falling, and unit eigenvectors of a symmetric matrix known by its products only.

    Eigenpairs are locked when their residual is down to rounding errors, or no longer falls. The search space is
    cut back to its best vectors when it holds four times ``count``.
    """
    count = min(count, size)
    rng = np.random.default_rng(1)
    space = orthonormal(rng.standard_normal((size, min(size, count + 8))), np.zeros((size, 0)))
    image = multiply(space)
    locked, locked_values = np.zeros((size, 0)), np.zeros(0)
    lowest, stalled = np.inf, 0
    for _ in range(most_rounds):
        inner = space.T @ image
        values, mix = np.linalg.eigh((inner + inner.T) / 2)
        values, mix = values[::-1], mix[:, ::-1]
        space, image = space @ mix, image @ mix
        wanted = min(count - locked.shape[1], len(values))
        residual = image[:, :wanted] - space[:, :wanted] * values[:wanted]
        error = np.linalg.norm(residual - locked @ (locked.T @ residual), axis=0)
        top = max(values.max(initial=0), locked_values.max(initial=0), 1e-300)
        stalled = stalled + 1 if error.max() > lowest / 2 else 0
        lowest = min(lowest, error.max())
        complete = locked.shape[1] + space.shape[1] == size
        good = error <= 8 * np.finfo(float).eps * np.sqrt(size) * top
        # Only the first ones in order: a later one may still turn out to be smaller than one not found yet.
        n = wanted if complete or stalled >= 5 and error.max() < 1e-9 * top else int(np.argmin(np.append(good, False)))
        if n:
            locked, locked_values = np.c_[locked, space[:, :n]], np.append(locked_values, values[:n])
            space, image, residual, values = space[:, n:], image[:, n:], residual[:, n:wanted], values[n:]
            wanted, lowest = wanted - n, np.inf
        if locked.shape[1] >= count:
            break
        if space.shape[1] + wanted > max(4 * count, count + 8):
            space, image = space[:, :2 * count], image[:, :2 * count]
        fixed = np.c_[locked, space[:, :wanted]]
        steps = min(inner_steps, size - fixed.shape[1])
        found = solve_corrections(multiply, values[:wanted], residual, fixed, steps) if steps > 0 else np.zeros((size, 0))
        known = np.c_[locked, space]
        new = orthonormal(np.c_[found, rng.standard_normal((size, 1))], known)[:, :size - known.shape[1]]
        space, image = np.c_[space, new], np.c_[image, multiply(new)]
    order = np.argsort(-locked_values, kind="stable")
    return locked_values[order], locked[:, order]


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def centred_product(fit: DataFrame, sums: np.ndarray, n: int, tasks: int) -> Product:
    """Product of the covariance (divisor n) of the rows of ``fit`` (``x``: array of whole numbers) with given vectors.

    The tasks return their sums row by row. Those of more than 64 ``tasks`` are added up before they reach the driver.
    """
    size, mean = len(sums), sums / n

    def multiply(vectors: np.ndarray) -> np.ndarray:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(vectors.shape)
            for batch in batches:
                centred = _matrix(batch.column("x"), size) - mean
                total += centred.T @ (centred @ vectors)
            yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), *map(pa.array, np.ascontiguousarray(total.T))],
                                             ["row", *(f"c{j}" for j in range(total.shape[1]))])

        names = [f"c{j}" for j in range(vectors.shape[1])]
        parts = fit.mapInArrow(run, "row int, " + ", ".join(f"{c} double" for c in names))
        if tasks > 64:
            parts = parts.groupBy("row").agg(*[F.sum(c).alias(c) for c in names])
        return parts.toPandas().groupby("row").sum().sort_index().to_numpy() / n

    return multiply


def whiten(embeddings: DataFrame, components: int = 16) -> DataFrame:
    """Whitened coordinates of every usable embedding (``vec_id, embedding``), one row for each component.

    Rows are left out if their vector is NULL or empty, holds NULL, NaN, infinite or huge entries (beyond 2**31), or hasn't the commonest
    length. Each entry c becomes x = floor(64 c) + 1000000. Mean and covariance are those of the distinct
    x-vectors, so copies don't count. Repeated rows are returned each. Components without any variance are left out.

    Returns ``vec_id, component, n, deviation, whitened, explained, identity_error``: ``deviation`` is the exact sum of (n x - S)^2 over
    the dimensions (NULL beyond 64 bits), S being the sums; ``explained`` is the component's share of all variance;
    ``identity_error`` is the largest difference between the covariance of all whitened coordinates and the identity.
    """
    spark = embeddings.sparkSession
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    entries = F.transform("embedding", lambda c: c.cast("double"))
    usable = embeddings.select("vec_id", entries.alias("c")).filter(
        "size(c) > 0 and forall(c, x -> x is not null and not isnan(x) and abs(x) < 2147483648)")
    sizes = usable.groupBy(F.size("c").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if sizes is None:
        return spark.createDataFrame([], schema)
    size = sizes["size"]
    # Counted from the origin: centring takes it off again, and small numbers keep sums exact for longer.
    vectors = usable.filter(F.size("c") == size).select("vec_id", F.transform("c", lambda c: F.floor(c * STEPS).cast("long")).alias("x"))
    distinct = cut_lineage(vectors.select("x").distinct())
    n = distinct.count()
    tasks = max(spark.sparkContext.defaultParallelism, n * size // TASK_VALUES)
    fit = distinct.coalesce(tasks)
    by_entry = fit.select(F.posexplode("x").alias("i", "x")).groupBy("i").agg(F.sum("x").alias("sum"), F.var_pop("x").alias("spread")).orderBy("i").collect()
    sums, spread = np.array([r["sum"] for r in by_entry]), sum(r["spread"] for r in by_entry)
    multiply = centred_product(fit, sums, n, tasks)
    values, vectors_found = leading_eigenvectors(multiply, size, components)
    real = values > 1e-12 * max(spread, 1e-300)
    values, scaled = values[real], vectors_found[:, real] / np.sqrt(values[real])
    if not len(values):
        return spark.createDataFrame([], schema)
    error = float(np.abs(scaled.T @ multiply(scaled) - np.eye(len(values))).max())
    explained, mean = values / spread, sums / n

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for batch in batches:
            x = _matrix(batch.column("x"), size)
            fits = ((n * x.astype(float) - sums) ** 2).sum(1) < 2.0 ** 63 * (1 - 1e-12)
            deviation = ((n * x - sums) ** 2).sum(1)
            rows = batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(np.repeat(np.arange(rows), k))),
                 pa.array(np.tile(np.arange(1, k + 1), rows), pa.int32()), pa.array(np.full(rows * k, n)),
                 pa.array(np.repeat(deviation, k), mask=np.repeat(~fits, k)), pa.array(((x - mean) @ scaled).ravel()),
                 pa.array(np.tile(explained, rows)), pa.array(np.full(rows * k, error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.select(F.col("vec_id").cast("long"), "x").mapInArrow(run, schema)
