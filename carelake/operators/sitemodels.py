"""Logistic models of many hospitals, fitted together.

Every hospital has parameters of its own, but all of them advance in the same pass over the rows: tasks add up what
their rows contribute to each hospital's next step, and only these sums travel. So the number of passes doesn't depend on the
number of hospitals, and a large hospital is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.numeric import sigmoid
from carelake.session import cut_lineage

#: Tasks whose sums go to the driver directly; those of more are added up before.
DIRECT_TASKS = 256


def training_rows(examples: DataFrame, site: Column) -> DataFrame:
    """``site`` (text), ``x`` with a 1 in front of the ``features``, and ``y``, saved once with the rows of a hospital side by side."""
    rows = examples.select(site.cast("string").alias("site"), F.concat(F.array(F.lit(1.0)), "features").alias("x"), F.col("label").cast("double").alias("y"))
    return cut_lineage(rows.repartitionByRange("site", F.xxhash64("x", "y"))).cache()


def sum_by_site(rows: DataFrame, parameters: dict[str, np.ndarray], contribute: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]) -> dict[str, np.ndarray]:
    """For each hospital with parameters the sum of ``contribute(x, y, parameters)`` over its rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            x = batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            y, sites = batch.column("y").to_numpy(), batch.column("site").dictionary_encode()
            which = sites.indices.to_numpy(zero_copy_only=False)
            for i, site in enumerate(sites.dictionary.to_pylist()):
                if site in parameters:
                    own = which == i
                    sums[site] = sums.get(site, 0) + contribute(x[own], y[own], parameters[site])
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()), pa.array([s.tolist() for s in sums.values()], pa.list_(pa.float64()))], ["site", "sums"])

    def add(table: pa.Table) -> pa.Table:
        return pa.table({"site": table["site"][:1], "sums": pa.array([np.sum(table["sums"].to_pylist(), axis=0).tolist()], pa.list_(pa.float64()))})

    schema = "site string, sums array<double>"
    parts = rows.mapInArrow(run, schema)
    if rows.rdd.getNumPartitions() > DIRECT_TASKS:
        parts = parts.groupBy("site").applyInArrow(add, schema)
    found: dict[str, np.ndarray] = {}
    for r in parts.collect():
        found[r["site"]] = found.get(r["site"], 0) + np.array(r["sums"])
    return found


def _probability(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ w, -700, 700)))


def _newton_sums(x: np.ndarray, y: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Loss, its gradient and its second derivatives in one row of numbers."""
    p, z = _probability(x, w), x @ w
    return np.concatenate([[(np.logaddexp(0, z) - y * z).sum()], x.T @ (p - y), ((x.T * (p * (1 - p))) @ x).ravel()])


def fit_sites(rows: DataFrame, most_passes: int = 100) -> dict[str, np.ndarray]:
    """Parameters (intercept first) of each hospital whose rows have both labels.

    They minimise half the sum of squared weights plus the log loss summed over the hospital's rows. All hospitals take Newton
    steps together; one whose step has gone too far takes half of it in the next pass.
    """
    d = len((rows.select("x").first() or [[]])[0])
    sites = [r["site"] for r in rows.groupBy("site").agg(F.min("y").alias("low"), F.max("y").alias("high")).filter("low < high").collect()]
    penalty = np.append(0.0, np.ones(max(d - 1, 0)))
    now = {s: np.zeros(d) for s in sites}
    best: dict[str, tuple[float, np.ndarray]] = {}
    done: dict[str, np.ndarray] = {}
    for _ in range(most_passes):
        if not now:
            break
        for site, sums in sum_by_site(rows, now, _newton_sums).items():
            w = now[site]
            loss = sums[0] + (penalty * w * w).sum() / 2
            if site in best and loss > best[site][0] + 1e-9 * abs(loss):
                now[site] = (w + best[site][1]) / 2
                continue
            gradient = sums[1:d + 1] + penalty * w
            step = np.linalg.solve(sums[d + 1:].reshape(d, d) + np.diag(penalty + 1e-10), gradient)
            best[site], now[site] = (loss, w), w - step
            if gradient @ step < 1e-14 * max(loss, 1):
                done[site] = now.pop(site)
    return done | now


def fit_averaged(rows: DataFrame, rates: list[float], rounds: int = 100, local_steps: int = 5) -> np.ndarray:
    """Parameters of the model that hospitals share, one column for each step size.

    In every round each hospital takes ``local_steps`` gradient steps from the shared parameters on its own rows; their plain mean is
    shared next. All step sizes advance in the same passes.
    """
    d = len((rows.select("x").first() or [[]])[0])
    sizes = {r["site"]: r["count"] for r in rows.groupBy("site").count().collect()}

    def gradient(x: np.ndarray, y: np.ndarray, w: np.ndarray) -> np.ndarray:
        return (x.T @ (_probability(x, w) - y[:, None])).ravel()

    shared = np.zeros((d, len(rates)))
    for _ in range(rounds if sizes else 0):
        local = dict.fromkeys(sizes, shared)
        for _ in range(local_steps):
            sums = sum_by_site(rows, local, gradient)
            local = {s: w - np.array(rates) * sums[s].reshape(d, -1) / sizes[s] for s, w in local.items()}
        shared = np.mean(list(local.values()), axis=0)
    return shared


def site_scores(examples: DataFrame, models: dict[str | None, np.ndarray], site: str = "site") -> DataFrame:
    """``examples`` with the ``score`` of their own hospital's model, or of the only one, named None; rows without a model are left out."""
    dot = lambda w: F.aggregate(F.zip_with(w, F.concat(F.array(F.lit(1.0)), "features"), lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x)
    if None in models:
        return examples.withColumn("score", sigmoid(dot(F.array(*[F.lit(float(v)) for v in models[None]]))))
    # One row for each hospital.
    table = examples.sparkSession.createDataFrame([(s, w.tolist()) for s, w in models.items()], f"{site} string, weights array<double>")
    return examples.join(F.broadcast(table), site).withColumn("score", sigmoid(dot(F.col("weights")))).drop("weights")
