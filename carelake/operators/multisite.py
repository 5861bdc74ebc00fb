"""Training across hospitals by averaging per-site models.

Each round every training hospital starts from the shared parameters and
takes full-batch gradient steps on its own rows; the new shared parameters
are the average of the hospitals' copies (McMahan et al., 2017). This gives
no privacy guarantee: it reproduces the averaged model on one cluster.

The training rows are saved once, packed by hospital. All local steps of a
round read only the hospital's own rows, so the task that holds them takes
the steps one after the other: a round is a single pass with no shuffle. A
hospital with very many rows is spread over many tasks instead, which sum its
gradient for each step. Only parameters and partial sums travel to and from
the driver.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.numeric import sigmoid
from carelake.operators.blocks import add_up, matrix, pack
from carelake.session import cut_lineage

#: Rows of a hospital that one task may hold.
SITE_ROWS = 200_000


def average_site_params(params: DataFrame, weighting: str = "uniform", batch_size: int = 32) -> DataFrame:
    """Element-wise mean of per-site parameters (site, n_rows, idx, value).

    'uniform' weights sites equally; 'batches' weights a site by
    ceil(n_rows / batch_size). NULL values are skipped.
    """
    if weighting == "uniform":
        w = F.lit(1.0)
    elif weighting == "batches":
        w = F.ceil(F.col("n_rows") / F.lit(float(batch_size))).cast("double")
    else:
        raise ValueError(weighting)
    vals = params.filter(F.col("value").isNotNull())
    return vals.groupBy("idx").agg((F.sum(w * F.col("value")) / F.sum(w)).alias("value")).select(
        F.lit(weighting).alias("weighting"), F.col("idx").cast("int"), "value")


def _dot(w: Column, x: Column) -> Column:
    return F.aggregate(F.zip_with(w, x, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)


def logistic_score(weights, x: str = "x") -> Column:
    """sigmoid(w . x) of an array column, with the parameters as literals."""
    return sigmoid(_dot(F.array(*[F.lit(float(v)) for v in weights]), F.col(x)))


def _site_gradients(weights: np.ndarray):
    """For a block of rows, the sum of (sigmoid(w_site . x) - y) x of each site (a row of ``weights``)."""
    def run(block: dict[str, np.ndarray]) -> np.ndarray:
        site, y = block["site"], block["y"]
        x = block["x"].reshape(len(y), -1)
        r = 1.0 / (1.0 + np.exp(-np.einsum("ij,ij->i", x, weights[site]))) - y
        # Only the sites from the block's first to its last: blocks hold few, but there can be many in all.
        low, high = site.min(), site.max() + 1
        sums = np.zeros(weights.shape)
        for j in range(x.shape[1]):
            sums[low:high, j] = np.bincount(site - low, r * x[:, j], high - low)
        return sums.ravel()
    return run


def _local_steps(shared: np.ndarray, sites: int, steps: int, lr: float):
    """For all rows of a site, its parameters after gradient steps from the ``shared`` ones, in the site's row of a table."""
    def run(block: dict[str, np.ndarray]) -> np.ndarray:
        y, own = block["y"], shared
        x = block["x"].reshape(len(y), -1)
        for _ in range(steps):
            own = own - lr * ((1.0 / (1.0 + np.exp(-(x @ own))) - y) @ x) / len(y)
        table = np.zeros((sites, len(shared)))
        table[block["site"][0]] = own
        return table.ravel()
    return run


def _pack_sites(rows: DataFrame, sites: np.ndarray) -> DataFrame:
    """One row for each site with its place in ``sites`` and its ``x`` and ``y`` as bytes, saved and kept in memory."""
    def run(table: pa.Table) -> pa.Table:
        x, y = matrix(table["x"].combine_chunks()), table["y"].to_numpy()
        site = np.searchsorted(sites, table["_site"][:1].to_numpy())
        return pa.table({c: pa.array([a.tobytes()], pa.binary()) for c, a in (("site", site), ("x", x), ("y", y))})

    return cut_lineage(rows.groupBy("_site").applyInArrow(run, "site binary, x binary, y binary")).cache()


def training_history(rows: DataFrame, params: np.ndarray) -> DataFrame:
    """``round, split, n, log_loss, accuracy`` of a logistic model with the parameters of each round (one a row).

    Tasks add up their rows for all rounds, so only sums are shuffled.
    """
    def run(batches):
        totals: dict[str, np.ndarray] = {}
        for b in batches:
            for split, part in b.groupby("split"):
                y = part["y"].to_numpy(float)[:, None]
                p = 1.0 / (1.0 + np.exp(-(np.stack(part["x"].to_numpy()) @ params.T)))
                q = np.clip(p, 1e-15, 1 - 1e-15)
                loss = -(y * np.log(q) + (1 - y) * np.log(1 - q))
                sums = np.stack([np.full(len(params), len(y)), loss.sum(0), ((p > 0.5) == y).sum(0)], 1)
                totals[split] = totals.get(split, 0) + sums
        for split, sums in totals.items():
            yield pd.DataFrame({"round": np.arange(len(params)), "split": split, "n": sums[:, 0].astype(int), "loss": sums[:, 1],
                                "hits": sums[:, 2]})

    sums = rows.select("split", "x", F.col("y").cast("double").alias("y")).mapInPandas(
        run, "round int, split string, n long, loss double, hits double")
    return sums.groupBy("round", "split").agg(F.sum("n").alias("n"), (F.sum("loss") / F.sum("n")).alias("log_loss"),
                                              (F.sum("hits") / F.sum("n")).alias("accuracy"))


def fit_site_averaged(train: DataFrame, rounds: int = 100, local_steps: int = 5, lr: float = 0.001,
                      site: str = "hospital_id", history: DataFrame | None = None, site_rows: int = SITE_ROWS):
    """Logistic model fitted by rounds of local steps and plain averaging.

    ``train`` has ``x`` (array<double>, intercept first), ``y`` and the site
    column. Returns (parameters after each round, history rows). When
    ``history`` (rows with ``x``, ``y`` and ``split``) is given, the loss and
    accuracy of the shared model on each split are recorded at the start of
    every round and after the last one. One pass after the training does that.
    Sites with more than ``site_rows`` rows are spread over many tasks.
    """
    d = len(train.select("x").first()[0])
    sizes = {int(r[0]): r[1] for r in train.groupBy(site).count().collect()}
    sites, counts = np.array(sorted(sizes)), np.array([[sizes[s]] for s in sorted(sizes)])
    rows = train.select(F.col(site).cast("int").alias("_site"), "x", F.col("y").cast("double").alias("y"))

    def arrays(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        return {"site": np.searchsorted(sites, batch.column("_site").to_numpy()), "x": matrix(batch.column("x")), "y": batch.column("y").to_numpy(zero_copy_only=False)}

    # Saved once (recoverable from the checkpoint if an executor is lost) and
    # kept in memory for the hundreds of passes that follow.
    kinds = {"site": np.int64, "x": np.float64, "y": np.float64}
    large = counts[:, 0] > site_rows
    is_large = F.col("_site").isin(sites[large].tolist())
    whole = None if large.all() else _pack_sites(rows.filter(~is_large), sites)
    parts = pack(rows.filter(is_large).repartitionByRange(F.col("_site"), F.xxhash64("x", "y")), arrays, list(kinds)) if large.any() else None
    w = np.zeros(d)
    per_round = []
    spark = train.sparkSession
    for rnd in range(1, rounds + 1):
        local = np.tile(w, (len(sites), 1))
        if parts is not None:
            for _ in range(local_steps):
                sums = add_up(parts, _site_gradients(local), kinds)
                local = local - lr * sums.reshape(local.shape) / counts
        if whole is not None:
            local[~large] = add_up(whole, _local_steps(w, len(sites), local_steps, lr), kinds).reshape(local.shape)[~large]
        w = np.mean(local, axis=0)
        per_round.append((rnd, w.copy()))
    for data in (whole, parts):
        if data is not None:
            data.unpersist()
    params = spark.createDataFrame([(r, j, float(v[j])) for r, v in per_round for j in range(d)],
                                   "round int, idx int, value double")
    every = np.stack([np.zeros(d), *(v for _, v in per_round)])
    return params, None if history is None else training_history(history, every)


def batches_weight(n_rows: int, batch_size: int = 32) -> int:
    return math.ceil(n_rows / batch_size)
