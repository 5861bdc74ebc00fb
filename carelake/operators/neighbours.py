"""Nearest training rows of each query row.

The feature space is divided into cells of about equally many training rows, by median splits of
every feature in turn of its spread. A query looks into its own cell first. The distances found
there tell which other cells can hold a nearer row, and only those are searched.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.session import cut_lineage


#: Bytes of blocks that a task compares at once.
BATCH_BYTES = 4_000_000


@dataclass
class SplitTree:
    """Splits ``x[feature] <= threshold``; ``below`` and ``above`` are the next nodes, and a cell has feature -1."""

    feature: np.ndarray
    threshold: np.ndarray
    below: np.ndarray
    above: np.ndarray

    def cells(self, x: np.ndarray) -> np.ndarray:
        at = np.zeros(len(x), np.int64)
        while len(rows := np.flatnonzero(self.feature[at] >= 0)):
            node = at[rows]
            low = x[rows, self.feature[node]] <= self.threshold[node]
            at[rows] = np.where(low, self.below[node], self.above[node])
        return at


def split_space(x: np.ndarray, cell_rows: int) -> SplitTree:
    """Halve the rows along their widest feature until cells hold ``cell_rows`` at most or equal rows only."""
    nodes: list[list[float]] = [[-1, 0.0, 0, 0]]
    open_ = [(0, x)]
    while open_:
        node, rows = open_.pop()
        spread = np.ptp(rows, axis=0)
        f = int(spread.argmax())
        if len(rows) <= cell_rows or not spread[f] > 0:
            continue
        values = rows[:, f]
        threshold = np.partition(values, len(values) // 2)[len(values) // 2]
        if threshold == values.max():
            threshold = values[values < threshold].max()
        low = values <= threshold
        nodes[node] = [f, threshold, len(nodes), len(nodes) + 1]
        open_ += [(len(nodes), rows[low]), (len(nodes) + 1, rows[~low])]
        nodes += [[-1, 0.0, 0, 0], [-1, 0.0, 0, 0]]
    feature, threshold, below, above = map(np.array, zip(*nodes, strict=True))
    return SplitTree(feature.astype(np.int64), threshold.astype(float), below.astype(np.int64), above.astype(np.int64))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _with_cell(df: DataFrame, tree: SplitTree, vector: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield batch.append_column("cell", pa.array(tree.cells(_matrix(batch.column(vector)))))

    return df.mapInArrow(run, ", ".join(f"{n} {t}" for n, t in df.dtypes) + ", cell long")


def in_blocks(rows: DataFrame, key: str, vector: str, name: str, most: int = 1000) -> DataFrame:
    """``cell`` and an array ``name`` of (id, x) with about ``most`` of its rows; a cell with more has several."""
    sizes = rows.groupBy("cell").agg(F.ceil(F.count("*") / most).alias("_blocks"))
    return (rows.join(sizes, "cell").groupBy("cell", F.pmod(F.xxhash64(key, vector), "_blocks").alias("_block"))
            .agg(F.collect_list(F.struct(F.col(key).alias("id"), F.col(vector).alias("x"))).alias(name)).drop("_block"))


def nearest_pairs(x: np.ndarray, y: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each row of ``x`` the ``k`` nearest of ``y``, the first of equally near ones: both places and the distance."""
    rows, found = [], []
    for first in range(0, len(x), 1000):
        part = x[first:first + 1000]
        distance = np.zeros((len(part), len(y)))
        for i in range(x.shape[1]):
            distance += (part[:, i, None] - y[None, :, i]) ** 2
        distance = np.sqrt(distance)
        every = np.arange(len(part))
        for _ in range(min(k, len(y))):
            place = distance.argmin(1)
            rows.append(every + first)
            found.append((place, distance[every, place]))
            distance[every, place] = np.inf
    place, distance = map(np.concatenate, zip(*found, strict=True))
    return np.concatenate(rows), place, distance


def nearest_neighbours(train: DataFrame, queries: DataFrame, features: list[str], k: int = 5, exact: bool = True,
                       key: str = "corr_id", sample_rows: int = 200_000, most_cells: int = 4096) -> DataFrame:
    """k nearest training rows of each query row by Euclidean distance, ties by lower id.

    Returns (query id, rank, neighbour id, distance). Without ``exact`` a query visits only the cells
    that begin within half the distance of its k-th row so far, which misses few neighbours. Cells are
    fitted on a sample of about ``sample_rows`` training rows; that decides the speed, not the result.
    """
    # Blocks are large rows, and by default a task would get ten thousand at once.
    train.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    vec = F.array(*[F.col(c).cast("double") for c in features])
    t = cut_lineage(train.select(F.col(key).alias("_tid"), vec.alias("_tv")))
    n = t.count()
    sample = t if n <= sample_rows else t.sample(sample_rows / n, seed=42)
    points = np.array([r[0] for r in sample.select("_tv").collect()], float).reshape(-1, len(features))
    tree = split_space(points, max(32, 2 * len(points) // most_cells)) if len(points) else split_space(np.zeros((1, len(features))), 1)
    t = cut_lineage(_with_cell(t, tree, "_tv"))
    q = cut_lineage(_with_cell(queries.select(F.col(key).alias("_qid"), vec.alias("_qv")), tree, "_qv"))
    edges = t.groupBy("cell").agg(*[f(F.col("_tv")[i]) for f in (F.min, F.max) for i in range(len(features))]).collect()
    names = np.array([r[0] for r in edges], np.int64)
    low, high = np.array([r[1:] for r in edges], float).reshape(len(edges), 2, len(features)).transpose(1, 0, 2)

    def nearest(pairs: DataFrame) -> DataFrame:
        w = Window.partitionBy("_qid").orderBy("distance", "_tid")
        return pairs.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)

    kinds = dict(q.dtypes)["_qid"], dict(t.dtypes)["_tid"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                asking, there = (batch.column(c)[i].values for c in ("_asking", "_there"))
                ids = there.field("id").take(order := pc.sort_indices(there.field("id")))
                row, place, distance = nearest_pairs(_matrix(asking.field("x")), _matrix(there.field("x").take(order)), k)
                yield pa.RecordBatch.from_arrays([asking.field("id").take(pa.array(row)), ids.take(pa.array(place)), pa.array(distance)],
                                                 ["_qid", "_tid", "distance"])

    trained = cut_lineage(in_blocks(t, "_tid", "_tv", "_there"))

    def distances(asked: DataFrame) -> DataFrame:
        """The nearest rows of each block for every query that asks its cell."""
        pairs = in_blocks(asked, "_qid", "_qv", "_asking").join(trained, "cell").select("_asking", "_there")
        return pairs.mapInArrow(compare, f"_qid {kinds[0]}, _tid {kinds[1]}, distance double")

    def near_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 64):
                part = batch.slice(first, 64)
                x, reach = _matrix(part.column("_qv"))[:, None], part.column("reach").to_numpy()[:, None]
                gap = np.maximum(low - x, 0) + np.maximum(x - high, 0)
                hit = np.sqrt((gap * gap).sum(2)) <= reach * (1 + 1e-9)
                row, cell = np.nonzero(hit & (names != part.column("cell").to_numpy()[:, None]))
                yield pa.RecordBatch.from_arrays([part.column("_qid").take(pa.array(row)), part.column("_qv").take(pa.array(row)),
                                                  pa.array(names[cell])], ["_qid", "_qv", "cell"])

    own = cut_lineage(nearest(distances(q)).drop("rank"))
    found = own.groupBy("_qid").agg(F.count("*").alias("found"), F.max("distance").alias("farthest"))
    reach = F.when(F.col("found") >= k, F.col("farthest") * (1.0 if exact else 0.5)).otherwise(float("inf"))
    asked = q.join(found, "_qid", "left").select("_qid", "_qv", "cell", reach.alias("reach"))
    others = asked.mapInArrow(near_cells, f"_qid {dict(q.dtypes)['_qid']}, _qv array<double>, cell long")
    return nearest(own.union(distances(others))).select(
        F.col("_qid").alias(key), F.col("rank").cast("int"), F.col("_tid").alias("neighbour_id"), "distance")


def weighted_vote(neighbours: DataFrame, labels: DataFrame, key: str = "corr_id") -> DataFrame:
    """Share of the neighbours' votes for class 1, each weighted by 1 / distance.

    ``neighbours`` comes from :func:`nearest_neighbours`, ``labels`` has ``neighbour_id`` and ``label`` (0 or 1).
    Neighbours at distance 0 outvote all others and count alike. Returns ``key`` and ``score``.
    """
    votes = neighbours.join(labels, "neighbour_id").groupBy(key).agg(F.collect_list(F.struct("distance", "label")).alias("votes"))
    nearest = F.array_min(F.col("votes.distance"))

    def weight(v: Column) -> Column:
        # Relative to the nearest, so that tiny distances don't overflow.
        return F.when(v["distance"] == 0, 1.0).otherwise(nearest / v["distance"])

    def total(of: Callable[[Column], Column]) -> Column:
        return F.aggregate("votes", F.lit(0.0), lambda s, v: s + of(v))

    return votes.select(key, (total(lambda v: weight(v) * v["label"]) / total(weight)).alias("score"))
