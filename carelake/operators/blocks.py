"""Rows packed for methods that read them hundreds of times.

A block holds the numbers of a batch of rows as bytes, so a pass over it costs only the arithmetic.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row

from carelake.session import cut_lineage


def matrix(column: pa.Array) -> np.ndarray:
    """Array column with equally long arrays, as one row each."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def spread(rows: DataFrame, least: int = 10_000) -> DataFrame:
    """Saved rows in as many partitions as there are cores, with ``least`` rows in each.

    Partitions are joined by their size in bytes, which says little about how long a model works on them.
    """
    parts = min(rows.sparkSession.sparkContext.defaultParallelism, rows.count() // least)
    return cut_lineage(rows.repartition(parts)) if parts > rows.rdd.getNumPartitions() else rows


def pack(rows: DataFrame, arrays: Callable[[pa.RecordBatch], dict[str, np.ndarray]], names: list[str]) -> DataFrame:
    """One row for each batch of ``rows`` with its ``arrays`` as bytes and its number of rows ``n``, saved and kept in memory."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = arrays(batch)
                yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), *(pa.array([found[c].tobytes()], pa.binary()) for c in names)],
                                                 ["n", *names])

    return cut_lineage(rows.mapInArrow(run, ", ".join(["n long", *(f"{c} binary" for c in names)]))).cache()


def add_up(blocks: DataFrame, contribute: Callable[[dict[str, np.ndarray]], np.ndarray], kinds: dict[str, type]) -> np.ndarray:
    """Sum of ``contribute(arrays of a block)`` over all blocks; each task sends one sum.

    Reads the blocks as an RDD, which is planned once for all passes: planning takes longer than a pass over packed rows.
    """

    def run(rows: Iterator[Row]) -> Iterator[np.ndarray]:
        total = None
        for row in rows:
            found = contribute({c: np.frombuffer(row[c], kind) for c, kind in kinds.items()})
            total = found if total is None else total + found
        if total is not None:
            yield total.astype(float)

    return sum(blocks.rdd.mapPartitions(run).collect())
