"""Place rows in a plane by distances along the data instead of through empty space.

A bounded sample of landmark rows is linked to its nearest neighbours. The shortest ways along
these links, shorter where rows are sparse, give distances that follow curved groups. Groups without a link between them
are laid out side by side. Every other row is placed by its distances to the landmarks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Landmarks that a row is linked to when it is placed.
_LINKS = 3


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(((a[:, None] - b[None]) ** 2).sum(2))


class LandmarkMap:
    """Plane fitted to different landmark rows, each linked to its ``links`` nearest."""

    def __init__(self, marks: np.ndarray, links: int = 16):
        n = len(marks)
        self.marks, self.reach, self.ways = marks, np.ones(n), np.where(np.eye(n, dtype=bool), 0.0, np.inf)
        if n > 1:
            apart = _distances(marks, marks)
            near = np.argsort(apart, 1, kind="stable")[:, 1:links + 1]
            self.reach = np.take_along_axis(apart, near[:, -1:], 1)[:, 0]
            a, b = np.repeat(np.arange(n), near.shape[1]), near.ravel()
            self.ways[a, b] = self.ways[b, a] = apart[a, b] / np.sqrt(self.reach[a] * self.reach[b])
            for i in range(n):
                np.minimum(self.ways, self.ways[:, i:i + 1] + self.ways[i], out=self.ways)
        self.group = np.isfinite(self.ways).argmax(1)
        self.axes, self.centre, self.offset = np.zeros((n, 2)), np.zeros(n), np.zeros((n, 2))
        groups, sizes = np.unique(self.group, return_counts=True)
        right = 0.0
        for group in groups[np.argsort(-sizes, kind="stable")]:
            own = np.flatnonzero(self.group == group)
            squares = self.ways[np.ix_(own, own)] ** 2
            centre = squares.mean(0)
            spread, vectors = np.linalg.eigh((centre + centre[:, None] - squares - squares.mean()) / 2)
            for axis in range(min(2, len(own))):
                if spread[-1 - axis] > 1e-9 * spread[-1] > 0:
                    self.axes[own, axis] = vectors[:, -1 - axis] / np.sqrt(spread[-1 - axis])
            self.centre[own] = centre
            x = (centre - squares) @ self.axes[own, 0] / 2
            self.offset[own, 0] = right - x.min()
            right += np.ptp(x) * 1.1 + 1

    def place(self, rows: np.ndarray) -> np.ndarray:
        """Coordinates of each row; equal rows get equal ones."""
        apart = _distances(rows, self.marks)
        near = np.argsort(apart, 1, kind="stable")[:, :_LINKS]
        ways = np.min([np.take_along_axis(apart, i[:, None], 1) / self.reach[i][:, None] + self.ways[i] for i in near.T], axis=0)
        same = self.group == self.group[near[:, :1]]
        squares = np.where(same, np.where(same, ways, 0) ** 2 - self.centre, 0)
        return self.offset[near[:, 0]] - squares @ self.axes / 2


def project_curved(df: DataFrame, features: list[str], key: str = "corr_id", landmarks: int = 1000) -> DataFrame:
    """``key, x, y`` of every row, such that rows near each other by ``features`` stay near, in curved groups too.

    The plane is fitted to ``landmarks`` different rows, the same in every run; all rows are then placed in one pass.
    Features must not be NULL.
    """
    rows = df.select(key, F.array(*[F.col(c).cast("double") for c in features]).alias("at"))
    chosen = rows.select("at").distinct().orderBy(F.xxhash64("at"), "at").limit(landmarks).collect()
    shared = df.sparkSession.sparkContext.broadcast(LandmarkMap(np.array([r["at"] for r in chosen], float).reshape(-1, len(features))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                x, y = shared.value.place(part.column("at").flatten().to_numpy().reshape(part.num_rows, -1)).T
                yield pa.RecordBatch.from_arrays([part.column(key), pa.array(x), pa.array(y)], [key, "x", "y"])

    return rows.mapInArrow(run, f"{key} {dict(rows.dtypes)[key]}, x double, y double")
