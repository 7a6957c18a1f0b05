"""Group vectors around centroids, in whole numbers, so that every run gives the same groups.

The centroids of a round form a vantage-point tree: each branch takes one
centroid and splits the others by their distance to it. A search opens the
most promising branch first and leaves out those that can't hold a centroid
as near as the nearest one found. The tree has as many entries as there are
centroids and is sent to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.llm import vectors

#: A branch stays open if it can hold a centroid at the distance of the nearest
#: one; this margin covers the rounding of roots.
MARGIN = 1e-5


class Child(NamedTuple):
    nearest: float  # least and greatest distance of its centroids to the vantage point
    farthest: float
    node: int


class Node(NamedTuple):
    members: np.ndarray  # numbers of the centroids to compare with, ascending
    children: list[Child]


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centroids[None, :, :]) ** 2).sum(axis=2)


class VantageTree:
    """Finds the nearest centroid; of equally near ones that with the smallest number."""

    def __init__(self, centroids: np.ndarray, leaf_size: int = 4):
        self.centroids, self.nodes = centroids, []
        self._grow(np.arange(len(centroids)), leaf_size)

    def _grow(self, members: np.ndarray, leaf_size: int) -> int:
        at = len(self.nodes)
        self.nodes.append(Node(members, []))
        if len(members) > leaf_size:
            vantage, others = members[:1], members[1:]
            distance = np.sqrt(squared_distances(self.centroids[vantage], self.centroids[others])[0])
            order = np.argsort(distance, kind="stable")
            halves = np.array_split(order, 2)
            children = [Child(distance[half[0]], distance[half[-1]], self._grow(np.sort(others[half]), leaf_size)) for half in halves]
            self.nodes[at] = Node(vantage, children)
        return at

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of the nearest centroid of each point and the squared distance to it.

        Every point follows its own path. Points that open the same node in
        the same step are compared with it together.
        """
        best = np.full(len(points), np.iinfo(np.int64).max)
        number = np.full(len(points), len(self.centroids))
        bound = np.full((len(points), len(self.nodes)), np.inf)  # least possible distance in each node that can be opened
        bound[:, 0] = 0
        searching = np.arange(len(points))
        while True:
            node = bound[searching].argmin(axis=1)
            open_ = bound[searching, node] <= np.sqrt(best[searching]) + MARGIN
            searching, node = searching[open_], node[open_]
            if not len(searching):
                return number, best
            for n in np.unique(node).tolist():
                rows = searching[node == n]
                members, children = self.nodes[n]
                distance = squared_distances(points[rows], self.centroids[members])
                first = distance.argmin(axis=1)
                least, name = distance[np.arange(len(rows)), first], members[first]
                better = (least < best[rows]) | (least == best[rows]) & (name < number[rows])
                best[rows[better]], number[rows[better]] = least[better], name[better]
                here, away = bound[rows, n], np.sqrt(distance[:, 0])
                bound[rows, n] = np.inf
                for child in children:
                    bound[rows, child.node] = np.maximum(here, np.maximum(away - child.farthest, child.nearest - away))


def usable(df: DataFrame, column: str, size: int) -> DataFrame:
    """The rows whose vectors have `size` finite entries."""
    return df.where((F.size(column) == size) & vectors.finite(F.col(column)))


def first_centroids(df: DataFrame, column: str, key: str, count: int, salt: int, scale: int) -> np.ndarray:
    """The vectors of the `count` rows with the smallest hashes of `salt` and `key`; fewer if there are fewer rows."""
    drawn = F.sha2(F.concat(F.lit(f"{salt}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    chosen = df.select(drawn.alias("drawn"), F.col(column).cast("array<double>").alias("vector")).orderBy("drawn", "vector").limit(count)
    rows = [row.vector for row in chosen.collect()]
    return np.floor(scale * np.array(rows, ndmin=2)).astype(np.int64)[: len(rows)]


def move_centroids(df: DataFrame, column: str, centroids: np.ndarray, scale: int) -> np.ndarray:
    """Replace each centroid by the mean of the vectors nearest to it, rounded down; one without vectors stays."""
    tree = df.sparkSession.sparkContext.broadcast(VantageTree(centroids))
    count, size = centroids.shape

    def add(batch: pa.RecordBatch) -> np.ndarray:
        points = vectors.matrix_of(batch.column(0), scale)
        sums = np.zeros((count, size + 1), np.int64)
        if len(points):
            number, _ = tree.value.nearest(points)
            order = np.argsort(number, kind="stable")
            present, starts = np.unique(number[order], return_index=True)
            sums[present] = np.add.reduceat(np.column_stack([points, np.ones(len(points), np.int64)])[order], starts)
        return sums

    sums = vectors.total(df.select(column), (count, size + 1), add)
    tree.unpersist()
    return np.array([[int(s) // int(row[-1]) for s in row[:-1]] if row[-1] else old.tolist() for row, old in zip(sums, centroids)], np.int64)


def fit_centroids(df: DataFrame, column: str, key: str, count: int, rounds: int, salt: int = 0, scale: int = 256) -> np.ndarray:
    """Centroids of all vectors after `rounds` rounds; `df` has usable vectors only. Without rows there are none."""
    centroids = first_centroids(df, column, key, count, salt, scale)
    for _ in range(rounds if len(centroids) else 0):
        centroids = move_centroids(df, column, centroids, scale)
    return centroids


def add_clusters(df: DataFrame, column: str, centroids: np.ndarray, scale: int = 256) -> DataFrame:
    """Append `cluster`, the number of the nearest centroid, and `distance`, squared; columns of these names are replaced.

    `df` has usable vectors only. Repeated rows are kept.
    """
    if not len(centroids):
        return df.limit(0).withColumns({"cluster": F.lit(0), "distance": F.lit(0).cast("long")})
    kept = [c for c in df.columns if c.lower() not in ("cluster", "distance")]
    source = df.select(*(F.col(f"`{c}`") for c in kept), F.col(column).alias("__vector"))
    schema = T.StructType([*source.schema.fields[:-1], T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.LongType())])
    tree = df.sparkSession.sparkContext.broadcast(VantageTree(centroids))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *others, column = batch.columns
            number, distance = tree.value.nearest(vectors.matrix_of(column, scale)) if len(column) else ([], [])
            yield pa.RecordBatch.from_arrays([*others, pa.array(number, pa.int32()), pa.array(distance, pa.int64())], names=schema.names)

    return source.mapInArrow(run, schema)
