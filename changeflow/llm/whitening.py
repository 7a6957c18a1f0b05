"""Turn vectors so that their components are uncorrelated and equally spread.

Sums and products of all vectors are exact whole numbers, added up by Spark.
The eigenvectors of their covariance are first found in 32-bit floats and then
corrected by matrix products in a higher precision; each step squares the
remaining error. Where eigenvalues lie too close together for that, the
vectors that belong to them are told apart by a small problem of their own.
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

MAX_STEPS = 30


def refined_eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, greatest first, and their unit eigenvectors as columns.

    `matrix` is given in extended precision (`numpy.longdouble`), in which all
    corrections are made. Equal eigenvalues get any orthogonal vectors of
    their common space.
    """
    size = len(matrix)
    scale = np.abs(matrix).max() or 1
    matrix = matrix / scale
    turned = np.linalg.eigh(matrix.astype(np.float32))[1].astype(np.longdouble)
    solved = False
    for _ in range(MAX_STEPS):
        missing = np.eye(size, dtype=np.longdouble) - turned.T @ turned
        seen = turned.T @ matrix @ turned
        values = np.diag(seen) / (1 - np.diag(missing))
        off = seen - np.diag(values)
        doubt = 2 * (np.sqrt((off**2).sum()) + np.sqrt((matrix**2).sum() * (missing**2).sum()))
        gap = values[None, :] - values[:, None]
        close = np.abs(gap) <= doubt
        change = np.where(close, missing / 2, (seen + values * missing) / np.where(close, 1, gap))
        turned = turned + turned @ change
        if np.abs(change).max() < 1e-17 and (solved or close.sum() == size):
            break
        if np.abs(change).max() < 1e-9 and close.sum() > size and not solved:
            turned, solved = _split_clusters(matrix, turned, values, doubt), True
    order = np.argsort(-values, kind="stable")
    turned = turned[:, order]
    return (values[order] * scale).astype(np.float64), (turned / np.sqrt((turned**2).sum(axis=0))).astype(np.float64)


def _split_clusters(matrix: np.ndarray, turned: np.ndarray, values: np.ndarray, doubt: float) -> np.ndarray:
    """Solve each group of close eigenvalues apart, less their common part, so that small gaps count in full."""
    order = np.argsort(values, kind="stable")
    groups = np.split(order, np.flatnonzero(np.diff(values[order]) > doubt) + 1)
    turned = turned.copy()
    for group in (g for g in groups if len(g) > 1):
        side = turned[:, group]
        shifted = side.T @ (matrix @ side - values[group].mean() * side)
        size = np.abs(shifted).max() or 1
        turned[:, group] = side @ np.linalg.eigh((shifted / size).astype(np.float64))[1].astype(np.longdouble)
    return turned


class Whitening(NamedTuple):
    rows: int
    sums: np.ndarray  # of the whole-number vectors, as Python's whole numbers
    directions: np.ndarray  # one column for each component, divided by its spread
    explained: list[float]  # share of the total variance
    scale: int
    offset: int


def usable(df: DataFrame, column: str) -> DataFrame:
    """The rows with finite vectors of the usual length.

    Rows of other lengths than the most frequent one can't be compared with
    the rest and are left out, as are null and empty vectors.
    """
    sized = df.where(vectors.finite(F.col(column)) & (F.size(column) > 0))
    usual = sized.groupBy(F.size(column).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return sized.where(F.size(column) == (usual["size"] if usual else -1))


def fit_whitening(df: DataFrame, column: str, components: int, scale: int = 1024, offset: int = 0) -> Whitening:
    """Learn from all vectors of `df`, which are usable ones. Each entry c counts as floor(scale * c) + offset.

    There are fewer components if the vectors are shorter or don't vary in as
    many directions, and none without rows.
    """
    first = df.select(F.size(column)).first()
    size = first[0] if first else 0
    if not size:
        return Whitening(0, np.zeros(0, object), np.zeros((0, 0)), [], scale, offset)
    entries = df.select(column)
    matrix = lambda batch: vectors.matrix_of(batch.column(0), scale, offset)
    counted = vectors.total(entries, (1, size + 1), lambda b: np.append(matrix(b).sum(axis=0), b.num_rows)[None, :] if b.num_rows else 0)[0]
    sums, rows = counted[:-1], int(counted[-1])
    middle = np.array([int(s) // rows for s in sums], np.int64)

    def products(batch: pa.RecordBatch) -> np.ndarray:
        if not batch.num_rows:
            return np.zeros((size, size), np.int64)
        centred = matrix(batch) - middle
        return centred.T @ centred

    rest = np.array([int(s) - rows * int(m) for s, m in zip(sums, middle)], object)
    spread = rows * vectors.total(entries, (size, size), products) - np.outer(rest, rest)  # rows**2 times the covariance, exact
    values, directions = refined_eigenvectors(spread.astype(np.longdouble) / np.longdouble(rows) ** 2)
    varied = min(components, int((values > 1e-12 * max(values[0], 1)).sum()))
    trace = float(sum(spread.diagonal())) / rows**2
    return Whitening(rows, sums, directions[:, :varied] / np.sqrt(values[:varied]), [float(v) / trace for v in values[:varied]], scale, offset)


def add_whitened(df: DataFrame, column: str, model: Whitening) -> DataFrame:
    """Append `whitened`, an array with one number for each component, and `deviation`; columns of these names are replaced.

    `deviation` is the squared distance from the mean, times the square of the
    number of rows the model was fitted on, as an exact whole number; it is
    null if that doesn't fit into 64 bits. `df` has usable vectors only.
    """
    kept = [c for c in df.columns if c.lower() not in ("whitened", "deviation")]
    source = df.select(*(F.col(f"`{c}`") for c in kept), F.col(column).alias("__vector"))
    schema = T.StructType([*source.schema.fields[:-1], T.StructField("whitened", T.ArrayType(T.DoubleType())), T.StructField("deviation", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *others, column = batch.columns
            if not len(column):
                continue
            away = model.rows * vectors.matrix_of(column, model.scale, model.offset) - model.sums.astype(np.int64)
            if (away.astype(np.float64) ** 2).sum(axis=1).max() < 2**62:
                squares = (away**2).sum(axis=1).tolist()
            else:
                squares = [s if s < 2**63 else None for s in (away.astype(object) ** 2).sum(axis=1)]
            whitened = (away / model.rows) @ model.directions
            lists = pa.ListArray.from_arrays(np.arange(len(away) + 1, dtype=np.int32) * whitened.shape[1], whitened.ravel())
            yield pa.RecordBatch.from_arrays([*others, lists, pa.array(squares, pa.int64())], names=schema.names)

    return source.mapInArrow(run, schema)


def identity_error(whitened: DataFrame, components: int) -> float | None:
    """The largest difference between the covariance of `whitened` and the identity; null without rows or components."""
    pairs = [(i, j) for i in range(components) for j in range(i + 1)]
    if not pairs:
        return None
    entry = lambda i: F.col("whitened")[i]
    away = [F.abs(F.covar_pop(entry(i), entry(j)) - float(i == j)) for i, j in pairs]
    return whitened.select(F.greatest(*away) if len(away) > 1 else away[0]).first()[0]
