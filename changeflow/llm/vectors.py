"""Vectors as matrices of whole numbers, and exact sums of matrices over all tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Cells of a matrix row that are summed together.
BLOCK = 64


def finite(vector: Column) -> Column:
    """True if the vector is not null and holds neither null nor NaN nor infinite entries."""
    entries = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.coalesce(entries, F.lit(False))


def matrix_of(column: pa.Array, scale: int, offset: int = 0) -> np.ndarray:
    """floor(scale * entry) + offset of finite vectors of one length, one row for each."""
    entries = np.asarray(column.flatten(), np.float64)
    whole = np.floor(scale * entries)
    if len(whole) and np.abs(whole).max() >= 2**23:
        raise ValueError(f"entries must be below {2**23 // scale} for exact sums")
    return whole.astype(np.int64).reshape(len(column), -1) + offset


def total(df: DataFrame, shape: tuple[int, int], add: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """The exact sum of the matrices of whole numbers that `add` makes of all batches.

    Every task sends one matrix, in blocks that Spark sums apart from each
    other. What reaches the driver is one matrix, whatever the number of rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape, object)
        for batch in batches:
            sums += add(batch)  # Python's whole numbers, which don't overflow
        starts = range(0, shape[1], BLOCK)
        rows = [(i, k, [Decimal(int(c)) for c in sums[i, k : k + BLOCK]]) for i in np.flatnonzero(sums.any(axis=1)).tolist() for k in starts]
        columns = list(zip(*rows)) or [[], [], []]
        types = (pa.int32(), pa.int32(), pa.list_(pa.decimal128(38, 0)))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["row", "start", "cells"])

    parts = df.mapInArrow(run, "row int, start int, cells array<decimal(38,0)>")
    sums = parts.groupBy("row", "start").agg(*(F.sum(F.get("cells", F.lit(i))).alias(f"c{i}") for i in range(min(BLOCK, shape[1]))))
    result = np.zeros(shape, object)
    for row, start, *cells in sums.collect():
        here = result[row, start : start + BLOCK]
        here[:] = [int(c) for c in cells[: len(here)]]
    return result
