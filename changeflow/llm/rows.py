"""Append columns computed in Python from one column, a batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

Work = Callable[[pa.Array], list[pa.Array]]


def append_columns(df: DataFrame, column: str, fields: str, start: Callable[[], Work]) -> DataFrame:
    """Return `df` with new columns computed from `column`.

    `fields` is a DDL list of the new columns. `start` runs once for each task
    and returns the function that turns one batch of `column` into one array
    for each field. A column of `df` that has the name of a new one is
    replaced. Rows, their order and all other columns stay as they are.
    """
    new = T._parse_datatype_string(fields)
    names = {f.name.lower() for f in new.fields}
    kept = [c for c in df.columns if c.lower() not in names]
    source = df.select(*(F.col(f"`{c}`") for c in kept), F.col(f"`{column}`").alias("__source"))
    schema = T.StructType([*source.schema.fields[:-1], *new.fields])
    out_names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            arrays = batch.columns
            yield pa.RecordBatch.from_arrays([*arrays[:-1], *work(arrays[-1])], names=out_names)

    return source.mapInArrow(run, schema)


def texts_of(column: pa.Array) -> list[str]:
    """The texts of a batch; null counts as empty."""
    return [t or "" for t in column.to_pylist()]


def in_portions(column: pa.Array, size: int) -> Iterator[pa.Array]:
    """The texts of a batch in portions of about `size` bytes; null counts as empty. An empty batch is one portion."""
    texts = column.fill_null("")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(ends // size)) + 1
    for begin, end in pairwise([0, *cuts.tolist(), len(texts)]):
        yield texts[begin:end]


def texts_in(column: pa.Array) -> list[str]:
    """Many short texts without nulls, which is several times as fast as asking for each."""
    return column.to_numpy(zero_copy_only=False).tolist()
