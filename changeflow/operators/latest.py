"""Latest change per key (the deduplication every merge starts from)."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow.functions.contract import change_order


def free_name(df: DataFrame, base: str) -> str:
    """A helper column name that no input column uses (compared ignoring case)."""
    taken = {c.lower() for c in df.columns}
    name, n = base, 0
    while name.lower() in taken:
        n += 1
        name = f"{base}_{n}"
    return name


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Iterable[Column] | None = None) -> DataFrame:
    """Keep each key's latest row; the schema is unchanged.

    ``order`` sorts a key's rows latest first (default: the change order on
    sequence, ingestion run, source file, operation and payload). Null keys
    form one group. Spark plans the rank-1 filter as a WindowGroupLimit on
    both sides of the shuffle, so a hot key is cut to one row per map
    partition before it moves.
    """
    order = list(order) if order is not None else change_order(df, keys)
    rank = free_name(df, "_change_rank")
    window = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(rank, F.row_number().over(window))
              .where(F.col(rank) == 1)
              .drop(rank))
