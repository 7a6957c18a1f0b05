"""Strict merge of one deduplicated batch into a current-state table.

The strict rules: a matched row is deleted on ``D`` whatever the sequences;
replaced on ``U`` when the change's sequence is not older than the stored one
(a null on either side blocks the update); an unmatched key is inserted on
``I`` only; every other operation does nothing. Operations compare exactly.

Parquet has no in-place MERGE, so a merge is a join that produces the next
version of the table; the caller writes it to a new snapshot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow.functions.contract import (DELETE, INSERT, KEY, OPERATION, SEQUENCE, UPDATE,
                                           contract_cast)
from changeflow.operators.latest import latest_per_key


def batch_winners(changes: DataFrame, keys: Sequence[str] = (KEY,), batch: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Split a bronze batch into (typed latest change per key[, batch], null-key rows).

    The latest change is chosen on the rows as they were appended, then cast to
    the contract; null-key rows are returned separately so they can be set
    aside rather than silently lost.
    """
    key_cols = [F.col(k) for k in keys]
    has_key = F.lit(True)
    for c in key_cols:
        has_key = has_key & c.isNotNull()
    keyed = changes.where(has_key)
    null_keys = changes.where(~has_key)
    winners = latest_per_key(keyed, list(keys) + list(batch))
    return winners, null_keys


def _presence(df: DataFrame, flag: str) -> DataFrame:
    return df.withColumn(flag, F.lit(True))


def _aligned(target: DataFrame, source: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    t = _presence(target, "_in_target").alias("t")
    s = _presence(source, "_in_source").alias("s")
    cond = [F.col(f"t.{k}") == F.col(f"s.{k}") for k in keys]
    return t.join(s, cond, how)


def _pick(columns: Sequence[str], keys: Sequence[str], take_source: Column) -> list[Column]:
    out = []
    for c in columns:
        if c in keys:
            out.append(F.coalesce(F.col(f"t.{c}"), F.col(f"s.{c}")).alias(c))
        else:
            out.append(F.when(take_source, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
    return out


def guarded(source_seq: Column, target_seq: Column) -> Column:
    """The update guard: the change is not older than the stored row; null blocks it."""
    return F.coalesce(source_seq >= target_seq, F.lit(False))


def strict_merge(target: DataFrame, winners: DataFrame, keys: Sequence[str] = (KEY,),
                 sequence: str = SEQUENCE, operation: str = OPERATION, check_unique: bool = True) -> DataFrame:
    """Apply one batch (one row per key, contract columns plus operation) to the target.

    With ``check_unique`` a source holding two rows for one key fails the job
    (a merge needs at most one change per key); the per-key count runs on the
    partitioning the join already needs.
    """
    columns = target.columns
    if check_unique:
        per_key = F.count(F.lit(1)).over(Window.partitionBy(*keys))
        winners = winners.withColumn(
            "_dup", F.when(per_key > 1, F.raise_error(F.lit("merge source has more than one row for a key")))
            .otherwise(F.lit(None)))
    j = _aligned(target, winners, keys, "full_outer")
    in_t = F.coalesce(F.col("t._in_target"), F.lit(False))
    in_s = F.coalesce(F.col("s._in_source"), F.lit(False))
    op = F.col(f"s.{operation}")
    is_update = in_t & in_s & (op == F.lit(UPDATE)) & guarded(F.col(f"s.{sequence}"), F.col(f"t.{sequence}"))
    is_insert = ~in_t & in_s & (op == F.lit(INSERT))
    is_delete = in_t & in_s & (op == F.lit(DELETE))
    keep = (in_t & ~F.coalesce(is_delete, F.lit(False))) | F.coalesce(is_insert, F.lit(False))
    take_source = F.coalesce(is_update | is_insert, F.lit(False))
    out = j.where(keep)
    if check_unique:
        out = out.where(F.col("s._dup").isNull())
    return out.select(*_pick(columns, keys, take_source))


def merge_delete(target: DataFrame, winners: DataFrame, keys: Sequence[str] = (KEY,),
                 operation: str = OPERATION) -> DataFrame:
    """Remove stored rows whose latest batch change is ``D``, with no sequence check."""
    deletes = winners.where(F.col(operation) == F.lit(DELETE)).select(*keys)
    return target.join(deletes, list(keys), "left_anti")


def merge_guarded_update(target: DataFrame, winners: DataFrame, keys: Sequence[str] = (KEY,),
                         sequence: str = SEQUENCE, operation: str = OPERATION) -> DataFrame:
    """Replace stored rows by their latest ``U`` when it is not older; nulls overwrite values."""
    updates = winners.where(F.col(operation) == F.lit(UPDATE))
    j = _aligned(target, updates, keys, "left")
    take = F.coalesce(F.col("s._in_source"), F.lit(False)) & guarded(F.col(f"s.{sequence}"), F.col(f"t.{sequence}"))
    return j.select(*_pick(target.columns, keys, take))


def merge_insert(target: DataFrame, winners: DataFrame, keys: Sequence[str] = (KEY,),
                 operation: str = OPERATION) -> DataFrame:
    """Add a row for each absent key whose latest batch change is ``I``."""
    inserts = (winners.where(F.col(operation) == F.lit(INSERT))
               .join(target.select(*keys), list(keys), "left_anti")
               .select(*target.columns))
    return target.unionByName(inserts)


def upsert_all(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keyed upsert of whole rows: matched rows are replaced, new keys inserted."""
    kept = target.join(source.select(*keys), list(keys), "left_anti")
    return kept.unionByName(source.select(*target.columns))


def cdc_merge(target: DataFrame, changes: DataFrame, keys: Sequence[str] = (KEY,)) -> DataFrame:
    """Strict merge of a whole bronze batch: dedupe, cast, then apply the clauses."""
    winners, _ = batch_winners(changes, keys)
    return strict_merge(target, contract_cast(winners), keys, check_unique=False)
