"""Folding a change log into current state, per key, in one distributed pass.

Keys never interact, so applying many batches one after another is a per-key
fold. Both merge modes have a closed form over window functions partitioned
by key, which lets a backlog of any number of ingestion runs be applied with
one shuffle instead of one join-and-rewrite of the whole table per run.

strict (hand-written merge, per batch): take each key's latest change within
each batch; then, per key, in batch order:
  * the last ``D`` leaves the key absent (nothing before it matters);
  * after it (or from the start) the row is established by the stored row
    if the key was stored and never deleted, else by the first ``I``; later
    ``I`` changes are ignored;
  * a ``U`` replaces the row when its sequence is >= the row's, so the final
    row is the last ``U`` holding the greatest sequence, provided that is >=
    the established row's sequence; a null sequence on either side blocks.
This equals running the strict merge batch by batch (see ``merge.py``).

sequenced (declared apply-changes): the stored row and every change compete
in change order; the latest wins; a winner matching the delete predicate is
kept as a delete marker so that older late changes stay ignored, and is
hidden from readers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow.functions.contract import (DELETE, INSERT, KEY, OPERATION, SEQUENCE, UPDATE,
                                           change_order, contract_cast)
from changeflow.operators.latest import latest_per_key

_STORED, _INS, _UPD, _DEL = 0, 1, 2, 3
_BEFORE_ALL = -(2 ** 63)


def _kind(op: Column) -> Column:
    return (F.when(op == F.lit(INSERT), _INS)
            .when(op == F.lit(UPDATE), _UPD)
            .when(op == F.lit(DELETE), _DEL))


def run_winners(changes: DataFrame, keys: Sequence[str] = (KEY,), batch: str | None = "_ingestion_time") -> DataFrame:
    """Each key's latest change within each batch (``batch=None``: one batch), typed.

    Null-key rows are left out; callers set them aside with ``null_key_rows``.
    """
    keyed = changes
    for k in keys:
        keyed = keyed.where(F.col(k).isNotNull())
    part = list(keys) + ([batch] if batch else [])
    winners = contract_cast(latest_per_key(keyed, part))
    pos = F.unix_micros(F.col("_ingestion_time")) if batch else F.lit(0).cast("long")
    return winners.withColumn("_pos", pos.cast("long"))


def null_key_rows(changes: DataFrame, keys: Sequence[str] = (KEY,)) -> DataFrame:
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return changes.where(cond)


def strict_fold(state: DataFrame, changes: DataFrame, keys: Sequence[str] = (KEY,),
                batch: str | None = "_ingestion_time", sequence: str = SEQUENCE) -> DataFrame:
    """Current state after applying ``changes`` batch by batch under strict rules.

    ``state`` holds contract rows (non-null keys); ``changes`` are bronze rows;
    ``batch`` names the column whose distinct values are the batches, applied
    in ascending order (``None``: all changes form one batch).
    """
    return fold_run_winners(state, run_winners(changes, keys, batch), keys, sequence)


def fold_run_winners(state: DataFrame, winners: DataFrame, keys: Sequence[str] = (KEY,),
                     sequence: str = SEQUENCE) -> DataFrame:
    """Strict fold of precomputed run winners (``run_winners``) into ``state``."""
    columns = state.columns
    events = (winners.withColumn("_kind", _kind(F.col(OPERATION)))
              .where(F.col("_kind").isNotNull())
              .select(*columns, "_pos", "_kind"))
    stored = state.select(*columns, F.lit(_BEFORE_ALL).cast("long").alias("_pos"),
                          F.lit(_STORED).alias("_kind"))
    by_key = Window.partitionBy(*keys)
    pos, kind, seq = F.col("_pos"), F.col("_kind"), F.col(sequence)
    last_delete = F.max(F.when(kind == _DEL, pos)).over(by_key)
    after_delete = stored.unionByName(events).withColumn("_last_delete", last_delete).where(
        F.col("_last_delete").isNull() | (pos > F.col("_last_delete")))
    established = F.min(F.when(kind.isin(_STORED, _INS), pos)).over(by_key)
    candidates = after_delete.withColumn("_est", established).where(
        (kind.isin(_STORED, _INS) & (pos == F.col("_est")))
        | ((kind == _UPD) & F.col("_est").isNotNull() & (pos > F.col("_est")) & seq.isNotNull()))
    # The established row wins outright when its sequence is null (nothing can
    # update it); otherwise the greatest sequence wins, the later batch on ties.
    locked = (kind != _UPD) & seq.isNull()
    pick = Window.partitionBy(*keys).orderBy(locked.desc(), seq.desc(), pos.desc())
    return (candidates.withColumn("_pick", F.row_number().over(pick))
            .where(F.col("_pick") == 1)
            .select(*columns))


def sequenced_winners(state: DataFrame, changes: DataFrame, keys: Sequence[str] = (KEY,),
                      sequence: str = SEQUENCE) -> DataFrame:
    """Per key, the latest of the stored row and the typed changes (markers included).

    ``state`` has the contract columns plus ``operation_type`` (stored rows
    that came from a plain table count as inserts); ``changes`` are typed
    change rows with ``operation_type``. Where other columns than the slip id
    are the keys, it decides between changes that are equal in change order. A
    stored row loses every full tie, as the last column marks where rows are from.
    """
    if OPERATION not in [c.lower() for c in state.columns]:
        state = state.withColumn(OPERATION, F.lit(INSERT))
    cols = [c for c in state.columns]
    both = (state.select(*cols, F.lit(0).alias("_origin"))
            .unionByName(changes.select(*cols, F.lit(1).alias("_origin"))))
    for k in keys:
        both = both.where(F.col(k).isNotNull())
    slip = [F.col(KEY)] if KEY in both.columns and KEY not in keys else []
    order = change_order(both, keys, extra=slip, sequence=sequence)
    return latest_per_key(both, keys, order).drop("_origin")


def is_delete(predicate: str | Column) -> Column:
    """A delete predicate as a condition; a null result is not a delete."""
    cond = F.expr(predicate) if isinstance(predicate, str) else predicate
    return F.coalesce(cond, F.lit(False))


def visible(winners: DataFrame, delete_when: str | Column = f"{OPERATION} = '{DELETE}'",
            columns: Sequence[str] | None = None) -> DataFrame:
    """Hide delete markers: the rows readers of a sequenced table see."""
    out = winners.where(~is_delete(delete_when))
    return out.select(*columns) if columns else out


def sequenced_apply(state: DataFrame, changes: DataFrame, keys: Sequence[str] = (KEY,),
                    delete_when: str | Column = f"{OPERATION} = '{DELETE}'") -> DataFrame:
    """Visible sequenced state (contract columns only) after all ``changes``."""
    columns = [c for c in state.columns if c.lower() != OPERATION]
    return visible(sequenced_winners(state, changes, keys), delete_when, columns)
