"""Corrections of the current state: bad source files taken back, repaired changes put in."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions.contract import KEY, contract_cast
from changeflow.operators import fold
from changeflow.plans.state import SEQUENCED_STATE_SQL
from changeflow.sources import snapshots
from changeflow.sources.keyed import KeyedTable
from changeflow.sources.warehouse import Warehouse


def withdrawn_file_corrections(spark: SparkSession, root: str, marker: str = "/reprocess/") -> DataFrame:
    """What changes in the sequenced state if files whose path contains ``marker`` had never arrived.

    One row per slip that differs: ``change`` is insert, update or delete, and
    the other columns hold the corrected row (null for a delete). Only slips
    with a withdrawn row are folded, so the work follows the bad files.
    """
    wh = Warehouse(spark, root)
    log = wh.changes()
    withdrawn = F.coalesce(F.col("_SOURCE_FILE").contains(marker), F.lit(False))
    slips = log.where(withdrawn & F.col("SLIP_SEQ_ID").isNotNull()).select(F.col("SLIP_SEQ_ID").alias(KEY)).distinct()
    stored = wh.current().join(slips, KEY, "left_semi")
    changes = log.join(slips, log["SLIP_SEQ_ID"] == slips[KEY], "left_semi")

    def state(rows: DataFrame, name: str) -> DataFrame:
        current = fold.sequenced_apply(stored, contract_cast(rows))
        return current.select(F.col(KEY), F.struct(*[c for c in current.columns if c != KEY]).alias(name))

    both = state(changes, "before").join(state(changes.where(~withdrawn), "after"), KEY, "full_outer")
    change = F.when(F.col("before").isNull(), "insert").when(F.col("after").isNull(), "delete").otherwise("update")
    return both.where(~F.col("before").eqNullSafe(F.col("after"))).select(KEY, change.alias("change"), "after.*")


def replay_repairs(spark: SparkSession, repairs: DataFrame, target: str, quarantine: str, keys: Sequence[str] = (KEY,)) -> None:
    """Merge repaired bronze rows into the strict current state at ``target`` as one batch.

    Repairs that still lack a key or a creation date go to the new folder
    ``quarantine``. The log is not read, and the progress noted in the target
    stays, so the jobs that follow the log go on where they were. Replaying
    the same repairs changes nothing.
    """
    unusable = F.col("CREATION_DATE").isNull()
    for key in keys:
        unusable = unusable | F.col(key).isNull()
    repairs.where(unusable).write.mode("errorifexists").parquet(quarantine)
    usable = repairs.where(~unusable)
    table = KeyedTable(spark, target, keys)
    touched = table.touched(usable)
    merged = fold.strict_fold(table.read(touched), usable, keys, batch=None)
    table.write(snapshots.require_non_null(merged, list(keys)), touched, table.note())


# Reference SQL (DuckDB dialect): the sequenced states with and without the
# rows of withdrawn files, compared.
_WITHOUT_WITHDRAWN_SQL = SEQUENCED_STATE_SQL.replace(
    "WHERE SLIP_SEQ_ID IS NOT NULL", "WHERE SLIP_SEQ_ID IS NOT NULL AND NOT coalesce(contains(_SOURCE_FILE, '/reprocess/'), false)")
WITHDRAWN_FILE_CORRECTIONS_SQL = f"""
WITH b AS ({SEQUENCED_STATE_SQL}), a AS ({_WITHOUT_WITHDRAWN_SQL})
SELECT coalesce(a.slip_seq_id, b.slip_seq_id) AS slip_seq_id,
       CASE WHEN b.slip_seq_id IS NULL THEN 'insert' WHEN a.slip_seq_id IS NULL THEN 'delete' ELSE 'update' END AS change,
       a.* EXCLUDE (slip_seq_id)
FROM b FULL JOIN a ON a.slip_seq_id = b.slip_seq_id
WHERE a IS DISTINCT FROM b"""
