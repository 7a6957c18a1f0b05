"""Keep every version of a slip with the period in which it held.

A version starts at its creation date and holds until the slip's next one. The
stored table has one row for each slip and creation date, deletes included, as
they end periods and a late change may fall before or after them. Taking in
changes compares them with the stored versions of the same slips only, so the
result doesn't depend on how changes are split into batches or in which order
they come; a late change splits the period it falls into.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.functions.contract import DELETE, INSERT, KEY, OPERATION, SEQUENCE, SILVER_COLUMNS, SILVER_SCHEMA, change_order, contract_cast
from changeflow.operators.latest import latest_per_key
from changeflow.plans.state import CHANGE_ORDER_SQL
from changeflow.sources.keyed import BUCKET, BUCKETS, KeyedTable
from changeflow.streaming.bronze import stream_bronze

log = logging.getLogger("changeflow.history")

VALID_TO = "valid_to"
_STORED = "_stored"
HISTORY_SCHEMA = T.StructType([*SILVER_SCHEMA, T.StructField(OPERATION, T.StringType()), T.StructField(VALID_TO, T.TimestampType())])


def _slip(rows: DataFrame) -> list[str]:
    """The columns that tell slips apart, led by the bucket where rows are dealt out by it."""
    return [BUCKET, KEY] if BUCKET in rows.columns else [KEY]


def with_periods(versions: DataFrame) -> DataFrame:
    """Set ``valid_to`` to the start of the slip's next version; null for the last one.

    A slip has one version for each creation date at most, so the rows of the
    busiest slip grow with time and not with its number of changes.
    """
    slip = _slip(versions)
    following = F.lead(SEQUENCE).over(Window.partitionBy(*slip).orderBy(SEQUENCE))
    return versions.withColumn(VALID_TO, following).select(*HISTORY_SCHEMA.names, *slip[:-1])


def counting(changes: DataFrame) -> DataFrame:
    """Of typed ``changes`` with equal slip and creation date, the latest in change order.

    Changes without a slip id or creation date have no place in a history and are left out.
    """
    return latest_per_key(changes.dropna(subset=[KEY, SEQUENCE]), [KEY, SEQUENCE])


def take_in(history: DataFrame, changes: DataFrame, table: KeyedTable | None = None) -> DataFrame:
    """``history`` with typed ``changes``; of those with equal slip and creation date the latest in change order counts.

    Changes without a slip id or creation date are left out. With ``table``, the rows
    are dealt out once, as that table stores them.
    """
    new = changes.dropna(subset=[KEY, SEQUENCE]).select(*SILVER_COLUMNS, OPERATION, F.lit(False).alias(_STORED))
    both = history.select(*SILVER_COLUMNS, OPERATION, F.lit(True).alias(_STORED)).unionByName(new)
    order = [*change_order(both.drop(_STORED), [KEY, SEQUENCE]), F.col(_STORED)]  # stored rows lose full ties
    rows = table.in_buckets(both) if table else both
    return with_periods(latest_per_key(rows, [*_slip(rows), SEQUENCE], order))


def start_history(spark: SparkSession, current: DataFrame, target: str, buckets: int = BUCKETS) -> None:
    """Start the history table at ``target`` from current-state rows, which count as inserts."""
    versions = current.dropna(subset=[SEQUENCE]).withColumn(OPERATION, F.lit(INSERT))
    table = KeyedTable(spark, target, [KEY], buckets)
    table.write(with_periods(table.in_buckets(versions)))


def run_history(spark: SparkSession, source: str, target: str, checkpoint: str, buckets: int = BUCKETS) -> None:
    """Take in all changes appended to the log since the last run, then stop. A repeated batch changes nothing."""
    table = KeyedTable(spark, target, [KEY], buckets)
    table.create_if_absent(HISTORY_SCHEMA)

    def apply(batch: DataFrame, batch_id: int) -> None:
        changes = counting(contract_cast(batch)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            touched = table.touched(changes)
            if touched:
                table.write(take_in(table.read(touched), changes, table), touched, {"batch_id": batch_id})
        finally:
            changes.unpersist()

    (stream_bronze(spark, source).writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def read_history(spark: SparkSession, target: str) -> DataFrame:
    """All versions that held, with their periods; deletes only show in where periods end."""
    rows = KeyedTable(spark, target, [KEY]).read()
    return rows.where(~F.col(OPERATION).eqNullSafe(F.lit(DELETE))).drop(OPERATION)


# Reference SQL (DuckDB dialect): the history of the stored slips and the whole log, built at once.
_COLUMNS = ", ".join(SILVER_COLUMNS)
_TYPED_ORDER = CHANGE_ORDER_SQL.replace("DURATION DESC NULLS LAST, TENDER_TYPE DESC NULLS LAST", "DURATION DESC NULLS LAST")
HISTORY_SQL = f"""
WITH c AS (
  SELECT {_COLUMNS}, 'I' AS operation_type, 0 AS origin FROM slip_current
  UNION ALL
  SELECT SLIP_SEQ_ID, CREATION_DATE, SITE_ID, START_DATE, END_DATE, DURATION, ITEM_COUNT,
         TRY_CAST(CAST(AMOUNT_RP AS VARCHAR) AS DECIMAL(18,2)), LINE_COUNT, _INGESTION_TIME, _SOURCE_FILE, OPERATION_TYPE, 1
  FROM slip_changes),
r AS (SELECT *, row_number() OVER (PARTITION BY slip_seq_id, creation_date ORDER BY {_TYPED_ORDER}, origin DESC) AS rn
      FROM c WHERE slip_seq_id IS NOT NULL AND creation_date IS NOT NULL),
p AS (SELECT *, lead(creation_date) OVER (PARTITION BY slip_seq_id ORDER BY creation_date) AS valid_to FROM r WHERE rn = 1)
SELECT {_COLUMNS}, valid_to FROM p WHERE operation_type IS DISTINCT FROM 'D'"""
