"""Current-state queries over the change log: dedupe, strict merge, sequenced apply.

Each function takes a session and the folder holding the tables and returns a
DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions.contract import contract_cast, target_projection
from changeflow.operators import fold, merge
from changeflow.operators.latest import latest_per_key
from changeflow.sources.warehouse import Warehouse


def latest_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each slip's latest change (null keys form one group), row unchanged."""
    return latest_per_key(Warehouse(spark, root).changes(), ["SLIP_SEQ_ID"])


def typed_changes(spark: SparkSession, root: str) -> DataFrame:
    """Bronze rows cast to the lower-case contract, operation passed through."""
    return contract_cast(Warehouse(spark, root).changes())


def projected_changes(spark: SparkSession, root: str) -> DataFrame:
    """Bronze rows holding exactly the current-state table's columns, values unchanged."""
    wh = Warehouse(spark, root)
    return target_projection(wh.changes(), wh.current().columns)


def _whole_log_winners(wh: Warehouse) -> DataFrame:
    winners, _ = merge.batch_winners(wh.changes())
    return contract_cast(winners)


def merged_whole_log(spark: SparkSession, root: str) -> DataFrame:
    """The stored state after one strict merge of the whole change log."""
    wh = Warehouse(spark, root)
    return merge.strict_merge(wh.current(), _whole_log_winners(wh), check_unique=False)


def deleted_whole_log(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return merge.merge_delete(wh.current(), _whole_log_winners(wh))


def updated_whole_log(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return merge.merge_guarded_update(wh.current(), _whole_log_winners(wh))


def inserted_whole_log(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return merge.merge_insert(wh.current(), _whole_log_winners(wh))


def strict_state(spark: SparkSession, root: str) -> DataFrame:
    """Stored state folded with every ingestion run in order under strict rules."""
    wh = Warehouse(spark, root)
    return fold.strict_fold(wh.current(), wh.changes())


def sequenced_state(spark: SparkSession, root: str) -> DataFrame:
    """Stored state with all changes applied in sequence order (latest change wins)."""
    wh = Warehouse(spark, root)
    return fold.sequenced_apply(wh.current(), contract_cast(wh.changes()))


def sequenced_state_as_of(spark: SparkSession, root: str, as_of: str = "2026-03-15 00:00:00") -> DataFrame:
    """The sequenced state using only runs ingested at or before ``as_of`` (UTC)."""
    wh = Warehouse(spark, root)
    changes = wh.changes().where(F.col("_INGESTION_TIME") <= F.to_timestamp(F.lit(as_of)))
    return fold.sequenced_apply(wh.current(), contract_cast(changes))


# Reference SQL (DuckDB dialect, tables as views under their names) stating
# what the queries above return; the tests compare the Spark results with it.
CHANGE_ORDER_SQL = """
    CREATION_DATE DESC NULLS LAST, _INGESTION_TIME DESC NULLS LAST, _SOURCE_FILE DESC NULLS LAST,
    CASE OPERATION_TYPE WHEN 'D' THEN 3 WHEN 'U' THEN 2 WHEN 'I' THEN 1 ELSE 0 END DESC,
    AMOUNT_RP DESC NULLS LAST, ITEM_COUNT DESC NULLS LAST, LINE_COUNT DESC NULLS LAST,
    END_DATE DESC NULLS LAST, START_DATE DESC NULLS LAST, SITE_ID DESC NULLS LAST,
    DURATION DESC NULLS LAST, TENDER_TYPE DESC NULLS LAST, OPERATION_TYPE DESC NULLS LAST"""

TYPED_CHANGES_SQL = """
SELECT SLIP_SEQ_ID AS slip_seq_id, CREATION_DATE AS creation_date, SITE_ID AS site_id,
       START_DATE AS start_date, END_DATE AS end_date, DURATION AS duration,
       ITEM_COUNT AS item_count,
       TRY_CAST(CAST(AMOUNT_RP AS VARCHAR) AS DECIMAL(18,2)) AS amount_rp,
       LINE_COUNT AS line_count, _INGESTION_TIME AS _ingestion_time,
       _SOURCE_FILE AS _source_file, OPERATION_TYPE AS operation_type
FROM slip_changes"""

LATEST_CHANGES_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY SLIP_SEQ_ID ORDER BY {CHANGE_ORDER_SQL}) AS rn
  FROM slip_changes) WHERE rn = 1"""

PROJECTED_CHANGES_SQL = """
SELECT SLIP_SEQ_ID AS slip_seq_id, CREATION_DATE AS creation_date, SITE_ID AS site_id,
       START_DATE AS start_date, END_DATE AS end_date, DURATION AS duration,
       ITEM_COUNT AS item_count, AMOUNT_RP AS amount_rp, LINE_COUNT AS line_count,
       _INGESTION_TIME AS _ingestion_time, _SOURCE_FILE AS _source_file
FROM slip_changes"""

_WINNERS_CTE = f"""
WITH w AS (
  SELECT SLIP_SEQ_ID AS slip_seq_id, CREATION_DATE AS creation_date, SITE_ID AS site_id,
         START_DATE AS start_date, END_DATE AS end_date, DURATION AS duration,
         ITEM_COUNT AS item_count,
         TRY_CAST(CAST(AMOUNT_RP AS VARCHAR) AS DECIMAL(18,2)) AS amount_rp,
         LINE_COUNT AS line_count, _INGESTION_TIME AS _ingestion_time,
         _SOURCE_FILE AS _source_file, OPERATION_TYPE AS op
  FROM (SELECT *, row_number() OVER (PARTITION BY SLIP_SEQ_ID ORDER BY {CHANGE_ORDER_SQL}) AS rn
        FROM slip_changes WHERE SLIP_SEQ_ID IS NOT NULL) WHERE rn = 1)"""

_CONTRACT_COLS = ("slip_seq_id, creation_date, site_id, start_date, end_date, duration, "
                  "item_count, amount_rp, line_count, _ingestion_time, _source_file")

MERGED_WHOLE_LOG_SQL = _WINNERS_CTE + f"""
SELECT t.* FROM slip_current t LEFT JOIN w USING (slip_seq_id)
WHERE w.op IS DISTINCT FROM 'D'
  AND NOT coalesce(w.op = 'U' AND w.creation_date >= t.creation_date, false)
UNION ALL
SELECT {", ".join("w." + c for c in _CONTRACT_COLS.split(", "))} FROM slip_current t JOIN w USING (slip_seq_id)
WHERE w.op = 'U' AND w.creation_date >= t.creation_date
UNION ALL
SELECT {_CONTRACT_COLS} FROM w
WHERE w.op = 'I' AND slip_seq_id NOT IN (SELECT slip_seq_id FROM slip_current)"""

DELETED_WHOLE_LOG_SQL = _WINNERS_CTE + """
SELECT t.* FROM slip_current t LEFT JOIN w USING (slip_seq_id) WHERE w.op IS DISTINCT FROM 'D'"""

UPDATED_WHOLE_LOG_SQL = _WINNERS_CTE + f"""
SELECT t.* FROM slip_current t LEFT JOIN w USING (slip_seq_id)
WHERE NOT coalesce(w.op = 'U' AND w.creation_date >= t.creation_date, false)
UNION ALL
SELECT {", ".join("w." + c for c in _CONTRACT_COLS.split(", "))} FROM slip_current t JOIN w USING (slip_seq_id)
WHERE w.op = 'U' AND w.creation_date >= t.creation_date"""

INSERTED_WHOLE_LOG_SQL = _WINNERS_CTE + f"""
SELECT * FROM slip_current
UNION ALL
SELECT {_CONTRACT_COLS} FROM w
WHERE w.op = 'I' AND slip_seq_id NOT IN (SELECT slip_seq_id FROM slip_current)"""

_SEQUENCED_TEMPLATE = """
WITH c AS (
  SELECT {cols}, 'I' AS operation_type, 0 AS origin FROM slip_current
  UNION ALL
  SELECT SLIP_SEQ_ID, CREATION_DATE, SITE_ID, START_DATE, END_DATE, DURATION, ITEM_COUNT,
         TRY_CAST(CAST(AMOUNT_RP AS VARCHAR) AS DECIMAL(18,2)), LINE_COUNT, _INGESTION_TIME,
         _SOURCE_FILE, OPERATION_TYPE, 1
  FROM slip_changes WHERE SLIP_SEQ_ID IS NOT NULL {cut}),
r AS (
  SELECT *, row_number() OVER (PARTITION BY slip_seq_id ORDER BY
    creation_date DESC NULLS LAST, _ingestion_time DESC NULLS LAST, _source_file DESC NULLS LAST,
    CASE operation_type WHEN 'D' THEN 3 WHEN 'U' THEN 2 WHEN 'I' THEN 1 ELSE 0 END DESC,
    amount_rp DESC NULLS LAST, item_count DESC NULLS LAST, line_count DESC NULLS LAST,
    end_date DESC NULLS LAST, start_date DESC NULLS LAST, site_id DESC NULLS LAST,
    duration DESC NULLS LAST, origin DESC, operation_type DESC NULLS LAST) AS rn
  FROM c)
SELECT {cols} FROM r WHERE rn = 1 AND operation_type IS DISTINCT FROM 'D'"""

SEQUENCED_STATE_SQL = _SEQUENCED_TEMPLATE.format(cols=_CONTRACT_COLS, cut="")
SEQUENCED_STATE_AS_OF_SQL = _SEQUENCED_TEMPLATE.format(
    cols=_CONTRACT_COLS, cut="AND _INGESTION_TIME <= TIMESTAMPTZ '2026-03-15 00:00:00+00'")

# The declared flow starts from an empty state.
DECLARED_FLOW_STATE_SQL = _SEQUENCED_TEMPLATE.format(
    cols=_CONTRACT_COLS, cut="").replace("FROM slip_current\n", "FROM slip_current WHERE false\n", 1)

# Winners including delete markers (the sequenced state before markers are hidden).
SEQUENCED_WINNERS_SQL = _SEQUENCED_TEMPLATE.format(cols=_CONTRACT_COLS + ", operation_type", cut="").replace(
    "WHERE rn = 1 AND operation_type IS DISTINCT FROM 'D'", "WHERE rn = 1").replace(
    "SELECT slip_seq_id, creation_date, site_id, start_date, end_date, duration, item_count, amount_rp, "
    "line_count, _ingestion_time, _source_file, operation_type, 'I' AS operation_type",
    "SELECT slip_seq_id, creation_date, site_id, start_date, end_date, duration, item_count, amount_rp, "
    "line_count, _ingestion_time, _source_file, 'I' AS operation_type")
