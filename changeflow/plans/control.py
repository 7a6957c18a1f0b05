"""Cursor, expectation and state-comparison queries over the given tables."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.functions.contract import (DELETE, EPOCH, INSERT, KEY, OPERATION, SILVER_COLUMNS, UPDATE,
                                           contract_cast)
from changeflow.operators import fold, merge
from changeflow.plans import cursor
from changeflow.plans import state as state_queries
from changeflow.session import new_workspace
from changeflow.sources.warehouse import Warehouse
from changeflow.streaming import declarative

log = logging.getLogger("changeflow.control")

CURRENT_TARGET = "silver.retail.slip_current"
DECLARED_FLOW = "slip_silver_declared"


def _cursor_value(wh: Warehouse, target: str = CURRENT_TARGET):
    return cursor.read_cursor(wh.cursors(), target)


def watermark_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Stored cursors of three targets; a missing row or null value reads as 1970-01-01."""
    targets = [CURRENT_TARGET, "silver.retail.slip_current_rebuild", "silver.retail.no_such_target"]
    return cursor.cursor_rows(Warehouse(spark, root).cursors(), targets)


def watermark_filter(spark: SparkSession, root: str) -> DataFrame:
    """Bronze rows ingested strictly after the current-state table's cursor (a pushed-down filter)."""
    wh = Warehouse(spark, root)
    return wh.changes().where(F.col("_INGESTION_TIME") > F.lit(_cursor_value(wh)))


def backlog_counts(spark: SparkSession, root: str) -> DataFrame:
    """All bronze rows and those newer than the cursor, in one pass."""
    wh = Warehouse(spark, root)
    return cursor.backlog_stats(wh.changes(), "_INGESTION_TIME", _cursor_value(wh)).select("total_rows", "new_rows")


def high_watermark(spark: SparkSession, root: str) -> DataFrame:
    """Greatest ingestion time among rows newer than the cursor (null if none)."""
    wh = Warehouse(spark, root)
    return cursor.backlog_stats(wh.changes(), "_INGESTION_TIME", _cursor_value(wh)).select("new_watermark")


def upsert_cursors(spark: SparkSession, root: str) -> DataFrame:
    """Control table after upserting the newest and oldest ingestion times for two targets."""
    wh = Warehouse(spark, root)
    ch = wh.changes()
    source = ch.agg(F.max("_INGESTION_TIME").alias("newest"), F.min("_INGESTION_TIME").alias("oldest")) \
               .selectExpr(f"stack(2, '{CURRENT_TARGET}', newest, 'silver.retail.new_target', oldest) "
                           "AS (target_table, watermark)")
    return merge.upsert_all(wh.cursors(), source, ["target_table"])


def expect_or_drop(spark: SparkSession, root: str) -> DataFrame:
    """Typed changes passing every expectation of the declared flow (null fails).

    They are stored, and the rows that each rule dropped are counted while
    they are written, so the log is read once.
    """
    wh = Warehouse(spark, root)
    flow = declarative.load_flow(wh.flows(), DECLARED_FLOW)
    kept, seen = declarative.checked(contract_cast(wh.changes()), flow.expectations)
    path = new_workspace(spark, "expectations")
    kept.write.parquet(path)
    for i, (name, _) in enumerate(flow.expectations):
        log.info("flow %s: expectation %s dropped %d of %d rows", flow.flow_name, name, seen.get[f"dropped_{i}"], seen.get["rows"])
    return spark.read.parquet(path)


def expectation_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Passed and failed typed change rows per (flow, expectation), one pass over the log.

    The rules come from the small settings table; every rule of every flow is
    evaluated in the same aggregation.
    """
    wh = Warehouse(spark, root)
    rules = [(r["flow_name"], e["rule_name"], e["rule_sql"])
             for r in wh.flows().select("flow_name", "expectations").collect()
             for e in (r["expectations"] or [])]
    if not rules:
        return spark.createDataFrame([], "flow_name string, rule_name string, passed bigint, failed bigint")
    rows = contract_cast(wh.changes())
    aggs = []
    for i, (_, _, sql) in enumerate(rules):
        holds = declarative.rule_holds(sql)
        aggs += [F.count_if(holds).alias(f"p{i}"), F.count_if(~holds).alias(f"f{i}")]
    stacked = ", ".join(f"'{_sql_text(f)}', '{_sql_text(n)}', p{i}, f{i}" for i, (f, n, _) in enumerate(rules))
    return rows.agg(*aggs).selectExpr(f"stack({len(rules)}, {stacked}) AS (flow_name, rule_name, passed, failed)")


def cursor_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Per control-table target: rows and ingestion runs waiting past its cursor, oldest waiting run.

    The log is first reduced to one row per ingestion run (runs are hourly,
    so this grows with time, not with data); the cursors are then placed on
    that timeline and one ordered window gives, for each cursor, what lies
    after it. No join is needed.
    """
    wh = Warehouse(spark, root)
    runs = (wh.changes().groupBy(F.col("_INGESTION_TIME").alias("t")).agg(F.count(F.lit(1)).alias("n"))
            .select(F.lit(None).cast("string").alias("target_table"), "t", "n", F.lit(0).alias("kind")))
    marks = wh.cursors().select("target_table",
                                F.coalesce(F.col("watermark"), F.to_timestamp(F.lit(EPOCH))).alias("t"),
                                F.lit(0).cast("bigint").alias("n"), F.lit(1).alias("kind"))
    timeline = Window.orderBy("t", "kind")
    upto = timeline.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = timeline.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(1))
    u = (runs.unionByName(marks)
         .withColumn("rows_upto", F.sum("n").over(upto))
         .withColumn("runs_upto", F.sum(1 - F.col("kind")).over(upto))
         .withColumn("next_run", F.first(F.when(F.col("kind") == 0, F.col("t")), ignorenulls=True).over(after))
         .withColumn("total_rows", F.sum("n").over(everything))
         .withColumn("total_runs", F.sum(1 - F.col("kind")).over(everything)))
    return (u.where(F.col("kind") == 1)
            .select("target_table", F.col("t").alias("watermark"),
                    (F.col("total_rows") - F.col("rows_upto")).cast("bigint").alias("waiting_rows"),
                    (F.col("total_runs") - F.col("runs_upto")).cast("bigint").alias("waiting_runs"),
                    F.col("next_run").alias("oldest_waiting_run")))


def _sql_text(text: str) -> str:
    """Text for a single-quoted SQL literal."""
    return text.replace("'", "''")


def _same_row(a: str, b: str, columns: list[str]) -> Column:
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}"))
    return cond


def compare_states(left: DataFrame, right: DataFrame, columns: list[str] = SILVER_COLUMNS) -> DataFrame:
    """Keys whose rows differ between two states (nulls equal), with presence flags."""
    l = left.select(*columns, F.lit(True).alias("_in")).alias("l")
    r = right.select(*columns, F.lit(True).alias("_in")).alias("r")
    j = l.join(r, F.col(f"l.{KEY}") == F.col(f"r.{KEY}"), "full_outer")
    in_l = F.coalesce(F.col("l._in"), F.lit(False))
    in_r = F.coalesce(F.col("r._in"), F.lit(False))
    return (j.where(~(in_l & in_r & _same_row("l", "r", columns)))
            .select(F.coalesce(F.col(f"l.{KEY}"), F.col(f"r.{KEY}")).alias(KEY),
                    in_l.alias("_in_left"), in_r.alias("_in_right"),
                    *[F.col(f"l.{c}").alias(f"l_{c}") for c in columns if c != KEY],
                    *[F.col(f"r.{c}").alias(f"r_{c}") for c in columns if c != KEY]))


def mode_divergence(spark: SparkSession, root: str) -> DataFrame:
    """Keys whose strict (run by run) and sequenced current states differ."""
    d = compare_states(state_queries.strict_state(spark, root), state_queries.sequenced_state(spark, root))
    return d.select(KEY, F.col("_in_left").alias("strict_present"), F.col("_in_right").alias("sequenced_present"),
                    F.col("l_creation_date").alias("strict_creation_date"),
                    F.col("r_creation_date").alias("sequenced_creation_date"),
                    F.col("l_amount_rp").alias("strict_amount_rp"),
                    F.col("r_amount_rp").alias("sequenced_amount_rp"))


def silver_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """Row-level changes from the stored state to the sequenced state: insert, update, delete."""
    d = compare_states(Warehouse(spark, root).current(), state_queries.sequenced_state(spark, root))
    change = (F.when(~F.col("_in_left"), "insert").when(~F.col("_in_right"), "delete").otherwise("update"))
    return d.select(KEY, change.alias("change"), F.col("l_amount_rp").alias("before_amount_rp"),
                    F.col("r_amount_rp").alias("after_amount_rp"))


def _backlog(wh: Warehouse) -> DataFrame:
    return wh.changes().where(F.col("_INGESTION_TIME") > F.lit(_cursor_value(wh)))


def batching_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    """Keys whose strict result differs between one backlog batch and one batch per run."""
    wh = Warehouse(spark, root)
    backlog = _backlog(wh)
    one = merge.cdc_merge(wh.current(), backlog)
    runs = fold.strict_fold(wh.current(), backlog)
    d = compare_states(one, runs)
    return d.select(KEY, F.col("_in_left").alias("in_one_batch"), F.col("_in_right").alias("in_run_batches"),
                    F.col("l_amount_rp").alias("one_batch_amount_rp"),
                    F.col("r_amount_rp").alias("run_batches_amount_rp"))


def strict_outcomes(state: DataFrame, changes: DataFrame, keys: tuple[str, ...] = (KEY,)) -> DataFrame:
    """What the strict merge did with each batch-winning change, run by run.

    Replays the strict rules with window functions over each key's run
    winners (at most one per run, so no key grows past the number of runs):
    runs are cut into segments at each delete; inside a segment the row is
    established by the stored row or the first insert, and the stored
    sequence before a run is the running maximum of the established sequence
    and the accepted updates (a null established sequence locks the row).
    Each change gets an outcome: inserted, updated, deleted, or ignored with
    the reason (present, absent, stale, null_sequence, operation).
    """
    columns = [c for c in state.columns]
    kind = (F.when(F.col(OPERATION) == INSERT, 1).when(F.col(OPERATION) == UPDATE, 2)
            .when(F.col(OPERATION) == DELETE, 3).otherwise(4))
    events = fold.run_winners(changes, keys).withColumn("_kind", kind)
    stored = state.select(*columns, F.lit(None).cast("string").alias(OPERATION),
                          F.lit(-(2 ** 63)).cast("long").alias("_pos"), F.lit(0).alias("_kind"))
    both = stored.unionByName(events.select(*columns, OPERATION, "_pos", "_kind"))
    by_time = Window.partitionBy(*keys).orderBy("_pos")
    seg = F.coalesce(F.sum(F.when(F.col("_kind") == 3, 1).otherwise(0))
                     .over(by_time.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    both = both.withColumn("_seg", seg)
    in_seg = Window.partitionBy(*keys, "_seg")
    both = both.withColumn("_est", F.min(F.when(F.col("_kind").isin(0, 1), F.col("_pos"))).over(in_seg))
    est_row = F.col("_kind").isin(0, 1) & (F.col("_pos") == F.col("_est"))
    both = (both.withColumn("_est_null", F.max(F.when(est_row, F.col("creation_date").isNull())).over(in_seg))
            .withColumn("_eff", F.when(est_row, F.col("creation_date"))
                        .when((F.col("_kind") == 2) & (F.col("_pos") > F.col("_est")), F.col("creation_date"))))
    before = Window.partitionBy(*keys, "_seg").orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    both = both.withColumn("_stored_seq", F.when(~F.col("_est_null"), F.max("_eff").over(before)))
    present = F.coalesce(F.col("_est") < F.col("_pos"), F.lit(False))
    seq = F.col("creation_date")
    outcome = (F.when(F.col("_kind") == 4, "ignored_operation")
               .when(F.col("_kind") == 1, F.when(present, "ignored_present").otherwise("inserted"))
               .when(F.col("_kind") == 3, F.when(present, "deleted").otherwise("ignored_absent"))
               .when(~present, "ignored_absent")
               .when(seq.isNull() | F.col("_stored_seq").isNull(), "ignored_null_sequence")
               .when(seq >= F.col("_stored_seq"), "updated")
               .otherwise("ignored_stale"))
    return (both.where(F.col("_kind") > 0)
            .select(*keys, OPERATION, "creation_date", F.col("_stored_seq").alias("stored_creation_date"),
                    F.col("_ingestion_time").alias("ingestion_time"), outcome.alias("outcome")))


def late_changes(state: DataFrame, changes: DataFrame, keys: tuple[str, ...] = (KEY,)) -> DataFrame:
    """Batch-winning updates older than the row stored for their key when they arrive."""
    return (strict_outcomes(state, changes, keys).where(F.col("outcome") == "ignored_stale")
            .select(*keys, "creation_date", "stored_creation_date", "ingestion_time"))


def merge_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Per ingestion run: how many batch-winning changes the strict merge applied or ignored, and why."""
    wh = Warehouse(spark, root)
    return (strict_outcomes(wh.current(), wh.changes())
            .groupBy("ingestion_time", "outcome").agg(F.count(F.lit(1)).alias("changes")))


def late_change_handling(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    return late_changes(wh.current(), wh.changes())


# Reference SQL (DuckDB dialect) for the cursor queries above.
_CURSOR_SQL = """coalesce((SELECT max(watermark) FROM cdc_cursors
   WHERE target_table = 'silver.retail.slip_current'), TIMESTAMPTZ '1970-01-01 00:00:00+00')"""

BACKLOG_COUNTS_SQL = f"""
SELECT count(*) AS total_rows, count(*) FILTER (WHERE _INGESTION_TIME > {_CURSOR_SQL}) AS new_rows
FROM slip_changes"""

HIGH_WATERMARK_SQL = f"""
SELECT max(_INGESTION_TIME) FILTER (WHERE _INGESTION_TIME > {_CURSOR_SQL}) AS new_watermark FROM slip_changes"""

WATERMARK_FILTER_SQL = f"""SELECT * FROM slip_changes WHERE _INGESTION_TIME > {_CURSOR_SQL}"""

WATERMARK_LOOKUP_SQL = """
SELECT n.target_table, coalesce(max(c.watermark), TIMESTAMPTZ '1970-01-01 00:00:00+00') AS watermark
FROM (VALUES ('silver.retail.slip_current'), ('silver.retail.slip_current_rebuild'),
             ('silver.retail.no_such_target')) n(target_table)
LEFT JOIN cdc_cursors c ON c.target_table = n.target_table GROUP BY 1"""

UPSERT_CURSORS_SQL = """
WITH src AS (
  SELECT 'silver.retail.slip_current' AS target_table, max(_INGESTION_TIME) AS watermark FROM slip_changes
  UNION ALL SELECT 'silver.retail.new_target', min(_INGESTION_TIME) FROM slip_changes)
SELECT * FROM cdc_cursors WHERE target_table NOT IN (SELECT target_table FROM src)
UNION ALL SELECT * FROM src"""

EXPECT_OR_DROP_SQL = """
SELECT SLIP_SEQ_ID AS slip_seq_id, CREATION_DATE AS creation_date, SITE_ID AS site_id,
       START_DATE AS start_date, END_DATE AS end_date, DURATION AS duration, ITEM_COUNT AS item_count,
       TRY_CAST(CAST(AMOUNT_RP AS VARCHAR) AS DECIMAL(18,2)) AS amount_rp, LINE_COUNT AS line_count,
       _INGESTION_TIME AS _ingestion_time, _SOURCE_FILE AS _source_file, OPERATION_TYPE AS operation_type
FROM slip_changes WHERE SLIP_SEQ_ID IS NOT NULL"""

SILVER_CHANGE_FEED_SQL = f"""
WITH a AS ({state_queries.SEQUENCED_STATE_SQL})
SELECT coalesce(b.slip_seq_id, a.slip_seq_id) AS slip_seq_id,
       CASE WHEN b.slip_seq_id IS NULL THEN 'insert' WHEN a.slip_seq_id IS NULL THEN 'delete' ELSE 'update' END
         AS change,
       b.amount_rp AS before_amount_rp, a.amount_rp AS after_amount_rp
FROM slip_current b FULL OUTER JOIN a ON b.slip_seq_id = a.slip_seq_id
WHERE b.slip_seq_id IS NULL OR a.slip_seq_id IS NULL
   OR (b.creation_date IS DISTINCT FROM a.creation_date OR b.site_id IS DISTINCT FROM a.site_id
       OR b.start_date IS DISTINCT FROM a.start_date OR b.end_date IS DISTINCT FROM a.end_date
       OR b.duration IS DISTINCT FROM a.duration OR b.item_count IS DISTINCT FROM a.item_count
       OR b.amount_rp IS DISTINCT FROM a.amount_rp OR b.line_count IS DISTINCT FROM a.line_count
       OR b._ingestion_time IS DISTINCT FROM a._ingestion_time OR b._source_file IS DISTINCT FROM a._source_file)"""

CURSOR_BACKLOG_SQL = """
SELECT c.target_table, coalesce(c.watermark, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS watermark,
       (SELECT count(*) FROM slip_changes
        WHERE _INGESTION_TIME > coalesce(c.watermark, TIMESTAMPTZ '1970-01-01 00:00:00+00')) AS waiting_rows,
       (SELECT count(DISTINCT _INGESTION_TIME) FROM slip_changes
        WHERE _INGESTION_TIME > coalesce(c.watermark, TIMESTAMPTZ '1970-01-01 00:00:00+00')) AS waiting_runs,
       (SELECT min(_INGESTION_TIME) FROM slip_changes
        WHERE _INGESTION_TIME > coalesce(c.watermark, TIMESTAMPTZ '1970-01-01 00:00:00+00')) AS oldest_waiting_run
FROM cdc_cursors c"""
