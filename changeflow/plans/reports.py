"""Audit and activity reports over the bronze change log and the current state.

All of these are aggregations the optimizer can split into partial and final
steps, so a hot site or a slip that keeps re-sending updates is combined on
the map side before anything is shuffled. Totals used as denominators come
from scalar subqueries, never from joins against a one-row frame.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.functions.contract import (DELETE, INSERT, KEY, UPDATE, amount_decimal, change_order,
                                           contract_cast)
from changeflow.functions.text import folded_label
from changeflow.operators import fold
from changeflow.operators.latest import free_name, latest_per_key
from changeflow.plans import state as state_queries
from changeflow.sources.warehouse import Warehouse

log = logging.getLogger("changeflow.reports")

AMOUNT_SUM = "decimal(28,2)"


# --- operation mix --------------------------------------------------------

def operation_counts_of(latest: DataFrame, operation: str = "OPERATION_TYPE") -> DataFrame:
    """Rows per operation code exactly as written, plus a '*' total row, in one pass.

    A rollup computes both levels from the same partial aggregate; the
    grouping flag tells the total apart from a group whose code is null.
    """
    return (latest.rollup(operation)
            .agg(F.count(F.lit(1)).alias("changes"), F.grouping(operation).alias("_total"))
            .select(F.when(F.col("_total") == 1, F.lit("*")).otherwise(F.col(operation)).alias("operation_type"),
                    F.col("changes").cast("bigint")))


def log_operation_counts(counts: DataFrame, label: str) -> dict:
    """Collect the (at most a few dozen) per-operation counts and log them."""
    result = {r["operation_type"]: r["changes"] for r in counts.collect()}
    log.info("%s: operation counts %s", label, result)
    return result


def operation_counts(spark: SparkSession, root: str) -> DataFrame:
    """Changes per operation after collapsing to each slip's latest change."""
    latest = latest_per_key(Warehouse(spark, root).changes(), ["SLIP_SEQ_ID"])
    counts = operation_counts_of(latest)
    logged = log_operation_counts(counts, "latest change of each slip")
    return spark.createDataFrame(list(logged.items()), counts.schema)


def operation_mix_by_site(spark: SparkSession, root: str) -> DataFrame:
    """Raw change activity per (site, operation) before any deduplication."""
    ch = Warehouse(spark, root).changes()
    return (ch.groupBy("SITE_ID", "OPERATION_TYPE")
            .agg(F.count(F.lit(1)).alias("changes"),
                 F.countDistinct("SLIP_SEQ_ID").alias("slips"),
                 F.sum("AMOUNT_RP").alias("amount"))
            .select(F.col("SITE_ID").alias("site_id"), F.col("OPERATION_TYPE").alias("operation_type"),
                    "changes", "slips", "amount"))


def approx_distinct_slips_per_site(spark: SparkSession, root: str, lg_registers: int = 14) -> DataFrame:
    """Exact change count and a distinct-slip estimate per site, in one pass.

    Every site gets a sketch that is merged map-side, so the hot site costs one
    small sketch. Small sites are counted all but exactly, as the sketch stays
    sparse; with 2^14 registers the error of large ones is about 1%.
    """
    sketch = F.hll_sketch_agg("SLIP_SEQ_ID", lg_registers)
    return (Warehouse(spark, root).changes().groupBy(F.col("SITE_ID").alias("site_id"))
            .agg(F.count(F.lit(1)).alias("changes"),
                 F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("bigint").alias("slips")))


def top_changed_slips(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The k slips with most change rows (hot keys), with their share of the log."""
    ch = Warehouse(spark, root).changes()
    total = ch.select(F.count(F.lit(1))).scalar()
    per_key = (ch.where(F.col("SLIP_SEQ_ID").isNotNull())
               .groupBy("SLIP_SEQ_ID").agg(F.count(F.lit(1)).alias("changes")))
    top = per_key.orderBy(F.desc("changes"), F.asc("SLIP_SEQ_ID")).limit(k)
    rank = Window.orderBy(F.desc("changes"), F.asc("SLIP_SEQ_ID"))
    return top.select(F.row_number().over(rank).alias("rank"),
                      F.col("SLIP_SEQ_ID").alias("slip_seq_id"), "changes",
                      (F.col("changes") / total).cast("double").alias("share"))


# --- file and run audits --------------------------------------------------

def source_file_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per landing file: rows, operation split, distinct keys, sequence and run ranges."""
    ch = Warehouse(spark, root).changes()
    op = F.col("OPERATION_TYPE")
    return (ch.groupBy("_SOURCE_FILE")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(op == INSERT).alias("inserts"),
                 F.count_if(op == UPDATE).alias("updates"),
                 F.count_if(op == DELETE).alias("deletes"),
                 F.count_if(op.isNull() | ~op.isin(INSERT, UPDATE, DELETE)).alias("other_ops"),
                 F.countDistinct("SLIP_SEQ_ID").alias("distinct_keys"),
                 F.min("CREATION_DATE").alias("min_creation"),
                 F.max("CREATION_DATE").alias("max_creation"),
                 F.min("_INGESTION_TIME").alias("first_ingested"),
                 F.max("_INGESTION_TIME").alias("last_ingested"))
            .withColumnRenamed("_SOURCE_FILE", "source_file"))


def replayed_source_files(spark: SparkSession, root: str) -> DataFrame:
    """Landing files appended by more than one ingestion run."""
    ch = Warehouse(spark, root).changes()
    return (ch.groupBy("_SOURCE_FILE")
            .agg(F.countDistinct("_INGESTION_TIME").alias("runs"),
                 F.min("_INGESTION_TIME").alias("first_ingested"),
                 F.max("_INGESTION_TIME").alias("last_ingested"),
                 F.count(F.lit(1)).alias("rows"))
            .where(F.col("runs") >= 2)
            .select(F.col("_SOURCE_FILE").alias("source_file"), "runs", "first_ingested",
                    "last_ingested", "rows"))


def exact_duplicate_changes(spark: SparkSession, root: str) -> DataFrame:
    """Change rows occurring more than once, identical in every column.

    Most rows occur once. Counting short hashes sets them aside, so that only
    rows whose hash repeats are held as whole rows while they are grouped.
    """
    ch = Warehouse(spark, root).changes()
    mark = free_name(ch, "_hash")
    marked = ch.withColumn(mark, F.xxhash64(*ch.columns))
    repeated = marked.groupBy(mark).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
    return (marked.join(repeated, mark, "left_semi")
            .groupBy(*ch.columns).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2)
            .select(F.col("SLIP_SEQ_ID").alias("slip_seq_id"), F.col("OPERATION_TYPE").alias("operation_type"),
                    F.col("CREATION_DATE").alias("creation_date"), F.col("_SOURCE_FILE").alias("source_file"),
                    F.col("_INGESTION_TIME").alias("ingestion_time"), "copies"))


def orphan_changes(spark: SparkSession, root: str) -> DataFrame:
    """Updates and deletes of slips never inserted, neither stored nor in the log."""
    wh = Warehouse(spark, root)
    ch = wh.changes()
    inserted = ch.where(F.col("OPERATION_TYPE") == INSERT).select(F.col("SLIP_SEQ_ID").alias("_known"))
    known = wh.current().select(F.col(KEY).alias("_known")).unionByName(inserted).distinct()
    return (ch.where(F.col("OPERATION_TYPE").isin(UPDATE, DELETE) & F.col("SLIP_SEQ_ID").isNotNull())
            .join(known, F.col("SLIP_SEQ_ID") == F.col("_known"), "left_anti")
            .select(F.col("SLIP_SEQ_ID").alias("slip_seq_id"), F.col("OPERATION_TYPE").alias("operation_type"),
                    F.col("CREATION_DATE").alias("creation_date"), F.col("_SOURCE_FILE").alias("source_file")))


# --- timing and payment mix ----------------------------------------------

def ingestion_lag_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Per UTC ingestion day: rows and approximate p50/p90/p99 of creation-to-ingestion lag."""
    ch = Warehouse(spark, root).changes()
    lag = ((F.unix_micros("_INGESTION_TIME") - F.unix_micros("CREATION_DATE")) / F.lit(1_000_000.0))
    q = F.percentile_approx(lag, [0.5, 0.9, 0.99], accuracy)
    return (ch.where(F.col("CREATION_DATE").isNotNull() & F.col("_INGESTION_TIME").isNotNull())
            .groupBy(F.to_date("_INGESTION_TIME").alias("day"))
            .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
            .select("day", "rows", F.col("q")[0].cast("double").alias("p50"),
                    F.col("q")[1].cast("double").alias("p90"), F.col("q")[2].cast("double").alias("p99")))


def tender_mix_daily(spark: SparkSession, root: str) -> DataFrame:
    """Changes per normalized tender type per UTC ingestion day.

    Rows are first counted per raw value, so the Unicode folding (a pandas UDF)
    runs over distinct (day, value) pairs only; then the folded labels merge.
    """
    ch = Warehouse(spark, root).changes()
    raw = ch.groupBy(F.to_date("_INGESTION_TIME").alias("day"), F.col("TENDER_TYPE").alias("raw")) \
            .agg(F.count(F.lit(1)).alias("n"))
    return (raw.withColumn("tender", folded_label(F.col("raw")))
            .groupBy("day", "tender").agg(F.sum("n").cast("bigint").alias("changes")))


# --- current-state sales ---------------------------------------------------

def sales_by_site(current: DataFrame) -> DataFrame:
    return (current.groupBy("site_id")
            .agg(F.count(F.lit(1)).alias("slips"),
                 F.sum("item_count").cast("bigint").alias("item_count"),
                 F.sum("amount_rp").cast(AMOUNT_SUM).alias("amount_rp")))


def site_current_sales(spark: SparkSession, root: str) -> DataFrame:
    """Slips, items and amount per site in the strict current state."""
    return sales_by_site(state_queries.strict_state(spark, root))


def site_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    """Slips and amount per site and UTC sale day in the sequenced current state."""
    cur = state_queries.sequenced_state(spark, root)
    return (cur.groupBy("site_id", F.to_date("start_date").alias("sale_day"))
            .agg(F.count(F.lit(1)).alias("slips"), F.sum("amount_rp").cast(AMOUNT_SUM).alias("amount_rp")))


def site_net_change(spark: SparkSession, root: str) -> DataFrame:
    """Per site: slips and amount in the stored state versus after the whole log."""
    before = Warehouse(spark, root).current().groupBy("site_id").agg(
        F.count(F.lit(1)).alias("slips_before"), F.sum("amount_rp").cast(AMOUNT_SUM).alias("amount_before"))
    after = state_queries.sequenced_state(spark, root).groupBy("site_id").agg(
        F.count(F.lit(1)).alias("slips_after"), F.sum("amount_rp").cast(AMOUNT_SUM).alias("amount_after"))
    j = before.alias("b").join(after.alias("a"), F.col("b.site_id").eqNullSafe(F.col("a.site_id")), "full_outer")
    diff = (F.coalesce(F.col("amount_after"), F.lit(0)) - F.coalesce(F.col("amount_before"), F.lit(0)))
    return j.select(F.coalesce(F.col("b.site_id"), F.col("a.site_id")).alias("site_id"),
                    F.coalesce(F.col("slips_before"), F.lit(0)).cast("bigint").alias("slips_before"),
                    F.coalesce(F.col("slips_after"), F.lit(0)).cast("bigint").alias("slips_after"),
                    "amount_before", "amount_after", diff.cast("decimal(29,2)").alias("amount_diff"))


def approx_site_amount_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Per site: approximate median and 90th percentile of amounts in the sequenced state."""
    cur = state_queries.sequenced_state(spark, root).where(F.col("amount_rp").isNotNull())
    q = F.percentile_approx(F.col("amount_rp").cast("double"), [0.5, 0.9], accuracy)
    return (cur.groupBy("site_id").agg(F.count(F.lit(1)).alias("slips"), q.alias("q"))
            .select("site_id", "slips", F.col("q")[0].cast("double").alias("p50"),
                    F.col("q")[1].cast("double").alias("p90")))


# --- per-slip history --------------------------------------------------------

def change_history(changes: DataFrame) -> DataFrame:
    """Each slip's distinct changes as numbered validity intervals, earliest first.

    A slip that re-sends changes all day would put its whole history in one
    task under a plain per-key window. The rows are therefore numbered inside
    (slip, creation hour) buckets, which the change order never interleaves
    because it sorts on the creation time first; per-bucket counts (a few per
    slip and hour) then give each bucket its offset and the next bucket's
    first sequence for the interval end.
    """
    # Copies collapse first, in a map-side partial aggregate, so even a huge
    # group of identical rows never reaches one task.
    rows = (changes.where(F.col("SLIP_SEQ_ID").isNotNull() & F.col("CREATION_DATE").isNotNull())
            .dropDuplicates()
            .withColumn("_bucket", F.date_trunc("hour", "CREATION_DATE")))
    earliest_first = change_order(rows, ["SLIP_SEQ_ID", "_bucket"], latest_first=False)
    in_bucket = Window.partitionBy("SLIP_SEQ_ID", "_bucket").orderBy(*earliest_first)
    local = (rows.withColumn("_n", F.row_number().over(in_bucket))
                 .withColumn("_next", F.lead("CREATION_DATE").over(in_bucket)))
    buckets = local.groupBy("SLIP_SEQ_ID", "_bucket").agg(F.count(F.lit(1)).alias("_size"),
                                                          F.min("CREATION_DATE").alias("_first"))
    across = Window.partitionBy("SLIP_SEQ_ID").orderBy("_bucket")
    buckets = (buckets
               .withColumn("_offset", F.coalesce(F.sum("_size").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .withColumn("_next_first", F.lead("_first").over(across))
               .withColumn("_total", F.sum("_size").over(Window.partitionBy("SLIP_SEQ_ID"))))
    j = local.join(buckets, ["SLIP_SEQ_ID", "_bucket"])
    version = (F.col("_offset") + F.col("_n")).cast("int")
    return j.select(
        F.col("SLIP_SEQ_ID").alias("slip_seq_id"), version.alias("version"),
        F.col("OPERATION_TYPE").alias("operation_type"),
        F.col("CREATION_DATE").alias("valid_from"),
        F.coalesce(F.col("_next"), F.col("_next_first")).alias("valid_to"),
        amount_decimal(F.col("AMOUNT_RP")).alias("amount_rp"),
        ((F.col("_offset") + F.col("_n") == F.col("_total"))
         & ~F.coalesce(F.col("OPERATION_TYPE") == DELETE, F.lit(False))).alias("is_current"))


def slip_change_history(spark: SparkSession, root: str) -> DataFrame:
    return change_history(Warehouse(spark, root).changes())


def sequence_ties(spark: SparkSession, root: str) -> DataFrame:
    """Slips whose greatest sequence is shared by different changes (winner rests on tie-breaks)."""
    ch = Warehouse(spark, root).changes()
    rows = ch.where(F.col("SLIP_SEQ_ID").isNotNull() & F.col("CREATION_DATE").isNotNull()).dropDuplicates()
    per_seq = rows.groupBy("SLIP_SEQ_ID", "CREATION_DATE").agg(
        F.count(F.lit(1)).alias("tied_rows"),
        F.array_sort(F.collect_set("OPERATION_TYPE")).alias("operations"))
    top = latest_per_key(per_seq, ["SLIP_SEQ_ID"], [F.col("CREATION_DATE").desc()])
    return top.where(F.col("tied_rows") >= 2).select(
        F.col("SLIP_SEQ_ID").alias("slip_seq_id"), F.col("CREATION_DATE").alias("creation_date"),
        "tied_rows", "operations")


# --- sequenced state internals ------------------------------------------------

def delete_tombstones(spark: SparkSession, root: str) -> DataFrame:
    """Delete markers the sequenced state keeps, and whether the slip was stored before."""
    wh = Warehouse(spark, root)
    cur = wh.current()
    winners = fold.sequenced_winners(cur, contract_cast(wh.changes()))
    markers = winners.where(F.col("operation_type") == DELETE)
    stored = cur.select(KEY, F.lit(True).alias("_stored"))
    return (markers.join(stored, KEY, "left")
            .select(KEY, F.col("creation_date").alias("deleted_at"),
                    F.col("_ingestion_time").alias("ingestion_time"),
                    F.coalesce(F.col("_stored"), F.lit(False)).alias("was_stored")))


def invalid_reason() -> Column:
    """Why no merge can apply a bronze row correctly; null for a sound one."""
    op = F.col("OPERATION_TYPE")
    return (F.when(F.col("SLIP_SEQ_ID").isNull(), "null_key")
            .when(F.col("CREATION_DATE").isNull(), "null_sequence")
            .when(op.isNull() | ~op.isin(INSERT, UPDATE, DELETE), "bad_operation")
            .when(F.col("AMOUNT_RP").isNotNull() & amount_decimal(F.col("AMOUNT_RP")).isNull(), "amount_overflow"))


def invalid_changes(changes: DataFrame) -> DataFrame:
    """Rows no merge can apply correctly, each with its first failing reason."""
    return (changes.withColumn("reason", invalid_reason()).where(F.col("reason").isNotNull())
            .select("SLIP_SEQ_ID", "CREATION_DATE", "OPERATION_TYPE", "AMOUNT_RP", "_SOURCE_FILE",
                    "_INGESTION_TIME", "reason"))


# Reference SQL (DuckDB dialect, tables as views under their names) stating
# what the reports above return; the tests compare the Spark results with it.
OPERATION_MIX_BY_SITE_SQL = """
SELECT SITE_ID AS site_id, OPERATION_TYPE AS operation_type, count(*) AS changes,
       count(DISTINCT SLIP_SEQ_ID) AS slips, sum(AMOUNT_RP) AS amount
FROM slip_changes GROUP BY ALL"""

REPLAYED_SOURCE_FILES_SQL = """
SELECT _SOURCE_FILE AS source_file, count(DISTINCT _INGESTION_TIME) AS runs,
       min(_INGESTION_TIME) AS first_ingested, max(_INGESTION_TIME) AS last_ingested, count(*) AS rows
FROM slip_changes GROUP BY 1 HAVING count(DISTINCT _INGESTION_TIME) >= 2"""

SOURCE_FILE_AUDIT_SQL = """
SELECT _SOURCE_FILE AS source_file, count(*) AS rows,
       count(*) FILTER (WHERE OPERATION_TYPE = 'I') AS inserts,
       count(*) FILTER (WHERE OPERATION_TYPE = 'U') AS updates,
       count(*) FILTER (WHERE OPERATION_TYPE = 'D') AS deletes,
       count(*) FILTER (WHERE OPERATION_TYPE IS NULL OR OPERATION_TYPE NOT IN ('I','U','D')) AS other_ops,
       count(DISTINCT SLIP_SEQ_ID) AS distinct_keys, min(CREATION_DATE) AS min_creation,
       max(CREATION_DATE) AS max_creation, min(_INGESTION_TIME) AS first_ingested,
       max(_INGESTION_TIME) AS last_ingested
FROM slip_changes GROUP BY 1"""

EXACT_DUPLICATE_CHANGES_SQL = """
SELECT SLIP_SEQ_ID AS slip_seq_id, OPERATION_TYPE AS operation_type, CREATION_DATE AS creation_date,
       _SOURCE_FILE AS source_file, _INGESTION_TIME AS ingestion_time, count(*) AS copies
FROM slip_changes
GROUP BY SLIP_SEQ_ID, CREATION_DATE, SITE_ID, START_DATE, END_DATE, DURATION, ITEM_COUNT, AMOUNT_RP,
         LINE_COUNT, OPERATION_TYPE, _INGESTION_TIME, _SOURCE_FILE, TENDER_TYPE
HAVING count(*) >= 2"""

ORPHAN_CHANGES_SQL = """
SELECT SLIP_SEQ_ID AS slip_seq_id, OPERATION_TYPE AS operation_type, CREATION_DATE AS creation_date,
       _SOURCE_FILE AS source_file FROM slip_changes
WHERE OPERATION_TYPE IN ('U','D') AND SLIP_SEQ_ID IS NOT NULL
  AND SLIP_SEQ_ID NOT IN (SELECT slip_seq_id FROM slip_current)
  AND SLIP_SEQ_ID NOT IN (SELECT SLIP_SEQ_ID FROM slip_changes
                          WHERE OPERATION_TYPE = 'I' AND SLIP_SEQ_ID IS NOT NULL)"""

TOP_CHANGED_SLIPS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, k) AS INT) AS rank, k AS slip_seq_id, n AS changes,
       n / (SELECT count(*) FROM slip_changes) AS share
FROM (SELECT SLIP_SEQ_ID AS k, count(*) AS n FROM slip_changes WHERE SLIP_SEQ_ID IS NOT NULL GROUP BY 1)
ORDER BY n DESC, k LIMIT 20"""

OPERATION_COUNTS_SQL = """
WITH latest AS (
  SELECT OPERATION_TYPE, row_number() OVER (PARTITION BY SLIP_SEQ_ID ORDER BY
    CREATION_DATE DESC NULLS LAST, _INGESTION_TIME DESC NULLS LAST, _SOURCE_FILE DESC NULLS LAST,
    CASE OPERATION_TYPE WHEN 'D' THEN 3 WHEN 'U' THEN 2 WHEN 'I' THEN 1 ELSE 0 END DESC,
    AMOUNT_RP DESC NULLS LAST, ITEM_COUNT DESC NULLS LAST, LINE_COUNT DESC NULLS LAST,
    END_DATE DESC NULLS LAST, START_DATE DESC NULLS LAST, SITE_ID DESC NULLS LAST,
    DURATION DESC NULLS LAST, TENDER_TYPE DESC NULLS LAST, OPERATION_TYPE DESC NULLS LAST) AS rn
  FROM slip_changes)
SELECT OPERATION_TYPE AS operation_type, count(*) AS changes FROM latest WHERE rn = 1 GROUP BY 1
UNION ALL SELECT '*', count(*) FROM latest WHERE rn = 1"""

INVALID_CHANGES_SQL = """
SELECT SLIP_SEQ_ID, CREATION_DATE, OPERATION_TYPE, AMOUNT_RP, _SOURCE_FILE, _INGESTION_TIME,
  CASE WHEN SLIP_SEQ_ID IS NULL THEN 'null_key' WHEN CREATION_DATE IS NULL THEN 'null_sequence'
       WHEN OPERATION_TYPE IS NULL OR OPERATION_TYPE NOT IN ('I','U','D') THEN 'bad_operation'
       ELSE 'amount_overflow' END AS reason
FROM slip_changes WHERE SLIP_SEQ_ID IS NULL OR CREATION_DATE IS NULL OR OPERATION_TYPE IS NULL
  OR OPERATION_TYPE NOT IN ('I','U','D')
  OR (AMOUNT_RP IS NOT NULL AND TRY_CAST(CAST(AMOUNT_RP AS VARCHAR) AS DECIMAL(18,2)) IS NULL)"""

SLIP_CHANGE_HISTORY_SQL = """
WITH d AS (SELECT DISTINCT * FROM slip_changes WHERE SLIP_SEQ_ID IS NOT NULL AND CREATION_DATE IS NOT NULL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY SLIP_SEQ_ID ORDER BY
    CREATION_DATE ASC NULLS FIRST, _INGESTION_TIME ASC NULLS FIRST, _SOURCE_FILE ASC NULLS FIRST,
    CASE OPERATION_TYPE WHEN 'D' THEN 3 WHEN 'U' THEN 2 WHEN 'I' THEN 1 ELSE 0 END ASC,
    AMOUNT_RP ASC NULLS FIRST, ITEM_COUNT ASC NULLS FIRST, LINE_COUNT ASC NULLS FIRST,
    END_DATE ASC NULLS FIRST, START_DATE ASC NULLS FIRST, SITE_ID ASC NULLS FIRST,
    DURATION ASC NULLS FIRST, TENDER_TYPE ASC NULLS FIRST, OPERATION_TYPE ASC NULLS FIRST) AS v,
    count(*) OVER (PARTITION BY SLIP_SEQ_ID) AS n
  FROM d)
SELECT SLIP_SEQ_ID AS slip_seq_id, CAST(v AS INT) AS version, OPERATION_TYPE AS operation_type,
       CREATION_DATE AS valid_from,
       lead(CREATION_DATE) OVER (PARTITION BY SLIP_SEQ_ID ORDER BY v) AS valid_to,
       TRY_CAST(CAST(AMOUNT_RP AS VARCHAR) AS DECIMAL(18,2)) AS amount_rp,
       (v = n AND OPERATION_TYPE IS DISTINCT FROM 'D') AS is_current
FROM r"""

SEQUENCE_TIES_SQL = """
WITH d AS (SELECT DISTINCT * FROM slip_changes WHERE SLIP_SEQ_ID IS NOT NULL AND CREATION_DATE IS NOT NULL),
top AS (SELECT SLIP_SEQ_ID, max(CREATION_DATE) AS cd FROM d GROUP BY 1)
SELECT d.SLIP_SEQ_ID AS slip_seq_id, top.cd AS creation_date, count(*) AS tied_rows,
       list_sort(list_distinct(list(OPERATION_TYPE) FILTER (WHERE OPERATION_TYPE IS NOT NULL))) AS operations
FROM d JOIN top ON d.SLIP_SEQ_ID = top.SLIP_SEQ_ID AND d.CREATION_DATE = top.cd
GROUP BY 1, 2 HAVING count(*) >= 2"""

SITE_DAILY_SALES_SQL = f"""
WITH s AS ({state_queries.SEQUENCED_STATE_SQL})
SELECT site_id, CAST(timezone('UTC', start_date) AS DATE) AS sale_day, count(*) AS slips,
       CAST(sum(amount_rp) AS DECIMAL(28,2)) AS amount_rp
FROM s GROUP BY 1, 2"""

SITE_NET_CHANGE_SQL = f"""
WITH a AS ({state_queries.SEQUENCED_STATE_SQL}),
b AS (SELECT site_id, count(*) AS n, CAST(sum(amount_rp) AS DECIMAL(28,2)) AS amt FROM slip_current GROUP BY 1),
c AS (SELECT site_id, count(*) AS n, CAST(sum(amount_rp) AS DECIMAL(28,2)) AS amt FROM a GROUP BY 1)
SELECT coalesce(b.site_id, c.site_id) AS site_id, coalesce(b.n, 0) AS slips_before, coalesce(c.n, 0) AS slips_after,
       b.amt AS amount_before, c.amt AS amount_after,
       CAST(coalesce(c.amt, 0) - coalesce(b.amt, 0) AS DECIMAL(29,2)) AS amount_diff
FROM b FULL OUTER JOIN c ON b.site_id IS NOT DISTINCT FROM c.site_id"""

DELETE_TOMBSTONES_SQL = f"""
WITH w AS ({state_queries.SEQUENCED_WINNERS_SQL})
SELECT w.slip_seq_id, w.creation_date AS deleted_at, w._ingestion_time AS ingestion_time,
       w.slip_seq_id IN (SELECT slip_seq_id FROM slip_current) AS was_stored
FROM w WHERE w.operation_type = 'D'"""
