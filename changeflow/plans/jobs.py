"""End-to-end jobs run over the given tables, returning what they stored.

Each function runs the real job (streams drain with the available-now
trigger) in a fresh workspace under the session's checkpoint root, then
reads back the stored result.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions.contract import BRONZE_SCHEMA, FEED_COLUMNS, KEY
from changeflow.operators import fold, merge
from changeflow.plans import cursor, reports
from changeflow.plans import state as state_queries
from changeflow.session import new_workspace
from changeflow.sources import export, landing, layout, snapshots
from changeflow.sources.warehouse import SLIP_CHANGES, Warehouse
from changeflow.streaming import bronze, declarative, scans, silver

DECLARED_FLOW = "slip_silver_declared"
#: Sales matched by site and start; the latest arrival wins, and untidy delete codes count.
SALES_BY_START = declarative.Flow(
    "sales_by_start", "bronze.retail.slip_changes", "silver.retail.sales_by_start", "sequenced",
    keys=["site_id", "start_date"], sequence_by="_ingestion_time",
    delete_when="upper(trim(operation_type)) = 'D'", except_columns=["operation_type", "duration"],
    expectations=[("site_known", "site_id IS NOT NULL"), ("start_known", "start_date IS NOT NULL")])
# Clock used by registered runs so stored ingestion times are reproducible.
RUN_CLOCK = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)

# Reference SQL (DuckDB dialect): round trips return their input unchanged.
STORED_STATE_SQL = "SELECT * FROM slip_current"
WHOLE_LOG_SQL = "SELECT * FROM slip_changes"
HOURLY_CHANGE_VOLUME_SQL = """
SELECT date_trunc('hour', CREATION_DATE) AS window_start, OPERATION_TYPE AS operation_type,
       count(*) AS changes, sum(AMOUNT_RP) AS amount
FROM slip_changes WHERE CREATION_DATE IS NOT NULL GROUP BY 1, 2"""
SALES_BY_START_SQL = """
SELECT slip_seq_id, creation_date, site_id, start_date, end_date, item_count, amount_rp, line_count, _ingestion_time, _source_file
FROM (SELECT SLIP_SEQ_ID AS slip_seq_id, CREATION_DATE AS creation_date, SITE_ID AS site_id, START_DATE AS start_date,
        END_DATE AS end_date, ITEM_COUNT AS item_count, TRY_CAST(CAST(AMOUNT_RP AS VARCHAR) AS DECIMAL(18,2)) AS amount_rp,
        LINE_COUNT AS line_count, _INGESTION_TIME AS _ingestion_time, _SOURCE_FILE AS _source_file, OPERATION_TYPE AS op,
        row_number() OVER (PARTITION BY SITE_ID, START_DATE ORDER BY _INGESTION_TIME DESC NULLS LAST,
          CREATION_DATE DESC NULLS LAST, _SOURCE_FILE DESC NULLS LAST,
          CASE OPERATION_TYPE WHEN 'D' THEN 3 WHEN 'U' THEN 2 WHEN 'I' THEN 1 ELSE 0 END DESC,
          TRY_CAST(CAST(AMOUNT_RP AS VARCHAR) AS DECIMAL(18,2)) DESC NULLS LAST, ITEM_COUNT DESC NULLS LAST, LINE_COUNT DESC NULLS LAST, END_DATE DESC NULLS LAST,
          DURATION DESC NULLS LAST, SLIP_SEQ_ID DESC NULLS LAST, OPERATION_TYPE DESC NULLS LAST) AS rn
      FROM slip_changes WHERE SITE_ID IS NOT NULL AND START_DATE IS NOT NULL)
WHERE rn = 1 AND upper(trim(op)) IS DISTINCT FROM 'D'"""
LOG_BY_DAY_SQL = """
WITH w AS (SELECT coalesce(max(watermark), TIMESTAMPTZ '1970-01-01 00:00:00+00') AS w FROM cdc_cursors WHERE target_table = 'silver.retail.slip_current')
SELECT CAST(_INGESTION_TIME AS DATE) AS day, count(*) AS log_rows, count(*) FILTER (_INGESTION_TIME > w) AS new_rows,
       CAST(_INGESTION_TIME AS DATE) >= CAST(w AS DATE) AS opened
FROM slip_changes, w GROUP BY ALL"""
LOG_FROM_MID_MARCH_SQL = "SELECT * FROM slip_changes WHERE _INGESTION_TIME >= TIMESTAMPTZ '2026-03-15 00:00:00+00'"


def foreach_batch_merge(spark: SparkSession, root: str) -> DataFrame:
    """Strict streaming merge of the whole log into an initially empty current state."""
    wh = Warehouse(spark, root)
    ws = new_workspace(spark, "foreach-batch-merge")
    silver.run_strict_stream(spark, wh.path(SLIP_CHANGES), f"{ws}/target", f"{ws}/checkpoint",
                             quarantine=f"{ws}/quarantine")
    return silver.read_state(spark, f"{ws}/target")


def silver_declarative_sequenced(spark: SparkSession, root: str) -> DataFrame:
    """The declared sequenced flow over the log, starting empty; what readers see."""
    wh = Warehouse(spark, root)
    flow = declarative.load_flow(wh.flows(), DECLARED_FLOW)
    ws = new_workspace(spark, "declared-flow")
    declarative.run_flow(spark, flow, wh.path(SLIP_CHANGES), f"{ws}/target", f"{ws}/checkpoint",
                         view_name="slip_changes_typed")
    return declarative.read_current(spark, f"{ws}/target")


def sales_by_start(spark: SparkSession, root: str) -> DataFrame:
    """Present sales, one per site and start, by a declared flow with its own keys, sequence and delete rule."""
    flow, ws = SALES_BY_START, new_workspace(spark, "sales-by-start")
    declarative.run_flow(spark, flow, Warehouse(spark, root).path(SLIP_CHANGES), f"{ws}/target", f"{ws}/checkpoint")
    return declarative.read_current(spark, f"{ws}/target", flow.keys)


def stream_site_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per-site current sales kept up to date from the stream under sequenced rules."""
    wh = Warehouse(spark, root)
    flow = declarative.load_flow(wh.flows(), DECLARED_FLOW)
    ws = new_workspace(spark, "site-totals")
    declarative.run_flow(spark, flow, wh.path(SLIP_CHANGES), f"{ws}/state", f"{ws}/checkpoint",
                         site_totals=f"{ws}/totals")
    return declarative.read_site_totals(spark, f"{ws}/totals")


def hourly_change_volume_stream(spark: SparkSession, root: str) -> DataFrame:
    wh = Warehouse(spark, root)
    ws = new_workspace(spark, "hourly-volume")
    return scans.run_hourly_volume(spark, wh.path(SLIP_CHANGES), f"{ws}/result", f"{ws}/checkpoint")


def table_stream_scan(spark: SparkSession, root: str) -> DataFrame:
    """The log read as a stream from its start until drained; all batches together."""
    wh = Warehouse(spark, root)
    ws = new_workspace(spark, "stream-scan")
    return scans.drain_bronze(spark, wh.path(SLIP_CHANGES), f"{ws}/out", f"{ws}/checkpoint")


def change_view(spark: SparkSession, root: str) -> DataFrame:
    """The typed change stream registered by name, consumed through that name."""
    wh = Warehouse(spark, root)
    ws = new_workspace(spark, "change-view")
    scans.typed_change_view(spark, wh.path(SLIP_CHANGES), "slip_changes_typed")
    scans.drain(spark.table("slip_changes_typed"), f"{ws}/out", f"{ws}/checkpoint")
    return spark.read.parquet(f"{ws}/out")


def table_snapshot_scan(spark: SparkSession, root: str) -> DataFrame:
    return Warehouse(spark, root).current()


def external_table_create(spark: SparkSession, root: str, name: str | None = None) -> DataFrame:
    """Register the log under a name at its location (only if absent) and read through the name.

    The default name has a mark of the location, so that each folder has a table of its own.
    """
    wh = Warehouse(spark, root)
    location = wh.path(SLIP_CHANGES)
    name = name or f"bronze.retail.slip_changes_{hashlib.sha1(location.encode()).hexdigest()[:8]}"
    schema = wh.changes().schema
    snapshots.register_external(spark, name, location, schema)
    snapshots.register_external(spark, name, location, schema)
    return spark.table(snapshots.table_ref(name))


def csv_feed_export(spark: SparkSession, root: str) -> DataFrame:
    """The current state exported as a CSV feed and read back with its schema."""
    wh = Warehouse(spark, root)
    ws = new_workspace(spark, "csv-export")
    cur = wh.current()
    path = export.export_csv(cur, ws, " Slip_Current ")
    return export.read_csv_feed(spark, path, cur.schema)


def clustered_write(spark: SparkSession, root: str) -> DataFrame:
    """The current state written with disjoint, sorted key ranges per file, read back."""
    ws = new_workspace(spark, "clustered")
    layout.clustered_write(Warehouse(spark, root).current(), f"{ws}/table", [KEY])
    return spark.read.parquet(f"{ws}/table")


def clustered_two_ways(spark: SparkSession, root: str) -> DataFrame:
    """The current state laid out for lookups by slip and by site, read back with the number of each row's file."""
    ws = new_workspace(spark, "two-ways")
    layout.write_two_ways(Warehouse(spark, root).current(), f"{ws}/table", KEY, "site_id")
    number = F.regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("int")
    return spark.read.parquet(f"{ws}/table").select("*", number.alias("file_no"))


def sized_write(spark: SparkSession, root: str) -> DataFrame:
    """The log written as a few evenly sized files, read back."""
    ws = new_workspace(spark, "sized")
    layout.sized_write(Warehouse(spark, root).changes(), f"{ws}/table")
    return spark.read.parquet(f"{ws}/table")


def log_by_day(spark: SparkSession, root: str) -> DataFrame:
    """The log stored by ingestion day; per day its rows, those later than the cursor, and whether reading these opened it."""
    wh = Warehouse(spark, root)
    path = f"{new_workspace(spark, 'log-by-day')}/log"
    bronze.append_rows(wh.changes(), path, "log")
    since = cursor.read_cursor(wh.cursors(), "silver.retail.slip_current")
    stored = bronze.read_days(spark, path).groupBy(bronze.DAY).agg(F.count(F.lit(1)).alias("log_rows"))
    read = bronze.read_days(spark, path, after=since).groupBy(bronze.DAY).agg(F.count_if(F.col(bronze.TIME) > F.lit(since)).alias("new_rows"))
    return stored.join(read, bronze.DAY, "left").select(
        F.col(bronze.DAY).alias("day"), "log_rows", F.coalesce("new_rows", F.lit(0)).alias("new_rows"), F.col("new_rows").isNotNull().alias("opened"))


def invalid_change_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Rows no merge can apply, with a reason, written to their own table and read back."""
    ws = new_workspace(spark, "quarantine")
    reports.invalid_changes(Warehouse(spark, root).changes()).write.mode("errorifexists").parquet(f"{ws}/quarantine")
    return spark.read.parquet(f"{ws}/quarantine")


def workbook_feed_export(spark: SparkSession, root: str) -> DataFrame:
    """Landed lines exported as one CSV folder per feed (trimmed lower-case name), read back.

    Every record carries the feed's columns bound by name, the operation code
    (``I`` where the file has none), its file and line.
    """
    wh = Warehouse(spark, root)
    ws = new_workspace(spark, "feeds")
    lines = wh.landing_lines()
    feeds = wh.landing_files().select("file_path", F.lower(F.trim("feed_name")).alias("feed"))
    bound = landing.with_headers(lines).join(feeds, "file_path", "left")
    values = [landing.bound(c).alias(c) for c in FEED_COLUMNS if c != "OPERATION_TYPE"]
    records = bound.select("feed", "file_path", "line_no", *values,
                           landing.operation_or_insert().alias("OPERATION_TYPE"))
    written = export.export_feeds(records, ws)
    schema = records.drop("feed").schema
    back = export.read_feeds(spark, ws, schema, [p.rsplit("/", 1)[1] for p in written])
    return back.select("feed", "file_path", "line_no", F.col("OPERATION_TYPE").alias("operation_type"))


def initial_load_merge(spark: SparkSession, root: str, run_time: dt.datetime = RUN_CLOCK) -> DataFrame:
    """Merge the landed initial-load feed (no operation column) into the stored state as inserts."""
    wh = Warehouse(spark, root)
    files = wh.landing_files().where(F.lower(F.trim("feed_name")) == "transactions").select("file_path")
    lines = wh.landing_lines().join(files, "file_path", "left_semi")
    bound = landing.with_headers(lines)
    feed = [f for f in BRONZE_SCHEMA.fields if f.name not in ("_INGESTION_TIME", "_SOURCE_FILE", "OPERATION_TYPE")]
    typed = bound.select(*[landing.parse_as(landing.bound(f.name), f.dataType).alias(f.name) for f in feed],
                         landing.operation_or_insert().alias("OPERATION_TYPE"),
                         F.lit(run_time).cast("timestamp").alias("_INGESTION_TIME"),
                         F.col("file_path").alias("_SOURCE_FILE"))
    # Rows without a key can't be merged; they are kept apart for repair.
    fold.null_key_rows(typed, ["SLIP_SEQ_ID"]).write.parquet(f"{new_workspace(spark, 'initial-load')}/null-keys")
    return merge.cdc_merge(wh.current(), typed)


def inferred_landing_schema_stored(spark: SparkSession, root: str) -> DataFrame:
    """Infer the landing schema, store it, and widen it on a second run (adds only new columns)."""
    wh = Warehouse(spark, root)
    ws = new_workspace(spark, "schema")
    table = landing.infer_schema_table(wh.landing_lines(), wh.landing_files())
    first = landing.schema_from_table(table.collect())
    bronze.save_schema(spark, ws, first)
    bronze.save_schema(spark, ws, landing.widen(bronze.load_schema(spark, ws), first))
    stored = bronze.load_schema(spark, ws)
    return spark.createDataFrame([(f.name, f.dataType.simpleString(), i + 1) for i, f in enumerate(stored.fields)],
                                 "column_name string, data_type string, position int")


STREAM_SITE_TOTALS_SQL = f"""
WITH s AS ({state_queries.DECLARED_FLOW_STATE_SQL})
SELECT site_id, count(*) AS slips, CAST(sum(amount_rp) AS DECIMAL(28,2)) AS amount_rp FROM s GROUP BY 1"""

# Data lines per landed file: line 2 on, not empty once a trailing carriage return is dropped.
LANDED_LINES_PER_FILE_SQL = """
SELECT file_path, count(*) AS rows FROM landing_lines
WHERE line_no > 1 AND regexp_replace(line, '\r$', '') <> '' GROUP BY 1"""
