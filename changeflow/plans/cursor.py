"""Batch silver job tracked by a stored cursor instead of a stream checkpoint.

A control table holds one ``(target_table, watermark)`` row per target. A run
reads the cursor, takes the bronze rows whose watermark column is strictly
greater (bounded above by the greatest value seen at the start, so the cursor
describes exactly what was merged), merges them, writes the target, and only
then upserts the cursor. A crash between the two writes leaves the old cursor;
the rerun recognises the already stored version by its note and only writes
the cursor, so the result is the same. The target is bucketed by key, so a
run reads and rewrites only the buckets its slice touches.

The cursor is a single value read once on the driver: turning it into a
literal lets Parquet skip every row group at or below it.
"""

from __future__ import annotations

import datetime as dt
import logging
import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.functions.contract import EPOCH, KEY, SILVER_SCHEMA
from changeflow.operators import fold, merge
from changeflow.sources import fs, snapshots
from changeflow.sources.keyed import BUCKETS, KeyedTable
from changeflow.streaming.bronze import TIME, read_bronze

log = logging.getLogger("changeflow.silver_batch")

CONTROL_SCHEMA = T.StructType([T.StructField("target_table", T.StringType()),
                               T.StructField("watermark", T.TimestampType())])
EPOCH_TS = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def cursor_rows(control: DataFrame, targets: list[str]) -> DataFrame:
    """(target_table, watermark) for each name; a missing row or null value gives 1970-01-01."""
    spark = control.sparkSession
    names = spark.createDataFrame([(t,) for t in targets], "target_table string")
    stored = control.groupBy("target_table").agg(F.max("watermark").alias("stored"))
    return (names.join(stored, "target_table", "left")
            .select("target_table",
                    F.coalesce(F.col("stored"), F.to_timestamp(F.lit(EPOCH))).alias("watermark")))


def read_cursor(control: DataFrame, target: str) -> dt.datetime:
    """The stored cursor of one target as a driver-side value (one row, one column)."""
    row = (control.where(F.col("target_table") == F.lit(target))
           .agg(F.max("watermark").alias("w")).collect()[0])
    return row["w"] or EPOCH_TS


def advance_cursor(control: DataFrame, target: str, watermark: dt.datetime) -> DataFrame:
    """The control table with ``target``'s row replaced (or added) by the new watermark."""
    spark = control.sparkSession
    new = spark.createDataFrame([(target, watermark)], CONTROL_SCHEMA)
    return merge.upsert_all(control, new, ["target_table"])


def backlog_stats(source: DataFrame, column: str, cursor: dt.datetime) -> DataFrame:
    """One pass: all rows, rows newer than the cursor, and the newest value among them."""
    c = F.col(column)
    newer = c > F.lit(cursor)
    return source.agg(F.count(F.lit(1)).alias("total_rows"),
                      F.count_if(newer).alias("new_rows"),
                      F.max(F.when(newer, c)).alias("new_watermark"))


def backlog(source: DataFrame, recent: DataFrame, column: str, cursor: dt.datetime) -> tuple[int, int, dt.datetime | None]:
    """(total rows, rows newer than the cursor, newest value among them) for the job's log line.

    ``recent`` is ``source`` or a part of it that has all newer rows.

    The total is a bare count, which Parquet answers from file footers when
    aggregate pushdown is on; the newer rows carry a literal filter, so row
    groups at or below the cursor are skipped by their statistics. Neither
    reads the whole column.
    """
    c = F.col(column)
    total = source.select(F.count(F.lit(1)).alias("n")).collect()[0]["n"]
    newer = recent.where(c > F.lit(cursor)).agg(F.count(F.lit(1)).alias("n"), F.max(c).alias("w")).collect()[0]
    return total, newer["n"], newer["w"]


@dataclass
class BatchRun:
    cursor_before: dt.datetime
    cursor_after: dt.datetime
    total_rows: int
    new_rows: int
    merged: bool
    target_version: int | None


def run_cursor_batch(spark: SparkSession, source: str, target: str, control: str, target_name: str,
                     watermark_column: str = "_INGESTION_TIME", per_run: bool = False,
                     max_runs: int | None = None, keys: tuple[str, ...] = (KEY,),
                     buckets: int = BUCKETS,
                     after_target_write: Callable[[], None] | None = None) -> BatchRun:
    """One run of the cursor job.

    ``per_run`` merges the slice one ingestion run after another (strict rules
    per run) instead of as a single batch; ``max_runs`` limits the slice to the
    next that many distinct watermark values.
    """
    table = KeyedTable(spark, target, keys, buckets)
    table.create_if_absent(SILVER_SCHEMA)
    snapshots.create_if_absent(spark, control, CONTROL_SCHEMA)
    control_df = snapshots.read(spark, control)
    cursor = read_cursor(control_df, target_name)
    bronze = read_bronze(spark, source)
    recent = read_bronze(spark, source, after=cursor) if watermark_column.upper() == TIME else bronze
    total_rows, new_rows, upper = backlog(bronze, recent, watermark_column, cursor)
    log.info("%s: %d total rows, %d newer than %s", target_name, total_rows, new_rows, cursor)
    if upper is None:
        log.info("%s: nothing newer than %s; target and cursor untouched", target_name, cursor)
        return BatchRun(cursor, cursor, total_rows, 0, False, None)
    wm = F.col(watermark_column)
    if max_runs:
        upper = (recent.where(wm > F.lit(cursor)).select(wm.alias("w")).distinct()
                 .orderBy("w").limit(max_runs).agg(F.max("w")).collect()[0][0])
    slice_ = recent.where((wm > F.lit(cursor)) & (wm <= F.lit(upper)))

    stored = table.note()
    if stored.get("target_name") == target_name and stored.get("cursor_to") == str(upper):
        log.info("%s: slice up to %s already stored; only the cursor is written", target_name, upper)
        version = table.latest()
    else:
        slice_ = slice_.persist()
        # Named by the slice, so that a repeated job finds the rows it set aside.
        name = re.sub("[^0-9]", "", str(upper))
        fs.write_once(fold.null_key_rows(slice_, keys), f"{target.rstrip('/')}-null-keys/up-to-{name}")
        touched = table.touched(slice_)
        state = table.read(touched)
        if per_run:
            merged = fold.strict_fold(state, slice_, keys, batch=watermark_column)
        else:
            merged = merge.cdc_merge(state, slice_, keys)
        merged = snapshots.require_non_null(merged, list(keys))
        version = table.write(merged, touched, {"target_name": target_name, "cursor_from": str(cursor),
                                                          "cursor_to": str(upper)})
        slice_.unpersist()
    if after_target_write:
        after_target_write()
    snapshots.write(advance_cursor(control_df, target_name, upper), control, {"target_name": target_name})
    log.info("%s: cursor advanced to %s", target_name, upper)
    return BatchRun(cursor, upper, total_rows, new_rows, True, version)


def catch_up(spark: SparkSession, source: str, target: str, control: str, target_name: str,
             watermark_column: str = "_INGESTION_TIME", runs_per_job: int | None = None) -> list[BatchRun]:
    """Repeat the cursor job, merging one ingestion run after another, until nothing is new.

    With ``runs_per_job=None`` a single job folds the whole backlog run by run
    (the same state as one job per run) and the next finds nothing new.
    """
    done = []
    while True:
        r = run_cursor_batch(spark, source, target, control, target_name, watermark_column,
                             per_run=True, max_runs=runs_per_job)
        done.append(r)
        if not r.merged:
            return done
