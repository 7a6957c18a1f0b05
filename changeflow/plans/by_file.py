"""Batch silver job that remembers which files it merged.

A time cursor misses rows that become visible after it has passed their
ingestion time. This job keeps a table of merged files instead and takes in
whatever files of the log are not in it. A file is a source path and the
ingestion run that read it, so a file ingested twice is two.

The files of a batch are listed in a folder of their own before the merge, and
the target notes that folder. If a run stops before it has recorded them, the
next one finds the note and records exactly these files.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.functions.contract import KEY, SILVER_SCHEMA
from changeflow.operators import fold, merge
from changeflow.sources import fs, snapshots
from changeflow.sources.keyed import BUCKETS, KeyedTable
from changeflow.streaming.bronze import read_bronze

log = logging.getLogger("changeflow.by_file")

FILE = ["_SOURCE_FILE", "_INGESTION_TIME"]
FILES_SCHEMA = T.StructType([T.StructField(FILE[0], T.StringType()), T.StructField(FILE[1], T.TimestampType())])


def _in(rows: DataFrame, files: DataFrame, how: str) -> DataFrame:
    """``rows`` that are of ``files`` ("left_semi") or of none of them ("left_anti"); null names count as equal."""
    named = files.toDF("_file", "_time")
    return rows.join(named, F.col(FILE[0]).eqNullSafe(F.col("_file")) & F.col(FILE[1]).eqNullSafe(F.col("_time")), how)


def record_files(files: DataFrame, record: str, note: dict | None = None) -> None:
    """Add files to the table of merged ones."""
    spark = files.sparkSession
    known = snapshots.read(spark, record) if snapshots.exists(spark, record) else spark.createDataFrame([], FILES_SCHEMA)
    snapshots.write(known.union(files.select(*FILE)), record, note)


def run_file_batch(spark: SparkSession, source: str, target: str, record: str, keys: Sequence[str] = (KEY,),
                   buckets: int = BUCKETS, after_target_write: Callable[[], None] | None = None) -> int:
    """Merge all rows of files not merged yet as one strict batch, then record the files; returns their number.

    Only days of the log from that of the oldest new file on are read in full;
    of all others only the file names. Rows with a null key go to a folder
    beside the target. ``after_target_write`` is called before the files are
    recorded (a hook for failure testing).
    """
    table = KeyedTable(spark, target, keys, buckets)
    table.create_if_absent(SILVER_SCHEMA)
    snapshots.create_if_absent(spark, record, FILES_SCHEMA)
    merged = table.note().get("files")
    if merged and merged != snapshots.note(spark, record).get("files"):
        log.info("%s: recording the files of a merge that stopped", target)
        record_files(spark.read.parquet(merged), record, {"files": merged})

    unmerged = _in(read_bronze(spark, source).select(*FILE).distinct(), snapshots.read(spark, record), "left_anti")
    listed = f"{record}/_batches/{uuid.uuid4().hex}"
    unmerged.write.parquet(listed)
    files = spark.read.parquet(listed)
    count, oldest = files.agg(F.count(F.lit(1)), F.min(FILE[1])).first()
    if not count:
        return 0
    since = oldest - dt.timedelta(microseconds=1) if oldest else None
    batch = _in(read_bronze(spark, source, after=since), files, "left_semi").persist()
    try:
        fs.write_once(fold.null_key_rows(batch, keys), f"{target.rstrip('/')}-null-keys/{listed.rsplit('/', 1)[1]}")
        touched = table.touched(batch)
        state = merge.cdc_merge(table.read(touched), batch, keys)
        table.write(snapshots.require_non_null(state, list(keys)), touched, {"files": listed})
    finally:
        batch.unpersist()
    if after_target_write:
        after_target_write()
    record_files(files, record, {"files": listed})
    log.info("%s: %d files merged", target, count)
    return count
