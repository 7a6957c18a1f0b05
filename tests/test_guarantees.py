"""What jobs promise around a clean first run: old files, stops halfway, other settings."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from changeflow.functions.contract import BRONZE_SCHEMA
from changeflow.sources import fs, snapshots
from changeflow.streaming import declarative, silver
from changeflow.streaming.bronze import read_bronze

HEADER = "SLIP_SEQ_ID,CREATION_DATE,SITE_ID,AMOUNT_RP,OPERATION_TYPE\n"


def bare(path):
    return path.removeprefix("file://").removeprefix("file:")


def land(folder, name, keys):
    path = os.path.join(bare(folder), name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(HEADER + "".join(f"{k},2026-03-01 10:00:00,7,1.5,I\n" for k in keys))
    return path


def test_partial_output_is_replaced_not_doubled(spark, workspace):
    rows = spark.range(5).coalesce(1)
    rows.write.parquet(f"{workspace}/log/batch-1")
    os.remove(f"{bare(workspace)}/log/batch-1/_SUCCESS")  # as if the write had stopped halfway
    assert fs.write_once(rows, f"{workspace}/log/batch-1")
    assert not fs.write_once(rows, f"{workspace}/log/batch-1")
    assert spark.read.option("recursiveFileLookup", "true").parquet(f"{workspace}/log").count() == 5


def test_a_name_is_not_given_to_two_places(spark, workspace):
    name = f"t{abs(hash(workspace))}.places"
    schema = spark.range(1).schema
    for folder in ("a", "b"):
        spark.range(1).write.parquet(f"{workspace}/{folder}")
    assert snapshots.register_external(spark, name, f"{workspace}/a", schema)
    assert not snapshots.register_external(spark, name, f"{workspace}/a", schema)
    with pytest.raises(ValueError):
        snapshots.register_external(spark, name, f"{workspace}/b", schema)


def changes(spark, rows):
    names = ("SLIP_SEQ_ID", "CREATION_DATE", "END_DATE", "SITE_ID", "AMOUNT_RP", "OPERATION_TYPE", "_INGESTION_TIME")
    day = lambda n: dt.datetime(2026, 3, n)
    frame = spark.createDataFrame([(k, day(c), day(e), s, a, op, day(i)) for k, c, e, s, a, op, i in rows], "k long, c timestamp, e timestamp, s int, a double, o string, i timestamp").toDF(*names)
    return frame.select(*(F.col(f.name).cast(f.dataType).alias(f.name) if f.name in names else F.lit("x" if f.name == "_SOURCE_FILE" else None).cast(f.dataType).alias(f.name) for f in BRONZE_SCHEMA.fields))


def flow(**settings):
    declared = {"flow_name": "own", "source_table": "a.b.c", "target_table": "d.e.f", "mode": "sequenced", "keys": ["slip_seq_id"], "sequence_by": "creation_date", "delete_when": "operation_type = 'D'", "except_columns": ["operation_type"]}
    return declarative.Flow(**declared | settings)


def test_declared_sequence_and_delete_rule_hold_over_batches(spark, workspace):
    own = flow(sequence_by="end_date", delete_when="operation_type = 'X'")
    run = lambda: declarative.run_flow(spark, own, f"{workspace}/bronze", f"{workspace}/target", f"{workspace}/checkpoint", view_name="own_changes")
    changes(spark, [(1, 9, 5, 1, 1.0, "U", 10), (1, 2, 8, 1, 2.0, "U", 10), (2, 3, 9, 1, 3.0, "X", 10)]).write.parquet(f"{workspace}/bronze/1")
    run()
    changes(spark, [(1, 9, 7, 1, 4.0, "U", 11), (2, 9, 4, 1, 5.0, "U", 11)]).write.parquet(f"{workspace}/bronze/2")
    run()
    rows = declarative.read_current(spark, f"{workspace}/target").collect()
    assert [(r.slip_seq_id, float(r.amount_rp)) for r in rows] == [(1, 2.0)]


def test_site_totals_catch_up_after_a_stop(spark, workspace, monkeypatch):
    run = lambda: declarative.run_flow(spark, flow(), f"{workspace}/bronze", f"{workspace}/target", f"{workspace}/checkpoint", view_name="own_changes", site_totals=f"{workspace}/totals")
    changes(spark, [(k, 1, 1, k % 3, 1.0, "I", 10) for k in range(30)]).write.parquet(f"{workspace}/bronze/1")

    def stop(*args):
        raise RuntimeError("stopped before the totals")

    with monkeypatch.context() as patch:
        patch.setattr(declarative, "update_site_totals", stop)
        with pytest.raises(Exception, match="stopped before the totals"):
            run()
    run()
    assert {r.site_id: r.slips for r in declarative.read_site_totals(spark, f"{workspace}/totals").collect()} == {0: 10, 1: 10, 2: 10}


def test_rows_without_a_key_are_set_aside_by_default(spark, workspace):
    changes(spark, [(1, 1, 1, 1, 1.0, "I", 10), (None, 1, 1, 1, 2.0, "I", 10)]).write.parquet(f"{workspace}/bronze/1")
    silver.run_strict_stream(spark, f"{workspace}/bronze", f"{workspace}/target", f"{workspace}/checkpoint")
    aside = spark.read.option("recursiveFileLookup", "true").parquet(f"{workspace}/checkpoint-null-keys")
    assert silver.read_state(spark, f"{workspace}/target").count() == aside.count() == 1
