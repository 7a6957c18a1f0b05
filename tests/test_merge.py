"""Strict merge clauses, one row per rule, and the whole-log merge against its SQL."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

import brute
from changeflow.functions.contract import SILVER_SCHEMA
from changeflow.operators import fold, merge
from changeflow.plans import state
from compare import assert_same_rows, duck_rows

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def h(n):
    return None if n is None else T0 + dt.timedelta(hours=n)


def stored(spark, rows):
    data = [(k, h(seq), 1, None, None, 1, 1, None, 1, T0, "stored") for k, seq in rows]
    return spark.createDataFrame(data, SILVER_SCHEMA)


def winners(spark, rows):
    data = [(k, h(seq), 2, None, None, 2, 2, None, 2, T0, "batch", op) for k, seq, op in rows]
    fields = [T.StructField(f.name, f.dataType, True) for f in SILVER_SCHEMA.fields]
    schema = T.StructType(fields + [T.StructField("operation_type", T.StringType())])
    return spark.createDataFrame(data, schema)


# (stored sequence or absent, change sequence, operation) -> which row remains
RULES = [
    (None, 5, "I", "batch"),          # insert an absent key
    (3, 5, "I", "stored"),            # a newer insert of a present key is ignored
    (3, 5, "U", "batch"),             # newer update replaces
    (3, 3, "U", "batch"),             # equal sequence replaces
    (5, 3, "U", "stored"),            # older update ignored
    (None, 5, "U", "absent"),         # update of an absent key is ignored
    (3, None, "U", "stored"),         # null change sequence blocks
    ("null", 5, "U", "stored"),       # null stored sequence blocks
    (3, 5, "D", "absent"),            # delete
    (5, 3, "D", "absent"),            # stale delete still deletes
    (None, 5, "D", "absent"),         # delete of an absent key
    (3, 5, "u", "stored"),            # operations compare exactly
    (3, 5, None, "stored"),           # null operation does nothing
]


@pytest.mark.parametrize("stored_seq,change_seq,op,expected", RULES)
def test_strict_rule(spark, stored_seq, change_seq, op, expected):
    present = stored_seq is not None
    target = stored(spark, [(1, None if stored_seq == "null" else stored_seq)] if present else [])
    changes = winners(spark, [(1, change_seq, op)])
    out = merge.strict_merge(target, changes).collect()
    got = "absent" if not out else out[0]._source_file
    assert got == expected
    folded = fold.strict_fold(target, changes.withColumnRenamed("operation_type", "OPERATION_TYPE"), batch=None)
    got_fold = "absent" if not folded.collect() else folded.collect()[0]._source_file
    assert got_fold == expected


def test_null_payload_overwrites(spark):
    target = stored(spark, [(1, 1)])
    out = merge.merge_guarded_update(target, winners(spark, [(1, 2, "U")])).collect()[0]
    assert out.site_id == 2 and out.amount_rp is None


def test_clauses_separately(spark):
    target = stored(spark, [(1, 1), (2, 1), (3, 1)])
    batch = winners(spark, [(1, 2, "D"), (2, 2, "U"), (4, 2, "I"), (5, 2, "U")])
    assert sorted(r.slip_seq_id for r in merge.merge_delete(target, batch).collect()) == [2, 3]
    upd = {r.slip_seq_id: r._source_file for r in merge.merge_guarded_update(target, batch).collect()}
    assert upd == {1: "stored", 2: "batch", 3: "stored"}
    ins = sorted(r.slip_seq_id for r in merge.merge_insert(target, batch).collect())
    assert ins == [1, 2, 3, 4]


def test_upsert_all_replaces_and_inserts(spark):
    control = spark.createDataFrame([("a", h(1)), ("b", h(1))], "target_table string, watermark timestamp")
    new = spark.createDataFrame([("a", h(5)), ("c", h(2))], "target_table string, watermark timestamp")
    expected = {**{r.target_table: r.watermark for r in control.collect()},
                **{r.target_table: r.watermark for r in new.collect()}}
    once = merge.upsert_all(control, new, ["target_table"])
    assert {r.target_table: r.watermark for r in once.collect()} == expected
    again = merge.upsert_all(once, new, ["target_table"])
    assert sorted(again.collect()) == sorted(once.collect())


@pytest.mark.parametrize("which", ["small", "odd"])
def test_whole_log_merges_match_sql(spark, request, which):
    root = request.getfixturevalue(which)
    tables = {n: f"{root}/{n}.parquet" for n in ["slip_changes", "slip_current"]}
    for fn, sql in [(state.merged_whole_log, state.MERGED_WHOLE_LOG_SQL),
                    (state.deleted_whole_log, state.DELETED_WHOLE_LOG_SQL),
                    (state.updated_whole_log, state.UPDATED_WHOLE_LOG_SQL),
                    (state.inserted_whole_log, state.INSERTED_WHOLE_LOG_SQL)]:
        assert_same_rows(fn(spark, root).toPandas(), duck_rows(sql, tables))


def test_whole_log_merge_matches_row_by_row_model(spark, odd):
    cur = pd.read_parquet(f"{odd}/slip_current.parquet")
    log = pd.read_parquet(f"{odd}/slip_changes.parquet")
    assert_same_rows(state.merged_whole_log(spark, odd).toPandas(), brute.strict_one_batch(cur, log))


def test_merge_replay_changes_nothing(spark, small):
    cur = spark.read.parquet(f"{small}/slip_current.parquet")
    log = spark.read.parquet(f"{small}/slip_changes.parquet")
    once = merge.cdc_merge(cur, log).cache()
    twice = merge.cdc_merge(once, log)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


# Sequenced mode: (stored sequence or absent, change sequence, operation) -> row that remains
SEQUENCED_RULES = [
    (None, 5, "I", "batch"),          # insert an absent key
    (3, 5, "I", "batch"),             # a newer insert replaces
    (3, 3, "I", "batch"),             # equal sequence: the later arrival wins
    (5, 3, "I", "stored"),            # older insert ignored
    (3, 5, "U", "batch"),
    (3, 3, "U", "batch"),
    (5, 3, "U", "stored"),            # older update ignored
    (None, 5, "U", "batch"),          # update of an absent key inserts
    (3, None, "U", "stored"),         # null change sequence ranks last
    ("null", 5, "U", "batch"),        # null stored sequence loses
    (3, 5, "D", "absent"),
    (3, 3, "D", "absent"),
    (5, 3, "D", "stored"),            # older delete ignored
    (3, None, "D", "stored"),         # delete with a null sequence ignored
    (None, 5, "D", "absent"),
    (3, 5, "u", "batch"),             # unknown operations upsert
    (3, 5, None, "batch"),
]


@pytest.mark.parametrize("stored_seq,change_seq,op,expected", SEQUENCED_RULES)
def test_sequenced_rule(spark, stored_seq, change_seq, op, expected):
    present = stored_seq is not None
    target = stored(spark, [(1, None if stored_seq == "null" else stored_seq)] if present else [])
    later = winners(spark, [(1, change_seq, op)]).withColumn("_ingestion_time", F.lit(h(100)).cast("timestamp"))
    out = fold.sequenced_apply(target, later).collect()
    assert ("absent" if not out else out[0]._source_file) == expected


def test_sequenced_insert_older_than_an_applied_delete_stays_deleted(spark):
    target = stored(spark, [(1, 1)])
    delete = winners(spark, [(1, 5, "D")]).withColumn("_ingestion_time", F.lit(h(100)).cast("timestamp"))
    late_insert = winners(spark, [(1, 3, "I")]).withColumn("_ingestion_time", F.lit(h(200)).cast("timestamp"))
    state = fold.sequenced_winners(target, delete)
    assert fold.visible(fold.sequenced_winners(state, late_insert)).count() == 0


def test_sequenced_drops_null_keys(spark):
    target = stored(spark, [])
    changes = winners(spark, [(None, 5, "I")])
    assert fold.sequenced_apply(target, changes).count() == 0


def test_merge_rejects_two_changes_for_one_key(spark):
    target = stored(spark, [(1, 1)])
    batch = winners(spark, [(1, 2, "U"), (1, 3, "U")])
    with pytest.raises(Exception, match="more than one row"):
        merge.strict_merge(target, batch).collect()
    assert merge.strict_merge(target, winners(spark, [(1, 2, "U")])).count() == 1
