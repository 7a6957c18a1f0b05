"""Latest change per key: a random log against a plain loop, ties, nulls and composite keys."""

import datetime as dt
import random

from pyspark.sql import functions as F

from changeflow.functions.contract import change_order
from changeflow.operators.latest import latest_per_key

SCHEMA = "slip_seq_id bigint, creation_date timestamp, operation_type string, amount_rp double"


def at(day, hour):
    return dt.datetime.fromisoformat(day) + dt.timedelta(hours=hour)


def frame(spark, day, rows):
    return spark.createDataFrame([(k, at(day, h), op, a) for k, h, op, a in rows], SCHEMA)


def test_random_log_keeps_the_newest_change_of_each_key(spark):
    rng = random.Random(4)
    hours = rng.sample(range(2000), 300)  # no hour twice, so there is one newest change
    rows = [(rng.randint(1, 40), hour, rng.choice("IUD"), float(hour)) for hour in hours]
    newest = {}
    for row in rows:
        if row[0] not in newest or row[1] > newest[row[0]][1]:
            newest[row[0]] = row
    out = latest_per_key(frame(spark, "2026-01-01", rows), ["slip_seq_id"])
    assert out.schema == frame(spark, "2026-01-01", rows).schema
    assert sorted(out.collect()) == sorted(frame(spark, "2026-01-01", list(newest.values())).collect())
    assert latest_per_key(frame(spark, "2026-01-01", []), ["slip_seq_id"]).count() == 0


def test_ties_resolve_by_operation_then_payload(spark):
    rows = [(1, 10, "I", 5.0), (1, 10, "U", 4.0), (1, 10, "D", 1.0), (2, 10, "U", 1.0), (2, 10, "U", 9.0)]
    out = {r.slip_seq_id: r for r in latest_per_key(frame(spark, "2026-01-01", rows), ["slip_seq_id"]).collect()}
    assert out[1].operation_type == "D"
    assert out[2].amount_rp == 9.0


def test_null_sequence_ranks_last_and_null_keys_form_one_group(spark):
    df = spark.createDataFrame([(1, None, "U", 1.0), (1, at("2026-01-01", 1), "I", 2.0),
                                (None, at("2026-01-01", 1), "I", 3.0), (None, at("2026-01-01", 2), "U", 4.0)],
                               SCHEMA)
    out = sorted(latest_per_key(df, ["slip_seq_id"]).collect(), key=lambda r: (r[0] is None, r[0]))
    assert [(r.slip_seq_id, r.amount_rp) for r in out] == [(1, 2.0), (None, 4.0)]


def test_composite_key_and_helper_named_column_pass_through(spark):
    df = spark.createDataFrame(
        [(1, "a", at("2026-01-01", 1), 7), (1, "a", at("2026-01-01", 2), 8), (1, "b", at("2026-01-01", 1), 9)],
        "k bigint, part string, creation_date timestamp, _change_rank int")
    out = latest_per_key(df, ["k", "part"])
    assert out.columns == df.columns
    assert sorted((r.part, r._change_rank) for r in out.collect()) == [("a", 8), ("b", 9)]


def test_idempotent(spark, small):
    log = spark.read.parquet(f"{small}/slip_changes.parquet")
    once = latest_per_key(log, ["SLIP_SEQ_ID"])
    twice = latest_per_key(once, ["SLIP_SEQ_ID"])
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_plan_limits_each_group_before_the_shuffle(spark, small):
    log = spark.read.parquet(f"{small}/slip_changes.parquet")
    plan = latest_per_key(log, ["SLIP_SEQ_ID"])._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_earliest_first_reverses_order(spark):
    df = frame(spark, "2026-01-01", [(1, 10, "I", 1.0), (1, 12, "U", 2.0)])
    first = latest_per_key(df, ["slip_seq_id"], change_order(df, ["slip_seq_id"], latest_first=False))
    assert first.collect()[0].operation_type == "I"
    assert df.where(F.col("slip_seq_id") == 1).count() == 2
