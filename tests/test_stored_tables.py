"""Tables that are kept up to date: by name, by file, by day, as totals and as history."""

import datetime as dt
import random
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from changeflow.functions.contract import BRONZE_SCHEMA, KEY, SILVER_SCHEMA, contract_cast
from changeflow.plans import by_file, cursor, daily_sales, jobs
from changeflow.sources import filelist, layout, snapshots
from changeflow.sources.keyed import KeyedTable
from changeflow.streaming import bronze, declarative, history, silver
from compare import assert_same_rows, duck_rows

DAY = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
FLOW = declarative.Flow("sales", "a.b.c", "d.e.f", "sequenced", ["slip_seq_id"], "creation_date", "operation_type = 'D'",
                        ["operation_type"], [("key_known", "slip_seq_id IS NOT NULL")])


class Stop(RuntimeError):
    pass


def stop(*_):
    raise Stop


def log_rows(spark, rows):
    """Made-up changes: (slip, created on day, site, amount, operation, ingested on day, file)."""
    day = lambda n: None if n is None else DAY + dt.timedelta(days=n)
    full = [(k, day(c), s, day(c), None, None, 1, a, 1, op, day(i), f, None) for k, c, s, a, op, i, f in rows]
    return spark.createDataFrame(full, BRONZE_SCHEMA)


def many_changes(seed, n=300):
    """Made-up changes with few slips and days, so that most are tied in some column."""
    pick = random.Random(seed)
    return [(pick.choice([None, *range(12)]), pick.choice([None, *range(5)]), pick.choice([None, 1, 2]), pick.choice([None, 1.5, 2.0]),
             pick.choice(["I", "U", "D", "d", "X", None]), pick.randrange(3), pick.choice("ab")) for _ in range(n)]


def in_parts(rows, seed, parts=4):
    pick = random.Random(seed)
    rows = pick.sample(rows, len(rows))
    return [rows[i::parts] for i in range(parts)]


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_a_name_shows_the_newest_complete_state(spark, workspace):
    name = f"silver.t{abs(hash(workspace))}.slips"
    read = lambda: {r.slip_seq_id: r.amount_rp for r in spark.table(snapshots.table_ref(name)).collect()}
    table = KeyedTable(spark, f"{workspace}/t", [KEY], name=name)
    table.create_if_absent(SILVER_SCHEMA)
    assert read() == {}
    run = lambda **hooks: silver.run_strict_stream(spark, f"{workspace}/log", f"{workspace}/t", f"{workspace}/c", name=name, **hooks)
    bronze.append_rows(log_rows(spark, [(1, 0, 1, 1.0, "I", 0, "a"), (90_000, 0, 1, 2.0, "I", 0, "a")]), f"{workspace}/log", "1")
    run()
    assert read() == {1: Decimal("1.00"), 90_000: Decimal("2.00")}
    before = spark.table(snapshots.table_ref(name))
    bronze.append_rows(log_rows(spark, [(1, 1, 1, 3.0, "U", 1, "b"), (2, 1, 1, 4.0, "I", 1, "b")]), f"{workspace}/log", "2")
    table.spark.sql(f"CREATE OR REPLACE VIEW {snapshots.table_ref(name)} AS SELECT 0 AS slip_seq_id, 0 AS amount_rp")  # as if a writer stopped before this
    with pytest.raises(Exception, match="Stop"):
        run(after_write=stop)
    run()
    assert read() == {1: Decimal("3.00"), 2: Decimal("4.00"), 90_000: Decimal("2.00")}
    assert before.count() == 2  # a query keeps the state it began with


def test_a_merge_reads_the_log_by_name_and_sees_new_columns(spark, workspace):
    name = f"bronze.t{abs(hash(workspace))}.log"
    append = lambda rows, batch: (bronze.append_rows(rows, f"{workspace}/log", batch),
                                  snapshots.register_external(spark, name, f"{workspace}/log", bronze.load_schema(spark, f"{workspace}/log")))
    append(log_rows(spark, [(1, 0, 1, 1.0, "I", 0, "a")]), "1")
    silver.run_strict_stream(spark, name, f"{workspace}/t", f"{workspace}/c")
    append(log_rows(spark, [(2, 0, 1, 1.0, "I", 1, "b")]).withColumn("LOYALTY_ID", F.lit(7)), "2")
    silver.run_strict_stream(spark, name, f"{workspace}/t", f"{workspace}/c")
    assert silver.read_state(spark, f"{workspace}/t").count() == 2
    assert {r.LOYALTY_ID for r in spark.table(snapshots.table_ref(name)).collect()} == {None, 7}


@pytest.mark.parametrize("flow", [FLOW, jobs.SALES_BY_START])
def test_declared_flows_do_not_depend_on_batches(spark, flow):
    rows = many_changes(1)
    state = lambda: spark.createDataFrame([], declarative.state_schema(flow.except_columns))
    fold = lambda old, part: declarative.fold_batch(old, declarative.apply_expectations(contract_cast(log_rows(spark, part)), flow.expectations), flow)
    once = sorted_rows(fold(state(), rows))
    for seed in range(3):
        stepwise = state()
        for part in in_parts(rows, seed):
            stepwise = spark.createDataFrame(fold(stepwise, part).collect(), stepwise.schema)
        assert sorted_rows(stepwise) == once


def test_history_does_not_depend_on_batches(spark, workspace):
    rows = many_changes(2)
    whole = history.take_in(spark.createDataFrame([], history.HISTORY_SCHEMA), contract_cast(log_rows(spark, rows)))
    for i, part in enumerate(in_parts(rows, 5, parts=3)):
        bronze.append_rows(log_rows(spark, part), f"{workspace}/log", str(i))
        history.run_history(spark, f"{workspace}/log", f"{workspace}/h", f"{workspace}/c")
    stored = KeyedTable(spark, f"{workspace}/h", [KEY]).read()
    assert sorted_rows(stored) == sorted_rows(whole)
    periods = sorted((r.slip_seq_id, r.creation_date, r.valid_to) for r in stored.collect())
    assert all(a[2] == (b[1] if a[0] == b[0] else None) for a, b in zip(periods, periods[1:]))
    assert {r.slip_seq_id for r in history.read_history(spark, f"{workspace}/h").collect()} <= set(range(12))


def test_history_rows_are_dealt_out_once(spark, workspace):
    table = KeyedTable(spark, f"{workspace}/h", [KEY])
    table.create_if_absent(history.HISTORY_SCHEMA)
    changes = contract_cast(log_rows(spark, many_changes(3)))
    table.write(history.take_in(table.read(), changes))
    before = sorted_rows(table.read())
    merged = history.take_in(table.read(), changes, table)
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange rangepartitioning") == plan.count("Exchange ") == 1
    table.write(merged)
    assert sorted_rows(table.read()) == before


def test_history_of_stored_slips_equals_sql(spark, small, workspace):
    history.start_history(spark, spark.read.parquet(f"{small}/slip_current.parquet"), f"{workspace}/h")
    history.run_history(spark, f"{small}/slip_changes.parquet", f"{workspace}/h", f"{workspace}/c")
    tables = {t: f"{small}/{t}.parquet" for t in ("slip_current", "slip_changes")}
    assert_same_rows(history.read_history(spark, f"{workspace}/h").toPandas(), duck_rows(history.HISTORY_SQL, tables))


def test_daily_sales_follow_late_changes_and_stops(spark, workspace):
    log, state, daily, control = (f"{workspace}/{n}" for n in ("log", "state", "daily", "control"))
    KeyedTable(spark, state, [KEY]).create_if_absent(declarative.state_schema(FLOW.except_columns))
    daily_sales.count_days(KeyedTable(spark, state, [KEY]), daily)
    snapshots.write(spark.createDataFrame([("other", DAY)], cursor.CONTROL_SCHEMA), control)
    refresh = lambda **hooks: sorted_rows(daily_sales.refresh(spark, log, state, daily, control, "daily", FLOW, **hooks))
    day = lambda n: (DAY + dt.timedelta(days=n)).date()
    amount = lambda a: None if a is None else Decimal(a)

    bronze.append_rows(log_rows(spark, [(1, 0, 1, 1.0, "I", 0, "a"), (2, 0, 1, None, "I", 0, "a"), (3, 1, None, 5.0, "I", 0, "a"), (None, 1, 1, 9.0, "I", 0, "a")]), log, "1")
    with pytest.raises(Stop):
        refresh(after_daily_write=stop)
    # slip 1 moves to site 2 and slip 3 goes; slip 2 gets a change older than its newest one
    bronze.append_rows(log_rows(spark, [(1, 2, 2, 1.0, "U", 1, "b"), (3, 2, None, 5.0, "D", 1, "b"), (2, -1, 7, 8.0, "U", 1, "b")]), log, "2")
    changed = refresh()
    assert changed == [(1, day(0), 0, 1, None, None), (2, day(2), 0, 1, None, amount("1.00"))]  # the run that stopped counts too
    assert refresh() == []
    assert {r.target_table: r.watermark for r in snapshots.read(spark, control).collect()}.keys() == {"other", "daily"}
    bronze.append_rows(log_rows(spark, [(2, 0, 1, 4.0, "U", 2, "c")]), log, "3")
    assert refresh() == [(1, day(0), 1, 1, None, amount("4.00"))]


def test_files_that_appear_late_are_merged_once(spark, workspace):
    log, target, record = (f"{workspace}/{n}" for n in ("log", "target", "record"))
    run = lambda **hooks: by_file.run_file_batch(spark, log, target, record, **hooks)
    amounts = lambda: {r.slip_seq_id: float(r.amount_rp) for r in silver.read_state(spark, target).collect()}
    bronze.append_rows(log_rows(spark, [(1, 0, 1, 1.0, "I", 5, "a"), (1, 0, 1, 2.0, "U", 6, "a"), (None, 0, 1, 2.0, "U", 6, "a")]), log, "1")
    assert (run(), amounts()) == (2, {})  # an update is the latest change of a slip that isn't there yet
    bronze.append_rows(log_rows(spark, [(1, 0, 1, 3.0, "I", 2, "late"), (2, 0, 1, 4.0, "I", 2, "late")]), log, "2")
    with pytest.raises(Stop):
        run(after_target_write=stop)
    bronze.append_rows(log_rows(spark, [(2, 9, 1, None, "D", 3, "later")]), log, "3")
    assert (run(), amounts()) == (1, {1: 3.0})
    version = KeyedTable(spark, target, [KEY]).latest()
    assert run() == 0 and KeyedTable(spark, target, [KEY]).latest() == version
    assert snapshots.read(spark, record).count() == 4


def test_reading_on_from_a_cursor_opens_only_newer_days(spark, workspace):
    log = f"{workspace}/log"
    bronze.append_rows(log_rows(spark, [(i, 0, 1, 1.0, "I", i, "a") for i in range(5)]), log, "1")
    files = set(spark.read.option("recursiveFileLookup", "true").parquet(log).inputFiles())
    assert not bronze.append_rows(log_rows(spark, [(9, 0, 1, 1.0, "I", 9, "a")]), log, "1")  # a repeated append
    assert bronze.append_rows(log_rows(spark, [(9, 0, 1, 1.0, "I", 4, "b")]), log, "2")
    assert files < set(spark.read.option("recursiveFileLookup", "true").parquet(log).inputFiles())
    newer = bronze.read_bronze(spark, log, after=DAY + dt.timedelta(days=3))
    assert sorted(r.SLIP_SEQ_ID for r in newer.collect()) == [4, 9]
    plan = newer._jdf.queryExecution().executedPlan().toString()
    assert "_ingestion_day" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert bronze.read_days(spark, log, after=DAY + dt.timedelta(days=3)).select(bronze.DAY).distinct().count() == 2
    assert bronze.read_bronze(spark, log).count() == 6


def test_columns_widen_and_keep_every_value(spark, workspace):
    log, big = f"{workspace}/log", 2**53 - 1
    rows = lambda *values, kind: spark.createDataFrame([(v, DAY) for v in values], f"AMOUNT_RP {kind}, _INGESTION_TIME timestamp")
    amounts = lambda: sorted((r.AMOUNT_RP for r in bronze.read_bronze(spark, log).collect()), key=lambda v: (v is None, v))
    kind = lambda: dict(bronze.read_bronze(spark, log).dtypes)["AMOUNT_RP"]
    steps = [((1, None), "int", "int"), ((big,), "bigint", "bigint"), ((), "double", "bigint"), ((0.1,), "double", "double"), ((7,), "int", "double")]
    for i, (values, own, widest) in enumerate(steps):
        bronze.append_rows(rows(*values, kind=own), log, str(i))
        assert kind() == widest
    assert amounts() == [0.1, 1, 7, big, None]
    with pytest.raises(TypeError):
        bronze.append_rows(rows("x", kind="string"), log, "text")


def test_expectations_are_counted_while_rows_are_written(spark, workspace):
    rows = contract_cast(log_rows(spark, [(1, 0, 1, 1.0, "I", 0, "a"), (None, 0, 1, 1.0, "I", 0, "a"), (2, 0, None, 1.0, "I", 0, "a")]))
    kept, seen = declarative.checked(rows, [("key", "slip_seq_id IS NOT NULL"), ("site", "site_id > 0")])
    kept.write.parquet(f"{workspace}/kept")
    assert seen.get == {"rows": 3, "dropped_0": 1, "dropped_1": 1}
    assert spark.read.parquet(f"{workspace}/kept").count() == 1


def test_two_way_layout_skips_files_for_both_columns(spark, workspace):
    rows = spark.range(3000).select((F.col("id") * 7).alias("slip"), F.when(F.col("id") % 50 > 0, F.col("id") * 31 % 90 + F.when(F.col("id") % 9 == 0, 1000).otherwise(0)).alias("site"))
    layout.write_two_ways(rows, f"{workspace}/t", "slip", "site")
    stored = spark.read.parquet(f"{workspace}/t").select("*", F.col("_metadata.file_path").alias("file")).toPandas()
    assert len(stored) == 3000 and stored.groupby("file").size().max() <= 2 * 3000 / stored.file.nunique()
    for column in ("slip", "site"):
        span = stored.groupby("file")[column].agg(["min", "max"])
        opened = [((span["min"] <= v) & (v <= span["max"])).mean() for v in stored[column].dropna()]
        assert pd.Series(opened).mean() < 0.4


def test_small_files_are_joined_and_large_ones_stay(spark, workspace):
    sizes = [100, 60, 9, 8, 8, 7, 5, 3, 1]
    for i, n in enumerate(sizes):
        spark.range(n).select("id", F.lit(i).alias("file")).coalesce(1).write.parquet(f"{workspace}/t/f{i}")
    assert filelist.join_small_files(spark, f"{workspace}/t", small=10, full=20) == 6  # the smallest fits to no other
    assert filelist.join_small_files(spark, f"{workspace}/t", small=10, full=20) == 0
    rows = filelist.read(spark, f"{workspace}/t").select("*", F.col(filelist.FILE).alias("now")).toPandas()
    assert rows.groupby("file").size().tolist() == sizes and rows.groupby("file").now.nunique().max() == 1
    now = rows.groupby("now").size().sort_values().tolist()
    assert now[-2:] == [60, 100] and now[0] + now[1] > 20 and now[-3] <= 20
