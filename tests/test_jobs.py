"""Jobs end to end: streaming and cursor merges, recovery, declared flows, ingestion, layout."""

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

import brute
from changeflow.functions.contract import KEY
from changeflow.operators import totals
from changeflow.plans import cursor, jobs
from changeflow.sources import landing, layout, snapshots
from changeflow.sources.keyed import KeyedTable
from changeflow.streaming import declarative, silver
from compare import assert_same_rows

UTC = dt.timezone.utc


class Stop(RuntimeError):
    pass


def test_stream_from_empty_equals_run_by_run_merges(spark, small):
    got = jobs.foreach_batch_merge(spark, small).toPandas()
    log = pd.read_parquet(f"{small}/slip_changes.parquet")
    empty = pd.read_parquet(f"{small}/slip_current.parquet").iloc[0:0]
    assert_same_rows(got, brute.strict_by_runs(empty, log))


def test_stream_replay_after_failure_and_rerun(spark, small, workspace):
    log = spark.read.parquet(f"{small}/slip_changes.parquet")
    cut = F.col("_INGESTION_TIME") < F.lit(dt.datetime(2026, 3, 10, tzinfo=UTC))
    log.where(cut).write.parquet(f"{workspace}/bronze/a")
    KeyedTable(spark, f"{workspace}/t", [KEY]).write(spark.read.parquet(f"{small}/slip_current.parquet"))
    silver.run_strict_stream(spark, f"{workspace}/bronze", f"{workspace}/t", f"{workspace}/ck")
    log.where(~cut).write.parquet(f"{workspace}/bronze/b")

    def fail(batch_id):
        raise Stop(batch_id)

    with pytest.raises(Exception):
        silver.run_strict_stream(spark, f"{workspace}/bronze", f"{workspace}/t", f"{workspace}/ck", after_write=fail)
    resumed = silver.run_strict_stream(spark, f"{workspace}/bronze", f"{workspace}/t", f"{workspace}/ck")
    assert resumed.batches_skipped and not resumed.batches_merged
    again = silver.run_strict_stream(spark, f"{workspace}/bronze", f"{workspace}/t", f"{workspace}/ck")
    assert not again.batches_merged
    cur = pd.read_parquet(f"{small}/slip_current.parquet")
    assert_same_rows(silver.read_state(spark, f"{workspace}/t").toPandas(),
                     brute.strict_by_runs(cur, log.toPandas()))


def test_cursor_job_recovers_between_writes(spark, small, workspace):
    source = f"{small}/slip_changes.parquet"
    KeyedTable(spark, f"{workspace}/t", [KEY]).write(spark.read.parquet(f"{small}/slip_current.parquet"))
    snapshots.write(spark.read.parquet(f"{small}/cdc_cursors.parquet"), f"{workspace}/c")
    name = "silver.retail.slip_current"

    def stop():
        raise Stop()

    with pytest.raises(Stop):
        cursor.run_cursor_batch(spark, source, f"{workspace}/t", f"{workspace}/c", name, after_target_write=stop)
    before = snapshots.read(spark, f"{workspace}/c").where(F.col("target_table") == name).first().watermark
    r = cursor.run_cursor_batch(spark, source, f"{workspace}/t", f"{workspace}/c", name)
    assert r.merged and r.cursor_before == before or r.cursor_before.replace(tzinfo=None) == before
    again = cursor.run_cursor_batch(spark, source, f"{workspace}/t", f"{workspace}/c", name)
    assert not again.merged
    log = pd.read_parquet(source)
    cur = pd.read_parquet(f"{small}/slip_current.parquet")
    w = pd.read_parquet(f"{small}/cdc_cursors.parquet").set_index("target_table").watermark[name]
    assert_same_rows(silver.read_state(spark, f"{workspace}/t").toPandas(),
                     brute.strict_one_batch(cur, log[log._INGESTION_TIME > w]))
    assert snapshots.read(spark, f"{workspace}/c").count() == 4


def test_declared_flow_equals_sequenced_fold(spark, small):
    from changeflow.operators import fold
    from changeflow.functions.contract import contract_cast
    got = jobs.silver_declarative_sequenced(spark, small)
    log = contract_cast(spark.read.parquet(f"{small}/slip_changes.parquet")).where(F.col(KEY).isNotNull())
    empty = spark.createDataFrame([], log.drop("operation_type").schema)
    expected = fold.sequenced_apply(empty, log)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_expectation_counts(spark, small):
    flows = spark.read.parquet(f"{small}/flow_settings.parquet")
    flow = declarative.load_flow(flows, "slip_silver_declared")
    from changeflow.functions.contract import contract_cast
    rows = contract_cast(spark.read.parquet(f"{small}/slip_changes.parquet"))
    counts = declarative.expectation_counts(rows, flow.expectations).collect()
    assert counts and all(r.passed + r.failed == rows.count() for r in counts)


def write_files(base, files):
    for path, text in files.items():
        p = f"{base}/{path}"
        os.makedirs(os.path.dirname(p), exist_ok=True)
        with open(p, "w", encoding="utf-8", newline="") as f:
            f.write(text)


def test_layout_laws(spark, small, workspace):
    cur = spark.read.parquet(f"{small}/slip_current.parquet")
    layout.clustered_write(cur, f"{workspace}/clustered", [KEY], rows_per_file=100)
    stats = sorted(layout.parquet_file_stats(spark, f"{workspace}/clustered", KEY).collect(),
                   key=lambda r: r.min_key)
    assert len(stats) > 1
    assert all(a.max_key < b.min_key for a, b in zip(stats, stats[1:]))
    log = spark.read.parquet(f"{small}/slip_changes.parquet")
    layout.sized_write(log, f"{workspace}/sized", rows_per_file=1000, max_rows_per_file=2000)
    sizes = [r.rows for r in layout.parquet_file_stats(spark, f"{workspace}/sized", KEY).collect()]
    assert max(sizes) <= 2000 and len(sizes) <= -(-log.count() // 1000)
    back = spark.read.parquet(f"{workspace}/sized")
    assert back.exceptAll(log).count() == 0 and log.exceptAll(back).count() == 0


def test_csv_export_round_trip(spark, small):
    back = jobs.csv_feed_export(spark, small)
    cur = spark.read.parquet(f"{small}/slip_current.parquet")
    assert back.exceptAll(cur).count() == 0 and cur.exceptAll(back).count() == 0


def test_null_key_write_fails_and_keeps_previous_version(spark, small, workspace):
    cur = spark.read.parquet(f"{small}/slip_current.parquet")
    snapshots.write(cur, f"{workspace}/t")
    bad = cur.unionByName(cur.limit(1).withColumn(KEY, F.lit(None).cast("bigint")))
    with pytest.raises(Exception, match=KEY):
        snapshots.write(snapshots.require_non_null(bad, [KEY]), f"{workspace}/t")
    assert snapshots.read(spark, f"{workspace}/t").exceptAll(cur).count() == 0
    assert snapshots.latest_version(spark, f"{workspace}/t") == 1


@pytest.mark.parametrize("keys", [["id"], ["id", "name"]])
def test_merge_rewrites_only_touched_buckets(spark, workspace, keys):
    def rows(a, b):
        return spark.range(a, b).select("id", F.format_string("n%d", "id").alias("name"))
    table = KeyedTable(spark, f"{workspace}/k", keys, buckets=8)
    first = table.write(rows(-20_000, 60_000))
    one = rows(500, 501)
    touched = table.touched(one)
    assert len(touched) == 1
    second = table.write(table.read(touched).join(one, keys, "left_anti"), touched, {"batch": 1})
    assert table.changed_since(first) == touched and table.changed_since(second) == []
    assert table.note() == {"batch": 1}
    assert table.read().count() == 79_999 and table.read().exceptAll(rows(-20_000, 60_000)).count() == 0
    assert table.read(version=first).count() == 80_000
    sizes = [table.read([b]).count() for b in range(8)]
    assert max(sizes) < 16_000
    # new ids lie side by side, and their merge leaves most buckets alone
    assert len(table.touched(rows(60_000, 60_100))) <= (2 if keys == ["id"] else 8)


def test_site_totals_kept_incrementally_equal_a_full_recount(spark, small, workspace):
    flows = spark.read.parquet(f"{small}/flow_settings.parquet")
    flow = declarative.load_flow(flows, "slip_silver_declared")
    log = spark.read.parquet(f"{small}/slip_changes.parquet")
    cut = F.col("_INGESTION_TIME") < F.lit(dt.datetime(2026, 3, 12, tzinfo=UTC))
    log.where(cut).write.parquet(f"{workspace}/bronze/a")
    declarative.run_flow(spark, flow, f"{workspace}/bronze", f"{workspace}/s", f"{workspace}/ck",
                         site_totals=f"{workspace}/totals")
    log.where(~cut).write.parquet(f"{workspace}/bronze/b")
    declarative.run_flow(spark, flow, f"{workspace}/bronze", f"{workspace}/s", f"{workspace}/ck",
                         site_totals=f"{workspace}/totals")
    kept = declarative.read_site_totals(spark, f"{workspace}/totals")
    recount = totals.shown(totals.count_slips(declarative.read_current(spark, f"{workspace}/s"), ["site_id"]), ["site_id"])
    assert kept.exceptAll(recount).count() == 0 and recount.exceptAll(kept).count() == 0


def test_command_line_runs_the_cursor_job(spark, small, workspace):
    from changeflow import cli
    KeyedTable(spark, f"{workspace}/t", [KEY]).write(spark.read.parquet(f"{small}/slip_current.parquet"))
    snapshots.write(spark.read.parquet(f"{small}/cdc_cursors.parquet"), f"{workspace}/c")
    assert cli.main(["silver-batch", "--source", f"{small}/slip_changes.parquet", "--target", f"{workspace}/t",
                     "--control", f"{workspace}/c", "--target-name", "silver.retail.slip_current"]) == 0
    assert KeyedTable(spark, f"{workspace}/t", [KEY]).latest() == 2
