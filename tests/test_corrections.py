"""Corrections of the current state, against SQL and the row-by-row model."""

import brute
import pandas as pd
import pytest
from compare import assert_same_rows, duck_rows

from changeflow.functions.contract import KEY
from changeflow.plans import corrections, jobs
from changeflow.sources.keyed import KeyedTable


@pytest.mark.parametrize("which", ["small", "odd"])
def test_corrections_and_declared_sales_match_sql(spark, request, which):
    root = request.getfixturevalue(which)
    tables = {t: f"{root}/{t}.parquet" for t in ("slip_changes", "slip_current")}
    for query, sql in [(corrections.withdrawn_file_corrections, corrections.WITHDRAWN_FILE_CORRECTIONS_SQL),
                       (jobs.sales_by_start, jobs.SALES_BY_START_SQL)]:
        assert_same_rows(query(spark, root).toPandas(), duck_rows(sql, tables))


def test_corrections_when_joins_turn_out_small(spark, small):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "3000")  # the tables are above it, the slips of withdrawn files below
    try:
        found = corrections.withdrawn_file_corrections(spark, small).toPandas()
    finally:
        spark.conf.set(threshold, before)
    tables = {t: f"{small}/{t}.parquet" for t in ("slip_changes", "slip_current")}
    assert_same_rows(found, duck_rows(corrections.WITHDRAWN_FILE_CORRECTIONS_SQL, tables))


def test_no_file_matches_no_corrections(spark, small):
    assert corrections.withdrawn_file_corrections(spark, small, "/no such folder/").count() == 0


def test_repairs_merge_once_and_keep_the_progress_note(spark, small, workspace):
    current = pd.read_parquet(f"{small}/slip_current.parquet")
    repairs = spark.read.parquet(f"{small}/change_repairs.parquet").drop("repair_id")
    table = KeyedTable(spark, f"{workspace}/t", [KEY])
    table.write(spark.read.parquet(f"{small}/slip_current.parquet"), note={"batch_id": 7})
    plain = pd.read_parquet(f"{small}/change_repairs.parquet").drop(columns="repair_id")
    usable = plain[plain.SLIP_SEQ_ID.notna() & plain.CREATION_DATE.notna()]
    for attempt in (1, 2):
        corrections.replay_repairs(spark, repairs, f"{workspace}/t", f"{workspace}/q{attempt}")
        assert_same_rows(table.read().toPandas(), brute.strict_one_batch(current, usable))
        assert spark.read.parquet(f"{workspace}/q{attempt}").count() == len(plain) - len(usable)
    assert table.note() == {"batch_id": 7}
