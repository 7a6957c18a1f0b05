"""Folding many runs: strict closed form against the run-by-run model; sequenced laws."""

import datetime as dt

import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import brute
from changeflow.functions.contract import BRONZE_SCHEMA, contract_cast
from changeflow.operators import fold
from changeflow.plans import control, state
from compare import assert_same_rows, duck_rows

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_strict_fold_equals_merging_run_by_run(spark, request, which):
    root = request.getfixturevalue(which)
    cur = pd.read_parquet(f"{root}/slip_current.parquet")
    log = pd.read_parquet(f"{root}/slip_changes.parquet")
    assert_same_rows(state.strict_state(spark, root).toPandas(), brute.strict_by_runs(cur, log))


def _log(spark, rows):
    """Change rows (key, run hour, sequence hour, operation, amount); made up for the test."""
    data = [(k, T0 + dt.timedelta(hours=seq) if seq is not None else None, 1, None, None, 1, 1,
             float(a), 1, op, T0 + dt.timedelta(hours=run), f"f{run}", None)
            for k, run, seq, op, a in rows]
    return spark.createDataFrame(data, BRONZE_SCHEMA)


change_rows = st.lists(
    st.tuples(st.integers(1, 4), st.integers(0, 5), st.one_of(st.none(), st.integers(0, 6)),
              st.sampled_from(["I", "U", "D", "X", None]), st.integers(0, 50)),
    min_size=0, max_size=25)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=change_rows)
def test_strict_fold_property(spark, rows):
    log = _log(spark, rows)
    empty = spark.createDataFrame([], fold.contract_cast(log, keep_operation=False).schema)
    got = fold.strict_fold(empty, log).toPandas()
    expected = brute.strict_by_runs(empty.toPandas(), log.toPandas())
    assert_same_rows(got[brute.CONTRACT], expected)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=change_rows, cut=st.integers(0, 5))
def test_sequenced_any_split_gives_the_same_state(spark, rows, cut):
    log = contract_cast(_log(spark, rows))
    empty = spark.createDataFrame([], log.drop("operation_type").schema)
    whole = fold.sequenced_apply(empty, log)
    first = fold.sequenced_winners(empty, log.where(f"hour(_ingestion_time) < {cut}"))
    then = fold.visible(fold.sequenced_winners(first, log.where(f"hour(_ingestion_time) >= {cut}")),
                        columns=empty.columns)
    assert sorted(whole.collect()) == sorted(then.collect())


def test_sequenced_state_matches_sql(spark, odd):
    tables = {n: f"{odd}/{n}.parquet" for n in ["slip_changes", "slip_current"]}
    assert_same_rows(state.sequenced_state(spark, odd).toPandas(), duck_rows(state.SEQUENCED_STATE_SQL, tables))
    assert_same_rows(state.sequenced_state_as_of(spark, odd).toPandas(),
                     duck_rows(state.SEQUENCED_STATE_AS_OF_SQL, tables))


def test_state_as_of_after_the_last_run_is_the_whole_fold(spark, small):
    late = state.sequenced_state_as_of(spark, small, "2030-01-01 00:00:00")
    whole = state.sequenced_state(spark, small)
    assert late.exceptAll(whole).count() == 0 and whole.exceptAll(late).count() == 0


def test_delete_markers_keep_older_changes_out(spark):
    rows = [(1, 0, 1, "I", 1), (1, 1, 5, "D", 1), (1, 2, 3, "I", 2)]
    log = contract_cast(_log(spark, rows))
    empty = spark.createDataFrame([], log.drop("operation_type").schema)
    first = fold.sequenced_winners(empty, log.where("hour(_ingestion_time) < 2"))
    assert [r.operation_type for r in first.collect()] == ["D"]
    after = fold.visible(fold.sequenced_winners(first, log.where("hour(_ingestion_time) >= 2")))
    assert after.count() == 0


def test_late_updates_are_listed_and_never_applied(spark, small):
    cur = spark.read.parquet(f"{small}/slip_current.parquet")
    log = spark.read.parquet(f"{small}/slip_changes.parquet")
    late = control.late_changes(cur, log).collect()
    final = {r.slip_seq_id: r for r in fold.strict_fold(cur, log).collect()}
    for r in late:
        assert r.creation_date < r.stored_creation_date
        if r.slip_seq_id in final and final[r.slip_seq_id].creation_date is not None:
            assert final[r.slip_seq_id].creation_date >= r.stored_creation_date


@pytest.mark.parametrize("which", ["small", "odd"])
def test_strict_outcomes_label_every_batch_winner(spark, request, which):
    root = request.getfixturevalue(which)
    cur = pd.read_parquet(f"{root}/slip_current.parquet")
    log = pd.read_parquet(f"{root}/slip_changes.parquet")
    expected = sorted((int(k), pd.Timestamp(t).value // 1000, o) for k, t, o in brute.strict_outcomes_by_runs(cur, log))
    got = control.strict_outcomes(spark.read.parquet(f"{root}/slip_current.parquet"),
                                  spark.read.parquet(f"{root}/slip_changes.parquet")).toPandas()
    got = sorted((int(r.slip_seq_id), pd.Timestamp(r.ingestion_time, tz="UTC").value // 1000
                  if pd.Timestamp(r.ingestion_time).tzinfo is None else pd.Timestamp(r.ingestion_time).value // 1000,
                  r.outcome) for r in got.itertuples())
    assert got == expected
