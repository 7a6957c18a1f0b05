"""Physical-plan checks: pushdown, pruning, map-side limits, no Python in core plans."""

import pytest

from changeflow.functions.contract import contract_cast
from changeflow.operators import fold
from changeflow.plans import control, reports, state


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cursor_filter_reaches_the_parquet_scan(spark, small):
    plan = executed(control.watermark_filter(spark, small))
    assert "PushedFilters" in plan and "GreaterThan(_INGESTION_TIME" in plan


def test_projection_prunes_columns(spark, small):
    plan = executed(reports.replayed_source_files(spark, small))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "AMOUNT_RP" not in scan and "_SOURCE_FILE" in scan


@pytest.mark.parametrize("query", [state.latest_changes, state.merged_whole_log, state.strict_state,
                                   state.sequenced_state, reports.slip_change_history, reports.sequence_ties,
                                   control.late_change_handling, control.mode_divergence,
                                   reports.operation_mix_by_site, reports.source_file_audit])
def test_core_plans_stay_on_the_jvm(spark, small, query):
    plan = executed(query(spark, small))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan and "PythonUDF" not in plan


def test_folds_limit_groups_before_the_shuffle(spark, small):
    for query in (state.strict_state, state.sequenced_state, state.merged_whole_log):
        assert "WindowGroupLimit" in executed(query(spark, small))


def test_strict_fold_shuffles_the_log_once_per_partitioning(spark, small):
    plan = executed(state.strict_state(spark, small))
    assert plan.count("Exchange hashpartitioning") <= 2


def test_sequenced_replay_changes_nothing(spark, small):
    cur = spark.read.parquet(f"{small}/slip_current.parquet")
    log = contract_cast(spark.read.parquet(f"{small}/slip_changes.parquet"))
    once = fold.sequenced_winners(cur, log).cache()
    twice = fold.sequenced_winners(once, log)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
