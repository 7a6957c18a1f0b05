"""Reports against reference SQL written here, on the odd-rows tables."""

import pytest

from changeflow.functions.contract import BRONZE_SCHEMA
from changeflow.plans import control, landing_reports, reports
from compare import assert_same_rows, duck_rows

TABLES = ["slip_changes", "slip_current", "cdc_cursors", "flow_settings", "landing_files", "landing_lines"]

CASES = {
    "operation_mix_by_site": (reports.operation_mix_by_site, reports.OPERATION_MIX_BY_SITE_SQL),
    "replayed_source_files": (reports.replayed_source_files, reports.REPLAYED_SOURCE_FILES_SQL),
    "source_file_audit": (reports.source_file_audit, reports.SOURCE_FILE_AUDIT_SQL),
    "exact_duplicate_changes": (reports.exact_duplicate_changes, reports.EXACT_DUPLICATE_CHANGES_SQL),
    "orphan_changes": (reports.orphan_changes, reports.ORPHAN_CHANGES_SQL),
    "top_changed_slips": (reports.top_changed_slips, reports.TOP_CHANGED_SLIPS_SQL),
    "operation_counts": (reports.operation_counts, reports.OPERATION_COUNTS_SQL),
    "slip_change_history": (reports.slip_change_history, reports.SLIP_CHANGE_HISTORY_SQL),
    "sequence_ties": (reports.sequence_ties, reports.SEQUENCE_TIES_SQL),
    "invalid_changes": (lambda s, r: reports.invalid_changes(s.read.parquet(f"{r}/slip_changes.parquet")),
                        reports.INVALID_CHANGES_SQL),
    "backlog_counts": (control.backlog_counts, control.BACKLOG_COUNTS_SQL),
    "high_watermark": (control.high_watermark, control.HIGH_WATERMARK_SQL),
    "watermark_filter": (control.watermark_filter, control.WATERMARK_FILTER_SQL),
    "watermark_lookup": (control.watermark_lookup, control.WATERMARK_LOOKUP_SQL),
    "upsert_cursors": (control.upsert_cursors, control.UPSERT_CURSORS_SQL),
    "expect_or_drop": (control.expect_or_drop, control.EXPECT_OR_DROP_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, odd, name):
    fn, sql = CASES[name]
    tables = {n: f"{odd}/{n}.parquet" for n in TABLES}
    assert_same_rows(fn(spark, odd).toPandas(), duck_rows(sql, tables))


def test_operation_counts_total_row(spark, odd):
    rows = {r.operation_type: r.changes for r in reports.operation_counts(spark, odd).collect()}
    assert rows["*"] == sum(v for k, v in rows.items() if k != "*")


def test_approximations_within_bounds(spark, small):
    import duckdb
    exact = dict(duckdb.sql(f"SELECT SITE_ID, count(DISTINCT SLIP_SEQ_ID) FROM '{small}/slip_changes.parquet' "
                            "GROUP BY 1").fetchall())
    for r in reports.approx_distinct_slips_per_site(spark, small).collect():
        assert abs(r.slips - exact[r.site_id]) <= 0.05 * exact[r.site_id]


def test_tender_labels_fold_case_space_and_width(spark, small):
    tenders = {r.tender for r in reports.tender_mix_daily(spark, small).collect()}
    assert all(t is None or (t == t.strip() and t == t.upper()) for t in tenders)


def test_change_history_numbers_versions(spark, odd):
    hist = reports.slip_change_history(spark, odd).toPandas()
    for _, g in hist.groupby("slip_seq_id"):
        assert sorted(g.version) == list(range(1, len(g) + 1))
        assert g.is_current.sum() <= 1
        last = g[g.version == len(g)].iloc[0]
        assert last.valid_to is None or last.valid_to != last.valid_to


def test_landing_reports_run(spark, odd):
    assert landing_reports.landing_header_drift(spark, odd).count() > 0
    files = spark.read.parquet(f"{odd}/landing_files.parquet").where("trim(lower(feed_name)) = 'transactions'")
    marked = landing_reports.default_operation(spark, odd).join(files, "file_path", "left_semi")
    assert {r.operation_type for r in marked.collect()} == {"I"}


def test_only_repeated_rows_are_grouped_whole(spark, workspace):
    row = lambda site, amount: (1, None, site, None, None, None, None, amount, None, "I", None, "f", None)
    rows = [row(1, 0.0), row(1, -0.0), row(2, float("nan")), row(2, float("nan")), row(None, 5.0), row(5, None), row(3, 1.0)]
    spark.createDataFrame(rows, BRONZE_SCHEMA).write.parquet(f"{workspace}/slip_changes.parquet")
    found = reports.exact_duplicate_changes(spark, workspace)
    assert [r.copies for r in found.collect()] == [2, 2]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    whole = next(n for n, line in enumerate(plan.split("\n")) if "Aggregate [SLIP_SEQ_ID" in line)
    assert any("Join LeftSemi" in line for line in plan.split("\n")[whole:])
