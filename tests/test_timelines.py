"""Reports along time, against reference SQL and on small rows."""

from datetime import datetime, timedelta

import pytest

from changeflow.plans import timelines
from compare import assert_same_rows, duck_rows

CASES = {
    "feed_gaps": (timelines.site_feed_gaps, timelines.SITE_FEED_GAPS_SQL),
    "peak_sales": (timelines.site_peak_sales, timelines.SITE_PEAK_SALES_SQL),
}
DAY = datetime(2026, 3, 1)


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["odd", "small"])
def test_report_matches_sql(spark, request, name, folder):
    root = request.getfixturevalue(folder)
    report, sql = CASES[name]
    tables = {n: f"{root}/{n}.parquet" for n in ("slip_changes", "slip_current")}
    assert_same_rows(report(spark, root).toPandas(), duck_rows(sql, tables))


def test_gaps_begin_once_a_site_was_seen_and_may_last_to_the_end(spark):
    seen = {1: [0, 1, 5, 6, 7, 8, 9], 2: [4, 5], None: range(10)}
    rows = [(site, DAY + timedelta(hours=run)) for site, runs in seen.items() for run in runs for _ in range(2)]
    changes = spark.createDataFrame(rows, "SITE_ID int, _INGESTION_TIME timestamp")
    found = {(r.site_id, r.last_seen.hour, r.next_seen and r.next_seen.hour, r.missed_runs) for r in timelines.feed_gaps(changes, 3).collect()}
    assert found == {(1, 1, 5, 3), (2, 5, None, 4)}
    assert timelines.feed_gaps(changes.limit(0)).count() == 0


def test_peaks_count_both_ends_and_sales_left_open_from_earlier_days(spark):
    at = lambda hours: None if hours is None else DAY + timedelta(hours=hours)
    spans = [(0, 49), (1, 2), (2, 3), (25, 26), (26, 27), (30, 29), (31, None), (None, 5)]
    slips = spark.createDataFrame([(None, at(a), at(b)) for a, b in spans], "site_id int, start_date timestamp, end_date timestamp")
    rows = timelines.peak_sales(slips).orderBy("sale_day").collect()
    assert [(r.site_id, r.slips, r.peak, r.peak_at) for r in rows] == [(None, 3, 3, at(2)), (None, 2, 3, at(26))]
    assert timelines.peak_sales(slips.limit(0)).count() == 0
