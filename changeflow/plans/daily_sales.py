"""Keep daily sales per site up to date, and tell which days changed.

The job follows a cursor of its own through the change log. It folds new
changes into the per-slip state, then takes the old rows of all rewritten
buckets out of the daily totals and puts the new ones in. A late change so
counts for the day of its sale, however old, and a slip that moves to another
site or day changes both. The daily table notes which state it reflects, so a
run that follows a stop finds what is still missing.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions.contract import contract_cast
from changeflow.operators import totals
from changeflow.plans.cursor import advance_cursor, read_cursor
from changeflow.plans.state import SEQUENCED_STATE_AS_OF_SQL, SEQUENCED_STATE_SQL
from changeflow.sources import snapshots
from changeflow.sources.keyed import KeyedTable
from changeflow.streaming import declarative
from changeflow.streaming.bronze import TIME, read_bronze

log = logging.getLogger("changeflow.daily_sales")

BY = ["site_id", "sale_day"]


def _sales(state: DataFrame) -> DataFrame:
    """The present slips of a state with the day of their sale."""
    return state.where(~F.col(declarative.MARKER)).withColumn("sale_day", F.to_date("start_date"))


def count_days(table: KeyedTable, daily: str) -> None:
    """Store daily sales counted from the whole state, as a start for refreshes."""
    version = table.latest()
    snapshots.write(totals.count_slips(_sales(table.read(version=version)), BY), daily, {"state": version})


def refresh(spark: SparkSession, source: str, state: str, daily: str, control: str, target_name: str,
            flow: declarative.Flow, after_daily_write: Callable[[], None] | None = None) -> DataFrame:
    """Take in all changes newer than the cursor of ``target_name``; returns the groups whose totals changed.

    ``state`` is a per-slip state of ``flow`` and ``daily`` a table that
    ``count_days`` started from it. Without newer changes nothing is written.
    ``after_daily_write`` is called before the cursor moves (a hook for
    failure testing).
    """
    cursors = snapshots.read(spark, control)
    cursor = read_cursor(cursors, target_name)
    recent = read_bronze(spark, source, after=cursor)
    upper = recent.agg(F.max(TIME)).first()[0]
    before = snapshots.latest_version(spark, daily)
    if upper is None:
        return changed_days(spark, daily, before, before)
    table = KeyedTable(spark, state, flow.keys)
    changes = declarative.apply_expectations(contract_cast(recent.where(F.col(TIME) <= F.lit(upper))), flow.expectations)
    touched = table.touched(changes)
    # the latest change of a slip wins however often it is taken in, so this may repeat a run that stopped
    now = table.write(declarative.fold_batch(table.read(touched), changes, flow), touched)

    note = snapshots.note(spark, daily)
    rewritten = table.changed_since(note["state"])
    moved = totals.follow(snapshots.read(spark, daily), _sales(table.read(rewritten, note["state"])), _sales(table.read(rewritten, now)), BY)
    # a run that repeats one from the same cursor reports what changed in both
    since = note["since"] if note.get("cursor") == str(cursor) else before
    after = snapshots.write(moved, daily, {"state": now, "cursor": str(cursor), "since": since})
    if after_daily_write:
        after_daily_write()
    snapshots.write(advance_cursor(cursors, target_name, upper), control, {"target_name": target_name})
    log.info("%s: changes up to %s taken in", target_name, upper)
    return changed_days(spark, daily, since, after)


def changed_days(spark: SparkSession, daily: str, before: int, after: int) -> DataFrame:
    """Groups whose slips or amount differ between two versions of the daily table, with both values."""
    sides = []
    for version, side, other in ((before, "before", "after"), (after, "after", "before")):
        rows = totals.shown(snapshots.read(spark, daily, version), BY)
        sides.append(rows.select(*BY, F.col("slips").alias(f"slips_{side}"), F.lit(0).cast("long").alias(f"slips_{other}"),
                                 F.col("amount_rp").alias(f"amount_{side}"), F.lit(None).cast(totals.AMOUNT).alias(f"amount_{other}")))
    slips, amounts = ("slips_before", "slips_after"), ("amount_before", "amount_after")
    # each side has a group once at most, so sums and maxima only bring the two together
    both = sides[0].unionByName(sides[1]).groupBy(*BY).agg(*(F.sum(c).alias(c) for c in slips), *(F.max(c).alias(c) for c in amounts))
    return both.where((F.col(slips[0]) != F.col(slips[1])) | ~F.col(amounts[0]).eqNullSafe(F.col(amounts[1])))


# Reference SQL (DuckDB dialect): daily sales as of the stored cursor and after the whole log, compared.
_DAYS = "SELECT site_id, CAST(start_date AS DATE) AS sale_day, count(*) AS slips, CAST(sum(amount_rp) AS DECIMAL(28,2)) AS amount_rp FROM ({}) GROUP BY ALL"
_CURSOR = "coalesce((SELECT max(watermark) FROM cdc_cursors WHERE target_table = 'silver.retail.site_sales_daily'), TIMESTAMPTZ '1970-01-01 00:00:00+00')"
CHANGED_DAYS_SQL = f"""
WITH b AS ({_DAYS.format(SEQUENCED_STATE_AS_OF_SQL.replace("TIMESTAMPTZ '2026-03-15 00:00:00+00'", _CURSOR))}),
     a AS ({_DAYS.format(SEQUENCED_STATE_SQL)})
SELECT coalesce(b.site_id, a.site_id) AS site_id, coalesce(b.sale_day, a.sale_day) AS sale_day,
       coalesce(b.slips, 0) AS slips_before, coalesce(a.slips, 0) AS slips_after, b.amount_rp AS amount_before, a.amount_rp AS amount_after
FROM b FULL JOIN a ON b.site_id IS NOT DISTINCT FROM a.site_id AND b.sale_day IS NOT DISTINCT FROM a.sale_day
WHERE b.slips IS DISTINCT FROM a.slips OR b.amount_rp IS DISTINCT FROM a.amount_rp"""
