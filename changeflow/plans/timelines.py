"""Reports that follow each site through time: missing feeds and the busiest moments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from changeflow.plans import state as state_queries
from changeflow.sources.warehouse import Warehouse


def feed_gaps(changes: DataFrame, least_runs: int = 24) -> DataFrame:
    """Every stretch of at least `least_runs` ingestion runs in a row without a change from a site.

    A stretch begins after a run that saw the site; one that lasts to the end of
    the log has no `next_seen`. The log is first reduced to one row per site and
    run. Runs are then numbered in one ordered window over one row per run, which
    grows with time, not with data.
    """
    seen = changes.groupBy(F.col("SITE_ID").alias("site_id"), F.col("_INGESTION_TIME").alias("run")).agg(F.count(F.lit(1)))
    runs = seen.select("run").distinct().select(
        "run", F.row_number().over(Window.orderBy("run")).alias("number"), F.count(F.lit(1)).over(Window.partitionBy()).alias("runs"))
    by_site = Window.partitionBy("site_id").orderBy("number")
    next_number = F.coalesce(F.lead("number").over(by_site), F.col("runs") + 1)
    return (seen.where("site_id IS NOT NULL").join(runs, "run")
            .select("site_id", F.col("run").alias("last_seen"), F.lead("run").over(by_site).alias("next_seen"),
                    (next_number - F.col("number") - 1).cast("bigint").alias("missed_runs"))
            .where(F.col("missed_runs") >= least_runs))


def peak_sales(slips: DataFrame) -> DataFrame:
    """Per site and day of sale start: slips started, most slips in progress at once, and when that was first reached.

    A slip is in progress from its start to its end, both included; slips without
    both, or that end before they start, are left out. Starts and ends are added
    up along each day, and what is still open from earlier days comes from daily
    totals, so that no task has to hold a busy site's whole past.
    """
    lasting = slips.where("end_date >= start_date")
    moments = (lasting.select("site_id", F.explode(F.array(
                   F.struct(F.col("start_date").alias("moment"), F.lit(1).alias("started"), F.lit(0).alias("ended")),
                   F.struct(F.col("end_date").alias("moment"), F.lit(0).alias("started"), F.lit(1).alias("ended")))).alias("event"))
               .groupBy("site_id", F.to_date("event.moment").alias("sale_day"), "event.moment")
               .agg(F.sum("event.started").alias("started"), F.sum("event.ended").alias("ended")))
    earlier_days = Window.partitionBy("site_id").orderBy("sale_day").rowsBetween(Window.unboundedPreceding, -1)
    days = (moments.groupBy("site_id", "sale_day").agg(F.sum("started").alias("slips"), F.sum(F.col("started") - F.col("ended")).alias("left"))
            .select("site_id", "sale_day", "slips", F.coalesce(F.sum("left").over(earlier_days), F.lit(0)).alias("open")))
    so_far = Window.partitionBy("site_id", "sale_day").orderBy("moment").rowsBetween(Window.unboundedPreceding, 0)
    running = moments.withColumn("busy", F.sum(F.col("started") - F.col("ended")).over(so_far) + F.col("ended"))  # ends count until they have passed
    peaks = (running.where("started > 0").groupBy("site_id", "sale_day")
             .agg(F.min(F.struct((-F.col("busy")).alias("idle"), "moment")).alias("top")))
    same_day = F.col("p.site_id").eqNullSafe(F.col("d.site_id")) & (F.col("p.sale_day") == F.col("d.sale_day"))
    return peaks.alias("p").join(days.alias("d"), same_day).select(
        "p.site_id", "p.sale_day", "slips", (F.col("open") - F.col("top.idle")).alias("peak"), F.col("top.moment").alias("peak_at"))


def site_feed_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Stores whose changes stopped arriving for 24 or more ingestion runs in a row."""
    return feed_gaps(Warehouse(spark, root).changes())


def site_peak_sales(spark: SparkSession, root: str) -> DataFrame:
    """The busiest moment of every site and day in the sequenced current state, to plan open tills."""
    return peak_sales(state_queries.sequenced_state(spark, root))


SITE_FEED_GAPS_SQL = """
WITH runs AS (SELECT DISTINCT _INGESTION_TIME AS run FROM slip_changes),
seen AS (SELECT DISTINCT SITE_ID AS site_id, _INGESTION_TIME AS run FROM slip_changes WHERE SITE_ID IS NOT NULL),
gaps AS (SELECT site_id, run AS last_seen, lead(run) OVER (PARTITION BY site_id ORDER BY run) AS next_seen FROM seen)
SELECT site_id, last_seen, next_seen, count(*) AS missed_runs
FROM gaps JOIN runs ON run > last_seen AND (next_seen IS NULL OR run < next_seen)
GROUP BY 1, 2, 3 HAVING count(*) >= 24"""

SITE_PEAK_SALES_SQL = f"""
WITH s AS (SELECT site_id, start_date, end_date FROM ({state_queries.SEQUENCED_STATE_SQL}) WHERE end_date >= start_date),
starts AS (SELECT site_id, start_date AS t, count(*) AS n FROM s GROUP BY 1, 2),
busy AS (SELECT a.site_id, a.t, any_value(a.n) AS n, count(*) AS busy
         FROM starts a JOIN s b ON a.site_id IS NOT DISTINCT FROM b.site_id AND b.start_date <= a.t AND b.end_date >= a.t
         GROUP BY 1, 2)
SELECT site_id, CAST(timezone('UTC', t) AS DATE) AS sale_day, CAST(sum(n) AS BIGINT) AS slips, max(busy) AS peak,
       arg_min(t, (-busy, t)) AS peak_at
FROM busy GROUP BY 1, 2"""
