"""Declared silver flows: settings rows drive a typed change view and an apply-changes flow.

A flow is declared as data (one row of a settings table): source and target,
merge mode, keys, sequence column, delete predicate, columns never stored,
and named expectations. Running it registers the typed change stream as a
named view before any consumer starts, drops rows failing an expectation
(a null result fails) while counting them per rule, and folds each
micro-batch into the state so that the latest change per key wins.

The stored state keeps delete markers (a boolean ``_deleted`` column), so a
late change older than a delete stays ignored. It also keeps the columns that
the flow excludes, under names of their own, as they can decide between
changes of equal sequence. Readers go through ``read_current``, which hides
all of these.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.functions.contract import OPERATION, SILVER_SCHEMA, contract_cast
from changeflow.operators import fold, totals
from changeflow.sources import snapshots
from changeflow.sources.keyed import BUCKETS, KeyedTable
from changeflow.streaming.bronze import stream_bronze

log = logging.getLogger("changeflow.declarative")

MARKER = "_deleted"
#: Before the names of columns that only put changes in order.
HIDDEN = "_order_"
BY_SITE = ["site_id"]


@dataclass
class Flow:
    flow_name: str
    source_table: str
    target_table: str
    mode: str
    keys: list[str]
    sequence_by: str
    delete_when: str
    except_columns: list[str]
    expectations: list[tuple[str, str]] = field(default_factory=list)
    watermark_column: str | None = None


def load_flow(settings: DataFrame, flow_name: str) -> Flow:
    """Read one flow's declaration (a single row of the small settings table)."""
    rows = settings.where(F.col("flow_name") == F.lit(flow_name)).collect()
    if not rows:
        raise KeyError(f"flow {flow_name!r} is not declared")
    r = rows[0]
    return Flow(r["flow_name"], r["source_table"], r["target_table"], r["mode"], list(r["keys"]),
                r["sequence_by"], r["delete_when"], list(r["except_columns"] or []),
                [(e["rule_name"], e["rule_sql"]) for e in (r["expectations"] or [])],
                r["watermark_column"])


def rule_holds(sql: str) -> Column:
    """An expectation as a condition; a null result fails."""
    return F.coalesce(F.expr(sql), F.lit(False))


def apply_expectations(rows: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    cond = F.lit(True)
    for _, sql in rules:
        cond = cond & rule_holds(sql)
    return rows.where(cond)


def checked(rows: DataFrame, rules: list[tuple[str, str]]) -> tuple[DataFrame, Observation]:
    """Rows passing every rule, and an observation that counts them on the way.

    Once the result has been written, ``observation.get`` has all ``rows`` and,
    under ``dropped_<i>``, those that failed the i-th rule. No second pass is made.
    """
    seen = Observation("expectations")
    counts = [F.count_if(~rule_holds(sql)).alias(f"dropped_{i}") for i, (_, sql) in enumerate(rules)]
    return apply_expectations(rows.observe(seen, F.count(F.lit(1)).alias("rows"), *counts), rules), seen


def expectation_counts(rows: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """(rule_name, passed, failed) for each rule, from one aggregation pass."""
    if not rules:
        return rows.sparkSession.createDataFrame([], "rule_name string, passed bigint, failed bigint")
    aggs = []
    for i, (_, sql) in enumerate(rules):
        aggs += [F.count_if(rule_holds(sql)).alias(f"p{i}"), F.count_if(~rule_holds(sql)).alias(f"f{i}")]
    stacked = ", ".join(f"'{name.replace(chr(39), chr(39) * 2)}', p{i}, f{i}" for i, (name, _) in enumerate(rules))
    return (rows.agg(*aggs)
            .selectExpr(f"stack({len(rules)}, {stacked}) AS (rule_name, passed, failed)"))


def register_change_view(spark: SparkSession, source: str, view_name: str) -> DataFrame:
    """Register the typed change stream over bronze under ``view_name``."""
    typed = contract_cast(stream_bronze(spark, source))
    typed.createOrReplaceTempView(view_name)
    return typed


def state_schema(except_columns: list[str]) -> T.StructType:
    """Contract columns, then hidden ones: what the flow excludes, and the delete marker."""
    fields = [T.StructField(f.name, f.dataType) for f in SILVER_SCHEMA]
    shown = [f for f in fields if f.name not in except_columns]
    ranking = [f for f in [*fields, T.StructField(OPERATION, T.StringType())] if f not in shown]
    return T.StructType(shown + [T.StructField(HIDDEN + f.name, f.dataType) for f in ranking] + [T.StructField(MARKER, T.BooleanType())])


def as_state(current: DataFrame, except_columns: list[str]) -> DataFrame:
    """Rows of a plain current-state table as a flow's state; they count as inserts."""
    schema = state_schema(except_columns)
    values = {OPERATION: F.lit("I"), MARKER: F.lit(False)}
    names = {f.name: f.name.removeprefix(HIDDEN) for f in schema}
    return current.select(*(values.get(name, F.col(name) if name in current.columns else F.lit(None)).cast(schema[stored].dataType).alias(stored) for stored, name in names.items()))


def fold_batch(state: DataFrame, batch: DataFrame, flow: Flow) -> DataFrame:
    """State (with markers) after one micro-batch of typed changes.

    A stored row competes with everything that its change had, so the result
    doesn't depend on how changes are split into batches. The delete predicate
    is tested on the changes themselves; a stored row keeps its marker.
    """
    live = state.toDF(*(c.removeprefix(HIDDEN) for c in state.columns))
    marked = batch.withColumn(MARKER, fold.is_delete(flow.delete_when))
    winners = fold.sequenced_winners(live, marked.select(*live.columns), flow.keys, flow.sequence_by)
    return winners.toDF(*state.columns)


def read_current(spark: SparkSession, target: str, keys: Sequence[str] = ("slip_seq_id",)) -> DataFrame:
    """What readers see: present keys only, and only the columns that the flow stores for them."""
    state = KeyedTable(spark, target, keys).read()
    return state.where(~F.col(MARKER)).select(*[c for c in state.columns if c != MARKER and not c.startswith(HIDDEN)])


@dataclass
class FlowRun:
    batches: list[int] = field(default_factory=list)
    rule_counts: dict = field(default_factory=dict)


def run_flow(spark: SparkSession, flow: Flow, source: str, target: str, checkpoint: str,
             view_name: str | None = None, site_totals: str | None = None,
             buckets: int = BUCKETS) -> FlowRun:
    """Drain the declared flow once (process what is available, then stop).

    ``site_totals`` optionally names a table kept with per-site current sales after
    every micro-batch.
    """
    if flow.mode != "sequenced":
        raise ValueError(f"flow {flow.flow_name} is {flow.mode}; use the strict jobs for it")
    table = KeyedTable(spark, target, flow.keys, buckets)
    table.create_if_absent(state_schema(flow.except_columns))
    view = view_name or f"{flow.flow_name}_changes"
    register_change_view(spark, source, view)
    run = FlowRun()

    def apply(batch: DataFrame, batch_id: int) -> None:
        stored = table.note()
        if stored.get("checkpoint") == checkpoint and stored.get("batch_id", -1) >= batch_id:
            if site_totals and totals_batch(spark, site_totals) < batch_id:  # stopped between the two writes
                recount = totals.count_slips(table.read().where(~F.col(MARKER)), BY_SITE)
                snapshots.write(recount.coalesce(1), site_totals, {"batch_id": batch_id})
            return
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            counts = {r["rule_name"]: (r["passed"], r["failed"])
                      for r in expectation_counts(batch, flow.expectations).collect()}
            for name, (passed, failed) in counts.items():
                log.info("flow %s batch %d: expectation %s passed %d, dropped %d",
                         flow.flow_name, batch_id, name, passed, failed)
                p, f = run.rule_counts.get(name, (0, 0))
                run.rule_counts[name] = (p + passed, f + failed)
            kept = apply_expectations(batch, flow.expectations)
            touched = table.touched(kept)
            old_state = table.read(touched)
            new_state = fold_batch(old_state, kept, flow)
            table.write(new_state, touched, {"checkpoint": checkpoint, "batch_id": batch_id})
            if site_totals:
                after = table.read(touched)
                update_site_totals(spark, site_totals, old_state.where(~F.col(MARKER)),
                                   after.where(~F.col(MARKER)), batch_id)
            run.batches.append(batch_id)
        finally:
            batch.unpersist()

    query = (spark.table(view).writeStream
             .foreachBatch(apply)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return run


def update_site_totals(spark: SparkSession, path: str, before: DataFrame, after: DataFrame, batch_id: int) -> None:
    """Apply what one micro-batch changed to the (small, one row per site) totals table.

    Only the rows of buckets the batch touched are counted, so the work follows the batch.
    """
    previous = snapshots.read(spark, path) if snapshots.exists(spark, path) else totals.count_slips(before.limit(0), BY_SITE)
    snapshots.write(totals.follow(previous, before, after, BY_SITE).coalesce(1), path, {"batch_id": batch_id})


def totals_batch(spark: SparkSession, path: str) -> int:
    """The last micro-batch whose changes the totals include; -1 before the first."""
    return snapshots.note(spark, path).get("batch_id", -1) if snapshots.exists(spark, path) else -1


def read_site_totals(spark: SparkSession, path: str) -> DataFrame:
    """Per-site current sales: present slips and amount sum (null when no amount is known)."""
    return totals.shown(snapshots.read(spark, path), BY_SITE)
