"""Streaming silver job: bronze stream -> strict merge per micro-batch -> current state.

Each micro-batch is deduplicated and merged into the current-state table in
``foreachBatch``; the checkpoint records which bronze files were handled, so
a rerun only sees rows appended since. Within a micro-batch the ingestion
runs are applied in ingestion order (one strict merge per run, computed in a
single pass, see ``operators.fold``), so the result does not depend on how
many runs one trigger picks up. A run's files must reach the same
micro-batch, so ``maxFilesPerTrigger`` stays unset.

The target is bucketed by key (``sources.keyed``): a micro-batch reads and
rewrites only the buckets holding its keys. Replays are safe: every stored
version records the checkpoint and batch id that produced it, and a batch
that was already stored is skipped when Spark replays it after a failure
between the table write and the offset commit.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from changeflow.functions.contract import KEY, SILVER_SCHEMA
from changeflow.operators import fold
from changeflow.plans.reports import log_operation_counts, operation_counts_of
from changeflow.sources import fs, snapshots
from changeflow.sources.keyed import BUCKETS, KeyedTable
from changeflow.streaming.bronze import stream_bronze

log = logging.getLogger("changeflow.silver_stream")


@dataclass
class StreamRun:
    batches_merged: list[int] = field(default_factory=list)
    batches_skipped: list[int] = field(default_factory=list)
    null_key_rows: int = 0


def run_strict_stream(spark: SparkSession, source: str, target: str, checkpoint: str,
                      quarantine: str | None = None, keys: tuple[str, ...] = (KEY,),
                      log_counts: bool = True, buckets: int = BUCKETS, name: str | None = None,
                      after_write: Callable[[int], None] | None = None) -> StreamRun:
    """Drain the bronze stream at ``source`` into the strict current state at ``target``.

    ``source`` is the path of the log or the name of its table; under ``name``
    readers find the newest complete state;
    ``quarantine`` receives rows with a null key, which are never stored (by
    default a folder beside the checkpoint);
    ``after_write`` is called with the batch id after the table write and
    before Spark commits the batch (a hook for failure testing).
    """
    quarantine = quarantine or f"{checkpoint.rstrip('/')}-null-keys"
    table = KeyedTable(spark, target, keys, buckets, name)
    table.create_if_absent(SILVER_SCHEMA)
    run = StreamRun()

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        stored = table.note()
        if stored.get("checkpoint") == checkpoint and stored.get("batch_id", -1) >= batch_id:
            log.info("batch %d already stored; skipping replay", batch_id)
            run.batches_skipped.append(batch_id)
            return
        if batch.isEmpty():
            run.batches_skipped.append(batch_id)
            return
        # Each key's latest change per ingestion run, computed once and reused
        # for the counts, the touched buckets and the fold.
        winners = fold.run_winners(batch, keys).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            fs.write_once(fold.null_key_rows(batch, keys), f"{quarantine}/batch-{batch_id:08d}")
            if log_counts:
                log_operation_counts(operation_counts_of(winners, "operation_type"), f"batch {batch_id}")
            touched = table.touched(winners)
            merged = fold.fold_run_winners(table.read(touched), winners, keys)
            merged = snapshots.require_non_null(merged, list(keys))
            table.write(merged, touched, {"checkpoint": checkpoint, "batch_id": batch_id})
            run.batches_merged.append(batch_id)
            if after_write:
                after_write(batch_id)
        finally:
            winners.unpersist()

    query = (stream_bronze(spark, source).writeStream
             .foreachBatch(merge_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return run


def read_state(spark: SparkSession, target: str, keys: tuple[str, ...] = (KEY,)) -> DataFrame:
    return KeyedTable(spark, target, keys).read()
