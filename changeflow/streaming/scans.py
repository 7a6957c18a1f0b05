"""Streaming reads of the bronze log: drains, typed change views, windowed counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.functions.contract import contract_cast
from changeflow.sources import fs, snapshots
from changeflow.streaming.bronze import stream_bronze


def drain(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Run a stream with the available-now trigger into a Parquet file sink, then return.

    The file sink commits each micro-batch in its own log, so a rerun from the
    same checkpoint neither loses nor repeats rows.
    """
    q = (stream.writeStream.format("parquet").option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start(out))
    q.awaitTermination()


def drain_batches(stream: DataFrame, out: str, checkpoint: str) -> list[int]:
    """Run a stream until drained, storing each micro-batch in ``<out>/batch-<id>``.

    Returns the ids of the micro-batches this run handled, so a caller can
    tell which rows one run saw. A replayed batch finds its folder committed.
    """
    handled: list[int] = []

    def store(batch: DataFrame, batch_id: int) -> None:
        fs.write_once(batch, f"{out}/batch-{batch_id:08d}")
        handled.append(batch_id)

    q = (stream.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return handled


def drain_bronze(spark: SparkSession, source: str, out: str, checkpoint: str) -> DataFrame:
    """Everything present in bronze when the run starts, handled once, read back."""
    drain(stream_bronze(spark, source), out, checkpoint)
    return spark.read.parquet(out)


def typed_change_view(spark: SparkSession, source: str, view_name: str) -> DataFrame:
    """Register the typed change stream under ``view_name`` and return it."""
    typed = contract_cast(stream_bronze(spark, source))
    typed.createOrReplaceTempView(view_name)
    return typed


def hourly_change_volume(changes: DataFrame) -> DataFrame:
    """Changes and amount per creation hour and operation code (late rows of any age count).

    No event-time watermark is set: a late change must still land in its hour,
    and the state is one row per (hour, operation), so it stays small.
    """
    return (changes.where(F.col("CREATION_DATE").isNotNull())
            .groupBy(F.date_trunc("hour", "CREATION_DATE").alias("window_start"),
                     F.col("OPERATION_TYPE").alias("operation_type"))
            .agg(F.count(F.lit(1)).alias("changes"), F.sum("AMOUNT_RP").alias("amount")))


def run_hourly_volume(spark: SparkSession, source: str, result: str, checkpoint: str) -> DataFrame:
    """Maintain the hourly volume table from the bronze stream; returns the result table.

    The aggregation state lives in the checkpoint, so a rerun continues from
    it; after each micro-batch the complete (small) result is stored as a new
    version of ``result``.
    """
    def store(batch: DataFrame, batch_id: int) -> None:
        snapshots.write(batch, result, {"batch_id": batch_id})

    q = (hourly_change_volume(stream_bronze(spark, source)).writeStream
         .outputMode("complete").foreachBatch(store)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return snapshots.read(spark, result)
