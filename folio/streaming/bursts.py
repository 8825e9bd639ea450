"""Alerts on editions that are edited again and again within days.

A burst is a longest run of changes to one edition in which none follows the one before it by more
than a given pause. The stream keeps the changes of each edition as its state, without a time limit, so
a change counts however late it arrives, and may lengthen a burst or join two. Whenever
changes of an edition arrive, all its bursts are written again with the number of the
micro-batch, and readers take the latest. Bursts only grow, so none has to be withdrawn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from folio.streaming.changelog import read_batches, write_batch
from folio.streaming.edits import read_edit_stream, stream_session

HOUR = 3_600_000_000  # microseconds


def find_bursts(edited: DataFrame, pause: int, least: int) -> DataFrame:
    """``first``, ``last``, ``change_count`` and ``delete_count`` of every burst of at least ``least`` changes.

    ``edited`` has one row for each ``key``, with all its ``changes``."""
    changes = edited.where(F.size("changes") >= least).select("key", F.inline("changes"))
    changes = changes.groupBy("key", "change_id").agg(F.min(F.struct("time", "deleted")).alias("c")).select("key", "c.*")
    in_order = Window.partitionBy("key").orderBy("time")
    starts = F.coalesce(F.col("time") - F.lag("time").over(in_order) > pause, F.lit(True))
    runs = changes.withColumn("starts", starts).withColumn("run", F.count_if("starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    bursts = runs.groupBy("key", "run").agg(
        F.min("time").alias("first"), F.max("time").alias("last"), F.count(F.lit(1)).alias("change_count"), F.count_if("deleted").alias("delete_count")
    )
    return bursts.where(F.col("change_count") >= least).drop("run")


def start_burst_alerts(
    spark: SparkSession, staged_dir: str, out_path: str, checkpoint: str, pause_hours: float = 72, least: int = 3,
    files_per_trigger: int | None = None, available_now: bool = True, state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep the bursts of every edition as changes arrive."""
    pause = int(pause_hours * HOUR)
    changes = read_edit_stream(stream_session(spark, state_partitions), staged_dir, files_per_trigger)
    change = F.struct("change_id", F.unix_micros("changed_at").alias("time"), (F.col("op") == "delete").alias("deleted"))
    edited = changes.groupBy("key").agg(F.collect_set(change).alias("changes"))  # a change may be delivered again
    writer = edited.writeStream.outputMode("update").foreachBatch(lambda batch, n: write_batch(find_bursts(batch, pause, least), n, out_path))
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def read_burst_alerts(spark: SparkSession, out_path: str) -> DataFrame:
    """One row for each burst as it stands now."""
    table = read_batches(spark, out_path)
    if table is None:
        raise FileNotFoundError(f"no batches written yet under {out_path}")
    latest = table.groupBy("key").agg(F.max("batch_id").alias("batch_id"))
    return table.join(latest, ["key", "batch_id"], "left_semi").select(
        "key", F.timestamp_micros("first").alias("first_changed_at"), F.timestamp_micros("last").alias("last_changed_at"), "change_count", "delete_count"
    )
