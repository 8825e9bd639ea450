"""Streaming views of the edition edit feed: latest edition state and hourly
edit counts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from folio.streaming.changelog import latest_rows, read_batches, write_batch

EDIT_FEED_SCHEMA = (
    "change_id bigint, key string, op string, revision bigint, changed_at timestamp, "
    "received_at timestamp, title string, authors array<struct<key:string>>, genres array<string>, "
    "number_of_pages bigint, publish_date string, publishers array<string>"
)


def stream_session(spark: SparkSession, state_partitions: int | None) -> SparkSession:
    """The session a stream runs in.

    A stateful stream fixes its number of state partitions at its first start.
    With ``state_partitions`` the stream runs in a child session (same
    SparkContext) with that many shuffle partitions, leaving the caller's
    session settings untouched.
    """
    if state_partitions is None:
        return spark
    child = spark.newSession()
    child.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    return child


def read_edit_stream(spark: SparkSession, staged_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(EDIT_FEED_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(staged_dir)


def _start(
    frame: DataFrame, out_path: str, checkpoint: str, available_now: bool, prepare: Callable[[DataFrame], DataFrame] = lambda batch: batch
) -> StreamingQuery:
    writer = (
        frame.writeStream.outputMode("update")
        .foreachBatch(lambda df, batch_id: write_batch(prepare(df), batch_id, out_path))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_latest_editions(
    spark: SparkSession, staged_dir: str, out_path: str, checkpoint: str,
    files_per_trigger: int | None = None, available_now: bool = True, state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep each edited key's winning change as changes arrive.

    A streaming aggregation keeps one state row per key: the max of (revision,
    changed_at, change_id, ...), so arrival order does not matter and a
    redelivered change cannot change the result. Updated keys are written per
    micro-batch; the state store in the checkpoint folder carries the winners
    across restarts.
    """
    changes = read_edit_stream(stream_session(spark, state_partitions), staged_dir, files_per_trigger)
    winners = changes.groupBy("key").agg(
        F.max(
            F.struct("revision", "changed_at", "change_id", "op", "title", "number_of_pages")
        ).alias("w")
    )
    return _start(winners, out_path, checkpoint, available_now)


def read_latest_editions(spark: SparkSession, out_path: str) -> DataFrame:
    """Current state of every edited key whose winning change is an upsert."""
    table = read_batches(spark, out_path)
    if table is None:
        raise FileNotFoundError(f"no batches written yet under {out_path}")
    latest = latest_rows(table, ["key"], "w")
    return latest.where(F.col("w.op") == "upsert").select(
        "key", "w.revision", "w.title", "w.number_of_pages", "w.changed_at"
    )


def start_hourly_change_counts(
    spark: SparkSession, staged_dir: str, out_path: str, checkpoint: str,
    files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Keep what is needed to count distinct changes per UTC hour of event time and operation.

    Every micro-batch appends its distinct (change, hour, operation) rows. The
    stream holds no state, so a change counts however late it arrives.
    """
    changes = read_edit_stream(spark, staged_dir, files_per_trigger)
    hour = F.window("changed_at", "1 hour")["start"]
    rows = changes.select("change_id", hour.alias("window_start"), "op")
    return _start(rows, out_path, checkpoint, available_now, lambda batch: batch.distinct())


def read_hourly_change_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """Distinct changes per hour and operation; redelivered changes count once."""
    table = read_batches(spark, out_path)
    if table is None:
        raise FileNotFoundError(f"no batches written yet under {out_path}")
    distinct = table.select("change_id", "window_start", "op").distinct()
    return distinct.groupBy("window_start", "op").agg(F.count(F.lit(1)).alias("change_count"))
