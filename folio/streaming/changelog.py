"""Batch-partitioned output tables for streaming jobs.

A micro-batch's rows go to ``<path>/batch_id=<N>``, written with overwrite, so
a batch replayed after a failure replaces its own earlier attempt. Readers see
the folder as one table partitioned by ``batch_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.sources.snapshots import read_if_stored


def write_batch(df: DataFrame, batch_id: int, path: str, *partition_by: str) -> None:
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{path.rstrip('/')}/batch_id={batch_id}")


def read_batches(spark: SparkSession, path: str) -> DataFrame | None:
    """The whole table with its ``batch_id`` column, or None before any batch."""
    return read_if_stored(spark, path)


def latest_rows(table: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per key, ``value`` from the highest batch that updated it."""
    return table.groupBy(*keys).agg(F.max_by(value, "batch_id").alias(value))


def compact(spark: SparkSession, path: str, keys: list[str], value: str, target: str) -> DataFrame:
    """Rewrite a batch-partitioned table as one row per key (its latest value).

    Long-running streams add a folder per micro-batch; readers take the latest
    row per key, so the table can be compacted into ``target`` (full
    overwrite) on a schedule and readers pointed there. The result keeps a
    ``batch_id`` column (the batch that last updated each key), so it reads
    exactly like the uncompacted table.
    """
    table = read_batches(spark, path)
    if table is None:
        raise FileNotFoundError(f"no batches written yet under {path}")
    latest = table.groupBy(*keys).agg(
        F.max_by(value, "batch_id").alias(value), F.max("batch_id").alias("batch_id")
    )
    if target.rstrip("/") == path.rstrip("/"):
        raise ValueError("compact into a different folder than the one being read")
    latest.write.mode("overwrite").partitionBy("batch_id").parquet(target)
    return spark.read.parquet(target)
