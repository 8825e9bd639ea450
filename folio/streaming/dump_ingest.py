"""Streaming ingest of staged dump files into the raw table and quarantine."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from folio.sources.json_lines import parse_dump_lines
from folio.streaming.changelog import read_batches, write_batch
from folio.streaming.edits import stream_session

LEDGER_PARTS = 256
DUMP_LINES_SCHEMA = "file_name string, line_no bigint, line string"


@dataclass(frozen=True)
class DumpIngestPaths:
    """Where the streaming ingest keeps its tables and progress."""

    raw: str
    quarantine: str
    ledger: str
    checkpoint: str


def _ingest_batch(paths: DumpIngestPaths):
    part = F.pmod(F.xxhash64("file_name"), F.lit(LEDGER_PARTS)).cast("int").alias("part")

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lines = batch.dropDuplicates(["file_name", "line_no"])
        seen = read_batches(spark, paths.ledger)
        if seen is not None:
            parts = [r.part for r in batch.select(part).distinct().collect()]  # at most LEDGER_PARTS
            earlier = seen.where((F.col("batch_id") < batch_id) & F.col("part").isin(parts)).select("file_name", "line_no")
            lines = lines.join(earlier, ["file_name", "line_no"], "left_anti")
        lines = lines.persist()
        good, bad = parse_dump_lines(lines)
        write_batch(good, batch_id, paths.raw)
        write_batch(bad, batch_id, paths.quarantine)
        read = lines.select("file_name", "line_no", part).repartitionByRange("part", "file_name", "line_no")
        write_batch(read, batch_id, paths.ledger, "part")
        lines.unpersist()

    return run


def start_dump_ingest(
    spark: SparkSession,
    staged_dir: str,
    paths: DumpIngestPaths,
    files_per_trigger: int | None = None,
    available_now: bool = True,
    shuffle_partitions: int | None = None,
) -> StreamingQuery:
    """Parse dump files as they are staged under ``staged_dir``.

    Staged files hold rows (file_name, line_no, line); a dump file may arrive in
    several parts. Good records are appended to the raw table and bad lines to
    quarantine. A ledger of ingested lines makes a dump file that is
    staged again (under a new path) add only lines not seen before. It is stored in parts by file
    name, and a batch reads only those of its own files, so old files don't slow down new ones. The
    file source's own log in the checkpoint folder makes a restart resume exactly where it stopped.
    """
    reader = stream_session(spark, shuffle_partitions).readStream.schema(DUMP_LINES_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = reader.parquet(staged_dir)
    writer = stream.writeStream.foreachBatch(_ingest_batch(paths)).option("checkpointLocation", paths.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_raw_table(spark: SparkSession, paths: DumpIngestPaths) -> DataFrame:
    """The raw table built so far (one row per good line)."""
    table = read_batches(spark, paths.raw)
    if table is None:
        raise FileNotFoundError(f"no batches ingested yet under {paths.raw}")
    return table.drop("batch_id")
