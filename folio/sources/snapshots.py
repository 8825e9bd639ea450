"""Stored snapshots of a table: full-overwrite writes, reads and verification.

Parquet is the default format; any format name Spark can load works (for
example a table format whose connector is on the classpath).
"""

from __future__ import annotations

import os
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F


def _norm(path: str) -> str:
    p = path.rstrip("/")
    if p.startswith("file:"):
        p = p[len("file:"):]
    return os.path.normpath(p) if "://" not in p else p


def _exists(spark: SparkSession, path: str) -> bool:
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def refuse_own_input(df: DataFrame, path: str) -> None:
    """Raise if ``path`` is, contains, or lies inside a file ``df`` reads.

    A path where nothing is yet cannot hold input, so only replacing a table lists files.
    """
    if not _exists(df.sparkSession, path):
        return
    target = _norm(path)
    for f in df.inputFiles():
        src = _norm(unquote(f))  # Spark lists its input files URL-encoded
        if src == target or src.startswith(target + "/") or target.startswith(src + "/"):
            raise ValueError(f"refusing to overwrite {path}: the job reads its input from there")


def write_snapshot(df: DataFrame, path: str, format: str = "parquet", num_files: int | None = None) -> None:
    """Replace the table at ``path`` in full, so a rerun adds no rows.

    Writes run in parallel, one file per task. ``num_files`` sets the number of
    output files with a round-robin ``repartition`` (balanced, each file non-empty
    once there are at least that many rows); ``coalesce`` would instead merge the
    upstream stage into that many tasks.
    """
    refuse_own_input(df, path)
    out = df.repartition(num_files) if num_files else df
    out.write.format(format).mode("overwrite").save(path)
    if num_files and data_file_count(df.sparkSession, path, format) < num_files:
        # Every task deals its rows out from a file of its own choice, so a handful of rows
        # can miss a file. Only a table that small gets here, and its rows are numbered.
        place = F.row_number().over(Window.orderBy(F.lit(0))) % num_files
        numbered = df.withColumn("file place", place).repartitionById(num_files, F.col("file place"))
        numbered.drop("file place").write.format(format).mode("overwrite").save(path)


def scan_snapshot(spark: SparkSession, path: str, format: str = "parquet") -> DataFrame:
    """Read a stored table back with its nested types."""
    return spark.read.format(format).load(path)


def data_file_count(spark: SparkSession, path: str, format: str = "parquet") -> int:
    """Number of data files behind a stored table (from the file listing)."""
    return len(spark.read.format(format).load(path).inputFiles())


def _fingerprint_columns(df: DataFrame) -> list:
    cols = [F.col(f"`{c}`") for c in df.columns]
    # Hashes skip NULLs, so a row's JSON text tells where its NULLs are.
    cols.append(F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}))
    h1 = F.xxhash64(*cols).cast("decimal(38,0)")
    h2 = F.xxhash64(F.lit("folio"), *cols).cast("decimal(38,0)")
    return [
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(h1), F.lit(0).cast("decimal(38,0)")).alias("h1"),
        F.coalesce(F.sum(h2), F.lit(0).cast("decimal(38,0)")).alias("h2"),
    ]


def write_observed(df: DataFrame, path: str, format: str = "parquet", num_files: int | None = None) -> dict:
    """Write like :func:`write_snapshot` and return the content fingerprint of
    the rows written, gathered by the write itself (``DataFrame.observe``), so
    verification needs no second pass over the source."""
    refuse_own_input(df, path)
    obs = Observation("written")
    # Observe in the writing stage itself: metrics of a result stage count each
    # successful task once, even when earlier stages are recomputed.
    out = df.repartition(num_files) if num_files else df
    out = out.observe(obs, *_fingerprint_columns(df))
    out.write.format(format).mode("overwrite").save(path)
    return obs.get


def fingerprint(df: DataFrame) -> DataFrame:
    """Order-insensitive content fingerprint: row count plus two sums of
    independent 64-bit row hashes (kept as decimals so they cannot overflow).

    Equal multisets of rows give equal fingerprints; different ones collide with
    negligible probability. One pass, partial aggregation, no shuffle of rows.
    """
    return df.agg(*_fingerprint_columns(df))


def verify_snapshot(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    format: str = "parquet",
    written: dict | None = None,
    exact: bool = False,
) -> DataFrame:
    """One row: expected_rows, stored_rows and whether the stored rows equal
    ``df`` as a multiset.

    By default the comparison uses content fingerprints (one aggregation pass
    per side); ``written`` is the fingerprint returned by :func:`write_observed`,
    which saves the pass over ``df``. With ``exact=True`` the multiset
    difference is computed both ways (two shuffles of the whole table), for
    when a probabilistic check is not enough.
    """
    stored = scan_snapshot(spark, path, format).select(*df.columns)
    a = written if written is not None else fingerprint(df).first().asDict()
    b = fingerprint(stored).first()
    matches = a["rows"] == b["rows"] and a["h1"] == b["h1"] and a["h2"] == b["h2"]
    if exact and matches:
        matches = stored.exceptAll(df).isEmpty() and df.exceptAll(stored).isEmpty()
    return spark.createDataFrame(
        [(int(a["rows"]), int(b["rows"]), bool(matches))],
        "expected_rows bigint, stored_rows bigint, matches boolean",
    )


def read_if_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was stored there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):  # no folder, or nothing in it
            return None
        raise
