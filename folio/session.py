"""Session helpers: where jobs may put intermediate and output tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that need a place for their own tables (snapshots, reports, streaming
    progress) put them under this folder, because every executor can reach it.
    A machine-local temporary folder would vanish with the executor that wrote it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "No shared folder configured: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a location all executors can reach."
        )
    return root.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the shared root, for one run of a job."""
    return f"{shared_root(spark)}/folio-{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the SparkContext's checkpoint folder at the configured shared root.

    ``DataFrame.checkpoint`` needs the SparkContext checkpoint folder; this sets it
    from ``spark.checkpoint.dir`` when the context does not have one yet.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_root(spark))
