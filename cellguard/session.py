"""Session settings the operators rely on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder.

    Read from ``spark.checkpoint.dir`` (the shared folder of the cluster).  In
    a local session where it is unset, a fresh folder is made and set, so
    tests and single-machine runs work; on a cluster it must be configured.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="cellguard-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def materialize(df: DataFrame, name: str = "materialized", **options) -> DataFrame:
    """Write ``df`` once as a Parquet table in the checkpoint folder and read it back.

    Used where a result is reused by several later jobs or where an iterative
    plan would otherwise grow without bound.  The plan runs exactly once (an
    eager ``checkpoint()`` of an unpersisted frame runs it twice: once for its
    action and once to write the files), the lineage is cut, a lost executor
    re-reads the files instead of recomputing, and counting the result reads
    only Parquet footers.  ``options`` are those of the Parquet writer.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("errorifexists").options(**options).parquet(path)
    return spark.read.parquet(path)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh output folder under the checkpoint folder, for jobs that write."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/outputs/{name}-{uuid.uuid4().hex[:12]}"


def stored_path(spark: SparkSession, name: str, source: str) -> str:
    """Where a table built from ``source`` is kept, the same for the whole session."""
    return f"{checkpoint_dir(spark).rstrip('/')}/stored/{name}-{uuid.uuid5(uuid.NAMESPACE_URL, source).hex[:12]}"
