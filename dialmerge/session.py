"""Scratch space for jobs that write tables or files.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir``.  Only when that setting is unset (local runs and
tests) is a fresh local folder created and registered as the checkpoint dir.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = tempfile.mkdtemp(prefix="dialmerge-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def save(df: DataFrame, purpose: str) -> DataFrame:
    """Write df under the checkpoint folder and read it back (cuts lineage, fixes values)."""
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.parquet(path)
