"""Where jobs put intermediate and scratch data: the cluster's shared checkpoint folder.

The folder comes from the session (``spark.checkpoint.dir``, or the SparkContext's
checkpoint directory); the library never picks a machine-local temporary folder, since
executors may be lost and other nodes must still read what was written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder named by the session, or None when none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:
        current = None
    return current.rstrip("/") if current else None


def require_checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate data; an error when the session names none.

    There is no fallback, since a folder that the library picked could lie on one machine.
    """
    root = checkpoint_root(spark)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder that the whole cluster shares")
    return root


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the shared checkpoint folder (not yet created)."""
    return f"{require_checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of an intermediate by writing it as a Parquet table to shared storage.

    Used where a later step needs the data twice (for instance to discover pivot columns,
    or to export a report and also return it) and recomputing it would rescan the input.
    A written table takes one job and is columnar; DataFrame.checkpoint() would run the
    plan's last stage a second time to write its files.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, "materialized")
    df.write.parquet(path)
    return spark.read.parquet(path)
