"""Shared scratch storage for intermediate results that must survive executor loss."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> str:
    """Return the shared directory from ``spark.checkpoint.dir`` or the context's checkpoint dir.

    If neither is set, falls back to a temporary directory in local mode only.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        root = tempfile.mkdtemp(prefix="quotemill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique directory path under the scratch root."""
    return f"{get_scratch_root(spark)}/quotemill/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame, split_by: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet and read it back, to avoid recomputing a reused result.

    Later reads prune columns and skip row groups, and Spark plans joins with accurate size
    statistics. The output is partitioned by ``split_by``, if given, to enable partition pruning.
    """
    path = new_scratch_path(df.sparkSession, "rows")
    df.write.parquet(path, partitionBy=split_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def truncate_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage; cheaper than ``materialize`` inside loops."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()
