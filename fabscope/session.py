"""Session helpers shared by jobs that need a durable place for intermediate data."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system the operators can all
    reach; a job never invents a machine-local folder. A caller that runs a
    local session (tests, notebooks) sets the option before calling.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    master = spark.sparkContext.master or ""
    if master.startswith("local"):
        # A single-machine session has no cluster to share with: a fresh
        # folder of its own is the shared folder.
        root = tempfile.mkdtemp(prefix="fabscope-checkpoint-")
        spark.sparkContext.setCheckpointDir(root)
        return root
    raise RuntimeError(
        "spark.checkpoint.dir is not set; set it to a folder on a shared file system "
        "before running jobs that cut lineage"
    )


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint so lost executors do not replay the plan."""
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_root(spark))
    return df.checkpoint(eager=True)


def small_result(df: DataFrame) -> DataFrame:
    """Checkpoint a small intermediate result that later stages read several times.

    Results such as one row per screened pair or per series are tiny, but
    the plans behind them are deep; cutting lineage here keeps later plans
    small and means a lost executor never replays the whole study.
    """
    return cut_lineage(df)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint root for one run's intermediate tables."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")
