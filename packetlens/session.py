"""Session-level helpers: the shared checkpoint folder and bounded broadcasts."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the cluster.

    The folder comes from the session (``spark.checkpoint.dir`` or the
    SparkContext's checkpoint directory).  It must be a folder every executor
    can reach.  Only a session that runs in one process on one machine gets a
    temporary folder where none is set.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured and re.fullmatch(r"local(\[.*\])?", sc.master):
        configured = tempfile.mkdtemp(prefix="run-")
    if not configured:
        raise RuntimeError(
            "no shared checkpoint folder: set spark.checkpoint.dir on the session "
            "(a folder all executors can reach)"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def shared_path(spark: SparkSession, name: str) -> str:
    """A folder that stays the same from session to session, where ``spark.checkpoint.dir`` is set.

    Spark gives each session a checkpoint folder of its own below that one.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    return f"{(configured or checkpoint_dir(spark)).rstrip('/')}/{name}"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one job's outputs."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared checkpoint folder and read it back.

    Used where a small intermediate result feeds two branches of a plan: the
    expensive scan that produced it runs once, and a lost executor does not
    force a recomputation from the raw input.  The plan runs exactly once
    (an RDD checkpoint would compute it a second time to write it), and the
    reread table is columnar, so later filters and projections reach its
    scan.  The schema is given on reading, so an empty result rereads too.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "stage")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows.

    Runs a job that stops counting early: only ``limit + 1`` rows are pulled.
    """
    return df.limit(limit + 1).count() <= limit


def broadcast_if_bounded(df: DataFrame, max_rows: int) -> tuple[DataFrame, bool]:
    """Mark ``df`` for broadcast when its row count is proven to be at most ``max_rows``.

    Returns the (possibly hinted) DataFrame and whether it was hinted.  Above
    the bound the DataFrame is returned unchanged so Spark plans a shuffle join
    (with AQE skew splitting) instead of shipping an unbounded table to every
    executor.
    """
    if row_count_at_most(df, max_rows):
        return F.broadcast(df), True
    return df, False
