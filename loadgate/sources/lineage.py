"""Cutting the lineage of iterative jobs.

Iterative jobs (graph closure, level assignment) checkpoint their state each
round so the plan stays short and a lost executor recomputes one round, not
the whole history.  Checkpoints go to the shared folder the cluster names in
``spark.checkpoint.dir``; a job refuses to run without one rather than fall
back to a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def ensure_checkpoint_dir(df: DataFrame) -> None:
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir():
        return
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        configured = df.sparkSession.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    sc.setCheckpointDir(configured)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and return a DataFrame that
    reads it back with a fresh, short plan."""
    ensure_checkpoint_dir(df)
    return df.checkpoint(eager=True)


def written(df: DataFrame) -> DataFrame:
    """Like ``cut_lineage``, but as a Parquet table.

    A checkpoint keeps the size estimate of its plan, and estimates of joins
    multiply: after some rounds of joins over earlier rounds they are
    astronomic.  A written table has its true size.
    """
    ensure_checkpoint_dir(df)
    spark = df.sparkSession
    path = f"{spark.sparkContext.getCheckpointDir()}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
