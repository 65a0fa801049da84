"""Intermediate tables in the folder that every executor can reach."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (spark.checkpoint.dir)."""
    # The setting itself: Spark's own checkpoint folder below it is another one in each application.
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("set spark.checkpoint.dir (a folder every executor can reach) before building marts")
    return d.rstrip("/")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table of its own and read back.

    This cuts the lineage like a checkpoint does, but computes ``df`` once instead of twice.
    """
    path = f"{checkpoint_root(df.sparkSession)}/carelake-steps/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
