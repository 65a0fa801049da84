"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_root(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``; only a session without one gets a scratch folder of its own."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="corpus-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table under the shared folder and read it back.

    This cuts the lineage: when an executor is lost, later steps read the table
    again instead of repeating the work before it.
    """
    path = f"{shared_root(df.sparkSession)}/corpus/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def identified(df: DataFrame) -> DataFrame:
    """Add ``__doc`` (doc_id, null as the largest number) and ``__text`` (hash of the text).

    Together they name a document on every reading of a table, also where ids are
    missing or repeated; only rows that repeat both id and text share them.
    """
    return df.withColumns({"__doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)),
                           "__text": F.xxhash64("text")})
