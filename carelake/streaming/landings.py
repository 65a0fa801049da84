"""Structured Streaming jobs over landed files as they arrive.

The file source keeps the list of processed files in the query's checkpoint,
so a restarted query neither skips nor repeats a file.  Sinks are either
Spark's file sink (exactly-once through its commit log) or a ``foreachBatch``
upsert into a table in buckets of keys, of which a micro-batch rewrites those it touches.  Its version is
named by the batch id, so a re-run of a batch after a failure rewrites the same version.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.plans import facts, staging
from carelake.sources import raw as raw_io
from carelake.sources import schemas
from carelake.sources.buckets import BucketedTable
from carelake.sources.shared import stored

#: (rows that a table holds, rows of a batch) -> what the table holds afterwards.
Merge = Callable[[DataFrame, DataFrame], DataFrame]


def landed_stream(spark: SparkSession, source: str, dataset: str) -> DataFrame:
    """Landed Parquet files of one dataset as a stream; a micro-batch takes all that have arrived.

    A landing is written as many files if it is large.  Batches of a fixed number of files would
    repeat the cost of a batch, and of the table that it updates, for every part of a landing.
    """
    return spark.readStream.schema(schemas.raw_schema(dataset, with_landing=True)).parquet(source)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_charge_landings(spark: SparkSession, source: str, output: str, checkpoint: str) -> DataFrame:
    """Stage every newly landed charge file once and append it to ``output``; return the table."""
    staged = staging.stg_ipps_charges(raw_io.load_dataset(landed_stream(spark, source, "ipps_charges"),
                                                          "ipps_charges"), keep=["_source_file"])
    q = (staged.writeStream.format("parquet").option("checkpointLocation", checkpoint)
         .outputMode("append").trigger(availableNow=True).start(output))
    _run(q)
    return spark.read.parquet(output)


def _replaced(keys: Sequence[Column]) -> Merge:
    """A merge in which the rows of a batch replace those with the same keys."""
    def merge(earlier: DataFrame, batch: DataFrame) -> DataFrame:
        renewed = batch.select(*[key.alias(f"_key{i}") for i, key in enumerate(keys)])
        same = reduce(Column.__and__, [key.eqNullSafe(F.col(f"_key{i}")) for i, key in enumerate(keys)])
        return earlier.join(renewed, same, "left_anti").unionByName(batch)

    return merge


def _upserted(rows: DataFrame, keys: Sequence[Column], merge: Merge, output: str, checkpoint: str, buckets: int,
              reduced: Callable[[DataFrame], DataFrame] = lambda batch: batch) -> DataFrame:
    """Run a stream whose every batch, ``reduced``, is merged into a table; returns the table once all files are read."""
    table = BucketedTable(rows.sparkSession, output, rows.schema, keys, buckets)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        name = f"v={batch_id:012d}"  # a batch that runs again starts from the same earlier version
        earlier = [v for v in table.versions() if v < name]
        before = earlier[-1] if earlier else None
        batch = stored(reduced(batch), "stream-batch")
        changed = table.touched(batch)
        table.write(merge(table.read(before, changed), batch) if before else batch, changed, name, before)

    _run(rows.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(upsert).trigger(availableNow=True).start())
    versions = table.versions()
    return table.read(versions[-1] if versions else None)


def stream_state_charge_totals(spark: SparkSession, source: str, output: str, checkpoint: str) -> DataFrame:
    """Per-state running charge totals kept in the stream's state store, upserted per batch."""
    staged = staging.stg_ipps_charges(raw_io.load_dataset(landed_stream(spark, source, "ipps_charges"),
                                                          "ipps_charges"))
    n = F.col("total_discharges")
    totals = staged.where(n > 0).groupBy("state_abbreviation").agg(
        F.count(F.lit(1)).alias("charge_rows"),
        F.sum(n).alias("total_discharges"),
        F.sum(F.col("avg_covered_charges") * n).cast("decimal(38,2)").alias("total_covered"),
    )
    key = [F.col("state_abbreviation")]
    return _upserted(totals, key, _replaced(key), output, checkpoint, buckets=1)  # one row for each state


def stream_readmission_dedupe(spark: SparkSession, source: str, output: str, checkpoint: str) -> DataFrame:
    """Best record per hospital, measure and period kept as landings arrive, upserted per batch.

    The table of best records is the state: the best of a batch compete with those that it holds already, so no
    executor keeps records in memory between batches.
    """
    staged = staging.stg_readmissions(raw_io.load_dataset(landed_stream(spark, source, "readmissions"),
                                                          "readmissions")).select(*facts.READMISSION_COLUMNS)

    def better(earlier: DataFrame, batch: DataFrame) -> DataFrame:
        return facts.dedupe_readmissions(earlier.unionByName(batch))

    return _upserted(staged, facts.readmission_key(), better, output, checkpoint, buckets=16,
                     reduced=facts.dedupe_readmissions)
