"""Loading the landed hospital files.

A landing is a set of files of one dataset that arrived together.  Every raw
field is text; the loader trims it, turns the NULL tokens into real NULLs and
quarantines records with a field wider than its column (the warehouse load
skipped those).  Loading is a pure projection and filter over the landed rows,
so Spark pushes the column selection into the Parquet or CSV scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.columns import clean_text
from carelake.sources import schemas

#: More fields than this are cleaned as one array, which keeps the generated code small enough for the JVM to compile.
FIELDS_APART = 20


def read_landed(spark: SparkSession, raw_dir: str, dataset: str) -> DataFrame:
    """The landed rows of one dataset (every landing, repeats kept) as stored Parquet."""
    cols = schemas.raw_columns(dataset) + schemas.LANDING_COLUMNS
    return spark.read.parquet(f"{raw_dir.rstrip('/')}/{dataset}.parquet").select(*cols)


def read_landed_csv(spark: SparkSession, path: str, dataset: str, loaded_at=None) -> DataFrame:
    """Landed CSV files of one dataset, read by position with the fixed text schema.

    The header line is skipped, fields may be double-quoted with doubled inner
    quotes, ragged records are padded or cut rather than dropped, and each row
    carries the file it came from.  ``loaded_at`` stamps the landing time; by
    default it is the file's modification time.
    """
    reader = (
        spark.read.schema(schemas.raw_schema(dataset))
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("multiLine", False)
        .option("enforceSchema", True)
    )
    df = reader.csv(path)
    loaded = F.lit(loaded_at).cast("timestamp") if loaded_at is not None else F.col("_metadata.file_modification_time")
    return df.select(
        *schemas.raw_columns(dataset),
        F.col("_metadata.file_path").alias("_source_file"),
        loaded.alias("_loaded_at"),
    )


def _trimmed_lengths(dataset: str) -> list[tuple[str, int, Column]]:
    return [(name, width, F.length(F.trim(F.col(name))))
            for name, width in schemas.widths(dataset).items()]


def offending_column(dataset: str) -> tuple[Column, Column, Column]:
    """(first over-wide column, its width, its trimmed length in characters), NULL if none."""
    checks = _trimmed_lengths(dataset)
    name = F.coalesce(*[F.when(n > w, F.lit(c)) for c, w, n in checks])
    width = F.coalesce(*[F.when(n > w, F.lit(w)) for c, w, n in checks])
    length = F.coalesce(*[F.when(n > w, n) for c, w, n in checks])
    return name, width.cast("int"), length.cast("int")


def is_rejected(dataset: str) -> Column:
    """True when any trimmed field is longer than its column; NULL fields never reject."""
    # One test over an array: a condition for each column makes a method that the JVM interprets instead of compiling.
    excess = F.array(*[n - width for _, width, n in _trimmed_lengths(dataset)])
    return F.coalesce(F.exists(excess, lambda n: n > 0), F.lit(False))


def split_load_rejects(raw: DataFrame, dataset: str) -> DataFrame:
    """One row per rejected record, naming the first offending column."""
    name, width, length = offending_column(dataset)
    id_col = schemas.ID_COLUMNS[dataset]
    return (
        raw.where(is_rejected(dataset))
        .select(
            F.lit(dataset).alias("dataset"),
            F.col("_source_file"),
            F.trim(F.col(id_col)).alias("record_id"),
            name.alias("offending_column"),
            width.alias("width"),
            length.alias("actual_length"),
        )
    )


def cleaned(records: DataFrame, dataset: str, keep: Sequence[str]) -> DataFrame:
    """The fields of ``dataset`` trimmed, with NULL tokens as NULL, and the columns ``keep`` as they are."""
    names = schemas.raw_columns(dataset)
    if len(names) <= FIELDS_APART:
        return records.select(*[clean_text(c).alias(c) for c in names], *keep)
    fields = records.select(F.transform(F.array(*names), clean_text).alias("_fields"), *keep)
    return fields.select(*[F.col("_fields")[i].alias(c) for i, c in enumerate(names)], *keep)


def load_dataset(raw: DataFrame, dataset: str) -> DataFrame:
    """Loaded records: rejects removed, every field trimmed, NULL tokens as NULL."""
    return cleaned(raw.where(~is_rejected(dataset)), dataset, schemas.LANDING_COLUMNS)


def load_counts(raw: DataFrame, dataset: str) -> DataFrame:
    """files, rows_read, rows_loaded, rows_rejected of one dataset in one aggregate."""
    rejected = is_rejected(dataset)
    return raw.agg(
        F.count_distinct("_source_file").alias("files"),
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(~rejected).alias("rows_loaded"),
        F.count_if(rejected).alias("rows_rejected"),
    ).select(F.lit(dataset).alias("dataset"), "files", "rows_read", "rows_loaded", "rows_rejected")


def table_row_counts(loaded: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_count) of each loaded raw table."""
    out = None
    for name, df in loaded.items():
        one = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        out = one if out is None else out.unionByName(one)
    return out
