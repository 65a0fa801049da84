"""Writing loaded data: bronze copies, load manifests, quarantine and published tables.

Published tables are versioned folders.  A writer never replaces the folder a
reader uses: each publication goes to a new ``v=<run>`` folder under the table.
When all tables of a run are written, one small list names their versions; it
is a single file, so they all become current at the same moment.  Readers take the
versions from the lists, so they always see tables that belong together.  A stopped run leaves
folders that no list names; running again writes new, complete versions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from carelake.sources import schemas

SOURCE = "CMS"
RELEASED = "layer string, table_name string, version string"

# Fixed description of each landed dataset.
DESCRIPTIONS = {
    "ipps_charges": "Medicare inpatient charges by hospital and diagnosis-related group",
    "hospital_general_info": "Hospital general information and quality ratings",
    "readmissions": "Hospital readmissions reduction program measures",
}

# Rows each full file is expected to carry (a dataset without an entry has no expectation).
EXPECTED_ROWS = {"ipps_charges": 146427, "hospital_general_info": 5421, "readmissions": 18510}


# Megabytes each full file is expected to have.
EXPECTED_MB = {"ipps_charges": 40, "hospital_general_info": 1, "readmissions": 2}


def bronze_records(loaded: DataFrame, dataset: str, loaded_at, source_file: bool = False) -> DataFrame:
    """Loaded records with upload date, source, layer, file type and description, and their file if wanted."""
    return loaded.select(
        *schemas.raw_columns(dataset),
        *(["_source_file"] if source_file else []),
        F.lit(loaded_at).cast("timestamp").alias("upload_date"),
        F.lit(SOURCE).alias("source"),
        F.lit("bronze").alias("data_layer"),
        F.lit("csv").alias("file_type"),
        F.lit(DESCRIPTIONS.get(dataset, dataset)).alias("description"),
    )


def land_bronze(loaded: dict[str, DataFrame], root: str, loaded_at, version: str) -> list[Row]:
    """Write loaded datasets as bronze copies under ``root``; returns what a release list says of them."""
    for name, df in loaded.items():
        publish(bronze_records(df, name, loaded_at, source_file=True), root, "bronze", name, version)
    return [Row(layer="bronze", table_name=name, version=version) for name in loaded]


def load_manifest(landed: dict[str, DataFrame], expected: dict[str, int] | None = None,
                  expected_mb: dict[str, int] | None = None) -> DataFrame:
    """One record per landed file with measured rows and data bytes and the dataset's expectations.

    A dataset in ``expected`` without any file gives one ``missing`` record.
    """
    expected = EXPECTED_ROWS if expected is None else expected
    spark = next(iter(landed.values())).sparkSession
    files = None
    for ds, df in landed.items():
        f = df.groupBy("_source_file").agg(
            F.max("_loaded_at").alias("loaded_at"), F.count(F.lit(1)).alias("actual_rows"),
            F.sum(sum((F.coalesce(F.octet_length(c), F.lit(0)) for c in schemas.raw_columns(ds)), F.lit(0)))
            .cast("bigint").alias("data_bytes"),
        ).select(F.lit(ds).alias("dataset"), F.col("_source_file").alias("source_file"), "loaded_at", "actual_rows",
                 "data_bytes")
        files = f if files is None else files.unionByName(f)
    exp = spark.createDataFrame([(k, int(v)) for k, v in expected.items()] or [("", 0)],
                                "dataset string, expected_rows bigint")
    if not expected:
        exp = exp.where(F.lit(False))
    # Expectations are one row per dataset: a bounded broadcast.
    seen = files.join(F.broadcast(exp), "dataset", "left").select(
        "dataset", "source_file", "loaded_at", "actual_rows", "expected_rows", F.lit("loaded").alias("status"),
        "data_bytes")
    missing = exp.join(files.select("dataset").distinct(), "dataset", "left_anti").select(
        "dataset", F.lit(None).cast("string").alias("source_file"), F.lit(None).cast("timestamp").alias("loaded_at"),
        F.lit(0).cast("bigint").alias("actual_rows"), "expected_rows", F.lit("missing").alias("status"),
        F.lit(0).cast("bigint").alias("data_bytes"))
    sizes = EXPECTED_MB if expected_mb is None else expected_mb
    size = F.coalesce(*[F.when(F.col("dataset") == ds, F.lit(mb)) for ds, mb in sizes.items()], F.lit(None))
    return seen.unionByName(missing).select(
        "dataset", "source_file", "loaded_at", "actual_rows", "expected_rows", "status",
        (F.col("actual_rows") == F.col("expected_rows")).alias("count_matches"), "data_bytes",
        size.cast("bigint").alias("expected_size_mb"))


def write_manifest(manifest: DataFrame, root: str, version: str) -> str:
    """Write the manifest of a load as JSON records beside the bronze copies of the same version."""
    path = f"{root.rstrip('/')}/bronze/_manifest/{version}"
    exact = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    manifest.coalesce(1).write.mode("overwrite").option("timestampFormat", exact).json(path)
    return path


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under a folder, from the filesystem's metadata."""
    fs, jvm = _fs(spark, path)
    return int(fs.getContentSummary(jvm.org.apache.hadoop.fs.Path(path)).getLength())


def new_version() -> str:
    """A version name that sorts by creation time."""
    return "v=" + dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")


def published_versions(spark: SparkSession, table_dir: str) -> list[str]:
    """Committed versions of a published table, oldest first."""
    fs, jvm = _fs(spark, table_dir)
    root = jvm.org.apache.hadoop.fs.Path(table_dir)
    if not fs.exists(root):
        return []
    out = []
    for st in fs.listStatus(root):
        p = st.getPath()
        if st.isDirectory() and p.getName().startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")):
            out.append(p.getName())
    return sorted(out)


def publish(df: DataFrame, root: str, layer: str, name: str, version: str) -> DataFrame:
    """Write ``df`` as a new version of ``<root>/<layer>/<name>`` and read that version back."""
    path = f"{root.rstrip('/')}/{layer}/{name}/{version}"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def release(tables: list[Row], spark: SparkSession, root: str, version: str) -> None:
    """Make published tables (layer, table_name, version) current, all at once."""
    spark.createDataFrame(tables, RELEASED).coalesce(1).write.mode("errorifexists").parquet(
        f"{root.rstrip('/')}/releases/{version}")


def current_versions(spark: SparkSession, root: str) -> dict[tuple[str, str], str]:
    """(layer, table) -> current version.  A reader that goes by one answer sees tables that belong together."""
    lists = [f"{root.rstrip('/')}/releases/{v}" for v in published_versions(spark, f"{root.rstrip('/')}/releases")]
    if not lists:
        return {}
    newest = spark.read.schema(RELEASED).parquet(*lists).groupBy("layer", "table_name").agg(F.max("version").alias("version"))
    return {(r["layer"], r["table_name"]): r["version"] for r in newest.collect()}  # one row per table


def read_published(spark: SparkSession, root: str, layer: str, name: str,
                   versions: dict[tuple[str, str], str] | None = None) -> DataFrame:
    """A published table in its current version, or in that of an earlier answer of ``current_versions``."""
    versions = current_versions(spark, root) if versions is None else versions
    if (layer, name) not in versions:
        raise FileNotFoundError(f"no released version of {layer}.{name} under {root}")
    return spark.read.parquet(f"{root.rstrip('/')}/{layer}/{name}/{versions[layer, name]}")
