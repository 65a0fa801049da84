"""The star schema of one set of landings, built lazily and shared by every report.

``Marts`` wires staging, dimensions, facts and summaries together.  Each mart
is computed once per context; when a ``store`` folder is given it is written
there as Parquet and read back, which cuts the lineage (a lost executor
re-reads files instead of recomputing the chain), gives later joins exact
sizes, and lets every report reuse the same facts.
"""

from __future__ import annotations

import hashlib
import threading
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators.aggregates import sized_broadcast
from carelake.operators.copies import repeated
from carelake.plans import dimensions, facts, metrics, quality, staging, summaries
from carelake.sources import raw as raw_io
from carelake.sources import schemas
from carelake.sources.bronze import stored_bytes
from carelake.sources.shared import checkpoint_root

# Materialized dimensions whose files take at most this many bytes are broadcast
# (compressed Parquet; the in-memory hash table is several times larger).
BROADCAST_MAX_BYTES = 32 * 1024 * 1024


def default_store(spark: SparkSession, raw_dir: str) -> str:
    tag = hashlib.sha1(raw_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/carelake-marts/{tag}"


def landed_state(spark: SparkSession, raw_dir: str) -> str:
    """Changes whenever a landed table's files do."""
    jvm = spark.sparkContext._jvm
    found = []
    for name in (*schemas.DATASETS, "hospital_info_landings"):
        path = jvm.org.apache.hadoop.fs.Path(f"{raw_dir.rstrip('/')}/{name}.parquet")
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if fs.exists(path):
            found.append((name, fs.getFileStatus(path).getModificationTime(), fs.getContentSummary(path).getLength()))
    return hashlib.sha1(repr(found).encode()).hexdigest()[:12]


class built_once(cached_property):
    """A property that is computed when first asked for; other threads that ask meanwhile wait for it."""

    def __get__(self, marts, owner=None):
        if marts is None:
            return self
        with marts.locks.setdefault(self.attrname, threading.RLock()):
            return super().__get__(marts, owner)


class Marts:
    """Lazily built marts over one folder of landed tables.

    ``as_of`` stamps the hospital dimension (default: the latest landing time
    of the hospital file).  ``store`` is a folder for materialized marts; with
    ``None`` every mart stays a lazy plan.
    """

    def __init__(self, spark: SparkSession, raw_dir: str, as_of=None, store: str | None = None,
                 broadcast_max_bytes: int = BROADCAST_MAX_BYTES):
        self.spark = spark
        self.raw_dir = raw_dir.rstrip("/")
        self._as_of = as_of
        self.store = store
        self.broadcast_max_bytes = broadcast_max_bytes
        self._kept: dict[str, DataFrame] = {}
        self._sizes: dict[int, int] = {}
        self.locks: dict[str, threading.RLock] = {}

    # -- materialization -------------------------------------------------
    def keep(self, name: str, df: DataFrame) -> DataFrame:
        if name in self._kept:
            return self._kept[name]
        if self.store:
            path = f"{self.store}/{name}"
            df.write.mode("overwrite").parquet(path)
            df = self.remember(self.spark.read.parquet(path), path)
        self._kept[name] = df
        return df

    def shown(self, name: str, df: DataFrame) -> DataFrame:
        """A mart that only repeats rows of a kept table; it stays a plan."""
        return df

    def remember(self, df: DataFrame, path: str) -> DataFrame:
        """Record the stored size of a materialized table for broadcast decisions."""
        self._sizes[id(df)] = stored_bytes(self.spark, path)
        return df

    def path(self, name: str) -> str:
        """A folder for a job's own output next to the materialized marts."""
        root = self.store or f"{checkpoint_root(self.spark)}/carelake-output"
        return f"{root}/{name}"

    @built_once
    def lasting(self) -> str:
        """The folder for what later applications go on with: one for each landing folder and its first landing."""
        lines = self.spark.read.parquet(f"{self.raw_dir}/hospital_info_landings.parquet")
        first = lines.groupBy("_loaded_at").agg(
            F.count("*").alias("n"), F.sum(F.xxhash64("line").cast("decimal(20,0)")).alias("h")).orderBy("_loaded_at").first()
        tag = hashlib.sha1(f"{self.raw_dir} {first}".encode()).hexdigest()[:12]
        return f"{checkpoint_root(self.spark)}/carelake-history/{tag}"

    @property
    def lake(self) -> str:
        """The folder of bronze copies; every application finds the current ones there."""
        return f"{self.lasting}/lake"

    @built_once
    def run_id(self) -> str:
        """Names a run by the latest landing of the hospital file and the state of all landed tables."""
        t = self.as_of
        stamp = t.strftime("%Y%m%dT%H%M%S") if hasattr(t, "strftime") else str(t)
        return f"run-{stamp}-{landed_state(self.spark, self.raw_dir)}"

    def size_of(self, df: DataFrame) -> int | None:
        return self._sizes.get(id(df))

    def small(self, df: DataFrame, of: DataFrame | None = None) -> DataFrame:
        """Broadcast a dimension (or a projection ``df`` of the stored table ``of``) within the size bound."""
        return sized_broadcast(df, self.size_of(of if of is not None else df), self.broadcast_max_bytes)

    # -- inputs ----------------------------------------------------------
    def landed(self, dataset: str) -> DataFrame:
        return raw_io.read_landed(self.spark, self.raw_dir, dataset)

    def loaded(self, dataset: str) -> DataFrame:
        """Loaded records of one dataset.

        The width check reads every field of every record, so with a store the
        loaded table is written once and later steps read only the columns
        they need from it.
        """
        if not self.store:
            return raw_io.load_dataset(self.landed(dataset), dataset)
        return self.keep(f"loaded_{dataset}", raw_io.load_dataset(self.spread(self.landed(dataset)), dataset))

    def spread(self, df: DataFrame) -> DataFrame:
        """Spread a table read in fewer splits than the cluster has cores over all of them.

        A landing of a few large row groups would otherwise run every later
        stage in a handful of tasks; inputs that already have enough splits
        are left as they are (no extra shuffle).
        """
        want = self.spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() >= want:
            return df
        # Hash of the whole record: deterministic on retry and needs no sort.
        return df.repartition(want, F.xxhash64(*df.columns))

    @built_once
    def as_of(self):
        if self._as_of is not None:
            return self._as_of
        row = self.landed("hospital_general_info").agg(F.max("_loaded_at").alias("t")).first()
        return row["t"]

    @property
    def as_of_date(self):
        t = self.as_of
        return t.date() if hasattr(t, "date") else t

    # -- staging ---------------------------------------------------------
    @built_once
    def stg_charges(self) -> DataFrame:
        return staging.stg_ipps_charges(self.loaded("ipps_charges"))

    @built_once
    def stg_hospitals(self) -> DataFrame:
        return staging.stg_hospitals(self.loaded("hospital_general_info"))

    @built_once
    def stg_readmissions(self) -> DataFrame:
        return staging.stg_readmissions(self.loaded("readmissions"))

    # -- dimensions ------------------------------------------------------
    @built_once
    def dim_hospitals(self) -> DataFrame:
        return self.keep("dim_hospitals", dimensions.dim_hospitals(self.stg_hospitals, self.as_of))

    @built_once
    def dim_drg_codes(self) -> DataFrame:
        return self.keep("dim_drg_codes", dimensions.dim_drg_codes(self.stg_charges))

    @built_once
    def dim_geography(self) -> DataFrame:
        return self.keep("dim_geography", dimensions.dim_geography(self.stg_charges, self.stg_hospitals))

    @built_once
    def places(self) -> DataFrame:
        """The geography dimension without counties, equal rows once with their number."""
        return self.keep("counted_geography", dimensions.counted_geography(self.stg_charges, self.stg_hospitals))

    @built_once
    def dim_dates(self) -> DataFrame:
        return self.keep("dim_dates", dimensions.dim_dates(self.spark))

    @property
    def current_hospitals(self) -> DataFrame:
        return self.small(dimensions.current(self.dim_hospitals), of=self.dim_hospitals)

    # -- facts -----------------------------------------------------------
    @built_once
    def charges(self) -> DataFrame:
        """The charge fact with equal rows once and their number, for all that counts or adds up."""
        return self.keep("counted_charges", facts.counted_charges(
            self.stg_charges, self.dim_hospitals, self.dim_drg_codes, self.places, self.small))

    @built_once
    def fct_charges(self) -> DataFrame:
        return self.shown("fct_inpatient_charges", repeated(self.charges))

    @built_once
    def dated_charges(self) -> DataFrame:
        """The charge fact with the charge landing from which each row exists."""
        charges = staging.stg_ipps_charges(self.loaded("ipps_charges"), keep=["_loaded_at"]).withColumnRenamed(
            "_loaded_at", dimensions.SINCE)
        return self.keep("dated_charges", facts.counted_charges(
            charges, self.dim_hospitals, dimensions.dim_drg_codes(charges),
            dimensions.counted_geography(charges, self.stg_hospitals)))

    @built_once
    def deduped_readmissions(self) -> DataFrame:
        return self.keep("dedupe_readmissions", facts.dedupe_readmissions(self.stg_readmissions))

    @built_once
    def fct_readmissions(self) -> DataFrame:
        return self.keep("fct_readmissions", facts.fct_readmissions(
            self.deduped_readmissions, self.dim_hospitals, self.places, lookup=self.small))

    # -- summaries -------------------------------------------------------
    @built_once
    def hospital_summary(self) -> DataFrame:
        return self.keep("fct_hospital_summary", summaries.fct_hospital_summary(
            self.charges, self.fct_readmissions, self.dim_hospitals))

    @built_once
    def state_summary(self) -> DataFrame:
        return self.keep("fct_state_summary", summaries.fct_state_summary(
            self.hospital_summary, self.dim_hospitals, self.places))

    # -- intermediate metrics and validation ------------------------------
    @built_once
    def cost_totals(self) -> DataFrame:
        return self.keep("hospital_cost_totals", metrics.hospital_cost_totals(self.stg_charges))

    @built_once
    def readmission_totals(self) -> DataFrame:
        return self.keep("hospital_readmission_totals", metrics.hospital_readmission_totals(self.stg_readmissions))

    @built_once
    def hospital_cost_metrics(self) -> DataFrame:
        return self.keep("int_hospital_cost_metrics", metrics.int_hospital_cost_metrics(
            self.cost_totals, metrics.state_cost_statistics(self.cost_totals)))

    @built_once
    def readmission_analysis(self) -> DataFrame:
        return self.keep("int_readmission_analysis", metrics.int_readmission_analysis(
            self.readmission_totals, metrics.state_readmission_statistics(self.readmission_totals)))

    @built_once
    def charge_suite_results(self) -> DataFrame:
        return self.keep("charge_suite_results", quality.validate_charge_suite(self.charges))


_SHARED: dict[tuple, Marts] = {}


def shared_marts(spark: SparkSession, raw_dir: str) -> Marts:
    """One materialized ``Marts`` per Spark application and state of the landing folder."""
    key = (spark.sparkContext.applicationId, raw_dir.rstrip("/"), landed_state(spark, raw_dir))
    m = _SHARED.get(key)
    if m is None:
        m = Marts(spark, raw_dir, store=f"{default_store(spark, raw_dir)}/{key[0]}-{key[2]}")
        _SHARED[key] = m
    return m


def adopt_marts(spark: SparkSession, raw_dir: str, marts: Marts) -> None:
    """Make an already built set of marts the shared one for this application."""
    _SHARED[(spark.sparkContext.applicationId, raw_dir.rstrip("/"), landed_state(spark, raw_dir))] = marts
