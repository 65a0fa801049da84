"""Type-2 history of hospitals across monthly landings.

Two equivalent ways to build it:

* ``replay_snapshot`` rebuilds the whole history from every landing in one
  pass: per hospital, consecutive landings with equal tracked values form one
  version (a window partitioned by facility id, so work spreads by hospital);
  a version ends at the next landing after its last appearance.
* ``apply_landing`` merges one new landing into a stored history (full outer
  join of the open versions with the landing), for incremental runs;
  ``SnapshotStore`` applies pending landings in time order and writes only the
  versions that a landing changes; a stopped run resumes after the last applied landing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.functions import columns as C
from carelake.plans.dimensions import open_end
from carelake.plans.staging import stg_hospitals
from carelake.sources.buckets import BucketedTable
from carelake.sources.shared import stored

TRACKED = ["hospital_ownership", "hospital_overall_rating", "emergency_services"]
CARRIED = ["facility_name", "state", "telephone_number"]
VERSION_COLUMNS = ["facility_id", "facility_name", "state", "telephone_number", *TRACKED, "valid_from", "valid_to"]
VERSIONS = ("facility_id string, facility_name string, state string, telephone_number string, hospital_ownership string, "
            "hospital_overall_rating bigint, emergency_services string, valid_from timestamp, valid_to timestamp")


class LandingConflict(ValueError):
    """A landing holds two different records for one hospital."""


def staged_landing_rows(loaded: DataFrame, check: bool = True) -> DataFrame:
    """Staged hospital rows of loaded landings with their landing time (``landed_at``).

    Identical staged records of one landing count once.  With ``check``, two
    different records for one facility id in one landing raise
    :class:`LandingConflict`; without it, :func:`conflicting_landings` lists
    such landings so a caller can leave them out.
    """
    staged = stg_hospitals(loaded, keep=["_loaded_at"]).withColumnRenamed("_loaded_at", "landed_at")
    # Records are told apart by a digest of all their columns, so that only the columns wanted later are moved.
    record = F.unhex(F.md5(F.to_json(F.struct(*[c for c in staged.columns if c != "landed_at"]))))
    rows = staged.select("facility_id", *CARRIED, *TRACKED, "landed_at", record.alias("_record")).distinct().drop("_record")
    if check:
        check_landings(rows)
    return rows


def conflicting_landings(rows: DataFrame) -> DataFrame:
    """Landing times with two different staged records for one facility id, from ``staged_landing_rows``."""
    return rows.groupBy("facility_id", "landed_at").count().where(F.col("count") > 1).select("landed_at").distinct()


def check_landings(rows: DataFrame) -> None:
    """Refuse landings where one facility id carries two different records."""
    conflicts = rows.groupBy("facility_id", "landed_at").count().where(F.col("count") > 1).limit(1).collect()
    if conflicts:
        r = conflicts[0]
        raise LandingConflict(f"landing {r['landed_at']} has different records for facility {r['facility_id']}")


def replay_snapshot(rows: DataFrame, landing_times: DataFrame) -> DataFrame:
    """Versions from staged rows (facility_id, carried, tracked, landed_at) of every landing.

    ``landing_times`` has one row per landing (column ``landed_at``); a hospital
    missing from a landing is closed at that landing.
    """
    # One row per landing: a handful of rows, ordered in one small window.
    order = Window.orderBy("landed_at")
    lands = landing_times.select("landed_at").distinct().select(
        "landed_at",
        F.lag("landed_at").over(order).alias("_prev_landing"),
        F.lead("landed_at").over(order).alias("_next_landing"),
    )
    r = rows.join(F.broadcast(lands), "landed_at")
    per_h = Window.partitionBy("facility_id").orderBy("landed_at")
    prev_seen = F.lag("landed_at").over(per_h)
    changed = None
    for c in TRACKED:
        diff = ~F.lag(c).over(per_h).eqNullSafe(F.col(c))
        changed = diff if changed is None else (changed | diff)
    starts = prev_seen.isNull() | ~prev_seen.eqNullSafe(F.col("_prev_landing")) | changed
    marked = r.withColumn("_start", F.when(starts, 1).otherwise(0))
    marked = marked.withColumn("_version", F.sum("_start").over(per_h.rowsBetween(Window.unboundedPreceding, 0)))
    first = F.struct("landed_at", *CARRIED, *TRACKED)
    versions = marked.groupBy("facility_id", "_version").agg(
        F.min_by(first, F.col("landed_at")).alias("_open"),
        F.max_by(F.col("_next_landing"), F.col("landed_at")).alias("valid_to"),
    )
    return versions.select(
        "facility_id", *[F.col(f"_open.{c}").alias(c) for c in CARRIED], *[F.col(f"_open.{c}").alias(c) for c in TRACKED],
        F.col("_open.landed_at").alias("valid_from"), "valid_to")


def version_differences(replayed: DataFrame, stored: DataFrame) -> DataFrame:
    """Versions that only one of two histories has, with column only_in naming it; none if they agree."""
    a, b = replayed.select(*VERSION_COLUMNS), stored.select(*VERSION_COLUMNS)
    return a.exceptAll(b).withColumn("only_in", F.lit("replay")).unionByName(
        b.exceptAll(a).withColumn("only_in", F.lit("snapshot")))


def apply_landing(history: DataFrame | None, landing: DataFrame, landed_at) -> DataFrame:
    """Merge one staged landing (facility_id, carried, tracked) into a version history.

    New or returning keys open a version; a key whose tracked values changed
    (NULL equals NULL) has its open version closed and a new one opened; an
    open key missing from the landing is closed.  Other column changes do
    nothing.
    """
    t = F.lit(landed_at).cast("timestamp")
    incoming = landing.select("facility_id", *CARRIED, *TRACKED)
    opened_new = incoming.select("facility_id", *CARRIED, *TRACKED, t.alias("valid_from"),
                                 F.lit(None).cast("timestamp").alias("valid_to"))
    if history is None:
        return opened_new
    closed = history.where(F.col("valid_to").isNotNull())
    open_ = history.where(F.col("valid_to").isNull()).alias("o")
    inc = incoming.alias("n")
    j = open_.join(inc, F.col("o.facility_id") == F.col("n.facility_id"), "full")
    same = None
    for c in TRACKED:
        e = F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}"))
        same = e if same is None else (same & e)
    has_o, has_n = F.col("o.facility_id").isNotNull(), F.col("n.facility_id").isNotNull()
    keep_open = j.where(has_o & has_n & same).select(*[F.col(f"o.{c}").alias(c) for c in VERSION_COLUMNS])
    close = j.where(has_o & ~(has_n & same)).select(
        *[F.col(f"o.{c}").alias(c) for c in VERSION_COLUMNS if c != "valid_to"], t.alias("valid_to"))
    open_now = j.where(has_n & ~(has_o & same)).select(
        *[F.col(f"n.{c}").alias(c) for c in ["facility_id", *CARRIED, *TRACKED]], t.alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"))
    return closed.unionByName(keep_open).unionByName(close).unionByName(open_now)


def dim_hospitals_history(snapshot: DataFrame) -> DataFrame:
    """One dimension row per version; open versions end 9999-12-31 and are current."""
    return snapshot.select(
        C.surrogate_key("facility_id").alias("hospital_key"),
        C.surrogate_key("facility_id", *TRACKED).alias("scd_id"),
        "facility_id", "facility_name", "state", *TRACKED, "valid_from",
        F.coalesce(F.col("valid_to"), open_end()).alias("valid_to"),
        F.col("valid_to").isNull().alias("is_current"),
    )


def snapshot_as_of(snapshot: DataFrame, ts) -> DataFrame:
    """The hospitals as they stood at ``ts`` (half-open validity interval)."""
    t = F.lit(ts).cast("timestamp")
    return snapshot.where((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (t < F.col("valid_to")))) \
        .select(*VERSION_COLUMNS)


def snapshot_change_counts(snapshot: DataFrame, landing_times: DataFrame) -> DataFrame:
    """Per landing time: versions opened, new keys, changed, returned and closed-only."""
    per_h = Window.partitionBy("facility_id").orderBy("valid_from")
    v = snapshot.select(
        "facility_id", "valid_from", "valid_to",
        F.lag("valid_to").over(per_h).alias("_prev_to"),
        F.lag("valid_from").over(per_h).alias("_prev_from"),
        F.lead("valid_from").over(per_h).alias("_next_from"),
    )
    opened = v.groupBy(F.col("valid_from").alias("loaded_at")).agg(
        F.count(F.lit(1)).alias("opened"),
        F.count_if(F.col("_prev_from").isNull()).alias("new_keys"),
        F.count_if(F.col("_prev_to") == F.col("valid_from")).alias("changed"),
        F.count_if(F.col("_prev_to") < F.col("valid_from")).alias("returned"),
    )
    closed = v.where(F.col("valid_to").isNotNull() & ~F.col("_next_from").eqNullSafe(F.col("valid_to"))) \
        .groupBy(F.col("valid_to").alias("loaded_at")).agg(F.count(F.lit(1)).alias("closed_only"))
    times = landing_times.select(F.col("landed_at").alias("loaded_at")).distinct()
    out = times.join(opened, "loaded_at", "left").join(closed, "loaded_at", "left")
    return out.select(
        "loaded_at", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                       for c in ("opened", "new_keys", "changed", "returned", "closed_only")],
    ).orderBy("loaded_at")


class SnapshotStore:
    """A history under ``root`` in which a landing writes only what it changes.

    Versions that a landing closes are appended to those closed before.  Open versions lie in buckets of
    hospitals, and a landing writes new copies only of buckets with a change.  Their list is written last, so a
    stopped landing leaves no trace.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 16):
        self.spark = spark
        self.root = root.rstrip("/")
        self.open = BucketedTable(spark, f"{self.root}/open", VERSIONS, [F.col("facility_id")], buckets)

    def states(self) -> list[str]:
        """Names of the applied landings, oldest first."""
        return self.open.versions()

    @staticmethod
    def _name(t: dt.datetime) -> str:
        return "v=" + t.strftime("%Y%m%dT%H%M%S%f")

    def latest(self) -> DataFrame | None:
        """All versions after the last landing."""
        states = self.states()
        if not states:
            return None
        closed = self.spark.read.schema(VERSIONS).parquet(*[f"{self.root}/closed/{s}" for s in states])
        return closed.unionByName(self.open.read(states[-1]))

    def last_applied(self) -> dt.datetime | None:
        s = self.states()
        return dt.datetime.strptime(s[-1][len("v="):], "%Y%m%dT%H%M%S%f") if s else None

    def apply(self, landing: DataFrame, landed_at: dt.datetime) -> DataFrame:
        """Apply one staged landing; the same landing again is a no-op, an older one is refused."""
        last = self.last_applied()
        stamp = landed_at.replace(tzinfo=None)
        if last is not None and stamp < last:
            raise ValueError(f"landing {stamp} is older than the last applied landing {last}")
        if last is not None and stamp == last:
            return self.latest()
        dupes = landing.groupBy("facility_id").count().where(F.col("count") > 1).limit(1).collect()
        if dupes:
            raise LandingConflict(f"landing {stamp} has different records for facility {dupes[0]['facility_id']}")
        name, before = self._name(stamp), self.states()[-1] if last is not None else None
        after = stored(apply_landing(self.open.read(before) if before else None, landing, stamp), "landing")
        closed = F.col("valid_to").isNotNull()
        changed = self.open.touched(after.where((F.col("valid_from") == F.lit(stamp)) | closed))
        after.where(closed).write.mode("overwrite").parquet(f"{self.root}/closed/{name}")
        self.open.write(after.where(~closed & self.open.bucket.isin(changed)), changed, name, before)
        return self.latest()
