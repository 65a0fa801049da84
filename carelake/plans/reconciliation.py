"""What each landing changed, and which hospital stands behind an id that the hospital file lacks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Evidence that a hospital id means a listed hospital, from the surest on.
EVIDENCE = ("same id", "leading zeros", "address", "name")


def landed_keys(staged: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row per landing and key of staged records with ``_loaded_at``, compared with the landing that had the key before.

    Returns the key columns, loaded_at, records, repeated_records, earlier_at (NULL for a new key) and
    unchanged.  The sets of records of two landings are compared by sums of two 64-bit hashes for each record, so neither
    wide rows nor all records of one key have to meet in one place.
    """
    columns = [c for c in staged.columns if c != "_loaded_at"]
    parts = [part for c in columns for part in (F.col(c).isNull(), F.col(c))]  # a hash alone passes over NULL
    records = staged.select(*key, F.col("_loaded_at").alias("loaded_at"), F.xxhash64(*parts).alias("_h"),
                            F.xxhash64(F.lit(1), *parts[::-1]).alias("_g")).groupBy(*key, "loaded_at", "_h", "_g").agg(
        F.count(F.lit(1)).alias("_n"))
    sets = records.groupBy(*key, "loaded_at").agg(
        F.sum("_n").alias("records"), (F.sum("_n") - F.count(F.lit(1))).alias("repeated_records"),
        F.struct(F.count(F.lit(1)).alias("n"), F.sum(F.col("_h").cast("decimal(20,0)")).alias("h"),
                 F.sum(F.col("_g").cast("decimal(20,0)")).alias("g")).alias("_set"))
    before = Window.partitionBy(*key).orderBy("loaded_at")
    return sets.select(*key, "loaded_at", "records", "repeated_records", F.lag("loaded_at").over(before).alias("earlier_at"),
                       F.col("_set").eqNullSafe(F.lag("_set").over(before)).alias("unchanged"))


def landing_changes(keys: DataFrame, dataset: str) -> DataFrame:
    """Per landing of one dataset: records and how many keys are new, unchanged and revised."""
    new = F.col("earlier_at").isNull()
    return keys.groupBy(F.lit(dataset).alias("dataset"), "loaded_at").agg(
        F.sum("records").alias("records"), F.sum("repeated_records").alias("repeated_records"),
        F.count_if(new).alias("new_keys"), F.count_if(~new & F.col("unchanged")).alias("unchanged_keys"),
        F.count_if(~new & ~F.col("unchanged")).alias("revised_keys"))


def revised_records(staged: DataFrame, keys: DataFrame, key: Sequence[str]) -> DataFrame:
    """The earlier and the new records of every revised key: revised_at, version, loaded_at and the staged columns."""
    revised = keys.where("earlier_at is not null and not unchanged")
    sides = F.array(*[F.struct(F.lit(v).alias("version"), F.col(t).alias("at")) for v, t in (("earlier", "earlier_at"), ("new", "loaded_at"))])
    wanted = revised.select(*[F.col(c).alias(f"_key_{c}") for c in key], F.col("loaded_at").alias("revised_at"),
                            F.inline(sides))
    same = F.col("at") == F.col("_loaded_at")
    for c in key:
        same &= F.col(c).eqNullSafe(F.col(f"_key_{c}"))
    columns = [c for c in staged.columns if c != "_loaded_at"]
    return staged.distinct().join(wanted, same).select("revised_at", "version", F.col("_loaded_at").alias("loaded_at"), *columns)


def _plain(c: str) -> Column:
    """Text without regard to case and to leading, trailing or repeated spaces."""
    return F.lower(F.trim(F.regexp_replace(c, " +", " ")))


def _clues(identity: str, place: Sequence[str], address: str, name: str) -> Column:
    """One entry for each kind of evidence: its number in EVIDENCE and what has to be equal."""
    where = [_plain(c) for c in place]
    found = [[F.col(identity)], [F.regexp_replace(identity, "^0+", "")], [*where, _plain(address)], [*where, _plain(name)]]
    return F.array(*[F.struct(F.lit(i).alias("kind"), F.array(*parts).alias("clue")) for i, parts in enumerate(found)])


def orphan_matches(stg_charges: DataFrame, stg_hospitals: DataFrame, earlier: DataFrame) -> DataFrame:
    """(hospital_id, kind, facility_id): the hospitals that the surest evidence names for each unlisted id of a charge.

    ``earlier`` has staged hospital records of earlier files.  An id without evidence gives one row with NULLs.
    """
    listed = stg_hospitals.select(F.col("facility_id").alias("hospital_id")).distinct()
    orphans = stg_charges.select("hospital_id", "state_abbreviation", "zip_code", "street_address", "hospital_name").distinct().join(
        listed, "hospital_id", "left_anti")
    known = ["facility_id", "state", "zip_code", "address", "facility_name"]
    hospitals = stg_hospitals.select(known).union(earlier.select(known)).where("facility_id is not null").distinct()
    complete = "not exists(clue, c -> c is null)"
    asked = orphans.select("hospital_id", F.inline(_clues("hospital_id", ["state_abbreviation", "zip_code"], "street_address", "hospital_name")))
    given = hospitals.select("facility_id", F.inline(_clues("facility_id", ["state", "zip_code"], "address", "facility_name")))
    met = asked.where(complete).distinct().join(given.where(complete).distinct(), ["kind", "clue"]).select(
        "hospital_id", "kind", "facility_id").distinct()
    surest = met.groupBy("hospital_id").agg(F.min("kind").alias("kind"))
    return orphans.select("hospital_id").distinct().join(met.join(surest, ["hospital_id", "kind"]), "hospital_id", "left")


def resolve_orphan_hospitals(matches: DataFrame, stg_charges: DataFrame, stg_hospitals: DataFrame) -> DataFrame:
    """One row per unlisted id: the evidence, the one hospital that it names, and the charge records to be restored."""
    listed = stg_hospitals.select(F.col("facility_id").alias("matched_facility_id")).distinct().withColumn("_listed", F.lit(True))
    records = stg_charges.join(matches.select("hospital_id").distinct(), "hospital_id", "left_semi").distinct().groupBy("hospital_id").agg(
        F.count(F.lit(1)).alias("charge_records"))
    evidence = F.coalesce(F.get(F.array(*map(F.lit, EVIDENCE)), F.min("kind")), F.lit("none"))
    found = matches.groupBy("hospital_id").agg(
        evidence.alias("evidence"), F.count("facility_id").alias("candidates"),
        F.when(F.count("facility_id") == 1, F.min("facility_id")).alias("matched_facility_id"))
    return found.join(listed, "matched_facility_id", "left").join(records, "hospital_id").select(
        "hospital_id", "evidence", "candidates", "matched_facility_id", F.coalesce("_listed", F.lit(False)).alias("listed_now"), "charge_records")
