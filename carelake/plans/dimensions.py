"""Dimensions of the hospital star schema: hospitals, DRG codes, places and dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions import columns as C
from carelake.functions import lookups
from carelake.operators.copies import COPIES, counted

FOOTNOTES = ["mort_footnote", "safety_footnote", "readm_footnote", "pt_exp_footnote", "te_footnote"]


#: Column with the landing time from which a row exists; tables made from rows that have it have it too.
SINCE = "_since"


def _distinct(df: DataFrame, *columns: str) -> DataFrame:
    """Distinct rows, each with the earliest time of its repeats if the rows are stamped."""
    if SINCE in df.columns:
        return df.groupBy(*columns).agg(F.min(SINCE).alias(SINCE))
    return df.select(*columns).distinct()


def _stamp(df: DataFrame) -> list[str]:
    return [SINCE] if SINCE in df.columns else []


def open_end() -> F.Column:
    return F.to_timestamp(F.lit(lookups.OPEN_END))


def dim_hospitals(stg_hospitals: DataFrame, as_of) -> DataFrame:
    """Hospital dimension: one current row per staged row, valid from ``as_of``."""
    carried = [c for c in stg_hospitals.columns if c not in FOOTNOTES]
    return stg_hospitals.select(
        C.surrogate_key("facility_id").alias("hospital_key"),
        C.surrogate_key("facility_id", "hospital_ownership", "hospital_overall_rating",
                        "emergency_services").alias("scd_id"),
        *carried,
        F.lit(as_of).cast("timestamp").alias("valid_from"),
        open_end().alias("valid_to"),
        F.lit(True).alias("is_current"),
    )


def dim_drg_codes(stg_charges: DataFrame) -> DataFrame:
    """Distinct (code, description) pairs with a key on the code and a category."""
    pairs = _distinct(stg_charges, "drg_code", "drg_description")
    return pairs.select(
        C.surrogate_key("drg_code").alias("drg_key"),
        "drg_code",
        "drg_description",
        F.substring("drg_code", 1, 1).alias("drg_category_code"),
        C.drg_category("drg_code").alias("drg_category_description"),
        *_stamp(pairs),
    )


CHARGE_PLACE = ["state_abbreviation", "state_fips_code", "city", "zip_code", "ruca_code", "ruca_description"]


def _charge_places(stg_charges: DataFrame) -> DataFrame:
    return _distinct(stg_charges.where(F.col("state_abbreviation").isNotNull()), *CHARGE_PLACE)


def _hospital_places(stg_hospitals: DataFrame) -> DataFrame:
    return stg_hospitals.where(F.col("state").isNotNull()).select("state", "city", "county", "zip_code").distinct()


def _geography_places(stg_charges: DataFrame, stg_hospitals: DataFrame) -> DataFrame:
    charges = _charge_places(stg_charges).alias("c")
    hospitals = _hospital_places(stg_hospitals).alias("h")
    joined = charges.join(
        hospitals,
        (F.col("c.state_abbreviation") == F.col("h.state")) & (F.col("c.city") == F.col("h.city")),
        "full",
    )
    return joined.select(
        F.coalesce("c.state_abbreviation", "h.state").alias("state_abbreviation"),
        F.col("c.state_fips_code").alias("state_fips_code"),
        F.coalesce("c.city", "h.city").alias("city"),
        F.coalesce("c.zip_code", "h.zip_code").alias("zip_code"),
        F.col("h.county").alias("county"),
        F.col("c.ruca_code").alias("ruca_code"),
        F.col("c.ruca_description").alias("ruca_description"),
        *_stamp(charges),
    )


def _label_places(places: DataFrame, corrected: bool) -> DataFrame:
    region, division = C.census("state_abbreviation", corrected=corrected)
    return places.select(
        C.surrogate_key("state_abbreviation", "city", "zip_code").alias("geography_key"),
        "state_abbreviation", "state_fips_code", "city", "zip_code", "county", "ruca_code", "ruca_description",
        C.ruca_class("ruca_code", floor=corrected).alias("urban_rural_classification"),
        region.alias("census_region"),
        division.alias("census_division"),
        *_stamp(places),
        *([COPIES] if COPIES in places.columns else []),
    )


def counted_geography(stg_charges: DataFrame, stg_hospitals: DataFrame) -> DataFrame:
    """The rows of ``dim_geography`` but for their county; those that are then equal are one row with their number.

    A city's places in charges and in the hospital file are not paired, so rows grow with the places.
    """
    charges, hospitals = _charge_places(stg_charges), _hospital_places(stg_hospitals)
    city = (F.col("state_abbreviation") == F.col("_state")) & (F.col("city") == F.col("_city"))
    named = [F.col("state").alias("_state"), F.col("city").alias("_city")]
    paired = charges.where(F.col("zip_code").isNotNull()).join(counted(hospitals, *named), city, "left").unionByName(
        # A place without ZIP code takes those of the city's hospitals.
        charges.where(F.col("zip_code").isNull()).drop("zip_code").join(
            counted(hospitals, *named, "zip_code"), city, "left"))
    paired = paired.select(*charges.columns, F.coalesce(F.col(COPIES), F.lit(1)).cast("bigint").alias(COPIES))
    cities = charges.select(F.col("state_abbreviation").alias("_state"), F.col("city").alias("_city")).distinct()
    alone = counted(hospitals.withColumnRenamed("state", "state_abbreviation").join(cities, city, "left_anti"),
                    "state_abbreviation", "city", "zip_code")
    places = paired.unionByName(alone, allowMissingColumns=True).withColumn("county", F.lit(None).cast("string"))
    return _label_places(places, corrected=False).drop("county")


def dim_geography(stg_charges: DataFrame, stg_hospitals: DataFrame) -> DataFrame:
    """Places seen in charges and hospitals, full outer joined on (state, city).

    Reproduces the published build: the key is (state, city, ZIP) but the join
    is on (state, city), so a key can repeat.
    """
    return _label_places(_geography_places(stg_charges, stg_hospitals), corrected=False)


def dim_geography_corrected(stg_charges: DataFrame, stg_hospitals: DataFrame) -> DataFrame:
    """One row per geography key, fractional RUCA codes floored, census divisions fixed."""
    places = _geography_places(stg_charges, stg_hospitals)
    keyed = places.withColumn("_gk", C.surrogate_key("state_abbreviation", "city", "zip_code"))
    best = keyed.groupBy("_gk").agg(
        F.min_by(F.struct(*places.columns),
                 F.struct(F.col("county").isNull(), "county",
                          F.col("state_fips_code").isNull(), "state_fips_code",
                          F.col("ruca_code").isNull(), "ruca_code",
                          F.col("ruca_description").isNull(), "ruca_description")).alias("_p"))
    return _label_places(best.select("_p.*"), corrected=True)


def date_spine(spark: SparkSession, start, end) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included."""
    s = dt.date.fromisoformat(str(start)[:10])
    e = dt.date.fromisoformat(str(end)[:10])
    days = (e - s).days + 1
    return spark.range(max(days, 0)).select(
        F.date_add(F.lit(s), F.col("id").cast("int")).alias("date_day"))


def dim_dates(spark: SparkSession, start=lookups.CALENDAR_START, end=lookups.CALENDAR_END,
              corrected: bool = False) -> DataFrame:
    """Calendar dimension.

    Day of week counts Sunday as 0.  As published, ``fiscal_quarter`` is the
    fiscal month (October = 1) and the weekend flag selects day numbers 1 and 7;
    ``corrected`` gives the fiscal quarter and Saturday/Sunday weekends.
    """
    d = F.col("date_day")
    month = F.month(d)
    dow = F.dayofweek(d) - 1
    fiscal_month = F.when(month >= 10, month - 9).otherwise(month + 3)
    weekend = dow.isin(0, 6) if corrected else dow.isin(1, 7)
    last = F.last_day(d)
    return date_spine(spark, start, end).select(
        d.alias("date_key"),
        d,
        F.year(d).alias("year"),
        month.alias("month"),
        F.dayofmonth(d).alias("day"),
        dow.alias("day_of_week"),
        F.dayofyear(d).alias("day_of_year"),
        F.weekofyear(d).alias("week_of_year"),
        F.quarter(d).alias("quarter"),
        F.date_format(d, "EEE").alias("day_name"),
        F.date_format(d, "MMM").alias("month_name"),
        F.when(month >= 10, F.year(d) + 1).otherwise(F.year(d)).alias("fiscal_year"),
        (F.ceil(fiscal_month / 3).cast("int") if corrected else fiscal_month).alias("fiscal_quarter"),
        weekend.alias("is_weekend"),
        (~weekend).alias("is_weekday"),
        (F.dayofmonth(d) == 1).alias("is_first_of_month"),
        (d == last).alias("is_last_of_month"),
        ((F.dayofmonth(d) == 1) & (month == 1)).alias("is_first_of_year"),
        ((d == last) & (month == 12)).alias("is_last_of_year"),
    )


def in_calendar(date_col: str, start=lookups.CALENDAR_START, end=lookups.CALENDAR_END) -> F.Column:
    """The date itself when it lies in the calendar dimension's range, else NULL."""
    c = F.col(date_col)
    return F.when(c.between(F.lit(start).cast("date"), F.lit(end).cast("date")), c)


def current(dim: DataFrame) -> DataFrame:
    return dim.where(F.col("is_current"))

