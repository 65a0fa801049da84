"""Validation of the marts: check suites, assertions, scorecards and profiles.

Suites are lists of :class:`carelake.operators.checks.Check`; every result is a
DataFrame, so a caller decides whether a failed check stops a pipeline.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.functions import columns as C
from carelake.functions import lookups
from carelake.operators.aggregates import group_percentiles
from carelake.operators.checks import Check, check_relationship, check_unique, run_checks, run_checks_over_time
from carelake.operators.copies import COPIES, copies, mean, number, repeated
from carelake.plans.dimensions import SINCE
from carelake.sources.bronze import new_version

RESULT_COLUMNS = ["check_type", "column_name", "success", "unexpected_count", "element_count"]

# The ten-check suite on the charge fact.
CHARGE_SUITE = [
    Check("unique", "charge_key"),
    Check("not_null", "charge_key"),
    Check("not_null", "drg_key"),
    Check("accepted_range", "avg_covered_charges", lo=0, hi=9999999),
    Check("accepted_range", "markup_ratio", lo=1, hi=100),
    Check("accepted_values", "data_quality_flag_covered_charges_issue", values=(True, False)),
    Check("accepted_values", "has_orphaned_hospital", values=(True, False)),
    Check("accepted_values", "data_quality_flag_capped_markup_ratio", values=(True, False)),
    Check("accepted_values", "has_data_quality_issues", values=(True, False)),
    Check("row_count", lo=140000, hi=150000),
]

# Every other mart must have rows, and not absurdly many.
MART_SUITE = [Check("row_count", lo=1, hi=10_000_000)]


def validate_suite(df: DataFrame, checks: Sequence[Check], parents: dict[str, DataFrame] | None = None) -> DataFrame:
    """Check results in suite order: type, column, success, unexpected and element counts, severity."""
    return run_checks(df, checks, parents).orderBy("check_index").drop("check_index")


def validate_charge_suite(charges: DataFrame) -> DataFrame:
    return validate_suite(charges, CHARGE_SUITE).select(*RESULT_COLUMNS)


def validate_mart_suites(marts: dict[str, DataFrame], checks: Sequence[Check] = MART_SUITE) -> DataFrame:
    """The row-count suite of each mart: its name, the mart, the rows counted and whether they are plausible."""
    results = [run_checks(df, checks).select(
        F.lit(f"marts.{name}").alias("suite_name"), F.lit(name).alias("table_name"), "check_type",
        F.col("unexpected_count").alias("row_count"), "success") for name, df in marts.items()]
    return reduce(DataFrame.unionByName, results)


def validation_history(runs: DataFrame) -> DataFrame:
    """Results of successive runs (run_time and the columns of a suite's results) beside those of the run before.

    Adds each run's share of passing checks, the check's earlier count, and whether
    it broke, was fixed or stayed as it was.
    """
    check = Window.partitionBy("check_type", "column_name").orderBy("run_time")
    run = Window.partitionBy("run_time")
    passed = F.lag("success").over(check)
    change = (F.when(passed.isNull(), "first").when(passed & ~F.col("success"), "broken")
              .when(~passed & F.col("success"), "fixed").otherwise("same"))
    return runs.select(
        "run_time", *RESULT_COLUMNS, (100.0 * F.count_if("success").over(run) / F.count("*").over(run)).alias("quality_score"),
        F.lag("unexpected_count").over(check).alias("previous_unexpected_count"), change.alias("change"))


def charge_suites(dated_charges: DataFrame, landings: DataFrame) -> DataFrame:
    """The charge suite as it stood after each of ``landings`` (run_time), from facts stamped with their first landing."""
    return run_checks_over_time(dated_charges, CHARGE_SUITE, SINCE, landings).select("run_time", *RESULT_COLUMNS)


def store_validation_results(results: DataFrame, root: str, run_id: str, run_time,
                             columns: Sequence[str] = RESULT_COLUMNS) -> DataFrame:
    """Append one run's results under ``root`` and read the store back."""
    run = results.withColumns({"run_id": F.lit(run_id), "run_time": F.lit(run_time).cast("timestamp")})
    return store_validation_runs(run, root, columns)


def store_validation_runs(runs: DataFrame, root: str, columns: Sequence[str] = RESULT_COLUMNS) -> DataFrame:
    """Append results of one or more runs (run_id, run_time) under ``root``, partitioned by run id, and read the store back.

    Nothing stored is ever rewritten, so earlier readings stay valid; of a run
    stored twice the later copy is read.
    """
    out = runs.select("run_id", "run_time", *columns).withColumn("copy", F.lit(new_version()))
    out.write.mode("append").partitionBy("run_id", "copy").parquet(root)
    return stored_validation_results(runs.sparkSession, root, out.schema)


def stored_validation_results(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame:
    """All stored runs, the latest copy of each; ``schema`` is that of the files if they hold other columns."""
    if schema is None:
        schema = T.StructType.fromDDL("run_id string, run_time timestamp, check_type string, column_name string, "
                                      "success boolean, unexpected_count bigint, element_count bigint, copy string")
    stored = spark.read.schema(schema).parquet(root)
    newest = F.max("copy").over(Window.partitionBy("run_id"))
    return stored.withColumn("_newest", newest).where("copy = _newest").select(*[c for c in schema.names if c != "copy"])


def validate_filtered_checks(charges: DataFrame, dim_hospitals: DataFrame, stg_charges: DataFrame,
                             stg_hospitals: DataFrame, stg_readmissions: DataFrame) -> DataFrame:
    """Checks of rows that can be judged: keys that are present, charges with discharges, measures with enough cases.

    One row per check with the rows it is about and those among them that fail.
    """
    billed, enough = F.col("total_discharges") > 0, F.col("number_of_discharges") >= 25
    rated = F.col("hospital_overall_rating").isNotNull()
    parents = {"dim_hospitals": dim_hospitals, "stg_hospitals": stg_hospitals}
    suites = [
        (charges, [Check("relationship", "hospital_key", parent="dim_hospitals", parent_key="hospital_key",
                         name="charge_hospital_key", where=F.col("hospital_key").isNotNull())]),
        (stg_charges, [
            Check("relationship", "hospital_id", parent="stg_hospitals", parent_key="facility_id", name="charge_hospital", where=billed),
            Check("accepted_range", "avg_covered_charges", lo=0, hi=9999999, name="charge_range", where=billed)]),
        (stg_readmissions, [
            Check("relationship", "facility_id", parent="stg_hospitals", parent_key="facility_id", name="readmission_hospital",
                  where=enough),
            Check("not_null", "excess_readmission_ratio", name="readmission_ratio", where=enough)]),
        (stg_hospitals, [
            Check("unique", "facility_id", name="rated_hospital_unique", where=rated),
            Check("expression", "hospital_ownership", name="rated_hospital_ownership", where=rated,
                  condition=F.col("hospital_ownership") == lookups.OWNERSHIP_DEFAULT)]),
    ]
    results = reduce(DataFrame.unionByName, [run_checks(df, checks, parents) for df, checks in suites])
    return results.select(F.col("check_type").alias("check_name"), F.col("element_count").alias("rows_in_scope"),
                          F.col("unexpected_count").alias("failing_rows"), "success")


def validation_summary(results: DataFrame) -> DataFrame:
    """Passed, failed (severity error) and warned (severity warn) counts of a run."""
    sev = F.col("severity") if "severity" in results.columns else F.lit("error")
    failed = ~F.col("success")
    return results.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("success")).alias("passed"),
        F.count_if(failed & (sev == "error")).alias("failed"),
        F.count_if(failed & (sev == "warn")).alias("warned"),
    )


def quality_scorecard(results: DataFrame, suite_name: str, as_of) -> DataFrame:
    """One row for the suite: pass percentage (0 with no checks), quality level and advice band."""
    counts = results.agg(
        F.count(F.lit(1)).alias("total_checks"),
        F.count_if(F.col("success")).alias("passed_checks"),
        F.count_if(~F.col("success")).alias("failed_checks"),
    )
    score = F.coalesce(C.percent(F.col("passed_checks"), F.col("total_checks")), F.lit(0.0))
    return counts.select(
        F.lit(suite_name).alias("suite_name"), "total_checks", "passed_checks", "failed_checks",
        score.alias("quality_score"),
        C.at_least_bands(score, lookups.SCORE_LEVELS, lookups.SCORE_LEVEL_DEFAULT).alias("quality_level"),
        C.at_least_bands(score, lookups.SCORE_ADVICE, lookups.SCORE_ADVICE_DEFAULT).alias("advice"),
        F.lit(as_of).cast("timestamp").alias("generated_at"),
    )


def write_scorecard(card: DataFrame, path: str) -> None:
    card.coalesce(1).write.mode("overwrite").json(path)


def quality_category_scores(results: DataFrame) -> DataFrame:
    """Pass percentage per check category; every category present, NULL when empty."""
    spark = results.sparkSession
    category = C.first_match(F.col("check_type"), lookups.CHECK_CATEGORY_RULES, lookups.CHECK_CATEGORY_DEFAULT)
    counted = results.select(category.alias("category"), "success").groupBy("category").agg(
        F.count(F.lit(1)).alias("checks"), F.count_if(F.col("success")).alias("_passed"))
    names = spark.createDataFrame([(c,) for c in lookups.CHECK_CATEGORIES], "category string")
    j = names.join(F.broadcast(counted), "category", "left")
    return j.select(
        "category",
        F.coalesce(F.col("checks"), F.lit(0)).cast("bigint").alias("checks"),
        F.when(F.col("checks") > 0, F.col("_passed") * 100.0 / F.col("checks")).alias("score"),
    )


PROFILED = ["avg_covered_charges", "markup_ratio", "total_discharges", "drg_code", "has_orphaned_hospital"]


def profile_columns(df: DataFrame, columns: Sequence[str] = tuple(PROFILED)) -> DataFrame:
    """Per column: completeness, uniqueness, numeric summary and the most frequent value."""
    numeric = [c for c in columns if isinstance(df.schema[c].dataType, T.NumericType)]
    w = copies(df).alias(COPIES)
    texts = df.select(w, *[F.col(c).cast("string").alias(c) for c in columns]).unpivot(
        [COPIES], list(columns), "column_name", "value")
    freq = texts.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        number(copies(texts)).alias("n"))
    per_col = freq.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("distinct_values"),
        F.sum("n").alias("non_null"),
        F.min_by(F.struct("value", "n"), F.struct(-F.col("n"), F.col("value"))).alias("_top"),
    )
    rows = df.agg(number(copies(df)).alias("row_count"))
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns)], "column_name string, _i int")
    base = names.join(F.broadcast(per_col), "column_name", "left")
    if numeric:
        nums = df.select(w, *[F.col(c).cast("double").alias(c) for c in numeric]).unpivot(
            [COPIES], numeric, "column_name", "v")
        stats = nums.groupBy("column_name").agg(
            mean("v", copies(nums)).alias("mean"), F.min("v").alias("min_value"), F.max("v").alias("max_value"))
        med = group_percentiles(nums, ["column_name"], {"median": ("v", 0.5)})
        base = base.join(stats, "column_name", "left").join(med, "column_name", "left")
    else:
        base = base.select("*", *[F.lit(None).cast("double").alias(c) for c in ("mean", "min_value",
                                                                                   "max_value", "median")])
    # The row count is one value; stacking it keeps the plan free of a cartesian product.
    n_rows = rows.select(F.lit(None).cast("string").alias("column_name"), "row_count")
    with_rows = base.unionByName(n_rows, allowMissingColumns=True)
    everything = Window.partitionBy()
    filled = with_rows.withColumn("row_count", F.max("row_count").over(everything)).where(
        F.col("column_name").isNotNull())
    nn = F.coalesce(F.col("non_null"), F.lit(0))
    return filled.select(
        "column_name", F.col("row_count").cast("bigint").alias("row_count"), nn.cast("bigint").alias("non_null"),
        F.try_divide(nn.cast("double"), F.col("row_count").cast("double")).alias("completeness"),
        F.coalesce(F.col("distinct_values"), F.lit(0)).cast("bigint").alias("distinct_values"),
        F.when(nn > 0, F.col("distinct_values") / nn).alias("uniqueness"),
        "mean", "median", "min_value", "max_value",
        F.col("_top.value").alias("top_value"), F.col("_top.n").cast("bigint").alias("top_count"),
    ).orderBy("column_name")


def assert_business_rules(charges: DataFrame, readm: DataFrame) -> DataFrame:
    """Labelled warnings: charge or total payment below Medicare payment, readmissions above discharges."""
    def rule(df, name, key, hid, left, right):
        return repeated(df.where(F.col(left) < F.col(right))).select(
            F.lit(name).alias("rule"), F.col(key).alias("record_key"), F.col(hid).alias("hospital_id"),
            F.col(left).cast("double").alias("value_checked"), F.col(right).cast("double").alias("limit_value"))
    return (
        rule(charges, "covered_charges_below_medicare", "charge_key", "hospital_id",
             "avg_covered_charges_original", "avg_medicare_payment")
        .unionByName(rule(charges, "total_payment_below_medicare", "charge_key", "hospital_id",
                          "avg_total_payment", "avg_medicare_payment"))
        .unionByName(rule(readm, "readmissions_exceed_discharges", "readmission_key", "facility_id",
                          "number_of_discharges", "number_of_readmissions")
                     .select("rule", "record_key", "hospital_id", F.col("limit_value").alias("value_checked"),
                             F.col("value_checked").alias("limit_value")))
    )


def assert_positive_charges(charges: DataFrame) -> DataFrame:
    """Fact rows where any amount or the discharge count is zero or negative."""
    cond = ((F.col("avg_covered_charges") <= 0) | (F.col("avg_total_payment") <= 0)
            | (F.col("avg_medicare_payment") <= 0) | (F.col("total_discharges") <= 0))
    return repeated(charges.where(F.coalesce(cond, F.lit(False)))).select(
        "charge_key", "hospital_id", "drg_code", "total_discharges", "avg_covered_charges", "avg_total_payment",
        "avg_medicare_payment")


def assert_readmission_ratio_valid(readm: DataFrame) -> DataFrame:
    """Distinct readmission rows with the excess ratio outside 0-5 or a rate outside 0-100."""
    r, p, e = F.col("excess_readmission_ratio"), F.col("predicted_readmission_rate"), F.col("expected_readmission_rate")
    cond = (r < 0) | (r > 5) | (p < 0) | (p > 100) | (e < 0) | (e > 100)
    return readm.where(F.coalesce(cond, F.lit(False))).select(
        "readmission_key", "facility_id", "measure_name", "excess_readmission_ratio", "predicted_readmission_rate",
        "expected_readmission_rate").distinct()


def assert_valid_ratings(hospitals: DataFrame) -> DataFrame:
    """Dimension rows whose non-NULL rating lies outside 1 to 5."""
    r = F.col("hospital_overall_rating")
    return hospitals.where(r.isNotNull() & ((r < 1) | (r > 5))).select(
        "hospital_key", "facility_id", "hospital_overall_rating")


def orphan_foreign_keys(children: Sequence[tuple[str, DataFrame, str, DataFrame, str]]) -> DataFrame:
    """Per relationship (child name, child, column, parent, key): child values with no parent."""
    out = None
    for name, child, column, parent, key in children:
        bad = check_relationship(child, column, parent, key).select(
            F.lit(f"{name}.{column}").alias("relationship"), F.col(column).cast("string").alias("child_value"),
            "child_rows")
        out = bad if out is None else out.unionByName(bad)
    return out


def duplicate_keys(tables: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Per tested key (table name, table, column): every repeated non-NULL value and its count."""
    out = None
    for name, df, column in tables:
        d = check_unique(df, column).select(
            F.lit(f"{name}.{column}").alias("key_name"), F.col(column).cast("string").alias("key_value"),
            F.col("occurrences").cast("bigint").alias("occurrences"))
        out = d if out is None else out.unionByName(d)
    return out


def validate_profile_checks(charges: DataFrame, lo: float = 0, hi: float = 9999999) -> DataFrame:
    """Mean and median covered charge within bounds, and the orphan flag stored as boolean."""
    c = "avg_covered_charges"
    mean_row = charges.agg(mean(F.col(c).cast("double"), copies(charges)).alias("observed")).select(
        F.lit("mean_covered_charges_between").alias("check_name"), F.lit(c).alias("column_name"), "observed")
    med = group_percentiles(charges.select(F.lit(1).alias("_all"), c, copies(charges).alias(COPIES)), ["_all"], {"observed": (c, 0.5)})
    # An empty fact has no group: fall back to one NULL observation.
    med_row = med.select("observed").unionByName(
        charges.sparkSession.createDataFrame([(None,)], "observed double")).agg(F.max("observed").alias("observed")) \
        .select(F.lit("median_covered_charges_between").alias("check_name"), F.lit(c).alias("column_name"),
                "observed")
    is_bool = isinstance(charges.schema["has_orphaned_hospital"].dataType, T.BooleanType)
    type_row = charges.sparkSession.createDataFrame(
        [("orphan_flag_type", "has_orphaned_hospital", None)], "check_name string, column_name string, observed double")
    ranged = mean_row.unionByName(med_row).withColumn(
        "success", F.coalesce(F.col("observed").between(lo, hi), F.lit(False)))
    return ranged.unionByName(type_row.withColumn("success", F.lit(is_bool)))


def model_tests(tables: dict[str, DataFrame]) -> list[tuple[str, Check]]:
    """The declared tests of staging, intermediate and mart tables, and the four assertions."""
    own = ("Government", "Proprietary", "Voluntary non-profit", "Physician", "Tribal", "Unknown")
    t = []
    t += [("ipps_charges", Check("not_null", "rndrng_prvdr_ccn")), ("ipps_charges", Check("not_null", "drg_cd"))]
    t += [("stg_ipps_charges", Check("not_null", "hospital_id")), ("stg_ipps_charges", Check("not_null", "drg_code")),
          ("stg_ipps_charges", Check("accepted_range", "total_discharges", lo=1, hi=999999)),
          ("stg_hospitals", Check("unique", "facility_id")), ("stg_hospitals", Check("not_null", "facility_id")),
          ("stg_hospitals", Check("accepted_range", "hospital_overall_rating", lo=1, hi=5)),
          ("stg_hospitals", Check("accepted_values", "emergency_services", values=("Yes", "No"))),
          ("stg_readmissions", Check("not_null", "facility_id")),
          ("stg_readmissions", Check("not_null", "measure_name")),
          ("stg_readmissions", Check("accepted_range", "excess_readmission_ratio", lo=0, hi=5))]
    t += [("int_charges_quality_merged", Check("not_null", "hospital_id")),
          ("int_charges_quality_merged", Check("not_null", "drg_code")),
          ("int_hospital_cost_metrics", Check("not_null", "hospital_id")),
          ("int_readmission_analysis", Check("not_null", "facility_id"))]
    t += [("dim_hospitals", Check("unique", "hospital_key")), ("dim_hospitals", Check("not_null", "hospital_key")),
          ("dim_hospitals", Check("not_null", "facility_id")), ("dim_hospitals", Check("not_null", "is_current")),
          ("dim_hospitals", Check("accepted_values", "hospital_ownership", values=own)),
          ("dim_hospitals", Check("accepted_range", "hospital_overall_rating", lo=1, hi=5)),
          ("dim_drg_codes", Check("unique", "drg_key")), ("dim_drg_codes", Check("not_null", "drg_key")),
          ("dim_drg_codes", Check("unique", "drg_code")), ("dim_drg_codes", Check("not_null", "drg_code")),
          ("dim_geography", Check("unique", "geography_key")), ("dim_geography", Check("not_null", "geography_key")),
          ("dim_geography", Check("not_null", "state_abbreviation")),
          ("dim_geography", Check("accepted_values", "urban_rural_classification",
                                  values=tuple(lookups.URBAN_RURAL_LABELS))),
          ("dim_dates", Check("unique", "date_key")), ("dim_dates", Check("not_null", "date_key")),
          ("dim_dates", Check("unique", "date_day")), ("dim_dates", Check("not_null", "date_day")),
          ("fct_inpatient_charges", Check("unique", "charge_key")),
          ("fct_inpatient_charges", Check("not_null", "charge_key")),
          ("fct_inpatient_charges", Check("relationship", "hospital_key", parent="dim_hospitals",
                                          parent_key="hospital_key")),
          ("fct_inpatient_charges", Check("relationship", "drg_key", parent="dim_drg_codes", parent_key="drg_key")),
          ("fct_inpatient_charges", Check("accepted_range", "total_discharges", lo=1, hi=999999)),
          ("fct_inpatient_charges", Check("accepted_range", "avg_covered_charges", lo=0, hi=9999999)),
          ("fct_inpatient_charges", Check("accepted_range", "markup_ratio", lo=1, hi=100)),
          ("fct_readmissions", Check("unique", "readmission_key")),
          ("fct_readmissions", Check("not_null", "readmission_key")),
          ("fct_readmissions", Check("relationship", "hospital_key", parent="dim_hospitals",
                                     parent_key="hospital_key")),
          ("fct_readmissions", Check("accepted_range", "excess_readmission_ratio", lo=0, hi=5)),
          ("fct_readmissions", Check("accepted_range", "number_of_discharges", lo=1, hi=999999)),
          ("fct_hospital_summary", Check("unique", "hospital_key")),
          ("fct_hospital_summary", Check("not_null", "hospital_key")),
          ("fct_hospital_summary", Check("relationship", "hospital_key", parent="dim_hospitals",
                                         parent_key="hospital_key")),
          ("fct_hospital_summary", Check("accepted_range", "total_discharges", lo=0, hi=9999999)),
          ("fct_state_summary", Check("unique", "state_summary_key")),
          ("fct_state_summary", Check("not_null", "state_summary_key")),
          ("fct_state_summary", Check("not_null", "state_abbreviation")),
          ("fct_state_summary", Check("accepted_range", "hospital_count", lo=1, hi=1000))]
    return t


def run_model_tests(tables: dict[str, DataFrame]) -> DataFrame:
    """Every declared test with its failing-row count and status (pass, fail or warn)."""
    tests = model_tests(tables)
    parts = []
    by_table: dict[str, list[Check]] = {}
    for name, check in tests:
        by_table.setdefault(name, []).append(check)
    for name, checks in by_table.items():
        r = run_checks(tables[name], checks, tables).select(
            F.lit(name).alias("table_name"), F.col("check_type").alias("test_type"), "column_name", "severity",
            F.col("unexpected_count").alias("failing_rows"))
        parts.append(r)
    assertions = [
        ("assert_business_rules", assert_business_rules(tables["fct_inpatient_charges"],
                                                        tables["fct_readmissions"]), "warn"),
        ("assert_positive_charges", assert_positive_charges(tables["fct_inpatient_charges"]), "error"),
        ("assert_readmission_ratio_valid", assert_readmission_ratio_valid(tables["fct_readmissions"]), "error"),
        ("assert_valid_ratings", assert_valid_ratings(tables["dim_hospitals"]), "error"),
    ]
    for name, df, sev in assertions:
        parts.append(df.agg(F.count(F.lit(1)).cast("bigint").alias("failing_rows")).select(
            F.lit(name).alias("table_name"), F.lit("singular_test").alias("test_type"),
            F.lit(None).cast("string").alias("column_name"), F.lit(sev).alias("severity"), "failing_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    status = F.when(F.col("failing_rows") == 0, "pass").when(F.col("severity") == "warn", "warn").otherwise("fail")
    return out.select("table_name", "test_type", "column_name", "severity", "failing_rows", status.alias("status"))
