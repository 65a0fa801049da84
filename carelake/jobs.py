"""Runnable jobs: each takes a Spark session and the folder of landed tables.

Every job reads the landed ``ipps_charges``, ``hospital_general_info``,
``readmissions`` (and, for history, ``hospital_info_landings``) tables from
``raw_dir`` and returns one DataFrame.  Jobs in one Spark application share
one materialized set of marts (see :func:`carelake.plans.marts.shared_marts`).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from carelake.plans import analyses, comparisons, diagnostics, dimensions, facts, metrics, quality, reports, staging
from carelake.plans import history, pricing, reconciliation, star
from carelake.plans.marts import adopt_marts, default_store, shared_marts
from carelake.sources import bronze, landings
from carelake.sources import raw as raw_io
from carelake.sources.shared import checkpoint_root

DATASETS = ("ipps_charges", "hospital_general_info", "readmissions")


def _m(spark: SparkSession, raw_dir: str):
    return shared_marts(spark, raw_dir)


# -- staging -----------------------------------------------------------------
def stg_ipps_charges(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _m(spark, raw_dir).stg_charges


def stg_hospitals(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _m(spark, raw_dir).stg_hospitals


def stg_hospitals_corrected(spark: SparkSession, raw_dir: str) -> DataFrame:
    return staging.stg_hospitals(_m(spark, raw_dir).loaded("hospital_general_info"), corrected=True)


def stg_readmissions(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _m(spark, raw_dir).stg_readmissions


# -- dimensions --------------------------------------------------------------
def dim_hospitals(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _m(spark, raw_dir).dim_hospitals


def dim_drg_codes(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _m(spark, raw_dir).dim_drg_codes


def dim_geography(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _m(spark, raw_dir).dim_geography


def dim_geography_corrected(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = _m(spark, raw_dir)
    return dimensions.dim_geography_corrected(m.stg_charges, m.stg_hospitals)


def dim_dates(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _m(spark, raw_dir).dim_dates


# -- facts -------------------------------------------------------------------
def fct_inpatient_charges(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _m(spark, raw_dir).fct_charges


def dedupe_readmissions(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _m(spark, raw_dir).deduped_readmissions


def readmission_sequence_ids(spark: SparkSession, raw_dir: str) -> DataFrame:
    return facts.readmission_sequence_ids(_m(spark, raw_dir).deduped_readmissions)


def state_representative_geography(spark: SparkSession, raw_dir: str) -> DataFrame:
    return facts.state_representative_geography(_m(spark, raw_dir).places)


def fct_readmissions(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _m(spark, raw_dir).fct_readmissions


def fct_readmissions_stable_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = _m(spark, raw_dir)
    return facts.fct_readmissions(m.deduped_readmissions, m.dim_hospitals, m.places, stable_keys=True,
                                  lookup=m.small)


def fct_hospital_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _m(spark, raw_dir).hospital_summary


def fct_state_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _m(spark, raw_dir).state_summary


def fct_state_summary_corrected(spark: SparkSession, raw_dir: str) -> DataFrame:
    from carelake.plans.summaries import fct_state_summary as build
    m = _m(spark, raw_dir)
    return build(m.hospital_summary, m.dim_hospitals, m.places, corrected=True)


# -- dashboards --------------------------------------------------------------
def dash_kpis(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.dash_kpis(_m(spark, raw_dir).charges)


def approx_dash_kpis(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.approx_dash_kpis(_m(spark, raw_dir).charges)


def dash_top_hospitals(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = _m(spark, raw_dir)
    return reports.dash_top_hospitals(m.charges, m.current_hospitals)


def dash_by_ownership(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = _m(spark, raw_dir)
    return reports.dash_by_ownership(m.charges, m.current_hospitals)


def dash_top_drgs(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = _m(spark, raw_dir)
    return reports.dash_top_drgs(m.charges, m.small(m.dim_drg_codes))


def dash_by_drg_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = _m(spark, raw_dir)
    return reports.dash_by_drg_category(m.charges, m.small(m.dim_drg_codes))


def dash_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = _m(spark, raw_dir)
    return reports.dash_by_state(m.charges, m.small(m.places))


def dash_urban_rural(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = _m(spark, raw_dir)
    return reports.dash_urban_rural(m.charges, m.small(m.places))


def dash_quality_vs_cost(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = _m(spark, raw_dir)
    return reports.dash_quality_vs_cost(m.current_hospitals, m.charges, m.fct_readmissions)


def dash_quality_vs_cost_corrected(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = _m(spark, raw_dir)
    return reports.dash_quality_vs_cost(m.current_hospitals, m.charges, m.fct_readmissions, corrected=True)


def dash_top_readmission_rates(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = _m(spark, raw_dir)
    return reports.dash_top_readmission_rates(m.fct_readmissions, m.current_hospitals)


def dash_quality_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.dash_quality_summary(_m(spark, raw_dir).charges)


def dash_top_orphans(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.dash_top_orphans(_m(spark, raw_dir).charges)


def dash_monthly_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = _m(spark, raw_dir)
    return reports.dash_monthly_trend(m.charges, m.as_of_date)


# -- BI extracts and percentiles ----------------------------------------------
def bi_charges_wide(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = _m(spark, raw_dir)
    return reports.bi_charges_wide(m.fct_charges, m.current_hospitals, m.small(m.dim_drg_codes),
                                   m.small(m.dim_geography))


def bi_readmissions_wide(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = _m(spark, raw_dir)
    return reports.bi_readmissions_wide(m.fct_readmissions, m.current_hospitals, m.small(m.dim_geography))


def bi_drg_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = _m(spark, raw_dir)
    return reports.bi_drg_summary(m.charges, m.small(m.dim_drg_codes))


def bi_hospital_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = _m(spark, raw_dir)
    return reports.bi_hospital_summary(m.charges, m.current_hospitals, m.places)


def drg_charge_percentiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.drg_charge_percentiles(_m(spark, raw_dir).charges)


def approx_drg_charge_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    return reports.approx_drg_charge_quantiles(_m(spark, raw_dir).charges)


# -- loading -----------------------------------------------------------------
def split_load_rejects(spark: SparkSession, raw_dir: str) -> DataFrame:
    out = None
    for ds in ("ipps_charges", "hospital_general_info", "readmissions"):
        r = raw_io.split_load_rejects(raw_io.read_landed(spark, raw_dir, ds), ds)
        out = r if out is None else out.unionByName(r)
    return out


def table_row_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = _m(spark, raw_dir)
    return raw_io.table_row_counts({ds: m.loaded(ds) for ds in ("ipps_charges", "hospital_general_info",
                                                               "readmissions")})


# -- intermediate metrics ----------------------------------------------------
def int_charges_quality_merged(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = _m(spark, raw_dir)
    return metrics.int_charges_quality_merged(m.stg_charges, m.stg_hospitals)


def hospital_cost_totals(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _m(spark, raw_dir).cost_totals


def state_cost_statistics(spark: SparkSession, raw_dir: str) -> DataFrame:
    return metrics.state_cost_statistics(_m(spark, raw_dir).cost_totals)


def hospital_readmission_totals(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _m(spark, raw_dir).readmission_totals


def state_readmission_statistics(spark: SparkSession, raw_dir: str) -> DataFrame:
    return metrics.state_readmission_statistics(_m(spark, raw_dir).readmission_totals)


def int_hospital_cost_metrics(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _m(spark, raw_dir).hospital_cost_metrics


def int_readmission_analysis(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _m(spark, raw_dir).readmission_analysis


# -- analyses ----------------------------------------------------------------
def cost_quality_correlation(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = _m(spark, raw_dir)
    return analyses.cost_quality_correlation(m.hospital_summary, m.current_hospitals)


def cost_quality_correlation_corrected(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = _m(spark, raw_dir)
    return analyses.cost_quality_correlation(m.hospital_summary, m.current_hospitals, corrected=True)


def ownership_statistics(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = _m(spark, raw_dir)
    return analyses.ownership_statistics(m.hospital_summary, m.current_hospitals)


def ownership_impact(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = _m(spark, raw_dir)
    return analyses.ownership_impact(analyses.ownership_statistics(m.hospital_summary, m.current_hospitals))


def geographic_efficiency(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analyses.geographic_efficiency(_m(spark, raw_dir).state_summary)


# -- diagnostics -------------------------------------------------------------
def orphan_status(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = _m(spark, raw_dir)
    return diagnostics.orphan_status(m.charges, m.dim_hospitals)


def orphan_source_trace(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = _m(spark, raw_dir)
    return diagnostics.orphan_source_trace(m.charges, m.stg_hospitals)


def key_coverage(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = _m(spark, raw_dir)
    return diagnostics.key_coverage(m.charges, m.dim_hospitals)


def null_key_rate(spark: SparkSession, raw_dir: str) -> DataFrame:
    return diagnostics.null_key_rate(_m(spark, raw_dir).charges)


def sample_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = _m(spark, raw_dir)
    loaded = {ds: m.loaded(ds) for ds in ("ipps_charges", "hospital_general_info", "readmissions")}
    return diagnostics.sample_rows(loaded, m.fct_charges)


# -- data quality ------------------------------------------------------------
def validate_charge_suite(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = _m(spark, raw_dir)
    stored = quality.store_validation_results(m.charge_suite_results, f"{m.lasting}/validation_results",
                                              m.run_id, m.as_of)
    return stored.where(stored["run_id"] == m.run_id).select(*quality.RESULT_COLUMNS)


def store_validation_results(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = _m(spark, raw_dir)
    return quality.store_validation_results(m.charge_suite_results, f"{m.lasting}/validation_results", m.run_id, m.as_of)


def validation_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.validation_summary(_m(spark, raw_dir).charge_suite_results)


def quality_scorecard(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = _m(spark, raw_dir)
    card = m.keep("quality_scorecard", quality.quality_scorecard(
        m.charge_suite_results, "marts_charges_suite", m.as_of))
    quality.write_scorecard(card, m.path("quality_scorecard_json"))
    return card


def quality_category_scores(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.quality_category_scores(_m(spark, raw_dir).charge_suite_results)


def profile_columns(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.profile_columns(_m(spark, raw_dir).charges)


def validate_mart_suites(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Whether each mart beside the charge fact has a plausible number of rows."""
    m = _m(spark, raw_dir)
    results = quality.validate_mart_suites({
        "dim_hospitals": m.dim_hospitals, "dim_drg_codes": m.dim_drg_codes, "dim_geography": m.places,
        "fct_readmissions": m.fct_readmissions, "fct_hospital_summary": m.hospital_summary,
        "fct_state_summary": m.state_summary})
    stored = quality.store_validation_results(results, f"{m.lasting}/mart_suite_results", m.run_id, m.as_of, results.columns)
    return stored.where(stored["run_id"] == m.run_id).select(*results.columns)


def validation_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The charge suite after each charge landing; every run is stored under its own run id."""
    m = _m(spark, raw_dir)
    landings = m.landed("ipps_charges").select(F.col("_loaded_at").alias("run_time")).distinct()
    run_id = F.concat(F.lit("charges-"), F.date_format("run_time", "yyyyMMdd'T'HHmmssSSSSSS"))
    runs = m.keep("charge_suites", quality.charge_suites(m.dated_charges, landings).withColumn("run_id", run_id))
    stored = quality.store_validation_runs(runs, f"{m.lasting}/validation_history")
    return quality.validation_history(stored.join(F.broadcast(runs.select("run_id").distinct()), "run_id", "left_semi"))


def validate_profile_checks(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.validate_profile_checks(_m(spark, raw_dir).charges)


def validate_filtered_checks(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = _m(spark, raw_dir)
    return quality.validate_filtered_checks(m.charges, m.dim_hospitals, m.stg_charges, m.stg_hospitals, m.stg_readmissions)


def assert_business_rules(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = _m(spark, raw_dir)
    return quality.assert_business_rules(m.charges, m.fct_readmissions)


def assert_positive_charges(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.assert_positive_charges(_m(spark, raw_dir).charges)


def assert_readmission_ratio_valid(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.assert_readmission_ratio_valid(_m(spark, raw_dir).fct_readmissions)


def assert_valid_ratings(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.assert_valid_ratings(_m(spark, raw_dir).dim_hospitals)


def orphan_foreign_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = _m(spark, raw_dir)
    return quality.orphan_foreign_keys([
        ("fct_inpatient_charges", m.charges, "hospital_key", m.dim_hospitals, "hospital_key"),
        ("fct_inpatient_charges", m.charges, "drg_key", m.dim_drg_codes, "drg_key"),
        ("fct_readmissions", m.fct_readmissions, "hospital_key", m.dim_hospitals, "hospital_key"),
        ("fct_hospital_summary", m.hospital_summary, "hospital_key", m.dim_hospitals, "hospital_key"),
    ])


def duplicate_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = _m(spark, raw_dir)
    return quality.duplicate_keys([
        ("stg_hospitals", m.stg_hospitals, "facility_id"),
        ("dim_hospitals", m.dim_hospitals, "hospital_key"),
        ("dim_drg_codes", m.dim_drg_codes, "drg_key"),
        ("dim_drg_codes", m.dim_drg_codes, "drg_code"),
        ("dim_geography", m.places, "geography_key"),
        ("dim_dates", m.dim_dates, "date_key"),
        ("fct_inpatient_charges", m.charges, "charge_key"),
        ("fct_readmissions", m.fct_readmissions, "readmission_key"),
        ("fct_hospital_summary", m.hospital_summary, "hospital_key"),
        ("fct_state_summary", m.state_summary, "state_summary_key"),
    ])


def run_model_tests(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = _m(spark, raw_dir)
    return quality.run_model_tests({
        "ipps_charges": m.loaded("ipps_charges"),
        "stg_ipps_charges": m.stg_charges,
        "stg_hospitals": m.stg_hospitals,
        "stg_readmissions": m.stg_readmissions,
        "int_charges_quality_merged": metrics.int_charges_quality_merged(m.stg_charges, m.stg_hospitals),
        "int_hospital_cost_metrics": m.hospital_cost_metrics,
        "int_readmission_analysis": m.readmission_analysis,
        "dim_hospitals": m.dim_hospitals,
        "dim_drg_codes": m.dim_drg_codes,
        "dim_geography": m.places,
        "dim_dates": m.dim_dates,
        "fct_inpatient_charges": m.charges,
        "fct_readmissions": m.fct_readmissions,
        "fct_hospital_summary": m.hospital_summary,
        "fct_state_summary": m.state_summary,
    })


# -- loading and publication -------------------------------------------------
def load_raw_tables(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load the three landings: bronze copies, quarantined rejects, a manifest, and load counts."""
    m = _m(spark, raw_dir)
    version = bronze.new_version()
    landed = {ds: m.landed(ds) for ds in DATASETS}
    tables = bronze.land_bronze({ds: m.loaded(ds) for ds in DATASETS}, m.lake, m.as_of, version)
    for ds, df in landed.items():
        bronze.publish(raw_io.split_load_rejects(df, ds), m.lake, "quarantine", ds, version)
        tables.append(Row(layer="quarantine", table_name=ds, version=version))
    bronze.write_manifest(bronze.load_manifest(landed), m.lake, version)
    bronze.release(tables, spark, m.lake, version)
    return reduce(DataFrame.unionByName, [raw_io.load_counts(df, ds) for ds, df in landed.items()])


def land_bronze(spark: SparkSession, raw_dir: str) -> DataFrame:
    """A new bronze copy of the charges, which replaces the current one."""
    m = _m(spark, raw_dir)
    version = bronze.new_version()
    bronze.release(bronze.land_bronze({"ipps_charges": m.loaded("ipps_charges")}, m.lake, m.as_of, version), spark, m.lake, version)
    return bronze.read_published(spark, m.lake, "bronze", "ipps_charges").drop("_source_file")


def load_manifest(spark: SparkSession, raw_dir: str) -> DataFrame:
    """What landed, written beside the current bronze copies too; without copies the landings are loaded first."""
    m = _m(spark, raw_dir)
    if ("bronze", DATASETS[0]) not in bronze.current_versions(spark, m.lake):
        load_raw_tables(spark, raw_dir)
    manifest = m.keep("load_manifest", bronze.load_manifest({ds: m.landed(ds) for ds in DATASETS}))
    bronze.write_manifest(manifest, m.lake, bronze.current_versions(spark, m.lake)["bronze", DATASETS[0]])
    return manifest


def build_star_schema(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rebuild and publish every mart; later jobs of this application read the published tables."""
    root = f"{checkpoint_root(spark)}/carelake-warehouse/{default_store(spark, raw_dir).rsplit('/', 1)[-1]}"
    built, counts = star.build_star_schema(spark, raw_dir, root, as_of=_m(spark, raw_dir).as_of)
    adopt_marts(spark, raw_dir, built)
    return counts


# -- hospital history --------------------------------------------------------
def _landing_lines(spark: SparkSession, raw_dir: str) -> DataFrame:
    return spark.read.parquet(f"{raw_dir.rstrip('/')}/hospital_info_landings.parquet")


def ingest_hospital_landings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Parse the earlier monthly hospital files; write parsed rows per landing and quarantine rejects."""
    m = _m(spark, raw_dir)
    lines = _landing_lines(spark, raw_dir)
    parsed = landings.ingest_hospital_landings(lines)
    root = m.path(f"hospital_landings/{bronze.new_version()}")
    parsed.write.partitionBy("_source_file").parquet(f"{root}/parsed")
    landings.landing_rejects(lines).write.parquet(f"{root}/quarantine")
    return spark.read.parquet(f"{root}/parsed").select(*parsed.columns)


def _all_hospital_landings(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = _m(spark, raw_dir)
    earlier = landings.ingest_hospital_landings(_landing_lines(spark, raw_dir)).drop("line_number")
    return m.keep("hospital_landings", earlier).unionByName(m.loaded("hospital_general_info"))  # parsed once


def _staged_landings(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = _m(spark, raw_dir)
    return m.keep("staged_landings", history.staged_landing_rows(_all_hospital_landings(spark, raw_dir), check=False))


def _snapshot(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Apply every landing newer than the stored history, in time order.

    A landing with two different records for one hospital is refused: it is
    not applied, and its time is written to the refused-landings table.
    """
    m = _m(spark, raw_dir)
    if "snapshot_hospitals" in m._kept:
        return m._kept["snapshot_hospitals"]
    rows = _staged_landings(spark, raw_dir)
    refused = history.conflicting_landings(rows)
    refused.write.mode("overwrite").parquet(f"{m.lasting}/hospitals_snapshot_refused")
    skip = {r["landed_at"] for r in spark.read.parquet(f"{m.lasting}/hospitals_snapshot_refused").collect()}
    store = history.SnapshotStore(spark, f"{m.lasting}/hospitals_snapshot")
    times = sorted(r["landed_at"] for r in rows.select("landed_at").distinct().collect())
    last = store.last_applied()
    state = store.latest()
    for t in times:
        if t in skip:
            continue
        if last is None or t.replace(tzinfo=None) > last:
            state = store.apply(rows.where(rows["landed_at"] == t), t)
    m._kept["snapshot_hospitals"] = state
    return state


def snapshot_hospitals(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _snapshot(spark, raw_dir).select(*history.VERSION_COLUMNS)


def hospitals_snapshot_replay(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The whole hospital history from all landings at once; where the stored snapshot differs is written beside it."""
    m = _m(spark, raw_dir)
    staged = _staged_landings(spark, raw_dir)
    # One row per refused landing.
    rows = staged.join(F.broadcast(history.conflicting_landings(staged)), "landed_at", "left_anti")
    replayed = m.keep("hospitals_snapshot_replay", history.replay_snapshot(rows, rows.select("landed_at"))
                      .select(*history.VERSION_COLUMNS))
    history.version_differences(replayed, _snapshot(spark, raw_dir)).write.parquet(
        m.path(f"hospitals_snapshot_differences/{bronze.new_version()}"))
    return replayed


def dim_hospitals_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    return history.dim_hospitals_history(_snapshot(spark, raw_dir))


def snapshot_as_of(spark: SparkSession, raw_dir: str) -> DataFrame:
    return history.snapshot_as_of(_snapshot(spark, raw_dir), _m(spark, raw_dir).as_of)


def snapshot_change_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    times = _all_hospital_landings(spark, raw_dir).select(F.col("_loaded_at").alias("landed_at")).distinct()
    return history.snapshot_change_counts(_snapshot(spark, raw_dir), times)


# -- comparisons -------------------------------------------------------------
def case_mix_payment_index(spark: SparkSession, raw_dir: str) -> DataFrame:
    return comparisons.case_mix_payment_index(_m(spark, raw_dir).stg_charges)


def readmission_period_change(spark: SparkSession, raw_dir: str) -> DataFrame:
    return comparisons.readmission_period_change(_m(spark, raw_dir).deduped_readmissions)


def profile_value_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return comparisons.profile_value_counts(_m(spark, raw_dir).charges)


def orphan_source_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    m = _m(spark, raw_dir)
    earlier = landings.ingest_hospital_landings(_landing_lines(spark, raw_dir))
    return comparisons.orphan_source_summary(m.charges, m.stg_hospitals, earlier)


# -- prices ------------------------------------------------------------------
def charge_outliers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return pricing.charge_outliers(_m(spark, raw_dir).stg_charges)


def charge_pivot_cube(spark: SparkSession, raw_dir: str) -> DataFrame:
    return pricing.charge_pivot_cube(_m(spark, raw_dir).stg_charges, stg_hospitals_corrected(spark, raw_dir))


def payment_drivers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Payments against what each hospital's profile explains; the effect of every attribute value is written beside it."""
    m = _m(spark, raw_dir)
    profiles = m.keep("payment_profiles", pricing.payment_profiles(
        comparisons.case_mix_payment_index(m.stg_charges), stg_hospitals_corrected(spark, raw_dir)))
    return pricing.payment_drivers(profiles, m.keep("payment_effects", pricing.payment_effects(profiles)))


# -- reconciliation ----------------------------------------------------------
def reconcile_landings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """What every landing brought; the earlier and new records of revised keys are written for each dataset."""
    m = _m(spark, raw_dir)
    landed_at = ["_loaded_at"]
    staged = {
        "charges": (staging.stg_ipps_charges(m.loaded("ipps_charges"), keep=landed_at), ["hospital_id", "drg_code"]),
        "hospitals": (staging.stg_hospitals(_all_hospital_landings(spark, raw_dir), keep=landed_at), ["facility_id"]),
        "readmissions": (staging.stg_readmissions(m.loaded("readmissions"), keep=landed_at),
                         ["facility_id", "measure_name", "start_date", "end_date"])}
    changes = []
    for dataset, (records, key) in staged.items():
        keys = m.keep(f"landed_keys_{dataset}", reconciliation.landed_keys(records, key))
        m.keep(f"revised_{dataset}", reconciliation.revised_records(records, keys, key))
        changes.append(reconciliation.landing_changes(keys, dataset))
    return reduce(DataFrame.unionByName, changes)


def resolve_orphan_hospitals(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The hospital behind each unlisted id; matched ids are written as a crosswalk, ambiguous ones with all candidates."""
    m = _m(spark, raw_dir)
    earlier = staging.stg_hospitals(landings.ingest_hospital_landings(_landing_lines(spark, raw_dir)))
    matches = m.keep("orphan_matches", reconciliation.orphan_matches(m.stg_charges, m.stg_hospitals, earlier))
    found = m.keep("resolved_orphans", reconciliation.resolve_orphan_hospitals(matches, m.stg_charges, m.stg_hospitals))
    m.keep("hospital_crosswalk", found.where("matched_facility_id is not null").select("hospital_id", "matched_facility_id", "evidence"))
    m.keep("ambiguous_hospitals", matches.join(found.where("candidates > 1").select("hospital_id", "evidence"), "hospital_id")
           .select("hospital_id", "evidence", "facility_id"))
    return found
