"""Plan shape of the heavy jobs: no Python UDF, no cartesian product, pruned scans."""

from __future__ import annotations

import pytest

from carelake import jobs

JOBS = ["fct_inpatient_charges", "dash_top_drgs", "dash_kpis", "bi_hospital_summary", "fct_state_summary",
        "dash_quality_vs_cost", "stg_ipps_charges"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_udf_or_cartesian_product(spark, small_dir, name):
    text = plan_text(getattr(jobs, name)(spark, small_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, f"{name} plans {bad}"


def test_staging_scan_reads_only_needed_columns(spark, small_dir):
    df = jobs.stg_ipps_charges(spark, small_dir).select("hospital_id", "total_discharges")
    text = plan_text(df)
    assert "ReadSchema" in text and "rndrng_prvdr_org_name" not in text.split("ReadSchema")[1].split("\n")[0]
