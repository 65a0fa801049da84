"""Approximate tiles stay within their stated error of the exact answers."""

from __future__ import annotations

import bisect

from pyspark.sql import functions as F

from carelake import jobs


def test_approx_kpis_within_five_percent(spark, data_dir):
    raw = f"{data_dir}/sf0.01"
    exact = jobs.dash_kpis(spark, raw).first()
    approx = jobs.approx_dash_kpis(spark, raw).first()
    for c in ("total_charge_records", "hospital_count", "drg_count"):
        assert abs(approx[c] - exact[c]) <= 0.05 * exact[c]
    for c in ("total_discharges", "total_charges", "records_with_quality_issues", "quality_issue_percentage"):
        assert approx[c] == exact[c]


def test_approx_quantiles_within_one_percent_rank(spark, data_dir):
    raw = f"{data_dir}/sf0.01"
    approx = {r.drg_code: r for r in jobs.approx_drg_charge_quantiles(spark, raw).collect()}
    values = jobs.fct_inpatient_charges(spark, raw).where(F.col("avg_covered_charges").isNotNull()) \
        .groupBy("drg_code").agg(F.sort_array(F.collect_list(F.col("avg_covered_charges").cast("double")))
                                 .alias("v")).collect()
    for r in values:
        a = approx[r.drg_code]
        n = len(r.v)
        assert a.row_count == n and a.q25 <= a.q50 <= a.q75
        for p, q in ((0.25, a.q25), (0.5, a.q50), (0.75, a.q75)):
            lo, hi = bisect.bisect_left(r.v, q), bisect.bisect_right(r.v, q)
            target = p * n
            # Some rank the value holds lies within 1% of n of the target rank.
            assert q in r.v and (lo - 0.01 * n - 1) <= target <= (hi + 0.01 * n + 1)
