"""Plans that must hold whatever the data size: one scan of the purchase lines, estimates within bounds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from basketry.plans import reports


@pytest.mark.parametrize(
    "report",
    [
        reports.segment_totals_report,
        reports.segment_categories_report,
        reports.category_by_segment_report,
        reports.segment_category_index_report,
        reports.segment_crosstab_report,
        reports.respondent_summary_snapshots_report,
        reports.category_co_purchase_report,
    ],
)
def test_reports_scan_purchases_once(spark, sf001, report):
    plan = report(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line and "purchase_lines" in line]
    assert len(scans) == 1


@pytest.mark.parametrize("report", [reports.segment_daily_activity_report, reports.segment_categories_report, reports.category_by_segment_report, reports.segment_crosstab_report])
def test_segment_reports_keep_no_buyers_apart(spark, sf001, report):
    plan = report(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "count(distinct" not in plan


def test_product_buyer_estimates(spark, odd_dir, sf001):
    for folder in (odd_dir, sf001):
        lines = reports.staged_purchases(spark, folder).where("asin_isbn_product_code is not null")
        exact = lines.groupBy("asin_isbn_product_code").agg(
            F.count_distinct("survey_responseid").alias("exact"), F.count("*").alias("lines")
        )
        joined = exact.join(reports.approx_product_buyers_report(spark, folder), "asin_isbn_product_code")
        assert joined.count() == exact.count()
        assert joined.where("lines <> purchases or abs(users - exact) > greatest(1, 0.05 * exact)").count() == 0
