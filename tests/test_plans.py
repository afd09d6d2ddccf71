"""Physical plans: filters reach the scan, no Python runs per row, plan size does not grow with windows."""

import datetime as dt
import os

from staysight.jobs import batch_jobs as B
from staysight.jobs import window_jobs as J


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_receipt_window_reaches_the_scan(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    plan = plan_text(J.total_revenue(spark, src, s=dt.date(2024, 1, 1), e=dt.date(2024, 3, 31)))
    assert "PushedFilters: [IsNotNull(receipt_date), GreaterThanOrEqual(receipt_date" in plan
    assert "ReadSchema: struct<receipt_date:timestamp_ntz,receipt_total_amount:decimal(18,2)>" in plan


def test_no_python_evaluation(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    for df in (J.kpi_monthly(spark, src), J.occupancy_daily_full_span(spark, src),
               B.request_log_dashboards(spark, src)):
        plan = plan_text(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_plan_size_does_not_depend_on_window_count(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    short = plan_text(B.kpi_monthly_history(spark, src, first="2024-01", last="2024-02"))
    long = plan_text(B.kpi_monthly_history(spark, src, first="2022-01", last="2025-12"))
    assert short.count("Exchange") == long.count("Exchange")
    assert short.count("Scan parquet") == long.count("Scan parquet")


def test_jobs_scan_only_the_tables_they_need(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    for df in (J.visitor_trend(spark, src), B.visitor_distribution_monthly(spark, src)):
        plan = plan_text(df)
        assert "receipt" not in plan and "guest_first_name" not in plan and "guest_details" not in plan
