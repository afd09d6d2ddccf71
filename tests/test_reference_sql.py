"""Every job with a reference statement returns the same rows as DuckDB running it."""

import datetime as dt
import os

import pytest

from staysight.jobs import window_jobs as J
from staysight.jobs.reference import reference_sql
from tests.compare import duck, duck_rows, spark_rows

Q1 = dict(s="2024-01-01", e="2024-03-31")

CASES = {
    "load_source_tables": {},
    "room_bookings": Q1,
    "venue_bookings": Q1,
    "all_bookings": Q1,
    "active_guests": Q1,
    "ready_inventory": {},
    "booked_spaces": Q1,
    "total_bookings": Q1,
    "available_spaces": Q1,
    "total_guests": Q1,
    "total_revenue": Q1,
    "receipts_in_window": dict(s="2024-02-01", e="2024-02-29"),
    "revenue_daily": dict(s="2024-03-09", e="2024-03-15"),
    "revenue_monthly": dict(s="2024-01-15", e="2024-03-10"),
    "occupancy_daily": dict(s="2024-02-01", e="2024-02-29"),
    "occupancy_monthly": dict(s="2024-01-01", e="2024-06-30"),
    "occupancy_daily_full_span": dict(s="2022-01-01", e="2026-12-31"),
    "stay_buckets_daily": dict(s="2024-02-01", e="2024-02-29"),
    "stay_buckets_monthly": dict(s="2024-01-01", e="2024-06-30"),
    "occupancy_daily_by_room_type": Q1,
    "occupancy_monthly_by_room_type": dict(s="2022-01-01", e="2025-12-31"),
    "room_type_performance": Q1,
    "visitor_distribution": Q1,
    "visitor_share": Q1,
}

KPI_CASES = {
    "kpi_monthly": (dict(s="2024-02-01", e="2024-02-29"),
                    dict(s="2024-02-01", e="2024-02-29", ps="2024-01-03", pe="2024-01-31", period="month")),
    "kpi_daily": (dict(as_of="2024-03-15"),
                  dict(s="2024-03-09", e="2024-03-15", ps="2024-03-02", pe="2024-03-08", period="week")),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.mark.parametrize("name", sorted(KPI_CASES))
def test_kpis_match_reference(spark, source, name):
    job_params, sql_params = KPI_CASES[name]
    df = getattr(J, name)(spark, source, **{k: dt.date.fromisoformat(v) for k, v in job_params.items()})
    assert spark_rows(df) == duck_rows(duck(source), reference_sql("window_kpis", **sql_params))


def test_visitor_trend_matches_reference(spark, source):
    df = J.visitor_trend(spark, source, s=dt.date(2024, 1, 1), e=dt.date(2024, 3, 31))
    sql = reference_sql("visitor_trend", s="2024-01-01", e="2024-03-31", ps="2023-10-02", pe="2023-12-31")
    assert spark_rows(df) == duck_rows(duck(source), sql)
