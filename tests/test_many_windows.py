"""Batch jobs over many windows agree with the single-window reference statement."""

import datetime as dt
import os

import pytest

from staysight.jobs import batch_jobs as B
from staysight.jobs import window_jobs as W
from staysight.jobs.reference import reference_sql
from tests.compare import duck, norm_rows

KPI = ["totalBookings", "totalBookingsChange", "totalRevenue", "totalRevenueChange", "availableSpaces",
       "availableSpacesChange", "totalGuests", "totalGuestsChange"]


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _expected(con, s, e, ps, pe):
    row = con.execute(reference_sql("window_kpis", s=s, e=e, ps=ps, pe=pe, period="x")).fetchall()[0]
    return norm_rows([row[:8]])[0]


def test_request_log_dashboards_match_per_window_statement(spark, small):
    got = B.request_log_dashboards(spark, small).collect()
    windows = {r["request_id"]: r for r in B.request_log_windows(spark, small).collect()}
    con = duck(small)
    assert got
    for r in got:
        w = windows[r["request_id"]]
        exp = _expected(con, w["window_start"], w["window_end"], w["prev_start"], w["prev_end"])
        assert norm_rows([tuple(r[c] for c in KPI)])[0] == exp, r["request_id"]


def test_kpi_monthly_history_matches_per_month_statement(spark, small):
    got = B.kpi_monthly_history(spark, small, first="2023-11", last="2024-03").collect()
    con = duck(small)
    assert len(got) == 5
    import datetime as dt
    for r in got:
        s = r["month"]
        e = (s.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)
        pe = s - dt.timedelta(days=1)
        ps = pe - dt.timedelta(days=(e - s).days)
        assert norm_rows([tuple(r[c] for c in KPI)])[0] == _expected(con, s, e, ps, pe), s


def test_kpi_daily_history_matches_per_day_statement(spark, small):
    import datetime as dt
    got = B.kpi_daily_history(spark, small, first=dt.date(2024, 2, 25), last=dt.date(2024, 3, 5)).collect()
    con = duck(small)
    assert len(got) == 10
    for r in got:
        d = r["as_of"]
        exp = _expected(con, d - dt.timedelta(days=6), d, d - dt.timedelta(days=13), d - dt.timedelta(days=7))
        assert norm_rows([tuple(r[c] for c in KPI)])[0] == exp, d


def test_documents_agree_with_dashboards(spark, small):
    docs = {r["request_id"]: r for r in B.request_log_documents(spark, small).collect()}
    dash = B.request_log_dashboards(spark, small).collect()
    assert set(docs) == {r["request_id"] for r in dash}
    for r in dash:
        d = docs[r["request_id"]]
        for c in KPI:
            assert d[c] == r[c]
        assert d["visitorTrending"] == d["totalBookingsChange"]
        assert sum(v["visitors"] for v in d["visitorData"]) == d["totalBookings"]
        dates = [x["date"] for x in d["occupancyData"]]
        assert dates == sorted(dates) and dates == [x["date"] for x in d["revenueData"]]
        names = [x["roomType"] for x in d["roomTypePerformance"]]
        assert names == sorted([n for n in names if n is not None]) + [n for n in names if n is None]


def test_visitor_distribution_monthly_matches_single_months(spark, small):
    found = {(r.month, r.name): r.visitors for r in B.visitor_distribution_monthly(spark, small).collect()}
    assert len(found) == 96
    for month, end in ((dt.date(2022, 1, 1), dt.date(2022, 1, 31)), (dt.date(2024, 2, 1), dt.date(2024, 2, 29))):
        for r in W.visitor_distribution(spark, small, month, end).collect():
            assert found[month, r.name] == r.visitors
