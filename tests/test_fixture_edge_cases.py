"""Edge cases on a hand-made hotel: versions, statuses, null and reversed stays, refunds."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from staysight.operators import bookings as Bk
from staysight.operators import measures as M
from staysight.operators import series as S
from staysight.plans.documents import documents
from staysight.plans.reports import highlight_rows, summary_rows
from staysight.plans.windows import kpi_columns, single_window, window_measures
from tests.fixture import fixture_tables

D = dt.date


@pytest.fixture(scope="module")
def t(spark):
    return fixture_tables(spark)


def kpis(spark, t, s, e):
    m = window_measures(t, single_window(spark, s, e))
    return m.select(*kpi_columns(m)).first().asDict()


def test_february_monthly(spark, t):
    k = kpis(spark, t, D(2024, 2, 1), D(2024, 2, 29))
    assert (k["totalBookings"], k["totalBookingsChange"]) == (7, 250.0)
    assert (k["totalRevenue"], k["totalRevenueChange"]) == (1500.49, 50.0)
    assert (k["availableSpaces"], k["availableSpacesChange"]) == (-2, -166.7)
    assert (k["totalGuests"], k["totalGuestsChange"]) == (4, 100.0)


def test_daily_week(spark, t):
    k = kpis(spark, t, D(2024, 2, 8), D(2024, 2, 14))
    assert (k["totalBookings"], k["totalBookingsChange"]) == (4, 300.0)
    assert (k["totalRevenue"], k["totalRevenueChange"]) == (200.0, -83.3)
    assert (k["availableSpaces"], k["availableSpacesChange"]) == (1, -75.0)
    assert (k["totalGuests"], k["totalGuestsChange"]) == (2, 100.0)


def test_empty_window(spark, t):
    k = kpis(spark, t, D(2023, 6, 1), D(2023, 6, 30))
    assert k == {"totalBookings": 0, "totalBookingsChange": 0.0, "totalRevenue": 0.0, "totalRevenueChange": 0.0,
                 "availableSpaces": 5, "availableSpacesChange": 0.0, "totalGuests": 0, "totalGuestsChange": 0.0}


def test_bookings_use_current_versions(t):
    ids = sorted(r[0] for r in Bk.room_bookings(t, D(2024, 2, 1), D(2024, 2, 29)).collect())
    assert ids == [2, 3, 4, 5, 7]


def test_series(t):
    occ = [r["occupancy"] for r in S.occupancy_daily(t, D(2024, 2, 8), D(2024, 2, 14)).orderBy("date").collect()]
    assert occ == [0, 0, 1, 2, 1, 0, 0]
    monthly = S.occupancy_monthly(t, D(2024, 1, 1), D(2024, 3, 31)).orderBy("date").collect()
    assert [r["occupancy"] for r in monthly] == [2, 5, 1]
    rev = S.revenue_monthly(t, D(2024, 1, 1), D(2024, 3, 31)).orderBy("date").collect()
    assert [r["revenue"] for r in rev] == [1500.0, 1500.49, 700.0]


def test_room_types_and_visitors(t):
    perf = {r[0]: (r[1], r[2]) for r in M.room_type_performance(t, D(2024, 2, 1), D(2024, 2, 29)).collect()}
    assert perf == {"Deluxe": (2, 3.0), "Standard": (2, 1.0)}
    vis = [tuple(r) for r in M.visitor_share(t, D(2023, 6, 1), D(2023, 6, 30)).collect()]
    assert vis == [("Room Guests", 0, 0, None, None), ("Venue Visitors", 0, 0, None, None)]


def test_document_and_texts(spark, t):
    w = single_window(spark, D(2024, 2, 1), D(2024, 2, 29)).select(
        F.lit(1).alias("k"), F.lit("monthly").alias("view"), "window_start", "window_end")
    doc = documents(t, w, ["k"]).first()
    assert [(x["date"], x["occupancy"]) for x in doc["occupancyData"]] == [("2024-02", 5)]
    assert [(x["roomType"], x["bookingFrequency"]) for x in doc["roomTypePerformance"]] == [
        ("Deluxe", 2), ("Standard", 2)]
    assert [(x["name"], x["visitors"]) for x in doc["visitorData"]] == [("Room Guests", 5), ("Venue Visitors", 2)]
    m = window_measures(t, single_window(spark, D(2024, 2, 1), D(2024, 2, 29)))
    summary = {r["metric"]: (r["current_value"], r["change"]) for r in summary_rows(m).collect()}
    assert summary["Total Revenue"] == ("₱1,500.49", "50.0%")
    assert summary["Visitor Trend"] == ("250.0%", "N/A")
    lines = [r["text"] for r in highlight_rows(m).orderBy("line_no").collect()]
    assert lines[0] == "Total Bookings: 7 (250.0% change)"
    assert lines[4] == "Visitor Distribution: 71% room guests, 29% venue visitors"
    assert lines[5] == "Visitor Trend: 250.0% increase this period"


@pytest.mark.parametrize("s,e", [(D(2024, 2, 1), D(2024, 2, 29)), (D(2024, 2, 8), D(2024, 2, 14)),
                                 (D(2024, 1, 1), D(2024, 3, 31)), (D(2023, 6, 1), D(2023, 6, 30))])
def test_one_window_plan_equals_many_window_plan(spark, t, s, e):
    from staysight.plans.windows import one_window_measures
    one = one_window_measures(t, s, e)
    many = window_measures(t, single_window(spark, s, e))
    assert one.select(*kpi_columns(one)).first() == many.select(*kpi_columns(many)).first()
