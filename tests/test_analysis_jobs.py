"""The jobs beyond the dashboard return the same rows as plain statements of what they compute."""

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from staysight.jobs import analysis_jobs as J
from staysight.jobs import batch_jobs
from staysight.jobs.reference import reference_sql
from staysight.operators.bookings import all_bookings
from staysight.operators.spaces import double_bookings
from staysight.schema import RECEIPT, ROOM_RESERVATION
from staysight.sources.tables import Tables, load_tables
from tests.compare import duck, duck_rows, spark_rows

SPAN = dict(s="2022-01-01", e="2025-12-31")
CASES = {
    "occupancy_rate_daily": SPAN,
    "lost_bookings_monthly": SPAN,
    "booking_pace_monthly": dict(s="2022-01-01", e="2025-12-01", days="90, 60, 30, 14, 7, 0"),
    "guest_return_cohorts": {},
    "free_room_periods": SPAN,
    "space_double_bookings": {},
    "guest_visits": {},
    "receipt_outliers": dict(k=10),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def source(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference(spark, source, name):
    found = spark_rows(getattr(J, name)(spark, source))
    assert found and found == duck_rows(duck(source), reference_sql(name, **CASES[name]))


def test_double_bookings_of_long_and_misdated_stays(spark, data_dir):
    tables = load_tables(spark, os.path.join(data_dir, "sf0.001"))
    # Made up for the test: (id, start, end) in one room.
    stays = [(1, "2020-03-01", "9999-12-31"), (2, "2023-12-30", "2024-03-05"), (3, "2024-01-01", "2024-01-03"),
             (4, "2024-03-05", "2024-03-06"), (5, "2019-01-01", "2020-03-01"), (6, "2024-01-01", "2024-01-02")]
    rows = spark.createDataFrame([(i, dt.datetime.fromisoformat(s), dt.datetime.fromisoformat(e)) for i, s, e in stays],
                                 "id long, s timestamp_ntz, e timestamp_ntz")
    made = {"room_reservation_id": F.col("id"), "room_id": F.lit(7), "updated_at": F.col("s"),
            "room_reservation_booking_date_start": F.col("s"), "room_reservation_booking_date_end": F.col("e")}
    rooms = rows.select(*[made.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in ROOM_RESERVATION.fields])
    tables = Tables(spark, frames={"room_reservation": rooms, "venue_reservation": tables["venue_reservation"].limit(0)})
    found = [(r.first_reservation_id, r.second_reservation_id) for r in double_bookings(tables).collect()]
    assert sorted(found) == [(1, 2), (1, 3), (1, 4), (1, 6), (2, 3), (2, 6), (3, 6)]


def test_rejected_requests_add_up(spark, source):
    resolved = batch_jobs.request_log_windows(spark, source).collect()
    expected = Counter((r.as_of, r.error) for r in resolved)
    found = {r.day: r for r in J.request_log_kpi_errors(spark, source).collect()}
    assert set(found) == {day for day, _ in expected} and sum(r.requests for r in found.values()) == len(resolved)
    for day, r in found.items():
        counts = [expected[day, e] for e in ("invalid_date", "start_after_end", "unsupported_export")]
        assert [r.invalid_date, r.start_after_end, r.unsupported_export] == counts and r.rejected == sum(counts)
        assert isinstance(day, dt.date)


def test_bookings_known_at_each_request(spark, source):
    con = duck(source)
    resolved = batch_jobs.request_log_windows(spark, source).toArrow()
    con.register("resolved", resolved)
    found = spark_rows(J.request_log_bookings_then_now(spark, source))
    assert found and found == duck_rows(con, reference_sql("request_log_bookings_then_now"))


def test_forecast_beats_last_year_and_reads_nothing_later(spark, data_dir):
    tables, as_of, year = load_tables(spark, os.path.join(data_dir, "sf0.1")), dt.date(2025, 1, 1), dt.timedelta(364)
    found = {(r.day, r.channel): r for r in J.bookings_forecast_daily(spark, tables, as_of).collect()}
    assert len(found) == 2 * 364 and all(r.forecast >= 0 for r in found.values())
    before = tables.with_frames(**{name: tables[name].where(F.col("updated_at") < F.lit(as_of))
                                   for name in ("room_reservation", "venue_reservation")})
    assert {(r.day, r.channel): r for r in J.bookings_forecast_daily(spark, before, as_of).collect()} == found

    def counts(of, s, e):
        return Counter({(r.start_date, r.channel): r["count"] for r in
                        all_bookings(of, s, e).groupBy("start_date", "channel").count().collect()})

    final, last = counts(tables, as_of, as_of + year), counts(before, as_of - year, as_of + year)
    assert all(r.on_books == last[key] for key, r in found.items())
    for channel in ("room", "venue"):
        days = [key for key in found if key[1] == channel]
        error = sum((found[key].forecast - final[key]) ** 2 for key in days)
        assert error <= 0.8 * sum((last[key[0] - year, channel] - final[key]) ** 2 for key in days)


def test_amounts_on_a_bound_are_usual(spark):
    # Made up for the test: quartiles 10.10 and 10.30, so with k = 1 the bounds are 9.90 and 10.50.
    amounts = ["9.89", "9.90", "10.10", "10.10", "10.20", "10.30", "10.30", "10.50", "10.51"]
    receipts = spark.createDataFrame([(i, dt.datetime(2024, 2, 29), Decimal(a), None) for i, a in enumerate(amounts)], RECEIPT)
    found = J.receipt_outliers(spark, {"receipt": receipts}, k=1).collect()
    assert sorted((r.receipt_id, r.q1, r.q3) for r in found) == [(0, 10.1, 10.3), (8, 10.1, 10.3)]
