"""Current tables, incremental and streaming jobs against brute-force statements."""

import os

import pytest

from staysight.jobs import batch_jobs as B
from staysight.jobs import stream_jobs as SJ
from staysight.jobs.reference import reference_sql
from tests.compare import duck, duck_rows, spark_rows

CURRENT_ROOMS = """SELECT * FROM room_reservation
QUALIFY row_number() OVER (PARTITION BY room_reservation_id ORDER BY updated_at DESC) = 1"""
CURRENT_VENUES = """SELECT * FROM venue_reservation
QUALIFY row_number() OVER (PARTITION BY venue_reservation_id ORDER BY updated_at DESC) = 1"""


@pytest.fixture(scope="module", params=["odd"])
def source(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_stream_current_tables(spark, source):
    con = duck(source)
    assert spark_rows(SJ.stream_room_reservation_current(spark, source)) == duck_rows(con, CURRENT_ROOMS)
    assert spark_rows(SJ.stream_venue_reservation_current(spark, source)) == duck_rows(con, CURRENT_VENUES)


DAILY_REVENUE = """SELECT CAST(receipt_date AS DATE) AS day, coalesce(sum(receipt_total_amount), 0) AS revenue,
count(*) AS receipts FROM receipt WHERE receipt_date IS NOT NULL GROUP BY 1"""


BOOKINGS = """WITH r AS (SELECT CAST(c.room_reservation_booking_date_start AS DATE) AS day FROM ({rooms}) c
  JOIN room USING (room_id) WHERE room_status = 'ready'),
v AS (SELECT CAST(c.venue_reservation_booking_date_start AS DATE) AS day FROM ({venues}) c
  JOIN venue USING (venue_id) WHERE venue_status = 'ready'),
days AS (SELECT day FROM r UNION SELECT day FROM v)
SELECT day, (SELECT count(*) FROM r WHERE r.day = days.day), (SELECT count(*) FROM v WHERE v.day = days.day)
FROM days"""

GUESTS = """WITH b AS (
  SELECT CAST(c.room_reservation_booking_date_start AS DATE) AS day, c.guest_id FROM ({rooms}) c
  JOIN room USING (room_id) WHERE room_status = 'ready'
  UNION ALL
  SELECT CAST(c.venue_reservation_booking_date_start AS DATE), c.guest_id FROM ({venues}) c
  JOIN venue USING (venue_id) WHERE venue_status = 'ready')
SELECT day, count(DISTINCT guest_id) FROM b WHERE guest_id IN (SELECT guest_id FROM guest_details) GROUP BY day"""


def test_stream_daily_aggregates(spark, source):
    con = duck(source)
    q = dict(rooms=CURRENT_ROOMS, venues=CURRENT_VENUES)
    assert spark_rows(SJ.stream_bookings_daily(spark, source)) == duck_rows(con, BOOKINGS.format(**q))
    exact = duck_rows(con, GUESTS.format(**q))
    assert spark_rows(SJ.stream_guests_daily(spark, source)) == exact
    approx = dict(spark_rows(SJ.stream_guests_daily_approx(spark, source)))
    assert set(approx) == {d for d, _ in exact}
    for d, n in exact:
        assert abs(approx[d] - n) <= 0.02 * n, d
    occ = reference_sql("occupancy_daily", s="2024-01-01", e="2024-12-31")
    assert spark_rows(SJ.stream_occupancy_daily(spark, source)) == duck_rows(con, occ)


MONTHLY = """WITH b AS (
  SELECT c.room_reservation_booking_date_start AS start, c.guest_id FROM ({rooms}) c
  JOIN room USING (room_id) WHERE room_status = 'ready'
  UNION ALL
  SELECT c.venue_reservation_booking_date_start, c.guest_id FROM ({venues}) c
  JOIN venue USING (venue_id) WHERE venue_status = 'ready'),
n AS (SELECT CAST(date_trunc('month', start) AS DATE) AS month, count(*) AS bookings,
  count(DISTINCT CASE WHEN guest_id IN (SELECT guest_id FROM guest_details) THEN guest_id END) AS guests FROM b GROUP BY 1),
r AS (SELECT CAST(date_trunc('month', receipt_date) AS DATE) AS month, coalesce(sum(receipt_total_amount), 0) AS revenue
  FROM receipt WHERE receipt_date IS NOT NULL GROUP BY 1)
SELECT month, coalesce(bookings, 0), coalesce(revenue, 0), coalesce(guests, 0) FROM n FULL JOIN r USING (month)"""


def test_stream_kpi_monthly(spark, source):
    expected = duck_rows(duck(source), MONTHLY.format(rooms=CURRENT_ROOMS, venues=CURRENT_VENUES))
    assert spark_rows(SJ.stream_kpi_monthly(spark, source)) == expected


def test_stream_request_windows_equal_batch(spark, source):
    assert spark_rows(SJ.stream_request_windows(spark, source)) == spark_rows(B.request_log_windows(spark, source))


def test_stream_restart_continues_without_double_counting(spark, source, tmp_path):
    feed = tmp_path / "feed"
    rr = spark.read.parquet(os.path.join(source, "room_reservation.parquet"))
    parts = rr.randomSplit([1.0, 1.0, 1.0], seed=3)
    state = str(tmp_path / "state")
    for i, p in enumerate(parts[:2]):
        p.write.parquet(str(feed / "room_reservation.parquet" / f"batch{i}"))
    links = tmp_path / "src"
    links.mkdir()
    for name in ("room", "venue", "guest_details", "room_type", "venue_reservation", "receipt"):
        os.symlink(os.path.join(source, f"{name}.parquet"), links / f"{name}.parquet")
    flat = links / "room_reservation.parquet"
    flat.mkdir()

    def publish():
        for f in feed.glob("room_reservation.parquet/batch*/*.parquet"):
            target = flat / f"{f.parent.name}-{f.name}"
            if not target.exists():
                os.symlink(f, target)

    publish()
    SJ.stream_room_reservation_current(spark, str(links), state_dir=state).collect()
    parts[2].write.parquet(str(feed / "room_reservation.parquet" / "batch2"))
    publish()
    again = SJ.stream_room_reservation_current(spark, str(links), state_dir=state)
    assert spark_rows(again) == duck_rows(duck(source), CURRENT_ROOMS)
    once_more = SJ.stream_room_reservation_current(spark, str(links), state_dir=state)
    assert spark_rows(once_more) == duck_rows(duck(source), CURRENT_ROOMS)
