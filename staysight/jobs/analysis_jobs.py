"""Jobs that look beyond the dashboard: occupancy rate, booking pace and forecast,
lost and double bookings, free rooms, returning guests and their visits,
unusual receipts and rejected requests."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysight.operators import history, known, outliers, spaces, visits
from staysight.operators.measures import ready_inventory
from staysight.operators.series import occupancy_daily
from staysight.plans.requests import (
    ERROR_INVALID_DATE,
    ERROR_START_AFTER_END,
    ERROR_UNSUPPORTED_EXPORT,
    resolve_requests,
)
from staysight.sources.tables import load_tables

FIRST_DAY, LAST_DAY = dt.date(2022, 1, 1), dt.date(2025, 12, 31)


def month_span(first: str, last: str) -> tuple[dt.date, dt.date]:
    """First day of month ``first`` and last day of month ``last``, both ``'yyyy-MM'``."""
    end = dt.date.fromisoformat(f"{last}-01")
    return dt.date.fromisoformat(f"{first}-01"), end.replace(day=calendar.monthrange(end.year, end.month)[1])


def occupancy_rate_daily(spark: SparkSession, source: str, s=FIRST_DAY, e=LAST_DAY) -> DataFrame:
    """Daily occupancy of ``[s, e]`` as a share of the rooms that are ready today.

    Occupancy counts reservations and includes the check-out date, so the rate
    can exceed 1.  It is null without ready rooms.
    """
    tables = load_tables(spark, source)
    rooms = ready_inventory(tables).select("ready_rooms")
    return occupancy_daily(tables, s, e).crossJoin(F.broadcast(rooms)).withColumn(
        "occupancy_rate", F.when(F.col("ready_rooms") > 0, F.col("occupancy") / F.col("ready_rooms")))


def lost_bookings_monthly(spark: SparkSession, source: str, first="2022-01", last="2025-12") -> DataFrame:
    """Cancelled bookings and no-shows of every month of a span, per channel."""
    return history.lost_bookings(load_tables(spark, source), *month_span(first, last))


def booking_pace_monthly(spark: SparkSession, source: str, first="2022-01", last="2025-12",
                         days_before=(90, 60, 30, 14, 7, 0)) -> DataFrame:
    """How many of each month's bookings were on the books at set times before it began."""
    return history.booking_pace(load_tables(spark, source), *month_span(first, last), days_before)


def guest_return_cohorts(spark: SparkSession, source: str) -> DataFrame:
    """Guests by the month of their first booking, and the share that books again in each later month."""
    return history.guest_return_cohorts(load_tables(spark, source))


def free_room_periods(spark: SparkSession, source: str, s=FIRST_DAY, e=LAST_DAY) -> DataFrame:
    """Runs of nights of ``[s, e]`` on which a ready room can still be sold or repaired."""
    return spaces.free_room_periods(load_tables(spark, source), s, e)


def space_double_bookings(spark: SparkSession, source: str) -> DataFrame:
    """Pairs of reservations that hold the same room or venue at the same time."""
    return spaces.double_bookings(load_tables(spark, source))


def request_log_kpi_errors(spark: SparkSession, source: str) -> DataFrame:
    """Logged dashboard requests of each day, and how many were rejected for which reason."""
    errors = [ERROR_INVALID_DATE, ERROR_START_AFTER_END, ERROR_UNSUPPORTED_EXPORT]
    requests = resolve_requests(load_tables(spark, source).report_request)
    return requests.groupBy(F.col("as_of").alias("day")).agg(
        F.count("*").alias("requests"), F.count("error").alias("rejected"),
        *[F.count_if(F.col("error") == error).alias(error) for error in errors])


def guest_visits(spark: SparkSession, source: str) -> DataFrame:
    """Whole visits of registered guests, each joined from the room stays and venue events that share dates."""
    return visits.guest_visits(load_tables(spark, source))


def receipt_outliers(spark: SparkSession, source: str, k: float = 10) -> DataFrame:
    """Receipts whose amount lies far outside the usual range of their month."""
    return outliers.receipt_outliers(load_tables(spark, source), k)


def request_log_bookings_then_now(spark: SparkSession, source: str) -> DataFrame:
    """Bookings known when each valid request was made beside today's number, to explain why old reports differ."""
    return known.bookings_then_and_now(load_tables(spark, source))


def bookings_forecast_daily(spark: SparkSession, source: str, as_of=dt.date(2025, 1, 1), days: int = 364) -> DataFrame:
    """Room and venue bookings to expect on each coming day, from what was known at the start of ``as_of``."""
    return known.bookings_forecast(load_tables(spark, source), as_of, days)
