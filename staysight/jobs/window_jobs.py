"""Jobs that answer one report window.

Every job reads the source tables from the folder ``source`` and returns a
lazy DataFrame.  Default parameters are the first quarter of 2024 unless a
job's own docstring says otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysight.operators import bookings as B
from staysight.operators import measures as M
from staysight.operators import series as S
from staysight.plans.windows import kpi_columns, one_window_measures
from staysight.sources.tables import load_tables, source_table_report

Q1_START, Q1_END = dt.date(2024, 1, 1), dt.date(2024, 3, 31)


def load_source_tables(spark: SparkSession, source: str) -> DataFrame:
    """Rows, distinct keys and null keys of the eight source tables, read with their schemas."""
    return source_table_report(load_tables(spark, source))


def room_bookings(spark: SparkSession, source: str, s=Q1_START, e=Q1_END) -> DataFrame:
    """Room reservations of ready rooms whose check-in day lies in ``[s, e]``."""
    return B.room_bookings(load_tables(spark, source), s, e)


def venue_bookings(spark: SparkSession, source: str, s=Q1_START, e=Q1_END) -> DataFrame:
    """Venue reservations of ready venues whose start day lies in ``[s, e]``."""
    return B.venue_bookings(load_tables(spark, source), s, e)


def all_bookings(spark: SparkSession, source: str, s=Q1_START, e=Q1_END) -> DataFrame:
    """Room and venue bookings of ``[s, e]`` in one list with their channel."""
    return B.all_bookings(load_tables(spark, source), s, e)


def active_guests(spark: SparkSession, source: str, s=Q1_START, e=Q1_END) -> DataFrame:
    """Registered guests with at least one booking in ``[s, e]``."""
    return B.active_guests(load_tables(spark, source), s, e)


def ready_inventory(spark: SparkSession, source: str) -> DataFrame:
    """Rooms and venues whose current status is ready."""
    return M.ready_inventory(load_tables(spark, source))


def booked_spaces(spark: SparkSession, source: str, s=Q1_START, e=Q1_END) -> DataFrame:
    """Room and venue bookings starting in ``[s, e]``."""
    return M.booked_spaces(load_tables(spark, source), s, e)


def total_bookings(spark: SparkSession, source: str, s=Q1_START, e=Q1_END) -> DataFrame:
    """All bookings starting in ``[s, e]``."""
    return M.total_bookings(load_tables(spark, source), s, e)


def total_revenue(spark: SparkSession, source: str, s=Q1_START, e=Q1_END) -> DataFrame:
    """Sum of receipts dated in ``[s, e]``."""
    return M.total_revenue(load_tables(spark, source), s, e)


def available_spaces(spark: SparkSession, source: str, s=Q1_START, e=Q1_END) -> DataFrame:
    """Ready spaces minus bookings starting in ``[s, e]``."""
    return M.available_spaces(load_tables(spark, source), s, e)


def total_guests(spark: SparkSession, source: str, s=Q1_START, e=Q1_END) -> DataFrame:
    """Distinct registered guests booking in ``[s, e]``."""
    return M.total_guests(load_tables(spark, source), s, e)


def receipts_in_window(spark: SparkSession, source: str, s=dt.date(2024, 2, 1),
                       e=dt.date(2024, 2, 29)) -> DataFrame:
    """Receipts dated in ``[s, e]`` (default February 2024)."""
    return M.receipts_in_window(load_tables(spark, source), s, e)


def revenue_monthly(spark: SparkSession, source: str, s=dt.date(2024, 1, 15),
                    e=dt.date(2024, 3, 10)) -> DataFrame:
    """Gap-free monthly revenue over the whole calendar months of ``[s, e]``."""
    return S.revenue_monthly(load_tables(spark, source), s, e)


def revenue_daily(spark: SparkSession, source: str, s=dt.date(2024, 3, 9),
                  e=dt.date(2024, 3, 15)) -> DataFrame:
    """Gap-free daily revenue over ``[s, e]``."""
    return S.revenue_daily(load_tables(spark, source), s, e)


def _as_date(d):
    return dt.date.fromisoformat(d) if isinstance(d, str) else d


def kpi_for_window(spark: SparkSession, source: str, s, e, period: str) -> DataFrame:
    """The four KPIs of ``[s, e]`` against the preceding period of equal length."""
    m = one_window_measures(load_tables(spark, source), _as_date(s), _as_date(e))
    return m.select(*kpi_columns(m), F.lit(period).alias("period"))


def kpi_monthly(spark: SparkSession, source: str, s=dt.date(2024, 2, 1), e=dt.date(2024, 2, 29)) -> DataFrame:
    """KPIs of ``[s, e]`` (default February 2024) with period ``month``."""
    return kpi_for_window(spark, source, s, e, "month")


def kpi_daily(spark: SparkSession, source: str, as_of=dt.date(2024, 3, 15)) -> DataFrame:
    """KPIs of the seven days ending ``as_of`` against the seven before, period ``week``."""
    as_of = _as_date(as_of)
    return kpi_for_window(spark, source, as_of - dt.timedelta(days=6), as_of, "week")


def room_type_performance(spark: SparkSession, source: str, s=Q1_START, e=Q1_END) -> DataFrame:
    """Bookings and mean stay per room type name for bookings starting in ``[s, e]``."""
    return M.room_type_performance(load_tables(spark, source), s, e)


def visitor_distribution(spark: SparkSession, source: str, s=Q1_START, e=Q1_END) -> DataFrame:
    """Room guests and venue visitors of ``[s, e]``, always two rows."""
    return M.visitor_distribution(load_tables(spark, source), s, e)


def visitor_share(spark: SparkSession, source: str, s=Q1_START, e=Q1_END) -> DataFrame:
    """Each visitor channel's share of the bookings of ``[s, e]``."""
    return M.visitor_share(load_tables(spark, source), s, e)


def visitor_trend(spark: SparkSession, source: str, s=Q1_START, e=Q1_END) -> DataFrame:
    """Change of all bookings of ``[s, e]`` against the preceding equal-length period."""
    return M.visitor_trend(load_tables(spark, source), _as_date(s), _as_date(e))


def stay_buckets_daily(spark: SparkSession, source: str, s=dt.date(2024, 2, 1),
                       e=dt.date(2024, 2, 29)) -> DataFrame:
    """Each ready-room stay expanded to the dates of ``[s, e]`` it covers."""
    return S.stay_buckets_daily(load_tables(spark, source), s, e)


def stay_buckets_monthly(spark: SparkSession, source: str, s=dt.date(2024, 1, 1),
                         e=dt.date(2024, 6, 30)) -> DataFrame:
    """Each ready-room stay expanded to the months of ``[s, e]`` it touches."""
    return S.stay_buckets_monthly(load_tables(spark, source), s, e)


def occupancy_monthly(spark: SparkSession, source: str, s=dt.date(2024, 1, 1),
                      e=dt.date(2024, 6, 30)) -> DataFrame:
    """Gap-free monthly occupancy of ``[s, e]``."""
    return S.occupancy_monthly(load_tables(spark, source), s, e)


def occupancy_daily(spark: SparkSession, source: str, s=dt.date(2024, 2, 1),
                    e=dt.date(2024, 2, 29)) -> DataFrame:
    """Gap-free daily occupancy of ``[s, e]``."""
    return S.occupancy_daily(load_tables(spark, source), s, e)


def occupancy_daily_full_span(spark: SparkSession, source: str, s=dt.date(2022, 1, 1),
                              e=dt.date(2026, 12, 31)) -> DataFrame:
    """Daily occupancy over a multi-year span; cost is linear in stays, not in nights."""
    return S.occupancy_daily(load_tables(spark, source), s, e)


def occupancy_daily_by_room_type(spark: SparkSession, source: str, s=Q1_START, e=Q1_END) -> DataFrame:
    """Daily occupancy of ``[s, e]`` per room type name."""
    return S.occupancy_by_room_type(load_tables(spark, source), s, e, S.DAY)


def occupancy_monthly_by_room_type(spark: SparkSession, source: str, s=dt.date(2022, 1, 1),
                                   e=dt.date(2025, 12, 31)) -> DataFrame:
    """Monthly occupancy of ``[s, e]`` per room type name."""
    return S.occupancy_by_room_type(load_tables(spark, source), s, e, S.MONTH)
