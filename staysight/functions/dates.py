"""Date expressions shared by every report.

A report window is a closed pair of dates ``[s, e]``.  Facts carry naive
local timestamps; a fact belongs to a date by its calendar day, the time of
day is ignored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DateLike = "dt.date | str | Column"


def date_lit(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    if isinstance(value, dt.datetime):
        value = value.date()
    return F.lit(value)


def as_date(col) -> Column:
    """Calendar day of a timestamp (or date) column."""
    return F.to_date(col if isinstance(col, Column) else F.col(col))


def in_window(col, s, e) -> Column:
    """True when the day of ``col`` lies in ``[s, e]``, both ends included.

    With literal bounds the predicate is written as a half-open timestamp
    range, ``s 00:00 <= col < (e + 1) 00:00``, which the Parquet reader can
    push down; with column bounds it compares calendar days.
    """
    c = col if isinstance(col, Column) else F.col(col)
    if isinstance(s, Column) or isinstance(e, Column):
        return as_date(c).between(date_lit(s), date_lit(e))
    lo = date_lit(s).cast("timestamp_ntz")
    hi = F.date_add(date_lit(e), 1).cast("timestamp_ntz")
    return (c >= lo) & (c < hi)


def in_window_cols(col, s_col: str, e_col: str) -> Column:
    """``in_window`` against per-row bounds held in columns ``s_col``, ``e_col``."""
    return in_window(col, F.col(s_col), F.col(e_col))


def month_start(col) -> Column:
    """First day of the month of ``col``."""
    c = col if isinstance(col, Column) else F.col(col)
    return F.trunc(c, "month")


def month_end(col) -> Column:
    """Last day of the month of ``col`` (29 February in leap years)."""
    c = col if isinstance(col, Column) else F.col(col)
    return F.last_day(c)


def month_label(col) -> Column:
    """Bucket label of a monthly series, ``yyyy-MM``."""
    c = col if isinstance(col, Column) else F.col(col)
    return F.date_format(c, "yyyy-MM")


def day_label(col) -> Column:
    """Bucket label of a daily series, ``yyyy-MM-dd``."""
    c = col if isinstance(col, Column) else F.col(col)
    return F.date_format(c, "yyyy-MM-dd")


def stay_days(start, end) -> Column:
    """Length of a stay in calendar days; times of day are ignored.

    Negative for reversed stays, null when either end is null.
    """
    return F.datediff(as_date(end), as_date(start))


def previous_end(s) -> Column:
    """Last day of the preceding period: the day before ``s``."""
    return F.date_sub(date_lit(s), 1)


def previous_start(s, e) -> Column:
    """First day of the preceding period of the same number of days.

    The previous period matches in days, not in months: February 2024
    compares with 3 to 31 January.
    """
    s_, e_ = date_lit(s), date_lit(e)
    return F.date_sub(F.date_sub(s_, 1), F.datediff(e_, s_))


# Accepted request date text: four ASCII digits, '-', a month of one or two
# digits, '-', and a day of one or two digits or a space and one digit.
REQUEST_DATE_PATTERN = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}| [0-9])\z"


def parse_request_date(col) -> Column:
    """Parse a request's date text, or null when it is not a real date.

    The check is made before the date is built, so an impossible date such
    as ``2023-02-29`` gives null rather than an error under ANSI mode.
    """
    c = col if isinstance(col, Column) else F.col(col)
    y = F.regexp_extract(c, REQUEST_DATE_PATTERN, 1)
    m = F.regexp_extract(c, REQUEST_DATE_PATTERN, 2)
    d = F.trim(F.regexp_extract(c, REQUEST_DATE_PATTERN, 3))
    matched = c.rlike(REQUEST_DATE_PATTERN)
    yi, mi, di = y.try_cast("int"), m.try_cast("int"), d.try_cast("int")
    month_ok = mi.between(1, 12) & (yi >= 1)
    first = F.make_date(yi, mi, F.lit(1))
    day_ok = (di >= 1) & (di <= F.dayofmonth(F.last_day(first)))
    return F.when(matched & month_ok, F.when(day_ok, F.make_date(yi, mi, di)))
