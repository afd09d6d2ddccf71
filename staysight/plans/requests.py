"""Validation and resolution of dashboard requests.

A request carries raw query-string values: start and end date text, a view
mode and an export format; its "today" is the day it was received.  Every
request gets a row: bad ones are flagged in ``error`` instead of failing the
job.

Rules:

* A date text is missing when null or empty; a present one must read as
  ``yyyy-m-d`` (see ``parse_request_date``) or the request is
  ``invalid_date``.
* End defaults to today and start to end minus 6 days.  Start after end is
  ``start_after_end``; an export other than null, empty, ``excel`` or ``pdf``
  is ``unsupported_export``.
* The view is ``monthly`` for a null or exactly ``monthly`` mode, otherwise
  ``daily``.  Monthly snaps to whole months; daily ignores the dates given and
  takes the seven days ending today.
* The previous period is the same number of days just before the window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staysight.functions.dates import parse_request_date, previous_end, previous_start

MONTHLY, DAILY = "monthly", "daily"
ERROR_INVALID_DATE = "invalid_date"
ERROR_START_AFTER_END = "start_after_end"
ERROR_UNSUPPORTED_EXPORT = "unsupported_export"
SUPPORTED_EXPORTS = ("excel", "pdf")

RESOLVED_COLUMNS = ["request_id", "as_of", "view", "window_start", "window_end",
                    "prev_start", "prev_end", "output", "error"]


def _missing(c: Column) -> Column:
    return c.isNull() | (c == F.lit(""))


def resolve_requests(requests: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Resolve every request row to its window, previous period, view and output.

    ``requests`` needs ``request_id``, ``start_date``, ``end_date``,
    ``view_mode``, ``export_format`` and either ``requested_at`` or an
    explicit ``as_of`` column expression.  Row-local expressions only: no
    shuffle, so the log can be any size.
    """
    today = as_of if as_of is not None else F.to_date("requested_at")
    start_txt, end_txt = F.col("start_date"), F.col("end_date")
    start_p, end_p = parse_request_date(start_txt), parse_request_date(end_txt)
    bad_date = ((~_missing(start_txt) & start_p.isNull()) | (~_missing(end_txt) & end_p.isNull()))
    end = F.coalesce(end_p, F.col("_as_of"))
    start = F.coalesce(start_p, F.date_sub(end, 6))
    export = F.col("export_format")
    export_ok = _missing(export) | export.isin(*SUPPORTED_EXPORTS)
    error = (F.when(bad_date, F.lit(ERROR_INVALID_DATE))
             .when(start > end, F.lit(ERROR_START_AFTER_END))
             .when(~export_ok, F.lit(ERROR_UNSUPPORTED_EXPORT)))
    view = F.when(F.col("view_mode").isNull() | (F.col("view_mode") == F.lit(MONTHLY)),
                  F.lit(MONTHLY)).otherwise(F.lit(DAILY))
    staged = requests.select("*", today.alias("_as_of")).select(
        "*", error.alias("error"), view.alias("view"),
        F.when(bad_date, None).otherwise(start).alias("_start"),
        F.when(bad_date, None).otherwise(end).alias("_end"))
    date_error = F.col("error").isin(ERROR_INVALID_DATE, ERROR_START_AFTER_END)
    monthly = F.col("view") == F.lit(MONTHLY)
    ws = F.when(monthly, F.trunc("_start", "month")).otherwise(F.date_sub("_as_of", 6))
    we = F.when(monthly, F.last_day("_end")).otherwise(F.col("_as_of"))
    ws = F.when(date_error.isNull() | ~date_error, ws)
    we = F.when(date_error.isNull() | ~date_error, we)
    windowed = staged.select("*", ws.alias("window_start"), we.alias("window_end"))
    return windowed.select(
        "request_id",
        F.col("_as_of").alias("as_of"),
        "view",
        "window_start",
        "window_end",
        previous_start(F.col("window_start"), F.col("window_end")).alias("prev_start"),
        previous_end(F.col("window_start")).alias("prev_end"),
        F.when(_missing(export), F.lit("json")).otherwise(export).alias("output"),
        "error",
    )


def resolve_one(spark, start: str | None, end: str | None, view_mode: str | None,
                export_format: str | None, as_of) -> DataFrame:
    """Resolve a single request given as values (one row, same columns)."""
    from staysight.functions.dates import date_lit
    row = spark.range(1).select(
        F.lit(0).cast("bigint").alias("request_id"),
        F.lit(start).cast("string").alias("start_date"),
        F.lit(end).cast("string").alias("end_date"),
        F.lit(view_mode).cast("string").alias("view_mode"),
        F.lit(export_format).cast("string").alias("export_format"))
    return resolve_requests(row, as_of=date_lit(as_of))


def valid(resolved: DataFrame) -> DataFrame:
    """Requests without an error."""
    return resolved.where(F.col("error").isNull())
