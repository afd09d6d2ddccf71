"""Jobs over many windows or whole spans: the request log, monthly and daily
backfills, and per-month breakdowns.

Spans of months are given as ``'yyyy-MM'`` text, spans of days as dates.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysight.functions.dates import as_date, month_label, day_label, stay_days
from staysight.operators.bookings import ROOM_END, ROOM_START, all_bookings, ready_room_reservations
from staysight.operators.current import with_current_reservations
from staysight.operators.measures import room_type_rows, visitor_rows
from staysight.operators.series import DAY, MONTH, explode_spine, spine
from staysight.plans.documents import documents
from staysight.plans.reports import pdf_rows, summary_rows
from staysight.plans.requests import DAILY, MONTHLY, resolve_requests, valid
from staysight.plans.windows import window_kpis, window_measures
from staysight.session import checkpoint_root, run_folder
from staysight.sources.tables import load_tables
from staysight.sources.writers import new_run, publish_run, replace_partitions, write_by_key
from staysight.functions.numbers import peso_text


def _month(text) -> dt.date:
    if isinstance(text, dt.date):
        return text.replace(day=1)
    y, m = str(text).split("-")[:2]
    return dt.date(int(y), int(m), 1)


def month_windows(spark: SparkSession, first, last) -> DataFrame:
    """One monthly window per calendar month from ``first`` to ``last``: ``month``, bounds, view."""
    months = spark.range(1).select(
        F.explode(spine(F.lit(_month(first)), F.lit(_month(last)), MONTH)).alias("month"))
    return months.select("month", F.lit(MONTHLY).alias("view"), F.col("month").alias("window_start"),
                         F.last_day("month").alias("window_end"))


def span_with_previous(first, last) -> tuple[dt.date, dt.date]:
    """Dates around the months from ``first`` to ``last`` and the equally long periods before them."""
    end = _month(last)
    return _month(first) - dt.timedelta(days=31), end.replace(day=calendar.monthrange(end.year, end.month)[1])


def request_log_windows(spark: SparkSession, source: str) -> DataFrame:
    """Every logged request validated and resolved; bad requests are flagged, not dropped."""
    return resolve_requests(load_tables(spark, source).report_request)


def month_spine(spark: SparkSession, source: str) -> DataFrame:
    """Every calendar month of each valid monthly request's window."""
    r = valid(resolve_requests(load_tables(spark, source).report_request)).where(F.col("view") == MONTHLY)
    m = explode_spine(r, MONTH, "month_start", "window_start", "window_end")
    return m.select("request_id", "month_start", F.last_day("month_start").alias("month_end"),
                    month_label("month_start").alias("label"))


def day_spine(spark: SparkSession, source: str) -> DataFrame:
    """Every date of each valid daily request's window."""
    r = valid(resolve_requests(load_tables(spark, source).report_request)).where(F.col("view") == DAILY)
    d = explode_spine(r, DAY, "day", "window_start", "window_end")
    return d.select("request_id", "day", day_label("day").alias("label"))


def _logged_requests(tables) -> DataFrame:
    """The valid logged requests, resolved once: later steps read the result and not the rules for dates."""
    checkpoint_root(tables.spark)
    return valid(resolve_requests(tables.report_request)).checkpoint()


def request_log_dashboards(spark: SparkSession, source: str) -> DataFrame:
    """KPIs with period changes for every valid logged request, in one batch."""
    tables = load_tables(spark, source)
    r = _logged_requests(tables)
    return window_kpis(tables, r, keep=["request_id", "view", "window_start", "window_end"])


def request_log_report_summaries(spark: SparkSession, source: str) -> DataFrame:
    """The report summary table of every valid logged request."""
    tables = load_tables(spark, source)
    r = _logged_requests(tables)
    m = window_measures(tables, r)
    return summary_rows(m, keys=["request_id"]).select("request_id", "metric", "current_value", "change")


def request_log_documents(spark: SparkSession, source: str) -> DataFrame:
    """The full dashboard document of every valid logged request."""
    tables = with_current_reservations(load_tables(spark, source))
    return documents(tables, _logged_requests(tables), keys=["request_id"])


def kpi_monthly_history(spark: SparkSession, source: str, first="2022-01", last="2025-12") -> DataFrame:
    """The monthly KPI row of every calendar month of a span."""
    tables = load_tables(spark, source)
    return window_kpis(tables, month_windows(spark, first, last), keep=["month"], span=span_with_previous(first, last))


def kpi_daily_history(spark: SparkSession, source: str, first=dt.date(2024, 1, 1),
                      last=dt.date(2024, 12, 31)) -> DataFrame:
    """The daily-view KPI row (seven days ending the date) of every date of a span."""
    tables = load_tables(spark, source)
    days = spark.range(1).select(F.explode(spine(F.lit(first), F.lit(last), DAY)).alias("as_of"))
    w = days.select("as_of", F.date_sub("as_of", 6).alias("window_start"), F.col("as_of").alias("window_end"))
    return window_kpis(tables, w, keep=["as_of"], span=(first - dt.timedelta(days=13), last))


def room_type_performance_monthly(spark: SparkSession, source: str, first="2022-01",
                                  last="2025-12") -> DataFrame:
    """Bookings and mean stay per room type name for every calendar month of a span.

    Months partition the bookings, so this is one grouped aggregate keyed by
    (month, name) rather than one query per month.
    """
    tables = load_tables(spark, source)
    lo, hi = _month(first), _month(last)
    rows = room_type_rows(ready_room_reservations(tables), tables)
    month = F.trunc(as_date(ROOM_START), "month")
    rows = rows.where(month.between(F.lit(lo), F.lit(hi)))
    return rows.groupBy(month.alias("month"), F.col("room_type_name").alias("roomType")).agg(
        F.count(F.lit(1)).alias("bookingFrequency"),
        F.coalesce(F.avg(stay_days(ROOM_START, ROOM_END)), F.lit(0.0)).cast("double").alias("avgStayDuration"))


def visitor_distribution_monthly(spark: SparkSession, source: str, first="2022-01",
                                 last="2025-12") -> DataFrame:
    """Room guests and venue visitors of every calendar month of a span, zeros included."""
    tables = load_tables(spark, source)
    bookings = all_bookings(tables, _month(first), span_with_previous(first, last)[1])
    monthly = bookings.groupBy(F.trunc("start_date", "month").alias("month")).agg(
        *[F.count_if(F.col("channel") == c).alias(f"booked_{c}s") for c in ("room", "venue")])
    months = month_windows(spark, first, last).select("month")
    j = months.join(monthly, "month", "left").select(
        "month", F.coalesce("booked_rooms", F.lit(0)).cast("bigint").alias("booked_rooms"),
        F.coalesce("booked_venues", F.lit(0)).cast("bigint").alias("booked_venues"))
    return visitor_rows(j)


def dashboard_documents_monthly(spark: SparkSession, source: str, first="2023-01", last="2025-12",
                                out_dir: str | None = None) -> DataFrame:
    """The monthly dashboard document of every month of a span, stored as JSON by month.

    Documents are written partitioned by month with dynamic partition
    overwrite, so a rerun replaces the months it computes and keeps the
    others.  Returns the stored documents.
    """
    tables = load_tables(spark, source)
    docs = documents(tables, month_windows(spark, first, last), keys=["month"], span=span_with_previous(first, last))
    path = out_dir or run_folder(spark, "monthly-documents")
    replace_partitions(docs, path, "month", fmt="json")
    stored = spark.read.schema(docs.drop("month").schema.add("month", "date")).json(path)
    return stored.where(F.col("month").between(F.lit(_month(first)), F.lit(_month(last)))).select(*docs.columns)


def request_log_exports(spark: SparkSession, source: str, out_dir: str | None = None) -> DataFrame:
    """Export files asked for in the request log, written by request id.

    Excel requests get the five report datasets (``report_date`` = the
    request's day), pdf requests the report text; json and flagged requests
    produce nothing.  Each run writes all datasets with their columns, even
    those without rows, to a folder of its own and publishes it when it is
    complete, so a rerun replaces every request's output and a run that
    stops halfway changes nothing; ``published_run`` finds the current one.
    A dataset lies in the order of ``request_id``: a request's rows are read
    by that column, and a long log does not make a file for each request.
    Returns rows written per (request, part).
    """
    tables = with_current_reservations(load_tables(spark, source))
    out_dir = out_dir or run_folder(spark, "request-exports")
    run, path = new_run(out_dir)
    r = _logged_requests(tables).withColumn("report_date", F.col("as_of")).where(F.col("output").isin("excel", "pdf"))
    m = window_measures(tables, r).checkpoint()
    excel, pdf = (m.where(F.col("output") == output) for output in ("excel", "pdf"))
    keys = ["request_id", "report_date"]
    docs = documents(tables, excel, keys=keys, measures=excel).checkpoint()
    parts = {
        "Summary": summary_rows(excel, keys).select(*keys, "metric", "current_value", "change"),
        "Occupancy": docs.select(*keys, F.inline("occupancyData")),
        "Revenue": docs.select(*keys, F.inline("revenueData")).select(
            *keys, "date", peso_text("revenue").alias("revenue")),
        "Room Performance": docs.select(*keys, F.inline("roomTypePerformance")).select(
            *keys, F.col("roomType").alias("room_type"), F.col("bookingFrequency").alias("booking_frequency"),
            F.col("avgStayDuration").alias("average_stay_duration_days")),
        "Visitors": docs.select(*keys, F.inline("visitorData")),
        "pdf": pdf_rows(pdf, ["request_id"]).select(
            "request_id", "section", F.col("line_no").cast("int"), "text"),
    }
    counts = []
    for part, df in parts.items():
        folder = f"{path}/{part.lower().replace(' ', '_')}"
        written = write_by_key(df, folder, "request_id").groupBy("request_id").agg(F.count(F.lit(1)).alias("rows"))
        owners = (pdf if part == "pdf" else excel).select("request_id")
        counts.append(owners.join(written, "request_id", "left").select(
            "request_id", F.lit(part).alias("part"), F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))
    publish_run(spark, out_dir, run)
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
