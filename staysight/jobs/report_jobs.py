"""Report tables and exports of one dashboard window.

``view`` is ``monthly`` or ``daily``.  Monthly reports use the window
``[s, e]`` as given; the daily summary uses the seven days ending ``e``.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysight.functions.numbers import peso_text
from staysight.operators import measures as M
from staysight.operators import series as S
from staysight.plans.documents import DOCUMENT_TYPE, documents
from staysight.plans.reports import highlight_rows, pdf_rows, summary_rows
from staysight.plans.requests import MONTHLY, resolve_one, valid
from staysight.plans.windows import one_window_measures
from staysight.session import run_folder
from staysight.sources.tables import load_tables
from staysight.sources.writers import replace_partition, write_json

log = logging.getLogger(__name__)

Q1_START, Q1_END = dt.date(2024, 1, 1), dt.date(2024, 3, 31)

def _d(x):
    return dt.date.fromisoformat(x) if isinstance(x, str) else x


def report_window(s, e, view: str):
    """The KPI window of a report: ``[s, e]`` for monthly, the seven days ending ``e`` for daily."""
    s, e = _d(s), _d(e)
    return (s, e) if view == MONTHLY else (e - dt.timedelta(days=6), e)


def _measures(spark, tables, s, e, view):
    ws, we = report_window(s, e, view)
    return one_window_measures(tables, ws, we)


def report_summary(spark: SparkSession, source: str, s=Q1_START, e=Q1_END, view=MONTHLY) -> DataFrame:
    """Five rows of display text: metric, current value and change."""
    m = _measures(spark, load_tables(spark, source), s, e, view)
    return summary_rows(m).select("metric", "current_value", "change")


def report_highlights(spark: SparkSession, source: str, s=Q1_START, e=Q1_END, view=MONTHLY) -> DataFrame:
    """The six numbered highlight lines of the report conclusion."""
    m = _measures(spark, load_tables(spark, source), s, e, view)
    return highlight_rows(m).select(F.col("line_no").cast("int"), "text")


def dashboard_pdf_export(spark: SparkSession, source: str, s=Q1_START, e=Q1_END, view=MONTHLY) -> DataFrame:
    """Text content of the PDF report: summary table lines and conclusion lines."""
    m = _measures(spark, load_tables(spark, source), s, e, view)
    return pdf_rows(m).select("section", F.col("line_no").cast("int"), "text")


def _revenue_series(tables, s, e, view):
    return S.revenue_monthly(tables, s, e) if view == MONTHLY else S.revenue_daily(tables, s, e)


def report_revenue(spark: SparkSession, source: str, s=Q1_START, e=Q1_END, view=MONTHLY) -> DataFrame:
    """Revenue series of ``[s, e]`` with amounts as peso text."""
    rev = _revenue_series(load_tables(spark, source), _d(s), _d(e), view)
    return rev.select("date", peso_text("revenue").alias("revenue"))


def room_performance_table(perf: DataFrame) -> DataFrame:
    """Room type performance under the report's column names."""
    return perf.select(F.col("roomType").alias("room_type"),
                       F.col("bookingFrequency").alias("booking_frequency"),
                       F.col("avgStayDuration").alias("average_stay_duration_days"))


def report_room_performance(spark: SparkSession, source: str, s=Q1_START, e=Q1_END) -> DataFrame:
    """Room type performance of ``[s, e]`` as the report's room performance table."""
    return room_performance_table(M.room_type_performance(load_tables(spark, source), s, e))


def excel_datasets(spark, tables, s, e, view) -> dict[str, DataFrame]:
    """The five report datasets of one window, by sheet name."""
    s, e = _d(s), _d(e)
    occ = S.occupancy_monthly(tables, s, e) if view == MONTHLY else S.occupancy_daily(tables, s, e)
    rev = _revenue_series(tables, s, e, view).select("date", peso_text("revenue").alias("revenue"))
    return {
        "Summary": summary_rows(_measures(spark, tables, s, e, view)).select("metric", "current_value", "change"),
        "Occupancy": occ,
        "Revenue": rev,
        "Room Performance": room_performance_table(M.room_type_performance(tables, s, e)),
        "Visitors": M.visitor_distribution(tables, s, e),
    }


def sheet_folder(sheet: str) -> str:
    return sheet.lower().replace(" ", "_")


def dashboard_excel_export(spark: SparkSession, source: str, s=Q1_START, e=Q1_END, view=MONTHLY,
                           run_date=dt.date(2024, 4, 2), out_dir: str | None = None) -> DataFrame:
    """Write the five report datasets of a window, partitioned by ``report_date``.

    Each dataset lives in its own folder below ``out_dir`` (a new folder
    under the checkpoint folder when not given); rerunning for the same run
    date replaces only that date's partition.  Returns one row per dataset
    with the number of rows written for the run date.
    """
    out_dir = out_dir or run_folder(spark, "excel-export")
    tables = load_tables(spark, source)
    run_date = _d(run_date)
    counts = []
    for sheet, df in excel_datasets(spark, tables, s, e, view).items():
        path = replace_partition(df, f"{out_dir}/{sheet_folder(sheet)}", "report_date", run_date.isoformat())
        counts.append((sheet, run_date, spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, "sheet string, report_date date, rows bigint")


def dashboard_json_export(spark: SparkSession, source: str, start="2024-02-10", end="2024-03-20",
                          view_mode="monthly", export_format=None, as_of=dt.date(2024, 6, 15),
                          out_dir: str | None = None) -> DataFrame:
    """Answer one dashboard request and write its document as one JSON object.

    The request is validated first; an invalid request is reported in the log
    and gives no row, and no table is read for it.  Otherwise the document is written to ``out_dir`` (a
    new folder under the checkpoint folder when not given) and returned.
    """
    resolved = resolve_one(spark, start, end, view_mode, export_format, _d(as_of))
    request = resolved.first()
    if request["error"] is not None:
        log.warning("dashboard request rejected: %s", request["error"])
        return spark.createDataFrame([], DOCUMENT_TYPE)
    doc = documents(load_tables(spark, source), valid(resolved), keys=["request_id"],
                    span=(request["prev_start"], request["window_end"])).drop("request_id")
    path = out_dir or run_folder(spark, "dashboard-json")
    write_json(doc, path)
    return spark.read.schema(doc.schema).json(path)

