"""Report tables: the summary, the highlight lines and the PDF text.

All are built from ``window_measures`` output, so they work for one window or
for a batch of windows (``keys`` identify the window rows).  Texts follow the
dashboard's display rules: integers as plain digits, money as peso text, a
change as ``100%``/``0%`` on a zero base and otherwise the rounded change with
one decimal (``-0.0%`` keeps its sign).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staysight.functions.numbers import change_text, peso_text, round_half_even

SUMMARY_METRICS = ["Total Bookings", "Total Revenue", "Available Spaces", "Total Guests", "Visitor Trend"]


def _values(m: DataFrame) -> dict[str, tuple[Column, Column]]:
    cur_b = F.col("cur_booked_rooms") + F.col("cur_booked_venues")
    prev_b = F.col("prev_booked_rooms") + F.col("prev_booked_venues")
    inv = F.col("ready_rooms") + F.col("ready_venues")
    return {
        "bookings": (cur_b, prev_b),
        "revenue": (F.col("cur_revenue").cast("double"), F.col("prev_revenue").cast("double")),
        "available": (inv - cur_b, inv - prev_b),
        "guests": (F.col("cur_guests"), F.col("prev_guests")),
    }


def _number(text: Column) -> Column:
    """A change text without its trailing ``%``."""
    return F.regexp_replace(text, "%$", "")


def summary_rows(m: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Five rows per window: ``metric``, ``current_value``, ``change`` (all text)."""
    v = _values(m)
    trend = change_text(*v["bookings"])
    def row(order: int, metric: str, value: Column, change: Column) -> Column:
        return F.struct(F.lit(order).alias("_order"), F.lit(metric).alias("metric"),
                        value.alias("current_value"), change.alias("change"))

    rows = F.array(
        row(1, "Total Bookings", v["bookings"][0].cast("string"), change_text(*v["bookings"])),
        row(2, "Total Revenue", peso_text(v["revenue"][0]), change_text(*v["revenue"])),
        row(3, "Available Spaces", v["available"][0].cast("string"), change_text(*v["available"])),
        row(4, "Total Guests", v["guests"][0].cast("string"), change_text(*v["guests"])),
        row(5, "Visitor Trend", trend, F.lit("N/A")),
    )
    return m.select(*keys, F.inline(rows))


def highlight_rows(m: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Six numbered conclusion lines per window: ``line_no``, ``text``."""
    v = _values(m)
    b, r, a, g = v["bookings"], v["revenue"], v["available"], v["guests"]
    cur_rooms, cur_venues = F.col("cur_booked_rooms"), F.col("cur_booked_venues")
    total = cur_rooms + cur_venues

    def share(n: Column) -> Column:
        pct = round_half_even(n.cast("double") / total * F.lit(100.0), 0).cast("bigint").cast("string")
        return F.when(total > 0, pct).otherwise(F.lit("N/A"))

    def kpi_line(label: str, value: Column, pair) -> Column:
        return F.concat(F.lit(f"{label}: "), value, F.lit(" ("), _number(change_text(*pair)), F.lit("% change)"))

    def line(no: int, text: Column) -> Column:
        return F.struct(F.lit(no).alias("line_no"), text.alias("text"))

    lines = F.array(
        line(1, kpi_line("Total Bookings", b[0].cast("string"), b)),
        line(2, kpi_line("Total Revenue", peso_text(r[0]), r)),
        line(3, kpi_line("Available Spaces", a[0].cast("string"), a)),
        line(4, kpi_line("Total Guests", g[0].cast("string"), g)),
        line(5, F.concat(F.lit("Visitor Distribution: "), share(cur_rooms), F.lit("% room guests, "),
                         share(cur_venues), F.lit("% venue visitors"))),
        line(6, F.concat(F.lit("Visitor Trend: "), _number(change_text(*b)), F.lit("% increase this period"))),
    )
    return m.select(*keys, F.inline(lines))


def pdf_rows(m: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Text of the PDF report: four ``summary`` lines and six ``conclusion`` lines."""
    summary = summary_rows(m, keys).where(F.col("_order") <= 4).select(
        *keys, F.lit("summary").alias("section"), F.col("_order").alias("line_no"),
        F.concat_ws(" | ", "metric", "current_value", "change").alias("text"))
    conclusion = highlight_rows(m, keys).select(*keys, F.lit("conclusion").alias("section"), "line_no", "text")
    return summary.unionByName(conclusion)
