"""Dashboard documents for many windows at once.

A document is one row per window with the eight KPIs, their period labels,
the occupancy and revenue series of the window's view (months for monthly,
days for daily), room type performance sorted by name (null last), the two
visitor rows and the visitor trend.

Series come from calendar tables built once for all windows (coverage of
stays per bucket, revenue per bucket) and looked up per window bucket; room
type performance comes from per-name running totals, two lookups per window
and name.  Only the final ``collect_list`` gathers rows, one window's
buckets per group, which the window's length bounds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staysight.functions.dates import as_date, in_window, stay_days
from staysight.operators.bookings import ROOM_END, ROOM_START, ready_room_reservations
from staysight.operators.measures import room_type_rows, stays
from staysight.operators.series import DAY, MONTH, bucket_label, bucket_of, coverage, explode_spine
from staysight.plans.requests import MONTHLY
from staysight.plans.windows import kpi_columns, range_sums, running_totals, window_measures
from staysight.session import checkpoint_root

OCCUPANCY_TYPE = "array<struct<date:string,occupancy:bigint>>"
REVENUE_TYPE = "array<struct<date:string,revenue:double>>"
ROOM_TYPES_TYPE = "array<struct<roomType:string,bookingFrequency:bigint,avgStayDuration:double>>"
VISITORS_TYPE = "array<struct<name:string,visitors:bigint>>"

#: Columns of a document, without the keys of its window.
DOCUMENT_TYPE = (
    "totalBookings bigint, totalBookingsChange double, totalBookingsPeriod string, "
    "totalRevenue double, totalRevenueChange double, totalRevenuePeriod string, "
    f"occupancyData {OCCUPANCY_TYPE}, revenueData {REVENUE_TYPE}, roomTypePerformance {ROOM_TYPES_TYPE}, "
    f"visitorData {VISITORS_TYPE}, visitorTrending double, "
    "availableSpaces bigint, availableSpacesChange double, totalGuests bigint, totalGuestsChange double")

GRAIN_OF_VIEW = {MONTHLY: MONTH, "daily": DAY}


def window_series(tables, windows: DataFrame, keys: Sequence[str], s: str = "window_start",
                  e: str = "window_end", span=None) -> DataFrame:
    """``keys, occupancyData, revenueData`` for every window, in bucket order.

    ``span``, literal dates around all windows, reaches the scan of receipts.
    """
    receipts = tables.receipt.where(F.col("receipt_date").isNotNull() if span is None else in_window("receipt_date", *span))
    parts = []
    for view, grain in GRAIN_OF_VIEW.items():
        wg = windows.where(F.col("view") == F.lit(view)).select(*keys, F.col(s).alias("s"), F.col(e).alias("e"))
        bounds = wg.agg(F.min("s").alias("lo"), F.max("e").alias("hi"))
        occ = coverage(stays(tables), bounds, grain).select("bucket", F.col("n").alias("_occ"))
        rec = (receipts.crossJoin(F.broadcast(bounds))
               .where(as_date("receipt_date").between(bucket_of(F.col("lo"), grain),
                                                      F.last_day("hi") if grain == MONTH else F.col("hi"))))
        rev = rec.groupBy(bucket_of(as_date("receipt_date"), grain).alias("bucket")).agg(
            F.sum("receipt_total_amount").alias("_rev"))
        buckets = explode_spine(wg, grain, "bucket")
        j = buckets.join(occ, "bucket", "left").join(rev, "bucket", "left")
        label = bucket_label("bucket", grain)
        agg = j.groupBy(*keys).agg(
            F.sort_array(F.collect_list(F.struct(
                F.col("bucket"), label.alias("date"),
                F.coalesce(F.col("_occ"), F.lit(0)).cast("bigint").alias("occupancy")))).alias("_o"),
            F.sort_array(F.collect_list(F.struct(
                F.col("bucket"), label.alias("date"),
                F.coalesce(F.col("_rev"), F.lit(0)).cast("double").alias("revenue")))).alias("_r"))
        parts.append(agg.select(
            *keys,
            F.transform("_o", lambda x: F.struct(x["date"].alias("date"), x["occupancy"].alias("occupancy")))
            .alias("occupancyData"),
            F.transform("_r", lambda x: F.struct(x["date"].alias("date"), x["revenue"].alias("revenue")))
            .alias("revenueData")))
    return parts[0].unionByName(parts[1])


def window_room_types(tables, windows: DataFrame, keys: Sequence[str], s: str = "window_start",
                      e: str = "window_end") -> DataFrame:
    """``keys, roomTypePerformance`` for every window: names with bookings, sorted, null last."""
    rows = room_type_rows(ready_room_reservations(tables), tables)
    length = stay_days(ROOM_START, ROOM_END)
    daily = rows.groupBy(as_date(ROOM_START).alias("day"), F.col("room_type_name").alias("roomType")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(length).alias("len_sum"), F.count(length).alias("len_n"))
    measures = ["n", "len_sum", "len_n"]
    checkpoint_root(tables.spark)
    cum, bounds = running_totals(daily.checkpoint(), measures, keys=["roomType"])
    cum = cum.checkpoint()
    periods = windows.select(F.col(s).alias("s"), F.col(e).alias("e")).distinct()
    sums = range_sums(periods, cum, bounds, measures, keys=["roomType"]).where(F.col("n") > 0)
    avg = F.when(F.col("len_n") > 0, F.col("len_sum").cast("double") / F.col("len_n")).otherwise(F.lit(0.0))
    per = sums.groupBy("s", "e").agg(F.sort_array(F.collect_list(F.struct(
        F.col("roomType").isNull().alias("_null_last"), F.col("roomType"),
        F.col("n").cast("bigint").alias("bookingFrequency"), avg.alias("avgStayDuration")))).alias("_t"))
    per = per.select("s", "e", F.transform("_t", lambda x: F.struct(
        x["roomType"].alias("roomType"), x["bookingFrequency"].alias("bookingFrequency"),
        x["avgStayDuration"].alias("avgStayDuration"))).alias("roomTypePerformance"))
    w = windows.select(*keys, F.col(s).alias("s"), F.col(e).alias("e"))
    return w.join(per, ["s", "e"], "left").select(
        *keys, F.coalesce(F.col("roomTypePerformance"), F.array().cast(ROOM_TYPES_TYPE)).alias("roomTypePerformance"))


def documents(tables, windows: DataFrame, keys: Sequence[str], span=None, measures: DataFrame | None = None) -> DataFrame:
    """``keys`` followed by the fifteen document fields, one row per window.

    ``windows`` holds ``keys``, ``view``, ``window_start`` and ``window_end``.
    ``span`` may give literal dates around all windows and the periods before
    them, which limits what is read.  ``measures`` may give the result of
    ``window_measures`` for these windows where it is at hand.
    """
    m = window_measures(tables, windows, span=span) if measures is None else measures
    period = F.when(F.col("view") == F.lit(MONTHLY), F.lit("month")).otherwise(F.lit("week"))
    visitors = F.array(
        F.struct(F.lit("Room Guests").alias("name"), F.col("cur_booked_rooms").cast("bigint").alias("visitors")),
        F.struct(F.lit("Venue Visitors").alias("name"), F.col("cur_booked_venues").cast("bigint").alias("visitors")))
    kpi = m.select(*keys, *kpi_columns(m), period.alias("_period"), visitors.alias("visitorData"))
    series = window_series(tables, windows, keys, span=span)
    types = window_room_types(tables, windows, keys)
    doc = kpi.join(series, list(keys), "left").join(types, list(keys), "left")
    return doc.select(
        *keys,
        "totalBookings", "totalBookingsChange", F.col("_period").alias("totalBookingsPeriod"),
        "totalRevenue", "totalRevenueChange", F.col("_period").alias("totalRevenuePeriod"),
        F.coalesce("occupancyData", F.array().cast(OCCUPANCY_TYPE)).alias("occupancyData"),
        F.coalesce("revenueData", F.array().cast(REVENUE_TYPE)).alias("revenueData"),
        "roomTypePerformance", "visitorData",
        F.col("totalBookingsChange").alias("visitorTrending"),
        "availableSpaces", "availableSpacesChange", "totalGuests", "totalGuestsChange")
