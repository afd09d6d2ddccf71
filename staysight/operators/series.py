"""Calendar spines, stay expansion and gap-free series.

Occupancy counts current ready-room reservations whose stay covers a day
(check-in and check-out days included) or touches a month.  It is computed
with a difference array: each stay, clipped to the span, adds +1 on its first
bucket and -1 after its last, the deltas are summed per bucket and a running
sum over the calendar spine gives the series.  Work is linear in the number
of stays however long they are, and everything after the first aggregate is
bounded by the calendar, not by the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staysight.functions.dates import as_date, date_lit, day_label, in_window, month_label
from staysight.operators.measures import room_type_rows, stays

DAY, MONTH = "day", "month"


def _c(x) -> Column:
    return x if isinstance(x, Column) else F.col(x)


def bucket_of(day, grain: str) -> Column:
    """The bucket of a date: the date itself or the first day of its month."""
    return _c(day) if grain == DAY else F.trunc(_c(day), "month")


def next_bucket(bucket, grain: str) -> Column:
    return F.date_add(_c(bucket), 1) if grain == DAY else F.add_months(_c(bucket), 1)


def bucket_label(bucket, grain: str) -> Column:
    """``yyyy-MM-dd`` for days, ``yyyy-MM`` for months."""
    return day_label(bucket) if grain == DAY else month_label(bucket)


def spine(lo, hi, grain: str) -> Column:
    """Array of every bucket from the bucket of ``lo`` to that of ``hi``; null when ``lo > hi``."""
    a, b = bucket_of(lo, grain), bucket_of(hi, grain)
    step = F.expr("INTERVAL 1 DAY") if grain == DAY else F.expr("INTERVAL 1 MONTH")
    return F.when(a <= b, F.sequence(a, b, step))


def one_window(spark, s, e) -> DataFrame:
    """A one-row frame holding the window bounds as dates ``s``, ``e``."""
    return spark.range(1).select(date_lit(s).alias("s"), date_lit(e).alias("e"))


def explode_spine(windows: DataFrame, grain: str, out: str, s: str = "s", e: str = "e") -> DataFrame:
    """One row per (window row, bucket of the window); windows with ``s > e`` have none."""
    return windows.select("*", F.explode(spine(F.col(s), F.col(e), grain)).alias(out))


def bounds_frame(spark, s, e) -> DataFrame:
    """A one-row frame ``lo, hi`` from literal dates."""
    return spark.range(1).select(date_lit(s).alias("lo"), date_lit(e).alias("hi"))


def coverage(intervals: DataFrame, bounds: DataFrame, grain: str, keys: Sequence[str] = (),
             domain: DataFrame | None = None) -> DataFrame:
    """Number of intervals covering each bucket of ``[lo, hi]``.

    ``intervals`` holds ``start_day``, ``end_day`` and ``keys``; ``bounds`` is
    a one-row frame ``lo, hi`` (a literal window or a global aggregate, so its
    broadcast is bounded).  An interval covers bucket b when
    ``bucket(start) <= b <= bucket(end)``; intervals whose buckets are
    reversed cover nothing.  Returns ``bucket, *keys, n`` for every bucket
    (times every row of ``domain`` when keys are given), zeros included.
    """
    lo_b, hi_b = bucket_of("lo", grain), bucket_of("hi", grain)
    a = F.greatest(bucket_of("start_day", grain), lo_b)
    b = F.least(bucket_of("end_day", grain), hi_b)
    clipped = (intervals.crossJoin(F.broadcast(bounds))
               .select(*keys, a.alias("_a"), b.alias("_b")).where(F.col("_a") <= F.col("_b")))
    events = (clipped.select(*keys, F.col("_a").alias("bucket"), F.lit(1).alias("_d"))
              .unionByName(clipped.select(*keys, next_bucket("_b", grain).alias("bucket"), F.lit(-1).alias("_d"))))
    delta = events.groupBy(*keys, "bucket").agg(F.sum("_d").alias("_delta"))
    cal = bounds.select(F.explode(spine(F.col("lo"), F.col("hi"), grain)).alias("bucket"))
    if keys:
        cal = cal.crossJoin(domain.select(*[F.col(k).alias(f"_n_{k}") for k in keys]).distinct())
    facts = delta.select(F.col("bucket").alias("_f_bucket"), *[F.col(k).alias(f"_f_{k}") for k in keys], "_delta")
    cond = F.col("bucket") == F.col("_f_bucket")
    for k in keys:
        cond = cond & F.col(f"_n_{k}").eqNullSafe(F.col(f"_f_{k}"))
    joined = cal.join(facts, cond, "left")
    w = (Window.partitionBy(*[f"_n_{k}" for k in keys]).orderBy("bucket")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return joined.select("bucket", *[F.col(f"_n_{k}").alias(k) for k in keys],
                         F.sum(F.coalesce(F.col("_delta"), F.lit(0))).over(w).cast("bigint").alias("n"))


def occupancy_series(tables, s, e, grain: str) -> DataFrame:
    """Gap-free occupancy of ``[s, e]``: ``date`` label and ``occupancy``."""
    cov = coverage(stays(tables), bounds_frame(tables.spark, s, e), grain)
    return cov.select(bucket_label("bucket", grain).alias("date"), F.col("n").alias("occupancy"))


def occupancy_daily(tables, s, e) -> DataFrame:
    """Reservations covering each date of ``[s, e]``, check-out day included."""
    return occupancy_series(tables, s, e, DAY)


def occupancy_monthly(tables, s, e) -> DataFrame:
    """Reservations touching each calendar month of ``[s, e]``."""
    return occupancy_series(tables, s, e, MONTH)


def room_type_names(tables) -> DataFrame:
    """Distinct room type names, the null name included."""
    return tables.room_type.select(F.col("room_type_name").alias("roomType")).distinct()


def occupancy_by_room_type(tables, s, e, grain: str) -> DataFrame:
    """Occupancy of ``[s, e]`` per room type name; every (bucket, name) pair has a row."""
    typed = room_type_rows(stays(tables), tables).select(
        "start_day", "end_day", F.col("room_type_name").alias("roomType"))
    cov = coverage(typed, bounds_frame(tables.spark, s, e), grain, keys=["roomType"],
                   domain=room_type_names(tables))
    return cov.select(bucket_label("bucket", grain).alias("date"), "roomType", F.col("n").alias("occupancy"))


def stay_buckets(tables, s, e, grain: str) -> DataFrame:
    """One row per (reservation, bucket of ``[s, e]`` its stay covers)."""
    st = stays(tables)
    a = F.greatest(bucket_of("start_day", grain), bucket_of(date_lit(s), grain))
    b = F.least(bucket_of("end_day", grain), bucket_of(date_lit(e), grain))
    out = "day" if grain == DAY else "month_start"
    return st.select("room_reservation_id", F.explode(spine(a, b, grain)).alias(out))


def stay_buckets_daily(tables, s, e) -> DataFrame:
    """Each ready-room stay expanded to the dates of ``[s, e]`` it covers."""
    return stay_buckets(tables, s, e, DAY)


def stay_buckets_monthly(tables, s, e) -> DataFrame:
    """Each ready-room stay expanded to the months of ``[s, e]`` it touches."""
    return stay_buckets(tables, s, e, MONTH)


def revenue_series(tables, s, e, grain: str) -> DataFrame:
    """Gap-free revenue of ``[s, e]`` per bucket: exact decimal sums given as double.

    Monthly series take whole calendar months; only receipts inside the
    spine are read, and the bounds reach the Parquet scan.
    """
    lo = bucket_of(date_lit(s), grain)
    hi = F.last_day(date_lit(e)) if grain == MONTH else date_lit(e)
    rec = tables.receipt.where(in_window("receipt_date", _lit_value(s, grain, True), _lit_value(e, grain, False)))
    sums = rec.groupBy(bucket_of(as_date("receipt_date"), grain).alias("bucket")).agg(
        F.sum("receipt_total_amount").alias("_rev"))
    cal = tables.spark.range(1).select(F.explode(spine(lo, hi, grain)).alias("bucket"))
    return cal.join(sums, "bucket", "left").select(
        bucket_label("bucket", grain).alias("date"),
        F.coalesce(F.col("_rev"), F.lit(0)).cast("double").alias("revenue"))


def _lit_value(d, grain: str, first: bool):
    """Python bound of a spine: whole months for the monthly grain."""
    import calendar
    import datetime as dt
    if isinstance(d, str):
        d = dt.date.fromisoformat(d)
    if grain == DAY:
        return d
    if first:
        return d.replace(day=1)
    return d.replace(day=calendar.monthrange(d.year, d.month)[1])


def revenue_daily(tables, s, e) -> DataFrame:
    """Revenue of every date of ``[s, e]``, 0.0 on dates without receipts."""
    return revenue_series(tables, s, e, DAY)


def revenue_monthly(tables, s, e) -> DataFrame:
    """Revenue of every calendar month of ``[s, e]``, 0.0 for months without receipts."""
    return revenue_series(tables, s, e, MONTH)
