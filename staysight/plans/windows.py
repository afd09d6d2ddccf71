"""KPIs for many report windows at once.

A batch of windows (every logged request, every month of a span, every day
of a year) is answered without a per-window scan:

1. facts are reduced once to per-day activity (room and venue bookings by
   start day, revenue by receipt day) — at most one row per calendar day;
2. running totals over the calendar turn every additive measure of a window
   ``[s, e]`` into two equi-join lookups, ``total(e) - total(s - 1)``;
3. distinct guests, which do not add up, come from a calendar grid built
   from each guest's booking days and the next one (``guest_return_grid``),
   again two lookups per window.

Windows are deduplicated first, so a log of millions of requests costs as
much as its distinct windows, which the calendar bounds.  The per-day tables
are small and their size is measured at run time by adaptive execution,
which broadcasts them when they fit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staysight.functions.dates import as_date, date_lit, in_window, previous_end, previous_start
from staysight.functions.numbers import rounded_change
from staysight.operators.bookings import (
    ROOM_START,
    VENUE_START,
    ready_room_reservations,
    ready_venue_reservations,
)
from staysight.operators.measures import ready_inventory
from staysight.operators.series import DAY, spine
from staysight.session import checkpoint_root

ADDITIVE = ["booked_rooms", "booked_venues", "revenue"]

KPI_COLUMNS = ["totalBookings", "totalBookingsChange", "totalRevenue", "totalRevenueChange",
               "availableSpaces", "availableSpacesChange", "totalGuests", "totalGuestsChange"]


def daily_activity(tables, span=None) -> DataFrame:
    """Per day with activity: ``booked_rooms``, ``booked_venues``, ``revenue`` (decimal).

    ``span`` optionally restricts the days to literal bounds ``(lo, hi)``;
    the receipt bound reaches the Parquet scan, the reservation bound is
    applied to current versions.
    """
    rooms = ready_room_reservations(tables, ["room_reservation_id", "room_id", ROOM_START])
    venues = ready_venue_reservations(tables, ["venue_reservation_id", "venue_id", VENUE_START])
    receipts = tables.receipt.where(F.col("receipt_date").isNotNull())
    if span is not None:
        rooms = rooms.where(in_window(ROOM_START, *span))
        venues = venues.where(in_window(VENUE_START, *span))
        receipts = receipts.where(in_window("receipt_date", *span))
    zero, no_money = F.lit(0).cast("bigint"), F.lit(None).cast("decimal(28,2)")
    r = rooms.groupBy(as_date(ROOM_START).alias("day")).agg(F.count(F.lit(1)).alias("booked_rooms"))
    v = venues.groupBy(as_date(VENUE_START).alias("day")).agg(F.count(F.lit(1)).alias("booked_venues"))
    m = receipts.groupBy(as_date("receipt_date").alias("day")).agg(F.sum("receipt_total_amount").alias("revenue"))
    u = (r.select("day", "booked_rooms", zero.alias("booked_venues"), no_money.alias("revenue"))
         .unionByName(v.select("day", zero.alias("booked_rooms"), "booked_venues", no_money.alias("revenue")))
         .unionByName(m.select("day", zero.alias("booked_rooms"), zero.alias("booked_venues"),
                               F.col("revenue").cast("decimal(28,2)").alias("revenue"))))
    return u.groupBy("day").agg(*[F.sum(c).alias(c) for c in ADDITIVE])


def running_totals(daily: DataFrame, measures: Sequence[str], keys: Sequence[str] = ()):
    """Running totals of ``measures`` over every calendar day of ``daily``'s span.

    Returns ``(cum, bounds)``: ``cum`` has ``day, *keys, *measures`` with the
    total up to and including the day; ``bounds`` is one row ``lo, hi``.
    The calendar is dense between the first and last active day, so its size
    is the span in days (times the keys), independent of the data volume.
    """
    bounds = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    cal = bounds.select(F.explode(spine(F.col("lo"), F.col("hi"), DAY)).alias("day"))
    if keys:
        cal = cal.crossJoin(daily.select(*[F.col(k).alias(f"_n_{k}") for k in keys]).distinct())
    facts = daily.select(F.col("day").alias("_f_day"), *[F.col(k).alias(f"_f_{k}") for k in keys],
                         *[F.col(m).alias(f"_f_{m}") for m in measures])
    cond = F.col("day") == F.col("_f_day")
    for k in keys:
        cond = cond & F.col(f"_n_{k}").eqNullSafe(F.col(f"_f_{k}"))
    joined = cal.join(facts, cond, "left")
    w = (Window.partitionBy(*[f"_n_{k}" for k in keys]).orderBy("day")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cum = joined.select("day", *[F.col(f"_n_{k}").alias(k) for k in keys],
                        *[F.sum(F.coalesce(F.col(f"_f_{m}"), F.lit(0))).over(w).alias(m) for m in measures])
    return cum, bounds


def range_sums(periods: DataFrame, cum: DataFrame, bounds: DataFrame, measures: Sequence[str],
               keys: Sequence[str] = (), s: str = "s", e: str = "e") -> DataFrame:
    """Sum of each measure over ``[s, e]`` for every row of ``periods`` (and key).

    Two lookups into the running totals per period and key: the total at
    ``e`` minus the total at ``s - 1``, each clamped to the active span.
    """
    lo, hi = F.col("lo"), F.col("hi")
    before = F.date_sub(F.col(s), 1)
    p = periods.crossJoin(F.broadcast(bounds)).select(
        *periods.columns,
        F.when(F.col(e) >= lo, F.least(F.col(e), hi)).alias("_hd"),
        F.when(before >= lo, F.least(before, hi)).alias("_ld"))
    if keys:
        p = p.crossJoin(cum.select(*[F.col(k).alias(f"_n_{k}") for k in keys]).distinct())
    out = p
    for side in ("h", "l"):
        look = cum.select(F.col("day").alias(f"_{side}_day"), *[F.col(k).alias(f"_{side}k_{k}") for k in keys],
                          *[F.col(m).alias(f"_{side}_{m}") for m in measures])
        cond = F.col(f"_{side}d") == F.col(f"_{side}_day")
        for k in keys:
            cond = cond & F.col(f"_n_{k}").eqNullSafe(F.col(f"_{side}k_{k}"))
        out = out.join(look, cond, "left")
    vals = [(F.coalesce(F.col(f"_h_{m}"), F.lit(0)) - F.coalesce(F.col(f"_l_{m}"), F.lit(0))).alias(m)
            for m in measures]
    return out.select(*periods.columns, *[F.col(f"_n_{k}").alias(k) for k in keys], *vals)


def guest_days(tables, span=None) -> DataFrame:
    """Distinct (``guest_id``, ``day``) of registered guests' bookings, both channels.

    Pairs are made distinct before the semi join with ``guest_details``, so
    the walk-in house account reaches the shuffle once per day, not once per
    booking.
    """
    rooms = ready_room_reservations(tables, ["room_reservation_id", "room_id", "guest_id", ROOM_START])
    venues = ready_venue_reservations(tables, ["venue_reservation_id", "venue_id", "guest_id", VENUE_START])
    if span is not None:
        rooms = rooms.where(in_window(ROOM_START, *span))
        venues = venues.where(in_window(VENUE_START, *span))
    pairs = (rooms.select("guest_id", as_date(ROOM_START).alias("day"))
             .unionByName(venues.select("guest_id", as_date(VENUE_START).alias("day")))
             .where(F.col("guest_id").isNotNull()).distinct())
    return pairs.join(tables.guest_details.select("guest_id"), "guest_id", "left_semi")


def guest_return_grid(gdays: DataFrame, span: DataFrame) -> DataFrame:
    """Table ``y, e, v`` from which any window's distinct guests are two lookups.

    For every guest-day ``(g, d)`` let ``n`` be the guest's next booking day
    (null for the last one).  A guest is counted in ``[s, e]`` exactly once,
    at its last booking day ``d`` in the window, i.e. the pair with
    ``s <= d <= e < n``.  With ``v(y, e)`` = number of pairs with ``d <= y``
    and ``n > e``, the window count is ``v(e, e) - v(s - 1, e)``.

    The pairs are reduced to counts per ``(d, n)`` first; the grid itself has
    one row per day pair ``d <= e`` of ``span`` (the days the windows need),
    so its size is set by the calendar, not by the number of guests or
    bookings.  Pairs before the span cancel out of every lookup and are
    dropped; a next day after the span counts as none.  The next-day
    window is keyed by guest over distinct guest-days, so even the walk-in
    account has at most one row per day.
    """
    by_guest = Window.partitionBy("guest_id").orderBy("day")
    pairs = gdays.select("day", F.lead("day").over(by_guest).alias("nxt"))
    pairs = pairs.crossJoin(F.broadcast(span)).where(F.col("day").between(F.col("lo"), F.col("hi"))).select(
        "day", F.when(F.col("nxt") <= F.col("hi"), F.col("nxt")).alias("nxt"))
    cells = pairs.groupBy("day", "nxt").agg(F.count(F.lit(1)).alias("m"))
    per_day = cells.groupBy(F.col("day").alias("_t_day")).agg(F.sum("m").alias("tot"))
    finite = cells.where(F.col("nxt").isNotNull()).select(
        F.col("day").alias("_c_d"), F.col("nxt").alias("_c_e"), "m")
    days = span.select(F.explode(spine(F.col("lo"), F.col("hi"), DAY)).alias("d"), "hi")
    grid = days.select("d", F.explode(spine(F.col("d"), F.col("hi"), DAY)).alias("e"))
    g = (grid.join(finite, (F.col("d") == F.col("_c_d")) & (F.col("e") == F.col("_c_e")), "left")
         .join(per_day, F.col("d") == F.col("_t_day"), "left"))
    upto_e = Window.partitionBy("d").orderBy("e").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = g.select("d", "e", (F.coalesce(F.col("tot"), F.lit(0))
                                - F.sum(F.coalesce(F.col("m"), F.lit(0))).over(upto_e)).alias("w"))
    upto_d = Window.partitionBy("e").orderBy("d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return after.select(F.col("d").alias("y"), "e", F.sum("w").over(upto_d).alias("v"))


def period_guests(periods: DataFrame, gdays: DataFrame, span: DataFrame, s: str = "s",
                  e: str = "e") -> DataFrame:
    """Exact distinct registered guests of every distinct period ``[s, e]``.

    ``span`` is one row ``lo, hi`` covering every booking day.  Each period
    costs two equi-join lookups into ``guest_return_grid``.
    """
    need = periods.agg(F.date_sub(F.min(s), 1).alias("_plo"), F.max(e).alias("_phi"))
    grid_span = span.crossJoin(need).select(F.greatest("lo", "_plo").alias("lo"), F.least("hi", "_phi").alias("hi"))
    grid = guest_return_grid(gdays, grid_span).checkpoint()
    lo, hi = F.col("lo"), F.col("hi")
    inside = (F.col(e) >= lo) & (F.col(s) <= hi)
    before = F.date_sub(F.col(s), 1)
    p = periods.crossJoin(F.broadcast(span)).select(
        *periods.columns,
        F.when(inside, F.least(F.col(e), hi)).alias("_ec"),
        F.when(inside & (before >= lo), F.least(before, hi)).alias("_sc"))
    top = grid.select(F.col("y").alias("_ay"), F.col("e").alias("_ae"), F.col("v").alias("_a"))
    low = grid.select(F.col("y").alias("_by"), F.col("e").alias("_be"), F.col("v").alias("_b"))
    out = (p.join(top, (F.col("_ay") == F.col("_ec")) & (F.col("_ae") == F.col("_ec")), "left")
           .join(low, (F.col("_by") == F.col("_sc")) & (F.col("_be") == F.col("_ec")), "left"))
    return out.select(*periods.columns, (F.coalesce(F.col("_a"), F.lit(0))
                                         - F.coalesce(F.col("_b"), F.lit(0))).cast("bigint").alias("guests"))


def period_measures(tables, periods: DataFrame, span=None) -> DataFrame:
    """Bookings per channel, revenue and guests for every distinct period ``s, e``.

    The per-day activity, its running totals and the per-period result are
    small (bounded by the calendar and the distinct periods) and are
    materialised with reliable checkpoints: each is used more than once, and
    cutting the lineage keeps plans short and recovery cheap.
    """
    checkpoint_root(tables.spark)
    daily = daily_activity(tables, span).checkpoint()
    cum, bounds = running_totals(daily, ADDITIVE)
    cum = cum.checkpoint()
    sums = range_sums(periods, cum, bounds, ADDITIVE)
    guests = period_guests(periods, guest_days(tables, span), bounds)
    return sums.join(guests, ["s", "e"]).checkpoint()


def window_measures(tables, windows: DataFrame, s: str = "window_start", e: str = "window_end",
                    span=None) -> DataFrame:
    """Windows with current and previous measures and ready inventory.

    Adds ``prev_start``/``prev_end`` (unless present) and, for both periods,
    ``cur_*`` and ``prev_*`` of ``booked_rooms``, ``booked_venues``,
    ``revenue`` and ``guests``, plus ``ready_rooms`` and ``ready_venues``.
    """
    w = windows
    if "prev_start" not in w.columns:
        w = w.withColumn("prev_start", previous_start(F.col(s), F.col(e)))
    if "prev_end" not in w.columns:
        w = w.withColumn("prev_end", previous_end(F.col(s)))
    periods = (w.select(F.col(s).alias("s"), F.col(e).alias("e"))
               .unionByName(w.select(F.col("prev_start").alias("s"), F.col("prev_end").alias("e")))
               .distinct())
    m = period_measures(tables, periods, span)
    names = ADDITIVE + ["guests"]
    cur = m.select(F.col("s").alias("_cs"), F.col("e").alias("_ce"), *[F.col(c).alias(f"cur_{c}") for c in names])
    prev = m.select(F.col("s").alias("_ps"), F.col("e").alias("_pe"), *[F.col(c).alias(f"prev_{c}") for c in names])
    out = (w.join(cur, (w[s] == cur["_cs"]) & (w[e] == cur["_ce"]), "left")
           .join(prev, (w["prev_start"] == prev["_ps"]) & (w["prev_end"] == prev["_pe"]), "left")
           .drop("_cs", "_ce", "_ps", "_pe"))
    return out.crossJoin(F.broadcast(ready_inventory(tables)))


def kpi_columns(df: DataFrame) -> list:
    """The eight dashboard KPI columns from ``window_measures`` output."""
    cur_b = F.col("cur_booked_rooms") + F.col("cur_booked_venues")
    prev_b = F.col("prev_booked_rooms") + F.col("prev_booked_venues")
    inv = F.col("ready_rooms") + F.col("ready_venues")
    cur_r, prev_r = F.col("cur_revenue").cast("double"), F.col("prev_revenue").cast("double")
    return [
        cur_b.cast("bigint").alias("totalBookings"),
        rounded_change(cur_b, prev_b).alias("totalBookingsChange"),
        cur_r.alias("totalRevenue"),
        rounded_change(cur_r, prev_r).alias("totalRevenueChange"),
        (inv - cur_b).cast("bigint").alias("availableSpaces"),
        rounded_change(inv - cur_b, inv - prev_b).alias("availableSpacesChange"),
        F.col("cur_guests").cast("bigint").alias("totalGuests"),
        rounded_change(F.col("cur_guests"), F.col("prev_guests")).alias("totalGuestsChange"),
    ]


def window_kpis(tables, windows: DataFrame, keep: Sequence[str], s: str = "window_start",
                e: str = "window_end", span=None) -> DataFrame:
    """``keep`` columns of each window followed by the eight KPI columns."""
    m = window_measures(tables, windows, s, e, span)
    return m.select(*keep, *kpi_columns(m))


def single_window(spark, s, e) -> DataFrame:
    """One window row ``window_start, window_end`` from literal dates."""
    return spark.range(1).select(date_lit(s).alias("window_start"), date_lit(e).alias("window_end"))


def one_window_measures(tables, s, e) -> DataFrame:
    """``window_measures`` for one literal window, as a single pass of conditional aggregates.

    Facts are filtered to the span of both periods (receipt bounds reach the
    Parquet scan), then each measure is a ``count_if``/``sum(when ...)`` over
    that span.  Guests are reduced to one row per guest with two flags
    before the semi join with ``guest_details``.  Room and venue bookings
    use one column set, so their current-version aggregates are shared.
    """
    import datetime as dt
    s = dt.date.fromisoformat(s) if isinstance(s, str) else s
    e = dt.date.fromisoformat(e) if isinstance(e, str) else e
    pe = s - dt.timedelta(days=1)
    ps = pe - dt.timedelta(days=(e - s).days)
    rooms = ready_room_reservations(tables, ["room_reservation_id", "room_id", "guest_id", ROOM_START])
    venues = ready_venue_reservations(tables, ["venue_reservation_id", "venue_id", "guest_id", VENUE_START])
    b = (rooms.select(F.lit("room").alias("ch"), "guest_id", as_date(ROOM_START).alias("day"))
         .unionByName(venues.select(F.lit("venue").alias("ch"), "guest_id", as_date(VENUE_START).alias("day")))
         .where(F.col("day").between(F.lit(ps), F.lit(e))))
    cur = F.col("day").between(F.lit(s), F.lit(e))
    prev = F.col("day").between(F.lit(ps), F.lit(pe))
    counts = b.agg(*[F.count_if(when & (F.col("ch") == ch)).alias(f"{p}_booked_{ch}s")
                     for p, when in (("cur", cur), ("prev", prev)) for ch in ("room", "venue")])
    flags = (b.where(F.col("guest_id").isNotNull())
             .groupBy("guest_id").agg(F.max(cur).alias("_c"), F.max(prev).alias("_p"))
             .join(tables.guest_details.select("guest_id"), "guest_id", "left_semi")
             .agg(F.count_if("_c").alias("cur_guests"), F.count_if("_p").alias("prev_guests")))
    rec = tables.receipt.where(in_window("receipt_date", ps, e)).select(
        as_date("receipt_date").alias("day"), "receipt_total_amount")
    rcur = F.col("day").between(F.lit(s), F.lit(e))
    money = rec.agg(
        F.coalesce(F.sum(F.when(rcur, F.col("receipt_total_amount"))), F.lit(0)).alias("cur_revenue"),
        F.coalesce(F.sum(F.when(~rcur, F.col("receipt_total_amount"))), F.lit(0)).alias("prev_revenue"))
    window = single_window(tables.spark, s, e).select(
        "window_start", "window_end", F.lit(ps).alias("prev_start"), F.lit(pe).alias("prev_end"))
    return (window.crossJoin(counts).crossJoin(money).crossJoin(flags)
            .crossJoin(F.broadcast(ready_inventory(tables))))
