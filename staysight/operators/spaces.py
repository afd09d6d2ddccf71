"""How single rooms and venues are used: free periods and double bookings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staysight.functions.dates import as_date
from staysight.operators.bookings import ROOM_END, ROOM_START, ready_rooms
from staysight.operators.current import ROOM_KEY, VENUE_KEY, latest_versions
from staysight.operators.history import CANCELLED, has_status

#: Most days of a reservation that is listed by date, and of one listed by month, when clashes are sought.
DAYS_BY_DATE, DAYS_BY_MONTH = 31, 1000


def _standing(feed: DataFrame, key: str, space: str, start: str, end: str, status: str) -> DataFrame:
    """Current reservations that are not cancelled and have an end: ``id, space_id, start, end``."""
    rows = feed.select(F.col(key).alias("id"), F.col(space).alias("space_id"), F.col(start).alias("start"),
                       F.col(end).alias("end"), "updated_at",
                       F.coalesce(has_status(status, CANCELLED), F.lit(False)).cast("int").alias("cancelled"))
    return latest_versions(rows, "id").where((F.col("cancelled") == 0) & F.col("end").isNotNull()).select(
        "id", "space_id", "start", "end")


def free_room_periods(tables, s: dt.date, e: dt.date) -> DataFrame:
    """Unbroken runs of nights in ``[s, e]`` on which a ready room is held by no reservation.

    Arrivals and departures are summed per room and date before rooms are
    sorted, so a room has at most one row for each date of the window.
    """
    stays = _standing(tables.room_reservation, ROOM_KEY, "room_id", ROOM_START, ROOM_END, "room_reservation_status")
    close = e + dt.timedelta(days=1)
    held = stays.select(F.col("space_id").alias("room_id"), F.greatest(as_date("start"), F.lit(s)).alias("first"),
                        F.least(as_date("end"), F.lit(close)).alias("past")).where("first < past")
    rooms = ready_rooms(tables).select("room_id").distinct()
    change = F.inline(F.array(F.struct(F.col("first").alias("day"), F.lit(1).alias("change")),
                              F.struct(F.col("past").alias("day"), F.lit(-1).alias("change"))))
    frame = F.inline(F.array(*[F.struct(F.lit(d).alias("day"), F.lit(0).alias("change")) for d in (s, close)]))
    changes = (held.join(rooms, "room_id", "left_semi").select("room_id", change)
               .unionByName(rooms.select("room_id", frame))
               .groupBy("room_id", "day").agg(F.sum("change").alias("change")))
    by_day = Window.partitionBy("room_id").orderBy("day")
    runs = changes.select("room_id", F.col("day").alias("first_night"), F.sum("change").over(by_day).alias("held"),
                          F.lead("day").over(by_day).alias("next"))
    return runs.where((F.col("held") == 0) & F.col("next").isNotNull()).select(
        "room_id", "first_night", F.date_sub("next", 1).alias("last_night"),
        F.datediff("next", "first_night").cast("bigint").alias("nights"))


def double_bookings(tables) -> DataFrame:
    """Every pair of standing reservations that hold the same room or venue at the same time.

    The later reservation of a pair starts while the earlier one lasts.  So the
    earlier one is listed under each date it touches and meets only those that
    start there: a busy space is split by date, and each pair is found once.
    Long ones are listed under months or years instead, so that a wrong end
    far in the future costs a few thousand rows, not millions.
    """
    feeds = [("room", tables.room_reservation, ROOM_KEY, "room_id", "room_reservation"),
             ("venue", tables.venue_reservation, VENUE_KEY, "venue_id", "venue_reservation")]
    standing = None
    for channel, feed, key, space, name in feeds:
        rows = _standing(feed, key, space, f"{name}_booking_date_start", f"{name}_booking_date_end", f"{name}_status")
        rows = rows.where("start < end").select(F.lit(channel).alias("channel"), "*")
        standing = rows if standing is None else standing.unionByName(rows)
    days = F.datediff(as_date("end"), as_date("start"))
    grain = F.when(days <= DAYS_BY_DATE, "day").when(days <= DAYS_BY_MONTH, "month").otherwise("year")

    def touched(unit: str):
        return F.sequence(F.trunc(as_date("start"), unit), F.trunc(as_date("end"), unit), F.expr(f"interval 1 {unit}"))

    periods = (F.when(days <= DAYS_BY_DATE, F.sequence(as_date("start"), as_date("end")))
               .when(days <= DAYS_BY_MONTH, touched("month")).otherwise(touched("year")))
    starts = F.inline(F.array(*[F.struct(F.lit(unit).alias("grain"), period.alias("period")) for unit, period in (
        ("day", as_date("start")), ("month", F.trunc(as_date("start"), "month")), ("year", F.trunc(as_date("start"), "year")))]))
    earlier = standing.select("channel", "space_id", grain.alias("grain"), F.explode(periods).alias("period"), F.col("id").alias("a"), F.col("start").alias("a_start"), F.col("end").alias("a_end"))
    later = standing.select("channel", "space_id", starts, F.col("id").alias("b"),
                            F.col("start").alias("b_start"), F.col("end").alias("b_end"))
    starts_within = (F.col("b_start") < F.col("a_end")) & (
        (F.col("a_start") < F.col("b_start")) | ((F.col("a_start") == F.col("b_start")) & (F.col("a") < F.col("b"))))
    return earlier.join(later, ["channel", "space_id", "grain", "period"]).where(starts_within).select(
        "channel", "space_id", F.least("a", "b").alias("first_reservation_id"),
        F.greatest("a", "b").alias("second_reservation_id"), F.col("b_start").alias("overlap_start"),
        F.least("a_end", "b_end").alias("overlap_end"))
