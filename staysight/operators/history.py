"""How bookings and guests develop: booking pace, lost bookings and returning guests.

All measures are grouped by calendar month, so their results are bounded by the
calendar; reservations are only shuffled by their own id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staysight.functions.dates import in_window
from staysight.operators.bookings import ROOM_START, VENUE_START, ready_rooms, ready_venues
from staysight.operators.current import ROOM_KEY, VENUE_KEY, latest_versions
from staysight.operators.series import MONTH, spine
from staysight.plans.windows import guest_days

#: Reservation status values that mean the guest did not come.
CANCELLED, NO_SHOW = "cancelled", "no_show"


def has_status(column: str, status: str) -> Column:
    """``column`` is ``status`` in any letter case; spaces count."""
    return F.lower(column) == F.lit(status)


def channels(tables):
    """Per channel: its name, change feed, key, space id, start column, status column and ready spaces."""
    return [("room", tables.room_reservation, ROOM_KEY, "room_id", ROOM_START, "room_reservation_status",
             ready_rooms(tables)),
            ("venue", tables.venue_reservation, VENUE_KEY, "venue_id", VENUE_START, "venue_reservation_status",
             ready_venues(tables))]


def _every_month(tables, first, last) -> DataFrame:
    """``month, channel`` for every month of the span."""
    return tables.spark.range(1).select(
        F.explode(spine(F.lit(first), F.lit(last), MONTH)).alias("month")).select(
        "month", F.explode(F.array(F.lit("room"), F.lit("venue"))).alias("channel"))


def _month_of(column: str) -> Column:
    return F.trunc(F.to_date(column), "month")


def lost_bookings(tables, first, last) -> DataFrame:
    """Bookings of each month from ``first`` to ``last`` (first and last day), and how many of them were lost.

    The status of a reservation's latest version decides.  It is reduced to a
    number before the versions are compared, which keeps that a hash aggregate.
    """
    parts = []
    for channel, feed, key, space, start, status, ready in channels(tables):
        lost = F.when(has_status(status, CANCELLED), 1).when(has_status(status, NO_SHOW), 2).otherwise(0)
        current = latest_versions(feed.select(key, space, start, "updated_at", lost.alias("lost")), key)
        parts.append(current.where(in_window(start, first, last)).join(ready, space, "left_semi")
                     .groupBy(_month_of(start).alias("month")).agg(
                         F.count("*").alias("bookings"), F.count_if(F.col("lost") == 1).alias("cancelled"),
                         F.count_if(F.col("lost") == 2).alias("no_show"))
                     .withColumn("channel", F.lit(channel)))
    counts = _every_month(tables, first, last).join(parts[0].unionByName(parts[1]), ["month", "channel"], "left")
    filled = counts.select("month", "channel", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                                 for c in ("bookings", "cancelled", "no_show")])
    return filled.withColumn("lost_share", F.when(
        F.col("bookings") > 0, (F.col("cancelled") + F.col("no_show")) / F.col("bookings")))


def booking_pace(tables, first, last, days_before: Sequence[int]) -> DataFrame:
    """Bookings of each month that were known ``days_before`` days before it began, and in the end.

    Each version of a reservation holds from its ``updated_at`` until the next
    one's, so one pass over the versions counts all points in time at once.
    Of repeated rows only the last holds for any time.
    """
    days = sorted(set(days_before), reverse=True)
    parts = []
    for channel, feed, key, space, start, _, ready in channels(tables):
        until = F.lead("updated_at").over(Window.partitionBy(key).orderBy("updated_at"))
        versions = (feed.select(key, space, start, "updated_at").withColumn("until", until)
                    .where(in_window(start, first, last)).join(ready, space, "left_semi")
                    .withColumn("month", _month_of(start)))

        def known(day: int) -> Column:
            at = F.date_sub("month", day).cast("timestamp_ntz")
            return F.count_if((F.col("updated_at") < at) & (F.col("until").isNull() | (F.col("until") >= at)))

        final = F.count_if(F.col("until").isNull())
        parts.append(versions.groupBy("month").agg(final.alias("final"), *[known(d).alias(f"known_{d}") for d in days])
                     .withColumn("channel", F.lit(channel)))
    counts = _every_month(tables, first, last).join(parts[0].unionByName(parts[1]), ["month", "channel"], "left")
    points = F.array(*[F.struct(F.lit(d).alias("days_before"), F.coalesce(f"known_{d}", F.lit(0)).cast("bigint")
                                .alias("on_books")) for d in days])
    return counts.select("month", "channel", F.coalesce("final", F.lit(0)).cast("bigint").alias("final_bookings"),
                         F.inline(points)).select("month", "channel", "days_before", "on_books", "final_bookings")


def guest_return_cohorts(tables) -> DataFrame:
    """Guests by the month of their first booking, and how many of them book in each later month.

    A guest has one row a month before guests are compared, so the busiest
    account costs no more than the months it booked in.
    """
    months = guest_days(tables).select("guest_id", F.trunc("day", "month").alias("month")).distinct()
    cohort = F.min("month").over(Window.partitionBy("guest_id"))
    after = (F.months_between("month", "cohort")).cast("int")
    counts = (months.withColumn("cohort", cohort).groupBy("cohort", after.alias("months_after"))
              .agg(F.count("*").alias("guests")))
    size = F.max(F.when(F.col("months_after") == 0, F.col("guests"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("cohort_guests", size).select(
        "cohort", "months_after", "cohort_guests", "guests", (F.col("guests") / F.col("cohort_guests")).alias("share"))
