"""Single-window measures: inventory, bookings, revenue, availability, guests.

Three meanings of "in the window" are kept apart: bookings and availability
use the start day, occupancy uses overlap (see ``series``) and revenue uses
the receipt day.  Every measure is one global aggregate, so it yields exactly
one row even for an empty window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staysight.functions.dates import as_date, in_window, stay_days
from staysight.functions.numbers import round_half_even, rounded_change
from staysight.operators.bookings import (
    ROOM_END,
    ROOM_START,
    active_guests,
    all_bookings,
    is_ready,
    ready_rooms,
    room_bookings,
    venue_bookings,
)
from staysight.operators.current import current_room_reservations


def ready_inventory(tables) -> DataFrame:
    """One row: ``ready_rooms``, ``ready_venues`` (rows whose status is exactly ready)."""
    rooms = tables.room.agg(F.count_if(is_ready("room_status")).cast("bigint").alias("ready_rooms"))
    venues = tables.venue.agg(F.count_if(is_ready("venue_status")).cast("bigint").alias("ready_venues"))
    return rooms.crossJoin(venues)


def booked_spaces(tables, s, e) -> DataFrame:
    """One row: ``booked_rooms``, ``booked_venues`` — reservations starting in ``[s, e]``."""
    rooms = room_bookings(tables, s, e).agg(F.count(F.lit(1)).alias("booked_rooms"))
    venues = venue_bookings(tables, s, e).agg(F.count(F.lit(1)).alias("booked_venues"))
    return rooms.crossJoin(venues)


def total_bookings(tables, s, e) -> DataFrame:
    """One row: ``total_bookings`` = room plus venue bookings starting in ``[s, e]``."""
    return booked_spaces(tables, s, e).select(
        (F.col("booked_rooms") + F.col("booked_venues")).alias("total_bookings"))


def receipts_in_window(tables, s, e) -> DataFrame:
    """Receipts whose day lies in ``[s, e]``; the bounds reach the Parquet scan."""
    return tables.receipt.where(in_window("receipt_date", s, e)).select(
        "receipt_id", "receipt_date", "receipt_total_amount")


def total_revenue(tables, s, e) -> DataFrame:
    """One row: ``total_revenue``, the exact decimal sum of receipts in ``[s, e]`` as double."""
    return receipts_in_window(tables, s, e).agg(
        F.coalesce(F.sum("receipt_total_amount"), F.lit(0)).cast("double").alias("total_revenue"))


def available_spaces(tables, s, e) -> DataFrame:
    """One row: ready rooms and venues minus bookings starting in ``[s, e]``; may be negative."""
    return ready_inventory(tables).crossJoin(booked_spaces(tables, s, e)).select(
        ((F.col("ready_rooms") - F.col("booked_rooms"))
         + (F.col("ready_venues") - F.col("booked_venues"))).alias("available_spaces"))


def total_guests(tables, s, e) -> DataFrame:
    """One row: exact number of distinct registered guests booking in ``[s, e]``."""
    return active_guests(tables, s, e).agg(F.count(F.lit(1)).alias("total_guests"))


def visitor_rows(df: DataFrame, rooms: str = "booked_rooms", venues: str = "booked_venues") -> DataFrame:
    """Two rows per input row, ``Room Guests`` then ``Venue Visitors``, other columns kept."""
    keep = [c for c in df.columns if c not in (rooms, venues)]
    pairs = F.array(
        F.struct(F.lit(0).alias("_order"), F.lit("Room Guests").alias("name"), F.col(rooms).alias("visitors")),
        F.struct(F.lit(1).alias("_order"), F.lit("Venue Visitors").alias("name"), F.col(venues).alias("visitors")),
    )
    return df.select(*keep, F.inline(pairs)).drop("_order")


def visitor_distribution(tables, s, e) -> DataFrame:
    """Exactly two rows, ``Room Guests`` and ``Venue Visitors``, counting reservations."""
    return visitor_rows(booked_spaces(tables, s, e))


def with_visitor_share(dist: DataFrame, keys=()) -> DataFrame:
    """Add ``total``, ``pct`` (one decimal) and ``pct_whole`` to visitor rows.

    Each share is rounded on its own, by the exact binary value with ties to
    even; shares are null when there are no visitors at all.
    """
    from pyspark.sql import Window
    w = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    out = dist.withColumn("total", F.sum("visitors").over(w).cast("bigint"))
    ratio = F.when(F.col("total") > 0, F.col("visitors").cast("double") / F.col("total") * F.lit(100.0))
    return out.select(*dist.columns, "total",
                      round_half_even(ratio, 1).alias("pct"),
                      round_half_even(ratio, 0).cast("bigint").alias("pct_whole"))


def visitor_share(tables, s, e) -> DataFrame:
    """Visitor rows with each channel's share of the window's bookings."""
    return with_visitor_share(visitor_distribution(tables, s, e))


def visitor_trend(tables, s: dt.date, e: dt.date) -> DataFrame:
    """One row: ``visitor_trend``, the change of all bookings against the equally long period before ``s``."""
    before = s - dt.timedelta(days=(e - s).days + 1)
    current = F.col("start_date") >= F.lit(s)
    return all_bookings(tables, before, e).agg(F.count_if(current).alias("now"), F.count_if(~current).alias("then")).select(
        rounded_change("now", "then").alias("visitor_trend"))


def room_type_rows(bookings: DataFrame, tables) -> DataFrame:
    """Join room bookings to their room's type name; null or unknown types drop out.

    ``bookings`` must hold ``room_id`` and the stay columns.  ``room_type`` is a
    small dimension; Spark chooses broadcast by its measured size.
    """
    rooms = ready_rooms(tables).where(F.col("room_type_id").isNotNull())
    types = tables.room_type.select("room_type_id", "room_type_name")
    return bookings.join(rooms, "room_id").join(types, "room_type_id")


def room_type_performance(tables, s, e) -> DataFrame:
    """Bookings and mean stay per room type name for bookings starting in ``[s, e]``.

    Names compare exactly, ids sharing a name merge, a null name is one row.
    The mean skips null lengths, keeps negative ones, is not clipped to the
    window, and is 0.0 when every length is null.
    """
    rows = room_type_rows(room_bookings(tables, s, e), tables)
    return rows.groupBy(F.col("room_type_name").alias("roomType")).agg(
        F.count(F.lit(1)).alias("bookingFrequency"),
        F.coalesce(F.avg(stay_days(ROOM_START, ROOM_END)), F.lit(0.0)).cast("double").alias("avgStayDuration"),
    )


def stays(tables) -> DataFrame:
    """Current ready-room stays with both ends: ``room_reservation_id, room_id, start_day, end_day``."""
    cur = current_room_reservations(tables, ["room_reservation_id", "room_id", ROOM_START, ROOM_END])
    cur = cur.where(F.col(ROOM_START).isNotNull() & F.col(ROOM_END).isNotNull())
    cur = cur.join(ready_rooms(tables).select("room_id"), "room_id", "left_semi")
    return cur.select("room_reservation_id", "room_id",
                      as_date(ROOM_START).alias("start_day"), as_date(ROOM_END).alias("end_day"))
