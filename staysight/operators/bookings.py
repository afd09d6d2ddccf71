"""Bookings of a report window.

A booking is the current version of a room or venue reservation whose space
is ready today and whose start day lies in the window.  Reservation status is
not read, so cancellations count; status is today's status applied to
history; ``'ready'`` matches exactly (``'Ready'``, ``' ready'`` and null do not).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staysight.functions.dates import as_date, in_window
from staysight.operators.current import current_room_reservations, current_venue_reservations

READY = "ready"

ROOM_START = "room_reservation_booking_date_start"
ROOM_END = "room_reservation_booking_date_end"
VENUE_START = "venue_reservation_booking_date_start"

ROOM_BOOKING_COLUMNS = ["room_reservation_id", "room_id", "guest_id", ROOM_START, ROOM_END]
VENUE_BOOKING_COLUMNS = ["venue_reservation_id", "venue_id", "guest_id", VENUE_START]


def is_ready(status) -> Column:
    """Exact match on ``'ready'``; null is not ready."""
    c = status if isinstance(status, Column) else F.col(status)
    return F.coalesce(c == F.lit(READY), F.lit(False))


def ready_rooms(tables) -> DataFrame:
    """Rooms whose current status is ready: ``room_id``, ``room_type_id``."""
    return tables.room.where(is_ready("room_status")).select("room_id", "room_type_id")


def ready_venues(tables) -> DataFrame:
    """Venues whose current status is ready: ``venue_id``."""
    return tables.venue.where(is_ready("venue_status")).select("venue_id")


def ready_room_reservations(tables, columns=ROOM_BOOKING_COLUMNS) -> DataFrame:
    """Current room reservations of ready rooms (any start date).

    The dimension is joined with a left semi join, so a reservation can never
    be duplicated by it; unknown rooms drop out.
    """
    cur = current_room_reservations(tables, columns)
    return cur.join(ready_rooms(tables).select("room_id"), "room_id", "left_semi").select(*columns)


def ready_venue_reservations(tables, columns=VENUE_BOOKING_COLUMNS) -> DataFrame:
    """Current venue reservations of ready venues (any start date)."""
    cur = current_venue_reservations(tables, columns)
    return cur.join(ready_venues(tables), "venue_id", "left_semi").select(*columns)


def room_bookings(tables, s, e) -> DataFrame:
    """Room bookings whose check-in day lies in ``[s, e]``.

    The window filter is applied to current versions: an older version inside
    the window must not count when the latest one moved out of it.
    """
    cur = current_room_reservations(tables, ROOM_BOOKING_COLUMNS)
    cur = cur.where(in_window(ROOM_START, s, e))
    return cur.join(ready_rooms(tables).select("room_id"), "room_id", "left_semi").select(*ROOM_BOOKING_COLUMNS)


def venue_bookings(tables, s, e) -> DataFrame:
    """Venue bookings whose start day lies in ``[s, e]``."""
    cur = current_venue_reservations(tables, VENUE_BOOKING_COLUMNS)
    cur = cur.where(in_window(VENUE_START, s, e))
    return cur.join(ready_venues(tables), "venue_id", "left_semi").select(*VENUE_BOOKING_COLUMNS)


def bookings_union(rooms: DataFrame, venues: DataFrame) -> DataFrame:
    """Room and venue bookings as one list: ``channel, reservation_id, guest_id, start_date``."""
    r = rooms.select(F.lit("room").alias("channel"),
                     F.col("room_reservation_id").alias("reservation_id"),
                     "guest_id", as_date(ROOM_START).alias("start_date"))
    v = venues.select(F.lit("venue").alias("channel"),
                      F.col("venue_reservation_id").alias("reservation_id"),
                      "guest_id", as_date(VENUE_START).alias("start_date"))
    return r.unionByName(v)


def all_bookings(tables, s, e) -> DataFrame:
    """Room and venue bookings of ``[s, e]`` with their channel; duplicates kept."""
    return bookings_union(room_bookings(tables, s, e), venue_bookings(tables, s, e))


def registered(tables, guest_ids: DataFrame) -> DataFrame:
    """Distinct ``guest_id`` values of ``guest_ids`` that exist in ``guest_details``.

    The ids are made distinct before the semi join, so a hot guest (such as
    the walk-in house account holding a tenth of all bookings) reaches the
    shuffle once per map task, not once per booking.
    """
    ids = guest_ids.select("guest_id").where(F.col("guest_id").isNotNull()).distinct()
    return tables.guest_details.select("guest_id").join(ids, "guest_id", "left_semi")


def active_guests(tables, s, e) -> DataFrame:
    """Registered guests holding at least one room or venue booking in ``[s, e]``."""
    return registered(tables, all_bookings(tables, s, e))
