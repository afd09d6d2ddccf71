"""Whole visits of guests: connected room stays and venue events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staysight.functions.dates import as_date
from staysight.operators.current import latest_versions
from staysight.operators.history import CANCELLED, NO_SHOW, has_status


def _dates_held(tables, channel: str) -> DataFrame:
    """Reservations of registered guests who came, by guest and first date: ``last_day`` and their number."""
    name = f"{channel}_reservation"
    lost = has_status(f"{name}_status", CANCELLED) | has_status(f"{name}_status", NO_SHOW)
    feed = tables[name].select(f"{name}_id", "guest_id", "updated_at", F.col(f"{name}_booking_date_start").alias("start"),
                               F.col(f"{name}_booking_date_end").alias("end"), lost.cast("int").alias("lost"))
    first = as_date("start")
    return (latest_versions(feed, f"{name}_id").where((F.col("lost") == 0) & F.col("guest_id").isNotNull())
            .groupBy("guest_id", first.alias("first_day"))
            .agg(F.max(F.greatest(first, as_date("end"))).alias("last_day"), F.count("*").alias(f"{channel}_reservations")))


def guest_visits(tables) -> DataFrame:
    """One row per visit of a registered guest: a run of reservations of either channel that share dates.

    Cancelled reservations and no-shows are left out.  A reservation without an
    end, or with one before its start, covers its start date.  Reservations
    that start on the same date always belong together, so they are summed up
    first: a busy account reaches the comparison with one row for each date.
    """
    held = _dates_held(tables, "room").unionByName(_dates_held(tables, "venue"), allowMissingColumns=True)
    held = held.join(tables.guest_details.select("guest_id").distinct(), "guest_id", "left_semi")
    by_day = Window.partitionBy("guest_id").orderBy("first_day")
    before = F.max("last_day").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    begins = (before.isNull() | (F.col("first_day") > before)).cast("int")
    visits = held.withColumn("begins", begins).withColumn(
        "visit", F.sum("begins").over(by_day.rowsBetween(Window.unboundedPreceding, 0)))
    counts = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("room_reservations", "venue_reservations")]
    return (visits.groupBy("guest_id", "visit").agg(F.min("first_day").alias("first_day"), F.max("last_day").alias("last_day"), *counts)
            .select("guest_id", "first_day", "last_day", F.datediff("last_day", "first_day").cast("bigint").alias("nights"),
                    "room_reservations", "venue_reservations"))
