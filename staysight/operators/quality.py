"""Data-quality checks of the reservation change feeds.

Feed-level checks count repeated rows and superseded versions; the other
checks look at current versions (latest ``updated_at`` per id): missing or
reversed ends, same-day stays, unknown spaces and null or unregistered
guests.  Every check appears in the report, zero counts included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staysight.functions.dates import as_date
from staysight.operators.current import latest_versions

#: Parts that the rows of one guest are split into when they are compared with unregistered ids.
PARTS = 16

CHECKS = ["repeated_row", "superseded", "null_end", "reversed", "same_day", "unknown_space",
          "null_guest", "unknown_guest"]

FEEDS = {
    "room_reservation": dict(key="room_reservation_id", space="room_id", space_table="room",
                             start="room_reservation_booking_date_start", end="room_reservation_booking_date_end"),
    "venue_reservation": dict(key="venue_reservation_id", space="venue_id", space_table="venue",
                              start="venue_reservation_booking_date_start", end="venue_reservation_booking_date_end"),
}


def flagged_current(tables, table: str) -> DataFrame:
    """Current reservations of ``table`` with ``checks``, the names of the checks they fail.

    Reservations are compared with the few guest ids that are not registered,
    each listed once per part, so that a guest with very many rows, such as the
    walk-in account, is split over several tasks.
    """
    f = FEEDS[table]
    feed = tables[table]
    cur = latest_versions(feed, f["key"])
    spaces = tables[f["space_table"]].select(F.col(f["space"]).alias("_space"), F.lit(True).alias("_space_ok"))
    unknown = (feed.select("guest_id").where(F.col("guest_id").isNotNull()).distinct()
               .join(tables.guest_details.select("guest_id"), "guest_id", "left_anti")
               .select(F.col("guest_id").alias("_guest"), F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))).alias("_part")))
    part = F.pmod(F.xxhash64(f["key"]), F.lit(PARTS)).cast("int")
    j = (cur.join(spaces, cur[f["space"]] == spaces["_space"], "left")
         .join(unknown, (F.col("guest_id") == F.col("_guest")) & (part == F.col("_part")), "left"))
    start_d, end_d = as_date(f["start"]), as_date(f["end"])
    names = F.array_compact(F.array(
        F.when(F.col(f["end"]).isNull(), F.lit("null_end")),
        F.when(end_d < start_d, F.lit("reversed")),
        F.when(end_d == start_d, F.lit("same_day")),
        F.when(F.col("_space_ok").isNull(), F.lit("unknown_space")),
        F.when(F.col("guest_id").isNull(), F.lit("null_guest")),
        F.when(F.col("_guest").isNotNull(), F.lit("unknown_guest")),
    ))
    return j.select(*cur.columns, names.alias("checks"))


def quality_counts(tables, table: str, failing: DataFrame) -> DataFrame:
    """``table_name, check, rows`` for the eight checks of one feed; ``failing`` is its :func:`quarantine`."""
    f = FEEDS[table]
    feed = tables[table]
    rows = feed.agg(F.count(F.lit(1)).alias("n_rows"))
    distinct_rows = feed.distinct().agg(F.count(F.lit(1)).alias("n_distinct"))
    ids = feed.select(f["key"]).distinct().agg(F.count(F.lit(1)).alias("n_ids"))
    current_counts = failing.agg(*[
        F.count_if(F.array_contains("checks", c)).alias(c) for c in CHECKS[2:]])
    allc = rows.crossJoin(distinct_rows).crossJoin(ids).crossJoin(current_counts)
    pairs = F.array(
        F.struct(F.lit("repeated_row").alias("check"), (F.col("n_rows") - F.col("n_distinct")).alias("rows")),
        F.struct(F.lit("superseded").alias("check"), (F.col("n_distinct") - F.col("n_ids")).alias("rows")),
        *[F.struct(F.lit(c).alias("check"), F.col(c).cast("bigint").alias("rows")) for c in CHECKS[2:]])
    return allc.select(F.lit(table).alias("table_name"), F.inline(pairs)).select(
        "table_name", "check", F.col("rows").cast("bigint"))


def quarantine(tables, table: str) -> DataFrame:
    """Current reservations of ``table`` failing at least one check, with the check names."""
    return flagged_current(tables, table).where(F.size("checks") > 0)
